"""Explicit redistribution of rows over partitions or consumers.

Aggregations and joins redistribute implicitly; these are for callers who
need a placement themselves (feeding ``mapInPandas`` or a partitioned sink).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_by(df: DataFrame, key: str = "line", n: int | None = None) -> DataFrame:
    """Hash-partition on ``key`` so equal keys share a partition (a hot key stays whole)."""
    return df.repartition(n, key) if n else df.repartition(key)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin over ``n`` partitions: nearly equal counts whatever the keys.

    Spark sorts rows before a round-robin exchange, so a retried task places
    rows the same way.
    """
    return df.repartition(n)


def shuffle(df: DataFrame, n: int, seed: int = 0, order: str = "seq") -> DataFrame:
    """Random but reproducible placement: it depends only on ``order`` and ``seed``."""
    return df.repartition(n, F.xxhash64(F.col(order), F.lit(seed)))


def broadcast(df: DataFrame, n: int = 4) -> DataFrame:
    """Every row once per downstream consumer, tagged ``consumer_id`` 0 to n - 1."""
    return df.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("consumer_id"))
