"""Per-key state over arrival order: running sums and counters, keep-last.

Running forms emit one row per input row (the value the key's state holds
after that row), using the blockwise ``running_aggregate`` so that a hot key
or a handful of keys (eight subtasks, one busy sensor) still spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import SeqBlocks, running_aggregate


def rolling_sum(readings: DataFrame, blocks: SeqBlocks, key: str = "id", value: str = "num") -> DataFrame:
    """For every reading, the 64-bit total of ``value`` for its key so far.

    Repeated deliveries (equal ``seq``) count once. Columns:
    ``seq, <key>, <value>, <value>_sum``.
    """
    out = f"{value}_sum"
    summed = running_aggregate(
        readings.select("seq", key, value),
        F.col(value).cast("bigint"),
        keys=[key],
        order=["seq"],
        blocks=blocks,
        func="sum",
        out=out,
        distinct_on=["seq"],
    )
    return summed.select("seq", key, value, out)


def running_count(df: DataFrame, blocks: SeqBlocks, key: str, keep: list[str]) -> DataFrame:
    """Each row with ``cnt`` = how many rows its key has seen up to and including it.

    The counter of a key starts at 0 and never expires. ``keep`` columns are
    returned in front of ``cnt``.
    """
    counted = running_aggregate(
        df.select(*dict.fromkeys(["seq", key, *keep])),
        F.lit(1).cast("bigint"),
        keys=[key],
        order=["seq"],
        blocks=blocks,
        func="sum",
        out="cnt",
    )
    return counted.select(*keep, "cnt")


def keep_last(df: DataFrame, key: str = "line", order: str = "seq", payload: tuple[str, ...] = ("part_id", "file_name")) -> DataFrame:
    """Keyed reduce keeping the newer row: per key, the row with the largest ``order``.

    A grouped maximum of ``struct(order, payload...)`` with a map-side
    partial step, so a hot key is reduced before the shuffle.
    """
    newest = df.groupBy(key).agg(F.max(F.struct(order, *payload)).alias("_newest"))
    return newest.select(key, *(F.col(f"_newest.{c}").alias(c) for c in (order, *payload)))
