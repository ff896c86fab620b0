"""Connected components of an undirected graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stage


def _smallest(links: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest of its neighbours ``b`` and itself."""
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _link_to_low(links: DataFrame) -> DataFrame:
    """Link all neighbours of a node, and the node, to the smallest of them."""
    joined = links.join(_smallest(links), "a")
    moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = _smallest(links).select("a", F.col("low").alias("b"))
    return moved.unionByName(own).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` with the smallest node ``b`` of every linked node ``a`` other than itself.

    Alternates the two star steps of Kiveris et al. (2014): link larger
    neighbours to the smallest one, then link smaller neighbours, until every
    component is a star around its smallest node. The number of steps grows
    with the logarithm of the longest chain, and links only ever decrease, so
    no group is expanded into pairs.
    """
    current, before = stage(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))
        ).first()
        if state == before or not state[0]:
            return current
        both = _both_ways(current)
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        downward = large.where("a <> b").distinct()
        current, before = stage(_link_to_low(downward), "links"), state
