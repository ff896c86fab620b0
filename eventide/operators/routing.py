"""One-to-one projections and tag routing of lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Routing rule of the token job: a line exactly "123" is tagged "String" and
# every other line "123" (the labels really are this way round).
MATCH_VALUE = "123"
TAG_WHEN_EQUAL = "String"
TAG_OTHERWISE = "123"


def map_project(df: DataFrame, mapping: dict[str, Column] | None = None) -> DataFrame:
    """One output row per input row.

    ``mapping`` names output columns and their expressions; the default is
    the line's own string form, unchanged.
    """
    mapping = mapping or {"seq": F.col("seq"), "line": F.col("line").cast("string")}
    return df.select(*(expr.alias(name) for name, expr in mapping.items()))


def equality_tags(line: Column) -> Column:
    """A one-element tag list by the token job's routing rule."""
    return F.array(F.when(line == F.lit(MATCH_VALUE), F.lit(TAG_WHEN_EQUAL)).otherwise(F.lit(TAG_OTHERWISE)))


def split_tag(df: DataFrame, tagger: Callable[[Column], Column] = equality_tags, line_col: str = "line") -> DataFrame:
    """Add ``tags``, the list of branch names a row is routed to."""
    return df.withColumn("tags", tagger(F.col(line_col)))


def select_tag(tagged: DataFrame, name: str) -> DataFrame:
    """Rows routed to branch ``name``."""
    return tagged.where(F.array_contains("tags", name)).drop("tags")


def select_tags(tagged: DataFrame, names: Sequence[str]) -> DataFrame:
    """Several branches in one pass: each row once per selected tag, with ``branch``."""
    exploded = tagged.select(F.explode("tags").alias("branch"), *[c for c in tagged.columns if c != "tags"])
    return exploded.where(F.col("branch").isin(list(names)))
