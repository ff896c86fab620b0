"""Tumbling event-time windows over token rows.

Tokens keep their line's ``event_time``; rows without one are left out.
Windows are epoch-aligned and half-open at microsecond precision.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.grouped import map_sorted_groups

DEFAULT_WINDOW = "10 seconds"

WINDOW_TOTALS_SCHEMA = "word string, window_start timestamp, window_end timestamp, cnt bigint"


def timed_tokens(tokens: DataFrame, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Token rows with a non-null ``event_time`` and their window bounds."""
    win = F.window("event_time", size)
    return tokens.where(F.col("event_time").isNotNull()).select(
        "*", win.start.alias("window_start"), win.end.alias("window_end")
    )


def tumbling_sum(tokens: DataFrame, size: str = DEFAULT_WINDOW) -> DataFrame:
    """Occurrences per word per window, combined incrementally (map-side first)."""
    return (
        timed_tokens(tokens, size)
        .groupBy("word", "window_start", "window_end")
        .agg(F.sum(F.col("cnt").cast("bigint")).alias("cnt"))
    )


def top_per_window(totals: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words of every window as ``rank_no`` 1 to ``k``; ties go by code point.

    Spark keeps only ``k`` rows of a window per task before it shuffles them.
    """
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc("cnt"), "word")
    ranked = totals.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= k)
    return ranked.select("window_start", "window_end", "rank_no", "word", "cnt")


WINDOW_KEYS = ["word", "window_start", "window_end"]


def total_occurrences(windows: pd.DataFrame) -> pd.DataFrame:
    """Example whole-window function: each word's total over its whole window.

    It receives complete windows (every token row of each (word, window) it
    is given) and returns one row per window.
    """
    totals = windows.groupby(WINDOW_KEYS, sort=False, dropna=False)["cnt"].sum().astype("int64")
    return totals.rename("cnt").reset_index()


def tumbling_apply(
    tokens: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame] = total_occurrences,
    schema: str = WINDOW_TOTALS_SCHEMA,
    size: str = DEFAULT_WINDOW,
) -> DataFrame:
    """Hand each (word, window)'s complete list of token rows to ``fn``.

    Every call of ``fn`` gets complete windows, in arrival order within each
    window, several windows per call so that per-call cost is shared. Prefer
    ``tumbling_sum`` (or ``hooks.accumulate``) when the function can combine
    partial results: a whole-window function cannot pre-aggregate before the
    shuffle.
    """
    rows = timed_tokens(tokens, size).select(*WINDOW_KEYS, "seq", "pos", "cnt")
    return map_sorted_groups(rows, WINDOW_KEYS, ["seq", "pos"], fn, schema)


def approx_distinct_tokens(tokens: DataFrame, size: str = DEFAULT_WINDOW, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct words per window (HyperLogLog++, relative error ``rsd``).

    Sketches merge map-side, so memory per window is fixed however heavy the
    traffic.
    """
    return (
        timed_tokens(tokens, size)
        .groupBy("window_start", "window_end")
        .agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_est"))
    )
