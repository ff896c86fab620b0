"""Stored summaries of readings that merge into longer spans.

A summary holds an exact count and two sketches, one of the distinct sensors
and one of the values. Sketches of short windows merge into those of hours or
days without the readings. With these sizes, a number of sensors is usually
within 2% of the exact one, and a quantile within 1% of its rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.windows import seconds_to_timestamp, window_start_seconds

SENSOR_SKETCH_BITS = 12
VALUE_SKETCH_SIZE = 400


def summarize(readings: DataFrame, window_s: int = 10) -> DataFrame:
    """One summary per window: ``start_s, readings, sensors, values``."""
    return readings.groupBy(window_start_seconds(F.col("ts_s"), window_s).alias("start_s")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_agg("id", SENSOR_SKETCH_BITS).alias("sensors"),
        F.kll_sketch_agg_bigint(F.col("num").cast("bigint"), VALUE_SKETCH_SIZE).alias("values"),
    )


def merge_summaries(summaries: DataFrame, span_s: int) -> DataFrame:
    """Summaries of all windows in each span of ``span_s`` seconds, a multiple of the windows' length."""
    merged = summaries.groupBy(window_start_seconds(F.col("start_s"), span_s).alias("start_s")).agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("sensors").alias("sensors"), F.kll_merge_agg_bigint("values").alias("values")
    )
    return merged.select(
        seconds_to_timestamp(F.col("start_s")).alias("window_start"),
        seconds_to_timestamp(F.try_add("start_s", F.lit(span_s).cast("bigint"))).alias("window_end"),
        "readings",
        F.hll_sketch_estimate("sensors").alias("sensors_est"),
        *(F.kll_sketch_get_quantile_bigint("values", F.lit(q)).cast("int").alias(name) for name, q in (("num_p50", 0.5), ("num_p95", 0.95))),
    )
