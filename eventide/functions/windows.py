"""Epoch-aligned tumbling windows over epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch seconds that a microsecond TIMESTAMP can hold.
MAX_TIMESTAMP_SECONDS = 9_223_372_036_854


def window_start_seconds(ts_s: Column, size_s: int) -> Column:
    """Start of the half-open window [start, start + size) holding ``ts_s``.

    ``pmod`` keeps the remainder non-negative, so times before 1970 align
    downwards too. Null when the start is beyond BIGINT (times near its
    lower end), instead of failing the job.
    """
    return F.try_subtract(ts_s, F.pmod(ts_s, F.lit(size_s).cast("bigint")))


def seconds_to_timestamp(seconds: Column) -> Column:
    """UTC instant ``seconds`` after the epoch; null when out of TIMESTAMP range."""
    limit = F.lit(MAX_TIMESTAMP_SECONDS).cast("bigint")
    return F.when((seconds >= -limit) & (seconds <= limit), F.timestamp_seconds(seconds))
