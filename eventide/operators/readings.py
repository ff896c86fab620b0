"""Sensor lines to typed readings, rejects and one row per arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.readings import parse_reading_columns
from eventide.functions.windows import seconds_to_timestamp


def parse_lines(sensor_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id``, ``ts_s``, ``num`` (null when invalid) and ``reason`` (null when valid)."""
    return parse_reading_columns(sensor_lines, line_col)


def replay_dedup(sensor_lines: DataFrame) -> DataFrame:
    """One row per arrival: repeated deliveries share ``seq`` and collapse.

    Lines with equal text but another ``seq`` are separate arrivals and stay.
    """
    return sensor_lines.dropDuplicates(["seq"])


def valid_readings(sensor_lines: DataFrame) -> DataFrame:
    """Valid readings ``seq, id, ts_s, num``, repeats not yet removed."""
    return (
        parse_lines(sensor_lines.select("seq", "line"))
        .where(F.col("id").isNotNull())
        .select("seq", "id", "ts_s", "num")
    )


def parse_readings(sensor_lines: DataFrame) -> DataFrame:
    """One typed reading per arrival with a valid line: ``seq, id, ts_s, num``.

    Parsing is a projection, so it runs before the de-duplicating shuffle and
    only the four narrow columns cross the network.
    """
    return valid_readings(sensor_lines).dropDuplicates(["seq"])


def reading_rejects(sensor_lines: DataFrame) -> DataFrame:
    """Quarantine: one row per arrival whose line is invalid, with the reason."""
    return (
        parse_lines(sensor_lines.select("seq", "feed", "line"))
        .where(F.col("reason").isNotNull())
        .select("seq", "feed", "line", "reason")
        .dropDuplicates(["seq"])
    )


def assign_event_time(readings: DataFrame) -> DataFrame:
    """Event time from epoch seconds: ``event_time`` (UTC instant) and ``event_ms``."""
    return readings.select(
        "seq",
        "id",
        "ts_s",
        "num",
        seconds_to_timestamp(F.col("ts_s")).alias("event_time"),
        F.try_multiply(F.col("ts_s"), F.lit(1000).cast("bigint")).alias("event_ms"),
    )
