"""Message-topic records: decoding, request validation, routing and reader positions.

A record sits at ``(topic, part_no, log_offset)``; rows equal there are one
record exported twice. Keys and values are bytes at the connector and text
in jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.codecs import decode_utf8, encode_utf8

RECORD_KEY = ["topic", "part_no", "log_offset"]

# Reasons an outbox request cannot be sent, in the order they are checked.
UNKNOWN_TOPIC = "unknown_topic"
BAD_PARTITION = "bad_partition"

# How a record is placed: a pinned partition wins, else the key decides,
# else the writer spreads records.
PINNED = "pinned"
BY_KEY = "key"
SPREAD = "spread"

def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record position."""
    return records.dropDuplicates(RECORD_KEY)


def decode_records(records: DataFrame) -> DataFrame:
    """Keys and values as text; ill-formed UTF-8 becomes U+FFFD, null stays null."""
    return records.withColumns(
        {"msg_key": decode_utf8(F.col("msg_key")), "msg_value": decode_utf8(F.col("msg_value"))}
    )


def decode_with_check(records: DataFrame) -> DataFrame:
    """Decoded records plus ``value_round_trips``: re-encoding gives the stored bytes."""
    value = decode_utf8(F.col("msg_value"))
    return records.select(
        *RECORD_KEY,
        decode_utf8(F.col("msg_key")).alias("msg_key"),
        value.alias("msg_value"),
        (encode_utf8(value) == F.col("msg_value")).alias("value_round_trips"),
    )


def request_status(outbox: DataFrame, layout: DataFrame) -> DataFrame:
    """One row per request (``request_id``) with ``reason`` null when it can be sent.

    A request is valid when its topic equals a declared topic exactly (case
    and spaces count) and its partition is null or below the topic's
    partition count.
    """
    requests = outbox.dropDuplicates(["request_id"])
    topics = layout.select(F.col("topic").alias("_topic"), "part_count")
    joined = requests.join(topics, requests["topic"] == topics["_topic"], "left")
    reason = F.when(F.col("_topic").isNull(), F.lit(UNKNOWN_TOPIC)).when(
        F.col("part_no").isNotNull() & ((F.col("part_no") < 0) | (F.col("part_no") >= F.col("part_count"))),
        F.lit(BAD_PARTITION),
    )
    return joined.withColumn("reason", reason).drop("_topic")


def outbox_rejects(status: DataFrame) -> DataFrame:
    return status.where(F.col("reason").isNotNull()).select("request_id", "topic", "part_no", "reason")


def valid_requests(status: DataFrame) -> DataFrame:
    return status.where(F.col("reason").isNull()).drop("reason")


def route(requests: DataFrame) -> DataFrame:
    """``route`` of each request: pinned, by key (an empty key counts) or spread."""
    return requests.withColumn(
        "route",
        F.when(F.col("part_no").isNotNull(), F.lit(PINNED))
        .when(F.col("msg_key").isNotNull(), F.lit(BY_KEY))
        .otherwise(F.lit(SPREAD)),
    )


def sink_records(requests: DataFrame) -> DataFrame:
    """Records as handed to a topic writer: text as UTF-8 bytes, nulls kept."""
    return requests.select(
        "topic",
        "part_no",
        encode_utf8(F.col("msg_key")).alias("msg_key"),
        encode_utf8(F.col("msg_value")).alias("msg_value"),
    )


def current_commits(positions: DataFrame) -> DataFrame:
    """Each reader's newest commit per partition (ties go to the larger offset)."""
    newest = positions.groupBy("group_id", "topic", "part_no").agg(
        F.max(F.struct("committed_at", "next_offset")).alias("_newest")
    )
    return newest.select("group_id", "topic", "part_no", F.col("_newest.next_offset").alias("commit_offset"))


def partition_extent(records: DataFrame) -> DataFrame:
    """Per partition with records: its smallest offset and end (largest offset + 1)."""
    return records.groupBy("topic", "part_no").agg(
        F.min("log_offset").alias("first_offset"), (F.max("log_offset") + 1).alias("end_offset")
    )


def resume_start(commit: F.Column, first: F.Column, end: F.Column) -> F.Column:
    """Where a reader resumes: its commit when within [0, end], else the earliest record."""
    end = F.coalesce(end, F.lit(0).cast("bigint"))
    valid = commit.isNotNull() & (commit >= 0) & (commit <= end)
    return F.when(valid, commit).otherwise(F.coalesce(first, F.lit(0).cast("bigint")))
