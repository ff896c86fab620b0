"""Message-topic sources: Spark's Kafka connector, mapped to topic-record columns.

Records come out as ``topic, part_no, log_offset, msg_key, msg_value,
produced_at`` (bytes for key and value), the same columns as a dumped topic
log, so every topic job runs on either. Offsets are tracked in the streaming
query's checkpoint: a restarted query resumes after the last committed
micro-batch without gaps or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def _record_columns() -> list:
    """The connector's columns renamed to topic-record columns."""
    return [
        F.col("topic"),
        F.col("partition").alias("part_no"),
        F.col("offset").alias("log_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("produced_at"),
    ]


def stream_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offset (by default) as a stream."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*_record_columns())


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """Batch read of ``topics`` between two offset positions (JSON or earliest/latest)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
        .select(*_record_columns())
    )
