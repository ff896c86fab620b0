"""Batch and streaming reads of the Parquet tables a job works on.

A table lives under a folder as ``<name>.parquet``: either one file or a
folder of part files. Reads always go through ``spark.read.parquet`` so that
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schemas of the job inputs, fixed so that no read infers them and streaming
# reads (which need a schema up front) use the same types as batch reads.
SENSOR_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
TEXT_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("produced_at", T.TimestampType()),
    ]
)
OUTBOX = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
TOPIC_LAYOUT = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_count", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
READER_POSITIONS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)
KV_ENTRIES = T.StructType(
    [
        T.StructField("kv_key", T.StringType()),
        T.StructField("kv_value", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "sensor_lines": SENSOR_LINES,
    "text_lines": TEXT_LINES,
    "topic_records": TOPIC_RECORDS,
    "outbox": OUTBOX,
    "topic_layout": TOPIC_LAYOUT,
    "reader_positions": READER_POSITIONS,
    "kv_entries": KV_ENTRIES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Streaming read of a table whose part files land in a folder over time.

    A table stored as a folder is watched directly. A table stored as a single
    file is watched through its parent folder, restricted to that file name,
    because a file source needs a folder to list. With ``file_name``, only the
    part file of that name is read; a later run of the same query without it goes
    on with the others.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark lists the files, since only Spark may be able to open the store.
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    if [file.rsplit("/", 1)[-1] for file in files] == [f"{name}.parquet"]:
        return reader.option("pathGlobFilter", f"{name}.parquet").load(path.rsplit("/", 1)[0])
    if file_name is not None:
        reader = reader.option("pathGlobFilter", re.sub(r"([\\\[\]{}*?,])", r"\\\1", file_name))
    return reader.load(path)


def leading_file(spark: SparkSession, tables_dir: str, name: str, order: str = "seq") -> str | None:
    """Name of the part file that holds the first rows in ``order`` and all rows up to its last one.

    Spark reads files by the time they were written, which says nothing about
    their rows. Rows that another file delivers again do not matter. None if the
    files' ranges overlap, so that only all files together are in order.
    """
    rows = read_table(spark, tables_dir, name).select(order, F.col("_metadata.file_name").alias("file"))
    first = rows.groupBy("file").agg(F.min(order).alias("low"), F.max(order).alias("high")).orderBy("low", "high").first()
    if first is None:
        return None
    own = F.col("file") == first["file"]
    others = rows.where(~own & (F.col(order) <= first["high"]))
    return first["file"] if others.join(rows.where(own), order, "left_anti").isEmpty() else None
