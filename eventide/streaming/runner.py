"""Running streaming queries to the end of their input, with optional stops."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def require_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store for queries started from now on.

    ``transformWithState`` keeps several state variables per key, which only
    the RocksDB provider supports; it also serves every other stateful query.
    """
    if spark.conf.get(STATE_STORE_PROVIDER, None) != ROCKSDB_PROVIDER:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, checkpoint: str, max_batches: int | None = None, timeout_s: float | None = None) -> None:
    """Run a query over everything available now, then stop.

    With ``max_batches`` the query is stopped once that many micro-batches with
    rows are done, or at the end of the input; running it again with the same
    ``checkpoint`` resumes where it stopped. Only with ``timeout_s`` does a
    query that takes longer fail.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    deadline = None if timeout_s is None else time.time() + timeout_s
    try:
        while not query.awaitTermination(0.2):
            if max_batches is not None and sum(p.get("numInputRows", 0) > 0 for p in query.recentProgress) >= max_batches:
                break
            if deadline is not None and time.time() > deadline:
                raise TimeoutError(f"stream did not finish within {timeout_s}s")
    finally:
        query.stop()


def run_batches(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, max_batches: int | None = None
) -> None:
    """Hand every micro-batch available now to ``handle``; with ``max_batches``, stop before the next one.

    Unlike ``run_available``, this never stops within a micro-batch, so that
    what ``handle`` wrote is complete and other queries can read it.
    """
    done, enough = 0, False

    def each(batch: DataFrame, batch_id: int) -> None:
        nonlocal done, enough
        if done == max_batches:
            enough = True
            raise StopIteration(f"stopped after {done} micro-batches")
        handle(batch, batch_id)
        done += 1

    try:
        run_available(stream.writeStream.foreachBatch(each), checkpoint)
    except StreamingQueryException:
        if not enough:
            raise


def latest_per_key(spark: SparkSession, path: str, keys: list[str], value_cols: list[str]) -> DataFrame:
    """From a change log partitioned by ``batch_id``: each key's values in its latest batch."""
    return latest_of(spark.read.parquet(path), keys, value_cols)


def latest_of(log: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The same from a log that has been read already."""
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_latest"))
    return latest.select(*keys, *(F.col(f"_latest.{c}").alias(c) for c in value_cols))


def saved_state(spark: SparkSession, checkpoint: str, keys: list[str], name: str) -> DataFrame:
    """What a stopped query that adds up one total per key has saved: ``keys`` and the total as ``name``."""
    state = spark.read.format("statestore").load(checkpoint)
    total = state.schema["value"].dataType.names[0]
    return state.select(*(F.col(f"key.{k}").alias(k) for k in keys), F.col(f"value.{total}").alias(name))


def stage_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows to a folder of their own and read only these back."""
    folder = f"{path}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``; a replay overwrites it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
