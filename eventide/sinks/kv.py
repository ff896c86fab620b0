"""Key-value upserts: write totals, never increments, so replays are harmless.

``ChangeLogStore`` keeps a key-value store as a base snapshot plus a change
log folder with one partition per batch id. Applying a batch overwrites that
batch's partition, so replaying a batch (after a failure between write and
commit) leaves the same store; the current value of a key is its value in
the latest batch that wrote it, else the snapshot's.

``write_with_client`` is the form for an external store (for example a
Redis ``SET`` per key): each executor opens its own client and writes its
partition's rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decimal_text(count: F.Column) -> F.Column:
    """A non-negative count as a decimal string without sign or leading zeros."""
    return count.cast("bigint").cast("string")


def upsert(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The store after ``SET key value`` for every update (exact, case-sensitive keys)."""
    kept = store.select("kv_key", "kv_value").join(updates.select("kv_key"), "kv_key", "left_anti")
    return kept.unionByName(updates.select("kv_key", "kv_value"))


@dataclass
class ChangeLogStore:
    spark: SparkSession
    snapshot: DataFrame
    log_path: str

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Write one batch of ``kv_key, kv_value`` totals; idempotent per batch id."""
        rows = updates.select("kv_key", "kv_value").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.log_path)
        )

    def changes(self) -> DataFrame | None:
        try:
            log = self.spark.read.parquet(self.log_path)
        except Exception as exc:  # no batch written yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        latest = log.groupBy("kv_key").agg(F.max_by("kv_value", "batch_id").alias("kv_value"))
        return latest

    def read(self) -> DataFrame:
        """The store now: one row per key."""
        changes = self.changes()
        base = self.snapshot.select("kv_key", "kv_value")
        return base if changes is None else upsert(base, changes)


def write_with_client(updates: DataFrame, make_client: Callable[[], object], batch_size: int = 500) -> None:
    """``SET kv_key kv_value`` on an external store from the executors.

    ``make_client()`` runs once per task and must return an object with a
    ``set(key, value)`` method (and optionally ``pipeline()`` / ``execute()``).
    """

    def write_partition(rows) -> None:
        client = make_client()
        batched = hasattr(client, "pipeline")
        pipe = client.pipeline() if batched else client
        pending = 0
        for row in rows:
            pipe.set(row["kv_key"], row["kv_value"])
            pending += 1
            if batched and pending >= batch_size:
                pipe.execute()
                pending = 0
        if batched and pending:
            pipe.execute()

    updates.select("kv_key", "kv_value").foreachPartition(write_partition)
