"""Running totals per key on streams, one output row per input row.

Spark's streaming aggregations emit one row per changed key per micro-batch.
Here each micro-batch (``foreachBatch``) runs the same blockwise running
aggregate as batch jobs, so a key that holds most of a batch is spread over
many tasks.

A batch writes its rows with their totals within the batch, and one row per key
that it holds. Its cost follows its own keys, however many came before, and a
batch replayed after a failure or a restart rewrites the same rows. ``read`` adds
what earlier batches brought. Rows may land in any order: keys whose rows came
out of order are added up afresh, which revises the totals that follow a late
row. Repeated deliveries have to be removed before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ordered import DEFAULT_ROWS_PER_BLOCK, plan_blocks, running_aggregate
from eventide.streaming.runner import stage_batch

_WITHIN, _BEFORE, _REVISED = "_within", "_before", "_revised"


class OutOfOrderError(ValueError):
    """A key's row arrived after one that follows it."""


class RunningTotals:
    """``name`` = the total of ``value`` (or the count of rows) of each row's ``key`` so far.

    ``order`` is a unique arrival order that begins with a BIGINT column. Use
    ``process`` with ``foreachBatch``, then ``read``.
    """

    def __init__(
        self, out: str, key: str, order: Sequence[str], name: str, value: str | None = None, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
    ):
        self.out, self.key, self.order, self.name, self.value = out, key, list(order), name, value
        self.rows_per_block = rows_per_block

    def _step(self) -> Column:
        return F.col(self.value).cast("bigint") if self.value else F.lit(1).cast("bigint")

    def _running(self, rows: DataFrame, out: str) -> DataFrame:
        blocks = plan_blocks(rows, self.order[0], rows_per_block=self.rows_per_block)
        return running_aggregate(rows, self._step(), keys=[self.key], order=self.order, out=out, blocks=blocks)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        first = self.order[0]
        fresh = stage_batch(batch, f"{self.out}/input", batch_id)
        brought = fresh.groupBy(self.key).agg(F.sum(self._step()).alias("total"), F.min(first).alias("first"), F.max(first).alias("last"))
        stage_batch(brought, f"{self.out}/totals", batch_id)
        stage_batch(self._running(fresh, _WITHIN).select(*batch.columns, _WITHIN), f"{self.out}/rows", batch_id)

    def counters(self, spark: SparkSession, key: T.StructField) -> DataFrame:
        """Stream of the newest total of every key in the batches so far, for queries in update mode."""
        brought = T.StructType([key, T.StructField("total", T.LongType())])
        totals = spark.readStream.schema(brought).option("recursiveFileLookup", "true").parquet(f"{self.out}/totals")
        return totals.groupBy(self.key).agg(F.sum("total").alias(self.name))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows so far with their totals, as if they had come in order."""
        rows = spark.read.parquet(f"{self.out}/rows")
        earlier = Window.partitionBy(self.key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        batches = spark.read.parquet(f"{self.out}/totals").select(
            self.key, "batch_id", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias(_BEFORE),
            (F.col("first") < F.max("last").over(earlier)).alias("late"),
        )
        batches = batches.select(self.key, "batch_id", _BEFORE, F.coalesce(F.max("late").over(Window.partitionBy(self.key)), F.lit(False)).alias(_REVISED))
        placed = rows.join(batches, [self.key, "batch_id"])
        columns = [c for c in rows.columns if c not in (_WITHIN, "batch_id")]
        in_order = placed.where(~F.col(_REVISED)).select(*columns, (F.col(_WITHIN) + F.col(_BEFORE)).alias(self.name))
        if batches.where(_REVISED).isEmpty():
            return in_order
        return in_order.unionByName(self._running(placed.where(_REVISED).select(*columns), self.name))
