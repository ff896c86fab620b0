"""Event-time windows on a stream that give one final result when they close.

``PunctualRows`` judges every row of a micro-batch against the watermark it
meets: rows whose window has ended by then go to ``late``, the others to ``on_time``.
``final_totals`` reads ``on_time`` with the same delay as Spark's watermark, so
Spark closes a window once its end is passed, emits its total once and forgets
it. No row that was judged on time can reach a window after its close, since
Spark's watermark only knows rows of earlier batches.

Both queries run in turn: the second reads batches that are complete. At the end
of the input, ``PunctualRows.finish`` closes the windows that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ordered import plan_blocks, running_aggregate
from eventide.operators.tokens import tokenize
from eventide.streaming.runner import stage_batch

ROWS = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("event_time", T.TimestampType()), T.StructField("line", T.StringType())]
)
# Greatest event time so far, in microseconds.
PROGRESS = T.StructType([T.StructField("newest", T.LongType())])


class PunctualRows:
    """Splits ``seq, event_time, line`` rows into ``on_time`` and ``late`` under ``out``.

    Batches must come in ``seq`` order. Rows without an event time go nowhere.
    """

    def __init__(self, spark: SparkSession, out: str, window_s: int = 10, delay_s: int = 15):
        self.spark, self.out, self.window_s, self.delay_s = spark, out, window_s, delay_s

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = None
        if batch_id > 0:
            before = self.spark.read.schema(PROGRESS).parquet(f"{self.out}/progress/batch_id={batch_id - 1}").agg(F.max("newest")).first()[0]
        carried = F.lit(before).cast("bigint")
        rows = stage_batch(batch.where(F.col("event_time").isNotNull()).select(ROWS.names), f"{self.out}/rows", batch_id)

        time = F.unix_micros("event_time")
        met = running_aggregate(rows, time, keys=[], order=["seq"], blocks=plan_blocks(rows), func="max", out="newest", include_current=False)
        end = F.unix_micros(F.window("event_time", f"{self.window_s} seconds")["end"])
        late = F.greatest("newest", carried) - self.delay_s * 1_000_000 >= end
        judged = stage_batch(met.select(*ROWS.names, F.coalesce(late, F.lit(False)).alias("late")), f"{self.out}/judged", batch_id)
        stage_batch(judged.where("late").drop("late"), f"{self.out}/late", batch_id)
        stage_batch(judged.where("NOT late").drop("late"), f"{self.out}/on_time", batch_id)
        stage_batch(rows.agg(F.greatest(F.max(time), carried).alias("newest")), f"{self.out}/progress", batch_id)

    def finish(self) -> None:
        """Close all windows: a row without text moves the time past the last of them.

        Rows that arrive after that are late.
        """
        progress = self.spark.read.parquet(f"{self.out}/progress")
        last = progress.groupBy("batch_id").agg(F.max("newest").alias("newest"), F.count(F.lit(1)).alias("marks")).orderBy(F.desc("batch_id")).first()
        if last["newest"] is None or last["marks"] > 1:  # nothing to close, or closed already
            return
        beyond = F.lit(last["newest"] + (self.window_s + self.delay_s) * 1_000_000).cast("bigint")
        none = F.lit(None)
        mark = self.spark.range(1).select(none.cast("bigint").alias("seq"), F.timestamp_micros(beyond).alias("event_time"), none.cast("string").alias("line"))
        mark.write.mode("append").parquet(f"{self.out}/on_time/end={last['batch_id']}")
        mark.select(beyond.alias("newest")).write.mode("append").parquet(f"{self.out}/progress/batch_id={last['batch_id']}")


def final_totals(spark: SparkSession, on_time: str, window_s: int = 10, delay_s: int = 15) -> DataFrame:
    """Stream of final totals per token and window, in append mode: ``word, window_start, window_end, cnt``."""
    lines = spark.readStream.schema(ROWS).option("recursiveFileLookup", "true").parquet(on_time)
    words = tokenize(lines.withWatermark("event_time", f"{delay_s} seconds"), keep=("event_time",))
    totals = words.groupBy(F.window("event_time", f"{window_s} seconds").alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt"))
    return totals.select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
