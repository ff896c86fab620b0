"""Judging a stream of sensor readings, and the sensor-minimum job on it.

Each micro-batch (``foreachBatch``) is judged against the global watermark
carried from earlier batches, exactly as the batch job judges every reading
against all earlier readings. Lines must arrive in ``seq`` order across
batches: a repeated delivery is skipped, any other line that comes after a
later one stops the query with ``OutOfOrderError``.

* invalid lines go to ``rejects``; every reading with its watermark and
  status goes to ``status``; too-late readings also go to ``late``;
* the windows that received accepted readings get their new minimum, which
  is appended to the ``minima`` change log: an on-time result first, then a
  correction for every batch that brings accepted late readings.

Every batch writes its outputs to folders of its own with overwrite, and batch N
starts from the watermark and the open windows that batch N-1 left, so a batch
replayed after a failure rewrites the same rows, and its cost does not grow with
the age of the stream. The current minima are each window's latest row in the
change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.windows import seconds_to_timestamp
from eventide.operators import lateness
from eventide.operators.ordered import plan_blocks
from eventide.operators.readings import parse_lines
from eventide.streaming.keyed import OutOfOrderError
from eventide.streaming.runner import latest_of, stage_batch

MINIMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("start_s", T.LongType()),
        T.StructField("num", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts_s", T.LongType()),
    ]
)
PROGRESS = T.StructType([T.StructField("max_ts", T.LongType()), T.StructField("max_seq", T.LongType())])


class JudgedReadings:
    """Rejects, statuses and late readings of every micro-batch; ``publish`` adds what a job makes of them."""

    def __init__(self, spark: SparkSession, out: str, window_s: int = lateness.WINDOW_S, lateness_s: int = lateness.ALLOWED_LATENESS_S):
        self.spark = spark
        self.out = out
        self.window_s = window_s
        self.lateness_s = lateness_s

    def _path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _log(self, name: str, schema: T.StructType) -> DataFrame:
        """All batches of an output; its columns are declared, since a batch may have no rows."""
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(self._path(name))

    def _before(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left in an output; nothing before the first."""
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self._path(name)}/batch_id={batch_id - 1}")

    def _without_repeats(self, lines: DataFrame, batch_id: int, carried_seq: int | None) -> DataFrame:
        """The lines that no earlier batch has applied.

        A line at or below the last ``seq`` is skipped only when an earlier
        batch wrote it; any other one came out of order and stops the query.
        """
        if carried_seq is None:
            return lines
        again = lines.where(F.col("seq") <= carried_seq)
        lowest = again.agg(F.min("seq")).first()[0]
        if lowest is None:
            return lines
        seqs = T.StructType([T.StructField("seq", T.LongType())])
        applied = self._log("status", seqs).unionByName(self._log("rejects", seqs))
        applied = applied.where((F.col("batch_id") < batch_id) & (F.col("seq") >= lowest))
        unknown = again.join(applied, "seq", "left_anti").first()
        if unknown is not None:
            raise OutOfOrderError(f"line {unknown['seq']} arrived after line {carried_seq}; land files in arrival order")
        return lines.where(F.col("seq") > carried_seq)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        carried_ts, carried_seq = self._before("progress", PROGRESS, batch_id).first() or (None, None)
        # Kept before repeats are looked for, so that the batch's files are read once.
        kept = parse_lines(batch.select("seq", "feed", "line")).persist()
        try:
            parsed = self._without_repeats(kept, batch_id, carried_seq)
            rejects = parsed.where(F.col("reason").isNotNull()).select("seq", "feed", "line", "reason")
            stage_batch(rejects.dropDuplicates(["seq"]), self._path("rejects"), batch_id)

            valid = parsed.where(F.col("reason").isNull()).select("seq", "id", "ts_s", "num")
            status = lateness.reading_status(valid, plan_blocks(valid, "seq"), carried_max=carried_ts)
            status = stage_batch(status, self._path("status"), batch_id)
            stage_batch(lateness.late_side_output(status), self._path("late"), batch_id)

            self.publish(status, batch_id, carried_ts)

            # Rejected lines count for seq too, so that their repeats are recognised.
            read_ts = F.max(F.when(F.col("reason").isNull(), F.col("ts_s")))
            stats = parsed.agg(read_ts.alias("max_ts"), F.max("seq").alias("max_seq")).select(
                F.greatest("max_ts", F.lit(carried_ts).cast("bigint")).alias("max_ts"),
                F.greatest("max_seq", F.lit(carried_seq).cast("bigint")).alias("max_seq"),
            )
            stage_batch(stats, self._path("progress"), batch_id)
        finally:
            kept.unpersist()

    def publish(self, status: DataFrame, batch_id: int, carried_ts: int | None) -> None:
        """Write what follows from a batch's statuses; ``carried_ts`` is the largest time before it."""


class SensorMinStream(JudgedReadings):
    def _open_from(self, carried_ts: int | None) -> int:
        """Earliest window start that can still accept readings after ``carried_ts``."""
        if carried_ts is None:
            return -(2**63)
        return max(carried_ts - lateness.OUT_OF_ORDER_S - self.lateness_s - self.window_s, -(2**63))

    def publish(self, status: DataFrame, batch_id: int, carried_ts: int | None) -> None:
        """Combine new readings with the windows still open, and log the windows that got any."""
        open_from = self._open_from(carried_ts)
        accepted = status.where(F.col("status") != lateness.TOO_LATE)
        before = self._before("open", MINIMA, batch_id).where(F.col("start_s") >= open_from)
        best = F.struct("num", "seq", "ts_s").alias("best")
        current = (
            accepted.select("id", "start_s", best, F.lit(True).alias("fresh"))
            .unionByName(before.select("id", "start_s", best, F.lit(False).alias("fresh")))
            .groupBy("id", "start_s")
            .agg(F.min("best").alias("best"), F.max("fresh").alias("fresh"))
            .select("id", "start_s", "best.num", "best.seq", "best.ts_s", "fresh")
        )
        current = stage_batch(current, self._path("open"), batch_id)
        stage_batch(current.where("fresh").drop("fresh"), self._path("minima"), batch_id)

    def minima(self) -> DataFrame:
        """Current minimum of every window: ``id, window_start, window_end, seq, ts_s, num``."""
        latest = latest_of(self._log("minima", MINIMA), ["id", "start_s"], ["num", "seq", "ts_s"])
        w = self.window_s
        return latest.select(
            "id",
            seconds_to_timestamp(F.col("start_s")).alias("window_start"),
            seconds_to_timestamp(F.try_add(F.col("start_s"), F.lit(w).cast("bigint"))).alias("window_end"),
            "seq",
            "ts_s",
            "num",
        )
