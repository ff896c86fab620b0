"""Alarms for sensors that fall silent, raised by event-time timers.

Two queries run in turn. ``SensorActivity`` judges each micro-batch of lines
against the watermark that every reading meets, and writes a few rows per sensor:
when it was heard last, and after which pauses it was heard again.
``silence_alarms`` reads those rows and sets a timer per sensor in Spark's state
store. The timer goes off once the time of all other sensors has moved on far
enough, so an alarm needs no further line of the silent sensor.

The rows of a batch are complete before the second query reads them, because it
only runs while the first one stands still. A pause that both begins and ends
within one batch never reaches a timer; the activity rows show it, so alarms do
not depend on how lines fall into batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.windows import seconds_to_timestamp, window_start_seconds
from eventide.operators import lateness
from eventide.operators.ordered import plan_blocks, running_aggregate
from eventide.streaming.runner import require_rocksdb_state, stage_batch
from eventide.streaming.sensor_min import JudgedReadings

MAX_SILENCE_S = 600
# Stands for "no reading yet" and "no watermark yet".
NEVER = -(2**63)
# Latest time, in epoch seconds, that a pandas timestamp holds.
LATEST_S = 9_223_372_036

ACTIVITY = T.StructType([T.StructField(name, T.IntegerType() if name == "id" else T.LongType()) for name in ("id", "batch", "before_s", "wm_s", "last_s")])
ALARMS = "id int, last_s bigint"


class SensorActivity(JudgedReadings):
    """Writes to ``activity`` what each micro-batch tells about pauses of its sensors.

    ``before_s`` is the latest accepted reading of the sensor earlier in the
    batch and ``wm_s`` the watermark when it was heard again; both are ``NEVER``
    where there is none. ``last_s`` is a reading's own time.
    """

    def __init__(self, spark: SparkSession, out: str, max_silence: int = MAX_SILENCE_S):
        super().__init__(spark, out)
        self.max_silence = max_silence

    def _stretches(self, accepted: DataFrame) -> DataFrame:
        """Readings of a sensor in one row while the watermark moves too little for a pause to end.

        An accepted reading is less than ``kept_s`` behind the watermark that it meets. So only
        the first reading of a stretch can end a pause; ``last_s`` is the latest time in it.
        """
        kept_s = lateness.WINDOW_S + lateness.ALLOWED_LATENESS_S
        short = self.max_silence <= kept_s
        stretch = F.col("seq") if short else window_start_seconds(F.col("wm_s"), self.max_silence - kept_s)
        return accepted.groupBy("id", stretch.alias("stretch")).agg(
            F.min("seq").alias("seq"), F.min_by("ts_s", "seq").alias("ts_s"), F.min_by("wm_s", "seq").alias("wm_s"), F.max("ts_s").alias("last_s")
        ).drop("stretch")

    def publish(self, status: DataFrame, batch_id: int, carried_ts: int | None) -> None:
        accepted = status.where(F.col("status") != lateness.TOO_LATE).select("seq", "id", "ts_s", "wm_s")
        stretches = stage_batch(self._stretches(accepted), self._path("stretches"), batch_id)
        heard = running_aggregate(
            stretches, "last_s", keys=["id"], order=["seq"], blocks=plan_blocks(stretches), func="max", out="before_s", include_current=False
        )
        never = F.lit(NEVER).cast("bigint")
        # A pause longer than BIGINT holds is one too.
        paused = F.coalesce(F.try_subtract("wm_s", "before_s") >= self.max_silence, F.col("wm_s") > F.col("before_s"))
        batch = F.lit(batch_id).cast("bigint").alias("batch")
        again = heard.where(F.col("before_s").isNull() | paused).select(
            "id", batch, F.coalesce("before_s", never).alias("before_s"), F.coalesce("wm_s", never).alias("wm_s"), F.col("ts_s").alias("last_s")
        )
        newest = stretches.groupBy("id").agg(F.max("last_s").alias("last_s")).select("id", batch, never.alias("before_s"), never.alias("wm_s"), "last_s")
        stage_batch(again.unionByName(newest), self._path("activity"), batch_id)


class SilenceAlarm(StatefulProcessor):
    """Per sensor: its latest reading, whether that raised an alarm, and a timer for it."""

    def __init__(self, max_silence: int, delay_s: int):
        self.max_silence = max_silence
        self.delay_s = delay_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("heard", "last_s bigint, raised boolean")

    def _timer_ms(self, last_s: int) -> int:
        """When Spark's watermark, ``delay_s`` behind, has passed the end of the silence allowed after ``last_s``."""
        due = min(last_s, LATEST_S) + self.max_silence + lateness.OUT_OF_ORDER_S - self.delay_s
        return max(due * 1000 - 1, 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        saved, raised = self.state.get() if self.state.exists() else (NEVER, False)
        last, alarms = saved, set()
        # A few rows per micro-batch of lines; several of those can have come since the last run.
        for _, batch in pd.concat(list(rows)).groupby("batch"):
            carried = last
            for before, wm, at in zip(batch["before_s"].tolist(), batch["wm_s"].tolist(), batch["last_s"].tolist()):
                heard = max(before, carried)
                if heard != NEVER and wm - heard >= self.max_silence:
                    alarms.add(heard)
                last = max(last, at)
        if raised:
            alarms.discard(saved)
        if last > saved:
            if saved != NEVER:
                self.handle.deleteTimer(self._timer_ms(saved))
            self.handle.registerTimer(self._timer_ms(last))
        self.state.update((last, last in alarms or (raised and last == saved)))
        if alarms:
            yield pd.DataFrame({"id": key[0], "last_s": sorted(alarms)})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, raised = self.state.get()
        if not raised:
            self.state.update((last, True))
            yield pd.DataFrame({"id": [key[0]], "last_s": [last]})

    def close(self) -> None:
        pass


def silence_alarms(spark: SparkSession, activity: str, max_silence: int = MAX_SILENCE_S) -> DataFrame:
    """Stream of ``id, last_s``: sensors that sent nothing usable for ``max_silence`` seconds after ``last_s``."""
    require_rocksdb_state(spark)
    # Spark drops rows behind its watermark. An accepted reading is never that far behind.
    delay_s = lateness.OUT_OF_ORDER_S + lateness.WINDOW_S + lateness.ALLOWED_LATENESS_S
    rows = spark.readStream.schema(ACTIVITY).option("recursiveFileLookup", "true").parquet(activity)
    time = seconds_to_timestamp(F.greatest(F.least("last_s", F.lit(LATEST_S)), F.lit(-LATEST_S)))
    timed = rows.withColumn("event_time", time).withWatermark("event_time", f"{delay_s} seconds")
    return timed.groupBy("id").transformWithStateInPandas(SilenceAlarm(max_silence, delay_s), ALARMS, "append", "EventTime")
