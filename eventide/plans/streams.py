"""Structured Streaming forms of the jobs.

Each function takes ``(spark, tables_dir)``, streams the table's files (a
table that grows by files landing in its folder), runs the query over
everything available now with a checkpoint under the shared folder, and
returns the final result read from the query's sink. Sinks are exactly-once:
file sinks commit through the checkpoint, and ``foreachBatch`` outputs are
written per batch id with overwrite, so a replayed batch rewrites the same
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.readings import parsed_reading
from eventide.operators import process, tokens, topics
from eventide.plans.sensors import STATUS_SQL
from eventide.plans.text import TOKENIZE_SQL
from eventide.session import new_run_dir
from eventide.sinks.kv import ChangeLogStore, decimal_text
from eventide.sources.tables import leading_file, read_table, stream_table
from eventide.streaming import closing, keyed, silence
from eventide.streaming import process as stream_process
from eventide.streaming.runner import latest_per_key, run_available, run_batches, saved_state, write_batch
from eventide.streaming.seen import first_arrivals
from eventide.streaming.sensor_min import SensorMinStream

# Only closing windows and alarms for silence set a watermark: Spark drops rows
# older than one, and files may land in any order. The state of other queries
# grows with the distinct keys, which RocksDB keeps on disk.


def _valid_readings(stream: DataFrame) -> DataFrame:
    parsed = stream.select("seq", parsed_reading(F.col("line")).alias("r")).where(F.col("r.reason").isNull())
    # Repeats go here, so that the keyed operators can tell a row out of order from one.
    return parsed.select("seq", "r.id", "r.ts_s", "r.num").dropDuplicates(["seq"])


def _run_file_sink(spark: SparkSession, result: DataFrame, job: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, job)
    run_available(result.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def _run_totals(rows: DataFrame, totals: keyed.RunningTotals, checkpoint: str) -> DataFrame:
    run_available(rows.writeStream.foreachBatch(totals.process), checkpoint)
    return totals.read(rows.sparkSession)


def rolling_sum_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per reading, its sensor's running total, carried from batch to batch.

    Files may land in any order: a late reading revises the totals after it.
    """
    run = run_dir or new_run_dir(spark, "rolling_sum_stream")
    parsed = stream_table(spark, tables_dir, "sensor_lines").select("seq", parsed_reading(F.col("line")).alias("r"))
    readings = first_arrivals(parsed.where(F.col("r.reason").isNull()).select("seq", "r.id", "r.num"))
    totals = keyed.RunningTotals(f"{run}/out", key="id", order=["seq"], name="num_sum", value="num")
    return _run_totals(readings, totals, f"{run}/checkpoint").select("seq", "id", "num", "num_sum")


def _running_count_stream(spark: SparkSession, tables_dir: str, key: str, run: str) -> DataFrame:
    lines = stream_table(spark, tables_dir, "text_lines").select("seq", key)
    totals = keyed.RunningTotals(f"{run}/out", key=key, order=["seq"], name="cnt")
    rows = _run_totals(lines, totals, f"{run}/checkpoint").select("seq", key, "cnt")
    run_available(totals.counters(spark, lines.schema[key]).writeStream.outputMode("update").format("noop"), f"{run}/counters")
    return rows


def keyed_running_count_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per line, how many rows with that exact line arrived so far.

    The newest counters stay in the state store, where ``saved_counters`` finds them.
    """
    return _running_count_stream(spark, tables_dir, "line", run_dir or new_run_dir(spark, "keyed_running_count_stream"))


def partition_running_count_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per subtask (``part_id``), how many rows it has seen so far, restored after restarts."""
    return _running_count_stream(spark, tables_dir, "part_id", run_dir or new_run_dir(spark, "partition_running_count_stream"))


def count_window_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Full groups of ten occurrences per word; open groups go on in the next batch."""
    run = run_dir or new_run_dir(spark, "count_window_stream")
    words = tokens.tokenize(stream_table(spark, tables_dir, "text_lines")).select("seq", "pos", "word")
    totals = keyed.RunningTotals(f"{run}/out", key="word", order=["seq", "pos"], name="cnt")
    return tokens.full_groups(_run_totals(words, totals, f"{run}/checkpoint"))


def topic_source_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every record of every declared topic from the earliest offset, as text, once each."""
    records = stream_table(spark, tables_dir, "topic_records")
    declared = read_table(spark, tables_dir, "topic_layout").select("topic")
    once = records.join(declared, "topic", "left_semi").dropDuplicates(topics.RECORD_KEY)
    result = topics.decode_records(once).select(*topics.RECORD_KEY, "msg_key", "msg_value", "produced_at")
    return _run_file_sink(spark, result, "topic_source_stream", run_dir)


def _run_update_totals(spark: SparkSession, totals: DataFrame, run: str, handle, max_batches: int | None = None) -> None:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(each_batch), f"{run}/checkpoint", max_batches)


def token_count_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Token totals updated per micro-batch; the final totals equal the batch count."""
    run = run_dir or new_run_dir(spark, "token_count_stream")
    words = tokens.tokenize(stream_table(spark, tables_dir, "text_lines"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    _run_update_totals(spark, totals, run, lambda b, i: write_batch(b, f"{run}/totals", i))
    return latest_per_key(spark, f"{run}/totals", ["word"], ["cnt"])


def source_count_upsert_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Token totals upserted into the key-value store after every micro-batch."""
    run = run_dir or new_run_dir(spark, "source_count_upsert_stream")
    store = ChangeLogStore(spark, read_table(spark, tables_dir, "kv_entries"), f"{run}/changes")
    words = tokens.tokenize(stream_table(spark, tables_dir, "text_lines"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch.select(F.col("word").alias("kv_key"), decimal_text(F.col("cnt")).alias("kv_value")), batch_id)

    _run_update_totals(spark, totals, run, upsert)
    return store.read()


def topic_latest_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The newest value per topic, partition and message key, without deleted keys.

    Records count by ``log_offset`` whatever order they arrive in; a newest
    record without a value deletes its key until a newer one brings it back.
    """
    run = run_dir or new_run_dir(spark, "topic_latest_stream")
    records = stream_table(spark, tables_dir, "topic_records").where(F.col("msg_key").isNotNull())
    key, value = ["topic", "part_no", "msg_key"], ["log_offset", "msg_value", "produced_at"]
    newest = topics.decode_records(records).groupBy(*key).agg(F.max(F.struct(*value)).alias("newest")).select(*key, "newest.*")
    _run_update_totals(spark, newest, run, lambda b, i: write_batch(b, f"{run}/newest", i))
    return latest_per_key(spark, f"{run}/newest", key, value).where(F.col("msg_value").isNotNull())


def tumbling_sum_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per word and 10 s event-time window, totals updated per micro-batch."""
    run = run_dir or new_run_dir(spark, "tumbling_sum_stream")
    lines = stream_table(spark, tables_dir, "text_lines").where(F.col("event_time").isNotNull())
    words = tokens.tokenize(lines, keep=("seq", "event_time"))
    win = F.window("event_time", "10 seconds")
    totals = words.groupBy("word", win.alias("w")).agg(F.count(F.lit(1)).alias("cnt")).select(
        "word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"
    )
    _run_update_totals(spark, totals, run, lambda b, i: write_batch(b, f"{run}/totals", i))
    return latest_per_key(spark, f"{run}/totals", ["word", "window_start", "window_end"], ["cnt"])


def saved_counters(spark: SparkSession, run_dir: str) -> DataFrame:
    """Each line's newest counter, as ``keyed_running_count_stream`` saved it under ``run_dir``.

    Reads the state of the stopped stream and leaves it as it is.
    """
    return saved_state(spark, f"{run_dir}/counters", ["line"], "cnt")


def restartable_count(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lines received per feed, each arrival counted once: stops after a micro-batch and resumes.

    Each micro-batch writes what it adds. The first one reads a single file, so
    that a table of several files is read in two runs.
    """
    run = run_dir or new_run_dir(spark, "restartable_count")
    for files, batches in ((1, 1), (None, None)):
        lines = first_arrivals(stream_table(spark, tables_dir, "sensor_lines", files).select("seq", "feed"))

        def add(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch.groupBy("feed").agg(F.count(F.lit(1)).alias("lines")), f"{run}/counts", batch_id)

        run_batches(lines, add, f"{run}/checkpoint", batches)
    return spark.read.parquet(f"{run}/counts").groupBy("feed").agg(F.sum("lines").alias("lines"))


def sensor_min_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The sensor-minimum job as a stream: statuses, rejects, late side output, corrected minima."""
    run = run_dir or new_run_dir(spark, "sensor_min_stream")
    job = SensorMinStream(spark, f"{run}/out")
    lines = stream_table(spark, tables_dir, "sensor_lines")
    run_available(lines.writeStream.foreachBatch(job.process), f"{run}/checkpoint")
    return job.minima()


RESTARTABLE_COUNT_SQL = "SELECT feed, count(DISTINCT seq) AS lines FROM sensor_lines GROUP BY feed"


def keyed_process_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The keyed callback on a stream: readings that rise above their sensor's previous one."""
    readings = _valid_readings(stream_table(spark, tables_dir, "sensor_lines")).withColumn(
        "ts_ms", F.col("ts_s") * 1000
    )
    result = stream_process.process_keyed_stream(
        readings, process.rise_alert, ["id"], "seq", process.RISE_SCHEMA, time_ms="ts_ms"
    )
    return _run_file_sink(spark, result, "keyed_process_stream", run_dir)


def silence_alarm_stream(
    spark: SparkSession, tables_dir: str, run_dir: str | None = None, max_silence: int = silence.MAX_SILENCE_S
) -> DataFrame:
    """Alarms for sensors that sent nothing usable for ``max_silence`` seconds: ``id, last_s``.

    The alarms known so far come out after the file with the earliest lines; then
    the stream resumes from its checkpoint and goes on to the end of its input.
    Files that are there together may have been written in any order.
    """
    run = run_dir or new_run_dir(spark, "silence_alarm_stream")
    activity = silence.SensorActivity(spark, f"{run}/readings", max_silence)
    for file_name in dict.fromkeys((leading_file(spark, tables_dir, "sensor_lines"), None)):
        lines = stream_table(spark, tables_dir, "sensor_lines", file_name=file_name)
        run_batches(lines, activity.process, f"{run}/checkpoint")
        alarms = silence.silence_alarms(spark, f"{run}/readings/activity", max_silence)
        run_available(alarms.writeStream.format("parquet").option("path", f"{run}/alarms"), f"{run}/timers")
    return spark.read.parquet(f"{run}/alarms")


def window_close_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None, finish: bool = True) -> DataFrame:
    """One final total per token and 10 s window, written when the window closes.

    Rows that come later than 15 s after their window are in ``rows/late`` under
    ``run_dir``. With ``finish=False`` the windows still open stay so, and the
    next run with the same ``run_dir`` goes on with them.
    """
    run = run_dir or new_run_dir(spark, "window_close_stream")
    rows = closing.PunctualRows(spark, f"{run}/rows")
    run_available(stream_table(spark, tables_dir, "text_lines").writeStream.foreachBatch(rows.process), f"{run}/checkpoint")
    if finish:
        rows.finish()
    totals = closing.final_totals(spark, f"{run}/rows/on_time")
    run_available(totals.writeStream.format("parquet").option("path", f"{run}/totals"), f"{run}/windows")
    return spark.read.parquet(f"{run}/totals")


SILENCE_ALARM_STREAM_SQL = f"""
WITH s AS ({STATUS_SQL}),
heard AS (SELECT id, wm_s, max(ts_s) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_s
          FROM s WHERE status <> 'too_late'
          UNION ALL
          SELECT id, (SELECT max(ts_s) - 15 FROM s), max(ts_s) FROM s WHERE status <> 'too_late' GROUP BY id)
SELECT DISTINCT id, last_s FROM heard WHERE last_s + 600 <= wm_s
"""

WINDOW_CLOSE_STREAM_SQL = f"""
WITH met AS (SELECT seq, time_bucket(INTERVAL 10 SECOND, event_time::TIMESTAMP, TIMESTAMP '1970-01-01') AS window_start,
                    max(event_time::TIMESTAMP) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 SECOND AS wm
             FROM text_lines WHERE event_time IS NOT NULL)
SELECT word, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS cnt
FROM ({TOKENIZE_SQL}) JOIN met USING (seq)
WHERE wm IS NULL OR wm < window_start + INTERVAL 10 SECOND
GROUP BY word, window_start
"""
