"""Sensor-reading jobs over the ``sensor_lines`` table.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
``sensor_min_job`` is the full job: it parses and validates every line,
quarantines invalid ones, judges each reading against the global watermark,
writes the per-sensor window minima and sends too-late readings to a side
output. The other functions expose its stages one by one.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their names); tests run them on DuckDB and
compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.functions.readings import parsed_reading
from eventide.operators import hooks, keyed, lateness, process, readings, rollups
from eventide.operators.ordered import SeqBlocks, arranged, plan_blocks, running_aggregate
from eventide.session import new_run_dir
from eventide.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_lines")


def _blocks(df: DataFrame) -> SeqBlocks:
    return plan_blocks(df.select("seq"), "seq")


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings ``seq, id, ts_s, num``, one per arrival with a valid line."""
    return readings.parse_readings(_lines(spark, tables_dir))


def reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of invalid lines: ``seq, feed, line, reason``."""
    return readings.reading_rejects(_lines(spark, tables_dir))


def replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per arrival: ``seq, feed, arrived_at, line``."""
    return readings.replay_dedup(_lines(spark, tables_dir)).select("seq", "feed", "arrived_at", "line")


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with ``event_time`` and ``event_ms`` from their epoch seconds."""
    return readings.assign_event_time(readings.parse_readings(_lines(spark, tables_dir)))


def bounded_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the watermark 15 s behind the largest earlier event time."""
    lines = _lines(spark, tables_dir)
    return lateness.bounded_watermark(readings.valid_readings(lines), _blocks(lines))


def ascending_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the ascending-time watermark and an out-of-order flag."""
    lines = _lines(spark, tables_dir)
    return lateness.ascending_watermark(readings.valid_readings(lines), _blocks(lines))


def _written_readings(lines: DataFrame, job: str) -> DataFrame:
    path = f"{new_run_dir(lines.sparkSession, job)}/readings"
    valid = readings.valid_readings(lines)
    valid.write.parquet(path)
    return lines.sparkSession.read.schema(valid.schema).parquet(path)


def _status(lines: DataFrame, blocks: SeqBlocks | None = None) -> DataFrame:
    """Statuses computed from a written table of the parsed readings, so that lines are parsed once."""
    valid = _written_readings(lines, "reading_status")
    return lateness.reading_status(valid, blocks or _blocks(valid), materialize=False)


def _written_status(lines: DataFrame, blocks: SeqBlocks, out: str) -> DataFrame:
    status = _status(lines, blocks)
    status.write.parquet(f"{out}/status")
    return lines.sparkSession.read.schema(status.schema).parquet(f"{out}/status")


def reading_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading judged on time, late but accepted, or too late."""
    return _status(_lines(spark, tables_dir)).drop("start_s")


def window_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest reading per sensor per 15 s window, over all readings."""
    return lateness.window_minima(readings.valid_readings(_lines(spark, tables_dir)))


def allowed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every firing: one on-time firing per window, then one per accepted late reading."""
    lines = _lines(spark, tables_dir)
    blocks = _blocks(lines)
    return lateness.firings(_written_status(lines, blocks, new_run_dir(spark, "allowed_lateness")), blocks)


def late_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived after their window expired."""
    return lateness.late_side_output(_status(_lines(spark, tables_dir)))


def lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: counts of on-time, late-accepted and too-late readings."""
    return lateness.lateness_report(_status(_lines(spark, tables_dir)))


def late_repair_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair published minima with the readings that came too late for them.

    Writes the minima of all windows to ``minima`` under ``out_dir`` and
    returns what each affected window held before and after.
    """
    out = out_dir or new_run_dir(spark, "late_repair_job")
    windows = lateness.repaired_windows(_status(_lines(spark, tables_dir)))
    windows.write.parquet(f"{out}/windows")
    windows = spark.read.schema(windows.schema).parquet(f"{out}/windows")
    lateness.repaired_minima(windows).write.parquet(f"{out}/minima")
    return lateness.repair_report(windows)


def sensor_gap_job(spark: SparkSession, tables_dir: str, max_silence: int = 600) -> DataFrame:
    """Stretches of over ``max_silence`` seconds in which a sensor sent nothing usable."""
    out = new_run_dir(spark, "sensor_gap_job")
    spans = lateness.active_spans(_status(_lines(spark, tables_dir)), max_silence)
    spans.write.parquet(f"{out}/spans")
    return lateness.silences(spark.read.schema(spans.schema).parquet(f"{out}/spans"), max_silence)


def lateness_plan_job(
    spark: SparkSession, tables_dir: str, delays: Sequence[int] = (0, 5, 15, 30, 60), latenesses: Sequence[int] = (0, 60, 300)
) -> DataFrame:
    """How many readings would be on time, accepted late or lost under each pair of settings."""
    valid = _written_readings(_lines(spark, tables_dir), "lateness_plan_job")
    return lateness.plan_lateness(lateness.with_max_before(valid, _blocks(valid), materialize=False), delays, latenesses)


def late_file_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in one feed after another and correct the running totals published before it.

    After each feed all totals are written anew to ``totals/step=N`` under
    ``out_dir``, beside the value ``published`` so far. Returns per feed its
    readings and how many earlier totals it revised.
    """
    out = out_dir or new_run_dir(spark, "late_file_job")
    lines = _lines(spark, tables_dir)
    names = [row["feed"] for row in lines.select("feed").distinct().orderBy("feed").collect()]
    feeds = spark.createDataFrame(list(enumerate(names)), "step int, feed string")
    if not names:
        return feeds.select("feed", F.lit(0).cast("bigint").alias("readings"), F.lit(0).cast("bigint").alias("revised"))
    parsed = readings.parse_lines(lines.select("seq", "feed", "line")).where("id IS NOT NULL")
    arrived = parsed.join(F.broadcast(feeds), "feed").select("step", "seq", "id", "num")
    # Large blocks: most sensors have few readings, and each of their blocks costs a total after every feed.
    blocks = plan_blocks(lines.select("seq"), "seq", rows_per_block=1 << 20)
    arrived = arranged(arrived, keys=["id"], order=["seq"], blocks=blocks, distinct_on=["seq"])
    changes = []
    try:
        for step in range(len(names)):
            num, earlier = F.col("num").cast("bigint"), F.col("step") < step
            sums = {"published": F.when(earlier, num), "num_sum": num}
            received = arrived.where(F.col("step") <= step)
            current = running_aggregate(received, sums, keys=["id"], order=["seq"], blocks=blocks, placed=True)
            published = F.when(earlier, F.col("published")).alias("published")
            # Counted while the totals are written, so that no feed's totals are read again.
            changed = Observation()
            current.select("seq", "id", "num", published, "num_sum").observe(
                changed,
                F.count_if(F.col("published").isNull()).alias("readings"),
                F.count_if(F.col("published") != F.col("num_sum")).alias("revised"),
            ).write.parquet(f"{out}/totals/step={step}")
            changes.append((names[step], changed.get["readings"], changed.get["revised"]))
    finally:
        arrived.unpersist()
    return spark.createDataFrame(changes, "feed string, readings bigint, revised bigint")


def reading_rollup_job(spark: SparkSession, tables_dir: str, span_s: int = 3600, out_dir: str | None = None) -> DataFrame:
    """Readings, sensors and value quantiles per hour, merged from stored ten-second summaries.

    The summaries go to ``summaries`` under ``out_dir``;
    ``operators.rollups.merge_summaries`` turns them into any longer span.
    """
    out = out_dir or new_run_dir(spark, "reading_rollup_job")
    summaries = rollups.summarize(readings.parse_readings(_lines(spark, tables_dir)))
    summaries.write.parquet(f"{out}/summaries")
    return rollups.merge_summaries(spark.read.schema(summaries.schema).parquet(f"{out}/summaries"), span_s)


def window_all(spark: SparkSession, tables_dir: str, size_s: int = 10) -> DataFrame:
    """Readings count and value total per window, all sensors together."""
    return lateness.window_all(readings.parse_readings(_lines(spark, tables_dir)), size_s)


def sensor_min_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sensor-minimum job, end to end, with its outputs written as tables.

    Under ``out_dir`` (a new folder under the shared checkpoint folder when
    not given; existing outputs there are never replaced) it writes:

    * ``parsed``: every line parsed once, narrow (the raw line is kept only
      for invalid lines); later stages read this instead of the raw table;
    * ``rejects``: quarantined invalid lines with their reason;
    * ``status``: every accepted or rejected reading with its watermark;
    * ``minima``: the lowest accepted reading per sensor and window;
    * ``late``: the too-late side output.

    Returns the written minima.
    """
    out = out_dir or new_run_dir(spark, "sensor_min_job")
    parsed = readings.parse_lines(_lines(spark, tables_dir)).select(
        "seq",
        "id",
        "ts_s",
        "num",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("feed")).alias("feed"),
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )
    parsed.write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")

    parsed.where(F.col("reason").isNotNull()).select("seq", "feed", "line", "reason").dropDuplicates(
        ["seq"]
    ).write.parquet(f"{out}/rejects")

    valid = parsed.where(F.col("reason").isNull()).select("seq", "id", "ts_s", "num")
    status = lateness.reading_status(valid, _blocks(parsed), materialize=False)
    status.write.parquet(f"{out}/status")
    status = spark.read.parquet(f"{out}/status")

    lateness.accepted_minima(status).write.parquet(f"{out}/minima")
    lateness.late_side_output(status).write.parquet(f"{out}/late")
    return spark.read.parquet(f"{out}/minima")


# --- SQL statements of the same results ------------------------------------

# One row per arrival with its parse: fields cut at commas, trailing empty
# fields dropped, integers written [+-]?[0-9]+ that fit their type.
PARSED_LINES_SQL = """
WITH arrivals AS (
  SELECT DISTINCT seq, feed, line FROM sensor_lines
), cut AS (
  SELECT seq, feed, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM arrivals
)
SELECT seq, feed, line,
  CASE
    WHEN len(f) < 3 THEN 'missing_field'
    WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+')
              AND regexp_full_match(f[2], '[+-]?[0-9]+')
              AND regexp_full_match(f[3], '[+-]?[0-9]+')) THEN 'not_integer'
    WHEN TRY_CAST(f[1] AS INTEGER) IS NULL OR TRY_CAST(f[2] AS BIGINT) IS NULL
         OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'overflow'
  END AS reason,
  CASE WHEN len(f) >= 3 THEN TRY_CAST(f[1] AS INTEGER) END AS id,
  CASE WHEN len(f) >= 3 THEN TRY_CAST(f[2] AS BIGINT) END AS ts_s,
  CASE WHEN len(f) >= 3 THEN TRY_CAST(f[3] AS INTEGER) END AS num
FROM cut
"""

PARSE_READINGS_SQL = f"""
SELECT seq, id, ts_s, num FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""

READING_REJECTS_SQL = f"""
SELECT seq, feed, line, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

REPLAY_DEDUP_SQL = """
SELECT DISTINCT seq, feed, arrived_at, line FROM sensor_lines
"""

ASSIGN_EVENT_TIME_SQL = f"""
SELECT seq, id, ts_s, num, make_timestamp(ts_s * 1000000) AS event_time, ts_s * 1000 AS event_ms
FROM ({PARSE_READINGS_SQL})
"""

_MAX_BEFORE = "max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

BOUNDED_WATERMARK_SQL = f"""
SELECT seq, ts_s, {_MAX_BEFORE} * 1000 - 15000 AS wm_ms FROM ({PARSE_READINGS_SQL})
"""

ASCENDING_WATERMARK_SQL = f"""
SELECT seq, ts_s, {_MAX_BEFORE} * 1000 - 1 AS wm_ms,
       coalesce(ts_s < {_MAX_BEFORE}, false) AS out_of_order
FROM ({PARSE_READINGS_SQL})
"""

# Readings with watermark (seconds), window start and status; 15 s bound,
# 15 s windows, 60 s allowed lateness.
STATUS_SQL = f"""
WITH w AS (
  SELECT seq, id, ts_s, num, {_MAX_BEFORE} - 15 AS wm_s,
         ts_s - ((ts_s % 15) + 15) % 15 AS start_s
  FROM ({PARSE_READINGS_SQL})
)
SELECT seq, id, ts_s, num, wm_s, start_s,
  make_timestamp(start_s * 1000000) AS window_start,
  make_timestamp((start_s + 15) * 1000000) AS window_end,
  CASE WHEN wm_s IS NULL OR wm_s < start_s + 15 THEN 'on_time'
       WHEN wm_s < start_s + 15 + 60 THEN 'late_accepted'
       ELSE 'too_late' END AS status
FROM w
"""

READING_STATUS_SQL = f"""
SELECT seq, id, ts_s, num, wm_s, window_start, window_end, status FROM ({STATUS_SQL})
"""

WINDOW_MIN_BY_SQL = f"""
SELECT id, make_timestamp(start_s * 1000000) AS window_start,
       make_timestamp((start_s + 15) * 1000000) AS window_end,
       arg_min(seq, (num, seq)) AS seq, arg_min(ts_s, (num, seq)) AS ts_s, min(num) AS num
FROM (SELECT *, ts_s - ((ts_s % 15) + 15) % 15 AS start_s FROM ({PARSE_READINGS_SQL}))
GROUP BY id, start_s
"""

SENSOR_MIN_JOB_SQL = f"""
SELECT id, window_start, window_end,
       arg_min(seq, (num, seq)) AS seq, arg_min(ts_s, (num, seq)) AS ts_s, min(num) AS num
FROM ({STATUS_SQL}) WHERE status <> 'too_late'
GROUP BY id, window_start, window_end
"""

ALLOWED_LATENESS_SQL = f"""
WITH s AS ({STATUS_SQL}),
on_time AS (
  SELECT id, window_start, window_end, CAST(NULL AS BIGINT) AS fired_by,
         arg_min(seq, (num, seq)) AS seq, arg_min(ts_s, (num, seq)) AS ts_s, min(num) AS num
  FROM s WHERE status = 'on_time' GROUP BY id, window_start, window_end
),
late AS (
  SELECT l.id, l.window_start, l.window_end, l.seq AS fired_by,
         arg_min(a.seq, (a.num, a.seq)) AS seq, arg_min(a.ts_s, (a.num, a.seq)) AS ts_s,
         min(a.num) AS num
  FROM s l JOIN s a ON a.id = l.id AND a.start_s = l.start_s AND a.seq <= l.seq
  WHERE l.status = 'late_accepted' AND a.status <> 'too_late'
  GROUP BY l.id, l.window_start, l.window_end, l.seq
)
SELECT * FROM on_time UNION ALL SELECT * FROM late
"""

LATE_SIDE_OUTPUT_SQL = f"""
SELECT seq, id, ts_s, num, wm_s FROM ({STATUS_SQL}) WHERE status = 'too_late'
"""

LATENESS_REPORT_SQL = f"""
SELECT id, count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE status = 'too_late') AS too_late
FROM ({STATUS_SQL}) GROUP BY id
"""

LATE_REPAIR_JOB_SQL = f"""
SELECT id, window_start, window_end, count(*) FILTER (status = 'too_late') AS too_late,
       min(num) FILTER (status <> 'too_late') AS old_num, min(num) AS new_num
FROM ({STATUS_SQL}) GROUP BY id, window_start, window_end HAVING too_late > 0
"""

SENSOR_GAP_JOB_SQL = f"""
WITH moments AS (SELECT DISTINCT id, ts_s FROM ({STATUS_SQL}) WHERE status <> 'too_late'),
next AS (SELECT id, ts_s AS from_s, lead(ts_s) OVER (PARTITION BY id ORDER BY ts_s) AS to_s FROM moments)
SELECT id, from_s, to_s FROM next WHERE coalesce(to_s, (SELECT max(ts_s) FROM moments)) - from_s > 600
"""

WINDOW_ALL_SQL = f"""
SELECT make_timestamp(start_s * 1000000) AS window_start,
       make_timestamp((start_s + 10) * 1000000) AS window_end,
       count(*) AS readings, CAST(sum(num) AS BIGINT) AS num_sum
FROM (SELECT *, ts_s - ((ts_s % 10) + 10) % 10 AS start_s FROM ({PARSE_READINGS_SQL}))
GROUP BY start_s
"""


def rolling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reading, the 64-bit total of its sensor's values so far."""
    lines = _lines(spark, tables_dir)
    return keyed.rolling_sum(readings.valid_readings(lines), _blocks(lines))


def udf_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading parser applied as a caller's one-in, one-out function."""
    mapped = hooks.map_column(_lines(spark, tables_dir), parsed_reading, "line", "r")
    return (
        mapped.where(F.col("r.reason").isNull())
        .select("seq", "r.id", "r.ts_s", "r.num")
        .dropDuplicates(["seq"])
    )


def keyed_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A keyed callback per sensor: readings that rise above the sensor's previous one."""
    valid = readings.parse_readings(_lines(spark, tables_dir)).withColumn("ts_ms", F.col("ts_s") * 1000)
    return process.process_keyed(valid, process.rise_alert, ["id"], ["seq"], process.RISE_SCHEMA, time_ms="ts_ms")


ROLLING_SUM_SQL = f"""
SELECT seq, id, num, CAST(sum(num) OVER (PARTITION BY id ORDER BY seq) AS BIGINT) AS num_sum
FROM ({PARSE_READINGS_SQL})
"""

KEYED_PROCESS_SQL = f"""
SELECT id, seq, ts_s, prev_num, num FROM (
  SELECT id, seq, ts_s, num, lag(num) OVER (PARTITION BY id ORDER BY seq) AS prev_num
  FROM ({PARSE_READINGS_SQL}))
WHERE num > prev_num
"""

LATENESS_PLAN_JOB_SQL = f"""
WITH met AS (SELECT {_MAX_BEFORE} AS before, ts_s - ((ts_s % 15) + 15) % 15 + 15 AS end_s FROM ({PARSE_READINGS_SQL})),
pairs AS (SELECT CAST(d AS INTEGER) AS delay_s, CAST(l AS INTEGER) AS lateness_s
          FROM (SELECT unnest([0, 5, 15, 30, 60]) AS d), (SELECT unnest([0, 60, 300]) AS l))
SELECT delay_s, lateness_s,
  count(*) FILTER (before IS NULL OR before - delay_s < end_s) AS on_time,
  count(*) FILTER (before - delay_s >= end_s AND before - delay_s < end_s + lateness_s) AS late_accepted,
  count(*) FILTER (before - delay_s >= end_s + lateness_s) AS too_late
FROM pairs, met GROUP BY delay_s, lateness_s
"""

LATE_FILE_JOB_SQL = f"""
WITH r AS (SELECT feed, seq, id, num FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL),
feeds AS (SELECT DISTINCT feed FROM sensor_lines),
changed AS (
  SELECT f.feed, r.feed AS own,
         sum(CASE WHEN r.feed = f.feed THEN r.num ELSE 0 END) OVER (PARTITION BY f.feed, r.id ORDER BY r.seq) AS change
  FROM feeds f JOIN r ON r.feed <= f.feed)
SELECT f.feed, count(*) FILTER (own = f.feed) AS readings, count(*) FILTER (own <> f.feed AND change <> 0) AS revised
FROM feeds f LEFT JOIN changed USING (feed) GROUP BY f.feed
"""
