"""Message-topic and key-value jobs over ``topic_records``, ``outbox``,
``topic_layout``, ``reader_positions`` and ``kv_entries``.

Every public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that write (topic logs, commits, key-value changes, printed output)
write under a new folder in the shared checkpoint folder unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.placement import key_partition
from eventide.functions.readings import format_reading, parsed_reading
from eventide.functions.windows import seconds_to_timestamp, window_start_seconds
from eventide.functions.codecs import encode_utf8
from eventide.operators import lateness, tokens, topics
from eventide.operators.ordered import plan_blocks, running_aggregate
from eventide.operators.readings import parse_readings
from eventide.session import new_run_dir
from eventide.sinks.console import print_rows
from eventide.sinks.kv import ChangeLogStore, decimal_text
from eventide.sinks.topics import Partitioner, TopicWriter, first_partition, producer_partition
from eventide.sources.tables import READER_POSITIONS, read_table

SENSOR_TOPIC = "sensor-readings"
TEXT_TOPIC = "text-lines"
DASHBOARD_GROUP = "grp-dashboard"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def topic_records_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with text key and value and whether the value round-trips."""
    return topics.decode_with_check(topics.distinct_records(_t(spark, tables_dir, "topic_records")))


def _request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.request_status(_t(spark, tables_dir, "outbox"), _t(spark, tables_dir, "topic_layout"))


def outbox_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot be sent: ``request_id, topic, part_no, reason``."""
    return topics.outbox_rejects(_request_status(spark, tables_dir))


def topic_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each valid request is placed: ``request_id, topic, part_no, route``."""
    valid = topics.valid_requests(_request_status(spark, tables_dir))
    return topics.route(valid).select("request_id", "topic", "part_no", "route")


def topic_sink(spark: SparkSession, tables_dir: str, writer: TopicWriter | None = None) -> DataFrame:
    """Write every valid request once to its topic; return the records handed over."""
    records = topics.sink_records(topics.valid_requests(_request_status(spark, tables_dir)))
    writer = writer or TopicWriter(path=f"{new_run_dir(spark, 'topic_sink')}/log")
    writer.write(records, _t(spark, tables_dir, "topic_layout"))
    return records


def topic_produce_job(spark: SparkSession, tables_dir: str, writer: TopicWriter | None = None) -> DataFrame:
    """Send the outbox: quarantine invalid requests, write valid ones, report per topic.

    The delivery report (``topic, delivered``) is what the write itself
    counted, one counter per declared topic.
    """
    out = new_run_dir(spark, "topic_produce_job")
    status = _request_status(spark, tables_dir)
    status.write.parquet(f"{out}/requests")
    status = spark.read.parquet(f"{out}/requests")
    topics.outbox_rejects(status).write.parquet(f"{out}/rejects")
    records = topics.sink_records(topics.valid_requests(status))
    delivered = (writer or TopicWriter(path=f"{out}/log")).deliver(records, _t(spark, tables_dir, "topic_layout"))
    return spark.createDataFrame([(topic, n) for topic, n in delivered.items() if n > 0], "topic string, delivered bigint")


def udf_partitioner(
    spark: SparkSession, tables_dir: str, partitioner: Partitioner = first_partition, writer: TopicWriter | None = None
) -> DataFrame:
    """Send valid requests to the partitions that a caller's ``partitioner`` names.

    It decides for every request without a pinned partition. The choices are
    written once and records are sent from there, so that the returned
    ``request_id, topic, part_no`` are where the records went.
    """
    out = new_run_dir(spark, "udf_partitioner")
    valid = topics.valid_requests(_request_status(spark, tables_dir))
    chosen = partitioner(F.col("topic"), F.col("msg_key"), F.col("msg_value"), F.col("part_count"))
    placed = valid.withColumn("part_no", F.coalesce("part_no", chosen).cast("int"))
    placed.write.parquet(f"{out}/placed")
    placed = spark.read.schema(placed.schema).parquet(f"{out}/placed")
    (writer or TopicWriter(path=f"{out}/log")).write(topics.sink_records(placed))
    return placed.select("request_id", "topic", "part_no")


def key_placement(spark: SparkSession, tables_dir: str, writer: TopicWriter | None = None) -> DataFrame:
    """Send valid requests to the partitions where the topics' producers put the same keys.

    Returns ``request_id, topic, part_no``; ``part_no`` is null for records
    without a key or a pinned partition, which the writer spreads.
    """
    return udf_partitioner(spark, tables_dir, producer_partition, writer)


def topic_repartition_job(
    spark: SparkSession, tables_dir: str, topic: str = SENSOR_TOPIC, new_count: int = 12, out_dir: str | None = None
) -> DataFrame:
    """Move a topic to ``new_count`` partitions, each key to where producers will put it from now on.

    Writes every record to ``log`` under ``out_dir`` with its new partition and
    offset and with its key, value and time unchanged. Returns old and new positions.
    """
    out = out_dir or new_run_dir(spark, "topic_repartition_job")
    records = topics.distinct_records(_t(spark, tables_dir, "topic_records").where(F.col("topic") == topic))
    moved = records.select(
        "topic",
        F.coalesce(key_partition(F.col("msg_key"), F.lit(new_count)), F.pmod("part_no", F.lit(new_count))).alias("part_no"),
        F.col("part_no").alias("old_part"), F.col("log_offset").alias("old_offset"), "msg_key", "msg_value", "produced_at",
    )
    moved.write.parquet(f"{out}/moved")
    moved = spark.read.schema(moved.schema).parquet(f"{out}/moved")
    placed = running_aggregate(
        moved, F.lit(1).cast("bigint"), keys=["part_no"], order=["old_offset", "old_part"],
        blocks=plan_blocks(moved, "old_offset"), out="log_offset",
    ).withColumn("log_offset", F.col("log_offset") - 1)
    placed.write.parquet(f"{out}/log")
    return spark.read.schema(placed.schema).parquet(f"{out}/log").select("old_part", "old_offset", "part_no", F.col("log_offset").alias("new_offset"))


def reading_publish(spark: SparkSession, tables_dir: str, writer: TopicWriter | None = None) -> DataFrame:
    """Publish each valid reading to the sensor topic, keyed by sensor id.

    The readings are written once, so that the topic and the returned records do
    not both parse all lines.
    """
    run = new_run_dir(spark, "reading_publish")
    readings = parse_readings(_t(spark, tables_dir, "sensor_lines"))
    readings.write.parquet(f"{run}/readings")
    readings = spark.read.schema(readings.schema).parquet(f"{run}/readings")
    records = readings.select(
        F.lit(SENSOR_TOPIC).alias("topic"),
        F.lit(None).cast("int").alias("part_no"),
        encode_utf8(F.col("id").cast("string")).alias("msg_key"),
        encode_utf8(format_reading(F.col("id"), F.col("ts_s"), F.col("num"))).alias("msg_value"),
    )
    (writer or TopicWriter(path=f"{run}/log")).write(
        records, _t(spark, tables_dir, "topic_layout")
    )
    return records


def _topic_values(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    records = _t(spark, tables_dir, "topic_records").where(F.col("topic") == topic)
    return topics.decode_records(records)


def topic_sensor_window_min(spark: SparkSession, tables_dir: str, window_s: int = 15) -> DataFrame:
    """Lowest reading per sensor per window, read from the sensor topic.

    A minimum ignores repeated exports, so records need no de-duplication.
    Ties go to the smallest ``(ts_s, part_no, log_offset)``.
    """
    values = _topic_values(spark, tables_dir, SENSOR_TOPIC)
    parsed = values.select("part_no", "log_offset", parsed_reading(F.col("msg_value")).alias("r")).where(
        F.col("r.reason").isNull()
    )
    keyed = parsed.select(
        F.col("r.id").alias("id"),
        window_start_seconds(F.col("r.ts_s"), window_s).alias("start_s"),
        F.struct(F.col("r.num").alias("num"), F.col("r.ts_s").alias("ts_s"), "part_no", "log_offset").alias("c"),
    )
    best = keyed.groupBy("id", "start_s").agg(F.min("c").alias("b"))
    return best.select(
        "id",
        seconds_to_timestamp(F.col("start_s")).alias("window_start"),
        seconds_to_timestamp(F.try_add(F.col("start_s"), F.lit(window_s).cast("bigint"))).alias("window_end"),
        F.col("b.num").alias("num"),
        F.col("b.ts_s").alias("ts_s"),
        F.col("b.part_no").alias("part_no"),
        F.col("b.log_offset").alias("log_offset"),
    )


def topic_reading_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the sensor topic judged by the watermark of their own partition.

    Partitions have no common order. One watermark for all would make the
    readings of a slow partition late as soon as a fast one is ahead.
    """
    out = new_run_dir(spark, "topic_reading_status")
    parsed = _topic_values(spark, tables_dir, SENSOR_TOPIC).select("part_no", "log_offset", parsed_reading(F.col("msg_value")).alias("r"))
    readings = parsed.where(F.col("r.reason").isNull()).select("part_no", "log_offset", "r.id", "r.ts_s", "r.num")
    readings = readings.dropDuplicates(["part_no", "log_offset"])
    readings.write.parquet(f"{out}/readings")
    readings = spark.read.schema(readings.schema).parquet(f"{out}/readings")
    met = running_aggregate(
        readings, "ts_s", keys=["part_no"], order=["log_offset"], blocks=plan_blocks(readings, "log_offset"),
        func="max", out="max_before", include_current=False,
    )
    return lateness.judged(met).select("part_no", "log_offset", "id", "ts_s", "num", "wm_s", "status")


def kv_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the key-value store that differ from the totals of the text lines.

    ``problem`` is ``missing`` (a token without an entry), ``wrong`` (another
    value than the token's total) or ``orphan`` (an entry for no token).
    """
    totals = tokens.word_count(tokens.tokenize(_t(spark, tables_dir, "text_lines"))).withColumnRenamed("word", "kv_key")
    both = _t(spark, tables_dir, "kv_entries").select("kv_key", "kv_value").join(totals, "kv_key", "full")
    problem = (
        F.when(F.col("cnt").isNull(), "orphan")
        .when(F.col("kv_value").isNull(), "missing")
        .when(F.col("kv_value") != decimal_text(F.col("cnt")), "wrong")
    )
    found = both.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return found.select("kv_key", "kv_value", F.coalesce("cnt", F.lit(0)).alias("cnt"), "problem")


def _upsert_totals(spark: SparkSession, tables_dir: str, words: DataFrame, job: str, log_path: str | None) -> DataFrame:
    totals = tokens.word_count(words).select(F.col("word").alias("kv_key"), decimal_text(F.col("cnt")).alias("kv_value"))
    store = ChangeLogStore(spark, _t(spark, tables_dir, "kv_entries"), log_path or f"{new_run_dir(spark, job)}/changes")
    store.apply(totals, batch_id=0)
    return store.read()


def source_count_upsert_job(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Token totals of the text lines stored in the key-value store (totals, not increments)."""
    words = tokens.tokenize(_t(spark, tables_dir, "text_lines"))
    return _upsert_totals(spark, tables_dir, words, "source_count_upsert_job", log_path)


def topic_token_upsert(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Token totals of the text topic stored in the key-value store."""
    records = topics.distinct_records(_t(spark, tables_dir, "topic_records").where(F.col("topic") == TEXT_TOPIC))
    words = tokens.tokenize(topics.decode_records(records), line_col="msg_value", keep=())
    return _upsert_totals(spark, tables_dir, words, "topic_token_upsert", log_path)


def _reader_status(spark: SparkSession, tables_dir: str, positions: DataFrame, records: DataFrame) -> DataFrame:
    """Per (group, topic, partition) commit: start, unread count and position after reading."""
    layout = _t(spark, tables_dir, "topic_layout").select(F.col("topic").alias("_t"), "part_count")
    commits = topics.current_commits(positions)
    declared = commits.join(layout, (commits["topic"] == layout["_t"]) & (commits["part_no"] < layout["part_count"]))
    extent = topics.partition_extent(records)
    readers = declared.join(extent, ["topic", "part_no"], "left").select(
        "group_id",
        "topic",
        "part_no",
        topics.resume_start(F.col("commit_offset"), F.col("first_offset"), F.col("end_offset")).alias("start_offset"),
        F.coalesce(F.col("end_offset"), F.lit(0).cast("bigint")).alias("end_offset"),
    )
    starts = readers.select("group_id", "topic", "part_no", "start_offset")
    unread = (
        records.join(starts, ["topic", "part_no"])
        .where(F.col("log_offset") >= F.col("start_offset"))
        .groupBy("group_id", "topic", "part_no")
        .agg(F.count(F.lit(1)).alias("unread"))
    )
    return readers.join(unread, ["group_id", "topic", "part_no"], "left").select(
        "group_id",
        "topic",
        "part_no",
        "start_offset",
        F.coalesce(F.col("unread"), F.lit(0).cast("bigint")).alias("unread"),
        F.greatest(F.col("start_offset"), F.col("end_offset")).alias("next_offset"),
    )


def topic_resume(
    spark: SparkSession, tables_dir: str, commit_log: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """For every named reader and partition: resume point, unread count, position after.

    The positions after are appended to ``commit_log`` (by default in the run's
    own folder) once the result has been written. ``records`` may come from a
    live topic (``sources.topics.read_topics``) instead of the table.
    """
    run = new_run_dir(spark, "topic_resume")
    records = _t(spark, tables_dir, "topic_records") if records is None else records
    # Written once, as both the ends of the partitions and the unread counts need them.
    offsets = topics.distinct_records(records.select(*topics.RECORD_KEY))
    offsets.write.parquet(f"{run}/offsets")
    offsets = spark.read.schema(offsets.schema).parquet(f"{run}/offsets")
    status = _reader_status(spark, tables_dir, _t(spark, tables_dir, "reader_positions"), offsets)
    status.write.parquet(f"{run}/status")
    status = spark.read.schema(status.schema).parquet(f"{run}/status")
    positions = status.select("group_id", "topic", "part_no", "next_offset", F.current_timestamp().alias("committed_at"))
    positions.write.mode("append").parquet(commit_log or f"{run}/commits")
    return status


def topic_consume_job(
    spark: SparkSession,
    tables_dir: str,
    group: str = DASHBOARD_GROUP,
    topic: str = SENSOR_TOPIC,
    commit_log: str | None = None,
    records: DataFrame | None = None,
) -> DataFrame:
    """A named reader reads one topic from its committed position, prints, then commits.

    Positions come from ``reader_positions`` plus the commits this job made
    before (``commit_log``). Each partition starts at the newest commit when
    it is within [0, end], else at the earliest record. The records read are
    written and printed first; only then is ``largest offset read + 1`` per
    partition appended to the commit log, so a second run returns no rows.
    ``records`` may come from a live topic instead of the table.
    """
    run = new_run_dir(spark, "topic_consume_job")
    commit_log = commit_log or f"{run}/commits"
    positions = _t(spark, tables_dir, "reader_positions")
    try:
        positions = positions.unionByName(spark.read.schema(READER_POSITIONS).parquet(commit_log))
    except Exception as exc:  # first run: no commit log yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    positions = positions.where((F.col("group_id") == group) & (F.col("topic") == topic))

    layout = _t(spark, tables_dir, "topic_layout").where(F.col("topic") == topic)
    partitions = layout.select("topic", F.explode(F.sequence(F.lit(0), F.col("part_count") - 1)).alias("part_no"))
    records = _t(spark, tables_dir, "topic_records") if records is None else records
    records = topics.distinct_records(records.where(F.col("topic") == topic))
    commits = topics.current_commits(positions)
    extent = topics.partition_extent(records.select(*topics.RECORD_KEY))
    starts = (
        partitions.join(commits.drop("group_id"), ["topic", "part_no"], "left")
        .join(extent, ["topic", "part_no"], "left")
        .select(
            "topic",
            "part_no",
            topics.resume_start(F.col("commit_offset"), F.col("first_offset"), F.col("end_offset")).alias("start"),
        )
    )
    read = (
        records.join(starts, ["topic", "part_no"])
        .where(F.col("log_offset") >= F.col("start"))
        .drop("start")
    )
    out = topics.decode_records(read).select(*topics.RECORD_KEY, "msg_key", "msg_value", "produced_at")
    out.write.parquet(f"{run}/read")
    out = spark.read.parquet(f"{run}/read")
    print_rows(out, F.col("msg_value"), label=None)
    (
        out.groupBy("topic", "part_no")
        .agg((F.max("log_offset") + 1).alias("next_offset"))
        .select(
            F.lit(group).alias("group_id"), "topic", "part_no", "next_offset",
            F.current_timestamp().alias("committed_at"),
        )
        .write.mode("append")
        .parquet(commit_log)
    )
    return out


# --- SQL statements of the same results ------------------------------------

_REQUEST_STATUS_SQL = """
WITH r AS (SELECT DISTINCT * FROM outbox)
SELECT r.request_id, r.topic, r.part_no, r.msg_key, r.msg_value,
  CASE WHEN l.topic IS NULL THEN 'unknown_topic'
       WHEN r.part_no IS NOT NULL AND (r.part_no < 0 OR r.part_no >= l.part_count) THEN 'bad_partition'
  END AS reason
FROM r LEFT JOIN topic_layout l ON r.topic = l.topic
"""

OUTBOX_REJECTS_SQL = f"""
SELECT request_id, topic, part_no, reason FROM ({_REQUEST_STATUS_SQL}) WHERE reason IS NOT NULL
"""

TOPIC_ROUTE_SQL = f"""
SELECT request_id, topic, part_no,
  CASE WHEN part_no IS NOT NULL THEN 'pinned' WHEN msg_key IS NOT NULL THEN 'key' ELSE 'spread' END AS route
FROM ({_REQUEST_STATUS_SQL}) WHERE reason IS NULL
"""

UDF_PARTITIONER_SQL = f"""
SELECT request_id, topic, coalesce(part_no, 0) AS part_no FROM ({_REQUEST_STATUS_SQL}) WHERE reason IS NULL
"""

TOPIC_SINK_SQL = f"""
SELECT topic, part_no, encode(msg_key) AS msg_key, encode(msg_value) AS msg_value
FROM ({_REQUEST_STATUS_SQL}) WHERE reason IS NULL
"""

TOPIC_PRODUCE_JOB_SQL = f"""
SELECT topic, count(*) AS delivered FROM ({_REQUEST_STATUS_SQL}) WHERE reason IS NULL GROUP BY topic
"""

TOPIC_RESUME_SQL = """
WITH rec AS (SELECT DISTINCT topic, part_no, log_offset FROM topic_records),
ext AS (SELECT topic, part_no, min(log_offset) AS first_offset, max(log_offset) + 1 AS end_offset
        FROM rec GROUP BY topic, part_no),
cur AS (SELECT group_id, topic, part_no, next_offset AS commit_offset FROM (
          SELECT *, row_number() OVER (PARTITION BY group_id, topic, part_no
                                       ORDER BY committed_at DESC, next_offset DESC NULLS LAST) AS rn
          FROM reader_positions) WHERE rn = 1),
readers AS (
  SELECT c.group_id, c.topic, c.part_no, coalesce(e.end_offset, 0) AS end_offset,
    CASE WHEN c.commit_offset >= 0 AND c.commit_offset <= coalesce(e.end_offset, 0) THEN c.commit_offset
         ELSE coalesce(e.first_offset, 0) END AS start_offset
  FROM cur c JOIN topic_layout l ON c.topic = l.topic AND c.part_no < l.part_count
  LEFT JOIN ext e ON e.topic = c.topic AND e.part_no = c.part_no
)
SELECT group_id, topic, part_no, start_offset,
  (SELECT count(*) FROM rec WHERE rec.topic = readers.topic AND rec.part_no = readers.part_no
                               AND rec.log_offset >= readers.start_offset) AS unread,
  greatest(start_offset, end_offset) AS next_offset
FROM readers
"""

_WORD_TOTALS_SQL = """
WITH cut AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\\|+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\\|+$', ''), '|') END AS toks
  FROM text_lines
), w AS (SELECT unnest(toks) AS word FROM cut)
SELECT word, count(*) AS cnt FROM w GROUP BY word
"""

SOURCE_COUNT_UPSERT_JOB_SQL = f"""
WITH t AS ({_WORD_TOTALS_SQL})
SELECT kv_key, kv_value FROM kv_entries WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.word = kv_entries.kv_key)
UNION ALL
SELECT word AS kv_key, CAST(cnt AS VARCHAR) AS kv_value FROM t
"""

READING_PUBLISH_SQL = """
WITH arrivals AS (SELECT DISTINCT seq, line FROM sensor_lines),
cut AS (SELECT seq, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM arrivals),
readings AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS id, TRY_CAST(f[2] AS BIGINT) AS ts_s, TRY_CAST(f[3] AS INTEGER) AS num
  FROM cut
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?[0-9]+')
)
SELECT 'sensor-readings' AS topic, CAST(NULL AS INTEGER) AS part_no, encode(CAST(id AS VARCHAR)) AS msg_key,
       encode(concat_ws(',', id, ts_s, num)) AS msg_value
FROM readings WHERE id IS NOT NULL AND ts_s IS NOT NULL AND num IS NOT NULL
"""

TOPIC_READING_STATUS_SQL = """
WITH rec AS (SELECT DISTINCT part_no, log_offset, TRY(decode(msg_value)) AS line FROM topic_records WHERE topic = 'sensor-readings'),
cut AS (SELECT part_no, log_offset, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM rec),
fields AS (SELECT part_no, log_offset, TRY_CAST(f[1] AS INTEGER) AS id, TRY_CAST(f[2] AS BIGINT) AS ts_s, TRY_CAST(f[3] AS INTEGER) AS num
           FROM cut WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
                      AND regexp_full_match(f[3], '[+-]?[0-9]+')),
met AS (SELECT *, max(ts_s) OVER (PARTITION BY part_no ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 15 AS wm_s,
               ts_s - ((ts_s % 15) + 15) % 15 + 15 AS end_s
        FROM fields WHERE id IS NOT NULL AND ts_s IS NOT NULL AND num IS NOT NULL)
SELECT part_no, log_offset, id, ts_s, num, wm_s,
  CASE WHEN wm_s IS NULL OR wm_s < end_s THEN 'on_time' WHEN wm_s < end_s + 60 THEN 'late_accepted' ELSE 'too_late' END AS status
FROM met
"""

KV_AUDIT_JOB_SQL = f"""
SELECT coalesce(kv_key, word) AS kv_key, kv_value, coalesce(cnt, 0) AS cnt,
  CASE WHEN word IS NULL THEN 'orphan' WHEN kv_key IS NULL THEN 'missing' ELSE 'wrong' END AS problem
FROM kv_entries FULL JOIN ({_WORD_TOTALS_SQL}) ON kv_key = word
WHERE kv_key IS NULL OR word IS NULL OR kv_value <> CAST(cnt AS VARCHAR)
"""
