from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.functions.readings import parsed_reading
from eventide.plans import topics as plans
from eventide.sinks.topics import TopicWriter
from tests.oracle import assert_same_rows

CASES = [
    (plans.outbox_rejects, plans.OUTBOX_REJECTS_SQL),
    (plans.topic_route, plans.TOPIC_ROUTE_SQL),
    (plans.topic_sink, plans.TOPIC_SINK_SQL),
    (plans.topic_produce_job, plans.TOPIC_PRODUCE_JOB_SQL),
    (plans.udf_partitioner, plans.UDF_PARTITIONER_SQL),
    (plans.topic_resume, plans.TOPIC_RESUME_SQL),
    (plans.source_count_upsert_job, plans.SOURCE_COUNT_UPSERT_JOB_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_tables(spark, odd, query, sql):
    assert assert_same_rows(query(spark, odd), sql, odd) > 0


def test_records_go_where_a_callers_partitioner_sends_them(spark, odd, scratch):
    def last(topic, key, value, count):
        return count - 1

    placed = plans.udf_partitioner(spark, odd, last, TopicWriter(path=f"{scratch}/log"))
    log = spark.read.parquet(f"{scratch}/log")
    per_part = [sorted(map(tuple, d.groupBy("topic", "part_no").count().collect())) for d in (placed, log)]
    assert per_part[0] == per_part[1]
    pinned = spark.read.parquet(f"{odd}/outbox.parquet").select("request_id", F.col("part_no").alias("pinned"))
    counts = spark.read.parquet(f"{odd}/topic_layout.parquet").select("topic", "part_count")
    wrong = placed.join(pinned, "request_id").join(counts, "topic").where("part_no <> coalesce(pinned, part_count - 1)")
    assert wrong.isEmpty()


def _records(tables_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(tables_dir, "topic_records.parquet"))
    return df.drop_duplicates(["topic", "part_no", "log_offset"]).reset_index(drop=True)


def _decode(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def test_decode_matches_python(spark, odd):
    want = {}
    for r in _records(odd).itertuples():
        v = None if r.msg_value is None else bytes(r.msg_value)
        trips = None if v is None else _decode(v).encode("utf-8") == v
        want[(r.topic, r.part_no, r.log_offset)] = (_decode(r.msg_key), _decode(r.msg_value), trips)
    got = {
        (r.topic, r.part_no, r.log_offset): (r.msg_key, r.msg_value, r.value_round_trips)
        for r in plans.topic_records_decode(spark, odd).collect()
    }
    assert got == want
    assert any(t is False for _, _, t in got.values())


def test_consume_reads_then_commits(spark, odd, scratch):
    log = os.path.join(scratch, "commits")
    first = plans.topic_consume_job(spark, odd, commit_log=log).collect()
    assert first
    assert all(r.topic == "sensor-readings" for r in first)
    assert len({(r.part_no, r.log_offset) for r in first}) == len(first)
    assert plans.topic_consume_job(spark, odd, commit_log=log).count() == 0


def test_resume_writes_every_readers_position_after_its_output(spark, odd, scratch):
    log = os.path.join(scratch, "commits")
    status = plans.topic_resume(spark, odd, commit_log=log).collect()
    written = spark.read.parquet(log).collect()
    key = ("group_id", "topic", "part_no", "next_offset")
    assert written and sorted(tuple(r[k] for k in key) for r in written) == sorted(tuple(r[k] for k in key) for r in status)


def test_positions_stay_where_they_are_when_the_output_fails(spark, odd, scratch):
    log = os.path.join(scratch, "commits")
    broken = plans.read_table(spark, odd, "topic_records").withColumn("log_offset", F.raise_error(F.lit("no output")).cast("long"))
    with pytest.raises(Exception, match="no output"):
        plans.topic_resume(spark, odd, commit_log=log, records=broken)
    assert not os.path.exists(log)


def test_consume_start_positions(spark, odd, scratch):
    recs = _records(odd)
    recs = recs[recs.topic == "sensor-readings"]
    pos = pd.read_parquet(os.path.join(odd, "reader_positions.parquet"))
    pos = pos[(pos.group_id == "grp-dashboard") & (pos.topic == "sensor-readings")]
    expected = 0
    for p in range(6):
        part = recs[recs.part_no == p]
        end = part.log_offset.max() + 1 if len(part) else 0
        first = part.log_offset.min() if len(part) else 0
        commits = pos[pos.part_no == p].sort_values(["committed_at", "next_offset"], na_position="first")
        start = first
        if len(commits):
            c = commits.iloc[-1].next_offset
            if pd.notna(c) and 0 <= c <= end:
                start = c
        expected += int((part.log_offset >= start).sum())
    got = plans.topic_consume_job(spark, odd, commit_log=os.path.join(scratch, "c")).count()
    assert got == expected


def test_sensor_window_min_matches_python(spark, odd):
    recs = _records(odd)
    recs = recs[recs.topic == "sensor-readings"]
    lines = [(_decode(v),) for v in recs.msg_value]
    parsed = spark.createDataFrame(lines, "line string").select(parsed_reading(F.col("line")).alias("r")).collect()
    best = {}
    for (r,), row in zip([(p.r,) for p in parsed], recs.itertuples()):
        if r.reason is not None:
            continue
        key = (r.id, r.ts_s - r.ts_s % 15)
        cand = (r.num, r.ts_s, row.part_no, row.log_offset)
        best[key] = min(best.get(key, cand), cand)
    got = {
        (r.id, int(r.window_start.timestamp())): (r.num, r.ts_s, r.part_no, r.log_offset)
        for r in plans.topic_sensor_window_min(spark, odd).collect()
    }
    assert got == best


def test_token_upsert_matches_python(spark, odd, scratch):
    recs = _records(odd)
    recs = recs[(recs.topic == "text-lines")]
    counts = Counter()
    for v in recs.msg_value:
        line = _decode(v)
        if line is None:
            continue
        if line == "":
            counts[""] += 1
            continue
        stripped = line.rstrip("|")
        if stripped:
            counts.update(stripped.split("|"))
    store = dict(pd.read_parquet(os.path.join(odd, "kv_entries.parquet"))[["kv_key", "kv_value"]].itertuples(index=False))
    store.update({k: str(v) for k, v in counts.items()})
    log = os.path.join(scratch, "kv")
    got = dict(plans.topic_token_upsert(spark, odd, log_path=log).collect())
    assert got == store
    again = dict(plans.topic_token_upsert(spark, odd, log_path=log).collect())
    assert again == store


def test_publish_round_trip(spark, odd, scratch):
    from eventide.plans import sensors

    writer = TopicWriter(path=os.path.join(scratch, "log"))
    published = plans.reading_publish(spark, odd, writer)
    readings = {tuple(r) for r in sensors.parse_readings(spark, odd).select("id", "ts_s", "num").collect()}
    values = [bytes(r.msg_value).decode() for r in published.collect()]
    assert len(values) == sensors.parse_readings(spark, odd).count()
    assert Counter(tuple(int(x) for x in v.split(",")) for v in values) == Counter(
        tuple(r) for r in sensors.parse_readings(spark, odd).select("id", "ts_s", "num").collect()
    )
    assert len(readings) > 0
    log = spark.read.parquet(os.path.join(scratch, "log"))
    per_key = log.groupBy("msg_key").agg(F.countDistinct("part_no")).collect()
    assert all(r[1] == 1 for r in per_key)


def test_published_readings_are_parsed_once(spark, odd):
    assert not any("sensor_lines" in file for file in plans.reading_publish(spark, odd).inputFiles())
