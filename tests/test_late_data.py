from __future__ import annotations

import pandas as pd
import pytest

from eventide.plans import sensors, topics
from tests.oracle import assert_same_rows, normalized

CASES = [
    (sensors.late_file_job, sensors.LATE_FILE_JOB_SQL),
    (sensors.lateness_plan_job, sensors.LATENESS_PLAN_JOB_SQL),
    (topics.topic_reading_status, topics.TOPIC_READING_STATUS_SQL),
    (topics.kv_audit_job, topics.KV_AUDIT_JOB_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_tables(spark, odd, query, sql):
    assert assert_same_rows(query(spark, odd), sql, odd) > 0


def test_totals_after_the_last_feed_are_those_of_all_readings(spark, odd, scratch):
    report = sensors.late_file_job(spark, odd, out_dir=f"{scratch}/run").orderBy("feed").collect()
    last = spark.read.parquet(f"{scratch}/run/totals/step={len(report) - 1}").select("seq", "id", "num", "num_sum")
    assert_same_rows(last, sensors.ROLLING_SUM_SQL, odd)
    assert report[0].revised == 0 and any(r.revised for r in report)


def test_each_feed_corrects_what_the_feed_before_it_published(spark, odd, scratch):
    feeds = sensors.late_file_job(spark, odd, out_dir=f"{scratch}/run").count()
    steps = [spark.read.parquet(f"{scratch}/run/totals/step={step}") for step in range(feeds)]
    for before, after in zip(steps, steps[1:]):
        known = after.where("published IS NOT NULL").selectExpr("seq", "id", "num", "published AS num_sum")
        assert normalized(known.collect()) == normalized(before.select("seq", "id", "num", "num_sum").collect())


def test_changes_are_counted_without_reading_the_totals_again(spark, odd, scratch):
    assert sensors.late_file_job(spark, odd, out_dir=f"{scratch}/run").inputFiles() == []


@pytest.mark.parametrize("valid", [True, False])
def test_feeds_without_readings_change_nothing(spark, scratch, valid):
    good = "1,1000,5" if valid else "broken"
    # Made up for this test; the third line comes twice.
    lines = [(2, "a", good), (3, "b", "broken"), (1, "c", good), (1, "c", good)]
    table = spark.createDataFrame(lines, "seq long, feed string, line string").selectExpr("seq", "feed", "CAST(NULL AS TIMESTAMP) AS arrived_at", "line")
    table.write.parquet(f"{scratch}/sensor_lines.parquet")
    report = sorted(map(tuple, sensors.late_file_job(spark, scratch).collect()))
    assert report == ([("a", 1, 0), ("b", 0, 0), ("c", 1, 1)] if valid else [("a", 0, 0), ("b", 0, 0), ("c", 0, 0)])


def test_settings_in_use_give_the_lateness_report(spark, odd):
    plan = {(r.delay_s, r.lateness_s): tuple(r)[2:] for r in sensors.lateness_plan_job(spark, odd).collect()}
    report = sensors.lateness_report(spark, odd).groupBy().sum("on_time", "late_accepted", "too_late").first()
    assert plan[15, 60] == tuple(report)


def test_a_partition_is_judged_by_itself(spark, odd, scratch):
    all_rows = topics.topic_reading_status(spark, odd).where("part_no = 1").collect()
    records = pd.read_parquet(f"{odd}/topic_records.parquet")
    records[records.part_no == 1].to_parquet(f"{scratch}/topic_records.parquet", index=False)
    assert normalized(topics.topic_reading_status(spark, scratch).collect()) == normalized(all_rows)


def test_audit_of_an_upserted_store_finds_only_entries_without_a_source(spark, odd, scratch):
    store = topics.source_count_upsert_job(spark, odd).selectExpr("kv_key", "kv_value", "timestamp_seconds(0) AS updated_at")
    store.write.parquet(f"{scratch}/kv_entries.parquet")
    spark.read.parquet(f"{odd}/text_lines.parquet").write.parquet(f"{scratch}/text_lines.parquet")
    left = topics.kv_audit_job(spark, scratch)
    orphans = topics.kv_audit_job(spark, odd).where("problem = 'orphan'")
    assert normalized(left.collect()) == normalized(orphans.collect())


def _rank_is_right(values: pd.Series, value: int, share: float) -> bool:
    return (values < value).mean() <= share + 0.03 and (values <= value).mean() >= share - 0.03


@pytest.mark.parametrize("span_s", [3600, 86400])
def test_merged_summaries_are_within_their_errors(spark, odd, scratch, span_s):
    got = sensors.reading_rollup_job(spark, odd, span_s, f"{scratch}/run").collect()
    readings = sensors.parse_readings(spark, odd).toPandas()
    groups = dict(list(readings.groupby(readings.ts_s - readings.ts_s % span_s)))
    assert len(got) == len(groups)
    for row in got:
        exact = groups[int(row.window_start.timestamp())]
        assert row.readings == len(exact)
        assert abs(row.sensors_est - exact.id.nunique()) <= max(2, 0.05 * exact.id.nunique())
        assert _rank_is_right(exact.num, row.num_p50, 0.5) and _rank_is_right(exact.num, row.num_p95, 0.95)
