from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.operators import lateness, readings
from eventide.operators.ordered import plan_blocks
from eventide.plans import sensors
from tests.oracle import assert_same_rows

CASES = [
    (sensors.parse_readings, sensors.PARSE_READINGS_SQL),
    (sensors.reading_rejects, sensors.READING_REJECTS_SQL),
    (sensors.replay_dedup, sensors.REPLAY_DEDUP_SQL),
    (sensors.assign_event_time, sensors.ASSIGN_EVENT_TIME_SQL),
    (sensors.bounded_watermark, sensors.BOUNDED_WATERMARK_SQL),
    (sensors.ascending_watermark, sensors.ASCENDING_WATERMARK_SQL),
    (sensors.reading_status, sensors.READING_STATUS_SQL),
    (sensors.window_min_by, sensors.WINDOW_MIN_BY_SQL),
    (sensors.allowed_lateness, sensors.ALLOWED_LATENESS_SQL),
    (sensors.late_side_output, sensors.LATE_SIDE_OUTPUT_SQL),
    (sensors.lateness_report, sensors.LATENESS_REPORT_SQL),
    (sensors.window_all, sensors.WINDOW_ALL_SQL),
    (sensors.sensor_min_job, sensors.SENSOR_MIN_JOB_SQL),
    (sensors.rolling_sum, sensors.ROLLING_SUM_SQL),
    (sensors.udf_map, sensors.PARSE_READINGS_SQL),
    (sensors.keyed_process, sensors.KEYED_PROCESS_SQL),
    (sensors.late_repair_job, sensors.LATE_REPAIR_JOB_SQL),
    (sensors.sensor_gap_job, sensors.SENSOR_GAP_JOB_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_tables(spark, odd, query, sql):
    assert assert_same_rows(query(spark, odd), sql, odd) > 0


def test_late_repair_writes_the_minima_of_all_windows(spark, odd, scratch):
    sensors.late_repair_job(spark, odd, out_dir=f"{scratch}/repair")
    assert_same_rows(spark.read.parquet(f"{scratch}/repair/minima"), sensors.WINDOW_MIN_BY_SQL, odd)


def test_silences_of_exactly_the_limit_do_not_count(spark):
    low, high = -(2**63), 2**63 - 1
    times = {1: [-11, -1, 0, 10, 21, 22], 2: [5], 3: [22, 12], 4: [low, high - 5, high]}
    for ids, want in (([1, 2, 3], [(1, 10, 21), (2, 5, None)]), ([4], [(4, low, high - 5)])):
        rows = [(i, t, lateness.ON_TIME) for i in ids for t in times[i]] + [(ids[0], 15, lateness.TOO_LATE)]
        spans = lateness.active_spans(spark.createDataFrame(rows, "id int, ts_s long, status string"), 10)
        assert sorted(tuple(r) for r in lateness.silences(spans, 10).collect()) == want


@pytest.mark.parametrize("query, sql", CASES[:3] + CASES[6:9], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql_at_sf001(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


def test_parse_rules(spark):
    lines = {
        "1,1500,30": (1, 1500, 30),
        "1,1500,30,x": (1, 1500, 30),
        "1,1500,30,": (1, 1500, 30),
        "+1,1500,-3": (1, 1500, -3),
        "1,1500": "missing_field",
        "1,1500,": "missing_field",
        "": "missing_field",
        "1, 1500,30": "not_integer",
        "1,1500,35.8": "not_integer",
        "s1,1500,30": "not_integer",
        "1,1500,30\r": "not_integer",
        "﻿1,1500,30": "not_integer",
        "１,1500,30": "not_integer",
        "1;1500;30": "missing_field",
        "1,1500,2147483648": "overflow",
        "1,9223372036854775808,3": "overflow",
    }
    df = spark.createDataFrame([(i, "f", k) for i, k in enumerate(lines)], "seq long, feed string, line string")
    got = {r.line: r for r in readings.parse_lines(df).collect()}
    for line, want in lines.items():
        row = got[line]
        if isinstance(want, tuple):
            assert (row.id, row.ts_s, row.num, row.reason) == (*want, None), line
        else:
            assert row.reason == want and row.id is None, line


def test_out_of_order_fixture(spark):
    # Thirteen readings covering window-start inclusion, ties, firing one
    # second short, late corrections, a window of only late rows and a row
    # that would win if it were wrongly accepted.
    rows = [
        (1, 1, 1500, 30), (2, 1, 1505, 20), (3, 1, 1503, 20), (4, 2, 1529, 50),
        (5, 1, 1514, 25), (6, 2, 1530, 40), (7, 1, 1510, 10), (8, 1, 1511, 99),
        (9, 2, 1589, 45), (10, 1, 1501, 5), (11, 3, 1502, 7), (12, 2, 1590, 60),
        (13, 1, 1502, 1),
    ]
    df = spark.createDataFrame(rows, "seq long, id int, ts_s long, num int")
    blocks = plan_blocks(df, "seq", rows_per_block=3)
    status = lateness.reading_status(df, blocks)
    got = {r.seq: (r.wm_s, r.status) for r in status.collect()}
    want_status = ["on_time"] * 6 + ["late_accepted"] * 2 + ["on_time"] + ["late_accepted"] * 2 + ["on_time", "too_late"]
    want_wm = [None, 1485, 1490, 1490, 1514, 1514, 1515, 1515, 1515, 1574, 1574, 1574, 1575]
    assert [got[s] for s in range(1, 14)] == list(zip(want_wm, want_status))

    fired = lateness.firings(status, blocks).collect()
    sensor1 = sorted(
        ((r.fired_by or 0, r.seq) for r in fired if r.id == 1), key=lambda x: x[0]
    )
    assert sensor1 == [(0, 2), (7, 7), (8, 7), (10, 10)]
    assert {(r.id, r.fired_by, r.seq) for r in fired if r.id == 3} == {(3, 11, 11)}

    minima = {(r.id, r.window_start.timestamp()): r.num for r in lateness.accepted_minima(status).collect()}
    assert minima[(1, 1500.0)] == 5 and minima[(3, 1500.0)] == 7
    assert [r.seq for r in lateness.late_side_output(status).collect()] == [13]


def test_watermark_blocks_do_not_change_result(spark):
    rows = [(s, 1, (s * 7919) % 97, 0) for s in range(1, 400)]
    df = spark.createDataFrame(rows, "seq long, id int, ts_s long, num int")
    results = []
    for per_block in (1, 7, 50, 1000):
        wm = lateness.with_max_before(df, plan_blocks(df, "seq", rows_per_block=per_block))
        results.append(sorted((r.seq, r.max_before) for r in wm.collect()))
    expected, running = [], None
    for s, _, ts, _ in rows:
        expected.append((s, running))
        running = ts if running is None else max(running, ts)
    assert all(r == expected for r in results)


def test_repeated_delivery_counts_once(spark):
    rows = [(1, "g", "1,10,5"), (1, "g", "1,10,5"), (2, "g", "1,11,4"), (3, "g", "bad")]
    df = spark.createDataFrame(rows, "seq long, feed string, line string")
    assert readings.parse_readings(df).count() == 2
    assert readings.reading_rejects(df).count() == 1
    blocks = plan_blocks(df, "seq", rows_per_block=1)
    status = lateness.reading_status(readings.valid_readings(df), blocks)
    assert status.count() == 2
    assert status.where(F.col("seq") == 2).first().wm_s == -5


def test_pandas_parser_equals_built_in(spark, odd):
    from eventide.operators import hooks

    lines = sensors._lines(spark, odd)
    mapped = hooks.map_column(lines, hooks.parse_reading_pandas, "line", "r")
    got = mapped.where(F.col("r.id").isNotNull()).select("seq", "r.id", "r.ts_s", "r.num").dropDuplicates(["seq"])
    assert_same_rows(got, sensors.PARSE_READINGS_SQL, odd)


def test_window_edges(spark):
    from eventide.functions.windows import seconds_to_timestamp, window_start_seconds

    rows = [(-7,), (-15,), (0,), (14,), (15,), (9_223_372_036_854_775_000,)]
    df = spark.createDataFrame(rows, "ts long")
    got = df.select(
        "ts",
        window_start_seconds(F.col("ts"), 15).alias("start"),
        seconds_to_timestamp(F.col("ts")).isNull().alias("unrepresentable"),
    ).collect()
    starts = {r.ts: r.start for r in got}
    assert starts[-7] == -15 and starts[-15] == -15 and starts[0] == 0 and starts[14] == 0 and starts[15] == 15
    assert [r.unrepresentable for r in got] == [False] * 5 + [True]


def test_extreme_times_do_not_fail_the_watermark(spark):
    rows = [(1, 1, 9_223_372_036_854_775_807, 1), (2, 1, -9_223_372_036_854_775_808, 2), (3, 2, 1500, 3)]
    df = spark.createDataFrame(rows, "seq long, id int, ts_s long, num int")
    wm = lateness.bounded_watermark(df, plan_blocks(df, "seq")).collect()
    assert {r.seq: r.wm_ms for r in wm}[1] is None
    assert {r.seq: r.wm_ms for r in wm}[2] is None


def test_extreme_times_do_not_fail_status_or_minima(spark):
    rows = [(1, 1, 9_223_372_036_854_775_807, 1), (2, 1, -9_223_372_036_854_775_808, 2), (3, 2, 1500, 3)]
    df = spark.createDataFrame(rows, "seq long, id int, ts_s long, num int")
    blocks = plan_blocks(df, "seq")
    status = lateness.reading_status(df, blocks)
    got = {r.seq: r.status for r in status.collect()}
    # After a reading at the largest time every later window has expired.
    assert got == {1: "on_time", 2: "too_late", 3: "too_late"}
    assert lateness.accepted_minima(status).count() == 1
    assert lateness.firings(status, blocks).count() == 1
    assert lateness.window_minima(df).count() == 3
    timed = {r.seq: r.event_time for r in readings.assign_event_time(df).collect()}
    assert timed[1] is None and timed[2] is None and timed[3] is not None


def test_two_readings_at_the_largest_time_are_both_on_time(spark):
    rows = [(1, 1, 9_223_372_036_854_775_807, 1), (2, 1, 9_223_372_036_854_775_807, 2)]
    df = spark.createDataFrame(rows, "seq long, id int, ts_s long, num int")
    assert [r.status for r in lateness.reading_status(df, plan_blocks(df, "seq")).collect()] == ["on_time"] * 2


def test_windows_without_a_start_or_a_sensor_fire_by_themselves(spark):
    rows = [(1, None, 0, 5, "on_time"), (2, None, 0, 7, "late_accepted"), (3, 1, None, 3, "on_time"), (4, 1, 0, 4, "on_time"), (5, 1, 0, 6, "late_accepted")]
    status = spark.createDataFrame(rows, "seq long, id int, start_s long, num int, status string").selectExpr("*", "seq AS ts_s")
    fired = lateness.firings(status, plan_blocks(status)).select("fired_by", "seq").collect()
    assert sorted(map(tuple, fired), key=str) == sorted([(None, 1), (None, 3), (None, 4), (2, 2), (5, 4)], key=str)
