"""Laws that hold for any input, checked on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import event_windows, keyed, lateness, tokens
from eventide.operators.ordered import plan_blocks

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Readings: (id, ts offset, num); arrival order is list order, and some rows
# are delivered twice.
readings_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 400), st.integers(-5, 5), st.booleans()),
    min_size=1,
    max_size=60,
)


def _readings(spark, rows):
    data = []
    for seq, (id_, offset, num, again) in enumerate(rows, start=1):
        data.append((seq * 3, id_, 1_700_000_000 + offset, num))
        if again:
            data.append((seq * 3, id_, 1_700_000_000 + offset, num))
    return spark.createDataFrame(data, "seq long, id int, ts_s long, num int")


@SETTINGS
@given(rows=readings_strategy, per_block=st.sampled_from([1, 4, 1000]))
def test_statuses_partition_the_readings(spark, rows, per_block):
    df = _readings(spark, rows)
    blocks = plan_blocks(df, "seq", rows_per_block=per_block)
    status = lateness.reading_status(df, blocks).cache()
    try:
        assert status.count() == len(rows)
        assert status.select("seq").distinct().count() == len(rows)
        report = {r.id: r for r in lateness.lateness_report(status).collect()}
        per_id = {}
        for id_, *_ in rows:
            per_id[id_] = per_id.get(id_, 0) + 1
        assert {i: r.on_time + r.late_accepted + r.too_late for i, r in report.items()} == per_id

        late = {r.seq for r in lateness.late_side_output(status).collect()}
        accepted = {r.seq for r in status.where(F.col("status") != lateness.TOO_LATE).collect()}
        assert not late & accepted and len(late | accepted) == len(rows)

        finals = {(r.id, r.window_start): (r.seq, r.num) for r in lateness.accepted_minima(status).collect()}
        last_firing = {}
        for r in lateness.firings(status, blocks).collect():
            key = (r.id, r.window_start)
            order = r.fired_by if r.fired_by is not None else -1
            if key not in last_firing or order > last_firing[key][0]:
                last_firing[key] = (order, (r.seq, r.num))
        assert {k: v for k, (_, v) in last_firing.items()} == finals
    finally:
        status.unpersist()


lines_strategy = st.lists(
    st.lists(st.sampled_from(["a", "b", "", "A", "a b", "123"]), min_size=0, max_size=6).map("|".join),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(lines=lines_strategy, per_block=st.sampled_from([1, 3, 1000]))
def test_last_running_count_equals_total(spark, lines, per_block):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(i * 2, base + dt.timedelta(seconds=3 * i), line) for i, line in enumerate(lines)],
        "seq long, event_time timestamp, line string",
    )
    toks = tokens.tokenize(df, keep=("seq", "event_time"))
    blocks = plan_blocks(df, "seq", rows_per_block=per_block)
    running = tokens.running_token_count(toks, blocks)
    last = {r.word: r.m for r in running.groupBy("word").agg(F.max("cnt").alias("m")).collect()}
    totals = {r.word: r.cnt for r in tokens.word_count(toks).collect()}
    assert last == totals
    windows = {r.cnt for r in tokens.count_window(toks, blocks, 2).collect()}
    assert windows <= {2}

    summed = sorted(tuple(r) for r in event_windows.tumbling_sum(toks).collect())
    applied = sorted(tuple(r) for r in event_windows.tumbling_apply(toks).collect())
    assert summed == applied


@SETTINGS
@given(rows=readings_strategy)
def test_rolling_sum_last_value_is_total(spark, rows):
    df = _readings(spark, rows)
    summed = keyed.rolling_sum(df, plan_blocks(df, "seq", rows_per_block=2))
    last = {r.id: r.s for r in summed.groupBy("id").agg(F.max_by("num_sum", "seq").alias("s")).collect()}
    totals = {}
    for id_, _, num, _ in rows:
        totals[id_] = totals.get(id_, 0) + num
    assert last == totals
