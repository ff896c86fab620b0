from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from eventide.operators import tokens
from eventide.plans import sensors, streams, text
from eventide.plans import topics as topic_plans
from eventide.sources.tables import stream_table
from eventide.streaming import keyed
from eventide.streaming.process import CallbackProcessor
from eventide.streaming.runner import run_available
from eventide.streaming.seen import first_arrivals, merge_ranges, unseen
from eventide.streaming.sensor_min import SensorMinStream
from eventide.streaming.silence import NEVER, SensorActivity
from tests.oracle import assert_same_rows, normalized

CASES = [
    (streams.rolling_sum_stream, sensors.ROLLING_SUM_SQL),
    (streams.keyed_running_count_stream, text.KEYED_RUNNING_COUNT_SQL),
    (streams.partition_running_count_stream, text.PARTITION_RUNNING_COUNT_SQL),
    (streams.count_window_stream, text.COUNT_WINDOW_SQL),
    (streams.token_count_stream, text.WORD_COUNT_SQL),
    (streams.source_count_upsert_stream, topic_plans.SOURCE_COUNT_UPSERT_JOB_SQL),
    (streams.tumbling_sum_stream, text.TUMBLING_SUM_SQL),
    (streams.restartable_count, streams.RESTARTABLE_COUNT_SQL),
    (streams.sensor_min_stream, sensors.SENSOR_MIN_JOB_SQL),
    (streams.keyed_process_stream, sensors.KEYED_PROCESS_SQL),
    (streams.silence_alarm_stream, streams.SILENCE_ALARM_STREAM_SQL),
    (streams.window_close_stream, streams.WINDOW_CLOSE_STREAM_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_matches_batch_sql(spark, odd, query, sql):
    assert assert_same_rows(query(spark, odd), sql, odd) > 0


def test_topic_stream_reads_each_record_once(spark, odd):
    got = streams.topic_source_stream(spark, odd)
    want = topic_plans.topic_records_decode(spark, odd).drop("value_round_trips")
    assert got.count() == want.count()
    cols = ["topic", "part_no", "log_offset", "msg_key", "msg_value"]
    assert normalized(got.select(cols).collect()) == normalized(want.select(cols).collect())


def _split_table(src: str, dst_dir: str, name: str, chunks: int, repeat_seq: bool = False) -> None:
    """Write a table as several part files with rising modification times.

    With ``repeat_seq`` the first rows of each part are delivered again at
    the start of the next part, as a replay after a restart would.
    """
    df = pd.read_parquet(src).sort_values("seq").reset_index(drop=True)
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder)
    bounds = [round(i * len(df) / chunks) for i in range(chunks + 1)]
    for i in range(chunks):
        part = df.iloc[bounds[i] : bounds[i + 1]]
        if repeat_seq and i > 0:
            part = pd.concat([df.iloc[bounds[i] - 3 : bounds[i]], part])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        part.to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _stop_and_resume(writer_factory, checkpoint: str) -> None:
    run_available(writer_factory(), checkpoint, max_batches=2)
    run_available(writer_factory(), checkpoint)


def _totals_across_restart(spark, scratch, table, rows, order=("seq",), **settings):
    """Running totals of ``rows`` of a table read in several batches with a stop between them."""
    totals = keyed.RunningTotals(os.path.join(scratch, "out"), order=order, rows_per_block=200, **settings)

    def writer():
        return rows(stream_table(spark, scratch, table, max_files_per_trigger=1)).writeStream.foreachBatch(totals.process)

    _stop_and_resume(writer, os.path.join(scratch, "cp"))
    return totals.read(spark)


def test_running_counts_survive_restart(spark, odd, scratch):
    _split_table(os.path.join(odd, "text_lines.parquet"), scratch, "text_lines", 5)
    got = _totals_across_restart(spark, scratch, "text_lines", lambda s: s.select("seq", "line"), key="line", name="cnt")
    assert_same_rows(got, text.KEYED_RUNNING_COUNT_SQL, odd)


def test_count_windows_survive_restart(spark, odd, scratch):
    _split_table(os.path.join(odd, "text_lines.parquet"), scratch, "text_lines", 4)
    got = _totals_across_restart(
        spark, scratch, "text_lines", lambda s: tokens.tokenize(s).drop("cnt"), order=("seq", "pos"), key="word", name="cnt"
    )
    assert_same_rows(tokens.full_groups(got), text.COUNT_WINDOW_SQL, odd)


def test_rolling_sum_skips_replayed_rows_across_batches(spark, odd, scratch):
    _split_table(os.path.join(odd, "sensor_lines.parquet"), scratch, "sensor_lines", 4, repeat_seq=True)
    got = _totals_across_restart(
        spark, scratch, "sensor_lines", lambda s: streams._valid_readings(s).select("seq", "id", "num"), key="id", name="num_sum", value="num"
    )
    assert_same_rows(got, sensors.ROLLING_SUM_SQL, odd)


def test_newest_values_equal_those_of_all_records_at_once(spark, odd, scratch):
    records = pd.read_parquet(os.path.join(odd, "topic_records.parquet"))
    folder, run = os.path.join(scratch, "topic_records.parquet"), os.path.join(scratch, "run")
    os.makedirs(folder)
    want = {}
    for r in records.itertuples():
        if r.msg_key is not None:
            at = (r.topic, r.part_no, r.msg_key.decode("utf-8", "replace"))
            value = None if r.msg_value is None else r.msg_value.decode("utf-8", "replace")
            want[at] = max(want.get(at, (-1, None)), (r.log_offset, value), key=lambda v: v[0])
    newest_first = records.sort_values("log_offset", ascending=False)
    for part in range(2):
        newest_first.iloc[part::2].to_parquet(os.path.join(folder, f"part-{part}.parquet"), index=False)
        got = streams.topic_latest_stream(spark, scratch, run_dir=run)
    found = {(r.topic, r.part_no, r.msg_key): (r.log_offset, r.msg_value) for r in got.collect()}
    assert found == {k: v for k, v in want.items() if v[1] is not None}


def test_sensor_min_stream_equals_batch_across_restart(spark, odd, scratch):
    _split_table(os.path.join(odd, "sensor_lines.parquet"), scratch, "sensor_lines", 4, repeat_seq=True)
    job = SensorMinStream(spark, os.path.join(scratch, "out"))
    cp = os.path.join(scratch, "cp")

    def writer():
        return stream_table(spark, scratch, "sensor_lines", max_files_per_trigger=1).writeStream.foreachBatch(job.process)

    _stop_and_resume(writer, cp)
    assert_same_rows(job.minima(), sensors.SENSOR_MIN_JOB_SQL, odd)
    late = spark.read.parquet(os.path.join(scratch, "out", "late")).drop("batch_id")
    assert_same_rows(late, sensors.LATE_SIDE_OUTPUT_SQL, odd)
    rejects = spark.read.parquet(os.path.join(scratch, "out", "rejects")).drop("batch_id")
    assert_same_rows(rejects, sensors.READING_REJECTS_SQL, odd)


def test_replayed_batch_rewrites_same_rows(spark, odd, scratch):
    _split_table(os.path.join(odd, "sensor_lines.parquet"), scratch, "sensor_lines", 3)
    job = SensorMinStream(spark, os.path.join(scratch, "out"))
    batches = [spark.read.parquet(os.path.join(scratch, "sensor_lines.parquet", f"part-{i:03d}.parquet")) for i in range(3)]
    for i, b in enumerate(batches):
        job.process(b, i)
    first = normalized(job.minima().collect())
    job.process(batches[2], 2)
    assert normalized(job.minima().collect()) == first
    assert_same_rows(job.minima(), sensors.SENSOR_MIN_JOB_SQL, odd)


def test_keyed_process_stream_survives_restart(spark, odd, scratch):
    from eventide.operators import process
    from eventide.streaming.process import process_keyed_stream

    _split_table(os.path.join(odd, "sensor_lines.parquet"), scratch, "sensor_lines", 4, repeat_seq=True)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")

    def writer():
        readings = streams._valid_readings(stream_table(spark, scratch, "sensor_lines", max_files_per_trigger=1))
        result = process_keyed_stream(readings, process.rise_alert, ["id"], "seq", process.RISE_SCHEMA)
        return result.writeStream.format("parquet").option("path", out)

    _stop_and_resume(writer, cp)
    assert_same_rows(spark.read.parquet(out), sensors.KEYED_PROCESS_SQL, odd)


def test_feed_counts_stop_midway_and_resume_across_replays(spark, odd, scratch):
    _split_table(os.path.join(odd, "sensor_lines.parquet"), scratch, "sensor_lines", 4, repeat_seq=True)
    run = os.path.join(scratch, "run")
    assert_same_rows(streams.restartable_count(spark, scratch, run_dir=run), streams.RESTARTABLE_COUNT_SQL, odd)
    per_batch = spark.read.parquet(os.path.join(run, "counts")).groupBy("batch_id").sum("lines").collect()
    assert len(per_batch) > 1 and all(r[1] > 0 for r in per_batch)


def _mixed_table(odd, scratch, name):
    """A table's parts landing in another order than that of ``seq``."""
    _split_table(os.path.join(odd, f"{name}.parquet"), scratch, name, 4)
    for i in range(4):
        at = 1_700_000_000 + (3 * i % 4) * 10
        os.utime(os.path.join(scratch, f"{name}.parquet", f"part-{i:03d}.parquet"), (at, at))


def test_totals_are_revised_by_rows_that_come_late(spark, odd, scratch):
    _mixed_table(odd, scratch, "text_lines")
    got = _totals_across_restart(spark, scratch, "text_lines", lambda s: s.select("seq", "line"), key="line", name="cnt")
    assert_same_rows(got.select("seq", "line", "cnt"), text.KEYED_RUNNING_COUNT_SQL, odd)


def test_a_batch_of_totals_holds_only_its_own_keys(spark, scratch):
    totals = keyed.RunningTotals(scratch, key="k", order=["seq"], name="n")
    for batch in range(3):
        rows = spark.createDataFrame([(10 * batch + i, f"{batch}-{i}" if i else "all") for i in range(5)], "seq long, k string")
        totals.process(rows, batch)
        assert spark.read.parquet(f"{scratch}/totals/batch_id={batch}").count() == 5
    assert {r.n for r in totals.read(spark).where("k = 'all'").collect()} == {1, 2, 3}


def test_saved_counters_equal_the_last_counts_and_let_the_stream_go_on(spark, odd, scratch):
    run, folder = os.path.join(scratch, "run"), os.path.join(scratch, "text_lines.parquet")
    lines = spark.read.parquet(os.path.join(odd, "text_lines.parquet"))
    middle = lines.approxQuantile("seq", [0.5], 0.01)[0]
    for part, read in ((f"seq < {middle}", f"seq < {middle}"), (f"seq >= {middle}", "true")):
        lines.where(part).write.mode("append").parquet(folder)
        streams.keyed_running_count_stream(spark, scratch, run_dir=run)
        got = {r.line: r.cnt for r in streams.saved_counters(spark, run).collect()}
        assert got == {r.line: r["count"] for r in lines.where(read).groupBy("line").count().collect()}


def _closed_in_two_runs(spark, odd, scratch):
    run, folder = os.path.join(scratch, "run"), os.path.join(scratch, "text_lines.parquet")
    lines = spark.read.parquet(os.path.join(odd, "text_lines.parquet"))
    middle = lines.approxQuantile("seq", [0.4], 0.01)[0]
    lines.where(f"seq < {middle}").write.parquet(folder)
    first = streams.window_close_stream(spark, scratch, run_dir=run, finish=False).collect()
    lines.where(f"seq >= {middle}").write.mode("append").parquet(folder)
    return run, first, streams.window_close_stream(spark, scratch, run_dir=run)


def test_windows_close_once_across_a_restart_and_every_row_has_one_output(spark, odd, scratch):
    run, first, closed = _closed_in_two_runs(spark, odd, scratch)
    assert_same_rows(closed, streams.WINDOW_CLOSE_STREAM_SQL, odd)
    # Totals that were out before the restart are not revised after it.
    assert first and set(map(tuple, first)) <= set(map(tuple, closed.collect()))
    timed = spark.read.parquet(os.path.join(odd, "text_lines.parquet")).where("event_time IS NOT NULL")
    outputs = [spark.read.option("recursiveFileLookup", "true").parquet(f"{run}/rows/{name}").where("seq IS NOT NULL") for name in ("late", "on_time")]
    seqs = outputs[0].union(outputs[1]).select("seq").collect()
    assert not outputs[0].isEmpty()
    assert sorted(r.seq for r in seqs) == sorted(r.seq for r in timed.select("seq").collect())


def test_alarms_do_not_depend_on_batches_and_restarts(spark, odd, scratch):
    _split_table(os.path.join(odd, "sensor_lines.parquet"), scratch, "sensor_lines", 4, repeat_seq=True)
    run = os.path.join(scratch, "run")
    assert_same_rows(streams.silence_alarm_stream(spark, scratch, run_dir=run), streams.SILENCE_ALARM_STREAM_SQL, odd)


def test_an_alarm_needs_no_further_line_of_the_silent_sensor(spark, scratch):
    lines, run = os.path.join(scratch, "sensor_lines.parquet"), os.path.join(scratch, "run")

    def send(*rows):
        made = [(seq, "made up", None, line) for seq, line in rows]
        spark.createDataFrame(made, "seq long, feed string, arrived_at timestamp, line string").coalesce(1).write.mode("append").parquet(lines)
        return sorted(map(tuple, streams.silence_alarm_stream(spark, scratch, run_dir=run).collect()))

    assert send((1, "1,1000,5"), (2, "2,1000,5")) == []
    assert send((3, "2,1614,5")) == []
    assert send((4, "2,1615,5")) == [(1, 1000)]
    # Heard again, then silent for a second time.
    assert send((5, "1,1610,5"), (6, "2,2224,5")) == [(1, 1000)]
    assert send((7, "2,2225,5")) == [(1, 1000), (1, 1610)]


def test_numbers_seen_are_kept_as_merged_ranges():
    starts, ends = merge_ranges(np.array([5, 1, 2, 9, 3]), np.array([7, 1, 2, 9, 3]))
    assert (starts.tolist(), ends.tolist()) == ([1, 5, 9], [3, 7, 9])
    assert unseen(np.array([4, 2, 8, 4, 7, 0]), starts, ends).tolist() == [5, 0, 2]
    # Once the missing number has come, one range is left of two.
    starts, ends = merge_ranges(np.append(starts, 4), np.append(ends, 4))
    assert (starts.tolist(), ends.tolist()) == ([1, 9], [7, 9])


def test_late_numbers_pass_once_per_scope(spark, scratch):
    folder = os.path.join(scratch, "in")
    rows = [[("a", 1), ("a", 3), ("b", 1), ("a", 1)], [("a", 2), ("a", 3), ("b", 1), ("b", -5)], [("a", 2), ("b", 2**40), (None, 1)]]
    for i, part in enumerate(rows):
        spark.createDataFrame(part, "t string, n long").coalesce(1).write.mode("append").parquet(folder)
        stream = first_arrivals(spark.readStream.schema("t string, n long").parquet(folder), "n", within=("t",))
        run_available(stream.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/cp")
    got = [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(got, key=str) == sorted({r for part in rows for r in part}, key=str)


def test_alarms_do_not_depend_on_when_files_were_written(spark, scratch):
    lines = [(1, "1,1000,5"), (2, "2,1000,5"), (3, "2,1615,5"), (4, "1,1610,5"), (5, "2,2225,5")]
    for part in (lines[3:], lines[:3]):
        made = [(seq, "made up", None, line) for seq, line in part]
        table = spark.createDataFrame(made, "seq long, feed string, arrived_at timestamp, line string")
        table.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "sensor_lines.parquet"))
    assert sorted(map(tuple, streams.silence_alarm_stream(spark, scratch).collect())) == [(1, 1000), (1, 1610)]


@pytest.mark.parametrize("max_silence", [40, 76])
def test_short_pauses_raise_alarms_too(spark, odd, scratch, max_silence):
    _split_table(os.path.join(odd, "sensor_lines.parquet"), scratch, "sensor_lines", 2, repeat_seq=True)
    sql = streams.SILENCE_ALARM_STREAM_SQL.replace("last_s + 600", f"last_s + {max_silence}")
    assert assert_same_rows(streams.silence_alarm_stream(spark, scratch, max_silence=max_silence), sql, odd) > 0


def test_readings_without_a_pause_are_combined(spark, scratch):
    lines = [(i, "made up", f"{i % 2},{1000 + i},5") for i in range(400)] + [(400, "made up", "1,2500,5"), (401, "made up", "0,2501,5")]
    activity = SensorActivity(spark, scratch)
    activity.process(spark.createDataFrame(lines, "seq long, feed string, line string"), 0)
    assert spark.read.parquet(f"{scratch}/stretches/batch_id=0").count() <= 8
    rows = spark.read.parquet(f"{scratch}/activity/batch_id=0").select("id", "before_s", "wm_s", "last_s").collect()
    first = [(0, NEVER, NEVER, 1000), (1, NEVER, 985, 1001)]
    # Sensor 0 is heard again when the watermark is at 2485; sensor 1 moved it there itself.
    assert sorted(map(tuple, rows)) == sorted([*first, (0, 1398, 2485, 2501), (0, NEVER, NEVER, 2501), (1, NEVER, NEVER, 2500)])


def test_files_of_a_batch_are_read_once(spark, scratch):
    kept = []

    class Watched(SensorMinStream):
        def _without_repeats(self, lines, batch_id, carried_seq):
            kept.append(lines.is_cached)
            return super()._without_repeats(lines, batch_id, carried_seq)

    job = Watched(spark, scratch)
    for batch_id, seqs in enumerate(((1, 2), (2, 3))):
        job.process(spark.createDataFrame([(seq, "made up", f"1,{seq},5") for seq in seqs], "seq long, feed string, line string"), batch_id)
    assert kept == [True, True]
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/status").collect()) == [1, 2, 3]


def test_rows_of_a_busy_key_are_handed_on_in_pieces_and_in_order():
    class Saved:
        def exists(self):
            return False

        def update(self, value):
            self.value = value

    processor = CallbackProcessor(lambda row, ctx: [row], "seq", ["seq"])
    processor.saved = Saved()
    batches = (pd.DataFrame({"seq": range(start, 25_000, 5)}) for start in range(5))
    pieces = list(processor.handleInputRows((1,), batches, None))
    assert [len(piece) for piece in pieces] == [10_000, 10_000, 5_000]
    assert pd.concat(pieces)["seq"].tolist() == list(range(25_000))
    assert '24999' in processor.saved.value[0]
