"""Data that lands late, out of order or unevenly loses no rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import keyed as batch_keyed
from eventide.operators.hooks import KeyCounter, _bounded
from eventide.operators.ordered import plan_blocks
from eventide.plans import streams, text
from eventide.session import BASE_CONF
from eventide.sinks.topics import TopicWriter, first_partition
from eventide.streaming.keyed import OutOfOrderError
from eventide.streaming.sensor_min import SensorMinStream
from tests.oracle import assert_same_rows

LANDING = [
    (streams.tumbling_sum_stream, text.TUMBLING_SUM_SQL, "text_lines", "event_time"),
    (streams.restartable_count, streams.RESTARTABLE_COUNT_SQL, "sensor_lines", "arrived_at"),
]


def _land(folder: str, number: int, rows: pd.DataFrame) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{number}.parquet")
    rows.to_parquet(path, index=False)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


@pytest.mark.parametrize("query, sql, table, time", LANDING, ids=[x[0].__name__ for x in LANDING])
def test_older_rows_that_land_after_the_first_run_count(spark, odd, scratch, query, sql, table, time):
    rows = pd.read_parquet(os.path.join(odd, f"{table}.parquet")).sort_values(time)
    folder, run = os.path.join(scratch, f"{table}.parquet"), os.path.join(scratch, "run")
    _land(folder, 1, rows.iloc[len(rows) // 2 :])
    query(spark, scratch, run_dir=run).count()
    _land(folder, 2, rows.iloc[: len(rows) // 2])
    assert_same_rows(query(spark, scratch, run_dir=run), sql, odd)


def test_counts_are_revised_by_a_file_that_is_out_of_order(spark, scratch):
    rows = pd.DataFrame({"seq": [1, 2, 3, 4], "part_id": [0] * 4, "file_name": "f", "event_time": pd.Timestamp("2026-03-02"), "line": "a"})
    rows["part_id"] = rows["part_id"].astype("int32")
    rows["event_time"] = rows["event_time"].astype("datetime64[us]")
    folder, run = os.path.join(scratch, "text_lines.parquet"), os.path.join(scratch, "run")
    _land(folder, 1, rows.iloc[2:])
    first = streams.keyed_running_count_stream(spark, scratch, run_dir=run)
    assert sorted((r.seq, r.cnt) for r in first.collect()) == [(3, 1), (4, 2)]
    _land(folder, 2, rows.iloc[:2])
    revised = streams.keyed_running_count_stream(spark, scratch, run_dir=run)
    assert sorted((r.seq, r.cnt) for r in revised.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_one_extreme_value_leaves_the_rows_spread_over_blocks(spark):
    rows = spark.range(50_000).select(F.col("id").alias("seq"), F.lit("k").alias("k"))
    far = rows.unionByName(spark.createDataFrame([(10**15, "k")], "seq long, k string"))
    blocks = plan_blocks(far, "seq", rows_per_block=500)
    sizes = far.groupBy(blocks.block().alias("b")).count()
    assert sizes.count() >= 90 and sizes.agg(F.max("count")).first()[0] <= 1500
    counts = batch_keyed.running_count(far, blocks, "k", ["seq"])
    assert counts.agg(F.max("cnt"), F.countDistinct("cnt")).first() == (50_001, 50_001)


def test_keyless_records_are_spread_and_a_partitioner_decides(spark, scratch):
    records = spark.range(400).select(
        F.lit("t").alias("topic"), F.lit(None).cast("int").alias("part_no"),
        F.when(F.col("id") % 2 == 0, F.lit("k")).cast("binary").alias("msg_key"), F.lit("same").cast("binary").alias("msg_value"),
    )
    layout = spark.createDataFrame([("t", 4)], "topic string, part_count int")
    TopicWriter(path=f"{scratch}/log").write(records, layout)
    log = spark.read.parquet(f"{scratch}/log")
    keyless = {r.part_no: r["count"] for r in log.where("msg_key IS NULL").groupBy("part_no").count().collect()}
    assert len(keyless) == 4 and min(keyless.values()) > 25
    assert log.where("msg_key IS NOT NULL").select("part_no").distinct().count() == 1
    TopicWriter(path=f"{scratch}/first", partitioner=first_partition).write(records, layout)
    assert [r.part_no for r in spark.read.parquet(f"{scratch}/first").select("part_no").distinct().collect()] == [0]


def test_sensor_stream_may_begin_with_rejected_lines_only(spark, scratch):
    job = SensorMinStream(spark, os.path.join(scratch, "out"))
    schema = "seq long, feed string, line string"
    job.process(spark.createDataFrame([(1, "f", "bad"), (2, "f", "worse")], schema), 0)
    job.process(spark.createDataFrame([(2, "f", "worse"), (3, "f", "1,100,7")], schema), 1)
    assert [r.num for r in job.minima().collect()] == [7]
    assert spark.read.parquet(os.path.join(scratch, "out", "rejects")).count() == 2


def test_sensor_stream_stops_at_a_line_out_of_order(spark, scratch):
    job = SensorMinStream(spark, os.path.join(scratch, "out"))
    schema = "seq long, feed string, line string"
    job.process(spark.createDataFrame([(1, "f", "1,100,9"), (5, "f", "1,101,8")], schema), 0)
    job.process(spark.createDataFrame([(1, "f", "1,100,9"), (6, "f", "1,102,9")], schema), 1)
    with pytest.raises(OutOfOrderError, match="line 3 "):
        job.process(spark.createDataFrame([(3, "f", "1,100,2"), (7, "f", "1,103,9")], schema), 2)
    assert [r.num for r in job.minima().collect()] == [8]


def test_large_values_stay_exact_beside_invalid_ones():
    found = _bounded(pd.Series(["9007199254740993", None]), (-(2**63), 2**63 - 1))
    assert found[0] == 9007199254740993 and pd.isna(found[1])


def test_key_counter_goes_on_across_batches_with_one_key_in_memory():
    counter = KeyCounter("k", ["k"])
    counter.open()
    counts = [counter.map(pd.DataFrame({"k": keys}))["cnt"].tolist() for keys in (["a", "a", None], [None, "b"], ["b", "c"])]
    assert counts == [[1, 2, 1], [2, 1], [2, 1]]
    assert counter.last == ("c", 1)


def test_shuffle_partitions_are_the_clusters_own():
    assert "spark.sql.shuffle.partitions" not in BASE_CONF
