"""A key holding most rows is spread over many tasks, with the same results."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from eventide.operators import keyed, lateness, ordered
from eventide.operators.ordered import arranged, plan_blocks, running_aggregate
from tests.test_plans import formatted_plan


def test_hot_key_spreads_over_blocks(spark):
    rows = [(s, "hot" if s % 3 else f"k{s % 11}") for s in range(3000)]
    df = spark.createDataFrame(rows, "seq long, line string")
    blocks = plan_blocks(df, "seq", rows_per_block=100)

    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = df.withColumn("_b", blocks.block()).repartition(16, "line", "_b")
        tasks = placed.where(F.col("line") == "hot").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert tasks >= 8

    counted = {r.seq: r.cnt for r in keyed.running_count(df, blocks, "line", ["seq", "line"]).collect()}
    seen: dict[str, int] = {}
    for seq, line in rows:
        seen[line] = seen.get(line, 0) + 1
        assert counted[seq] == seen[line]


def test_results_do_not_depend_on_partition_count(spark):
    rows = [(s, s % 5, (s * 37) % 101) for s in range(1, 800)]
    df = spark.createDataFrame(rows, "seq long, id int, num int")
    results = []
    for n in (1, 3, 17):
        part = df.repartition(n)
        summed = keyed.rolling_sum(part, plan_blocks(part, "seq", rows_per_block=50))
        results.append(sorted(tuple(r) for r in summed.collect()))
    assert results[0] == results[1] == results[2]


def test_tasks_after_a_checkpoint_do_not_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100)
    df = spark.range(5000).select(F.col("id").alias("seq"), F.col("id").alias("ts_s"))
    met = lateness.with_max_before(df, plan_blocks(df, "seq", rows_per_block=10))
    sizes = [r["count"] for r in met.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 400


def test_tasks_behind_the_watermark_do_not_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 100)
    df = spark.range(5000).select(F.col("id").alias("seq"), F.col("id").alias("ts_s"))
    met = lateness.with_max_before(df, plan_blocks(df, "seq", rows_per_block=10), materialize=False)
    sizes = [r["count"] for r in met.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 400


def test_arranged_rows_are_shuffled_once_for_several_aggregates(spark):
    df = spark.range(3000).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("k"))
    blocks = plan_blocks(df, "seq", rows_per_block=100)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "200"}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    rows = arranged(df.unionByName(df), keys=["k"], order=["seq"], blocks=blocks, distinct_on=["seq"])
    try:
        for last in (999, 2999):
            values = {"all": F.lit(1), "even": F.when(F.col("seq") % 2 == 0, 1)}
            counted = running_aggregate(rows.where(F.col("seq") <= last), values, keys=["k"], order=["seq"], blocks=blocks, placed=True)
            plan = formatted_plan(counted)
            exchanges = re.findall(r"\) Exchange\s+Input \[\d+\]: \[([^\]]*)\]\s+Arguments: (.*)", plan)
            # The kept rows' own shuffle, which the plan shows too, has a number of tasks given.
            assert exchanges and not any("seq#" in columns and "BY_NUM" not in how for columns, how in exchanges), plan
            got = sorted((r.seq, r["all"], r.even) for r in counted.collect())
            assert got == [(s, s // 7 + 1, sum(x % 2 == 0 for x in range(s % 7, s + 1, 7))) for s in range(last + 1)]
    finally:
        rows.unpersist()
        for name, value in previous.items():
            spark.conf.set(name, value)
