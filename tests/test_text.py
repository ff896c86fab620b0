from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from eventide.operators import hooks, keyed, tokens
from eventide.operators.ordered import plan_blocks
from eventide.plans import text
from tests.oracle import assert_same_rows, duckdb_rows, duckdb_rows

CASES = [
    (text.tokenize, text.TOKENIZE_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.token_count_job, text.TOKEN_COUNT_JOB_SQL),
    (text.count_window, text.COUNT_WINDOW_SQL),
    (text.keyed_running_count, text.KEYED_RUNNING_COUNT_SQL),
    (text.partition_running_count, text.PARTITION_RUNNING_COUNT_SQL),
    (text.keep_last, text.KEEP_LAST_SQL),
    (text.map_project, text.MAP_PROJECT_SQL),
    (text.split_tag, text.SPLIT_TAG_SQL),
    (text.select_tag, text.SELECT_TAG_SQL),
    (text.tumbling_sum, text.TUMBLING_SUM_SQL),
    (text.tumbling_apply, text.TUMBLING_SUM_SQL),
    (text.udaf_accumulate, text.TUMBLING_SUM_SQL),
    (text.udf_rich_map, text.KEYED_RUNNING_COUNT_SQL),
    (text.udtf_flat_map, text.TOKENIZE_SQL),
    (text.udaf_reduce, text.KEEP_LAST_SQL),
    (text.key_by, text.TEXT_ROWS_SQL),
    (text.rebalance, text.TEXT_ROWS_SQL),
    (text.shuffle, text.TEXT_ROWS_SQL),
    (text.broadcast, text.BROADCAST_SQL),
    (text.print_sink, text.PRINT_SINK_SQL),
    (text.top_tokens_job, text.TOP_TOKENS_JOB_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_tables(spark, odd, query, sql):
    assert assert_same_rows(query(spark, odd), sql, odd) > 0


def test_every_counting_branch_writes_its_rows(spark, odd, scratch):
    branches = {
        "running_count": text.TOKEN_COUNT_JOB_SQL,
        "window_sum": text.TUMBLING_SUM_SQL,
        "count_window": text.COUNT_WINDOW_SQL,
        "line_count": text.KEYED_RUNNING_COUNT_SQL,
        "subtask_count": text.PARTITION_RUNNING_COUNT_SQL,
    }
    written = {r.branch: r.rows for r in text.window_count_job(spark, odd, out_dir=f"{scratch}/counts").collect()}
    for name, sql in branches.items():
        columns = duckdb_rows(sql, odd)[0]
        assert assert_same_rows(spark.read.parquet(f"{scratch}/counts/{name}").select(columns), sql, odd) == written.pop(name)
    assert not written


def test_token_rules(spark):
    lines = ["a||b", "|a", "a||", "||", "", "A| a", "x|\n", "山|河流"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {}
    for r in tokens.tokenize(df).collect():
        got.setdefault(lines[r.seq], []).append((r.pos, r.word))
    assert [w for _, w in sorted(got["a||b"])] == ["a", "", "b"]
    assert [w for _, w in sorted(got["|a"])] == ["", "a"]
    assert [w for _, w in sorted(got["a||"])] == ["a"]
    assert "||" not in got
    assert got[""] == [(0, "")]
    assert [w for _, w in sorted(got["A| a"])] == ["A", " a"]
    assert [w for _, w in sorted(got["x|\n"])] == ["x", "\n"]


def test_sample_line_counts(spark):
    line = "ash|7|ash|birch|月|7|ash|larch|月|ash|rowan"
    df = spark.createDataFrame([(1, line)], "seq long, line string")
    toks = tokens.tokenize(df)
    blocks = plan_blocks(df, "seq")
    running = [r.cnt for r in tokens.running_token_count(toks, blocks).orderBy("pos").collect()]
    assert running == [1, 1, 2, 1, 1, 2, 3, 1, 2, 4, 1]
    totals = {r.word: r.cnt for r in tokens.word_count(toks).collect()}
    assert totals == {"ash": 4, "7": 2, "月": 2, "birch": 1, "larch": 1, "rowan": 1}
    assert tokens.count_window(toks, blocks, 10).count() == 0
    assert [r.cnt for r in tokens.count_window(toks, blocks, 2).collect()] == [2, 2, 2, 2]


def test_running_count_independent_of_blocks(spark):
    rows = [(s, "hot" if s % 3 else f"k{s % 7}") for s in range(0, 600, 2)]
    df = spark.createDataFrame(rows, "seq long, line string")
    results = [
        sorted(tuple(r) for r in keyed.running_count(df, plan_blocks(df, "seq", rows_per_block=n), "line", ["seq", "line"]).collect())
        for n in (1, 13, 10_000)
    ]
    assert results[0] == results[1] == results[2]
    hot = [c for s, k, c in results[0] if k == "hot"]
    assert hot == list(range(1, len(hot) + 1))


def test_redistribution_places_rows(spark, odd):
    lines = text._lines(spark, odd)
    keyed_rows = text.key_by(spark, odd).select("line", F.spark_partition_id().alias("p"))
    per_key = keyed_rows.groupBy("line").agg(F.countDistinct("p").alias("n"))
    assert per_key.where("n > 1").count() == 0
    sizes = [r[0] for r in text.rebalance(spark, odd, 8).groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    first = text.shuffle(spark, odd, 8, 7).select("seq", F.spark_partition_id().alias("p")).collect()
    again = text.shuffle(spark, odd, 8, 7).select("seq", F.spark_partition_id().alias("p")).collect()
    assert sorted(first) == sorted(again)
    assert lines.count() * 4 == text.broadcast(spark, odd).count()


def test_approx_distinct_within_bounds(spark, odd):
    est = {r.window_start: r.distinct_est for r in text.approx_distinct_tokens(spark, odd).collect()}
    sql = f"""SELECT time_bucket(INTERVAL 10 SECOND, event_time::TIMESTAMP, TIMESTAMP '1970-01-01') AS ws,
                     count(DISTINCT word) AS n FROM ({text.TOKENS_SQL}) WHERE event_time IS NOT NULL GROUP BY ws"""
    _, exact = duckdb_rows(sql, odd)
    assert len(exact) == len(est)
    close = 0
    for ws, n in exact:
        e = est[ws]
        assert abs(e - n) <= max(0.25 * n, 2)
        close += abs(e - n) <= max(0.10 * n, 2)
    assert close >= 0.99 * len(exact)


def test_printed_form_has_label_in_front(spark, odd, scratch):
    import os
    from collections import Counter

    labelled, bare = os.path.join(scratch, "labelled"), os.path.join(scratch, "bare")
    rows = text.print_sink(spark, odd, label="lines", folder=labelled)
    text.print_sink(spark, odd, folder=bare)
    lines = [r.line for r in rows.collect()]
    assert {r.label for r in rows.collect()} == {"lines"}
    read = lambda path: Counter(r.value for r in spark.read.option("lineSep", "\n").text(path).collect())
    assert read(labelled) == Counter(f"lines> {line}" for line in lines)
    assert read(bare) == Counter(lines)


def test_accumulators_of_many_keys_leave_a_task_before_its_end(spark):
    def add_up(grouped):
        assert grouped.ngroups < 100_000
        return grouped.sum()

    rows = spark.range(0, 300_000, 1, 1).select((F.col("id") % 150_000).alias("k"), F.lit(1).alias("one"))
    got = hooks.accumulate(rows, dataclasses.replace(hooks.COUNT_SUM, merge_groups=add_up), ["k"], "one", "n")
    assert (got.count(), got.where("n = 2").count()) == (150_000, 150_000)
