"""Text-line jobs over the ``text_lines`` table.

Lines are pipe-delimited tokens. Every public function takes
``(spark, tables_dir)`` and returns a DataFrame; the ``*_SQL`` constants state
the same results in plain SQL over the tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import event_windows, hooks, keyed, redistribute, routing, tokens
from eventide.operators.ordered import SeqBlocks, plan_blocks
from eventide.session import new_run_dir
from eventide.sinks.console import print_rows, with_label
from eventide.sources.tables import read_table

# Lines per block of arrival order for token-level running counts: a line
# carries tens of tokens, so this keeps a block near 10^5 token rows.
LINES_PER_BLOCK = 2048


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _line_blocks(lines: DataFrame) -> SeqBlocks:
    return plan_blocks(lines.select("seq"), "seq")


def _token_blocks(lines: DataFrame) -> SeqBlocks:
    return plan_blocks(lines.select("seq"), "seq", rows_per_block=LINES_PER_BLOCK)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pipe-separated token: ``seq, pos, word, cnt`` (cnt = 1)."""
    return tokens.tokenize(_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One final total per token: ``word, cnt``."""
    return tokens.word_count(tokens.tokenize(_lines(spark, tables_dir)))


def token_count_job(spark: SparkSession, tables_dir: str, print_folder: str | None = None) -> DataFrame:
    """Running count per token: every occurrence with its word's total so far.

    The counts are written once as a table under the shared folder and each
    one is printed as ``token_count> (word,cnt)`` from that table: to the
    console, or as text files in ``print_folder``. Returns the
    written counts.
    """
    lines = _lines(spark, tables_dir)
    out = new_run_dir(spark, "token_count_job")
    running = tokens.running_token_count(tokens.tokenize(lines), _token_blocks(lines))
    running.select("seq", "pos", "word", "cnt").write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    value = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")"))
    print_rows(counts, value, label="token_count", folder=print_folder)
    return counts


def count_window(spark: SparkSession, tables_dir: str, size: int = tokens.DEFAULT_COUNT_WINDOW) -> DataFrame:
    """Every full group of ``size`` occurrences of a word: ``word, window_no, cnt, last_seq, last_pos``."""
    lines = _lines(spark, tables_dir)
    return tokens.count_window(tokens.tokenize(lines), _token_blocks(lines), size)


def keyed_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact line, how many rows with that line arrived up to each row."""
    lines = _lines(spark, tables_dir)
    return keyed.running_count(lines, _line_blocks(lines), key="line", keep=["seq", "line"])


def partition_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading subtask (``part_id``), how many rows it has seen up to each row."""
    lines = _lines(spark, tables_dir)
    return keyed.running_count(lines, _line_blocks(lines), key="part_id", keep=["seq", "part_id"])


def keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact line, its newest row: ``line, seq, part_id, file_name``."""
    return keyed.keep_last(_lines(spark, tables_dir))


def map_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line mapped to its own string form: ``seq, line``."""
    return routing.map_project(_lines(spark, tables_dir))


def split_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its routing tags: ``seq, line, tags``."""
    return routing.split_tag(_lines(spark, tables_dir).select("seq", "line"))


def select_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both selected branches of the split, in one pass: ``branch, seq, line``."""
    tagged = routing.split_tag(_lines(spark, tables_dir).select("seq", "line"))
    return routing.select_tags(tagged, [routing.TAG_WHEN_EQUAL, routing.TAG_OTHERWISE])


def _timed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir).where(F.col("event_time").isNotNull())
    return tokens.tokenize(lines, keep=("seq", "event_time"))


def tumbling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per word per 10 s event-time window."""
    return event_windows.tumbling_sum(_timed_tokens(spark, tables_dir))


def top_tokens_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Trending tokens: the ``k`` most frequent ones of every 10 s event-time window."""
    return event_windows.top_per_window(tumbling_sum(spark, tables_dir), k)


def tumbling_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-window function per word per 10 s window (the example totals occurrences)."""
    return event_windows.tumbling_apply(_timed_tokens(spark, tables_dir))


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens per 10 s event-time window."""
    return event_windows.approx_distinct_tokens(_timed_tokens(spark, tables_dir))


def udaf_accumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per word and 10 s window through a mergeable accumulator."""
    timed = event_windows.timed_tokens(_timed_tokens(spark, tables_dir))
    return hooks.accumulate(timed, hooks.COUNT_SUM, ["word", "window_start", "window_end"], "cnt", "cnt")


def udf_rich_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A per-key counter run as a rich map with per-task setup, keyed by line."""
    lines = _lines(spark, tables_dir).select("seq", "line")
    return hooks.rich_map(
        lines,
        partial(hooks.KeyCounter, "line", ["seq", "line"]),
        key="line",
        order=["seq"],
        schema="seq bigint, line string, cnt bigint",
    )


def udtf_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pipe tokenizer run as a caller's table function: ``seq, pos, word, cnt``."""
    flat = hooks.flat_map(_lines(spark, tables_dir), hooks.PipeTokenizer, "line", keep=["seq"])
    return flat.withColumn("cnt", F.lit(1))


def udaf_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's rows folded pairwise in arrival order with ``keep_newer``."""
    lines = _lines(spark, tables_dir).select("line", "seq", "part_id", "file_name")
    return hooks.fold_in_order(lines, hooks.keep_newer, key="line", order="seq", blocks=_line_blocks(lines))


def key_by(spark: SparkSession, tables_dir: str, key: str = "line") -> DataFrame:
    """The lines, hash-partitioned so equal keys share a partition."""
    return redistribute.key_by(_lines(spark, tables_dir), key)


def rebalance(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """The lines spread round robin over ``n`` partitions."""
    return redistribute.rebalance(_lines(spark, tables_dir), n)


def shuffle(spark: SparkSession, tables_dir: str, n: int = 8, seed: int = 42) -> DataFrame:
    """The lines placed at random over ``n`` partitions, reproducibly for ``seed``."""
    return redistribute.shuffle(_lines(spark, tables_dir), n, seed)


def broadcast(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Every line once per consumer ``0..n-1``."""
    return redistribute.broadcast(_lines(spark, tables_dir), n)


def print_sink(spark: SparkSession, tables_dir: str, label: str | None = None, folder: str | None = None) -> DataFrame:
    """Print every line as ``label> line`` (or the line alone); return what was printed."""
    rows = with_label(_lines(spark, tables_dir).select("seq", "line"), label).select("seq", "label", "line")
    print_rows(rows, F.col("line"), label=label, folder=folder)
    return rows


# --- SQL statements of the same results ------------------------------------

# Tokens of each line: an empty line gives one empty token; otherwise
# trailing pipes are removed and the rest is cut at every pipe.
TOKENS_SQL = """
WITH cut AS (
  SELECT seq, event_time,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '\\|+$', '') = '' THEN CAST([] AS VARCHAR[])
         ELSE string_split(regexp_replace(line, '\\|+$', ''), '|') END AS toks
  FROM text_lines
)
SELECT seq, event_time, CAST(unnest(range(0, len(toks))) AS INTEGER) AS pos, unnest(toks) AS word
FROM cut
"""

TOKENIZE_SQL = f"SELECT seq, pos, word, 1 AS cnt FROM ({TOKENS_SQL})"

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY word"

TOKEN_COUNT_JOB_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM ({TOKENS_SQL})
"""

COUNT_WINDOW_SQL = f"""
SELECT word, CAST(cnt / 10 - 1 AS BIGINT) AS window_no, CAST(10 AS BIGINT) AS cnt,
       seq AS last_seq, pos AS last_pos
FROM ({TOKEN_COUNT_JOB_SQL}) WHERE cnt % 10 = 0
"""

KEYED_RUNNING_COUNT_SQL = """
SELECT seq, line, count(*) OVER (PARTITION BY line ORDER BY seq) AS cnt FROM text_lines
"""

PARTITION_RUNNING_COUNT_SQL = """
SELECT seq, part_id, count(*) OVER (PARTITION BY part_id ORDER BY seq) AS cnt FROM text_lines
"""

KEEP_LAST_SQL = """
SELECT line, max(seq) AS seq, arg_max(part_id, seq) AS part_id, arg_max(file_name, seq) AS file_name
FROM text_lines GROUP BY line
"""

MAP_PROJECT_SQL = "SELECT seq, line FROM text_lines"

SPLIT_TAG_SQL = """
SELECT seq, line, [CASE WHEN line = '123' THEN 'String' ELSE '123' END] AS tags FROM text_lines
"""

SELECT_TAG_SQL = """
SELECT CASE WHEN line = '123' THEN 'String' ELSE '123' END AS branch, seq, line FROM text_lines
"""

TUMBLING_SUM_SQL = f"""
SELECT word, time_bucket(INTERVAL 10 SECOND, event_time::TIMESTAMP, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 SECOND, event_time::TIMESTAMP, TIMESTAMP '1970-01-01') + INTERVAL 10 SECOND AS window_end,
       count(*) AS cnt
FROM ({TOKENS_SQL}) WHERE event_time IS NOT NULL
GROUP BY ALL
"""

TOP_TOKENS_JOB_SQL = f"""
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS INTEGER) AS rank_no, word, cnt
FROM ({TUMBLING_SUM_SQL}) QUALIFY rank_no <= 10
"""

TEXT_ROWS_SQL = "SELECT seq, part_id, file_name, event_time, line FROM text_lines"

BROADCAST_SQL = """
SELECT seq, part_id, file_name, event_time, line, CAST(c AS INTEGER) AS consumer_id
FROM text_lines, range(0, 4) t(c)
"""

PRINT_SINK_SQL = "SELECT seq, CAST(NULL AS VARCHAR) AS label, line FROM text_lines"


def window_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One text source feeding every counting branch; returns rows written per branch.

    The lines are tokenized once into a staged table under ``out_dir`` (one
    read of the source, shared by all sinks); each branch then writes its
    own table from it: running token counts, 10 s window totals, count
    windows of ten, per-line running counts and per-subtask running counts.
    """
    out = out_dir or new_run_dir(spark, "window_count_job")
    lines = _lines(spark, tables_dir)
    tokens.tokenize(lines, keep=("seq", "event_time")).write.parquet(f"{out}/tokens")
    staged = spark.read.parquet(f"{out}/tokens")
    blocks = _token_blocks(lines)
    branches = {
        "running_count": tokens.running_token_count(staged, blocks),
        "window_sum": event_windows.tumbling_sum(staged),
        "count_window": tokens.count_window(staged, blocks),
        "line_count": keyed.running_count(lines, _line_blocks(lines), key="line", keep=["seq", "line"]),
        "subtask_count": keyed.running_count(lines, _line_blocks(lines), key="part_id", keep=["seq", "part_id"]),
    }
    for name, df in branches.items():
        df.write.parquet(f"{out}/{name}")
    written = [
        spark.read.parquet(f"{out}/{name}").select(F.lit(name).alias("branch")) for name in branches
    ]
    result = written[0]
    for df in written[1:]:
        result = result.unionByName(df)
    return result.groupBy("branch").agg(F.count(F.lit(1)).alias("rows"))
