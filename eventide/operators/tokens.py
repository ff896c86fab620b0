"""Tokenizing pipe-delimited lines and counting tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import pipe_tokens
from eventide.operators.ordered import SeqBlocks, running_aggregate

DEFAULT_COUNT_WINDOW = 10


def tokenize(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based), ``word``, ``cnt`` = 1.

    Tokens follow ``pipe_tokens``; a line of only pipes gives no row.
    """
    return lines.select(
        *keep, F.posexplode(pipe_tokens(F.col(line_col))).alias("pos", "word")
    ).withColumn("cnt", F.lit(1))


def word_count(tokens: DataFrame) -> DataFrame:
    """One final total per token (``word``, ``cnt`` BIGINT).

    A hash aggregate with a map-side partial step, so a hot word is combined
    before the shuffle.
    """
    return tokens.groupBy("word").agg(F.sum(F.col("cnt").cast("bigint")).alias("cnt"))


def running_token_count(tokens: DataFrame, blocks: SeqBlocks) -> DataFrame:
    """Every token occurrence with its word's total so far in (seq, pos) order."""
    return running_aggregate(
        tokens.select("seq", "pos", "word"),
        F.lit(1).cast("bigint"),
        keys=["word"],
        order=["seq", "pos"],
        blocks=blocks,
        func="sum",
        out="cnt",
    )


def count_window(tokens: DataFrame, blocks: SeqBlocks, size: int = DEFAULT_COUNT_WINDOW) -> DataFrame:
    """Tumbling count windows of ``size`` occurrences per word.

    The k-th occurrence of a word closes window ``k / size - 1`` when ``k`` is
    a multiple of ``size``; a last group of fewer occurrences never fires.
    Each row is ``word, window_no, cnt, last_seq, last_pos``.
    """
    return full_groups(running_token_count(tokens, blocks), size)


def full_groups(running: DataFrame, size: int = DEFAULT_COUNT_WINDOW) -> DataFrame:
    """The occurrences among running counts ``cnt`` that complete a group of ``size``."""
    return running.where(F.col("cnt") % size == 0).select(
        "word",
        (F.col("cnt") / size - 1).cast("bigint").alias("window_no"),
        F.lit(size).cast("bigint").alias("cnt"),
        F.col("seq").alias("last_seq"),
        F.col("pos").alias("last_pos"),
    )
