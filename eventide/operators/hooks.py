"""Hooks that run callers' functions: map, rich map, flat map, reduce, accumulate, process.

Built-in column expressions stay in the JVM and should be preferred; these
hooks accept Python where a caller's logic cannot be written as one. Python
runs on executors over Arrow batches (``pandas_udf``, ``mapInPandas``,
Arrow-optimized table functions), never on the driver. Functions that are
pairwise or per-row by nature (a fold, a callback) are called row by row
inside those batches; everything around them is vectorized.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

from eventide.operators.grouped import map_sorted_groups
from eventide.operators.ordered import SeqBlocks

# ---- one in, one out ------------------------------------------------------


def map_column(df: DataFrame, fn: Callable[[Column], Column], column: str, out: str) -> DataFrame:
    """Apply a caller's one-in, one-out function to ``column``.

    ``fn`` is either a Column expression builder (stays in the JVM) or a
    ``pandas_udf`` (vectorized Python), both of which are called on a Column.
    """
    return df.withColumn(out, fn(F.col(column)))


# Example one-in, one-out function in Python: the reading parser as a
# vectorized pandas UDF. The line must be three integers, then nothing or a
# comma and anything; [0-9] is ASCII only and \Z is the very end.
_READING = re.compile(r"(?s)^([+-]?[0-9]+),([+-]?[0-9]+),([+-]?[0-9]+)(?:,.*)?\Z")
_INT_RANGE = (-(2**31), 2**31 - 1)
_BIGINT_RANGE = (-(2**63), 2**63 - 1)


def _bounded(texts: pd.Series, bounds: tuple[int, int]) -> pd.Series:
    def convert(text):
        if not isinstance(text, str):
            return None
        value = int(text)
        return value if bounds[0] <= value <= bounds[1] else None

    # Built as nullable integers: a plain column with nulls would turn into floats.
    return pd.Series(pd.array([convert(t) for t in texts], dtype="Int64"), index=texts.index)


READING_TYPE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("ts_s", T.LongType()),
        T.StructField("num", T.IntegerType()),
    ]
)


@pandas_udf(READING_TYPE)
def parse_reading_pandas(lines: pd.Series) -> pd.DataFrame:
    """Typed reading of each line (all null when invalid), computed in pandas."""
    parts = lines.str.extract(_READING)
    id_ = _bounded(parts[0], _INT_RANGE)
    ts_s = _bounded(parts[1], _BIGINT_RANGE)
    num = _bounded(parts[2], _INT_RANGE)
    valid = id_.notna() & ts_s.notna() & num.notna()
    return pd.DataFrame(
        {
            "id": id_.where(valid).astype("Int32"),
            "ts_s": ts_s.where(valid).astype("Int64"),
            "num": num.where(valid).astype("Int32"),
        }
    )


# ---- map with per-task setup and keyed state -----------------------------


class RichMap:
    """A map function with per-task setup: ``open()`` once, then ``map`` per batch.

    ``map(batch)`` receives rows sorted by key and arrival order and returns
    the output rows for that batch; state set up in ``open`` lives for the task.
    """

    def open(self) -> None:
        pass

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError


class KeyCounter(RichMap):
    """Example rich map: a per-key counter that starts at 0 and adds 1 per row."""

    def __init__(self, key: str, keep: Sequence[str]):
        self.key = key
        self.keep = list(keep)

    def open(self) -> None:
        self.last: tuple[Any, int] | None = None

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        # Rows come sorted by key, so only the last key can go on in the next batch.
        keys = batch[self.key]
        out = batch[self.keep].copy()
        out["cnt"] = (batch.groupby(self.key, sort=False, dropna=False).cumcount() + 1).astype("int64")
        if self.last is not None and len(batch):
            key, count = self.last
            out.loc[keys.isna() if pd.isna(key) else keys == key, "cnt"] += count
        if len(batch):
            self.last = (keys.iloc[-1], int(out["cnt"].iloc[-1]))
        return out


def rich_map(df: DataFrame, make: Callable[[], RichMap], key: str, order: Sequence[str], schema: str) -> DataFrame:
    """Run a keyed rich map: rows of a key meet one instance, in arrival order.

    Rows are hash-partitioned on ``key`` and sorted by ``(key, order)`` within
    each partition, then streamed through ``mapInPandas``; setup runs once per
    task. A generic stateful function is sequential per key, so one key's rows
    are processed by one task (streamed in batches, never held whole); use
    ``running_aggregate`` when the state is an associative aggregate.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = make()
        fn.open()
        for batch in batches:
            yield fn.map(batch)

    placed = df.repartition(key).sortWithinPartitions(key, *order)
    return placed.mapInPandas(run, schema)


# ---- one in, many out -----------------------------------------------------


@udtf(returnType="pos: int, word: string", useArrow=True)
class PipeTokenizer:
    """Example flat map: the tokens of a pipe-delimited line with their positions.

    An empty line gives one empty token; otherwise trailing pipes are dropped,
    a line of only pipes gives nothing, and leading and inner empty tokens
    are kept.
    """

    def eval(self, line: str):
        if line is None:
            return
        if line == "":
            yield 0, ""
            return
        stripped = line.rstrip("|")
        if stripped == "":
            return
        for pos, word in enumerate(stripped.split("|")):
            yield pos, word


def flat_map(df: DataFrame, fn, column: str, keep: Sequence[str]) -> DataFrame:
    """Apply a caller's table function (``@udtf``) to ``column`` of every row.

    Runs as a lateral join: each input row is joined to the rows the function
    returns for it; rows for which it returns nothing give no row.
    """
    return df.lateralJoin(fn(F.col(column).outer())).select(*keep, *[c for c in fn.returnType.fieldNames()])


# ---- pairwise reduce in arrival order --------------------------------------


def keep_newer(older: dict, newer: dict) -> dict:
    """Example reduce function: ``(older, newer) -> newer``."""
    return newer


def _fold_chunk(reduce_fn: Callable[[dict, dict], dict], keys: list[str], out_cols: list[str]):
    def fold(chunk: pd.DataFrame) -> pd.DataFrame:
        results = []
        acc, acc_key = None, None
        for row in chunk.to_dict("records"):
            key = tuple(row[k] for k in keys)
            if acc is not None and key == acc_key:
                acc = reduce_fn(acc, row)
            else:
                if acc is not None:
                    results.append(acc)
                acc, acc_key = row, key
        if acc is not None:
            results.append(acc)
        return pd.DataFrame(results, columns=chunk.columns)[out_cols]

    return fold


def fold_in_order(
    df: DataFrame,
    reduce_fn: Callable[[dict, dict], dict],
    key: str,
    order: str,
    blocks: SeqBlocks,
) -> DataFrame:
    """Fold each key's rows pairwise in ``order`` with a caller's associative function.

    Associativity (which any combinable reduce has) lets the fold run in two
    levels: each (key, block of arrival order) is folded first, then each key
    folds its block results in block order. A hot key is thereby split over
    as many tasks as it has blocks, and the second level sees at most one row
    per block. Rows reach the function sorted by the JVM, many groups per
    Python call. The result has the input's columns.
    """
    cols = df.columns
    schema = df.schema.simpleString()[len("struct<"):-1]
    blocked = df.withColumn("_seq_block", blocks.block())
    partial = map_sorted_groups(
        blocked,
        [key, "_seq_block"],
        [order],
        _fold_chunk(reduce_fn, [key, "_seq_block"], [*cols, "_seq_block"]),
        f"{schema},_seq_block:bigint",
    )
    return map_sorted_groups(
        partial, [key], ["_seq_block", order], _fold_chunk(reduce_fn, [key], cols), schema
    )


# ---- mergeable accumulators -------------------------------------------------


@dataclass(frozen=True)
class Accumulator:
    """A mergeable aggregate: ``zero``, ``add`` (a batch of values), ``merge``, ``result``.

    ``acc_type`` is the Spark type of a partial accumulator, so partials can
    cross the shuffle as ordinary rows.
    """

    zero: Callable[[], Any]
    add: Callable[[Any, pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    acc_type: str
    result_type: str
    # Optional vectorized forms over many keys at once: from grouped values
    # (or grouped partial accumulators) to one accumulator per key.
    add_groups: Callable[[Any], pd.Series] | None = None
    merge_groups: Callable[[Any], pd.Series] | None = None

    def add_all(self, grouped) -> pd.Series:
        if self.add_groups is not None:
            return self.add_groups(grouped)
        return grouped.agg(lambda values: self.add(self.zero(), values))

    def merge_all(self, grouped) -> pd.Series:
        if self.merge_groups is not None:
            return self.merge_groups(grouped)

        def fold(partials: pd.Series):
            total = self.zero()
            for part in partials:
                total = self.merge(total, part)
            return total

        return grouped.agg(fold)


# Example accumulator: starts at 0, adds each row's count, merges by addition.
COUNT_SUM = Accumulator(
    zero=lambda: 0,
    add=lambda acc, values: acc + int(values.sum()),
    merge=lambda a, b: a + b,
    result=lambda acc: acc,
    acc_type="bigint",
    result_type="bigint",
    add_groups=lambda grouped: grouped.sum(),
    merge_groups=lambda grouped: grouped.sum(),
)


# Keys whose partial accumulators a task holds at once.
HELD_KEYS = 1 << 16


def accumulate(df: DataFrame, acc: Accumulator, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Aggregate ``value`` per ``keys`` with a caller's mergeable accumulator.

    Partial accumulators are built per input partition in ``mapInPandas``
    (the map-side combine), shuffled by key and merged by key groups that
    the JVM sorts (``map_sorted_groups``).
    A task passes its partials on whenever it holds more than ``HELD_KEYS`` of
    them, so its memory does not grow with the number of keys, and a hot key
    has one partial for many rows.
    """
    keys = list(keys)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.Series] = []

        def combined() -> pd.Series:
            return acc.merge_all(pd.concat(parts).groupby(level=list(range(len(keys))), sort=False, dropna=False))

        for batch in batches:
            if len(batch):
                parts.append(acc.add_all(batch.groupby(keys, sort=False, dropna=False)[value]))
            if sum(map(len, parts)) > HELD_KEYS:
                parts = [combined()]
                # Where few keys repeat, combining them again would not make them fewer.
                if len(parts[0]) > HELD_KEYS // 2:
                    yield parts.pop().rename("_acc").reset_index()
        if parts:
            yield combined().rename("_acc").reset_index()

    def merged(chunk: pd.DataFrame) -> pd.DataFrame:
        totals = acc.merge_all(chunk.groupby(keys, sort=False, dropna=False)["_acc"])
        return totals.map(acc.result).rename(out).reset_index()

    part = df.select(*keys, value).mapInPandas(partials, f"{key_schema}, _acc {acc.acc_type}")
    return map_sorted_groups(part, keys, [], merged, f"{key_schema}, `{out}` {acc.result_type}")
