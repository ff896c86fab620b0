"""Keyed process functions: a caller's callback per row with key, time and state.

The callback sees each row of a key in arrival order together with a
context holding the key, the row's event time and a per-key state
dictionary, and may emit any number of output rows. Rows reach Python
sorted by the JVM in Arrow batches. A generic callback is sequential per
key, so one key's rows run in one task (streamed, never held in memory
together).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame


@dataclass
class KeyedContext:
    key: tuple
    timestamp_ms: int | None = None
    state: dict[str, Any] = field(default_factory=dict)


ProcessFn = Callable[[dict, KeyedContext], Iterable[dict]]


def process_keyed(
    df: DataFrame,
    fn: ProcessFn,
    keys: Sequence[str],
    order: Sequence[str],
    schema: str,
    time_ms: str | None = None,
) -> DataFrame:
    """Run ``fn(row, ctx)`` on every row of each key, in ``order``; emit what it yields.

    Rows are hash-partitioned on the keys and sorted by ``(keys, order)`` in
    the JVM, then streamed through ``mapInPandas``: the context of the current
    key is carried from one Arrow batch to the next, so a key's rows are never
    held in memory together.
    """
    keys, order = list(keys), list(order)
    out_cols = [part.strip().split(" ")[0] for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx: KeyedContext | None = None
        for batch in batches:
            out: list[dict] = []
            for row in batch.to_dict("records"):
                key = tuple(row[k] for k in keys)
                if ctx is None or ctx.key != key:
                    ctx = KeyedContext(key)
                ctx.timestamp_ms = None if time_ms is None else row[time_ms]
                out.extend(fn(row, ctx))
            if out:
                yield pd.DataFrame(out, columns=out_cols)

    placed = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return placed.mapInPandas(run, schema)


RISE_SCHEMA = "id int, seq bigint, ts_s bigint, prev_num int, num int"


def rise_alert(row: dict, ctx: KeyedContext) -> Iterable[dict]:
    """Example callback: emit a reading when it is higher than its sensor's previous one."""
    prev = ctx.state.get("last")
    ctx.state["last"] = row["num"]
    if prev is not None and row["num"] > prev:
        yield {"id": row["id"], "seq": row["seq"], "ts_s": row["ts_s"], "prev_num": prev, "num": row["num"]}
