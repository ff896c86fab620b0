"""Keyed process functions on a stream (``transformWithStateInPandas``).

The same callback contract as ``operators.process``: ``fn(row, ctx)`` sees
each row of a key in arrival order with a context holding the key, the
row's event time and a per-key state dictionary, and yields output rows.
Here the state dictionary survives across micro-batches and restarts in a
``ValueState`` (JSON text) of the state store. A row that comes after a later
one of its key stops the query with ``OutOfOrderError``, since the callback has
seen the later one already. Repeated deliveries have to be removed before.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.process import KeyedContext, ProcessFn
from eventide.streaming.keyed import OutOfOrderError
from eventide.streaming.runner import require_rocksdb_state

_LAST_ORDER = "__last_order__"
# Rows that are Python objects at once; the others of a key wait as columns.
ROWS_AT_ONCE = 10_000


class CallbackProcessor(StatefulProcessor):
    def __init__(self, fn: ProcessFn, order: str, out_cols: Sequence[str], time_ms: str | None = None):
        self.fn = fn
        self.order = order
        self.out_cols = list(out_cols)
        self.time_ms = time_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.saved = handle.getValueState("callback_state", "state string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state = json.loads(self.saved.get()[0]) if self.saved.exists() else {}
        last = state.pop(_LAST_ORDER, None)
        batch = pd.concat(rows, ignore_index=True)
        places = batch[self.order].to_numpy().argsort(kind="stable")
        if last is not None and len(batch) and batch[self.order].iloc[places[0]] <= last:
            raise OutOfOrderError(f"row {batch[self.order].iloc[places[0]]} of key {key!r} arrived after row {last}; land files in arrival order")
        ctx = KeyedContext(tuple(key), state=state)
        for start in range(0, len(batch), ROWS_AT_ONCE):
            out: list[dict] = []
            for row in batch.iloc[places[start : start + ROWS_AT_ONCE]].to_dict("records"):
                ctx.timestamp_ms = None if self.time_ms is None else row[self.time_ms]
                out.extend(self.fn(row, ctx))
            if out:
                yield pd.DataFrame(out, columns=self.out_cols)
        if len(batch):
            last = int(batch[self.order].iloc[places[-1]])
        self.saved.update((json.dumps({**ctx.state, _LAST_ORDER: last}),))

    def close(self) -> None:
        pass


def process_keyed_stream(
    stream: DataFrame,
    fn: ProcessFn,
    keys: Sequence[str],
    order: str,
    schema: str,
    time_ms: str | None = None,
) -> DataFrame:
    """Run ``fn(row, ctx)`` on every row of each key of a stream; emit what it yields.

    Switches the session to the RocksDB state store if it uses another one.
    """
    require_rocksdb_state(stream.sparkSession)
    out_cols = [part.strip().split(" ")[0] for part in schema.split(",")]
    processor = CallbackProcessor(fn, order, out_cols, time_ms)
    return stream.groupBy(*keys).transformWithStateInPandas(processor, schema, "append", "None")
