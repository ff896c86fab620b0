"""Repeated deliveries on streams, recognised by merged ranges of numbers seen.

``dropDuplicates`` keeps one state row per number for as long as the stream
lives. Here numbers are handled in blocks, and a block's state is the list of
ranges without a gap: one range where all numbers have come, however many those
are. A number that is still missing stays missing, so a late row is never taken
for a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.streaming.runner import require_rocksdb_state

# A block holds 2^18 numbers. At worst every other one is missing: 2 MB of ranges.
BLOCK_BITS = 18

_BLOCK_COLUMN = "_number_block"


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join ranges (one at least, none with a number of another) that follow each other without a gap."""
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    gaps = np.flatnonzero(starts[1:] - 1 > ends[:-1])
    return starts[np.append(0, gaps + 1)], ends[np.append(gaps, len(ends) - 1)]


def unseen(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of the first row of each of ``numbers`` that lies in no range."""
    values, first = np.unique(numbers, return_index=True)
    if len(starts) == 0:
        return first
    at = np.searchsorted(starts, values, side="right") - 1
    return first[(at < 0) | (values > ends[np.maximum(at, 0)])]


class FirstArrivals(StatefulProcessor):
    def __init__(self, number: str, within: tuple[str, ...], columns: list[str]):
        self.number = number
        self.within = within
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ranges = handle.getValueState("ranges", "starts binary, ends binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        saved = self.ranges.get() if self.ranges.exists() else (b"", b"")
        starts, ends = (np.frombuffer(bytes(part), np.int64) for part in saved)
        for batch in rows:
            numbers = batch[self.number].to_numpy(np.int64)
            new = unseen(numbers, starts, ends)
            if len(new):
                starts, ends = merge_ranges(np.append(starts, numbers[new]), np.append(ends, numbers[new]))
                # Spark hands over the grouping columns in the key alone.
                yield batch.iloc[np.sort(new)].assign(**dict(zip(self.within, key)))[self.columns]
        self.ranges.update((starts.tobytes(), ends.tobytes()))

    def close(self) -> None:
        pass


def first_arrivals(stream: DataFrame, number: str = "seq", within: tuple[str, ...] = ()) -> DataFrame:
    """Each ``number`` of a stream once; later rows with the same one are dropped.

    Numbers count per value of the ``within`` columns, such as a topic and its
    partition. Rows without a number are dropped.
    """
    require_rocksdb_state(stream.sparkSession)
    placed = stream.where(F.col(number).isNotNull()).withColumn(_BLOCK_COLUMN, F.shiftright(F.col(number).cast("bigint"), BLOCK_BITS))
    processor = FirstArrivals(number, within, stream.columns)
    return placed.groupBy(*within, _BLOCK_COLUMN).transformWithStateInPandas(processor, stream.schema, "append", "None")
