"""Run a Python function over complete key groups, many groups per call.

``groupBy(...).applyInPandas`` pays a fixed cost per group, which dominates
when there are millions of small groups (one per word and window). Here rows
are hash-partitioned on the keys and sorted within each partition by the
JVM, then streamed once through ``mapInPandas``: each call gets a chunk of
*complete* groups (a group cut by an Arrow batch boundary is carried into the
next chunk), so the function can work on many groups with vectorized pandas.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def complete_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Re-chunk key-sorted batches so that no group is split across chunks.

    The still-open last group is kept as a list of pieces and concatenated
    once when it closes, so a group spanning many batches costs linear time.
    Keys must be non-null.
    """
    keys = list(keys)
    pending: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        batch = batch.reset_index(drop=True)
        key_frame = batch[keys]
        changed = (key_frame != key_frame.shift()).any(axis=1).to_numpy()
        if pending:
            open_key = tuple(pending[-1][keys].iloc[-1])
            changed[0] = open_key != tuple(key_frame.iloc[0])
        else:
            changed[0] = True
        starts = np.flatnonzero(changed)
        if len(starts) == 0:
            pending.append(batch)
            continue
        last_start = int(starts[-1])
        done = pending + ([batch.iloc[:last_start]] if last_start > 0 else [])
        if done:
            yield pd.concat(done, ignore_index=True)
        pending = [batch.iloc[last_start:]]
    if pending:
        yield pd.concat(pending, ignore_index=True)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``fn`` to chunks of complete groups of ``keys``, rows sorted by ``order``.

    Within a chunk, rows are ordered by ``(keys, order)``. ``fn`` returns the
    output rows for the groups it was given.
    """
    keys, order = list(keys), list(order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in complete_groups(batches, keys):
            out = fn(chunk)
            if out is not None and len(out):
                yield out

    placed = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return placed.mapInPandas(run, schema)
