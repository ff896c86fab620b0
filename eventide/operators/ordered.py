"""Running aggregates over arrival order that stay parallel on hot keys.

Many jobs emit, for every row, an aggregate over the rows of the same key
that arrived at or before it: running sums and counts, a global watermark
(running maximum of event time), running minima for late firings. The plain
form ``agg(...).over(Window.partitionBy(key).orderBy(seq))`` sorts every key
in one task, so a key holding a third of the rows (or a global watermark,
which has no key at all) serialises the job.

Here arrival order is cut into contiguous *blocks* of ``seq``:

1. rows are shuffled once by ``(key, block)``, so a hot key spreads over as
   many tasks as it has blocks;
2. each ``(key, block)`` gets its total (a map-side-combined aggregate);
3. a per-key prefix over block totals gives what came before each block;
   a key has little over ``max_blocks`` blocks, so that window is bounded;
4. rows are joined back to their block's prefix (co-partitioned with step 1)
   and finish with a window inside the block.

The number of blocks comes from one pass over the order column
(``plan_blocks``), so the block prefix table has a proven size bound.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from eventide.session import checkpoint_root

# Rows per block aimed for, and the cap on blocks. With the cap a key's block
# prefix has at most 65,536 rows; at 10^12 rows a block holds ~15M rows and a
# key holding a third of them still spreads over every block.
DEFAULT_ROWS_PER_BLOCK = 1 << 16
DEFAULT_MAX_BLOCKS = 1 << 16

# Rows that one task puts in order where there is no key or order is kept. Left to adaptive execution,
# tasks grow with the input until each shuffles 64 MB, and need over a GB of memory.
ROWS_PER_TASK = 1 << 18

_BLOCK = "_seq_block"
_BLOCK_TOTAL = "_block_total"
_BEFORE = "_before_block"


# Where the order column is cut first. The outer cuts part off a few extreme
# values, which would otherwise stretch the blocks over an empty range.
CUTS = (0.0001, 0.001, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999, 0.9999)


@dataclass(frozen=True)
class SeqBlocks:
    """Contiguous ranges of an integer order column, in pieces ``(low, first block, span)``.

    In a piece, block = first block + (column - low) div span. ``rows`` is how
    many rows the blocks were planned for.
    """

    column: str
    pieces: tuple[tuple[int, int, int], ...]
    rows: int = 0

    def block(self) -> Column:
        cases = [f"{first}L + (`{self.column}` - ({low}L)) div {span}L" for low, first, span in self.pieces]
        whens = " ".join(
            f"WHEN `{self.column}` < {nxt[0]}L THEN {case}" for case, nxt in zip(cases, self.pieces[1:])
        )
        return F.expr(f"CASE {whens} ELSE {cases[-1]} END" if whens else cases[-1])


def plan_blocks(
    df: DataFrame,
    column: str = "seq",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    max_blocks: int = DEFAULT_MAX_BLOCKS,
) -> SeqBlocks:
    """Choose blocks of similar row counts for ``df`` from one aggregate pass over ``column``.

    Quantiles cut the column into pieces, and each piece has as many blocks as
    its rows need (one at least). Only these few numbers reach the driver.
    """
    row = df.select(
        F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(column).alias("n"),
        F.percentile_approx(column, list(CUTS), 100_000).alias("cuts"),
    ).first()
    if row is None or row["lo"] is None:
        return SeqBlocks(column, ((0, 0, 1),))
    target = max(rows_per_block, row["n"] / max_blocks, 1)
    ends = {int(row["hi"]) + 1: 1.0}
    for share, cut in sorted(zip(CUTS, row["cuts"]), reverse=True):
        if cut > row["lo"]:
            ends[int(cut)] = share
    pieces, low, before, first = [], int(row["lo"]), 0.0, 0
    for end, share in sorted(ends.items()):
        count = max(1, math.ceil((share - before) * row["n"] / target))
        span = max(1, math.ceil((end - low) / count))
        pieces.append((low, first, span))
        first += math.ceil((end - low) / span)
        low, before = end, share
    return SeqBlocks(column, tuple(pieces), row["n"])


def _agg(func: str):
    return {"sum": F.sum, "max": F.max, "min": F.min}[func]


def _combine(func: str, before: Column, within: Column) -> Column:
    if func == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if func == "max":
        return F.greatest(before, within)
    return F.least(before, within)


def _tasks(df: DataFrame, blocks: SeqBlocks) -> int:
    return max(math.ceil(blocks.rows / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)


def arranged(
    df: DataFrame, *, keys: Sequence[str], order: Sequence[str], blocks: SeqBlocks, distinct_on: Sequence[str] | None = None
) -> DataFrame:
    """Rows shuffled and sorted once for several running aggregates, and kept on the executors' disks.

    ``running_aggregate`` takes them, or what a filter leaves of them, with
    ``placed=True`` and the same ``keys``, ``order`` and ``blocks``. Call
    ``unpersist()`` on them in the end.
    """
    part = [*keys, _BLOCK]
    rows = df.withColumn(_BLOCK, blocks.block()).repartition(_tasks(df, blocks), *part)
    if distinct_on:
        rows = rows.dropDuplicates([*part, *distinct_on])
    rows = rows.sortWithinPartitions(*part, *order).persist(StorageLevel.DISK_ONLY)
    rows.count()
    return rows


def running_aggregate(
    df: DataFrame,
    value: Column | str | Mapping[str, Column],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: SeqBlocks,
    func: str = "sum",
    out: str = "running",
    include_current: bool = True,
    distinct_on: Sequence[str] | None = None,
    materialize: bool | None = None,
    placed: bool = False,
) -> DataFrame:
    """Add ``out`` = ``func`` of ``value`` over the same-key rows up to this one.

    ``order`` is a unique arrival order whose first column is
    ``blocks.column``. With ``include_current=False`` the row itself is left
    out (rows strictly before it). ``distinct_on`` drops repeated deliveries
    (rows equal in those columns) inside the same shuffle; repeated rows must
    agree on ``keys`` and ``order``. ``func`` is ``sum``, ``max`` or ``min``
    (``min``/``max`` also work on structs, compared field by field). A mapping
    of names to values adds one aggregate for each, instead of ``out``.
    Rows from ``arranged`` are ``placed`` already and not shuffled again.

    With ``materialize`` the shuffled, de-duplicated rows are checkpointed
    once to the shared checkpoint folder: both the block totals and the
    final window then read them (keeping their hash partitioning) instead
    of scanning and shuffling the input twice, and a lost executor does not
    force the input to be read again. Without it, the block totals are a
    map-side-combined aggregate straight from the input (only one row per
    key and block crosses the network), which suits inputs that are cheap to
    read twice. By default rows are materialized when repeats must be
    dropped first (``distinct_on``) and not otherwise.
    """
    if func not in ("sum", "max", "min"):
        raise ValueError(f"unsupported running aggregate {func!r}")
    keys = list(keys)
    part = [*keys, _BLOCK]
    agg = _agg(func)
    values = value if isinstance(value, Mapping) else {out: F.col(value) if isinstance(value, str) else value}

    if materialize is None:
        materialize = bool(distinct_on)
    blocked = df if placed else df.withColumn(_BLOCK, blocks.block())
    if placed:
        rows = blocked
    elif keys:
        rows = blocked.repartition(*part)
    else:
        rows = blocked.repartition(_tasks(df, blocks), *part)
    if distinct_on:
        rows = rows.dropDuplicates([*part, *distinct_on])
    if materialize:
        checkpoint_root(rows.sparkSession)
        rows = rows.checkpoint(eager=True)

    # A repeat cannot change a block's max or min, only its sum, so those
    # totals may come straight from the input.
    needs_distinct = bool(distinct_on) and func == "sum"
    source = rows if materialize or needs_distinct else blocked
    if materialize and not keys:
        # Spark shuffles checkpointed rows once more for the window, into tasks that would grow again.
        rows = rows.repartition(_tasks(df, blocks), *part)
    names = {name: (f"{_BLOCK_TOTAL}{i or ''}", f"{_BEFORE}{i or ''}") for i, name in enumerate(values)}
    totals = source.groupBy(*part).agg(*(agg(column).alias(names[name][0]) for name, column in values.items()))
    prefix_window = (Window.partitionBy(*keys) if keys else Window).orderBy(_BLOCK)
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*part, *(agg(total).over(prefix_window).alias(before) for total, before in names.values()))
    if not keys:
        # One row per block, about max_blocks rows: a proven bound.
        prior = F.broadcast(prior)
    elif placed:
        # Into as many tasks as the rows, or Spark may shuffle the rows to match.
        prior = prior.repartition(_tasks(df, blocks), *part)

    row_window = (
        Window.partitionBy(*part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    joined = rows.join(prior, part, "left")
    return joined.withColumns(
        {name: _combine(func, F.col(names[name][1]), agg(column).over(row_window)) for name, column in values.items()}
    ).drop(_BLOCK, *(before for _, before in names.values()))
