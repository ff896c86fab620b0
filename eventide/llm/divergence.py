"""How the sources of a corpus differ in their words.

Documents are grouped by language and source. Each language keeps the terms that
occur in enough of its documents. A term's smoothed share of a group's words, in
parts of ``PARTS``, is compared with its share in another group or in the whole
language; the differences add up to the distance of two sources, and the largest
ones name the terms that are typical of a source.

Two sources are compared over the whole vocabulary, yet most terms occur in few
sources. Terms are therefore put in an order that brings equal columns of counts
together. Each source's column then consists of runs of equal values. Where two
sources' runs overlap, one difference is worked out and multiplied by the length.

Null languages, sources and texts count as empty ones. Repeated rows count each
time. All numbers are exact. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stage

PARTS = 1_000_000_000
# Counts up to this one, times PARTS, are within BIGINT.
_FITS = 2**63 // PARTS - 3
# Terms that a task counts at once, unless one document has more.
TERMS_AT_ONCE = 1 << 24

# Terms are runs of letters A-Z, in lower case, and of characters outside ASCII.
_TERM_BYTES = bytes(b | 0x20 if chr(b).isalpha() and b < 0x80 else b if b >= 0x80 else 0x20 for b in range(256))

COUNTS = "lang string, source string, term string, count long, docs long"
PAIRS = "lang string, a int, b int, value long"


def _words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a column of texts in order, and how many each text has."""
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1]
    letters = b"" if data is None else data[int(offsets[0]) : int(offsets[-1])].to_pybytes()
    letters = np.frombuffer(letters.translate(_TERM_BYTES), np.uint8)
    inside = letters != 0x20
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    # A text starts a new term, even if the one before ends with a letter.
    bounds = offsets - offsets[0]
    heads = bounds[bounds < len(letters)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    ends = np.append(0, np.cumsum(np.add.reduceat(inside, starts, dtype=np.int32) if len(starts) else [])).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters[inside])])
    return words, np.diff(np.searchsorted(starts, bounds))


def _count_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences of each term and documents with it, per language and source."""
    numbers: dict[tuple[str, str], int] = {}
    group = np.array([numbers.setdefault(pair, len(numbers)) for pair in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())], np.int64)
    order = np.argsort(group, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    words, per_text = _words(batch["text"].cast(pa.binary()))
    found = words.dictionary_encode()
    del words

    # Sorted by term, then by group and document: equal numbers are one term in one document.
    bits = len(order).bit_length()
    keys = found.indices.to_numpy().astype(np.int64)
    keys <<= bits
    keys |= np.repeat(place, per_text)
    keys.sort()
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    term, owner = keys[heads] >> bits, group[order][keys[heads] & ((1 << bits) - 1)]
    new = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    names = [pa.array([pair[i] for pair in numbers], pa.string()).take(pa.array(owner[new])) for i in (0, 1)]
    counts, docs = np.diff(np.append(heads[new], len(keys))), np.diff(np.append(new, len(heads)))
    terms = found.dictionary.take(pa.array(term[new])).cast(pa.string())
    return pa.RecordBatch.from_arrays([*names, terms, pa.array(counts), pa.array(docs)], ["lang", "source", "term", "count", "docs"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of ``_count_texts`` for one portion of a task's documents after another."""
    for batch in batches:
        # A term takes two bytes at least, with what parts it from the next.
        portion = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // (2 * TERMS_AT_ONCE)
        bounds = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
        for low, high in zip(bounds, [*bounds[1:], len(portion)]):
            yield _count_texts(batch.slice(low, high - low))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``count`` of a group's ``total`` words; more than BIGINT holds in between."""
    wide = [c.cast("decimal(19,0)") for c in (count, total, terms)]
    whole = F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * (wide[0] + 2), F.nullif(wide[1] + 2 * wide[2], F.lit(0).cast("decimal(19,0)")))
    # Decimals are slow, and few counts need them.
    fits = (count <= _FITS) & (total <= 2**62) & (terms <= 2**60)
    two, none = F.lit(2).cast("bigint"), F.lit(0).cast("bigint")
    short = F.call_function("div", F.lit(PARTS).cast("bigint") * (count + two), F.nullif(total + two * terms, none))
    return F.coalesce(F.when(fits, short).otherwise(whole.cast("bigint")) + 1, F.lit(1)).cast("bigint")


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encoding of a column: where each run starts, and its value."""
    starts = np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)
    return starts, values[starts]


def _distances(columns: list[tuple[np.ndarray, np.ndarray]], ends: np.ndarray) -> np.ndarray:
    """Summed differences of each pair of run-length columns; ``ends`` counts the terms before each row."""
    out = np.zeros((len(columns), len(columns)), np.int64)
    for a, (starts, shares) in enumerate(columns):
        for b, (other_starts, other_shares) in enumerate(columns[:a]):
            cuts = np.union1d(starts, other_starts)
            p = shares[np.searchsorted(starts, cuts, "right") - 1]
            q = other_shares[np.searchsorted(other_starts, cuts, "right") - 1]
            out[b, a] = ((p - q) ** 2 // (p + q) * np.diff(ends[np.append(cuts, len(ends) - 1)])).sum()
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances of all sources of a language over the rows of one task, sorted by language and cells."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        bounds = np.flatnonzero(np.append(True, langs[1:] != langs[:-1])).tolist() if len(langs) else []
        for low, high in zip(bounds, [*bounds[1:], len(langs)]):
            part = batch.slice(low, high - low)
            cells, none = part["cells"], np.array(part["none"][0].as_py(), np.int64)
            row = np.repeat(np.arange(len(part)), np.diff(cells.offsets.to_numpy()))
            slot, share = (cells.flatten().field(name).to_numpy() for name in ("slot", "share"))
            columns = []
            for source, absent in enumerate(none.tolist()):
                values = np.full(len(part), absent, np.int64)
                here = slot == source
                values[row[here]] = share[here]
                columns.append(_runs(values))
            found = _distances(columns, np.append(0, np.cumsum(part["terms"].to_numpy())))
            totals[langs[low]] = totals.get(langs[low], 0) + found
    for lang, found in totals.items():
        a, b = np.nonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(a), pa.string()), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(found[a, b])], ["lang", "a", "b", "value"]
        )


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between sources (``part`` = ``pair``) and their typical terms (``term``), per language and source.

    Columns: ``lang, source, part, item, value, rank``. ``item`` is the other
    source or the term. All pairs are listed, and the first ``top_terms`` terms.
    """
    filled = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    # All counts of a term meet in one task, so that its totals need no further shuffle.
    counted = filled.mapInArrow(_count, COUNTS).repartition("lang", "term").groupBy("lang", "source", "term")
    counts = counted.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    common = counts.withColumns({"in_lang": F.sum("count").over(everywhere), "in_docs": F.sum("docs").over(everywhere)})
    kept = stage(common.where(F.col("in_docs") >= min_docs).drop("docs", "in_docs"), "common-terms")

    # One row per group; a language's groups are as many as its sources.
    words = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    groups = filled.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn("slot", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    groups = stage(groups, "source-groups")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "slot", _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("usual"),
    )
    typical = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), _difference(F.col("share"), F.col("usual")).alias("value"))

    # Terms with equal cells are one row; sorting brings rows with equal columns together.
    cells = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("slot", "share"))).alias("cells"))
    columns = cells.groupBy("lang", "cells").agg(F.count(F.lit(1)).alias("terms"))
    absent = F.struct("slot", _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"))
    none = groups.groupBy("lang").agg(F.sort_array(F.collect_list(absent))["share"].alias("none"))
    placed = stage(columns.join(none, "lang"), "term-columns").repartitionByRange("lang", "cells").sortWithinPartitions("lang", "cells")
    sums = placed.mapInArrow(_compare, PAIRS).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))

    one = groups.select("lang", "source", F.col("slot").alias("own"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("slot").alias("its"))
    pairs = one.join(other, "lang").where("own <> its").withColumns({"a": F.least("own", "its"), "b": F.greatest("own", "its")})
    pairs = pairs.join(sums, ["lang", "a", "b"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))

    parts = [_ranked(pairs).withColumn("part", F.lit("pair")), _ranked(typical).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")
