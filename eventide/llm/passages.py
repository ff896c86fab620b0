"""Removal of passages that an earlier document holds already, word for word.

A window is ``window`` consecutive words. Every word goes that lies in a window
which also starts in a document with a smaller id.

Hashing all windows would move as many rows as there are words. Two equal
windows start at any two places, but a difference cover (a few remainders modulo
a period, such that each difference occurs between two of them) has a shift by
which both places land on cover positions. So only short anchors at cover
positions are hashed: any equal windows hold a common one.

An anchor comes with its context, the words of all windows around it. Where a
smaller document has the same context, all of it goes, and nothing more is to be
done. This settles the inside of long matches. Only where equal anchors have
different contexts, at the ends of a match, are the windows between compared one
by one.

Each task first settles what it can among its own documents. What it passes on
per anchor or window is then a few rows, however many documents share it.

A null text has no words. A null id counts as the largest one. Rows that share an
id do not remove each other's words, and rows repeated as a whole are treated
alike. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stage

# Difference covers: for every period, remainders with each difference between two of them.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
# Bytes of text hashed at once, unless a single word is longer.
PIECE = 1 << 22

# What a row says about its context: whether a smaller document has it is open, it
# is so, or (for the whole anchor) other contexts exist. ``ENDS`` is open too, at the end of a match.
OPEN, KNOWN, OTHERS, ENDS = range(4)

SPOTS = "anchor long, context long, doc long, tag int, start int, length int, state int"
WINDOWS = "first long, second long, doc long, tag int, start int, known boolean"
KEPT = "doc_id long, n_words long, n_removed long, text string"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hash_piece(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of ``data``, where a new text begins at each of ``breaks``."""
    word = (data != 32) & ((data < 9) | (data > 13))
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[breaks] = word[breaks]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    values = _mixed(((place.astype(np.uint64) + np.uint64(1)) << np.uint64(8)) | data)
    values[~word] = 0
    return _mixed(np.add.reduceat(values, starts)), starts


class Words:
    """Word hashes of the texts in a batch, and hashes of runs of words."""

    def __init__(self, texts: pa.Array):
        blobs = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        data = np.frombuffer(b"".join(blobs), np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(b) for b in blobs]))).astype(np.int64)
        hashes, starts, low = [], [], 0
        while low < len(data):
            high = min(low + PIECE, len(data))
            while high < len(data) and high not in offsets[np.searchsorted(offsets, high) :][:1] and data[high] not in b" \t\n\v\f\r":
                high += 1
            breaks = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
            found, at = _hash_piece(data[low:high], breaks)
            hashes.append(found)
            starts.append(at + low)
            low = high
        self.hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        places = np.concatenate([*starts, np.zeros(0, np.int64)])
        # Where each text's words begin, with the end of the last one.
        self.begins = np.searchsorted(places, offsets)
        self.counts = np.diff(self.begins)
        self._sums = [self._prefix(self.hashes, 0x9E3779B97F4A7C15), self._prefix(_mixed(self.hashes + np.uint64(1)), 0xC2B2AE3D27D4EB4F)]

    @staticmethod
    def _prefix(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
        """Sums of values times rising powers of an odd base, and the powers of its inverse."""

        def powers(of: int) -> np.ndarray:
            steps = np.full(len(values) + 1, of, np.uint64)
            steps[0] = 1
            return np.cumprod(steps)

        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base)[:-1], out=sums[1:])
        return sums, powers(pow(base, -1, 1 << 64))

    def runs(self, start: np.ndarray, length: np.ndarray | int, which: int) -> np.ndarray:
        """Hash of each run of words, by one of two independent functions."""
        sums, inverse = self._sums[which]
        return _mixed((sums[start + length] - sums[start]) * inverse[start]).view(np.int64)


def cover(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves three tenths of a window to anchors, and its remainders."""
    period = max(p for p in COVERS if p <= max(0.7 * window, 3))
    return period, COVERS[period]


def _spots(words: Words, docs: np.ndarray, tags: np.ndarray, window: int) -> list[np.ndarray]:
    """Anchors of all texts, with what the batch itself tells about their contexts."""
    period, remainders = cover(window)
    size = window - period + 1
    text = np.repeat(np.arange(len(docs)), words.counts)
    place = np.arange(len(text)) - words.begins[text]
    count = words.counts[text]
    at = np.flatnonzero(np.isin(place % period, remainders) & (place + size <= count) & (count >= window))
    text, place, count = text[at], place[at], count[at]
    start, end = np.maximum(place - period + 1, 0), np.minimum(place + window, count)
    anchor, context, doc = words.runs(at, size, 0), words.runs(words.begins[text] + start, end - start, 1), docs[text]

    order = np.lexsort((doc, context, anchor))
    anchor, context, doc, text, start, end = (x[order] for x in (anchor, context, doc, text, start, end))
    if not len(anchor):
        return [anchor, context, doc, tags[text], start, end, start]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new_context = new_anchor | np.append(True, context[1:] != context[:-1])
    lowest = doc[np.flatnonzero(new_context)][np.cumsum(new_context) - 1]
    group = np.cumsum(new_anchor) - 1
    several = np.bincount(group, new_context) > 1
    state = np.where(doc > lowest, KNOWN, np.where(several[group], ENDS, OPEN))
    # An anchor with several contexts is left to tasks by context. One row tells those by anchor.
    told = anchor[new_anchor][several]
    spread = np.where(several[group], _mixed((anchor ^ context).view(np.uint64)).view(np.int64), anchor)
    # What is settled meets no other row, so it goes anywhere.
    spread = np.where(state == KNOWN, _mixed((doc ^ (start << 32)).view(np.uint64)).view(np.int64), spread)
    zero = np.zeros(len(told), np.int64)
    rows = [spread, context, doc, tags[text], start, end - start, state]
    return [np.append(a, b) for a, b in zip(rows, [told, zero, zero, zero, zero, zero, zero + OTHERS])]


def _record(columns: list[np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(f.type.to_pandas_dtype()), f.type) for c, f in zip(columns, schema)], schema=schema)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of batches with about ``PIECE`` bytes of text, one text at least."""
    for batch in batches:
        sizes = np.cumsum([len(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()])
        low = 0
        while low < batch.num_rows:
            high = max(int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + PIECE)), low + 1)
            yield batch.slice(low, high - low)
            low = high


def _find_spots(docs: DataFrame, window: int) -> DataFrame:
    schema = pa.schema([(n, pa.int64()) for n in ("anchor", "context", "doc")] + [(n, pa.int32()) for n in ("tag", "start", "length", "state")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            yield _record(_spots(Words(part["text"]), part["doc"].to_numpy(), part["tag"].to_numpy(), window), schema)

    return docs.mapInArrow(find, SPOTS)


def _judge(spots: DataFrame) -> DataFrame:
    """Contexts that a smaller document has too (``gone``), and those at the end of a match."""
    state, doc = F.col("state"), F.col("doc")
    open_ = state.isin(OPEN, ENDS)
    same, anchor = Window.partitionBy("anchor", "context"), Window.partitionBy("anchor")
    asked = F.when(open_, doc)
    met = spots.repartition("anchor").withColumn("lowest", F.min(asked).over(same))
    # Other contexts of the anchor matter if they are in another document.
    contexts = F.when(open_, F.col("context"))
    differ = (F.min(contexts).over(anchor) < F.max(contexts).over(anchor)) & (F.min(asked).over(anchor) < F.max(asked).over(anchor))
    ends = (state == ENDS) | (F.max(state == OTHERS).over(anchor)) | F.coalesce(differ, F.lit(False))
    judged = met.withColumn("ends", ends).withColumn("gone", (state == KNOWN) | (open_ & (doc > F.col("lowest"))))
    return judged.where((state != OTHERS) & (F.col("gone") | F.col("ends"))).select("doc", "tag", "start", "length", "gone")


def _per_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "length")).alias("ranges"))


def _marked(ranges: pa.Array, begins: np.ndarray, total: int, less: int = 0) -> np.ndarray:
    """Which of all words of a batch lie in the ``ranges`` of their text, each shortened by ``less``."""
    steps = np.zeros(total + 1, np.int64)
    flat = ranges.flatten()
    counts = np.diff(ranges.offsets.to_numpy()) if not ranges.null_count else np.array([len(r) if r else 0 for r in ranges.to_pylist()])
    start = np.repeat(begins[:-1], counts) + flat.field("start").to_numpy()
    np.add.at(steps, start, 1)
    np.add.at(steps, start + flat.field("length").to_numpy() - less, -1)
    return np.cumsum(steps[:-1]) > 0


def _compare_windows(docs: DataFrame, ends: DataFrame, window: int) -> DataFrame:
    """Windows in the contexts at the ends of matches that a smaller document has too."""
    schema = pa.schema([(n, pa.int64()) for n in ("first", "second", "doc")] + [("tag", pa.int32()), ("start", pa.int32()), ("known", pa.bool_())])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words = Words(part["text"])
            at = np.flatnonzero(_marked(part["ranges"], words.begins, len(words.hashes), window - 1))
            text = np.searchsorted(words.begins, at, "right") - 1
            first, second, doc = words.runs(at, window, 0), words.runs(at, window, 1), part["doc"].to_numpy()[text]
            order = np.lexsort((doc, second, first))
            first, second, doc, text, at = (x[order] for x in (first, second, doc, text, at))
            new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[: len(first)]
            known = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
            yield _record([first, second, doc, part["tag"].to_numpy()[text], at - words.begins[text], known], schema)

    found = docs.join(_per_document(ends), ["doc", "tag"]).select("doc", "tag", "text", "ranges").mapInArrow(windows, WINDOWS)
    # What is known needs no comparison and is spread by its place.
    spread = F.when(F.col("known"), F.xxhash64("doc", "start"))
    lowest = F.min("doc").over(Window.partitionBy("first", "second", "apart"))
    judged = found.withColumn("apart", spread).withColumn("lowest", lowest)
    return judged.where(F.col("known") | (F.col("doc") > F.col("lowest"))).select("doc", "tag", "start", F.lit(window).alias("length"))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        texts = [(t or b"").split() for t in part["text"].cast(pa.binary()).to_pylist()]
        begins = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        gone = _marked(part["ranges"], begins, int(begins[-1]))
        removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[begins])
        kept = []
        for words, low, n in zip(texts, begins.tolist(), removed.tolist()):
            if n:
                words = [words[i] for i in np.flatnonzero(~gone[low : low + len(words)]).tolist()]
            kept.append(b" ".join(words))
        columns = [part["doc_id"], pa.array(np.diff(begins)), pa.array(removed.astype(np.int64)), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])


def text_tag(text: Column) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(text).cast("string").substr(-9, 9).cast("int")


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per row of ``docs`` its words without repeated passages, joined by one space.

    Columns: ``doc_id, n_words, n_removed, text``.
    """
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1).cast("bigint"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), doc.alias("doc"), text_tag(F.coalesce("text", F.lit(""))).alias("tag"), "text")
    spots = stage(_judge(_find_spots(rows.select("doc", "tag", "text"), window)), "shared-contexts")
    ends = spots.where(~F.col("gone"))
    gone = spots.where("gone").drop("gone").unionByName(_compare_windows(rows.drop("doc_id"), ends, window))
    return rows.join(_per_document(gone), ["doc", "tag"], "left").select("doc_id", "text", "ranges").mapInArrow(_strip, KEPT)
