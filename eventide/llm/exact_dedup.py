"""Exact duplicate removal by lookups in a minimal perfect hash of known texts.

``build_index`` turns the distinct texts of a corpus into shards of a minimal
perfect hash: every slot holds the full SHA-256 digest of one text, the id of
the document that stays for it, and how many rows have it. ``match`` looks
rows up. The hash sends an unknown text to some slot too, so a row is only a
repeat when all bytes of the digest in its slot are equal. Rows whose text the
index does not hold are grouped among themselves.

A null text counts as empty. Of equal texts the largest ``doc_id`` stays (null
only if all are null); of whole rows repeated with one ``doc_id``, one stays.
An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import row_key, stage, text_digest

SHARD_TEXTS = 32_768
# A shard that holds over one part in MAX_HOT of all rows is looked up in several
# tasks; there are fewer such shards than that, so their list can be broadcast.
MAX_HOT = 10_000

INDEX = "shard long, levels array<binary>, sizes array<long>, digests binary, keep_ids array<long>, counts array<long>"
MATCHES = "doc_id long, digest binary, keep_id long, group_size long, kept boolean"


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest (four 64-bit words) in the bit table of ``level``."""
    h = np.full(len(keys), (level * 0x9E3779B97F4A7C15 + 1) & 0xFFFFFFFFFFFFFFFF, np.uint64)
    for word in range(4):
        h = (h ^ keys[:, word]) * np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(32)
    return (h % np.uint64(size)).astype(np.int64)


def build_levels(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit tables of a minimal perfect hash over distinct digests, and each digest's slot.

    A digest alone at its place in a table is settled there; those that meet
    go on to the next, smaller table. Slots number the settled places in order.
    """
    levels, slots, left, base = [], np.empty(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        size = len(left) * 3 // 2 + 64
        at = _positions(keys[left], len(levels), size)
        single = np.bincount(at, minlength=size) == 1
        settled = single[at]
        slots[left[settled]] = base + (np.cumsum(single) - 1)[at[settled]]
        levels.append(single)
        base += int(single.sum())
        left = left[~settled]
    return levels, slots


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1, or the slot of another digest, for unknown ones."""
    slots, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for number, single in enumerate(levels):
        at = _positions(keys[left], number, len(single))
        settled = single[at]
        slots[left[settled]] = base + (np.cumsum(single) - 1)[at[settled]]
        base += int(single.sum())
        left = left[~settled]
    return slots


def _keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _index_shard(group: pa.Table) -> pa.Table:
    digests = b"".join(group["digest"].to_pylist())
    levels, slots = build_levels(_keys(digests))
    order = np.argsort(slots)
    ordered = group.take(pa.array(order))
    row = {
        "shard": group["shard"][0].as_py(),
        "levels": [np.packbits(x).tobytes() for x in levels],
        "sizes": [len(x) for x in levels],
        "digests": b"".join(ordered["digest"].to_pylist()),
        "keep_ids": ordered["keep_id"].to_pylist(),
        "counts": ordered["group_size"].to_pylist(),
    }
    fields = [("shard", pa.int64()), ("levels", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())),
              ("digests", pa.binary()), ("keep_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]
    return pa.Table.from_pylist([row], schema=pa.schema(fields))


def _match_cell(rows: pa.Table, index: pa.Table) -> pa.Table:
    """Look up the rows of one cell in its shard; either side may be empty."""
    n = len(rows)
    digests = b"".join(rows["digest"].to_pylist())
    ids = rows["doc_id"].to_pylist()
    keep, size, kept = [None] * n, [None] * n, [None] * n
    if n and len(index):
        shard = index.to_pylist()[0]
        levels = [
            np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)
            for bits, count in zip(shard["levels"], shard["sizes"])
        ]
        slots = find_slots(levels, _keys(digests))
        same = (_keys(shard["digests"])[slots] == _keys(digests)).all(axis=1) & (slots >= 0)
        first = set()
        for i in np.flatnonzero(same).tolist():
            slot = slots[i]
            keep[i], size[i] = shard["keep_ids"][slot], shard["counts"][slot]
            kept[i] = ids[i] == keep[i] and slot not in first
            if kept[i]:
                first.add(slot)
    return pa.table({
        "doc_id": pa.array(ids, pa.int64()), "digest": pa.array(rows["digest"].to_pylist(), pa.binary()),
        "keep_id": pa.array(keep, pa.int64()), "group_size": pa.array(size, pa.int64()), "kept": pa.array(kept, pa.bool_()),
    })


def digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)`` of every row, written once so that texts are read once."""
    return stage(docs.select(F.col("doc_id").cast("long"), F.unhex(text_digest(F.col("text"))).alias("digest")), "digests")


def build_index(rows: DataFrame) -> DataFrame:
    """Index the distinct digests of ``(doc_id, digest)`` rows; one row per shard."""
    groups = stage(
        rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "distinct-texts",
    )
    shards = groups.count() // SHARD_TEXTS + 1
    sharded = groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    return stage(sharded.groupBy("shard").applyInArrow(_index_shard, INDEX), "text-index")


def match(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Look every ``(doc_id, digest)`` row up; the last three columns are null for unknown texts."""
    shards = max(index.count(), 1)
    placed = rows.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    load = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    total = rows.count()
    part = max(total // MAX_HOT, 4 * SHARD_TEXTS)
    hot = F.broadcast(load.where(F.col("n") > part).select("shard", F.ceil(F.col("n") / part).alias("parts")))
    parts = F.coalesce("parts", F.lit(1)).cast("long")
    left = placed.join(hot, "shard", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)).drop("parts")
    right = index.join(hot, "shard", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    return left.groupBy("shard", "part").cogroup(right.groupBy("shard", "part")).applyInArrow(_match_cell, MATCHES)


def exact_dedup(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Decide for every row of ``docs`` (``doc_id``, ``text``) which row stays for its text.

    Texts in ``index`` give way to the document that the index names. Without
    an index, the texts of ``docs`` are indexed first. Returns ``doc_id,
    keep_id, group_size, kept, text_sha256, row_key``.
    """
    rows = digests(docs)
    if index is None:
        found = match(rows, build_index(rows))
    else:
        looked_up = stage(match(rows, index), "text-matches")
        fresh = looked_up.where(F.col("group_size").isNull()).select("doc_id", "digest")
        found = looked_up.where(F.col("group_size").isNotNull()).unionByName(match(fresh, build_index(fresh)))
    sha = F.lower(F.hex("digest"))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", sha.alias("text_sha256"), row_key(F.col("doc_id"), sha).alias("row_key")
    )
