"""Near-duplicate documents by SimHash fingerprints searched through BK-trees.

A fingerprint has 64 bits; each is set when over half of the hashes of the
text's word shingles have it. Documents are linked when their fingerprints
differ in at most ``radius`` bits, and linked documents form a group.

Equal fingerprints are merged first, so copies cost nothing further. The bits
are then cut into ``radius + 2`` blocks. Two fingerprints within the radius
agree in at least two blocks, so each pair of blocks with its values names a
shard, and every link lies within some shard. Each shard has its own BK-tree:
a child hangs on an edge numbered by its Hamming distance to the parent, and a
search follows only edges whose number is within the radius of the distance
to the parent. A shard returns one link per fingerprint to the smallest one of
its group there, never all pairs. The tree of a heavy shard goes to several
tasks that share its searches.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import row_key, stage, text_digest
from eventide.llm.components import components

SEED = 42
BITS = 64
BUCKET_ROWS = 200_000
# A tree of more fingerprints is searched by several tasks, each for its part of them.
SLICE_ROWS = 200_000
# Query-node pairs that a search may hold at once.
FRONTIER = 4_000_000
HASHES_AT_ONCE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a text in UTF-8 as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for i in range(0, len(spans), HASHES_AT_ONCE):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in spans[i : i + HASHES_AT_ONCE]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column; null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return of.asNondeterministic()(F.coalesce(text, F.lit("")))


def plant(shards: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one BK-tree per run of equal ``shards`` values, all at once.

    Returns each node's root, and the edges in order: ``parent * 65 + distance``
    with the child that hangs there.
    """
    n = len(prints)
    starts = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1]))) if n else np.zeros(0, np.int64)
    root = np.repeat(starts, np.diff(np.append(starts, n)))
    nodes = np.flatnonzero(root != np.arange(n))
    parents, edges, children = root[nodes], [], []
    while len(nodes):
        edge = parents * (BITS + 1) + np.bitwise_count(prints[nodes] ^ prints[parents])
        taken, first, inverse = np.unique(edge, return_index=True, return_inverse=True)
        edges.append(taken)
        children.append(nodes[first])
        parents = nodes[first][inverse]
        below = parents != nodes
        nodes, parents = nodes[below], parents[below]
    edge, child = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (edges, children))
    order = np.argsort(edge)
    return root, edge[order], child[order]


def search(prints, root, edges, children, queries, radius):
    """Pairs ``(query, node)`` within the radius, following only edges that can lead to one."""
    found_q, found_n, nodes = [], [], root[queries]
    while len(queries):
        distance = np.bitwise_count(prints[queries] ^ prints[nodes]).astype(np.int64)
        hit = distance <= radius
        found_q.append(queries[hit])
        found_n.append(nodes[hit])
        low = np.searchsorted(edges, nodes * (BITS + 1) + np.maximum(distance - radius, 0))
        high = np.searchsorted(edges, nodes * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
        count = high - low
        queries = np.repeat(queries, count)
        within = np.arange(len(queries)) - np.repeat(np.cumsum(count) - count, count)
        nodes = children[np.repeat(low, count) + within]
    return np.concatenate(found_q), np.concatenate(found_n)


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked nodes in place; a group is named by its first node."""
    while True:
        a, b = group[a], group[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]


def _link_bucket(radius: int):
    def run(bucket: pa.Table) -> pa.Table:
        shards, prints = bucket["shard"].to_numpy(), bucket["print"].to_numpy()
        order = np.lexsort((prints, shards))
        shards, prints = shards[order], prints[order]
        root, edges, children = plant(shards, prints.view(np.uint64))
        group = np.arange(len(prints))
        sizes = np.bincount(root, minlength=len(prints))[root]
        queries = np.flatnonzero((sizes > 1) & bucket["asks"].to_numpy()[order])
        part = np.cumsum(sizes[queries]) // FRONTIER
        for chunk in np.split(queries, np.flatnonzero(np.diff(part)) + 1):
            if len(chunk):
                _merge(group, *search(prints.view(np.uint64), root, edges, children, chunk, radius))
        linked = group != np.arange(len(prints))
        return pa.table({"a": prints[linked], "b": prints[group[linked]]})

    return run


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``print`` within the radius."""
    blocks = radius + 2
    bounds = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(bounds, bounds[1:])]
    signed = [(a | b) - (1 << BITS if (a | b) >> (BITS - 1) else 0) for a, b in combinations(masks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    buckets = prints.count() * len(signed) // BUCKET_ROWS + 1
    placed = prints.select("print", F.explode(keys).alias("shard"))
    # One row of 16 bytes for each SLICE_ROWS fingerprints at most.
    heavy = F.broadcast(placed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).alias("slices")).where("slices > 1"))
    slices = F.coalesce("slices", F.lit(1).cast("long"))
    spread = placed.join(heavy, "shard", "left").select("print", "shard", slices.alias("slices"), F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))
    trees = spread.select(
        "print", F.when(F.col("slices") == 1, F.col("shard")).otherwise(F.xxhash64("shard", "slice")).alias("shard"),
        (F.pmod(F.xxhash64("print"), "slices") == F.col("slice")).alias("asks"),
    )
    return (
        trees.groupBy(F.pmod("shard", F.lit(buckets)).alias("bucket"))
        .applyInArrow(_link_bucket(radius), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by linked fingerprints.

    Returns for every row ``doc_id, fingerprint`` (16 hex digits),
    ``component_id`` (smallest ``doc_id`` of the group; null only if all are
    null), ``row_key`` and ``stays`` (true for one row of each group, and for
    exact repeats of that row). Null and empty texts have fingerprint zero.
    """
    rows = stage(
        docs.select(
            F.col("doc_id").cast("long"),
            row_key(F.col("doc_id"), text_digest(F.col("text"))).alias("row_key"),
            fingerprint(F.col("text"), shingle_words).alias("print"),
        ),
        "fingerprints",
    )
    # Null ids sort last, so that a row with an id stands for the group.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    prints = stage(rows.groupBy("print").agg(first), "distinct-fingerprints")
    stars = components(link_fingerprints(prints, radius)).withColumnRenamed("a", "print")
    named = prints.join(stars, "print", "left").withColumn("group", F.coalesce("b", "print"))
    lowest = named.groupBy("group").agg(F.min("first").alias("stays"))
    labels = stage(named.join(lowest, "group").select("print", "stays"), "fingerprint-groups")
    return rows.join(labels, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("stays.doc_id").alias("component_id"),
        "row_key",
        (F.col("row_key") == F.col("stays.row_key")).alias("stays"),
    )
