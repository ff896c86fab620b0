"""Exact top-k inner-product search in an impact-ordered index.

Vectors have whole-number components. A shard of the index cuts each component
into digits of two bits and keeps a posting for every digit that is not zero.
Postings of one place form a segment; its impact is the value of the place, and
segments stand in order of falling impact, each a quarter of the one before. A
search goes through them score at a time. What is still unread can change a
score by at most the length of the query times that of the vector's unread
rest, which shrinks fourfold with every segment. When that proves that only a
few vectors can be among the best ``k``, those are scored exactly and the other
segments are left unread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stage

SHARD_VECTORS = 4096
QUERY_BLOCK = 4096
QUERIES_AT_ONCE = 256
DIGIT_BITS = 2
# Stop reading segments once at most this many times k vectors can be among the best.
POSSIBLE = 16

INDEX = "shard long, ids array<long>, width int, vectors binary, impacts array<long>, places array<binary>, digits array<binary>, rests array<binary>"
HITS = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null where any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in id order, one of each id; shorter vectors end in zeros."""
    rows = sorted(zip(table["vec_id"].to_pylist(), (v.values.to_numpy() for v in table["vector"])), key=lambda r: (r[0], r[1].tobytes()))
    rows = [r for i, r in enumerate(rows) if i == 0 or r[0] != rows[i - 1][0]]
    vectors = np.zeros((len(rows), max((len(v) for _, v in rows), default=0)))
    for i, (_, v) in enumerate(rows):
        vectors[i, : len(v)] = v
    return np.array([r[0] for r in rows], np.int64), vectors


def _index_shard(table: pa.Table) -> pa.Table:
    ids, vectors = _matrix(table)
    sign, rest = np.sign(vectors).astype(np.int8), np.abs(vectors).astype(np.int64)
    row = {
        "shard": table["shard"][0].as_py(), "ids": ids.tolist(), "width": vectors.shape[1], "vectors": vectors.astype("<i8").tobytes(),
        "impacts": [], "places": [], "digits": [], "rests": [],
    }
    for place in range(max(int(rest.max(initial=0)).bit_length() - 1, 0) // DIGIT_BITS, -1, -1):
        digits = (rest >> (place * DIGIT_BITS)).astype(np.int8) * sign
        rest &= (1 << (place * DIGIT_BITS)) - 1
        posted = np.flatnonzero(digits)
        row["impacts"].append(1 << (place * DIGIT_BITS))
        row["places"].append(posted.astype("<u4").tobytes())
        row["digits"].append(digits.ravel()[posted].tobytes())
        row["rests"].append(np.linalg.norm(rest, axis=1).astype("<f8").tobytes())
    many = pa.list_(pa.binary())
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.list_(pa.int64()), many, many, many]
    return pa.Table.from_pylist([row], schema=pa.schema(list(zip(row, kinds))))


def build_index(vectors: DataFrame) -> DataFrame:
    """Index ``(vec_id, vector)`` rows; rows with a null in either column are left out."""
    usable = stage(vectors.select(F.col("vec_id").cast("long"), "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL"), "vectors")
    shards = usable.count() // SHARD_VECTORS + 1
    return stage(
        usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("shard").applyInArrow(_index_shard, INDEX),
        "vector-index",
    )


class ShardSearch:
    """The postings of one shard, ready to be read segment by segment."""

    def __init__(self, row: dict):
        self.ids, self.width = np.array(row["ids"], np.int64), row["width"]
        self.vectors = np.frombuffer(row["vectors"], "<i8").reshape(len(self.ids), self.width)
        self.segments = list(zip(row["impacts"], row["places"], row["digits"], row["rests"]))
        self.read = []  # segments read for each query answered

    def _postings(self, impact: int, places: bytes, digits: bytes) -> np.ndarray:
        out = np.zeros(len(self.ids) * self.width)
        out[np.frombuffer(places, "<u4")] = np.frombuffer(digits, np.int8) * float(impact)
        return out.reshape(len(self.ids), self.width)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[list, list, list]:
        """Ids of queries and vectors, and exact scores, of each query's best ``k``; ties to smaller ids."""
        wide = np.zeros((len(queries), self.width))
        wide[:, : queries.shape[1]] = queries[:, : self.width]
        lengths = np.linalg.norm(wide, axis=1)[:, None]
        score = np.where(query_ids[:, None] == self.ids, -np.inf, 0.0)
        open_, out = np.arange(len(wide)), ([], [], [])
        for number, (impact, places, digits, rests) in enumerate(self.segments, 1):
            score += wide[open_] @ self._postings(impact, places, digits).T
            # Scores are whole numbers, so one more makes up for rounding.
            slack = lengths[open_] * np.frombuffer(rests, "<f8") + 1.0
            low = score - slack
            if low.shape[1] > k:
                kth = np.partition(low, low.shape[1] - k, axis=1)[:, low.shape[1] - k, None]
            else:
                kth = np.full((len(low), 1), -np.inf)
            possible = (score + slack >= kth) & (score > -np.inf)
            done = (possible.sum(axis=1) <= POSSIBLE * k) | (number == len(self.segments))
            for row in np.flatnonzero(done):
                at = np.flatnonzero(possible[row])
                exact = self.vectors[at] @ wide[open_[row]]
                first = np.lexsort((self.ids[at], -exact))[:k]
                out[0].extend([int(query_ids[open_[row]])] * len(first))
                out[1].extend(self.ids[at][first].tolist())
                out[2].extend(exact[first].astype(np.int64).tolist())
                self.read.append(number)
            open_, score = open_[~done], score[~done]
            if not len(open_):
                break
        return out


def _search_cell(k: int):
    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(queries) and len(index):
            shard = ShardSearch(index.to_pylist()[0])
            ids, vectors = _matrix(queries)
            for i in range(0, len(ids), QUERIES_AT_ONCE):
                part = slice(i, i + QUERIES_AT_ONCE)
                for all_found, new in zip(found, shard.best(ids[part], vectors[part], k)):
                    all_found.extend(new)
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("query_id", "vec_id", "score"), found)})

    return run


def top_k(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every ``(vec_id, vector)`` query with other vectors.

    Blocks of queries meet every shard once; each returns its best ``k``. Ties
    go to smaller ids, and of rows with one id the same one always counts.
    Queries that are null take no part. Inner products have to stay below
    2**53. Returns ``query_id, rank, vec_id, score``; empty tables give no rows.
    """
    usable = queries.select(F.col("vec_id").cast("long"), "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
    blocks = usable.count() // QUERY_BLOCK + 1
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last_shard).cast("long")))
    asked = usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", everywhere)
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    hits = asked.groupBy("shard", "block").cogroup(offered.groupBy("shard", "block")).applyInArrow(_search_cell(k), HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
