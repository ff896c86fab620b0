"""Pack tokenized documents into training windows beside lexically similar ones.

Documents are first put in order of the terms that tell most about them, so that
similar ones stand together wherever in the corpus they come from. In that order
they are taken in shards with a BM25 inverted index each; document frequencies
and the mean length cover the whole corpus. The first document of a window
is its seed: it asks the index for its nearest neighbours not used yet, which
fill the window in that order. A document that does not fit is cut, and
its rest opens the next window. Only the last window of a task stays partly
empty, since an open window goes on into the next shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stage
from eventide.llm.tokens import Tokenizer, id_type

SHARD_DOCS = 512
# A shard also ends here, so that very long documents do not add up in memory.
SHARD_TOKENS = 4_000_000
# BM25's usual term saturation and length normalisation.
K1, B = 1.2, 0.75
# So many terms place a document in the order of the corpus.
TOPIC_TERMS = 8

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def tokenize(docs: DataFrame, tokenizer: Tokenizer, end_id: int = 0) -> DataFrame:
    """``(doc_id, ids)``: token ids in the vocabulary's ``id_type``, closed by ``end_id``; null text is empty."""
    kind = id_type(tokenizer.vocabulary)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        end = np.uint32(end_id)
        return pa.array([np.append(tokenizer.encode(t), end).astype(kind).tobytes() for t in texts.to_pylist()], pa.binary())

    return docs.select(F.col("doc_id").cast("long"), ids(F.col("text")).alias("ids"))


def distinct_terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids of a document that has some, ascending, and how often each occurs."""
    ordered = np.sort(ids, kind="stable")  # a radix sort for 16-bit ids
    edges = np.ones(len(ids) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=edges[1:-1])
    bounds = np.flatnonzero(edges)
    return ordered[bounds[:-1]], bounds[1:] - bounds[:-1]


class CorpusStatistics:
    """Inverse document frequencies and mean length; one number per vocabulary entry."""

    def __init__(self, tokenized: DataFrame, vocabulary: int):
        self.id_type = kind = id_type(vocabulary)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            docs, tokens, frequency = 0, 0, np.zeros(vocabulary, np.int64)
            for batch in batches:
                for ids in batch["ids"]:
                    terms = np.frombuffer(ids.as_buffer(), kind)
                    docs, tokens = docs + 1, tokens + len(terms)
                    frequency[distinct_terms(terms)[0]] += 1
            # Two more entries carry the number of documents and of tokens.
            yield pa.RecordBatch.from_pydict({"term": np.arange(vocabulary + 2), "n": np.append(frequency, [docs, tokens])})

        sums = tokenized.select("ids").mapInArrow(count, "term long, n long").where("n > 0").groupBy("term").agg(F.sum("n").alias("n"))
        found = np.zeros(vocabulary + 2)
        for term, n in sums.collect():  # at most one row per vocabulary entry
            found[term] = n
        frequency, docs, tokens = found[:-2], max(found[-2], 1), found[-1]
        # Terms in over half of all documents tell none apart and weigh nothing.
        self.idf = np.maximum(np.log((docs - frequency + 0.5) / (frequency + 0.5)), 0.0)
        self.mean_tokens = max(tokens / docs, 1.0)
        # Terms of a single document bring it near no other.
        self.shared_idf = np.where(frequency > 1, self.idf, 0.0)
        self.rank = np.empty(vocabulary, ">u4")
        self.rank[np.argsort(-frequency, kind="stable")] = np.arange(vocabulary)

    def topic(self, ids: np.ndarray) -> bytes:
        """Sort key of a document: its heaviest terms, those of most documents first."""
        terms, times = distinct_terms(ids)
        weight = self.shared_idf[terms] * (times / (times + K1))
        if len(terms) > TOPIC_TERMS:
            best = np.argpartition(weight, -TOPIC_TERMS)[-TOPIC_TERMS:]
            terms, weight = terms[best], weight[best]
        return np.sort(self.rank[terms[weight > 0]]).tobytes()


class ShardIndex:
    """BM25 inverted index over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], statistics: CorpusStatistics):
        counted = [distinct_terms(ids) for ids in docs]
        owner = np.repeat(np.arange(len(docs)), [len(terms) for terms, _ in counted])
        terms, times = (np.concatenate(column) for column in zip(*counted))
        telling = statistics.idf[terms] > 0
        owner, terms, times = owner[telling], terms[telling], times[telling]
        size = np.array([len(ids) for ids in docs]) / statistics.mean_tokens
        weight = statistics.idf[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * size[owner]))
        order = np.argsort(terms, kind="stable")
        self.posting_docs, self.posting_weights = owner[order], weight[order]
        # Where the postings of each document's terms begin, and how many there are.
        first = np.flatnonzero(np.diff(terms[order], prepend=-1))
        list_of = np.searchsorted(terms[order][first], terms)
        self.begin, self.count = first[list_of], np.diff(np.append(first, len(terms)))[list_of]
        self.bounds = np.searchsorted(owner, np.arange(len(docs) + 1))

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """All ``unused`` documents that share a weighted term with ``doc``, best first; ties in shard order."""
        own = slice(self.bounds[doc], self.bounds[doc + 1])
        begin, count = self.begin[own], self.count[own]
        at = np.repeat(begin - np.cumsum(count) + count, count)
        at += np.arange(len(at))
        scores = np.bincount(self.posting_docs[at], self.posting_weights[at], len(unused))
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")]


class Packer:
    """Fills windows of one task; keeps the open window between shards."""

    def __init__(self, window: int, statistics: CorpusStatistics, first_sequence: int):
        self.window, self.statistics = window, statistics
        self.sequence, self.offset = first_sequence, 0

    def pack(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
        """Pieces ``(doc, start, length, sequence, offset)`` that cover every id of the shard once."""
        index, unused = ShardIndex(docs, self.statistics), np.ones(len(docs), bool)
        waiting, near = iter(range(len(docs))), iter(())
        seed = None
        while True:
            if seed is not None and self.offset and near is None:
                near = iter(index.neighbours(seed, unused).tolist())
            doc = next((d for d in near or () if unused[d]), None)
            if doc is None:
                doc = next((d for d in waiting if unused[d]), None)
            if doc is None:
                return
            unused[doc] = False
            start = 0
            while start < len(docs[doc]):
                if self.offset == 0:
                    seed, near = doc, None
                length = min(len(docs[doc]) - start, self.window - self.offset)
                yield doc, start, length, self.sequence, self.offset
                start, self.offset = start + length, self.offset + length
                if self.offset == self.window:
                    self.sequence, self.offset = self.sequence + 1, 0


def _shards(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    doc_ids, docs, tokens = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            if len(docs) == SHARD_DOCS or tokens > SHARD_TOKENS:
                yield doc_ids, docs
                doc_ids, docs, tokens = [], [], 0
            doc_ids.append(doc_id)
            docs.append(np.frombuffer(ids.as_buffer(), kind))
            tokens += len(docs[-1])
    if docs:
        yield doc_ids, docs


def by_topic(tokenized: DataFrame, statistics: Broadcast[CorpusStatistics]) -> DataFrame:
    """``tokenized`` in order of topic; a topic of many documents goes on over several partitions."""

    @F.arrow_udf("binary")
    def topic(ids: pa.Array) -> pa.Array:
        return pa.array([statistics.value.topic(np.frombuffer(i.as_buffer(), statistics.value.id_type)) for i in ids], pa.binary())

    keyed = tokenized.select("doc_id", "ids", topic("ids").alias("topic"), F.monotonically_increasing_id().alias("row"))
    return keyed.repartitionByRange("topic", "row").sortWithinPartitions("topic", "row").select("doc_id", "ids")


def pack(docs: DataFrame, tokenizer: Tokenizer, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``) into windows of ``window`` tokens.

    Every document ends with ``end_id``, so an empty or null text still has one
    token. Returns one row per piece: ``doc_id``, ``start`` and ``length`` in
    the document, the piece's ``ids`` (32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and the piece's ``offset`` there. Repeated ids and rows are
    packed as documents of their own; an empty table gives no pieces.
    """
    tokenized = stage(tokenize(docs, tokenizer, end_id), "tokens")
    statistics = tokenized.sparkSession.sparkContext.broadcast(CorpusStatistics(tokenized, tokenizer.vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, statistics.value, TaskContext.get().partitionId() << 40)
        for doc_ids, shard in _shards(batches, statistics.value.id_type):
            doc, start, length, sequence, offset = (list(x) for x in zip(*packer.pack(shard)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_ids[d] for d in doc], pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([shard[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
                    pa.array([len(shard[d]) for d in doc], pa.int64()),
                    pa.array(sequence, pa.int64()),
                    pa.array(offset, pa.int64()),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return by_topic(tokenized, statistics).mapInArrow(run, PIECES)
