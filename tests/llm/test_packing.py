from __future__ import annotations

import os
import tracemalloc
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

from eventide.llm import jobs, packing
from eventide.llm.token_shards import permute, read_from, write_shards
from eventide.llm.tokens import Tokenizer

# Made-up texts: null, empty, white space, special token text, other scripts, one very long.
TEXTS = [None, "", " ", "a  b\n\n c ", "<|endoftext|> it's 12345", "a  <|endoftext|><|endoftext|> b <|endoftext", "日本語 text 🙂", "word " * 30_000, "the cat sat"] + [
    f"{'apple pear' if i % 2 else 'stone iron'} {i} " * 60 for i in range(60)
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, jobs.default_vocabulary())


@pytest.fixture(scope="module")
def reference():
    loaded = Reference.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: loaded.encode(text or "", add_special_tokens=False).ids + [0]


def docs_of(spark):
    return spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_ids_are_those_of_the_vocabulary_around_white_space_and_apostrophes(tokenizer, reference):
    # Made-up texts.
    for text in ["it's 'tis we'll  'S ''s", "a1b22\n\n x\t\ty", " \u3000\u00a0é  ", "\n a", "a  ", "don't.\r\n\r\n  <|endoftext|>  'd", "'re're 've1 !? '"]:
        assert [*tokenizer.encode(text).tolist(), 0] == reference(text), text


def test_encoding_makes_no_python_object_for_each_id(tokenizer):
    text = "apple pear, stone " * 20_000
    tokenizer.encode(text)
    tracemalloc.start()
    try:
        ids = tokenizer.encode(text)
        assert tracemalloc.get_traced_memory()[1] < 8 * len(ids)
    finally:
        tracemalloc.stop()


def test_pieces_cover_every_token_once_and_fill_the_windows(spark, tokenizer, reference):
    pieces = packing.pack(docs_of(spark).coalesce(1), tokenizer, window=256).collect()
    windows = defaultdict(list)
    texts = defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        windows[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append((p.start, ids))
    fill = []
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        fill.append(at)
    assert sorted(fill)[1:] == [256] * (len(fill) - 1)
    whole = sorted(reference(t) for t in TEXTS)
    joined = []
    for (_, size), parts in texts.items():
        ids = [i for _, piece in sorted(parts) for i in piece]
        joined += [ids] if len(ids) == size else [None]
    # Two rows share each id; where their sizes are equal too, their pieces cannot be told apart.
    assert sum(p.length for p in pieces) == sum(map(len, whole))
    assert all(i in whole for i in joined if i)


def test_neighbours_are_those_of_plain_bm25():
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 200, rng.integers(5, 60)).astype(np.uint32) for _ in range(40)]

    class Statistics:
        mean_tokens = 30.0
        idf = np.maximum(np.log((40 - np.arange(200) % 30 + 0.5) / (np.arange(200) % 30 + 0.5)), 0)

    index = packing.ShardIndex(docs, Statistics)
    for seed in range(0, 40, 7):
        score = np.zeros(40)
        for d, doc in enumerate(docs):
            for term in set(docs[seed].tolist()):
                tf = (doc == term).sum()
                norm = packing.K1 * (1 - packing.B + packing.B * len(doc) / 30.0)
                score[d] += Statistics.idf[term] * tf * (packing.K1 + 1) / (tf + norm) if tf else 0
        unused = rng.random(40) < 0.7
        near = index.neighbours(seed, unused)
        assert (np.diff(score[near]) < 1e-9).all() and set(near) == set(np.flatnonzero((score > 0) & unused))


def test_similar_documents_share_windows(spark, tokenizer):
    texts = [(i, f"{'apple pear plum' if i % 2 else 'stone iron clay'} " * 20) for i in range(40)]
    texts += [(100 + i, f"unrelated{i} filler{i} " * 20) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    windows = defaultdict(set)
    for p in packing.pack(docs, tokenizer, window=256).where("doc_id < 40").collect():
        windows[p.sequence_id].add(p.doc_id % 2)
    assert sum(len(kinds) == 1 for kinds in windows.values()) > 0.8 * len(windows)


def test_similar_documents_from_distant_files_share_windows(spark, tokenizer):
    words = "apple stone river cloud horse glass paper metal bread chair table plant sugar ocean tiger piano robot lemon tower candle".split()
    topics = [f"{a} {b} {c} " * 20 for a, b, c in combinations(words, 3)]
    # Each topic has one document in the first half and one in the second, 1,140 rows apart.
    docs = spark.createDataFrame(list(enumerate(topics * 2)), "doc_id long, text string").repartitionByRange(4, "doc_id")
    windows = defaultdict(set)
    for p in packing.pack(docs, tokenizer, window=256).collect():
        windows[p.doc_id].add(p.sequence_id)
    together = sum(bool(windows[i] & windows[i + len(topics)]) for i in range(len(topics)))
    assert together > 0.8 * len(topics)


def test_one_topic_is_spread_over_partitions(spark, tokenizer):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("apple pear plum").alias("text"))
    other = spark.range(4000, 9000).select(F.col("id").alias("doc_id"), F.concat(F.lit("stone iron "), "id").alias("text"))
    tokenized = packing.tokenize(docs.unionByName(other), tokenizer)
    statistics = spark.sparkContext.broadcast(packing.CorpusStatistics(tokenized, tokenizer.vocabulary))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = packing.by_topic(tokenized, statistics).where("doc_id < 4000").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(parts) > 2 and sum(p["count"] for p in parts) == 4000


def test_empty_table(spark, tokenizer, scratch):
    assert packing.pack(docs_of(spark).limit(0), tokenizer).count() == 0
    assert write_shards(docs_of(spark).limit(0), tokenizer, scratch).count() == 0


def test_permutation_is_one_to_one_and_depends_on_the_key():
    for size in (1, 2, 3, 17, 1000, 4097):
        out = permute(np.arange(size), size, 7)
        assert sorted(out) == list(range(size))
    assert (permute(np.arange(1000), 1000, 7) != permute(np.arange(1000), 1000, 8)).any()


def test_shards_hold_every_sequence_in_slot_order(spark, tokenizer, reference, scratch):
    folder = os.path.join(scratch, "shards")
    written = write_shards(docs_of(spark).coalesce(1), tokenizer, folder, length=128, per_file=50, key=3)
    rows = sorted(written.collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows)))
    stored = {}
    for r in rows:
        with open(os.path.join(folder, r.file), "rb") as file:
            file.seek(r.byte_offset)
            data = file.read(256)
        assert zlib.crc32(data) == r.crc32
        stored[r.sequence] = np.frombuffer(data, "<u2")[: r.tokens].tolist()
    assert sum((stored[i] for i in range(len(rows))), []) == sum((reference(t) for t in TEXTS), [])
    resumed = sorted(read_from(written, folder, 77, length=128).collect())
    assert [r.slot for r in resumed] == list(range(77, len(rows)))
    assert resumed[0].ids[: rows[77].tokens] == stored[rows[77].sequence]
    assert not [f for f in os.listdir(folder) if f.endswith(".tmp")]
