"""Every stage of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from eventide.llm.jobs import default_vocabulary
from eventide.llm.tokens import Tokenizer

# Extra columns have names that the stages might use themselves.
EXTRA = ["score", "row_key", "passes", "ranges", "taken_text", "stays"]
COLUMNS = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in EXTRA)
GOOD = "The keeper number {} waited at the door of the lighthouse for boat {} with lamp {} in his left hand and looked at the grey sea"


@pytest.fixture(scope="module")
def rows():
    texts = [GOOD.format(i * 7919, i * 104729, i * 1299709) for i in range(40)]
    bad = [f"BUY {i} NOW!!! $$$ CLICK {i} HERE!!! $$$ WIN {i} CASH!!!" for i in range(100, 140)]
    odd = [(None, None, None), (90, None, "a"), (91, "", "a"), (92, " \n", "b"), (3, texts[3], "a"), (93, texts[5], "b"), (94, "word " * 50_000, "a")]
    listed = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)] + [(100 + i, t, "b") for i, t in enumerate(bad)] + odd
    return [(*r, *EXTRA) for r in listed]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_stages_keep_the_columns_and_take_empty_tables(spark, docs, tables):
    for name, function in pipeline.STAGES[:-1]:
        kept = function(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert all([r[c] for c in EXTRA] == EXTRA for r in kept.collect()), name
        assert function(spark, docs.limit(0), tables).count() == 0, name
    assert pipeline.pack_windows(spark, docs.limit(0), tables).count() == 0


def test_quality_stage_drops_what_labels_call_bad(spark, docs, tables):
    kept = {r.doc_id for r in pipeline.keep_good(spark, docs, tables).collect()}
    assert set(range(40)) <= kept and not kept & set(range(100, 140))


def test_one_document_stays_for_each_text(spark, docs, tables, rows):
    kept = pipeline.drop_copies(spark, docs, tables).collect()
    assert Counter(r.text or "" for r in kept) == Counter({r[1] or "" for r in rows})
    last = {}
    for doc_id, text, *_ in rows:
        last[text or ""] = max(last.get(text or "", -1), -1 if doc_id is None else doc_id)
    assert {r.text or "": r.doc_id for r in kept} == last


def test_near_copies_go_and_others_stay(spark, tables):
    long = " ".join(f"word{i * 7919 % 1009}" for i in range(900))
    near = [(1, long, "a"), (2, long + " end", "a"), (3, " ".join(reversed(long.split())), "b")]
    frame = spark.createDataFrame([(*r, *EXTRA) for r in near], COLUMNS)
    kept = {r.doc_id for r in pipeline.drop_near_copies(spark, frame, tables).collect()}
    assert 3 in kept and len(kept) == 2


def test_mix_takes_words_of_its_documents_only(spark, docs, tables, rows):
    texts = {}
    for doc_id, text, *_ in rows:
        texts.setdefault(doc_id, []).append((text or "").split())
    for row in pipeline.mix_sources(spark, docs, tables).collect():
        words = row.text.split()
        assert words and any(" ".join(words) in " ".join(t) for t in texts[row.doc_id])


def test_windows_hold_every_token(spark, docs, tables, rows):
    tokenizer = Tokenizer(spark, default_vocabulary())
    pieces = pipeline.pack_windows(spark, docs, tables).collect()
    assert sum(p.length for p in pieces) == sum(len(tokenizer.encode(r[1])) + 1 for r in rows)
