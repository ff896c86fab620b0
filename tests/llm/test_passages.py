from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import passages
from eventide.llm.passages import without_repeats


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _expected(rows, window):
    lowest = {}
    for doc_id, text in rows:
        words = _words(text)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            lowest[key] = min(lowest.get(key, (True, 0)), (doc_id is None, doc_id or 0))
    out = []
    for doc_id, text in rows:
        words = _words(text)
        gone = set()
        for i in range(len(words) - window + 1):
            if lowest[tuple(words[i : i + window])] < (doc_id is None, doc_id or 0):
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def _check(spark, rows, window, parts=3):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, tag int, ranges string").repartition(parts)
    got = sorted(map(tuple, without_repeats(docs, window).collect()), key=repr)
    assert got == _expected(rows, window)
    return got


@pytest.mark.parametrize("period", passages.COVERS)
def test_covers_hold_every_difference(period):
    remainders = passages.COVERS[period]
    assert {(a - b) % period for a in remainders for b in remainders} == set(range(period))


@pytest.mark.parametrize("window, seed", [(5, 0), (10, 1), (10, 2), (20, 3), (50, 4)])
def test_removes_what_a_comparison_of_all_windows_removes(spark, window, seed):
    # Made-up texts that share passages of all lengths around the window's, at any place.
    rng = np.random.default_rng(seed)
    source = [f"w{i}" for i in rng.integers(0, 300, 30 * window)]
    rows = []
    for doc_id in rng.permutation(60):
        text = []
        for _ in range(rng.integers(0, 5)):
            low = rng.integers(0, len(source))
            text += source[low : low + rng.integers(1, 3 * window)] + [f"own{doc_id}-{i}" for i in range(rng.integers(0, window))]
        rows.append((int(doc_id), " ".join(text)))
    assert any(r[2] for r in _check(spark, rows, window))


def test_a_passage_in_most_documents_stays_in_the_first(spark):
    passage = " ".join(f"shared{i}" for i in range(12))
    rows = [(i, f"a{i} b{i} {passage} c{i}" if i % 3 else passage) for i in range(300, 0, -1)]
    got = _check(spark, rows, 10, parts=7)
    assert sum(r[2] == 0 for r in got) == 1


def test_odd_rows(spark):
    long = " ".join(f"n{i}" for i in range(60_000))
    spaced = "a\tb\nc  d\x0be\x0cf\rg h i j"
    rows = [
        (1, None), (2, ""), (3, " \n "), (4, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (5, "z a b c d e f"), (None, "x a b c d e"), (None, None),
        (6, "same " * 50), (7, "same " * 7), (8, long), (9, long + " end"), (10, "x" * 100_000 + " é 漢字 b c d"), (11, "x" * 100_000 + " é 漢字 b c d"),
        (12, spaced), (13, spaced.upper()), (14, spaced.replace("\t", " ")), (-3, "b c d e f"), (2**62, "b c d e f"),
    ]
    _check(spark, rows, 5)


def test_an_empty_table_has_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_word_hashes_do_not_depend_on_pieces(monkeypatch):
    texts = pa.array(["one two  three", None, "", "three two", " one", "two"] * 20)
    whole = passages.Words(texts)
    monkeypatch.setattr(passages, "PIECE", 7)
    cut = passages.Words(texts)
    assert (whole.hashes == cut.hashes).all() and (whole.begins == cut.begins).all()
    assert whole.counts[:6].tolist() == [3, 0, 0, 2, 1, 1] and len(set(whole.hashes.tolist())) == 3
