from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from eventide.llm import exact_dedup as ed
from eventide.llm.common import keep_rows

SCHEMA = "doc_id long, text string, keep_id string"
# Made-up rows: null and empty texts, a null id, a row delivered twice, near misses.
ROWS = [
    (1, "a b", "x"), (5, "a b", None), (5, "a b", None), (3, "a  b", "x"), (2, None, "x"),
    (4, "", "y"), (None, "a b", "x"), (None, "only", "x"), (9, "é", "x"), (8, "é", "x"), (7, "word " * 50_000, "x"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        seen = False
        for i in ids:
            kept = i == keep and not seen
            seen |= kept
            out.append((i, keep, len(ids), kept, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_perfect_hash_settles_every_digest_in_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 4), dtype=np.int64).view(np.uint64)
    levels, slots = ed.build_levels(keys)
    assert sorted(slots) == list(range(5000))
    assert (ed.find_slots(levels, keys) == slots).all()


def test_one_row_stays_for_each_text(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = ed.exact_dedup(docs)
    rows = found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, rows), key=repr) == expected(ROWS)
    kept = keep_rows(docs, found.where("kept"))
    assert kept.columns == docs.columns
    assert kept.count() == len({t or "" for _, t, _ in ROWS})


def test_empty_table(spark):
    assert ed.exact_dedup(spark.createDataFrame([], SCHEMA)).count() == 0


def test_known_texts_give_way_and_new_ones_group_among_themselves(spark):
    history = spark.createDataFrame([(100, "old"), (101, "old"), (102, "other")], "doc_id long, text string")
    index = ed.build_index(ed.digests(history))
    new = spark.createDataFrame([(1, "old"), (2, "new"), (3, "new"), (4, "alone")], "doc_id long, text string")
    rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in ed.exact_dedup(new, index).collect()}
    assert rows == {1: (101, 2, False), 2: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True)}


def test_hot_text_is_looked_up_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(ed, "SHARD_TEXTS", 20)
    rows = [(i, "same" if i % 3 == 0 else f"text {i // 2}", None) for i in range(900)]
    found = ed.exact_dedup(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)
