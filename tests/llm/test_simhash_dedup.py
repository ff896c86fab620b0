from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from eventide.llm import simhash_dedup as sd
from eventide.llm.components import components


def plain_simhash(text: str, k: int) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in lowered.translate({i: 32 for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Brute force: the smallest print reachable from each."""
    low = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= radius and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def signed(x):
    return x - 2**64 if x >> 63 else x


def test_fingerprint_matches_the_definition(spark):
    texts = ["", " \t\n", "One", "a B c", "a b c d", "a\x0bb\x1cc d e F g h É é", "x y " * 40, None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.fingerprint for r in sd.near_duplicates(rows).collect()}
    assert got == {i: f"{plain_simhash(t or '', 4):016x}" for i, t in enumerate(texts)}


@pytest.mark.parametrize("slice_rows", [sd.SLICE_ROWS, 3])
def test_links_join_exactly_the_groups_of_brute_force(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(sd, "SLICE_ROWS", slice_rows)
    rng = random.Random(3)
    prints = {0}
    for _ in range(60):
        p = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            prints.add(signed(p))
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                p ^= 1 << bit
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    stars = {r.a: r.b for r in components(sd.link_fingerprints(frame, 4)).collect()}
    assert {p: stars.get(p, p) for p in prints} == groups(prints, 4)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {(r.a, r.b) for r in components(links).collect()} == {(i, 0) for i in range(1, 201)}


def test_search_is_the_same_when_the_frontier_is_small(monkeypatch):
    import pyarrow as pa

    prints = np.random.default_rng(0).integers(0, 1 << 12, 400).astype(np.int64)
    table = pa.table({"shard": np.zeros(len(np.unique(prints)), np.int64), "print": np.unique(prints), "asks": np.ones(len(np.unique(prints)), bool)})
    whole = sd._link_bucket(2)(table)
    monkeypatch.setattr(sd, "FRONTIER", 500)
    assert sd._link_bucket(2)(table).equals(whole)


def test_copies_nulls_and_repeated_rows_have_one_row_that_stays(spark):
    # Made-up rows with a clashing extra column, a null id and a repeated row.
    rows = [(7, "a b c d e", 1), (2, "a b c d e", 1), (2, "a b c d e", 1), (None, "q", 1), (4, None, 1), (5, "", 1)]
    found = sd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print int")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(7, 2), (2, 2), (None, None), (4, 4), (5, 4)}
    assert len({r.row_key for r in found if r.stays}) == 3
    assert sd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
