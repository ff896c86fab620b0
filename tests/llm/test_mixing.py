from __future__ import annotations

import random
from collections import Counter, defaultdict

from eventide.llm import mixing

SCHEMA = "doc_id long, text string, source string, taken int"


def plain_targets(sizes: dict, weights=(5, 2, 1)) -> dict:
    """Share by weight; what exceeds a source's limit is shared again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] >= 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return target


def highest_quotients(claims: dict, seats: int) -> dict:
    won = Counter()
    for _ in range(seats):
        won[max(sorted(claims), key=lambda c: claims[c] / (2 * won[c] + 1))] += 1
    return {c: won[c] for c in claims}


def made_up_docs(n=400):
    rng = random.Random(5)
    sources = ["a", "b", "B", "é", None, "hot", "tiny"]
    rows = []
    for i in range(n):
        source = "tiny" if i == 0 else rng.choice(sources[:5] + ["hot"] * 5)
        rows.append((i, " ".join(["w"] * rng.choice([0, 3, 50, 400])) if i else "one two three", source, 1))
    return rows + [(None, None, "a", None), (9999, "\u00a0x y\u00a0 z", "a", 1), rows[5], rows[5]]


def test_targets_and_taken_words(spark):
    rows = made_up_docs()
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA)).drop("row_key")
    found = mixed.collect()
    assert len(found) == len(rows)
    by_id = {i: (s, len((t or "").encode().split())) for i, t, s, _ in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for i, t, s, _ in rows:
        sizes[s] += len((t or "").encode().split())
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        if r.doc_id is not None:
            source, size = by_id[r.doc_id]
            assert (r.size, r.source_size) == (size, sizes[source])
            taken[source] += r.taken
            target[source] = r.target
    wanted = plain_targets(sizes)
    for source in target:
        assert abs(target[source] - wanted[source]) < 1e-6 * max(wanted[source], 1)
        assert abs(taken[source] - target[source]) <= 2 * mixing.BLOCK_WORDS
    again = mixing.mix(spark.createDataFrame(rows[::-1], SCHEMA)).drop("row_key").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_apportioning_gives_seats_to_the_highest_quotients(spark):
    from pyspark.sql import functions as F

    for seed, seats in ((0, 7), (1, 100), (2, 3), (3, 1)):
        rng = random.Random(seed)
        claims = {f"s{i:02d}": float(rng.choice([1, 5, 40, 1000]) + rng.random()) for i in range(12)}
        frame = spark.createDataFrame(list(claims.items()), "source string, claim double")
        won = mixing.apportion(frame, [], "claim", F.lit(seats).cast("long"), ["source"]).collect()
        assert {r.source: r.quota for r in won} == highest_quotients(claims, seats)


def test_rows_of_the_mix_hold_the_words_taken(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs)
    taken = defaultdict(int)
    for r in mixed.collect():
        taken[r.doc_id] += r.taken
    rebuilt = mixing.take(docs, mixed)
    assert rebuilt.columns == docs.columns
    words = defaultdict(int)
    for r in rebuilt.collect():
        words[r.doc_id] += len(r.text.encode().split())
    assert {k: v for k, v in taken.items() if v} == {k: v for k, v in words.items() if v}


def test_empty_table_and_table_without_words(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mixing.mix(spark.createDataFrame([(1, None, None, 1), (2, " ", "a", 1)], SCHEMA)).collect()
    assert [(r.size, r.taken, r.target) for r in rows] == [(0, 0, 0.0)] * 2
