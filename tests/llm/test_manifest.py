from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from eventide.llm import manifest

SCHEMA = "doc_id long, text string, lang string, root string, tree int"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields) -> str:
    texts = [None if f is None else str(f) for f in fields]
    return _hash(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def _tree(digests: list[str]) -> tuple[str, list[str]]:
    """Root of a list of digests and each one's siblings, joined from the lowest level up."""
    siblings, at = [""] * len(digests), list(range(len(digests)))
    while len(digests) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            siblings[i] += digests[other] if other < len(digests) else ""
            at[i] = place // 2
        digests = [_hash(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0], siblings


def _expected(rows) -> list[tuple]:
    groups: dict = {}
    for doc_id, text, lang in rows:
        groups.setdefault(lang, []).append((-(2**63) if doc_id is None else doc_id, _leaf(doc_id, text, lang), doc_id))
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for _, leaf, _ in sorted(groups[g], key=lambda r: r[:2])]) for g in ordered}
    root, above = _tree([trees[g][0] for g in ordered])
    return sorted(
        ((doc_id, leaf, trees[g][0], root, _hash(own + above[i])) for i, g in enumerate(ordered)
         for (_, leaf, doc_id), own in zip(sorted(groups[g], key=lambda r: r[:2]), trees[g][1])), key=repr,
    )


def _proven(spark, rows):
    # Columns named like those of the result and like working columns.
    docs = spark.createDataFrame([(*row, "other", 1) for row in rows], SCHEMA)
    leaves = docs.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text"), F.col("lang")))
    return manifest.prove(leaves, group="lang", order="doc_id")


@pytest.mark.parametrize("sizes", [(1,), (2,), (33, 1, 32), (1100, 3, 64, 31, 1, 5, 2)], ids=str)
def test_roots_and_proofs_equal_those_of_plain_trees(spark, sizes):
    rows = [(i * 7 - 50, f"text {i}", f"l{n}") for n, size in enumerate(sizes) for i in range(size)]
    proven = _proven(spark, rows)
    got = proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, got), key=repr) == _expected(rows)
    assert proven.where(manifest.fold(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_odd_rows_are_leaves_of_their_own(spark):
    rows = [(None, None, None), (None, "", None), (1, "", ""), (1, None, ""), (2, "same", "é"), (2, "same", "é"), (3, "word " * 100_000, "é"), (2**62, "-", "z")]
    proven = _proven(spark, rows)
    assert proven.columns == ["doc_id", "text", "lang", "tree", "leaf", "subroot", "root", "proof"]
    got = proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, got), key=repr) == _expected(rows)


def test_a_changed_row_leads_to_another_root(spark):
    rows = [(i, f"text {i}", "en" if i % 3 else "de") for i in range(40)]
    changed = F.when(F.col("doc_id") == 7, manifest.leaf_digest(F.lit(7), F.lit("changed"), F.lit("en"))).otherwise(F.col("leaf"))
    broken = _proven(spark, rows).where(manifest.fold(changed, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in broken.collect()] == [7]


def test_an_empty_table_has_no_proofs(spark):
    assert _proven(spark, []).isEmpty()
