from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from eventide.llm import divergence as dv

SCHEMA = "doc_id long, text string, lang string, source string, slot int, term string"


def _expected(rows, min_docs):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in found.items() if n >= min_docs] for lang, found in docs.items()}

    def shares(counts, terms):
        total = sum(counts[t] for t in terms) + 2 * len(terms)
        return {t: 1 + 10**9 * (counts[t] + 2) // total for t in terms}

    def difference(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for (lang, source), counts in groups.items():
        terms = kept[lang]
        own = shares(counts, terms)
        usual = shares(sum((c for (l, _), c in groups.items() if l == lang), Counter()), terms)
        pairs = []
        for (other_lang, other), other_counts in groups.items():
            if other_lang == lang and other != source:
                theirs = shares(other_counts, terms)
                pairs.append((other, sum(difference(own[t], theirs[t]) for t in terms)))
        typical = [(t, difference(own[t], usual[t])) for t in terms if counts[t] and own[t] > usual[t]]
        for part, items, most in (("pair", pairs, None), ("term", typical, 10)):
            ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def _check(spark, rows, min_docs):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, dv.divergence(docs, min_docs).collect()))
    assert got == _expected(rows, min_docs)
    return got


def test_equals_sums_over_every_term(spark, monkeypatch):
    # Made-up texts whose sources prefer different words.
    monkeypatch.setattr(dv, "TERMS_AT_ONCE", 50)
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        source = int(rng.integers(0, 6))
        words = [f"W{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in rng.zipf(1.3, rng.integers(0, 40)) % (100 + 50 * source)]
        rows.append((i, "-".join(words), ["en", "de"][i % 2], f"s{source}"))
    assert len(_check(spark, rows, 4)) > 100


def test_odd_rows(spark):
    rows = [
        (1, "Été ÉTÉ a_b c1d", "fr", "x"), (2, "été a b", "fr", "y"), (2, "été a b", "fr", "y"), (3, None, "fr", "z"), (4, "", None, "x"), (5, "a", None, None),
        (6, "rare", "only", "one"), (None, "漢字 漢字 a", "fr", None), (7, "word " * 100_000, "fr", "x"), (8, "word", "fr", ""), (9, "no", "en", "a"), (10, "yes", "en", "b"),
    ]
    got = _check(spark, rows, 2)
    # Without common terms, sources are at no distance.
    assert ("en", "a", "pair", "b", 0, 1) in got


def test_an_empty_table_has_no_groups(spark):
    assert dv.divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_shares_of_very_large_counts_are_exact(spark):
    row = spark.range(1).select(dv._share(*(dv.F.lit(n).cast("bigint") for n in (4 * 10**18, 8 * 10**18, 10**9)))).first()
    assert row[0] == 1 + 10**9 * (4 * 10**18 + 2) // (8 * 10**18 + 2 * 10**9)


def test_terms_end_with_their_text(spark):
    rows = [(i, text, "en", f"s{i % 2}") for i, text in enumerate(["", "ab", "cd", None, "", "cd ab", "é", "ab.", "..", "cd"])]
    _check(spark, rows, 1)
    _check(spark, [(1, "", "en", "a"), (2, None, "en", "b")], 1)


def test_counts_of_a_term_are_shuffled_once(spark, monkeypatch):
    shuffles, stage = {}, dv.stage

    def recorded(df, name):
        shuffles[name] = df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        return stage(df, name)

    monkeypatch.setattr(dv, "stage", recorded)
    _check(spark, [(i, "one two", "en", f"s{i % 2}") for i in range(4)], 2)
    steps = list(shuffles)
    assert sum(shuffles[name] for name in steps[: steps.index("common-terms") + 1]) == 1


def test_shares_are_exact_where_bigint_ends(spark):
    counts = [0, dv._FITS, dv._FITS + 1]
    rows = spark.createDataFrame([(n, 3 * n, 5) for n in counts], "count long, total long, terms long")
    got = [row[0] for row in rows.select(dv._share(*map(dv.F.col, rows.columns))).collect()]
    assert got == [1 + 10**9 * (n + 2) // (3 * n + 10) for n in counts]
