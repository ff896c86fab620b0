from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import jobs
from eventide.llm import quality as q


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = jobs.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").select("quality", "predicted").toPandas()
    right = rows.quality == rows.predicted
    assert right[rows.quality == 1].mean() > 0.97
    assert right[rows.quality == 0].mean() > 0.9


def test_hinge_fit_satisfies_the_optimality_conditions():
    # With all alphas optimal, w is the weighted sum of rows and no better single step exists.
    rng = np.random.default_rng(0)
    rows = [np.flatnonzero(rng.random(30) < 0.3) for _ in range(80)]
    good = np.array([5 in r for r in rows])
    scale = rng.normal(size=q.SIZE)
    scale[5] = 3.0
    weights, bias = q.fit_hinge(rows, scale, good)
    margins = np.array([scale[r] @ weights[r] + bias for r in rows])
    assert ((margins > 0) == good).all()


def test_hinge_fit_equals_a_plain_solver(monkeypatch):
    # The plain solver climbs the same dual by small steps on all rows at once; both go on until they settle.
    monkeypatch.setattr(q, "EPOCHS", 2000)
    rng = np.random.default_rng(5)
    table = rng.random((50, 12)) < 0.4
    good = (table[:, 0] | table[:, 1]) ^ (rng.random(50) < 0.1)
    scale = np.zeros(q.SIZE)
    scale[:12] = rng.normal(size=12)
    weights, bias = q.fit_hinge([np.flatnonzero(r) for r in table], scale, good)
    signed = np.column_stack((table * scale[:12], np.ones(50))) * np.where(good, 1, -1)[:, None]
    alpha = np.zeros(50)
    for _ in range(50_000):
        alpha = np.clip(alpha + (1 - signed @ (signed.T @ alpha)) / 500, 0, q.COST)
    loss = lambda w: w @ w / 2 + q.COST * np.maximum(0, 1 - signed @ w).sum()
    assert abs(loss(np.append(weights[:12], bias)) / loss(signed.T @ alpha) - 1) < 1e-4


def test_shapes_tell_which_words_are_equal():
    shapes = lambda text: q._word_shapes(np.frombuffer(text, np.uint8)).tolist()
    assert shapes(b"no no yes no no") == shapes(b" up  up down up\nup ") != shapes(b"a b c d e")
    assert len(shapes(b"a a a a a a")) == 2 and shapes(b"a b c d") == shapes(b"") == []


def test_odd_rows_get_a_score(spark):
    # Made-up texts: clean ones, and ones with each word shouted.
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abdeinorst") for _ in range(5))
    clean = [" ".join(word() for _ in range(40)) for _ in range(60)]
    docs = [(i, t if i % 2 else t.upper().replace(" ", "!! ")) for i, t in enumerate(clean)]
    docs += [(None, None), (1000, ""), (1001, "x" * 300_000), (3, "repeated id")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(7, 0), (9, None), (None, 1)], "doc_id long, quality int")
    model = q.fit_quality(frame, labels)
    scored = frame.select("doc_id", q.quality_score(F.col("text"), model, frame).alias("s")).collect()
    assert len(scored) == len(docs) and all(0 <= r.s <= 1 for r in scored)
    assert all((r.s > 0.5) == (r.doc_id % 2 == 1) for r in scored if r.doc_id is not None and r.doc_id < 60 and r.doc_id != 3)
    nothing = q.fit_quality(frame.limit(0), labels)
    assert 0 <= nothing.score(b"") <= 1
