"""Score documents for quality with a linear model over Naive Bayes features.

A text's features are the character n-grams that it contains and the shapes of
its word n-grams, in which each word stands for its first place there: "no no yes
no no" and "up up down up up" have one shape. As in Wang and Manning (2012), each indicator
is scaled by its log-count ratio between good and bad documents, and a linear
model with hinge loss is fitted to the scaled indicators by dual coordinate
descent (Hsieh et al., 2008). A logistic curve turns margins into scores.

The model is fitted on a bounded sample of labelled rows (``sample_rows``, half
of them from each class as far as there are enough); scoring reads every whole
text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
SIZE_BITS = 18
SIZE = 1 << SIZE_BITS
SHAPE_WORDS = 5
BASE = 0x01000193
SMOOTHING = 1.0
COST = 1.0
EPOCHS = 30


def _word_shapes(data: np.ndarray) -> np.ndarray:
    """A number for each run of ``SHAPE_WORDS`` words that tells which of them are equal, not which words they are.

    Words are runs of bytes above the space.
    """
    word = np.concatenate(([False], data > 32, [False]))
    starts, ends = np.flatnonzero(~word[:-1] & word[1:]), np.flatnonzero(word[:-1] & ~word[1:])
    # Powers of an odd number and of its inverse, modulo 2**32, make a word's hash independent of its place.
    power, inverse = (np.multiply.accumulate(np.full(len(data) + 1, x, np.uint32), dtype=np.uint32) for x in (BASE, pow(BASE, -1, 1 << 32)))
    sums = np.concatenate((np.zeros(1, np.uint32), np.cumsum(data * power[:-1], dtype=np.uint32)))
    words = (sums[ends] - sums[starts]) * inverse[starts]
    runs = max(len(words) - SHAPE_WORDS + 1, 0)
    shapes = np.zeros(runs, np.uint32)
    for last in range(1, SHAPE_WORDS):
        first = np.full(runs, last, np.uint32)
        for earlier in range(last - 1, -1, -1):
            first[words[earlier : earlier + runs] == words[last : last + runs]] = earlier
        shapes = shapes * np.uint32(SHAPE_WORDS) + first
    return shapes


def features(text: bytes) -> np.ndarray:
    """Sorted distinct feature numbers of a text in UTF-8; an empty text has only its edges."""
    data = np.frombuffer(b"\n" * (GRAM - 1) + text + b"\n" * (GRAM - 1), np.uint8)
    count = len(data) - GRAM + 1
    grams = np.zeros(count, np.uint32)
    for i in range(GRAM):
        grams |= data[i : i + count].astype(np.uint32) << np.uint32(8 * i)
    seen = np.zeros(SIZE, bool)
    for found in (grams, _word_shapes(data)):
        seen[(found * np.uint32(0x9E3779B1)) >> np.uint32(32 - SIZE_BITS)] = True
    return np.flatnonzero(seen)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of how much likelier each feature is in good documents than in bad ones."""
    counts = []
    for wanted in (True, False):
        chosen = [r for r, g in zip(rows, good) if g == wanted]
        sums = np.bincount(np.concatenate(chosen), minlength=SIZE) if chosen else np.zeros(SIZE)
        counts.append((sums + SMOOTHING) / (len(chosen) + 2 * SMOOTHING))
    return np.log(counts[0] / counts[1])


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, good: np.ndarray, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model on scaled indicators, by dual coordinate descent."""
    side = np.where(good, 1.0, -1.0)
    weights, bias, alpha = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    values = [scale[r] for r in rows]
    squares = np.array([v @ v for v in values]) + 1.0
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = side[i] * (weights[rows[i]] @ values[i] + bias) - 1.0
            new = min(max(alpha[i] - gradient / squares[i], 0.0), COST)
            step, alpha[i] = (new - alpha[i]) * side[i], new
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
        if moved < 1e-6:
            break
    return weights, bias


class QualityModel:
    """One weight per feature; small enough to send to every task."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float, shift: float):
        self.weights, self.bias, self.slope, self.shift = weights.astype(np.float32), bias, slope, shift

    @classmethod
    def fit(cls, rows: list[np.ndarray], good: np.ndarray, odds: float = 1.0) -> QualityModel:
        """Fit to sampled rows; ``odds`` is how many good documents there are to a bad one outside the sample."""
        if not len(rows) or good.all() or not good.any():
            # One class only: every text gets the same score.
            return cls(np.zeros(SIZE), 1.0 if len(rows) and good.all() else -1.0, 1.0, 0.0)
        ratios = log_count_ratios(rows, good)
        # Margins for the curve come from rows that the fitted half has not seen.
        half = np.arange(len(rows)) % 2 == 0
        margins = np.zeros(len(rows))
        for part in (half, ~half):
            seen = [r for r, p in zip(rows, part) if not p]
            own = log_count_ratios(seen, good[~part])
            weights, bias = fit_hinge(seen, own, good[~part])
            for i in np.flatnonzero(part):
                margins[i] = own[rows[i]] @ weights[rows[i]] + bias
        slope, shift = logistic_curve(margins, good)
        shift += np.log(odds * (~good).sum() / good.sum())
        weights, bias = fit_hinge(rows, ratios, good)
        return cls(weights * ratios, bias, slope, shift)

    def score(self, text: bytes) -> float:
        margin = float(self.weights[features(text)].sum(dtype=np.float64)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities (Platt scaling, by Newton's method)."""
    slope, shift = 1.0, 0.0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        error, spread = p - target, p * (1 - p) + 1e-9
        gradient = np.array([error @ margins, error.sum()])
        hessian = np.array([[spread @ margins**2, spread @ margins], [spread @ margins, spread.sum()]]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        slope, shift = max(slope - step[0], 1e-3), shift - step[1]
        if abs(step).max() < 1e-8:
            break
    return slope, shift


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> QualityModel:
    """Fit the model to ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, quality``) mark 1 or 0.

    At most ``sample_rows`` documents are used, chosen by a hash of their id.
    Labels that are null or contradict each other are left out.
    """
    marked = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
        .where("good = most")
        .select("doc_id", "good")
    )
    counts = {r.good: r["count"] for r in marked.groupBy("good").count().collect()}
    halves = [marked.where(F.col("good") == g).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2) for g in (0, 1)]

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        return pa.array([features(t) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.int32()))

    chosen = F.broadcast(halves[0].unionByName(halves[1]))  # sample_rows rows at most
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    one_each = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("good").alias("good"))
    sample = one_each.select("doc_id", "good", present("text").alias("features")).toArrow().sort_by("doc_id")
    rows = [r.values.to_numpy() for r in sample["features"]]
    return QualityModel.fit(rows, sample["good"].to_numpy() == 1, counts.get(1, 0) / max(counts.get(0, 0), 1))


def quality_score(text: Column, model: QualityModel, docs: DataFrame) -> Column:
    """Score from 0 to 1 of a text column, higher for good texts; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return score.asNondeterministic()(F.coalesce(text, F.lit("")))
