"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each distinct n-gram of a text is a feature whose value is the log-ratio of its smoothed
document frequencies in toxic and other texts. Ratios are drawn towards 0 by a multiple of
their standard error, so n-grams that differ by chance count nothing, however many a long text
holds. A logistic regression on these features, trained by adaptive gradient descent, gives the
score. Distinct n-grams, not counts, decide: a single insult weighs as much in a long text as
in a short one.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.grams import batches, gram_buckets, train_in_task

GRAM_SIZES = (4, 5)
BITS = 18
SMOOTHING = 3.0  # documents added to every n-gram's counts, at the overall share of each class
CERTAINTY = 2.5  # standard errors by which a log-count ratio must differ from 0


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every n-gram bucket (already scaled by its log-count ratio) and intercept."""

    weights: np.ndarray
    bias: float


def distinct_grams(texts: list[str]) -> Iterator[np.ndarray]:
    """The distinct n-gram buckets of every text, lower-cased."""
    seen = np.zeros(1 << BITS, dtype=np.int32)
    parts = list(gram_buckets([t.lower() for t in texts], GRAM_SIZES, BITS))
    for i in range(len(texts)):
        found = np.concatenate([b[s[i] : e[i]] for b, s, e in parts])
        place = np.arange(len(found), dtype=np.int32)
        seen[found] = place  # the last occurrence of each bucket stays
        yield found[seen[found] == place]


def fit_toxicity(sample: DataFrame, epochs: int = 10, seed: int = 7) -> ToxicityModel:
    """Fit on a bounded sample with columns ``text`` and ``label`` (0 or 1).

    The n-grams are extracted by many tasks; the gradient descent runs in numpy in one task
    on the sample's features. With no rows, or rows of one class only, the score is constant:
    the share of label 1, or 0 without rows.
    """

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            grams = [g.astype("int32").tobytes() for part in batches(frame["text"]) for g in distinct_grams(part)]
            yield pd.DataFrame({"label": frame["label"], "grams": grams})

    return train_in_task(
        sample.mapInPandas(features, "label int, grams binary"), lambda rows: _descend(rows, epochs, seed)
    )


def _descend(rows: pd.DataFrame, epochs: int, seed: int) -> ToxicityModel:
    """Gradient descent over ``label`` and ``grams`` (packed buckets) of every text."""
    rows = sorted(zip(rows["label"], rows["grams"]), key=lambda r: (r[0], len(r[1]), r[1][:64]))
    y = np.array([label for label, _ in rows], dtype=float)
    if len(set(y)) < 2:
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 30.0 if share else -30.0)
    grams = [np.frombuffer(g, dtype=np.int32) for _, g in rows]
    ratio = log_count_ratios(grams, y.astype(int))
    grams = [g[ratio[g] != 0] for g in grams]
    # The rarer class counts more, by the root of how much rarer it is.
    importance = np.sqrt(len(y) / (2 * np.array([len(y) - y.sum(), y.sum()])))
    weights, squares, bias = np.zeros(1 << BITS, np.float32), np.full(1 << BITS, 1e-6, np.float32), 0.0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(grams)):
            g, r = grams[i], ratio[grams[i]]
            error = 1 / (1 + np.exp(-np.clip(bias + weights[g] @ r, -30, 30))) - y[i]
            error *= importance[int(y[i])]
            step = np.float32(error) * r
            squares[g] += step * step
            weights[g] -= np.float32(0.1) * step / np.sqrt(squares[g])
            bias -= 0.05 * error
    return ToxicityModel(weights * ratio, bias)


def log_count_ratios(grams: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's document frequencies in both classes, 0 where it may be chance."""
    share = np.bincount(label, minlength=2) / len(label)
    seen = np.repeat(SMOOTHING * share[:, None], 1 << BITS, axis=1)
    for g, of in zip(grams, label):
        seen[of][g] += 1
    ratio = np.log(seen[1] / share[1]) - np.log(seen[0] / share[0])
    error = np.sqrt(1 / seen[1] + 1 / seen[0])
    return (np.sign(ratio) * np.maximum(0, np.abs(ratio) - CERTAINTY * error)).astype(np.float32)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column (higher: likelier toxic). Null counts as empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [float(model.weights[g].sum()) for part in batches(texts) for g in distinct_grams(part)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float) + model.bias, -30, 30))))

    return score(text)
