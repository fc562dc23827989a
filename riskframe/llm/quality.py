"""Quality scores from averaged subword embeddings.

Every word and every character n-gram of a text is hashed to a learned vector. The text's
vector is the average over all of them, and a softmax over two classes gives the score. Word
pairs add one vector for "the same word again" and one for "another word", which shows
repetition whatever the word is.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.grams import batches, gram_buckets, range_sums, train_in_task
from riskframe.llm.words import split_words, text_bytes

GRAM_SIZES = (2, 3, 4)
BITS = 16
SAME, OTHER = 1 << BITS, (1 << BITS) + 1  # rows of the two word-pair vectors


@dataclass(frozen=True)
class QualityModel:
    """Learned vectors (one per bucket) and the softmax weights of the two classes."""

    vectors: np.ndarray
    output: np.ndarray

    def margins(self) -> np.ndarray:
        """What each bucket adds to the log-odds of class 1 when averaged."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])


def subwords(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature arrays of all texts with each text's range: n-grams, words, word pairs."""
    yield from gram_buckets(texts, GRAM_SIZES, BITS)
    words = split_words(*text_bytes(pa.array(texts, pa.large_string())))
    yield (words.code >> np.uint64(64 - BITS)).astype(np.int32), words.first[:-1], words.first[1:]
    pairs = np.where(words.code[1:] == words.code[:-1], SAME, OTHER).astype(np.int32)
    last = np.maximum(words.first[1:] - 1, words.first[:-1])
    yield pairs, np.minimum(words.first[:-1], len(pairs)), np.minimum(last, len(pairs))


def fit_quality(sample: DataFrame, dimensions: int = 8, epochs: int = 4, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit on a bounded sample with columns ``text`` and ``label`` (0 or 1).

    Many tasks turn texts into feature shares; numpy's stochastic gradient descent then
    learns vectors and output weights together in one task. Without rows every score is 0.5;
    with one class only, scores lean to that class.
    """

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, shares = [], []
            for part in batches(frame["text"]):
                found = list(subwords(part))
                for i in range(len(part)):
                    u, n = np.unique(np.concatenate([b[s[i] : e[i]] for b, s, e in found]), return_counts=True)
                    ids.append(u.astype("int32").tobytes())
                    shares.append((n / max(1, n.sum())).astype("float32").tobytes())
            yield pd.DataFrame({"label": frame["label"], "ids": ids, "shares": shares})

    return train_in_task(
        sample.mapInPandas(features, "label int, ids binary, shares binary"),
        lambda rows: _descend(rows, dimensions, epochs, rate, seed),
    )


def _descend(rows: pd.DataFrame, dimensions: int, epochs: int, rate: float, seed: int) -> QualityModel:
    """Gradient descent over ``label``, ``ids`` (packed features) and their ``shares`` of every text."""
    rows = sorted(zip(rows["label"], rows["ids"], rows["shares"]), key=lambda r: (r[0], len(r[1]), r[1][:64], r[2][:64]))
    rng = np.random.default_rng(seed)
    vectors = ((rng.random((OTHER + 1, dimensions)) - 0.5) / dimensions).astype(np.float32)
    output = np.zeros((dimensions, 2), dtype=np.float32)
    data = [(label, np.frombuffer(ids, np.int32), np.frombuffer(shares, np.float32)) for label, ids, shares in rows]
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(len(data)):
            label, ids, share = data[i]
            hidden = share @ vectors[ids]
            z = hidden @ output
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= step * np.outer(hidden, error)
            # Shares are small numbers, so the vectors take longer steps than the output.
            vectors[ids] -= (step * np.float32(20) * share)[:, None] * back
    return QualityModel(vectors, output)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a text column (higher: likelier good). Null counts as empty text.

    Averaging and the output layer are linear, so each bucket's margin is worked out once and
    a text's log-odds are the average of its features' margins.
    """
    margins = model.margins().astype(np.float32)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for part in batches(texts):
            total, count = np.zeros(len(part)), np.zeros(len(part))
            for buckets, begin, end in subwords(part):
                total += range_sums(margins[buckets], begin, end)
                count += end - begin
            out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1), -30, 30))))
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return score(text)
