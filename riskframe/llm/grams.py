"""Hashed character n-grams of many texts at once, and bounded samples of labelled texts."""
from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")
_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263, 374761393, 1274126177], dtype=np.uint32)


def batches(texts: Sequence[str | None], chars: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``chars`` characters (null: empty)."""
    out: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        out.append(text)
        size += len(text)
        if size >= chars:
            yield out
            out, size = [], 0
    if out:
        yield out


def gram_buckets(texts: list[str], sizes: Sequence[int], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size: buckets of all grams, and each text's range ``begin:end`` in them.

    Every text stands between two spaces, and control characters count as spaces, so grams
    know where words begin and end. No gram spans two texts.
    """
    lengths = np.array([len(t) + 2 for t in texts], dtype=np.int64)
    stops = np.cumsum(lengths)
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.maximum(codes, np.uint32(32))
    partial = codes * _FACTORS[0]
    for n in range(2, max(sizes) + 1):
        if len(codes) < n:
            partial = partial[:0]
        else:
            partial = partial[: len(codes) - n + 1] + codes[n - 1 :] * _FACTORS[n - 1]
        if n in sizes:
            mixed = (partial ^ (partial >> np.uint32(15))) * _FACTORS[1] + np.uint32(n * 77777)
            begin = np.minimum(stops - lengths, len(partial))
            yield (mixed >> np.uint32(32 - bits)).astype(np.int32), begin, np.maximum(begin, stops - n + 1)


def range_sums(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of ``values[begin:end]`` for every pair (0 for an empty range)."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[end] - total[begin]


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, usable: Column, negatives: int, positives: int
) -> DataFrame:
    """A bounded sample of labelled texts: columns ``text`` and ``label`` (0 or 1).

    At most ``negatives`` rows labelled 0 and ``positives`` labelled 1 are taken, in the order
    of a hash of ``doc_id``, from the label rows for which ``usable`` holds. An id with several
    labels counts with the largest; a repeated document counts once. The sampled ids are few
    (their number is bounded by the two parameters), so they are broadcast to the documents.
    """
    known = (
        labels.where(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .withColumn("_order", F.xxhash64("doc_id"))
    )
    parts = [known.where(F.col("label") == v).orderBy("_order", "doc_id").limit(n) for v, n in ((0, negatives), (1, positives))]
    chosen = parts[0].unionAll(parts[1]).select("doc_id", "label")
    return (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id").agg(F.max("label").alias("label"), F.max("text").alias("text"))
        .select("text", "label")
    )


def train_in_task(features: DataFrame, train: Callable[[pd.DataFrame], Model]) -> Model:
    """The model that ``train`` makes of all rows of a bounded sample, in one task.

    Only the model reaches the driver; a lost task is run again like any other.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=columns), *frames], ignore_index=True)
        yield pd.DataFrame({"model": [pickle.dumps(train(rows))]})

    columns = features.columns
    made = features.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(made["model"]) if made else train(pd.DataFrame(columns=columns))
