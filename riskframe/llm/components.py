"""Connected components of links held in a DataFrame."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def forest(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Root of every node 0..size-1 and the positions of links that connect new nodes."""
    root = list(range(size))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for i, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
            kept.append(i)
    return np.array([find(x) for x in range(size)], dtype=np.int64), np.array(kept, dtype=np.int64)


def local_stars(links: Iterator[pa.RecordBatch], at_once: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Replace the links ``a``, ``b`` of a task by links to the smallest node that they reach.

    Components stay the same, and chains of links that lie in one task become short. About ``at_once``
    links are worked on at a time.
    """
    def join(parts: list[np.ndarray]) -> pa.RecordBatch:
        nodes, places = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
        left, right = places.reshape(2, -1)
        root, _ = forest(left, right, len(nodes))
        below = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_pydict({"a": nodes[below], "b": nodes[root[below]]})

    held, size = [], 0
    for batch in links:
        held.append(np.stack([np.array(batch.column(i), dtype=np.int64) for i in (0, 1)]))
        size += batch.num_rows
        if size >= at_once:
            yield join(held)
            held, size = [], 0
    if size:
        yield join(held)


def lowest(pairs: DataFrame, spread: int) -> DataFrame:
    """The smallest of each node ``a`` and its neighbours ``b``, once for every part that has any of its neighbours."""
    bit = lambda part: F.call_function("shiftleft", F.lit(1).cast("bigint"), part)
    low = pairs.groupBy("a").agg(F.min("b").alias("low"), F.bit_or(bit(neighbour_part(spread))).alias("parts"))
    used = F.filter(F.sequence(F.lit(0), F.lit(spread - 1)), lambda part: F.col("parts").bitwiseAND(bit(part)) != 0)
    return low.select(F.col("a").alias("l_a"), F.least("a", "low").alias("low"), F.explode(used).alias("l_part"))


def neighbour_part(spread: int) -> Column:
    """The part that a neighbour ``b`` is dealt to."""
    return F.pmod(F.xxhash64("b"), F.lit(spread)).cast("int")


def with_lowest(pairs: DataFrame, spread: int) -> DataFrame:
    """Add the smallest of each node ``a`` and its neighbours ``b``."""
    same = (F.col("a") == F.col("l_a")) & (neighbour_part(spread) == F.col("l_part"))
    return pairs.join(lowest(pairs, spread), same).select("a", "b", "low")


def components(links: DataFrame, spread: int = 32) -> DataFrame:
    """``links`` (``a``, ``b``, both bigint) -> ``node``, ``component`` (the smallest node reachable).

    Every round links each node's larger neighbours, then its smaller ones, to its smallest
    neighbour, until all links point to a component's smallest node; the number of rounds grows
    with the logarithm of the longest path. The neighbours of one node are dealt over ``spread``
    tasks (64 at most). Nodes without a link to another node are not returned.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()

    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = with_lowest(both, spread).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        small = with_lowest(large, spread)
        new = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(small.select("a", F.col("low").alias("b")))
        new = new.where("a <> b").distinct().checkpoint()
        if new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() == edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first():
            break
        edges = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
