"""k-means clustering of vectors, with the dimensions split into shards.

Vectors are cut into column blocks: some rows by some dimensions. Each column block is compared only
with its own slice of the centroids. Adding the partial distances of a row's blocks gives its exact
distance to every centroid, and each shard then moves its own slice. All arithmetic is on integers,
so results do not depend on the order of additions. The column blocks of the same rows are kept in
one partition: adding them up, and handing clusters back to them, moves nothing over the network.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
LARGEST = 1 << 27  # component size from which squared distances might not fit 64 bits


def _partial_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances [row, centroid] over these dimensions alone."""
    return (block**2).sum(axis=1)[:, None] - 2 * block @ centroids.T + (centroids**2).sum(axis=1)


def _nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each row, the first of equal ones, and the distance to it."""
    cluster = distances.argmin(axis=1)
    return cluster.astype(np.int32), distances[np.arange(len(distances)), cluster]


def _cluster_sums(block: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """Sum of the rows of each cluster; the last column counts them."""
    out = np.zeros((k, block.shape[1] + 1), dtype=np.int64)
    np.add.at(out[:, :-1], cluster, block)
    out[:, -1] = np.bincount(cluster, minlength=k)
    return out


def _moved(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Centroids at the rounded-down mean of their rows; those without rows stay."""
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def _column_blocks(vectors: DataFrame, width: int, scale: int, shard_width: int) -> DataFrame:
    """``block``, ``shard``, ``ids`` (with the first shard) and ``components`` of all usable vectors."""
    schema = "block bigint, shard int, ids array<bigint>, components binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            usable = (np.abs(scale * values) < LARGEST).all(axis=1)
            values, ids = np.floor(scale * values[usable]).astype(np.int64), batch.column(0).filter(pa.array(usable))
            for start in range(0, len(values), BLOCK_ROWS):
                rows = values[start : start + BLOCK_ROWS]
                shards = [np.ascontiguousarray(rows[:, a : a + shard_width]).tobytes() for a in range(0, width, shard_width)]
                own = [ids.slice(start, BLOCK_ROWS).to_pylist(), *[None] * (len(shards) - 1)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([number] * len(shards), pa.int64()), pa.array(range(len(shards)), pa.int32()),
                    pa.array(own, pa.list_(pa.int64())), pa.array(shards, pa.binary())], ["block", "shard", "ids", "components"])
                number += 1

    return vectors.mapInArrow(cut, schema)


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2, shard_width: int = 32,
) -> tuple[DataFrame, list[list[int]]]:
    """``vectors`` (``vec_id``, ``embedding``) -> (``vec_id``, ``cluster``, ``distance``), and the centroids.

    Components count as whole numbers: ``scale`` times their value, rounded down. The first centroids
    are the ``k`` vectors whose ``seed:vec_id`` has the smallest SHA-256 digest. ``rounds`` times, every
    vector joins its nearest centroid (squared Euclidean distance, the lower number of equal ones) and
    every centroid moves to the rounded-down mean of its vectors; then vectors are assigned once more.

    Vectors of another length, with null or non-finite components, or with components of 2**27 or more
    after scaling, are left out. Rows that repeat an id count each, and null ids are chosen last. With
    fewer than ``k`` vectors each is a first centroid. Without any there are no rows and no centroids.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.coalesce((F.size("embedding") == dimensions) & F.forall("embedding", finite), F.lit(False))
    usable = vectors.where(good).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    fits = F.forall("embedding", lambda x: F.abs(scale * x.cast("double")) < LARGEST)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = usable.where(fits).orderBy(digest.asc_nulls_last()).limit(k).select("embedding").collect()
    spark = vectors.sparkSession
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), []
    start = np.floor(scale * np.array([r[0] for r in first], dtype=np.float64)).astype(np.int64)
    centroids = [start[:, a : a + shard_width] for a in range(0, dimensions, shard_width)]

    table = _column_blocks(usable, dimensions, scale, shard_width).checkpoint()
    parts = max(table.rdd.getNumPartitions(), 1)
    ids = table.where("ids IS NOT NULL").select("block", "ids")
    blocks = table.select("block", "shard", "components").rdd.map(
        lambda r: (r[0], (r[1], np.frombuffer(r[2], dtype=np.int64).reshape(-1, min(shard_width, dimensions - r[1] * shard_width))))
    ).partitionBy(parts).persist(StorageLevel.MEMORY_AND_DISK)

    def assigned(centroids: list[np.ndarray]):
        partial = blocks.mapValues(lambda block: _partial_distances(block[1], centroids[block[0]]))
        return partial.reduceByKey(np.add, parts).mapValues(_nearest)

    for _ in range(rounds):
        sums = blocks.join(assigned(centroids), parts).map(
            lambda row: (row[1][0][0], _cluster_sums(row[1][0][1], row[1][1][0], len(start)))).reduceByKey(np.add)
        old = centroids
        centroids = [c for _, c in sorted(sums.map(lambda s: (s[0], _moved(old[s[0]], s[1]))).collect(), key=lambda s: s[0])]

    found = assigned(centroids).map(lambda row: (row[0], row[1][0].tolist(), row[1][1].tolist()))
    found = spark.createDataFrame(found, "block bigint, clusters array<int>, distances array<bigint>")
    rows = ids.join(found, "block").select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("row"))
    result = rows.select(F.col("row.ids").alias("vec_id"), F.col("row.clusters").alias("cluster"), F.col("row.distances").alias("distance")).checkpoint()
    blocks.unpersist()
    return result, np.concatenate(centroids, axis=1).tolist()


def centroid_digest(centroid: list[int]) -> str:
    """SHA-256 of a centroid's components, written in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
