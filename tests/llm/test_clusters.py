"""Clustering against plain Lloyd rounds over Python integers."""
import hashlib
import math
import random

import pytest

from riskframe.llm import queries
from riskframe.llm.clusters import centroid_digest, cluster_vectors


def plain_lloyd(vectors, k, rounds, seed=2, size=64):
    """Expected (id, cluster, distance) of each usable vector, and the centroids."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [min((far(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, c, d) for (i, _), (d, c) in zip(kept, assign())), centroids


def made_up(n, seed=1):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(7)]
    return [(i, [x + rng.gauss(0, 0.4) for x in centres[i % 7]]) for i in range(n)]


@pytest.mark.parametrize("k, rounds, shard_width", [(5, 4, 32), (3, 2, 64), (6, 3, 24)])
def test_equals_plain_rounds(spark, k, rounds, shard_width):
    vectors = made_up(300)
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").repartition(4)
    found, centroids = cluster_vectors(df, k=k, rounds=rounds, shard_width=shard_width)
    assert (sorted(map(tuple, found.collect())), centroids) == plain_lloyd(vectors, k, rounds)


def test_whole_job_with_odd_rows(spark, scratch):
    """Nulls, other lengths, non-finite components, equal vectors and extra columns."""
    odd = [(900, None), (901, [0.1] * 63), (902, [float("nan")] + [0.0] * 63), (903, [None] + [0.0] * 63), (904, [float("inf")] + [0.0] * 63),
           (905, [0.0] * 64), (906, [0.0] * 64), (907, [-0.001] * 64)]
    vectors = made_up(150, seed=4) + odd
    spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], "vec_id bigint, embedding array<double>, cluster string, block int").write.parquet(
        f"{scratch}/embeddings.parquet")
    rows, centroids = plain_lloyd(vectors, 40, 5)
    inertia = {c: sum(d for _, c2, d in rows if c2 == c) for _, c, _ in rows}
    expected = [(i, c, d, inertia[c], sum(inertia.values()), centroid_digest(centroids[c])) for i, c, d in rows]
    assert sorted(map(tuple, queries.vector_clusters(spark, scratch).collect())) == expected


def test_fewer_vectors_than_clusters_and_none(spark):
    df = spark.createDataFrame(made_up(3) + [(7, [1e9] * 64), (8, [-1e300] * 64)], "vec_id bigint, embedding array<double>")
    found, centroids = cluster_vectors(df)
    assert len(centroids) == 3 and sorted(r["distance"] for r in found.collect()) == [0, 0, 0]
    found, centroids = cluster_vectors(df.limit(0))
    assert (found.count(), centroids) == (0, [])
