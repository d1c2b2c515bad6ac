"""Centroid clustering against all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from fleetspark.llm.centroids import cluster_vectors, embedding_clusters, nearest_centroids


@pytest.mark.parametrize("spread", [3, 1000, 2**40])
def test_nearest_centroid_is_exact(spread):
    rnd = np.random.default_rng(spread)
    vectors, centroids = rnd.integers(-spread, spread, (500, 7)), rnd.integers(-spread, spread, (30, 7))
    vectors[:30], centroids[20] = centroids, centroids[3]
    away = ((vectors[:, None].astype(object) - centroids[None].astype(object)) ** 2).sum(axis=2)
    cluster, distance = nearest_centroids(vectors, centroids)
    assert cluster.tolist() == [row.tolist().index(min(row)) for row in away]
    assert [int(d) for d in distance] == [min(row) for row in away]


def embeddings():
    rnd = np.random.default_rng(1)
    rows = [(k, rnd.normal(k % 5, 1, 4).tolist()) for k in range(300)]
    return rows + [(1, rows[1][1]), (None, [0.0] * 4), (900, None), (901, [1.0] * 3), (902, [1.0, None, 1.0, 1.0]),
                   (903, [math.nan] * 4), (904, [math.inf] * 4), (905, [])]


def expected(rows, clusters, rounds):
    """vec_id, cluster, distance, both inertias and the centroid's hash, with all distances measured."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    draw = lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1])
    centroids = np.array([v for _, v in sorted(kept, key=draw)[:clusters]])
    vectors = np.array([v for _, v in kept])
    away = lambda: ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = away().argmin(axis=1)
        for c in set(nearest):
            own = vectors[nearest == c]
            centroids[c] = own.sum(axis=0) // len(own)
    nearest, distance = away().argmin(axis=1), away().min(axis=1)
    return [(i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()),
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
            for (i, _), c, d in zip(kept, nearest, distance)]


@pytest.mark.parametrize("count", [308, 0, 3])
def test_embedding_clusters(spark, tmp_out, count):
    rows = embeddings()[:count]
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int") \
        .repartition(3).write.parquet(f"{tmp_out}/embeddings.parquet")
    got = embedding_clusters(spark, tmp_out, clusters=12, rounds=3, size=4)
    want = expected(rows, 12, 3) if rows else []
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_centroids_without_vectors_stay(spark):
    vectors = spark.createDataFrame([(1, [0, -1]), (2, [0, -2])], "vec_id int, vector array<long>")
    _, centroids = cluster_vectors(vectors, [[0, 0], [500, 500]], 2)
    assert centroids.tolist() == [[0, -2], [500, 500]]
