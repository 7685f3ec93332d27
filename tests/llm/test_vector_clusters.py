"""Bit-plane clustering against plain whole-number arithmetic."""

import numpy as np
from pyspark.sql import functions as F

from martlet.llm.vector_clusters import cluster_vectors, dot_products, to_planes


def plain_clusters(vectors, count, rounds):
    """Numbers, distances and centroids by the definition, in Python's whole numbers."""
    centroids = vectors[:count].copy()
    for step in range(rounds + 1):
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number = apart.argmin(axis=1)
        for c in range(len(centroids) if step < rounds else 0):
            if (number == c).any():
                centroids[c] = vectors[number == c].sum(axis=0) // (number == c).sum()
    return number, apart.min(axis=1), centroids


def test_dot_products_are_exact():
    a, b = np.random.default_rng(2).integers(0, 1 << 27, (2, 50, 64))
    assert (dot_products(to_planes(a, 27), to_planes(b, 27)) == (a * b).sum(axis=1)).all()


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 1, (300, 64)).round(3)
    vectors[10:14] = vectors[3]  # repeated vectors, some of them first centroids
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 63, [None] + [0.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [1e30] * 64]
    df = spark.createDataFrame(rows + [(900 + i, v, -1) for i, v in enumerate(odd)],
                               "vec_id long, embedding array<double>, planes int").repartition(5)
    found = {r.vec_id: r for r in cluster_vectors(df, F.col("vec_id"), 12, 3).collect()}
    number, distance, centroids = plain_clusters(np.floor(256 * vectors).astype(np.int64), 12, 3)
    assert sorted(found) == list(range(300))
    for i, r in found.items():
        c = number[i]
        assert (r.cluster, r.distance, r.centroid) == (c, distance[i], centroids[c].tolist())
        assert (r.cluster_inertia, r.inertia) == (distance[number == c].sum(), distance.sum())
    assert cluster_vectors(df.limit(0), F.col("vec_id")).count() == 0
    assert cluster_vectors(df.filter("vec_id < 3"), F.col("vec_id")).count() == 3  # fewer vectors than centroids
