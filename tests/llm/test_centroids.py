"""Clusters from bit planes against plain integer arithmetic."""

import hashlib

import numpy as np
import pytest

from tickbars.llm import centroids


def test_dot_products_of_bit_planes():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 28, (50, 64)), rng.integers(0, 1 << 28, (1, 64))
    planes = centroids.bit_planes(a, 28)
    assert (centroids.dot_products(planes, centroids.bit_planes(b, 28)[0]) == (a * b).sum(axis=1)).all()
    assert (centroids.component_sums(planes) == a.sum(axis=0)).all()


@pytest.mark.parametrize("rows", [0, 3, 400])
def test_clusters_equal_plain_ones(spark, rows):
    rng = np.random.default_rng(rows)
    x = rng.normal(size=(rows, 64)) + 3 * rng.integers(0, 2, (rows, 1))
    x[rows // 2:rows // 2 + 20] = x[:1]                      # copies
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1e30] * 64]
    table = spark.createDataFrame([(i, v, 7) for i, v in enumerate(odd + x.tolist())], "k long, v array<double>, cluster int").repartition(5)
    found = {r["k"]: r for r in centroids.cluster_vectors(table, "k", "v", clusters=5, rounds=4).collect()}
    assert found.keys() == set(range(8, 8 + rows))

    whole = np.floor(x * 1024).astype(np.int64)
    order = sorted(range(rows), key=lambda i: hashlib.sha256(f"3:{i + 8}".encode()).hexdigest())
    centres = [whole[i] for i in order[:5]]
    for last in [False] * 4 + [True]:
        distances = np.array([((whole - c) ** 2).sum(axis=1) for c in centres]).reshape(len(centres), rows)
        nearest = distances.argmin(axis=0) if rows else np.zeros(0)
        if not last:
            centres = [whole[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else old for c, old in enumerate(centres)]
    for i in range(rows):
        least, c = distances.min(axis=0), nearest[i]
        row = found[i + 8]
        assert (row["cluster"], row["distance"], row["cluster_inertia"], row["inertia"]) == (c, least[i], least[nearest == c].sum(), least.sum())
        assert row["centroid"] == centres[c].tolist()
