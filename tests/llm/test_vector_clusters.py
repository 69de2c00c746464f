"""K-means over dictionary-encoded vectors, against a plain version."""

import hashlib
import math

import numpy as np
import pytest

from airshed.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<double>, label string"


def plain_clusters(rows, k, rounds, dims, scale):
    """K-means in Python integers, vector by vector."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(kept, near) if m == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    near = assign()
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, sum(e for e, m in near if m == n), sum(e for e, _ in near), hashes[n]) for (i, _), (d, n) in zip(kept, near))


@pytest.mark.parametrize("dims,chunk", [(4, 7), (5, 100)])
def test_clusters_equal_a_plain_version(spark, monkeypatch, dims, chunk):
    monkeypatch.setattr(vector_clusters, "CHUNK_VECTORS", chunk)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(i % 3, 0.5, dims)]) for i in range(150)]
    rows += [(200 + i, [0.25] * dims) for i in range(80)]  # many copies of one vector
    odd = [(400, None), (401, []), (402, [1.0] * (dims + 1)), (403, [None] * dims), (404, [float("nan")] * dims), (405, [float("-inf")] * dims)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(5)
    got = vector_clusters.cluster_vectors(df, clusters=6, rounds=3, dims=dims, scale=64)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 6, 3, dims, 64)


def test_few_huge_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1e300, 0.0], "x"), (2, [-1e300, 0.0], "x"), (3, [-1e300, 0.0], "x")], SCHEMA)
    got = {r.vec_id: r for r in vector_clusters.cluster_vectors(df, clusters=16, rounds=2, dims=2).collect()}
    assert got[2].cluster == got[3].cluster != got[1].cluster
    assert {r.inertia for r in got.values()} == {0}
    assert vector_clusters.cluster_vectors(df.limit(0)).collect() == []


def test_dictionaries_lose_nothing():
    vectors = np.random.default_rng(1).integers(-vector_clusters.LARGEST, vector_clusters.LARGEST, (50, 5), endpoint=True)
    blocks = vector_clusters.decode(*vector_clusters.encode(vectors), 5)
    assert (np.concatenate([entries[codes] for codes, entries in blocks], axis=1) == vectors).all()
