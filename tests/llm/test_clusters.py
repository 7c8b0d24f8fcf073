"""Centroid clustering against a plain loop over small made-up vectors."""

import hashlib
import math
import random

import pytest

from sprintlens.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, distance string"


def _vectors(count, dimensions):
    rng = random.Random(8)
    rows = [(i, [rng.randrange(-40, 40) / 16 for _ in range(dimensions)]) for i in range(count)]
    # Repeats, ties and vectors that can't be used.
    rows += [rows[3], rows[3], (3, rows[5][1]), (900, [0.0] * dimensions), (901, [-0.0] * dimensions)]
    rows += [(902, None), (903, []), (904, [1.0]), (905, [None] * dimensions), (906, [math.nan] * dimensions)]
    rows += [(907, [math.inf] * dimensions), (908, [3e38] * dimensions), (909, [1.0] * (dimensions + 1))]
    return [(*r, 1, "clash", "clash") for r in rows]


def _expected(rows, count, rounds, dimensions):
    kept = []
    for i, v, *_ in rows:
        if v is not None and len(v) == dimensions and all(x is not None and abs(x) < 1e5 for x in v):
            kept.append((i, [math.floor(1024 * x) for x in v]))
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        assigned = [nearest(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            own = [v for (_, v), a in zip(kept, assigned) if a == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    last = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in last)
    inertia = [sum(d for _, d, a in last if a == k) for k in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], total, digests[k]) for i, d, k in last)


@pytest.mark.parametrize("count, block", [(300, 16_384), (300, 7), (2, 16_384)])
def test_clusters_match_a_plain_loop(spark, monkeypatch, count, block):
    monkeypatch.setattr(clusters, "BLOCK", block)
    rows = _vectors(count, 6) if count > 10 else _vectors(300, 6)[:count]
    got = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 8, 4, 6).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 8, 4, 6)


def test_clusters_of_nothing(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
