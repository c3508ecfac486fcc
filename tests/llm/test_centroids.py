"""Clusters against a plain loop over exact whole numbers."""

import math
import random
from hashlib import sha256

import pytest

from retentio.llm import centroids


def plain(vectors, clusters, rounds):
    vectors = {k: [math.floor(1024 * x) for x in v] for k, v in vectors.items()}
    now = [vectors[k] for k in sorted(vectors, key=lambda k: sha256(f"3:{k}".encode()).hexdigest())[:clusters]]

    def nearest():
        return {k: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(now)) for k, v in vectors.items()}

    for _ in range(rounds):
        found = nearest()
        for n in range(len(now)):
            own = [vectors[k] for k in found if found[k][1] == n]
            if own:
                now[n] = [sum(x) // len(own) for x in zip(*own)]
    return nearest(), now


@pytest.mark.parametrize(("clusters", "rounds"), [(8, 10), (3, 1), (5, 0), (8, 12)])
def test_against_a_plain_loop(spark, clusters, rounds):
    rng = random.Random(clusters)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(4)]
    vectors = {k: [m + rng.gauss(0, 0.4) for m in rng.choice(middles)] for k in range(150)}
    # Copies make for ties and for clusters that stay empty.
    vectors |= {k: vectors[7] for k in range(200, 260)} | {300: [0.0] * 64, 301: [1e5] + [-1e5] * 63}
    odd = [(400, None), (401, []), (402, [1.0] * 63), (403, [1.0] * 65), (404, [None] + [1.0] * 63), (405, [float("nan")] + [1.0] * 63),
           (406, [float("-inf")] + [1.0] * 63), (407, [1e300] + [1.0] * 63)]
    rows = [(k, v, "x") for k, v in [*vectors.items(), *odd]]
    made = centroids.cluster(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(3), clusters, rounds)
    found, now = plain(vectors, clusters, rounds)
    assert made.centroids == now
    assert {r.vec_id: (r.distance, r.cluster) for r in made.assigned.collect()} == found


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.25] * 64)]
    made = centroids.cluster(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert made.centroids == [[512] * 64, [512] * 64, [256] * 64]
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in made.assigned.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    made = centroids.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert made.centroids == [] and made.assigned.collect() == []
