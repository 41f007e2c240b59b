"""Vector clusters against a plain version with Python's whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from clientela.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string, memory string"


def plain_clusters(rows, k, rounds, width, scale):
    kept = [
        (i, [math.floor(scale * x) for x in v]) for i, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    named = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    middle = [v for _, v in named[:k]]

    def away(v, c):
        return sum((a - b) ** 2 for a, b in zip(v, c))

    for r in range(rounds + 1):
        own = [min(range(len(middle)), key=lambda j: (away(v, middle[j]), j)) for _, v in kept]
        if r == rounds:
            break
        for j in range(len(middle)):
            members = [v for (_, v), o in zip(kept, own) if o == j]
            if members:
                middle[j] = [sum(c) // len(members) for c in zip(*members)]
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    far = [away(v, middle[o]) for (_, v), o in zip(kept, own)]
    by = [sum(d for d, o in zip(far, own) if o == j) for j in range(len(middle))]
    return [(i, o, d, by[o], sum(far), marks[o]) for (i, _), o, d in zip(kept, own, far)]


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, *map(str, r)))


@pytest.mark.parametrize("k, rounds, size", [(8, 10, 400), (5, 0, 60), (3, 4, 2), (8, 10, 9)])
def test_clusters_equal_plain_rounds(spark, k, rounds, size):
    draw = random.Random(k + size)
    centres = [[draw.uniform(-1, 1) for _ in range(4)] for _ in range(6)]
    # Coarse values make ties and repeated vectors.
    rows = [(i, [round(x + draw.gauss(0, 0.3), 1) for x in draw.choice(centres)]) for i in range(size)]
    rows = [(i, np.float32(v).astype(float).tolist()) for i, v in rows]
    odd = [(None, rows[0][1]), rows[0], (-1, None), (-2, []), (-3, [0.0] * 3), (-4, [0.0, None, 0.0, 0.0]), (-5, [math.nan] * 4), (-6, [0.0, math.inf, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1, "c", "m") for r in rows + odd], SCHEMA).repartition(3)
    got = [tuple(r) for r in centroids.cluster_vectors(table, k, rounds, width=4).collect()]
    assert order(got) == order(plain_clusters(rows + odd, k, rounds, 4, 1024))


def test_large_components_stay_exact(spark):
    rows = [(i, [float(x) * 3000.0 for x in (i % 7, -i, i * i % 11, 5)]) for i in range(40)] + [(99, [1e30, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1, "c", "m") for r in rows], SCHEMA)
    got = [tuple(r) for r in centroids.cluster_vectors(table, 4, 5, width=4).collect()]
    assert order(got) == order(plain_clusters(rows[:-1], 4, 5, 4, 1024))


def test_an_empty_table_has_no_clusters(spark):
    result = centroids.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert result.collect() == [] and result.columns[:3] == ["vec_id", "cluster", "distance"]


def test_bounds_save_most_distances():
    draw = np.random.default_rng(1)
    middle = draw.normal(0, 1000, (8, 16)).astype(np.int64)
    points = (middle[draw.integers(0, 8, 2000)] + draw.normal(0, 50, (2000, 16))).astype("<i4")
    memory, history = np.zeros(2000, centroids.memory_of(8)), middle[None] + 30
    assert centroids.nearest(points, memory, history) == 2000 * 8
    for shift in (3, -3, 3):
        history = np.concatenate([history, history[-1:] + shift])
        assert centroids.nearest(points, memory, history) < 100
    far = ((points[:, None].astype(int) - history[-1]) ** 2).sum(axis=2)
    assert (memory["own"] == far.argmin(axis=1)).all()
