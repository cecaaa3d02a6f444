"""Clusters equal a plain replay in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from ledgerlake.llm.centroids import cluster_vectors, nearest, sketch


def brute(rows, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * v) for v in x]) for i, x in rows
            if x is not None and len(x) == 64 and all(v is not None and math.isfinite(v) for v in x)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [x for _, x in first]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    assign = lambda: [min((far(x, c), k) for k, c in enumerate(centroids)) for _, x in kept]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [x for (_, x), (_, at) in zip(kept, found) if at == k]
            if own:
                centroids[k] = [sum(v) // len(own) for v in zip(*own)]
    found = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, sum(e for e, j in found if j == k), sum(e for e, _ in found), digest[k])
                  for (i, _), (d, k) in zip(kept, found))


@pytest.mark.parametrize("count", [3, 400])
def test_equals_plain_replay(spark, count):
    rng = random.Random(count)  # made-up vectors around a few centres
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, .5) for c in rng.choice(centres)]) for i in range(count)]
    rows += [(1000 + i, rows[0][1]) for i in range(20)]  # equal vectors: equally near centroids
    rows += [(2000, None), (2001, []), (2002, [0.5] * 63), (2003, [0.5] * 65), (2004, [None] + [.1] * 63),
             (2005, [math.nan] + [.1] * 63), (2006, [-math.inf] + [.1] * 63), (2007, [-0.0001] * 64)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, cluster int")
    assert sorted(map(tuple, cluster_vectors(df.repartition(5)).collect())) == brute(rows)
    assert cluster_vectors(df.limit(0)).count() == 0


def test_ruled_out_centroids_are_never_nearest():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    x = rng.integers(-3, 4, (3000, 64)) + 5 * rng.integers(0, 3, (3000, 1))  # many ties
    centroids = np.concatenate([x[:15], x[:5]])
    number, distance = nearest(x, sketch(x, axes), centroids, sketch(centroids, axes))
    all_distances = np.square(x[:, None] - centroids).sum(2)
    assert (number == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()
