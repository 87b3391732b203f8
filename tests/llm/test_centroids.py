"""Clusters against distances computed from scratch with Python's integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from quire.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def _plain(rows):
    """``{vec_id: (cluster, distance, cluster inertia, inertia, digest)}`` without any stored products."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    middle = [p for _, p in order[:16]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in middle] for _, p in kept]
        return [(min(d), d.index(min(d))) for d in distances]

    for _ in range(3):
        near = assign()
        for j in range(len(middle)):
            mine = [p for (_, p), (_, at) in zip(kept, near, strict=True) if at == j]
            if mine:
                middle[j] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    near = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return {i: (at, d, sum(e for e, b in near if b == at), sum(e for e, _ in near), digest[at])
            for (i, _), (d, at) in zip(kept, near, strict=True)}


def test_clusters_equal_distances_from_scratch(spark):
    rng = np.random.default_rng(11)
    rows = [(i, (rng.normal(size=64) * (1 if i % 5 else 40_000)).tolist()) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(30)]
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [float("nan")] * 64), (304, [None] + [1.0] * 63), (305, [float("inf")] * 64), (306, [0.0] * 64)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = {r.vec_id: tuple(r)[1:] for r in centroids.cluster(frame).collect()}
    assert got == _plain(rows)


def test_few_repeated_and_missing_vectors(spark):
    few = [(1, [0.5] * 64), (1, [0.5] * 64), (None, [-0.5] * 64)]
    got = centroids.cluster(spark.createDataFrame([(*r, "") for r in few], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert centroids.cluster(spark.createDataFrame([], SCHEMA)).collect() == []
    too_long = spark.createDataFrame([(1, [1e300] * 64, "")], SCHEMA)
    assert centroids.cluster(too_long).count() == 0
