"""Clusters of vectors around centroids, from exact integer distances that are kept and updated.

Every vector carries its dot products with all centroids from round to round.
When a centroid moves, only the components that changed are multiplied again,
and their share is added to the stored product.  Distances follow from the
products, so no round computes them from scratch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import slices
from quire.session import stored

#: Components of a vector, steps that a component of 1 is cut into, centroids, and rounds in which they move.
WIDTH, STEPS, CENTROIDS, ROUNDS = 64, 64, 16, 3
#: Largest squared length of a vector in steps; with it every squared distance fits into 64 bits.
LONGEST = 1 << 60
_STATE = "id long, point array<long>, dots array<long>, cluster int, distance long"


def grid_points(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, point)``: vectors of ``WIDTH`` finite components as whole steps, rounded down.

    Vectors of another length, with nulls or values that are not finite, or
    longer than ``LONGEST`` allows are left out.
    """
    value = F.col(f"`{vector}`").cast("array<double>")
    usable = (F.size(value) == WIDTH) & F.forall(value, lambda x: F.coalesce(F.abs(x) <= LONGEST ** 0.5 / STEPS, F.lit(False)))
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.when(usable, value).alias("value")).filter("value IS NOT NULL")
    points = rows.select("id", F.transform("value", lambda x: F.floor(x * STEPS)).alias("point"))
    length = F.aggregate("point", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return points.filter(length <= float(LONGEST))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _assigned(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """Products brought from the centroids ``before`` to those ``after``, with the nearest one; ties go to the smaller number."""
    moves = after - before
    changed = [np.flatnonzero(move) for move in moves]
    lengths = (after * after).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            points, dots = _matrix(batch.column("point"), WIDTH), _matrix(batch.column("dots"), len(after))
            for j, at in enumerate(changed):
                dots[:, j] += points[:, at] @ moves[j, at]
            distances = (points * points).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(axis=1)
            kept = pa.ListArray.from_arrays(np.arange(0, dots.size + 1, len(after), dtype=np.int32), dots.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("point"), kept, pa.array(nearest.astype(np.int32)),
                 pa.array(distances[np.arange(len(nearest)), nearest])], names=["id", "point", "dots", "cluster", "distance"])

    return stored(state.select("id", "point", "dots").mapInArrow(run, _STATE), "centroid-distances")


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = state.select("cluster", F.posexplode("point").alias("at", "x")).groupBy("cluster", "at").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n"))
    new = centroids.copy()
    for row in sums.collect():
        new[row.cluster, row.at] = int(row.total) // row.n
    return new


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    The first centroids are the vectors whose ids have the smallest hashes, so a
    rerun gives the same clusters.  ``distance`` is the squared distance in
    steps to the vector's centroid; its sums over the cluster and over all are
    the inertias, at most the greatest 64-bit number.  Vectors that
    :func:`grid_points` leaves out have no row; repeated rows and null ids are
    clustered like others.  With fewer vectors than centroids each starts one,
    and an empty table gives an empty result.
    """
    points = grid_points(vectors, key, vector)
    seed = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.select("point", seed.alias("seed")).orderBy("seed", "point").limit(CENTROIDS).collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(len(first), WIDTH)
    state = points.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(first)))
    before = np.zeros_like(centroids)
    for _ in range(ROUNDS):
        state = _assigned(state, before, centroids)
        before, centroids = centroids, _moved(state, centroids)
    state = _assigned(state, before, centroids)
    sums = {r.cluster: int(r.total) for r in
            state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    most, everything = (1 << 63) - 1, sum(sums.values())
    facts = [(j, min(total, most), min(everything, most), hashlib.sha256(",".join(map(str, centroids[j].tolist())).encode()).hexdigest())
             for j, total in sums.items()]
    named = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(named), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
