"""Near-duplicate vectors by int8 tile products with exact error bounds.

Every pair of tiles is multiplied in quantised form.  How far a vector lies from
its quantised form bounds the error of each product, so most pairs are settled
at once; only those whose bounds straddle the threshold are computed again from
the full vectors.  Equal vectors are compared once and counted by their copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.graph import component_labels
from quire.session import stored

COSINE = 0.95
#: Vectors in a tile; rows of a product that are held at once; pairs computed again at once.
TILE, STRIPE, CHUNK = 8192, 512, 1 << 16
#: Above the rounding of a single-precision product of quantised vectors.
_SLACK = 1e-4


class _Side:
    """The vectors of one tile: ids, copies, unit vectors, and quantised ones with their error."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> None:
        self.nodes, self.copies = nodes, copies
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.unit = scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
        step = np.abs(self.unit).max(axis=1, keepdims=True) / 127
        self.int8 = np.rint(self.unit / step).astype(np.int8)
        self.step = step.astype(np.float32)
        self.error = np.linalg.norm(self.unit - self.int8 * step, axis=1).astype(np.float32)


def _links(left: _Side, right: _Side, rows: slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the pairs whose cosine reaches the threshold."""
    product = (left.int8[rows].astype(np.float32) @ right.int8.T.astype(np.float32)) * left.step[rows] * right.step.T
    row, column = np.nonzero(product >= COSINE - _SLACK - left.error[rows].max() * (1 + right.error.max()) - right.error.max())
    a, b, near = left.error[rows][row], right.error[column], product[row, column]
    bound = a + b + a * b + _SLACK
    linked, open_ = near - bound >= COSINE, np.flatnonzero((near + bound >= COSINE) & (near - bound < COSINE))
    for i in range(0, len(open_), CHUNK):
        some = open_[i:i + CHUNK]
        exact = np.einsum("ij,ij->i", left.unit[rows][row[some]], right.unit[column[some]])
        linked[some] = exact >= COSINE
    return row[linked] + rows.start, column[linked]


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after the groups that each pair ``a, b`` touches are joined under the smallest label."""
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(table: pa.Table) -> pa.Table:
    """``(node, links, other)``: links of each vector within a pair of tiles, and one it is connected with."""
    side = table.column("side").to_numpy()
    nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
    vectors = np.array(table.column("vector").to_pylist(), np.float64)
    first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    same = not len(second) and table.column("a")[0] == table.column("b")[0]
    links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    if len(first) and (len(second) or same):
        left = _Side(nodes[first], copies[first], vectors[first])
        second, right = (first, left) if same else (second, _Side(nodes[second], copies[second], vectors[second]))
        for at in range(0, len(first), STRIPE):
            row, column = _links(left, right, slice(at, at + STRIPE))
            if same:
                row, column = row[row != column], column[row != column]
            a, b = first[row], second[column]
            links += np.bincount(a, copies[b], len(nodes)).astype(np.int64)
            if not same:
                links += np.bincount(b, copies[a], len(nodes)).astype(np.int64)
            if len(a):
                label = _joined(label, a, b)
    some = links > 0
    return pa.table({"node": nodes[some], "links": links[some], "other": nodes[label[some]]})


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors are linked from a cosine of 0.95.  ``component_id`` is the
    smallest id reachable by links, and the row that has it as its own id is the
    one to keep.  A vector that is null, empty, zero, or holds a null or a value
    that is not finite is linked with none, and so is one of another length or
    without an id.
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0) & F.col(key).isNotNull(), F.lit(False))
    rows = vectors.select(F.col(key).alias("id"), F.when(usable, value).alias("vector"))
    rows = rows.select("id", "vector", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("one"),
                       F.xxhash64(F.lit(1), "vector").alias("two"))
    distinct = stored(rows.filter("one IS NOT NULL").groupBy("one", "two").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    tiles = max(1, -(-distinct.count() // TILE))
    tile, other = F.pmod(F.xxhash64("one", "two"), F.lit(tiles)), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    dealt = distinct.select("node", "copies", "vector", F.size("vector").alias("width"), tile.cast("int").alias("tile"), other.alias("other"))
    dealt = dealt.select("node", "copies", "vector", "width", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"),
                         (F.col("tile") > F.col("other")).cast("int").alias("side"))
    found = stored(dealt.groupBy("a", "b", "width").applyInArrow(_compare, "node long, links long, other long"), "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = component_labels(found.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    named = distinct.select("one", "two", "node", "copies").join(counts, "node", "left").join(labels, "node", "left")
    named = named.select("one", "two", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id"))
    out = rows.select("id", "one", "two").join(named, ["one", "two"], "left")
    out = out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
