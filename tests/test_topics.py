"""Topics planted in made-up articles are found again, the same on every run."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from quire.operators.topics import FINELY, _articles, _mixtures


def test_mixtures_do_not_depend_on_the_articles_beside_them():
    rng = np.random.default_rng(4)
    likely = rng.random((30, 3)).astype(np.float32)
    articles = [(rng.choice(30, size, replace=False), rng.integers(1, 9, size)) for size in (1, 25, 3, 12)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(4)), "at": pa.array([sorted(a.tolist()) for a, _ in articles], pa.list_(pa.int32())),
                                        "n": pa.array([n.tolist() for _, n in articles], pa.list_(pa.float32()))})
    together = {}
    for ids, at, n in _articles([batch]):
        weights, held = _mixtures(likely[at], n, FINELY)
        assert np.allclose(held.sum(axis=2), n, rtol=1e-4)
        together |= dict(zip(ids.to_pylist(), weights))
    for i in range(4):
        (_, at, n), = _articles([batch.slice(i, 1)])
        alone, _ = _mixtures(likely[at], n, FINELY)
        assert np.allclose(alone[0], together[i], rtol=1e-3) and abs(alone.sum() - n.sum() - 1) < 1e-2
