"""Cross-validation and passenger merges against plain Python, on made-up passengers."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from quire.operators.merge import merge_passenger_sources
from quire.operators.ordering import running_total
from quire.operators.validation import area_under_curve, validate_survival_model

PASSENGER = "passenger_id long, survived int, pclass int, sex string, age double, fare double, sib_sp int, parch int"
PENALTIES = (0.001, 0.01, 0.1, 1.0)


def _passengers(n=400):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(n):
        pclass, sex, age = int(rng.integers(1, 4)), str(rng.choice(["male", " Female", "f"])), [None, math.nan, float(rng.integers(1, 80))][min(2, rng.integers(0, 9))]
        chance = 1 / (1 + math.exp(-(1.5 * (sex != "male") - pclass + 1)))
        rows.append((i * 3 - 40, int(rng.random() < chance), pclass, sex, age, float(rng.integers(0, 90)), int(rng.integers(0, 3)), 0))
    return rows


def _plain(rows, penalty):
    x = np.array([[r[2], r[3].strip().lower().startswith("f"), 23 if r[4] is None or math.isnan(r[4]) else r[4], r[5], r[6], r[7]] for r in rows], float)
    y, fold = np.array([r[1] for r in rows]), np.array([r[0] % 5 for r in rows])
    chance = np.zeros(len(y))
    for f in range(5):
        train = fold != f
        spread = x[train].std(axis=0)
        scaled = np.column_stack([np.ones(len(x)), np.where(spread > 0, (x - x[train].mean(axis=0)) / np.where(spread > 0, spread, 1), 0)])
        w, ridge = np.zeros(7), penalty * np.array([0, *[1] * 6])
        for _ in range(20_000):
            w -= 0.5 * (scaled[train].T @ (1 / (1 + np.exp(-scaled[train] @ w)) - y[train]) / train.sum() + ridge * w)
        chance[~train] = 1 / (1 + np.exp(-scaled[~train] @ w))
    pairs = np.sign(chance[y == 1][:, None] - chance[y == 0][None]) / 2 + 0.5
    return -np.log(np.where(y == 1, chance, 1 - chance)).mean(), pairs.mean()


def test_validation_equals_single_models(spark):
    rows = _passengers()
    got = {r.penalty: r for r in validate_survival_model(spark.createDataFrame(rows, PASSENGER)).collect()}
    assert set(got) == set(PENALTIES) and all(r.passengers == len(rows) for r in got.values())
    for penalty in PENALTIES:
        loss, area = _plain(rows, penalty)
        assert abs(got[penalty].log_loss - loss) < 1e-6 and abs(got[penalty].auc - area) < 1e-4


def test_missing_outcomes_give_no_measures(spark):
    for rows in ([], [(*r[:1], 1, *r[2:]) for r in _passengers(30)]):
        got = validate_survival_model(spark.createDataFrame(rows, PASSENGER)).collect()
        assert [(r.passengers, r.log_loss, r.auc) for r in got] == [(len(rows), None, None)] * 4


def test_running_totals_and_area_with_ties(spark):
    rows = [(g, i, (i * 7) % 5) for g in "ab" for i in range(500)]
    frame = spark.createDataFrame(rows, "g string, i int, v int").repartition(7)
    got = {(r.g, r.i): r.total for r in running_total(frame, F.col("v"), ["i"], ["g"]).collect()}
    assert got == {(g, i): sum((j * 7) % 5 for j in range(i + 1)) for g, i, _ in rows}
    scored = spark.createDataFrame([(1.0, 0.5, 1), (1.0, 0.5, 0), (1.0, 0.9, 1), (1.0, 0.1, 0), (2.0, 0.3, 1)], "penalty double, probability double, survived int")
    assert dict(map(tuple, area_under_curve(scored, "penalty").collect())) == {1.0: 0.875, 2.0: None}


def test_newest_source_of_each_passenger(spark):
    day = lambda n: datetime(2026, 3, 1) + timedelta(days=n)
    recorded = spark.createDataFrame([(1, 7, "a", day(1)), (1, 7, "b", day(2)), (2, 7, "c", day(1)), (3, 9, "d", day(5)), (3, 7, "e", day(1)), (5, 7, "m", day(1))],
                                     "passenger_id long, voyage_id long, name string, recorded_at timestamp")
    manifests = spark.createDataFrame([(1, 7, "f", day(2), "x", 1), (2, 7, "g", day(3), "x", 1), (2, 7, "h", day(3), "y", 1), (2, 7, "i", day(3), "y", 2),
                                       (4, None, "j", day(1), "x", 1)], "passenger_id long, voyage_id long, name string, received_at timestamp, path string, line_no int")
    merged, unknown = merge_passenger_sources(recorded, manifests, spark.createDataFrame([(7,), (7,)], "voyage_id long"))
    assert sorted((r.passenger_id, r.name, r.source) for r in merged.collect()) == [(1, "b", "record"), (2, "i", "manifest"), (5, "m", "record")]
    assert sorted((r.passenger_id, r.name) for r in unknown.collect()) == [(3, "d"), (4, "j")]
