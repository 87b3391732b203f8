"""Graphs, sketches and models against brute-force versions on small built inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators import graph as GR
from quire.operators import models as MD
from quire.operators import sketches as SK


def _graph(spark, edges, nodes):
    e = spark.createDataFrame(edges, "src string, dst string, w long")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    return n, e


def test_pagerank_matches_dense_fixed_point(spark):
    rng = random.Random(3)
    names = [f"w{i:02d}" for i in range(25)]
    pairs = {}
    for _ in range(60):
        a, b = rng.sample(names[:20], 2)
        w = rng.randint(1, 5)
        pairs[(a, b)] = pairs.get((a, b), 0) + w
        pairs[(b, a)] = pairs.get((b, a), 0) + w
    nodes, edges = _graph(spark, [(a, b, w) for (a, b), w in pairs.items()], names)
    got = {r.node: r.score for r in GR.pagerank(nodes, edges).collect()}
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for (a, b), w in pairs.items():
        m[idx[a], idx[b]] = w
    out = m.sum(axis=1)
    v = np.full(n, 1.0 / n)
    for _ in range(5000):
        contrib = (v[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(axis=0)
        v = 0.15 / n + 0.85 * (contrib + v[out == 0].sum() / n)
    for name in names:
        assert got[name] == pytest.approx(v[idx[name]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0)


def test_pagerank_needs_few_steps_when_edges_run_both_ways(spark):
    names = [f"w{i:02d}" for i in range(30)]
    pairs = {(a, b): 1 + (i * j) % 7 for i, a in enumerate(names) for j, b in enumerate(names) if a != b}
    nodes, edges = _graph(spark, [(a, b, w) for (a, b), w in pairs.items()], names)
    few, many = ({r.node: r.score for r in GR.pagerank(nodes, edges, max_rounds=rounds).collect()} for rounds in (2, 40))
    assert few == pytest.approx(many, rel=1e-8)


def test_components_match_union_find(spark):
    rng = random.Random(5)
    names = [f"t{i:02d}" for i in range(40)]
    edges = []
    for _ in range(30):
        a, b = rng.sample(names, 2)
        edges += [(a, b, 7), (b, a, 7)]
    edges += [("t00", "t01", 1)]
    nodes, e = _graph(spark, edges, names)
    kept = e.filter("w >= 5")
    got = {r.node: (r.component, r.size) for r in GR.connected_components(nodes, kept).collect()}
    parent = {x: x for x in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, w in edges:
        if w >= 5:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in names:
        groups.setdefault(find(x), []).append(x)
    for members in groups.values():
        for x in members:
            assert got[x] == (min(members), len(members))


def test_sketches_stay_within_bounds(spark):
    rng = random.Random(11)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}xy" for i in range(600)]
    lines = [(rng.choice(["AA", "AB"]), " ".join(rng.choice(words) for _ in range(12))) for _ in range(400)]
    df = spark.createDataFrame(lines, "shard string, line string")
    est = {r.shard: r.distinct_words for r in SK.approx_distinct_words(df).collect()}
    exact_all = len({w for _, line in lines for w in line.split()})
    assert abs(est[None] - exact_all) <= 0.05 * exact_all
    q = SK.line_length_quantiles(df).collect()
    for r in q:
        lengths = sorted(len(line) for s, line in lines if s == r.shard)
        assert r.max_length == lengths[-1]
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert any(abs(k - p * len(lengths)) <= 0.001 * len(lengths) + 1 for k in ranks)
    top = SK.heavy_words(df, k=5).collect()
    counts = {}
    for _, line in lines:
        for w in line.split():
            counts[w] = counts.get(w, 0) + 1
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(r.token, int(r.n_est)) for r in top] == best


def test_approx_median_is_an_input_value_near_the_middle(spark):
    values = [float(v) for v in range(1, 1002)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    m = SK.approx_median(df, F.col("v")).first()[0]
    assert m in values and abs(values.index(m) + 1 - 501) <= 0.01 * 1001


def _passengers(spark, n=300, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        pclass = rng.choice([1, 2, 3])
        sex = rng.choice(["male", "female", " F", "m", None])
        age = rng.choice([None, float("nan"), float(rng.randint(1, 70))])
        fare = rng.choice([None, float(rng.randint(5, 200))])
        sib, parch = rng.randint(0, 3), rng.randint(0, 2)
        survived = int(rng.random() < (0.7 if sex and sex.strip().lower().startswith("f") else 0.25))
        rows.append((i, survived, pclass, sex, age, fare, sib, parch))
    return rows, spark.createDataFrame(
        rows, "passenger_id long, survived int, pclass int, sex string, age double, fare double, sib_sp int, parch int")


def test_logistic_model_matches_newton_solution(spark):
    rows, df = _passengers(spark)
    x = []
    for _, _, pclass, sex, age, fare, sib, parch in rows:
        female = 1.0 if sex and sex.strip().lower().startswith("f") else 0.0
        a = 23.0 if age is None or math.isnan(age) else age
        f = 0.0 if fare is None else fare
        x.append([pclass, female, a, f, sib, parch])
    x = np.array(x, dtype=float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    y = np.array([r[1] for r in rows], dtype=float)
    a = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(a.shape[1])
    reg = np.diag([0.0] + [0.01] * x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (p - y) / len(y) + reg @ beta
        hess = (a.T * (p * (1 - p))) @ a / len(y) + reg
        beta -= np.linalg.solve(hess, grad)
    expected = 1 / (1 + np.exp(-a @ beta))
    got = {r.passenger_id: r.probability for r in MD.survival_probabilities(df).collect()}
    for i, row in enumerate(rows):
        assert got[row[0]] == pytest.approx(expected[i], rel=1e-3)


def test_age_regression_matches_lstsq(spark):
    rows, df = _passengers(spark, seed=4)
    train = [r for r in rows if r[4] is not None and not math.isnan(r[4])]

    def feats(r):
        female = 1.0 if r[3] and r[3].strip().lower().startswith("f") else 0.0
        return [1.0, r[2], female, r[6], r[7]]

    beta = np.linalg.lstsq(np.array([feats(r) for r in train]), np.array([r[4] for r in train]), rcond=None)[0]
    got = {r.passenger_id: r.predicted_age for r in MD.impute_ages(df).collect()}
    missing = [r for r in rows if r[4] is None or math.isnan(r[4])]
    assert set(got) == {r[0] for r in missing}
    for r in missing:
        assert got[r[0]] == pytest.approx(float(np.dot(beta, feats(r))), rel=1e-9, abs=1e-9)
