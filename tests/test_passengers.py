"""Imputed medians, above-median filters, group means and the Welch test on small tables."""

from __future__ import annotations

import math
import os

import pytest

from quire.operators import tabular as TB
from quire.sources.csv import read_csv

# Made-up passenger rows for the test.
PASSENGER_CSV = '''Survived,Name,Age,Fare
0,"Ash, Kim",10,8.0
1,"Birch, Lee ""Red""",,50.0
1,"Cedar, Max",30,70.0
0,"Dale, Noa",40.0,12.0
0,"Elm, Ola",0.5,
1,"Fir, Pat",26.5,30.0
'''


@pytest.fixture(scope="module")
def passengers(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "passengers.csv"
    path.write_text(PASSENGER_CSV)
    return read_csv(spark, str(path))


def test_csv_types_and_escaped_quotes(passengers):
    assert [f.dataType.simpleString() for f in passengers.schema.fields] == ["int", "string", "double", "double"]
    assert passengers.filter("Survived = 1").orderBy("Name").first().Name == 'Birch, Lee "Red"'


def test_median(passengers):
    assert TB.imputed_median_value(passengers, "Age").first()[0] == 24.75


def test_udaf_agrees(spark, passengers):
    udaf = TB.imputed_median_udaf()
    assert passengers.agg(udaf("Age")).first()[0] == 24.75


def test_above_median(passengers):
    rows = TB.above_median(passengers, "Age", ["Name", "Fare"]).orderBy("Name").collect()
    assert [(r.Name, r.Fare) for r in rows] == [("Cedar, Max", 70.0), ("Dale, Noa", 12.0), ("Fir, Pat", 30.0)]


def test_group_mean_skips_nulls(passengers):
    got = {r.Survived: r.average for r in TB.group_mean(passengers, ["Survived"], "Fare").collect()}
    assert got == {0: 10.0, 1: 50.0}


@pytest.mark.parametrize("values,expected", [
    ([10.0, None, 30.0, 40.0], 26.5),
    ([10.0, float("nan"), 30.0, 40.0], 26.5),
    ([None, None], 23.0),
    ([], None),
])
def test_median_edge_cases(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert TB.imputed_median_value(df, "v").first()[0] == expected


def test_nan_rows_pass_and_no_rows_on_null_median(spark):
    df = spark.createDataFrame([(1, 10.0), (2, float("nan")), (3, 40.0)], "id int, v double")
    assert {r.id for r in TB.above_median(df, "v", ["id"]).collect()} == {2, 3}
    empty = spark.createDataFrame([], "id int, v double")
    assert TB.above_median(empty, "v", ["id"]).count() == 0


def test_grouped_median_against_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.choice([None, float("nan"), float(rng.randint(0, 80))])) for _ in range(301)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in TB.grouped_imputed_median(df, ["g"], "v").collect()}
    for g in "abc":
        vals = sorted(23.0 if v is None or math.isnan(v) else v for k, v in rows if k == g)
        n = len(vals)
        expected = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert got[g] == pytest.approx(expected)


def test_welch_against_direct_formula(spark):
    a = [10.0, 12.0, 9.0, 15.0, None]
    b = [20.0, 22.0, 30.0, float("nan"), 25.0, 28.0]
    df = spark.createDataFrame([(1, v) for v in a] + [(0, v) for v in b], "survived int, fare double")
    r = TB.welch_test(df, "survived", "fare").first()
    xa = [v for v in a if v is not None]
    xb = [v for v in b if not math.isnan(v)]

    def var(x):
        m = sum(x) / len(x)
        return sum((v - m) ** 2 for v in x) / (len(x) - 1)

    se2 = var(xa) / len(xa) + var(xb) / len(xb)
    t = (sum(xa) / len(xa) - sum(xb) / len(xb)) / math.sqrt(se2)
    dof = se2 ** 2 / ((var(xa) / len(xa)) ** 2 / (len(xa) - 1) + (var(xb) / len(xb)) ** 2 / (len(xb) - 1))
    assert (r.n1, r.n0) == (4, 5)
    assert r.t == pytest.approx(t)
    assert r.df == pytest.approx(dof)
    verdict = TB.fare_hypothesis_verdict(TB.welch_test(df, "survived", "fare")).first()
    assert verdict.verdict == "rejected"


def test_welch_needs_two_values(spark):
    df = spark.createDataFrame([(1, 5.0), (0, 3.0), (0, 4.0)], "survived int, fare double")
    r = TB.welch_test(df, "survived", "fare").first()
    assert r.t is None and r.df is None and r.ratio is None


def test_voyage_summary_keeps_empty_voyages(spark):
    voyages = spark.createDataFrame([(1, "A", "X - Y"), (2, "B", None)], "voyage_id long, ship string, route string")
    people = spark.createDataFrame([(1, 1, 10.0), (1, 0, float("nan")), (3, 1, 5.0)],
                                   "voyage_id long, survived int, fare double")
    got = {r.voyage_id: (r.passengers, r.average_fare, r.survival_rate)
           for r in TB.voyage_summary(voyages, people).collect()}
    assert got == {1: (2, 10.0, 0.5), 2: (0, None, None)}


def test_data_folder_medians(spark, sf001):
    from quire.plans import passenger_jobs as P
    assert os.path.exists(os.path.join(sf001, "passengers.parquet"))
    whole = P.median_age(spark, sf001).first().median_age
    assert whole is not None


@pytest.mark.parametrize("band_limit", [3, 200_000])
def test_exact_median_by_band_narrowing(spark, band_limit):
    import random
    from pyspark.sql import functions as F
    from quire.functions.stats import imputed
    rng = random.Random(9)
    rows = [(rng.choice(["x", "y", None]), rng.choice([None, float("nan"), rng.uniform(-1e4, 1e4), 5.0]))
            for _ in range(2001)]
    rows += [("z", 7.0)] * 40
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.median, r.rows) for r in
           TB.exact_median(df, ["g"], imputed("v"), band_limit=band_limit, bins=8).collect()}
    builtin = {r.g: r.median for r in TB.grouped_imputed_median(df, ["g"], "v").collect()}
    udaf = TB.imputed_median_udaf()
    vectorised = {r.g: r.m for r in df.groupBy("g").agg(udaf(F.col("v")).alias("m")).collect()}
    for g in ("x", "y", None, "z"):
        vals = sorted(23.0 if v is None or math.isnan(v) else v for k, v in rows if k == g)
        n = len(vals)
        expected = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert got[g][0] == pytest.approx(expected) and got[g][1] == n
        assert builtin[g] == pytest.approx(expected)
        assert vectorised[g] == pytest.approx(expected)
