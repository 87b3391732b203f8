"""Models over passenger rows: a regularised logistic survival model and a least-squares age imputer.

The logistic model is fitted by Spark ML on standardised features; the
regression reads its sufficient statistics (the normal-equation sums) from one
distributed aggregate and solves the small system on the driver, which keeps
the work on the cluster whatever the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.stats import female_flag


def survival_features(df: DataFrame) -> dict[str, Column]:
    """Raw features: class, female flag, age (missing 23), fare (missing 0), family counts."""
    age = F.coalesce(F.nanvl(F.col("age"), F.lit(23.0)), F.lit(23.0))
    fare = F.coalesce(F.nanvl(F.col("fare"), F.lit(0.0)), F.lit(0.0))
    return {"pclass": F.col("pclass").cast("double"), "female": female_flag("sex"), "age": age, "fare": fare,
            "sib_sp": F.col("sib_sp").cast("double"), "parch": F.col("parch").cast("double")}


def standardise(df: DataFrame, features: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    """Features scaled to mean 0 and population standard deviation 1 (a constant feature becomes 0)."""
    raw = df.select(*keep, *[c.alias(name) for name, c in features.items()])
    stats = raw.agg(*[F.avg(n).alias(f"m_{n}") for n in features],
                    *[F.stddev_pop(n).alias(f"s_{n}") for n in features]).first()
    scaled = []
    for n in features:
        mean, std = stats[f"m_{n}"] or 0.0, stats[f"s_{n}"] or 0.0
        scaled.append((((F.col(n) - mean) / std) if std > 0 else F.lit(0.0)).alias(n))
    return raw.select(*keep, *scaled)


def survival_probabilities(df: DataFrame, reg: float = 0.01, max_iter: int = 500, tol: float = 1e-12) -> DataFrame:
    """``(passenger_id, probability)`` of survival under an L2-regularised logistic model.

    The fit minimises the mean log-loss plus ``reg / 2`` times the squared
    weights (intercept unpenalised) on standardised features.
    """
    features = survival_features(df)
    scaled = standardise(df, features, ["passenger_id", "survived"])
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(scaled)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                               standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    fitted = model.fit(assembled.withColumn("label", F.col("survived").cast("double")))
    scored = fitted.transform(assembled)
    return scored.select("passenger_id", vector_to_array("probability")[1].alias("probability"))


def least_squares(df: DataFrame, features: dict[str, Column], target: Column) -> np.ndarray:
    """Minimum-norm least-squares coefficients from the distributed normal-equation sums."""
    cols = [F.lit(1.0)] + list(features.values())
    k = len(cols)
    sums = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(cols[i] * target).alias(f"xy_{i}") for i in range(k)]
    row = df.agg(*sums).first()
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(k)])
    return np.linalg.pinv(xtx) @ xty


def impute_ages(df: DataFrame) -> DataFrame:
    """``(passenger_id, predicted_age)`` for passengers whose age is null or NaN.

    The model is the least-squares fit of age on an intercept, class, a female
    flag and the two family counts, trained on the passengers with an age.
    """
    features = {"pclass": F.col("pclass").cast("double"), "female": female_flag("sex"),
                "sib_sp": F.col("sib_sp").cast("double"), "parch": F.col("parch").cast("double")}
    known = F.col("age").isNotNull() & ~F.isnan("age")
    beta = least_squares(df.filter(known), features, F.col("age"))
    prediction = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], features.values()):
        prediction = prediction + F.lit(float(b)) * c
    return df.filter(~known).select("passenger_id", prediction.alias("predicted_age"))
