"""How well the survival model predicts passengers that it has not seen.

All models, one per fold and penalty, are fitted side by side: every Newton step
reads the passengers once and brings back a small matrix of sums per model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.models import survival_features
from quire.operators.ordering import running_total
from quire.session import stored

FOLDS, PENALTIES = 5, (0.001, 0.01, 0.1, 1.0)
#: Newton steps at most, and the size of a step's change at which a fit has settled.
STEPS, SETTLED = 60, 1e-10


def _scales(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Means, deviations (0 for constant features), rows and survivors of the training rows of every fold."""
    per_fold = rows.select("fold", "survived", F.posexplode("x").alias("i", "v")).groupBy("fold", "i").agg(
        F.count("*").alias("n"), F.sum("survived").alias("survivors"), F.avg("v").alias("mean"), F.var_pop("v").alias("var"),
        F.min("v").alias("low"), F.max("v").alias("high")).collect()
    means, deviations, counts, survivors = np.zeros((FOLDS, width)), np.zeros((FOLDS, width)), np.zeros(FOLDS), np.zeros(FOLDS)
    for fold in range(FOLDS):
        for i in range(width):
            others = [r for r in per_fold if r.i == i and r.fold != fold]
            n = sum(r.n for r in others)
            counts[fold], survivors[fold] = n, sum(r.survivors for r in others)
            if n and min(r.low for r in others) < max(r.high for r in others):
                means[fold, i] = sum(r.n * r.mean for r in others) / n
                deviations[fold, i] = (sum(r.n * (r.var + (r.mean - means[fold, i]) ** 2) for r in others) / n) ** 0.5
    return means, deviations, counts, survivors


def _design(batch: pa.RecordBatch, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """A leading 1 and the scaled features of every row."""
    x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
    return np.column_stack([np.ones(len(x)), np.where(deviation > 0, (x - mean) / np.where(deviation > 0, deviation, 1), 0)])


def _probability(z: np.ndarray) -> np.ndarray:
    return np.where(z >= 0, 1 / (1 + np.exp(-np.abs(z))), np.exp(-np.abs(z)) / (1 + np.exp(-np.abs(z))))


def _fitted(rows: DataFrame, penalties: Sequence[float], scales: tuple) -> np.ndarray:
    """Weights, intercept first, of the model of every fold and penalty."""
    means, deviations, counts, _ = scales
    size = means.shape[1] + 1
    weights, open_ = np.zeros((FOLDS, len(penalties), size)), np.ones((FOLDS, len(penalties)), bool)
    ridge = np.array([np.diag([0.0] + [p] * (size - 1)) for p in penalties])
    for _ in range(STEPS):
        def sums(batches: Iterator[pa.RecordBatch], weights=weights.copy(), open_=open_.copy()) -> Iterator[pa.RecordBatch]:
            total = np.zeros((FOLDS, len(penalties), size * (size + 1)))
            for batch in batches:
                fold, y = batch.column("fold").to_numpy(), batch.column("survived").to_numpy()
                for f in range(FOLDS):
                    x = _design(batch, means[f], deviations[f])[fold != f]
                    for p in np.flatnonzero(open_[f]):
                        chance = _probability(x @ weights[f, p])
                        total[f, p, :size] += x.T @ (chance - y[fold != f])
                        total[f, p, size:] += ((x * (chance * (1 - chance))[:, None]).T @ x).ravel()
            yield pa.record_batch([np.arange(total.size), total.ravel()], names=["at", "v"])

        found = rows.mapInArrow(sums, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).collect()
        total = np.zeros((FOLDS, len(penalties), size * (size + 1)))
        total.ravel()[[r["at"] for r in found]] = [r.v for r in found]
        for f, p in np.argwhere(open_):
            n = max(1.0, counts[f])
            slope = total[f, p, :size] / n + ridge[p] @ weights[f, p]
            step = np.linalg.pinv(total[f, p, size:].reshape(size, size) / n + ridge[p]) @ slope
            step *= min(1.0, 4 / max(1e-300, np.abs(step).max()))
            weights[f, p] -= step
            open_[f, p] = np.abs(step).max() > SETTLED
        if not open_.any():
            return weights
    raise RuntimeError(f"the survival model has not settled after {STEPS} steps")


def area_under_curve(scored: DataFrame, by: str) -> DataFrame:
    """``(by, auc)`` of ``(by, probability, survived)``: the share of pairs in which the survivor has the higher probability.

    Equal probabilities count half.  They are added up first; null without both outcomes.
    """
    levels = scored.groupBy(by, "probability").agg(F.sum("survived").cast("double").alias("yes"), F.sum(1 - F.col("survived")).cast("double").alias("no"))
    ranked = running_total(levels, F.col("no"), ["probability"], [by], "below")
    sums = ranked.groupBy(by).agg(F.sum(F.col("yes") * (F.col("below") - F.col("no") / 2)).alias("won"), F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    return sums.select(by, F.expr("try_divide(won, yes * no)").alias("auc"))


def validate_survival_model(passengers: DataFrame, penalties: Sequence[float] = PENALTIES) -> DataFrame:
    """``(penalty, passengers, log_loss, auc)`` by five-fold cross-validation.

    A passenger's fold is ``passenger_id`` modulo 5; it is scored by the model
    fitted on the other folds, whose rows alone scale the features.  ``log_loss``
    is the mean of minus the logarithm of the probability given to what happened.
    Both measures are null if the training rows of a fold lack one outcome.
    """
    features = survival_features(passengers)
    rows = stored(passengers.select(F.pmod("passenger_id", F.lit(FOLDS)).cast("int").alias("fold"), F.col("survived").cast("int").alias("survived"),
                                    F.array(*features.values()).alias("x")), "folds")
    present = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    scales = _scales(rows, len(features))
    means, deviations, counts, survivors = scales
    if not all(0 < survivors[f] < counts[f] for f in range(FOLDS)):
        return passengers.sparkSession.createDataFrame([(float(p), sum(present.values()), None, None) for p in penalties],
                                                       "penalty double, passengers long, log_loss double, auc double")
    weights = _fitted(rows, penalties, scales)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold, y = batch.column("fold").to_numpy(), batch.column("survived").to_numpy()
            z = np.zeros((len(penalties), len(fold)))
            for f in range(FOLDS):
                z[:, fold == f] = weights[f] @ _design(batch, means[f], deviations[f])[fold == f].T
            for p, penalty in enumerate(penalties):
                loss = np.logaddexp(0, np.where(y == 1, -z[p], z[p]))
                yield pa.record_batch([np.full(len(y), float(penalty)), _probability(z[p]), y, loss], names=["penalty", "probability", "survived", "loss"])

    scored = stored(rows.mapInArrow(score, "penalty double, probability double, survived int, loss double"), "held-out-scores")
    losses = scored.groupBy("penalty").agg(F.count("*").alias("passengers"), F.avg("loss").alias("log_loss"))
    return losses.join(area_under_curve(scored, "penalty"), "penalty").select("penalty", "passengers", "log_loss", "auc")
