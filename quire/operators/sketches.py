"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Each estimate runs as a mergeable sketch inside Spark's partial aggregation:
HyperLogLog++ for distinct counts and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles, so memory per task is fixed whatever the
data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.tokens import WORD, token_kind
from quire.operators.tokens import token_column


def approx_distinct_by(df: DataFrame, by: str, col: str, rsd: float = 0.01, alias: str = "distinct") -> DataFrame:
    """``(by, <alias>)`` per group plus a row with ``by`` null for everything.

    ``rsd`` is the HyperLogLog++ relative standard deviation; 0.01 keeps the
    estimates well within 5% of the exact count.
    """
    total = F.grouping(by) == 1
    counts = df.rollup(by).agg(F.approx_count_distinct(col, rsd).cast("double").alias(alias), total.alias("_total"))
    return counts.filter(F.col("_total") | F.col(by).isNotNull()).drop("_total")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01, numbers: str = "strict") -> DataFrame:
    """``(shard, distinct_words)``: estimated distinct words per shard and overall (shard null).

    A shard without words counts 0, and so does an empty corpus as a whole.
    """
    words = token_column(lines, numbers=numbers, keep=["shard"]).filter(token_kind("token") == WORD)
    shards = lines.select("shard").distinct().unionByName(lines.sparkSession.sql("SELECT CAST(NULL AS STRING) AS shard"))
    present = words.select("shard", "token").unionByName(shards.withColumn("token", F.lit(None).cast("string")))
    return approx_distinct_by(present, "shard", "token", rsd, "distinct_words")


def line_length_quantiles(lines: DataFrame, by: str = "shard", accuracy: int = 10_000) -> DataFrame:
    """``(shard, p50, p90, p99, max_length)``: approximate line-length quantiles, exact maximum.

    Length counts characters (code points), 0 for a null line.  With
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the lines.
    """
    length = F.coalesce(F.length("line"), F.lit(0))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    out = lines.groupBy(by).agg(q.alias("_q"), F.max(length).alias("max_length"))
    return out.select(by, *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
                      F.col("max_length").cast("int"))


def approx_median(df: DataFrame, value, accuracy: int = 10_000, alias: str = "median") -> DataFrame:
    """One row: an input value whose rank is within ``1/accuracy`` of the middle; null when empty."""
    return df.agg(F.percentile_approx(value, 0.5, accuracy).cast("double").alias(alias))


def heavy_words(lines: DataFrame, k: int = 100, numbers: str = "strict") -> DataFrame:
    """``(rnk, token, n_est)``: the ``k`` heaviest words with their counts.

    Counts are combined per task before the shuffle and the top ``k`` are kept
    in a bounded heap per task, so memory does not grow with the corpus; the
    counts are exact, which is within any error bound ``epsilon x N``.
    """
    words = token_column(lines, numbers=numbers).filter(token_kind("token") == WORD)
    counts = words.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("token").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("token").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rnk"), "token",
                      F.col("n").cast("double").alias("n_est"))


__all__: Sequence[str] = ("approx_distinct_by", "approx_distinct_words", "approx_median", "heavy_words",
                          "line_length_quantiles")
