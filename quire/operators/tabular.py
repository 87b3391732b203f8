"""Passenger-table statistics: imputed medians, above-median filters and group means.

Medians replace null (and NaN) values with a fill value, 23 by default,
*before* the median is taken, and an even count averages the two middle
values.  Group statistics are partial aggregates; per-group medians are joined
back rather than computed in a window, so a voyage holding a large share of
all passengers is never sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.stats import DEFAULT_FILL, finite, imputed, imputed_median, normalised_sex


def imputed_median_value(df: DataFrame, col: str, fill: float = DEFAULT_FILL,
                         alias: str = "median") -> DataFrame:
    """One row: the exact median of ``col`` with null and NaN imputed; null on empty input."""
    return df.agg(imputed_median(col, fill).alias(alias))


def grouped_imputed_median(df: DataFrame, by: Sequence[str], col: str, fill: float = DEFAULT_FILL,
                           alias: str = "median", count_alias: str = "rows") -> DataFrame:
    """``(*by, <alias>, <count_alias>)``: the imputed exact median per group, and its row count."""
    return df.groupBy(*by).agg(imputed_median(col, fill).alias(alias),
                               F.count(F.lit(1)).alias(count_alias))


def exact_median(df: DataFrame, by: Sequence[str], value: Column, alias: str = "median",
                 count_alias: str = "rows", bins: int = 512, band_limit: int = 200_000,
                 accuracy: int = 10_000, max_rounds: int = 30) -> DataFrame:
    """Exact per-group median of ``value`` without holding a group in one task.

    Each group's two middle ranks are first bracketed by a value band from a
    mergeable quantile sketch.  While a band still holds more than
    ``band_limit`` values, a distributed histogram of the band (``bins`` equal
    widths) narrows it to the bins holding the middle ranks, using the exact
    smallest and largest value of those bins as the new edges.  Only the final,
    small band is ranked in a window.  Every round is a partial aggregate, so a
    group holding a large share of all rows costs one row per task per bin.
    An even count averages the two middle values; a null group key forms its
    own group.  Returns ``(*by, <alias>, <count_alias>)``.
    """
    by = list(by)
    key = F.to_json(F.struct(*[F.col(c) for c in by])) if by else F.lit("")
    values = df.select(key.alias("_g"), value.cast("double").alias("_v"))
    delta = min(2.0 / accuracy, 0.5)
    sketch = F.percentile_approx("_v", [0.5 - delta, 0.5 + delta], accuracy)
    groups = df.select(key.alias("_g"), *by).dropDuplicates(["_g"])
    state = values.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"), sketch.alias("_q"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    state = state.select("_g", "_n", ((F.col("_n") + 1) / 2).cast("long").alias("_k1"),
                         (F.col("_n") / 2 + 1).cast("long").alias("_k2"),
                         F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"), "_min", "_max")

    def measure(current: DataFrame) -> DataFrame:
        joined = values.join(current.select("_g", "_lo", "_hi"), "_g")
        counts = joined.groupBy("_g").agg(
            F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
            F.count_if((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).alias("_band"))
        return current.drop("_below", "_band").join(counts, "_g")

    state = measure(state)
    covers = (F.col("_below") < F.col("_k1")) & (F.col("_below") + F.col("_band") >= F.col("_k2"))
    state = state.select("_g", "_n", "_k1", "_k2", "_min", "_max",
                         F.when(covers, F.col("_lo")).otherwise(F.col("_min")).alias("_lo"),
                         F.when(covers, F.col("_hi")).otherwise(F.col("_max")).alias("_hi"))
    state = measure(state).checkpoint()
    for _ in range(max_rounds):
        wide = state.filter((F.col("_band") > band_limit) & (F.col("_hi") > F.col("_lo")))
        if wide.limit(1).count() == 0:
            break
        band = values.join(wide.select("_g", "_lo", "_hi"), "_g").filter(
            (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        width = (F.col("_hi") - F.col("_lo")) / bins
        bin_of = F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1)).cast("int")
        hist = band.groupBy("_g", bin_of.alias("_bin")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
        order = Window.partitionBy("_g").orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.join(wide.select("_g", "_below", "_k1", "_k2"), "_g").withColumn(
            "_upto", F.col("_below") + F.sum("_c").over(order))
        hist = hist.withColumn("_before", F.col("_upto") - F.col("_c"))
        chosen = hist.filter((F.col("_upto") >= F.col("_k1")) & (F.col("_before") < F.col("_k2")))
        narrowed = chosen.groupBy("_g").agg(F.min("_bmin").alias("_nlo"), F.max("_bmax").alias("_nhi"))
        merged = state.join(narrowed, "_g", "left").select(
            "_g", "_n", "_k1", "_k2", "_min", "_max",
            F.coalesce("_nlo", "_lo").alias("_lo"), F.coalesce("_nhi", "_hi").alias("_hi"))
        state = measure(merged).checkpoint()
    band = values.join(state.select("_g", "_lo", "_hi", "_below", "_k1", "_k2"), "_g").filter(
        (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    ranked = band.withColumn("_rank", F.col("_below") + F.row_number().over(Window.partitionBy("_g").orderBy("_v")))
    middle = ranked.filter((F.col("_rank") == F.col("_k1")) | (F.col("_rank") == F.col("_k2")))
    medians = middle.groupBy("_g").agg(F.avg("_v").alias(alias))
    out = groups.join(medians, "_g").join(state.select("_g", F.col("_n").alias(count_alias)), "_g")
    return out.select(*by, alias, count_alias)


def imputed_median_udaf(fill: float = DEFAULT_FILL):
    """The imputed median as a vectorised grouped aggregate (``Series -> float``).

    Usable as ``df.groupBy(g).agg(udaf(col))``.  A grouped-aggregate pandas UDF
    receives each whole group in one Python worker and cannot combine partial
    results, so it suits bounded groups; :func:`~quire.functions.stats.imputed_median`
    is the JVM-side aggregate with partial buffers.
    """
    fill = float(fill)

    @F.pandas_udf("double")
    def imputed_median_of(values: pd.Series) -> float:
        filled = values.astype("float64").fillna(fill)
        return float(filled.median()) if len(filled) else float("nan")

    return imputed_median_of


def above_median(df: DataFrame, col: str, columns: Sequence[str], fill: float = DEFAULT_FILL) -> DataFrame:
    """Rows whose imputed ``col`` is strictly above the imputed median, projected to ``columns``.

    The filter replaces null with ``fill`` but keeps NaN, which Spark orders
    above every number, so NaN rows pass.  The median is a scalar subquery
    computed once; no rows pass when it is null.
    """
    median = df.agg(imputed_median(col, fill)).scalar()
    value = F.coalesce(F.col(col).cast("double"), F.lit(float(fill)))
    return df.filter(value > median).select(*columns)


def above_group_median(df: DataFrame, by: Sequence[str], col: str, columns: Sequence[str],
                       fill: float = DEFAULT_FILL, median_alias: str = "group_median") -> DataFrame:
    """Rows whose imputed ``col`` is strictly above their group's imputed median."""
    medians = df.groupBy(*by).agg(imputed_median(col, fill).alias(median_alias))
    value = F.coalesce(F.col(col).cast("double"), F.lit(float(fill)))
    joined = df.join(medians, list(by))
    return joined.filter(value > F.col(median_alias)).select(*columns, median_alias)


def group_mean(df: DataFrame, by: Sequence[str], col: str, alias: str = "average",
               count_alias: str | None = None) -> DataFrame:
    """``(*by, <alias>)``: mean of ``col`` per group, skipping null and NaN; nothing is imputed."""
    aggs = [F.avg(finite(col)).alias(alias)]
    if count_alias:
        aggs.insert(0, F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*by).agg(*aggs)


def survival_rates(df: DataFrame, by: Sequence[Column | str], outcome: str = "survived") -> DataFrame:
    """``(*by, passengers, survivors, survival_rate)`` per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count_if(F.col(outcome) == 1).cast("long").alias("survivors"),
    ).withColumn("survival_rate", F.col("survivors") / F.col("passengers"))


def survival_by_class_and_sex(df: DataFrame) -> DataFrame:
    """``(pclass, sex, passengers, survivors, survival_rate)`` with sex spellings normalised."""
    return survival_rates(df, ["pclass", normalised_sex("sex").alias("sex")])


def voyage_summary(voyages: DataFrame, passengers: DataFrame) -> DataFrame:
    """Per voyage: ship, route, passengers, mean fare and survival rate; empty voyages included.

    Passengers are aggregated per voyage first (a partial aggregate, so a hot
    voyage is no problem) and then joined to the voyage dimension.
    """
    per_voyage = passengers.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(finite("fare")).alias("average_fare"),
        F.count_if(F.col("survived") == 1).alias("_s"))
    joined = voyages.select("voyage_id", "ship", "route").join(per_voyage, "voyage_id", "left")
    return joined.select(
        "voyage_id", "ship", "route",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("passengers"),
        "average_fare",
        (F.col("_s") / F.col("_n")).alias("survival_rate"))


def welch_test(df: DataFrame, group: str, value: str, first: int = 1, second: int = 0) -> DataFrame:
    """Welch's two-sample t statistic comparing ``value`` between two groups.

    One row ``(n1, n0, mean1, mean0, ratio, t, df)``: counts, means and the
    mean ratio, ``t = (mean1 - mean0) / sqrt(s1/n1 + s0/n0)`` with unbiased
    variances, and the Welch-Satterthwaite degrees of freedom.  Null and NaN
    values are left out; ``ratio``, ``t`` and ``df`` are null when a group has
    fewer than two values or a denominator is zero.  One pass, one row.
    """
    v = finite(value)
    g = F.col(group)

    def part(which: int, name: str):
        x = F.when(g == which, v)
        return [F.count(x).alias(f"n{name}"), F.avg(x).alias(f"mean{name}"),
                F.var_samp(x).alias(f"_s{name}")]

    stats = df.agg(*part(first, "1"), *part(second, "0"))
    a = F.col("_s1") / F.col("n1")
    b = F.col("_s0") / F.col("n0")
    enough = (F.col("n1") >= 2) & (F.col("n0") >= 2)
    se2 = a + b
    t = F.when(enough & (se2 > 0), (F.col("mean1") - F.col("mean0")) / F.sqrt(se2))
    dof_den = (a * a) / (F.col("n1") - 1) + (b * b) / (F.col("n0") - 1)
    dof = F.when(enough & (dof_den > 0), (se2 * se2) / dof_den)
    ratio = F.when(enough & (F.col("mean0") != 0), F.col("mean1") / F.col("mean0"))
    return stats.select(F.col("n1").cast("long"), F.col("n0").cast("long"), "mean1", "mean0",
                        ratio.alias("ratio"), t.alias("t"), dof.alias("df"))


def fare_hypothesis_verdict(test: DataFrame, max_ratio: float = 1.5, critical_t: float = 1.96) -> DataFrame:
    """Decide whether two group means are 'not very different'.

    The original analysis rejects the claim because one group paid more than
    double the other.  Here the claim holds when the larger mean is at most
    ``max_ratio`` times the smaller one *and* Welch's ``|t|`` stays below
    ``critical_t`` (about a 5% two-sided level for large samples).  Output
    ``(mean1, mean0, ratio, t, df, within_ratio, significant, verdict)``.
    """
    hi = F.greatest("mean1", "mean0")
    lo = F.least("mean1", "mean0")
    within = F.when(lo > 0, hi / lo <= max_ratio)
    significant = F.when(F.col("t").isNotNull(), F.abs("t") >= critical_t)
    holds = within & ~significant
    verdict = (F.when(holds.isNull(), F.lit("undecided"))
                .when(holds, F.lit("not very different"))
                .otherwise(F.lit("rejected")))
    return test.select("mean1", "mean0", "ratio", "t", "df", within.alias("within_ratio"),
                       significant.alias("significant"), verdict.alias("verdict"))


def ranked_head(df: DataFrame, order: Sequence[str], n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from one as ``rnk``."""
    first = df.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rnk"), *columns)


__all__ = [
    "above_group_median", "above_median", "fare_hypothesis_verdict", "group_mean",
    "grouped_imputed_median", "imputed", "imputed_median_udaf", "imputed_median_value",
    "ranked_head", "survival_by_class_and_sex", "survival_rates", "voyage_summary", "welch_test",
]
