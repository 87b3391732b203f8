"""Passenger jobs bound to a data folder.

All of them read the passenger set of :func:`latest_passenger_records`: one
row per passenger, the latest record, with repeated and superseded records
removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.stats import DEFAULT_FILL, imputed
from quire.operators import companions
from quire.operators import tabular as TB
from quire.operators.merge import latest_by_key, upsert_latest
from quire.plans.tables import load
from quire.session import scratch_path, stored
from quire.sources.tables import VersionedTable

PASSENGER_COLUMNS = ("passenger_id", "voyage_id", "survived", "pclass", "name", "sex", "age", "sib_sp",
                     "parch", "ticket", "fare", "cabin", "embarked", "recorded_at")


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record of every passenger."""
    rows = load(spark, data_dir, "passengers").select(*PASSENGER_COLUMNS)
    return latest_by_key(rows, ["passenger_id"], ["recorded_at"])


def latest_passenger_records(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the passenger records into a stored table and return it.

    The stored table (a fresh one under the checkpoint folder unless
    ``table_path`` is given) keeps each passenger's latest record exactly once;
    a later record replaces an earlier one, never the reverse.
    """
    table = VersionedTable(spark, table_path or scratch_path(spark, "passenger-table"))
    updates = load(spark, data_dir, "passengers").select(*PASSENGER_COLUMNS)
    return upsert_latest(table, updates, ["passenger_id"], ["recorded_at"])


def passenger_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` passengers with the smallest ids, numbered from one."""
    return TB.ranked_head(passengers(spark, data_dir), ["passenger_id"], n,
                          ["passenger_id", "name", "age", "fare", "survived"])


def median_age(spark: SparkSession, data_dir: str, fill: float = DEFAULT_FILL) -> DataFrame:
    """``(median_age)``: the exact median age with missing ages replaced by ``fill``."""
    return TB.imputed_median_value(passengers(spark, data_dir), "age", fill, alias="median_age")


def median_age_by_voyage(spark: SparkSession, data_dir: str, fill: float = DEFAULT_FILL) -> DataFrame:
    """``(voyage_id, median_age, passengers)``: the imputed median age per voyage."""
    return TB.grouped_imputed_median(passengers(spark, data_dir), ["voyage_id"], "age", fill,
                                     alias="median_age", count_alias="passengers")


def above_median_passengers(spark: SparkSession, data_dir: str, fill: float = DEFAULT_FILL) -> DataFrame:
    """``(passenger_id, name, fare)`` of passengers older than the imputed median age."""
    return TB.above_median(passengers(spark, data_dir), "age", ["passenger_id", "name", "fare"], fill)


def older_than_voyage_median(spark: SparkSession, data_dir: str, fill: float = DEFAULT_FILL) -> DataFrame:
    """Passengers older than their own voyage's imputed median age."""
    return TB.above_group_median(passengers(spark, data_dir), ["voyage_id"], "age",
                                 ["passenger_id", "voyage_id", "name", "age"], fill, median_alias="voyage_median")


def fare_by_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(survived, average_fare)``: mean fare per outcome, null and NaN fares skipped."""
    return TB.group_mean(passengers(spark, data_dir), ["survived"], "fare", alias="average_fare")


def fare_by_survival_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(survived, pclass, passengers, average_fare)``."""
    return TB.group_mean(passengers(spark, data_dir), ["survived", "pclass"], "fare",
                         alias="average_fare", count_alias="passengers")


def survival_rate_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(pclass, sex, passengers, survivors, survival_rate)`` with sex spellings normalised."""
    return TB.survival_by_class_and_sex(passengers(spark, data_dir))


def voyage_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voyage: ship, route, passengers, mean fare and survival rate, empty voyages included."""
    return TB.voyage_summary(load(spark, data_dir, "voyages"), passengers(spark, data_dir))


def fare_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t statistic for survivors' versus non-survivors' mean fare."""
    return TB.welch_test(passengers(spark, data_dir), "survived", "fare")


def fare_hypothesis_verdict(spark: SparkSession, data_dir: str, max_ratio: float = 1.5) -> DataFrame:
    """Whether survivors' and non-survivors' mean fares are 'not very different'."""
    return TB.fare_hypothesis_verdict(fare_difference_test(spark, data_dir), max_ratio=max_ratio)


def imputed_median_by_segment(customer: DataFrame, fill: float = DEFAULT_FILL) -> DataFrame:
    """``(c_mktsegment, median_value, rows)``: the imputed median balance per market segment.

    Balances have nearly as many distinct values as rows, so the exact median
    is found by band narrowing (:func:`quire.operators.tabular.exact_median`)
    rather than by holding every distinct value of a segment in one buffer.
    A null segment forms its own group and repeated keys each contribute.
    """
    return TB.exact_median(customer, ["c_mktsegment"], imputed("c_acctbal", fill),
                           alias="median_value", count_alias="rows")


def median_by_segment_udaf(customer: DataFrame, fill: float = DEFAULT_FILL) -> DataFrame:
    """The same per-segment medians through the vectorised grouped aggregate."""
    udaf = TB.imputed_median_udaf(fill)
    return customer.groupBy("c_mktsegment").agg(udaf(F.col("c_acctbal")).alias("median_value"),
                                                F.count(F.lit(1)).alias("rows"))


def travel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who travelled together, as families or on one ticket, and whether the others of the group survived."""
    return companions.travel_groups(stored(passengers(spark, data_dir), "passengers"))
