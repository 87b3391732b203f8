"""Find people who travelled together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.graph import component_labels


def _links(people: DataFrame, shared: Column) -> DataFrame:
    """``(src, dst)``: everyone of a voyage who shares a non-empty value, linked to the smallest id among them."""
    rows = people.select("passenger_id", "voyage_id", shared.alias("shared")).filter("shared <> ''")
    least = rows.groupBy("voyage_id", "shared").agg(F.min("passenger_id").alias("dst"), F.count(F.lit(1)).alias("people"))
    return rows.join(least.filter("people > 1"), ["voyage_id", "shared"]).select(F.col("passenger_id").alias("src"), "dst")


def travel_groups(people: DataFrame) -> DataFrame:
    """``(passenger_id, group_id, group_size, others_survived)`` for one row per passenger.

    Passengers of one voyage belong together if they share a ticket, or a surname
    while each has relatives aboard (``sib_sp`` or ``parch`` above 0), directly or
    through others.  ``group_id`` is the smallest id of the group.
    ``others_survived`` is the share of survivors among the others of the group,
    null for a passenger alone.  The surname is what stands before the first comma.
    """
    surname = F.when((F.col("sib_sp") > 0) | (F.col("parch") > 0), F.trim(F.substring_index("name", ",", 1)))
    links = reduce(DataFrame.unionByName, (_links(people, shared) for shared in (F.col("ticket"), surname)))
    labels = component_labels(links).withColumnRenamed("node", "passenger_id")
    placed = people.select("passenger_id", "survived").join(labels, "passenger_id", "left")
    placed = placed.withColumn("group_id", F.coalesce("component", "passenger_id"))
    groups = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"), F.sum(F.col("survived").cast("long")).alias("_survivors"))
    others = (F.col("_survivors") - F.col("survived")) / F.when(F.col("group_size") > 1, F.col("group_size") - 1)
    return placed.join(groups, "group_id").select("passenger_id", "group_id", "group_size", others.alias("others_survived"))
