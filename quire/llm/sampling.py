"""A bounded sample of labelled rows, the same on every run, beside all the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_per_group(rows: DataFrame, limit: int, longest: int) -> DataFrame:
    """``rows (key, group, text)`` with the ``rank`` of at most ``limit`` keys of each ``group``; it is null in all others.

    Keys of texts of at most ``longest`` characters are ranked by a hash, so the
    pick does not depend on how rows are laid out.  Only keys are moved.
    """
    rank = F.row_number().over(Window.partitionBy("group").orderBy("_pick", "key"))
    picked = (rows.filter(F.length("text") <= longest).select("key", "group", F.xxhash64("key").alias("_pick")).withColumn("rank", rank)
              .filter(F.col("rank") <= limit).groupBy("key", "group").agg(F.min("rank").alias("rank")))
    return rows.join(F.broadcast(picked), ["key", "group"], "left")
