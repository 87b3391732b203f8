"""Running totals over a whole table, in many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import stored


def running_total(rows: DataFrame, value: Column, order: Sequence[str], by: Sequence[str] = (), name: str = "total") -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier rows of the same ``by`` and the row itself.

    Rows are written once in ranges of ``by`` and ``order``; each range is summed on
    its own and starts with the total of the ranges before it.  ``order`` must tell
    the rows of a ``by`` apart.
    """
    parts = stored(rows.withColumn("_value", value).repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id()), "ordered-parts")
    sums = parts.groupBy(*by, "_part").agg(F.sum("_value").alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sums.select(*by, "_part", F.coalesce(earlier, F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*by, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = parts.join(starts, [*by, "_part"]).withColumn(name, F.col("_start") + F.sum("_value").over(inside))
    return summed.select(*rows.columns, name)
