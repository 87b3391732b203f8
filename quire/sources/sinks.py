"""Text sinks in the formats the corpus jobs publish.

Sinks fail when the output folder exists unless ``mode`` says otherwise, so a
rerun never silently mixes old and new part files.  Sorted outputs use a global
sort (range partitioning), so the part files concatenated in name order are
sorted; single-file outputs are small by construction (reports, totals).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_counts(df: DataFrame, path: str, key: str = "term", count: str = "n",
                 mode: str = "errorifexists") -> None:
    """``key<TAB>count`` lines sorted by key (binary order)."""
    line = F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value")
    df.orderBy(F.col(key).asc()).select(line).write.mode(mode).text(path)


def stripe_line(token: str = "token", stripe: str = "stripe"):
    """``token<TAB> neighbour:count neighbour:count`` with entries sorted by neighbour."""
    entries = F.array_sort(F.map_entries(F.col(stripe)))
    rendered = F.transform(entries, lambda e: F.concat(F.lit(" "), e["key"], F.lit(":"), e["value"].cast("string")))
    return F.concat(F.col(token), F.lit("\t"), F.array_join(rendered, ""))


def write_stripes(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One stripe per line, sorted by token; an empty stripe leaves only the tab."""
    df.orderBy("token").select(stripe_line().alias("value")).write.mode(mode).text(path)


def report_line(df: DataFrame):
    return F.concat_ws("\t", F.col("task"), F.col("term"), F.col("n").cast("string")).alias("value")


def write_report(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """The report as one text file of ``TASKn<TAB>term<TAB>count`` lines, in task then rank order."""
    one = report.repartition(1).sortWithinPartitions("task", "rnk")
    one.select(report_line(one)).write.mode(mode).text(path)


def write_report_per_group(report: DataFrame, path: str, by: str = "step", mode: str = "errorifexists") -> None:
    """One report file per ``by`` value, in folders ``<by>=<value>``; each in task then rank order."""
    grouped = report.repartition(by).sortWithinPartitions(by, "task", "rnk")
    grouped.select(by, report_line(grouped)).write.mode(mode).partitionBy(by).text(path)


def write_totals(totals: DataFrame | Sequence[DataFrame], path: str, mode: str = "errorifexists") -> None:
    """One-row tables as ``NAME=value`` lines, names upper-cased, in column order.

    Several one-row tables (for example line and token totals) are written
    one after another into the same single file.
    """
    frames = [totals] if isinstance(totals, DataFrame) else list(totals)
    parts = []
    offset = 0
    for frame in frames:
        cols = frame.columns
        pairs = F.array(*[F.struct(F.lit(offset + i).alias("i"), F.lit(c.upper()).alias("name"),
                                   F.col(c).cast("string").alias("value")) for i, c in enumerate(cols)])
        parts.append(frame.select(F.inline(pairs)))
        offset += len(cols)
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    lines = lines.coalesce(1).sortWithinPartitions("i")
    lines.select(F.concat_ws("=", "name", "value").alias("value")).write.mode(mode).text(path)


def write_tsv(df: DataFrame, path: str, order: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """A tab-separated file with a header line, in ``order``."""
    ordered = df.orderBy(*order) if order else df
    ordered.coalesce(1).write.mode(mode).option("header", True).option("sep", "\t").csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A Parquet table; by default a rerun replaces the earlier output."""
    df.write.mode(mode).parquet(path)
