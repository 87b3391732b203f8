"""Latest-record selection, upserts into stored tables and incremental count merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.counts import token_counts_by
from quire.session import stored
from quire.sources.tables import VersionedTable


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    Rows tied on ``key`` and ``order`` must be copies of each other.  The rank
    filter runs as a per-task group limit before the shuffle, so a key that is
    repeated many times costs one row per task in the shuffle.
    """
    rank = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_latest", F.row_number().over(rank)).filter(F.col("_latest") == 1).drop("_latest")


def upsert_latest(table: VersionedTable, updates: DataFrame, key: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``table`` so that it holds the latest row per key.

    A row never replaces a stored row with greater ``order`` values, so applying
    the same rows again, or older ones later, leaves the table unchanged.  The
    merged snapshot is committed as a new version and returned.
    """
    current = table.read()
    rows = updates if current is None else current.unionByName(updates.select(*current.columns))
    table.commit(latest_by_key(rows, key, order))
    return table.read()


def merge_step_counts(table: VersionedTable, stepped_lines: DataFrame, numbers: str = "strict",
                      stop_after: int | None = None) -> DataFrame:
    """``(token, kind, n, first_step)`` over all steps, counting again only steps whose lines changed.

    The stored table holds the counts of every step, and each committed version
    notes which lines a step had: their number and the sum of their hashes.  All
    changed steps are counted in one pass and then merged one by one, in order.  A
    rerun skips steps that still have the same lines; lines that arrive late or
    are replaced make their step count anew, so steps may come in any order.
    ``stop_after`` takes at most that many steps, lowest first (a planned stop).
    """
    merged = table.note().get("steps", {})
    content = F.sum(F.xxhash64("line").cast("decimal(20,0)")).cast("string")
    found = stepped_lines.groupBy("step").agg(F.count(F.lit(1)).alias("lines"), content.alias("content"))
    marks = {str(r["step"]): [numbers, r["lines"], r["content"]] for r in found.orderBy("step").collect()}
    changed = [step for step, mark in marks.items() if merged.get(step) != mark][:stop_after]
    pending = stepped_lines.filter(F.col("step").isin([int(step) for step in changed]))
    counts = stored(token_counts_by(pending, by=["step"], numbers=numbers), "step-counts")
    for step in changed:
        current, merged = table.read(), merged | {step: marks[step]}
        snapshot = counts.filter(F.col("step") == int(step))
        if current is not None:
            snapshot = current.filter(F.col("step") != int(step)).unionByName(snapshot)
        table.commit(snapshot, {"steps": merged})
    current = table.read()
    return (counts if current is None else current).groupBy("token", "kind").agg(
        F.sum("n").alias("n"), F.min("step").cast("int").alias("first_step"))


def merge_passenger_sources(recorded: DataFrame, manifests: DataFrame, voyages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest row of every passenger from two sources, and those of unknown voyages apart.

    ``recorded`` are passenger rows with ``recorded_at``; ``manifests`` have the same
    columns with ``received_at``, ``path`` and ``line_no`` of the record.  Of rows
    equally late a recorded one goes first, then the greatest path, then the
    record that stands last in its file.  ``source`` tells where a row came from
    and ``updated_at`` how old it is.  A row whose voyage is null or not in
    ``voyages`` is set aside; no older row takes its place.
    """
    records = recorded.withColumnRenamed("recorded_at", "updated_at").withColumn("source", F.lit("record"))
    listed = manifests.withColumnRenamed("received_at", "updated_at").withColumn("source", F.lit("manifest"))
    latest = latest_by_key(records.unionByName(listed, allowMissingColumns=True), ["passenger_id"], ["updated_at", "source", "path", "line_no"])
    latest = stored(latest.select(records.columns), "latest-passengers")
    known = voyages.select("voyage_id").distinct()
    return latest.join(known, "voyage_id", "left_semi"), latest.join(known, "voyage_id", "left_anti")
