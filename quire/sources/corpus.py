"""Corpus readers: landed line tables, folder trees of text files and text columns.

Every text job works on *the corpus*: one row per file line.  Lines can come
from three places, and each reader yields the same line model:

* :func:`clean_corpus` - a landed line table in which files may have been
  re-sent or retried; it keeps one row per ``(path, line_no)``;
* :func:`read_corpus` - a folder tree of text files, read recursively;
* :func:`split_lines` - text already stored in a table column.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import line_array
from quire.sources.text_files import SCHEME, find_files, number_lines, read_lines, without_scheme

CORPUS_COLUMNS = ("path", "line_no", "line", "shard", "doc_id", "loaded_at")


def clean_corpus(article_lines: DataFrame) -> DataFrame:
    """One row per ``(path, line_no)``: the latest landing of each line.

    Where several rows share a ``(path, line_no)`` the one with the latest
    ``loaded_at`` wins, and among those the greatest ``line`` (null lowest), so
    re-sent and retried files never add lines.  Copies that still tie keep the
    row with the greatest ``doc_id`` (null lowest), then ``shard``, so the
    choice is the same on every run.  Columns are copied unchanged.

    The only shuffle is on ``(path, line_no)``, a key with no hot values, and it
    also spreads a table stored in few row groups over all tasks.  Columns that
    later steps do not use are pruned before the shuffle.
    """
    order = Window.partitionBy("path", "line_no").orderBy(
        F.col("loaded_at").desc(), F.col("line").desc_nulls_last(),
        F.col("doc_id").desc_nulls_last(), F.col("shard").desc_nulls_last())
    cols = list(article_lines.columns)
    return (article_lines
            .withColumn("_landing", F.row_number().over(order))
            .filter(F.col("_landing") == 1)
            .select(*cols))


def read_corpus(spark: SparkSession, paths: str | Iterable[str], root: str | None = None,
                recursive: bool = True, shard_segment: int = 0, numbered: bool = True) -> DataFrame:
    """Read text files into ``(path, shard, line_no, line)``, one row per line.

    ``paths`` are folders, globs or a comma-separated list; together they are one
    corpus.  Which files count, and what a line is, say
    :func:`~quire.sources.text_files.find_files` and
    :func:`~quire.sources.text_files.read_lines`.  Large files are read by many
    tasks.  Without ``numbered`` there is no ``line_no`` and nothing is shuffled.

    ``path`` is relative to ``root`` (by default the folder that holds all
    inputs), and ``shard`` is its segment number ``shard_segment``.
    """
    files, common = find_files(spark, paths, recursive)
    base = common if root is None else without_scheme(root)
    lines = read_lines(spark, files)
    lines = number_lines(lines) if numbered else lines
    path = F.regexp_replace("file", f"{SCHEME}(?:{re.escape(base.rstrip('/'))}/)?", "")
    shard = F.get(F.split("path", "/"), F.lit(shard_segment)).alias("shard")
    return lines.withColumn("path", path).select("path", shard, *(["line_no"] if numbered else []), "line")


def split_lines(df: DataFrame, text_col: str = "text", keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Text stored in a column to one row per line: ``(*keep, line_no, line)``.

    Each text is cut at every ``\\r\\n``, lone ``\\r`` or ``\\n``; a break at the
    very end adds no empty line and empty or null text gives no rows.  Repeated
    keys are separate texts; all of their lines are kept.
    """
    keep = list(keep)
    exploded = df.select(*keep, F.posexplode(line_array(text_col)).alias("pos", "line"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")
