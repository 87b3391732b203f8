"""Jobs that start from folders of text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.blocks import articles_from_lines, stray_lines, with_article_ids, with_blocks
from quire.operators.counts import line_count, token_totals
from quire.operators.report import frequency_report
from quire.operators.tabular import ranked_head
from quire.operators.tokens import typed_tokens
from quire.session import stored
from quire.sources.corpus import read_corpus
from quire.sources.parted_table import PartedTable
from quire.sources.sinks import write_report, write_table


def load_corpus_tree(spark: SparkSession, root: str, paths: str, out: str) -> DataFrame:
    """Read the text files under ``paths`` recursively and write their lines to ``out``.

    Paths in the result are relative to ``root`` (``incoming/SHARD/...``) and
    the shard is the folder right below the top one.  Hidden and temporary
    files (names starting with ``_`` or ``.``) are skipped; a rerun replaces the
    earlier output.  Returns the written table.
    """
    lines = read_corpus(spark, paths, root=root, shard_segment=1)
    write_table(lines.select("path", "shard", "line_no", "line"), out)
    return spark.read.parquet(out)


def report_from_text_files(spark: SparkSession, paths: str | Iterable[str], out: str | None = None, target: int = 1000, k: int = 100,
                           window: int = 2, numbers: str = "strict") -> DataFrame:
    """The four-task frequency report over all text files under ``paths``.

    Several folders count as one corpus and every line counts, also one that
    other files repeat.  Files of any size are read in ranges, and the lines are
    counted where they are read.  With ``out`` the report is also written there,
    as one text file, which must not exist yet.
    """
    lines = read_corpus(spark, paths, numbered=False)
    report = frequency_report(lines, target=target, k=k, window=window, numbers=numbers)
    if out is not None:
        write_report(report, out)
    return report


def extract_articles(lines: DataFrame, out: str) -> DataFrame:
    """Whole articles from lines of text files, written to ``out``.

    ``out/articles`` gets one row per article block and ``out/strays`` the lines
    outside blocks that are not blank; a rerun replaces both.  Returns the articles.
    """
    tagged = stored(with_blocks(lines), "article-blocks")
    write_table(stray_lines(tagged), f"{out}/strays")
    write_table(articles_from_lines(tagged), f"{out}/articles")
    return lines.sparkSession.read.parquet(f"{out}/articles")


def merge_delivery(table: PartedTable, delivered: DataFrame) -> DataFrame:
    """Merge delivered files into a stored corpus, file by file; returns the whole corpus.

    ``delivered`` has ``(path, line_no, line, shard, loaded_at)``.  A file takes the
    place of all stored lines of its path if it is later than every one of them,
    and is passed over otherwise, so merging a delivery again changes nothing.
    Each delivered line gets the id of the article block it stands in.  Only the
    parts of the table that new files belong to are read in full and rewritten.
    """
    files = delivered.groupBy("path").agg(F.max("loaded_at").alias("delivered_at")).withColumn("part", table.part())
    candidates = [row.part for row in files.select("part").distinct().collect()]
    latest = table.read(candidates).groupBy("path").agg(F.max("loaded_at").alias("stored_at"))
    newer = files.join(latest, "path", "left").filter("stored_at IS NULL OR delivered_at > stored_at").select("path", "part")
    newer = stored(newer, "newer-files")
    touched = [row.part for row in newer.select("part").distinct().collect()]
    if touched:
        new = with_article_ids(with_blocks(delivered.join(newer.select("path"), "path", "left_semi")))
        columns = table.read([]).columns
        table.replace(table.read(touched).join(newer, "path", "left_anti").select(columns).unionByName(new.select(columns)), touched)
    return table.read()


def check_text_files(lines: DataFrame, first_lines: int = 10, first_tokens: int = 20) -> DataFrame:
    """``(ord, name, value)``: totals of new text files with a look at their first lines and tokens.

    ``TOTAL_LINES`` comes first, then ``LINE_1`` and on, the totals of valid words
    and numbers, and ``TOKEN_1`` and on as kind and token with a tab between.
    Reading order is by path, line and place in the line.
    """
    totals = token_totals(lines)
    parts = [
        line_count(lines).select(F.lit(1).alias("ord"), F.lit("TOTAL_LINES").alias("name"), F.col("total_lines").cast("string").alias("value")),
        ranked_head(lines, ["path", "line_no"], first_lines, ["line"]).select((F.col("rnk") + 1).alias("ord"), F.concat(F.lit("LINE_"), "rnk").alias("name"), F.col("line").alias("value")),
        totals.select(F.inline(F.array(*(F.struct(F.lit(first_lines + i).alias("ord"), F.lit(c.upper()).alias("name"), F.col(c).cast("string").alias("value"))
                                         for i, c in enumerate(totals.columns, 2))))),
        ranked_head(typed_tokens(lines), ["path", "line_no", "pos"], first_tokens, ["kind", "token"]).select(
            (F.col("rnk") + first_lines + 3).alias("ord"), F.concat(F.lit("TOKEN_"), "rnk").alias("name"), F.concat_ws("\t", "kind", "token").alias("value")),
    ]
    found = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return ranked_head(found, ["ord"], first_lines + first_tokens + 3, ["name", "value"]).withColumnRenamed("rnk", "ord")
