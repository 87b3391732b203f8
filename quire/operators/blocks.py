"""Article blocks in the lines of text files.

A header line opens a block, which runs to the next ``</doc>`` line, to the next
header, or to the end of the file.  Which block a line belongs to depends on the
lines before it, however far back; so files are cut into stretches of lines,
each is summarised by the last mark in it, and the summaries tell every stretch
in which block it starts.  A huge file is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.audit import header_fields, is_header

CLOSING = "</doc>"
#: Lines of a file that one task goes through in order.
STRETCH = 100_000


def with_blocks(lines: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``lines (path, line_no, line, …)`` with ``block``: the line number of the header that its block starts with.

    The header and the closing line belong to the block.  Lines outside blocks have null.
    """
    mark = F.when(is_header("line"), F.col("line_no")).when(F.col("line") == CLOSING, F.lit(0))
    marked = lines.withColumn("_mark", mark).withColumn("_stretch", F.floor((F.col("line_no") - 1) / stretch))
    last = marked.groupBy("path", "_stretch").agg(F.max_by("_mark", F.when(F.col("_mark").isNotNull(), F.col("line_no"))).alias("_last"))
    before = Window.partitionBy("path").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("path", "_stretch", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    inside = Window.partitionBy("path", "_stretch").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    seen = marked.withColumn("_before", F.last("_mark", ignorenulls=True).over(inside)).join(carried, ["path", "_stretch"])
    block = F.when(F.col("_mark") > 0, F.col("_mark")).otherwise(F.coalesce("_before", "_carried"))
    return seen.withColumn("block", F.when(block > 0, block)).drop("_mark", "_stretch", "_before", "_carried")


def articles_from_lines(tagged: DataFrame) -> DataFrame:
    """``(path, line_no, shard, doc_id, url, title, text, closed)``: one row per block of :func:`with_blocks` lines.

    ``text`` holds the lines between the header and the end of the block,
    unchanged and joined by ``\\n``, and ``closed`` tells whether a closing line ended it.
    """
    head, end = F.col("line_no") == F.col("block"), F.col("line") == CLOSING
    body = F.collect_list(F.when(~head & ~end, F.struct("line_no", "line")))
    blocks = tagged.filter("block IS NOT NULL").groupBy("path", "block").agg(
        F.first("shard").alias("shard"), F.max(F.when(head, F.col("line"))).alias("header"), body.alias("lines"), F.max(end).alias("closed"))
    text = F.array_join(F.transform(F.array_sort("lines"), lambda x: x["line"]), "\n").alias("text")
    return blocks.select("path", F.col("block").alias("line_no"), "shard", *header_fields("header"), text, "closed")


def stray_lines(tagged: DataFrame) -> DataFrame:
    """``(path, line_no, line)``: lines outside all blocks that hold more than white space."""
    return tagged.filter(F.col("block").isNull() & F.col("line").rlike(r"\S")).select("path", "line_no", "line")


def with_article_ids(tagged: DataFrame) -> DataFrame:
    """:func:`with_blocks` lines with the ``doc_id`` of their block's header, null outside blocks."""
    ids = tagged.filter(F.col("line_no") == F.col("block")).select("path", "block", header_fields("line")[0])
    return tagged.join(ids, ["path", "block"], "left").drop("block")
