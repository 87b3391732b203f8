"""Lines of text files of any size, read in byte ranges.

Files are listed first, so that only a file's own name decides whether it is
hidden, and then read by Spark's text source, which cuts large files into
ranges at line ends.  No task ever holds a whole file.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_GLOB_SIGNS = re.compile(r"([\\\[\]{}*?,])")


def split_paths(paths: str | Iterable[str]) -> list[str]:
    """Split a comma-separated path list, leaving commas inside ``{...}`` globs alone."""
    if not isinstance(paths, str):
        return [part for p in paths for part in split_paths(p)]
    parts, depth, current = [], 0, []
    for ch in paths:
        depth = depth + 1 if ch == "{" else max(depth - 1, 0) if ch == "}" else depth
        if ch == "," and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    return [p.strip() for p in parts if p.strip()]


def without_scheme(path: str) -> str:
    """A path without ``scheme://host`` and without a slash at its end."""
    return re.sub(SCHEME, "", path).rstrip("/")


def find_files(spark: SparkSession, paths: str | Iterable[str], recursive: bool = True) -> tuple[list[str], str]:
    """The visible files under folders, globs or a comma-separated list, and the folder that holds them all.

    A file is hidden if its own name starts with ``_`` or ``.``; folders never
    are.  A file found through several paths counts once.  The common folder is
    the input itself if there is only one, else the lowest folder above all inputs.
    """
    wanted = split_paths(paths)
    if not wanted:
        raise ValueError("no input paths")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found, tops = {}, []
    for pattern in wanted:
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        fs = path.getFileSystem(conf)
        matches = fs.globStatus(path)
        if not matches:
            raise FileNotFoundError(f"no such input path: {pattern}")
        for status in matches:
            top = status.getPath()
            tops.append(without_scheme(top.toString()) if status.isDirectory() else posixpath.dirname(without_scheme(top.toString())))
            files = fs.listFiles(top, recursive)
            while files.hasNext():
                file = files.next().getPath()
                if file.getName()[0] not in "_.":
                    found[file.toString()] = None
    return list(found), posixpath.commonpath(tops)


def read_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """``(file, block, at, line)``: one row per line, without a shuffle.

    A line ends at ``\\r\\n``, a lone ``\\r`` or ``\\n``; one at the very end adds no
    empty line, and an empty file gives no rows.  A leading byte-order mark is
    removed and every invalid byte becomes U+FFFD.  ``block`` is the first byte of
    the range that a line was read in, and ``at`` grows along the lines of a range.
    """
    if not files:
        return spark.createDataFrame([], "file string, block long, at long, line string")
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = spark.read.text([_GLOB_SIGNS.sub(r"\\\1", f) for f in files])
    return rows.select(file.alias("file"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("at"), F.make_valid_utf8("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``line_no``, from 1 in every file, in place of ``block`` and ``at``.

    Only the line count of every range is gathered; a file's ranges are then put
    end to end.
    """
    ranges = lines.groupBy("file", "block").agg(F.min("at").alias("_first"), F.count("*").alias("_lines"))
    before = F.coalesce(F.sum("_lines").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranges.select("file", "block", (before - F.col("_first") + 1).alias("_shift"))
    numbered = lines.join(starts, ["file", "block"]).withColumn("line_no", (F.col("at") + F.col("_shift")).cast("int"))
    return numbered.drop("block", "at", "_shift")
