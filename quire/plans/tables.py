"""Loading the input tables of a data folder.

A data folder holds one Parquet table per name (``article_lines.parquet``,
``passengers.parquet`` and so on).  Every job takes the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.sources.corpus import clean_corpus


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean corpus of a data folder: one row per ``(path, line_no)``."""
    return clean_corpus(load(spark, data_dir, "article_lines"))
