"""CSV tables with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             escape: str = '"', **options) -> DataFrame:
    """A CSV table with a header line.

    Types are inferred unless ``schema`` is given (inference costs an extra
    pass over the data, so production jobs should pass one).  ``escape='"'``
    reads a doubled quote inside a quoted field as one quote.
    """
    reader = spark.read.option("header", True).option("escape", escape)
    for key, value in options.items():
        reader = reader.option(key, value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
