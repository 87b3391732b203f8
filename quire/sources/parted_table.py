"""A stored table in parts, of which an update rewrites only those that it touches.

Rows are dealt to a fixed number of parts by a hash of their path.  Every commit
writes the parts it replaces into a folder of its own and notes where each part
now lies; folders are never changed afterwards, so readers of an earlier version
are not disturbed and a run that stops half-way leaves no trace.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import VersionedTable


class PartedTable(VersionedTable):
    """The table under ``path`` with rows of ``schema``; ``parts`` counts only for its first commit."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str = "path", parts: int = 64):
        super().__init__(spark, path)
        self.schema, self.key = schema, key
        self.parts = self.note().get("parts", parts)

    def part(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        places = {int(part): version for part, version in self.note().get("places", {}).items()}
        wanted = [f"{self._version_dir(places[p])}/data/part={p}" for p in sorted(places if parts is None else set(parts) & set(places))]
        return self.spark.read.schema(self.schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, touched: Iterable[int]) -> int:
        """Make ``rows`` the whole content of the ``touched`` parts and leave the others as they are; returns the new version."""
        version = self._next_version()
        data = f"{self._version_dir(version)}/data"
        rows.withColumn("part", self.part()).write.mode("errorifexists").partitionBy("part").parquet(data)
        names = [status.getPath().getName() for status in self._fs.listStatus(self._Path(data))]
        places = {part: at for part, at in self.note().get("places", {}).items() if int(part) not in set(touched)}
        places |= {name.removeprefix("part="): version for name in names if name.startswith("part=")}
        return self._mark_committed(version, {"parts": self.parts, "places": places})
