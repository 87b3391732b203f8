"""Versioned Parquet tables for upserts and restartable jobs.

A table is a folder of numbered versions ``v=00000001/``, each a complete
Parquet snapshot.  A version counts only once its ``_COMMITTED`` marker exists;
the marker is written after Spark has committed the data, and it carries a
small JSON note (for example which shards a merge has absorbed).  A job that
stops half-way leaves an uncommitted folder that readers ignore, and the next
run writes a fresh version number, so a restart never double counts and never
has to delete anything.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
PREFIX = "v="


class VersionedTable:
    """Numbered snapshots of one table under ``path``; the newest committed one is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version_dir(self, version: int) -> str:
        return f"{self.path}/{PREFIX}{version:08d}"

    def _numbers(self) -> list[tuple[int, bool]]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
                number = int(name[len(PREFIX):])
                committed = self._fs.exists(self._Path(f"{self._version_dir(number)}/{MARKER}"))
                found.append((number, committed))
        return sorted(found)

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return [n for n, ok in self._numbers() if ok]

    def current_version(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def note(self, version: int | None = None) -> dict:
        """The JSON note of a committed version (the current one by default)."""
        version = self.current_version() if version is None else version
        if version is None:
            return {}
        stream = self._fs.open(self._Path(f"{self._version_dir(version)}/{MARKER}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text) if text else {}

    def read(self) -> DataFrame | None:
        """The current snapshot, or ``None`` before the first commit."""
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self._version_dir(version)}/data")

    def commit(self, df: DataFrame, note: dict | None = None) -> int:
        """Write ``df`` as the next version and mark it committed; returns its number."""
        version = self._next_version()
        df.write.mode("errorifexists").parquet(f"{self._version_dir(version)}/data")
        return self._mark_committed(version, note or {})

    def _next_version(self) -> int:
        numbers = self._numbers()
        return (numbers[-1][0] + 1) if numbers else 1

    def _mark_committed(self, version: int, note: dict) -> int:
        out = self._fs.create(self._Path(f"{self._version_dir(version)}/{MARKER}"), False)
        try:
            out.write(json.dumps(note).encode("utf-8"))
        finally:
            out.close()
        return version
