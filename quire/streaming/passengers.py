"""Streaming passenger jobs: record upserts and manifest ingest with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions.text import decode_utf8
from quire.operators.merge import latest_by_key
from quire.sources.manifests import typed_records
from quire.sources.tables import VersionedTable
from quire.streaming.corpus import BINARY_SCHEMA, finish, start
from quire.streaming.store import ANY_AGE, BatchLog, apply_once, newest_version

PASSENGER_SCHEMA = ("passenger_id bigint, voyage_id bigint, survived int, pclass int, name string, sex string, "
                    "age double, sib_sp int, parch int, ticket string, fare double, cabin string, "
                    "embarked string, recorded_at timestamp")

MANIFEST_ROWS = ("path string, version timestamp, line_no int, record string, status string, reason string, "
                 "row struct<voyage_id:bigint,passenger_id:bigint,survived:int,pclass:int,name:string,"
                 "sex:string,age:double,sib_sp:int,parch:int,ticket:string,fare:double,cabin:string,"
                 "embarked:string>")


def upsert_passenger_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                            trigger: str | None = None, wait: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge streamed passenger records into a stored table by ``passenger_id``.

    A record older than the stored one never replaces it, so any arrival order
    gives the same table; each batch is applied once.
    """
    reader = spark.readStream.schema(PASSENGER_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(source)
    table = VersionedTable(spark, store)

    def fold(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if current is None else current.unionByName(batch)
        return latest_by_key(rows, ["passenger_id"], ["recorded_at"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_once(table, batch, batch_id, fold)

    return finish(start(records, sink, checkpoint, trigger), wait)


def stored_passengers(spark: SparkSession, store: str) -> DataFrame:
    current = VersionedTable(spark, store).read()
    return current if current is not None else spark.createDataFrame([], PASSENGER_SCHEMA)


def ingest_manifest_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                           path_pattern: str = r"(manifests/.*)$", trigger: str | None = None,
                           wait: bool = True) -> StreamingQuery:
    """Watch ``landing`` for manifest CSV files; log typed and quarantined records.

    The file's modification time is its receipt time; a path received again
    replaces its earlier records when read through :func:`ingested_manifests`.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_SCHEMA)
             .option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE).load(landing))
    log = BatchLog(spark, store)

    def sink(batch: DataFrame, batch_id: int) -> None:
        named = batch.select(F.regexp_extract("path", path_pattern, 1).alias("path"),
                             decode_utf8("content").alias("content"),
                             F.col("modificationTime").alias("received_at"))
        typed = typed_records(named).select("path", F.col("received_at").alias("version"), "line_no",
                                            "record", "status", "reason", "row")
        markers = named.groupBy("path").agg(F.max("received_at").alias("version")).select(
            "path", "version", F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("record"),
            F.lit("file").alias("status"), F.lit(None).cast("string").alias("reason"),
            F.lit(None).cast(typed.schema["row"].dataType).alias("row"))
        log.append(typed.unionByName(markers), batch_id)

    return finish(start(files, sink, checkpoint, trigger), wait)


def ingested_manifests(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantine) of the newest receipt of every manifest path."""
    rows = BatchLog(spark, store).read(MANIFEST_ROWS)
    newest = newest_version(rows, ["path"], "version")
    good = newest.filter(F.col("status") == "good").select("row.*")
    bad = newest.filter(F.col("status") == "bad").select("path", "line_no", "record", "reason")
    return good, bad
