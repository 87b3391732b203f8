"""From raw documents to token ids: the stages of a training corpus, one after another.

Every stage works on all that the one before kept and is written before the next
begins, so a stage that fails can be run again from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import byte_pairs, decontaminate, jobs, language, near_duplicates, quality
from quire.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that the corpus labels."""
    found = language.identify(docs, language.learn(docs))
    return found.filter("NOT rejected").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents no more perplexing than trusted ones of their language."""
    model = quality.learn(jobs.trusted(spark, sf_dir, docs))
    return quality.score(docs, model).filter("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near duplicates; of rows that share an id, one."""
    first = near_duplicates.classes(docs).filter("doc_id = class_id OR doc_id IS NULL")
    unnamed = docs.filter("doc_id IS NULL")
    return docs.join(first.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(unnamed)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_items(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with whether they decode to exactly its text."""
    ranks = byte_pairs.read_ranks(jobs.default_ranks())
    decoded = byte_pairs.round_trip(docs, ranks)
    return decoded.selectExpr("doc_id", "lang", "source", "n_tokens", "ids",
                              "decoded = CAST(coalesce(text, '') AS BINARY) AS exact")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
