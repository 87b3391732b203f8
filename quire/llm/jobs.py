"""The operators of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    byte_pairs,
    centroids,
    collocations,
    decontaminate,
    embeddings,
    language,
    licenses,
    loss_difference,
    main_text,
    near_duplicates,
    quality,
    quotations,
    warc,
)
from quire.session import stored

#: Up to so many labelled documents, their ids are broadcast (about 32 MB) and no text is moved to find them.
BROADCAST_LABELS = 2_000_000


def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that carry one."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = _load(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = language.learn(docs.filter(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model, drop=("text",))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document under a model of the documents labelled as good."""
    docs = _load(spark, data_dir, "documents")
    return quality.score(docs.select("doc_id", "text", "lang"), quality.learn(trusted(spark, data_dir, docs)), drop=("text",))


def trusted(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """The documents labelled as of good quality and not toxic."""
    return docs.join(_good_labels(spark, data_dir), "doc_id", "left_semi")


def _good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    good = _load(spark, data_dir, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    return F.broadcast(good) if good.count() <= BROADCAST_LABELS else good


def token_digests(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    docs = _load(spark, data_dir, "documents").select("doc_id", "text")
    ranks = byte_pairs.read_ranks(ranks_file or default_ranks())
    decoded = byte_pairs.round_trip(docs, ranks, drop=("text",))
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def default_ranks() -> str:
    """The rank file for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontaminate.find_items(_load(spark, data_dir, "documents"), _load(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and whether it is the one to keep."""
    found = near_duplicates.classes(_load(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and component of every embedding."""
    return embeddings.link_vectors(_load(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_load(spark, data_dir, "pages").select("page_id", "url", "html"), drop=("html",))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer every document is to trusted text than to the corpus at large."""
    docs = _load(spark, data_dir, "documents").select("doc_id", "text")
    marked = docs.join(_good_labels(spark, data_dir).withColumn("trusted", F.lit(True)), "doc_id", "left")
    return loss_difference.score(marked, F.col("trusted"), drop=("text", "trusted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reading back says of every page after it was written to WARC archives and these were normalised."""
    pages = warc.with_originals(_load(spark, data_dir, "pages").select("page_id", "url", "html"))
    archives = stored(warc.write_archives(pages), "archives")
    return warc.read_archives(stored(warc.normalise(archives), "archives"))


def reply_ordered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message without its quotes, in the order of replies."""
    return quotations.reply_order(_load(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or holds, with where the best-known phrases stand."""
    return licenses.scan(_load(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with how close it lies to the centroid."""
    return centroids.cluster(_load(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.mine(_load(spark, data_dir, "documents").select("text", "lang"))
