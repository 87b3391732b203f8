"""Growth and audit jobs bound to a data folder.

Growth jobs follow the order in ``shards``: step *i* covers every shard whose
step is at most *i*, and only steps whose own shard has corpus lines are
reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import audit as AU
from quire.operators import growth as G
from quire.operators.merge import merge_step_counts, upsert_latest
from quire.plans.tables import corpus, load
from quire.plans.text_jobs import DEFAULT_K, DEFAULT_TARGET, DEFAULT_WINDOW
from quire.session import scratch_path, stored
from quire.sources.tables import VersionedTable


def stepped_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean corpus tagged with each line's growth step."""
    return G.with_steps(corpus(spark, data_dir), load(spark, data_dir, "shards"))


def corpus_growth_report(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET,
                         k: int = DEFAULT_K, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(step, task, rnk, term, n)``: the four-task report of every cumulative step, in one job."""
    return G.corpus_growth_report(stepped_corpus(spark, data_dir), target=target, k=k, window=window)


def growth_summary(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET,
                   k: int = DEFAULT_K, window: int = DEFAULT_WINDOW) -> DataFrame:
    """One row per growth step: shard label, files and report rows per task."""
    lines = stepped_corpus(spark, data_dir)
    files = G.step_files(lines)
    report = G.corpus_growth_report(lines, target=target, k=k, window=window, files=files)
    return G.growth_summary(files, load(spark, data_dir, "shards"), report)


def report_stability(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET,
                     k: int = DEFAULT_K, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Per growth step and task: report rows kept, recounted, entered and left since the last step."""
    lines = stepped_corpus(spark, data_dir)
    files = G.step_files(lines)
    report = stored(G.corpus_growth_report(lines, target=target, k=k, window=window, files=files), "growth-report")
    return G.report_stability(files, report)


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences, distinct and new words and numbers per cumulative step."""
    return G.vocabulary_growth(stepped_corpus(spark, data_dir))


def shard_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard in growth order: its distinct words, and how many earlier shards already had."""
    return G.shard_vocabulary_overlap(stepped_corpus(spark, data_dir))


def target_match_churn(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Words entering or leaving the exact-target set as the corpus grows."""
    return G.target_match_churn(stepped_corpus(spark, data_dir), target=target)


def top_word_rank_changes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Each step's top-k words with their rank at the previous step."""
    return G.top_word_rank_changes(stepped_corpus(spark, data_dir), k=k)


def incremental_token_count_merge(spark: SparkSession, data_dir: str, table_path: str | None = None,
                                  stop_after: int | None = None) -> DataFrame:
    """Merge each shard's token counts into stored totals, in step order, and return them.

    With ``table_path`` the totals live there and a later call resumes where
    the last one stopped; otherwise a fresh table under the checkpoint folder
    is used.
    """
    table = VersionedTable(spark, table_path or scratch_path(spark, "token-totals"))
    return merge_step_counts(table, stepped_corpus(spark, data_dir), stop_after=stop_after)


def late_file_report(spark: SparkSession, data_dir: str, grace_hours: float = 24.0) -> DataFrame:
    """Corpus files first landed more than ``grace_hours`` after their shard's release."""
    return AU.late_files(load(spark, data_dir, "article_lines"), load(spark, data_dir, "shards"), grace_hours)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus files the loader landed more than once."""
    return AU.redelivered_files(load(spark, data_dir, "article_lines"))


def orphan_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc ids that only the corpus lines or only the article table know."""
    return AU.orphan_links(corpus(spark, data_dir), load(spark, data_dir, "articles"))


def article_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, word and number tokens and current title of every article in the corpus."""
    return AU.article_token_totals(corpus(spark, data_dir), load(spark, data_dir, "articles"))


def top_words_per_article(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each article's ``k`` most frequent words with its current title."""
    return AU.top_words_per_article(corpus(spark, data_dir), load(spark, data_dir, "articles"), k=k)


def doc_headers_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article id, URL and title from the block header lines of the corpus."""
    return AU.doc_headers(corpus(spark, data_dir))


def shard_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and word and number tokens per shard."""
    return AU.shard_sizes(corpus(spark, data_dir))


ARTICLE_COLUMNS = ("doc_id", "revision_id", "title", "url", "shard", "path", "extracted_at")


def latest_article_revisions(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert article metadata so the stored table holds each article's newest revision."""
    table = VersionedTable(spark, table_path or scratch_path(spark, "article-table"))
    updates = load(spark, data_dir, "articles").select(*ARTICLE_COLUMNS)
    return upsert_latest(table, updates, ["doc_id"], ["revision_id"])
