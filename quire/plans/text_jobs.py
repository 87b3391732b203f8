"""Corpus jobs bound to a data folder.

Each function takes ``(spark, data_dir)`` plus parameters with the defaults of
the original jobs and returns a lazy DataFrame.  Text jobs read the clean
corpus (:func:`quire.plans.tables.corpus`): re-sent and retried copies of
landed files never count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import counts as C
from quire.operators import report as R
from quire.operators.tabular import ranked_head
from quire.operators.tokens import forward_pairs as _forward_pairs
from quire.operators.tokens import typed_tokens as _typed_tokens
from quire.plans.tables import corpus, load
from quire.session import stored
from quire.sources.corpus import split_lines

DEFAULT_TARGET = 1000
DEFAULT_K = 100
DEFAULT_WINDOW = 2


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean corpus: one row per file line, copies of re-sent files removed."""
    return corpus(spark, data_dir).select("path", "line_no", "line", "shard", "doc_id", "loaded_at")


def corpus_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(total_lines)`` of the clean corpus, blank and null lines included."""
    return C.line_count(load(spark, data_dir, "article_lines").select("path", "line_no").distinct())


def corpus_token_totals(spark: SparkSession, data_dir: str, numbers: str = "strict") -> DataFrame:
    """``(valid_word_tokens, valid_number_tokens)`` over the clean corpus."""
    return C.token_totals(corpus(spark, data_dir), numbers=numbers)


def line_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines in file order (path, then line number), numbered from one."""
    lines = corpus(spark, data_dir).select("path", "line_no", "line")
    return ranked_head(lines, ["path", "line_no"], n, ["path", "line_no", "line"])


def split_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents.text`` as one row per line: ``(doc_id, line_no, line)``."""
    return split_lines(load(spark, data_dir, "documents"), "text", keep=("doc_id",))


def typed_tokens(spark: SparkSession, data_dir: str, numbers: str = "strict") -> DataFrame:
    """``(path, line_no, pos, token, kind)`` for every valid token of the corpus."""
    return _typed_tokens(corpus(spark, data_dir), numbers=numbers)


def typed_token_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` typed tokens in reading order (path, line, position)."""
    toks = _typed_tokens(corpus(spark, data_dir))
    return ranked_head(toks, ["path", "line_no", "pos"], n, ["token", "kind"])


def token_counts(spark: SparkSession, data_dir: str, numbers: str = "strict") -> DataFrame:
    """``(token, n)`` for every valid token, words and numbers."""
    return C.token_counts(corpus(spark, data_dir), numbers=numbers)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(token, n)`` for words only."""
    return C.word_counts(corpus(spark, data_dir))


def token_counts_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(shard, token, kind, n)``: token frequencies per shard."""
    return C.token_counts_by(corpus(spark, data_dir), by=["shard"])


def forward_pairs(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Each token with the next ``window`` tokens of its line, both kinds."""
    return _forward_pairs(corpus(spark, data_dir), window=window)


def adjacent_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, n)`` for ordered adjacent pairs of any kinds."""
    return C.adjacent_pair_counts(corpus(spark, data_dir))


def word_pair_counts(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(term, n)`` for word-then-word pairs within ``window`` tokens."""
    return C.word_pair_counts(corpus(spark, data_dir), window=window)


def number_word_pair_counts(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(term, n)`` for number-then-word pairs within ``window`` tokens."""
    return C.number_word_pair_counts(corpus(spark, data_dir), window=window)


def pair_distance_profile(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(family, distance, pairs, distinct_pairs, new_pairs)``: what each pair distance adds."""
    return C.pair_distance_profile(corpus(spark, data_dir), window=window)


def term_counts(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(family, term, n)``: words, word-word and number-word pairs in one pass."""
    return C.term_counts(corpus(spark, data_dir), window=window)


def words_with_target_count(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Task 1: ``(rnk, token, n)`` for words counted exactly ``target`` times."""
    return R.words_with_target_count(C.word_counts(corpus(spark, data_dir)), target)


def word_pairs_with_target_count(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET,
                                 window: int = DEFAULT_WINDOW) -> DataFrame:
    """Task 2: ``(rnk, term, n)`` for word pairs counted exactly ``target`` times."""
    return R.word_pairs_with_target_count(C.word_pair_counts(corpus(spark, data_dir), window), target)


def top_words(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Task 3: ``(rnk, token, n)`` for the ``k`` most frequent words."""
    return R.top_words(C.word_counts(corpus(spark, data_dir)), k)


def top_number_word_pairs(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                          window: int = DEFAULT_WINDOW) -> DataFrame:
    """Task 4: ``(rnk, term, n)`` for the ``k`` most frequent number-word pairs."""
    return R.top_number_word_pairs(C.number_word_pair_counts(corpus(spark, data_dir), window), k)


def frequency_report(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET, k: int = DEFAULT_K,
                     window: int = DEFAULT_WINDOW, numbers: str = "strict") -> DataFrame:
    """The four-task report ``(task, rnk, term, n)``."""
    return R.frequency_report(corpus(spark, data_dir), target=target, k=k, window=window, numbers=numbers)


def frequency_report_sign_extra(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET,
                                k: int = DEFAULT_K, window: int = DEFAULT_WINDOW) -> DataFrame:
    """The four-task report under the number rule whose minus sign does not count."""
    return frequency_report(spark, data_dir, target, k, window, numbers="sign_extra")


def report_task_counts(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET,
                       k: int = DEFAULT_K, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(task1, task2, task3, task4, total_lines)`` of the default report."""
    return R.report_task_counts(frequency_report(spark, data_dir, target, k, window))


def dialect_task_count_comparison(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET,
                                  k: int = DEFAULT_K, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Rows per task under both number rules, and whether the task rows agree."""
    lines = corpus(spark, data_dir)
    strict = R.frequency_report(lines, target=target, k=k, window=window, numbers="strict")
    extra = R.frequency_report(lines, target=target, k=k, window=window, numbers="sign_extra")
    return R.compare_reports(strict, extra)


def frequency_report_per_shard(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET,
                               k: int = DEFAULT_K, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(shard, task, rnk, term, n)``: the report of every shard, in one job."""
    return R.frequency_report(corpus(spark, data_dir), target=target, k=k, window=window, by=["shard"])


def stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(token, stripe)``: symmetric adjacent-neighbour maps of every token."""
    return C.stripes(corpus(spark, data_dir))


def stripes_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(token, neighbor, n)``: the stripes as flat rows."""
    return C.stripes_long_form(corpus(spark, data_dir))


def stripe_top_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``(token, rnk, neighbor, n)``: each token's ``k`` most frequent neighbours."""
    return C.stripe_top_neighbors(C.stripes_long_form(corpus(spark, data_dir)), k)


def pair_relative_frequency(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(first_token, second_token, n, rel_freq)`` over word-word pairs."""
    return C.pair_relative_frequency(C.word_pair_counts(corpus(spark, data_dir), window, split=True))


def word_pair_pmi(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW,
                  min_count: int = 5) -> DataFrame:
    """``(first_token, second_token, n, pmi)`` for frequent word-word pairs.

    Terms are counted once; what is kept for the totals and the joins are words,
    frequent pairs and the sum of all others.
    """
    counts = C.term_counts(corpus(spark, data_dir), window=window).filter(F.col("family") != C.FAMILY_NUMBER_WORD)
    counts = stored(C.with_rare_summed(counts, C.FAMILY_WORD_WORD, min_count), "term-counts")
    words = C.family(counts, C.FAMILY_WORD).withColumnRenamed("term", "token")
    pairs = C.family(counts, C.FAMILY_WORD_WORD)
    pairs = pairs.select(F.substring_index("term", ":", 1).alias("first_token"),
                         F.substring_index("term", ":", -1).alias("second_token"), "n")
    return C.word_pair_pmi(pairs, words, min_count=min_count)


def report_term_articles(spark: SparkSession, data_dir: str, target: int = DEFAULT_TARGET, k: int = DEFAULT_K,
                         window: int = DEFAULT_WINDOW) -> DataFrame:
    """``(task, rnk, term, doc_id, title, n)``: the articles in which each term of the frequency report occurs.

    ``n`` counts the term in the article's lines of all files; ``title`` is that of
    the newest revision.  Lines outside any article count in the report only.
    """
    lines = corpus(spark, data_dir)
    report = stored(R.frequency_report(lines, target=target, k=k, window=window), "report")
    titles = load(spark, data_dir, "articles").groupBy("doc_id").agg(F.max_by("title", "revision_id").alias("title"))
    traced = R.trace_report(report, lines, "doc_id", window=window)
    return traced.join(titles, "doc_id", "left").select("task", "rnk", "term", "doc_id", "title", "n")
