"""The four-task frequency report and its summaries.

* Task 1: words whose count equals the target, by word.
* Task 2: word-word pairs whose count equals the target, by rendered pair.
* Task 3: the ``k`` most frequent words, ties broken by the word.
* Task 4: the ``k`` most frequent number-word pairs, ties broken by the
  rendered pair string (so ``2011.:census`` precedes ``2011:census``).

All four come from one :func:`~quire.operators.counts.term_counts` table: one
scan, one shuffle.  Exact-count matches are numbered after the filter; top-k
ranks are a row-number filter that Spark turns into a per-task group limit
before the shuffle, so no task ever holds a whole family.  ``by`` columns (a
shard or a growth step) make every step of this per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.counts import (FAMILY_NUMBER_WORD, FAMILY_WORD, FAMILY_WORD_WORD,
                                    family_test, term_counts, term_rows)

TASK1, TASK2, TASK3, TASK4 = "TASK1", "TASK2", "TASK3", "TASK4"
TASKS = (TASK1, TASK2, TASK3, TASK4)
REPORT_COLUMNS = ("task", "rnk", "term", "n")


def exact_count(counts: DataFrame, key: str, target: int, by: list[str] | None = None) -> DataFrame:
    """``(*by, rnk, key, n)``: rows whose ``n`` equals ``target``, numbered in key order."""
    by = list(by or [])
    matches = counts.filter(F.col("n") == target)
    order = Window.partitionBy(*by).orderBy(F.col(key).asc()) if by else Window.orderBy(F.col(key).asc())
    ranked = matches.withColumn("rnk", F.row_number().over(order).cast("int"))
    return ranked.select(*by, "rnk", key, "n")


def top_k(counts: DataFrame, key: str, k: int, by: list[str] | None = None) -> DataFrame:
    """``(*by, rnk, key, n)``: the ``k`` largest ``n``, ties by ``key`` ascending, cut at ``k``."""
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    by = list(by or [])
    if not by:
        top = counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(k)
        order = Window.orderBy(F.col("n").desc(), F.col(key).asc())
        return top.select(F.row_number().over(order).cast("int").alias("rnk"), key, "n")
    order = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col(key).asc())
    ranked = counts.withColumn("rnk", F.row_number().over(order)).filter(F.col("rnk") <= k)
    return ranked.select(*by, F.col("rnk").cast("int").alias("rnk"), key, "n")


def words_with_target_count(word_counts: DataFrame, target: int = 1000) -> DataFrame:
    """Task 1 on ``(token, n)``: ``(rnk, token, n)``."""
    return exact_count(word_counts, "token", target)


def word_pairs_with_target_count(pair_counts: DataFrame, target: int = 1000) -> DataFrame:
    """Task 2 on ``(term, n)``: ``(rnk, term, n)``."""
    return exact_count(pair_counts, "term", target)


def top_words(word_counts: DataFrame, k: int = 100) -> DataFrame:
    """Task 3 on ``(token, n)``: ``(rnk, token, n)``."""
    return top_k(word_counts, "token", k)


def top_number_word_pairs(pair_counts: DataFrame, k: int = 100) -> DataFrame:
    """Task 4 on ``(term, n)``: ``(rnk, term, n)``."""
    return top_k(pair_counts, "term", k)


def report_from_term_counts(counts: DataFrame, target: int = 1000, k: int = 100,
                            by: list[str] | None = None) -> DataFrame:
    """``(*by, task, rnk, term, n)`` from ``(*by, family, term, n)``.

    Both branches select families with :func:`family_test`, which stays above
    the aggregate, so they share one scan and one shuffle of the term counts.
    """
    by = list(by or [])
    matches = counts.filter(family_test([FAMILY_WORD, FAMILY_WORD_WORD], target))
    exact_order = Window.partitionBy(*by, "family").orderBy(F.col("term").asc())
    exact = matches.select(
        *by, F.when(F.col("family") == FAMILY_WORD, F.lit(TASK1)).otherwise(F.lit(TASK2)).alias("task"),
        F.row_number().over(exact_order).cast("int").alias("rnk"), "term", "n")
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    candidates = counts.filter(family_test([FAMILY_WORD, FAMILY_NUMBER_WORD]))
    top_order = Window.partitionBy(*by, "family").orderBy(F.col("n").desc(), F.col("term").asc())
    ranked = candidates.withColumn("rnk", F.row_number().over(top_order)).filter(F.col("rnk") <= k)
    top = ranked.select(
        *by, F.when(F.col("family") == FAMILY_WORD, F.lit(TASK3)).otherwise(F.lit(TASK4)).alias("task"),
        F.col("rnk").cast("int").alias("rnk"), "term", "n")
    return exact.unionByName(top)


def frequency_report(lines: DataFrame, target: int = 1000, k: int = 100, window: int = 2,
                     numbers: str = "strict", by: list[str] | None = None,
                     line_col: str = "line") -> DataFrame:
    """The four-task report ``(*by, task, rnk, term, n)`` over a corpus of lines."""
    counts = term_counts(lines, window=window, numbers=numbers, line_col=line_col, by=by)
    return report_from_term_counts(counts, target=target, k=k, by=by)


def report_task_counts(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, task1, task2, task3, task4, total_lines)``: rows per task, zeros included."""
    by = list(by or [])
    aggs = [F.count_if(F.col("task") == t).cast("long").alias(t.lower()) for t in TASKS]
    aggs.append(F.count(F.lit(1)).cast("long").alias("total_lines"))
    return report.groupBy(*by).agg(*aggs) if by else report.agg(*aggs)


def compare_reports(left: DataFrame, right: DataFrame, left_name: str = "strict",
                    right_name: str = "sign_extra") -> DataFrame:
    """``(task, <left>_rows, <right>_rows, same_rows)`` for two reports.

    ``same_rows`` is true when both hold exactly the same ``(rnk, term, n)``
    rows for the task.  A full outer join on the row finds the differences.
    """
    key = ["task", "rnk", "term", "n"]
    a = left.select(*key).withColumn("_a", F.lit(1))
    b = right.select(*key).withColumn("_b", F.lit(1))
    joined = a.join(b, key, "full_outer")
    spark = left.sparkSession
    tasks = spark.createDataFrame([(t,) for t in TASKS], "task string")
    per_task = joined.groupBy("task").agg(
        F.count("_a").cast("long").alias(f"{left_name}_rows"),
        F.count("_b").cast("long").alias(f"{right_name}_rows"),
        F.count_if(F.col("_a").isNull() | F.col("_b").isNull()).alias("_diff"))
    out = tasks.join(per_task, "task", "left")
    return out.select(
        "task",
        F.coalesce(F.col(f"{left_name}_rows"), F.lit(0)).cast("long").alias(f"{left_name}_rows"),
        F.coalesce(F.col(f"{right_name}_rows"), F.lit(0)).cast("long").alias(f"{right_name}_rows"),
        (F.coalesce(F.col("_diff"), F.lit(0)) == 0).alias("same_rows"))


def trace_report(report: DataFrame, lines: DataFrame, by: str, window: int = 2, numbers: str = "strict",
                 line_col: str = "line") -> DataFrame:
    """``(task, rnk, term, <by>, n)``: how often each row of ``report`` occurs in the lines of every ``by``.

    Lines whose ``by`` is null are left out.  ``report`` is read twice, so pass a
    stored one.  Its most frequent terms are at most ``k`` a task and are
    broadcast; exact-count matches can be many, but each occurs only as often as
    the target says, so no key of their join is hot.
    """
    tokens = F.split("term", ":")
    terms = report.select("task", "rnk", "term", tokens[0].alias("first_token"), F.get(tokens, F.lit(1)).alias("second_token"))
    terms = terms.withColumn("second_token", F.coalesce("second_token", F.lit("")))
    found = term_rows(lines.filter(F.col(by).isNotNull()), window=window, numbers=numbers, line_col=line_col, keep=[by])
    found = found.select(by, "first_token", F.coalesce("second_token", F.lit("")).alias("second_token"))
    frequent = found.join(F.broadcast(terms.filter(F.col("task").isin(TASK3, TASK4))), ["first_token", "second_token"])
    exact = found.join(terms.filter(F.col("task").isin(TASK1, TASK2)), ["first_token", "second_token"])
    return frequent.unionByName(exact).groupBy("task", "rnk", "term", by).agg(F.count(F.lit(1)).alias("n"))
