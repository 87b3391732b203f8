"""Corpus growth: the report and vocabulary for every cumulative prefix of shards.

Step *i* covers the lines of every shard whose step is at most *i*.  Instead of
recomputing each prefix from scratch, counts are taken once per
``(step, term)`` and turned into running totals with a window over each term's
few steps.  A term missing from a later shard keeps its earlier total, so each
running-total row is carried forward to the steps before the term's next
occurrence.

Totals only grow from step to step.  The report therefore takes running totals
only of terms that can reach what some step asks for: the target, or a count
that the first step's top k have.  All others are never sorted or moved again.

Only steps whose own shard has at least one line are reported.  The step table
is a small dimension (one row per shard), so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.tokens import NUMBER, WORD
from quire.operators.counts import (FAMILY_NUMBER_WORD, FAMILY_WORD, FAMILY_WORD_WORD,
                                    family_test, term_counts, token_counts_by)
from quire.operators.report import TASK1, TASK2, TASK3, TASK4, report_task_counts
from quire.session import stored

#: Up to so many terms are broadcast (about 50 MB).
BROADCAST_TERMS = 500_000


def with_steps(lines: DataFrame, shards: DataFrame) -> DataFrame:
    """Lines tagged with their shard's growth step; lines of unknown shards are dropped."""
    steps = shards.select("shard", F.col("step").cast("int").alias("step")).filter(F.col("step").isNotNull())
    return lines.join(F.broadcast(steps), "shard")


def step_files(stepped_lines: DataFrame) -> DataFrame:
    """``(step, path)``: the files of every step, stored, so that reports need not clean the corpus again to know its steps."""
    return stored(stepped_lines.select("step", "path").distinct(), "step-files")


def output_steps(stepped_lines: DataFrame) -> DataFrame:
    """``(step)`` for every step whose own shard has at least one line."""
    return stepped_lines.select("step").distinct()


def _carry_forward(running: DataFrame, steps: DataFrame) -> DataFrame:
    """Repeat each running-total row for every output step before the term's next occurrence."""
    last = steps.agg(F.max("step")).scalar()
    until = F.coalesce(F.col("next_step") - 1, last)
    spread = running.withColumn("step", F.explode(F.sequence(F.col("step"), until)))
    return spread.join(F.broadcast(steps), "step")


def running_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, step, n, next_step)``: per-step counts ``n_step`` turned into running totals ``n``."""
    order = Window.partitionBy(*keys).orderBy("step")
    return counts.select(
        *keys, "step",
        F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
        F.lead("step").over(order).alias("next_step"))


def reportable_terms(per_step: DataFrame, target: int = 1000, k: int = 100) -> DataFrame:
    """``(family, term)`` of every term that the report of some step can list, from stored ``(step, family, term, n)``.

    A match has ``target`` occurrences by its step, and a term among the top ``k``
    of a step has at least as many as the ``k``-th of the first step.  Whatever
    reaches such a total over all steps has an equal share of it in one of them.
    Some terms that fall short in the end are returned too.

    The first step's terms are dealt to groups.  The largest counts of ``k`` groups
    are counts of ``k`` terms, so the smallest of them is a safe bound, and no sort is needed.
    """
    steps = per_step.agg(F.min("step").alias("first"), F.count_distinct("step").alias("steps")).first()
    group = F.pmod(F.xxhash64("term"), F.lit(4 * max(k, 1)))
    largest = per_step.filter(F.col("step") == steps.first).groupBy("family", group.alias("_group")).agg(F.max("n").alias("_most"))
    bounds = largest.groupBy("family").agg(F.get(F.sort_array(F.collect_list("_most"), asc=False), F.lit(max(k, 1) - 1)).alias("bound"))
    least = {r.family: r.bound or 1 for r in bounds.collect()}
    word, number = (least.get(f, 1) for f in (FAMILY_WORD, FAMILY_NUMBER_WORD))
    total = (F.when(F.col("family") == FAMILY_WORD, F.lit(min(word, target)))
             .when(F.col("family") == FAMILY_WORD_WORD, F.lit(target)).otherwise(F.lit(number)))
    return per_step.filter(F.col("n") * steps.steps >= total).select("family", "term").distinct()


def growth_term_counts(stepped_lines: DataFrame, target: int = 1000, k: int = 100,
                       window: int = 2, numbers: str = "strict") -> DataFrame:
    """``(family, term, step, n, next_step)``: running counts over the growth steps of the terms that a report can list."""
    per_step = stored(term_counts(stepped_lines, window=window, numbers=numbers, by=["step"]), "step-counts")
    terms = stored(reportable_terms(per_step, target=target, k=k), "step-terms")
    terms = F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms
    return running_counts(per_step.join(terms, ["family", "term"], "left_semi"), ["family", "term"])


def corpus_growth_report(stepped_lines: DataFrame, target: int = 1000, k: int = 100,
                         window: int = 2, numbers: str = "strict", files: DataFrame | None = None) -> DataFrame:
    """``(step, task, rnk, term, n)``: the four-task report of every cumulative step.

    ``files`` are the :func:`step_files` of the lines, if they are known already.
    """
    steps = output_steps(step_files(stepped_lines) if files is None else files)
    running = stored(growth_term_counts(stepped_lines, target=target, k=k, window=window, numbers=numbers), "growth-counts")
    matches = running.filter(family_test([FAMILY_WORD, FAMILY_WORD_WORD], target))
    matches = _carry_forward(matches, steps)
    exact_order = Window.partitionBy("step", "family").orderBy(F.col("term").asc())
    exact = matches.select(
        "step", F.when(F.col("family") == FAMILY_WORD, F.lit(TASK1)).otherwise(F.lit(TASK2)).alias("task"),
        F.row_number().over(exact_order).cast("int").alias("rnk"), "term", "n")
    candidates = _carry_forward(running.filter(family_test([FAMILY_WORD, FAMILY_NUMBER_WORD])), steps)
    top_order = Window.partitionBy("step", "family").orderBy(F.col("n").desc(), F.col("term").asc())
    ranked = candidates.withColumn("rnk", F.row_number().over(top_order)).filter(F.col("rnk") <= k)
    top = ranked.select(
        "step", F.when(F.col("family") == FAMILY_WORD, F.lit(TASK3)).otherwise(F.lit(TASK4)).alias("task"),
        F.col("rnk").cast("int").alias("rnk"), "term", "n")
    return exact.unionByName(top)


def step_labels(shards: DataFrame) -> DataFrame:
    """``(step, label)``: the shard names of steps ``1..i`` joined by ``_`` in step order."""
    order = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = shards.select("shard", F.col("step").cast("int").alias("step")).filter(F.col("step").isNotNull())
    return named.select("step", F.array_join(F.collect_list("shard").over(order), "_").alias("label"))


def growth_summary(stepped_lines: DataFrame, shards: DataFrame, report: DataFrame) -> DataFrame:
    """``(step, label, files, task1..task4, total_lines)``: one row per output step.

    In place of the lines, their :func:`step_files` do.
    """
    steps = output_steps(stepped_lines)
    first_seen = stepped_lines.groupBy("path").agg(F.min("step").alias("step"))
    new_files = first_seen.groupBy("step").agg(F.count(F.lit(1)).alias("_new"))
    tasks = report_task_counts(report, by=["step"])
    order = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (steps.join(new_files, "step", "left").join(tasks, "step", "left")
           .join(F.broadcast(step_labels(shards)), "step", "left"))
    zero = F.lit(0).cast("long")
    cols = [F.coalesce(F.col(c), zero).alias(c) for c in ("task1", "task2", "task3", "task4")]
    out = out.select("step", "label", F.sum(F.coalesce("_new", zero)).over(order).cast("long").alias("files"), *cols)
    return out.withColumn("total_lines", F.col("task1") + F.col("task2") + F.col("task3") + F.col("task4"))


def vocabulary_growth(stepped_lines: DataFrame, numbers: str = "strict") -> DataFrame:
    """``(step, word_tokens, number_tokens, distinct_words, distinct_numbers, new_words)``."""
    steps = output_steps(stepped_lines)
    counts = token_counts_by(stepped_lines, by=["step"], numbers=numbers)
    occurrences = counts.groupBy("step").agg(
        F.sum(F.when(F.col("kind") == WORD, F.col("n"))).alias("_w"),
        F.sum(F.when(F.col("kind") == NUMBER, F.col("n"))).alias("_m"))
    first = counts.groupBy("token", "kind").agg(F.min("step").alias("step"))
    new = first.groupBy("step").agg(F.count_if(F.col("kind") == WORD).alias("_nw"),
                                    F.count_if(F.col("kind") == NUMBER).alias("_nn"))
    order = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("long")

    def running(c: str) -> Column:
        return F.sum(F.coalesce(F.col(c), zero)).over(order).cast("long")

    out = steps.join(occurrences, "step", "left").join(new, "step", "left")
    return out.select("step", running("_w").alias("word_tokens"), running("_m").alias("number_tokens"),
                      running("_nw").alias("distinct_words"), running("_nn").alias("distinct_numbers"),
                      F.coalesce(F.col("_nw"), zero).cast("long").alias("new_words"))


def shard_vocabulary_overlap(stepped_lines: DataFrame, numbers: str = "strict") -> DataFrame:
    """How much of each shard's vocabulary earlier shards already had.

    One row per output step: ``(step, shard, distinct_words, seen_before,
    new_words, seen_share)``, where ``distinct_words`` counts the shard's own
    distinct words, ``seen_before`` those that occur in a shard of an earlier
    step, ``new_words`` the rest and ``seen_share`` is ``seen_before /
    distinct_words`` (null for a shard without words).  A share near one means
    the growing corpus has stopped adding vocabulary.

    Words are counted per ``(step, token)`` first (a partial aggregate), and
    each word's first step is a window over its few step rows.
    """
    shard_of = stepped_lines.select("step", "shard").distinct()
    words = token_counts_by(stepped_lines, by=["step"], numbers=numbers).filter(F.col("kind") == WORD)
    first = words.select("step", F.min("step").over(Window.partitionBy("token")).alias("_first"))
    per_step = first.groupBy("step").agg(F.count(F.lit(1)).alias("_d"),
                                         F.count_if(F.col("_first") < F.col("step")).alias("_seen"))
    zero = F.lit(0).cast("long")
    out = shard_of.join(per_step, "step", "left")
    d = F.coalesce(F.col("_d"), zero)
    seen = F.coalesce(F.col("_seen"), zero)
    return out.select(F.col("step").cast("int").alias("step"), "shard", d.cast("long").alias("distinct_words"),
                      seen.cast("long").alias("seen_before"), (d - seen).cast("long").alias("new_words"),
                      F.when(d > 0, seen / d).alias("seen_share"))


def running_word_counts(stepped_lines: DataFrame, numbers: str = "strict") -> DataFrame:
    """``(token, step, n, next_step)``: running word counts at each step a word occurs."""
    counts = token_counts_by(stepped_lines, by=["step"], numbers=numbers).filter(F.col("kind") == WORD)
    return running_counts(counts.select("token", "step", "n"), ["token"])


def target_match_churn(stepped_lines: DataFrame, target: int = 1000, numbers: str = "strict") -> DataFrame:
    """``(step, token, change, n)``: words entering or leaving the exact-target set.

    Running counts only grow, so a word equals the target from the step where
    its total reaches it until its next occurrence: it enters at the first and
    leaves at the second, with the count it has there.
    """
    running = running_word_counts(stepped_lines, numbers=numbers)
    order = Window.partitionBy("token").orderBy("step")
    marked = running.withColumn("_next_n", F.lead("n").over(order))
    hits = marked.filter(F.col("n") == target)
    entered = hits.select("step", "token", F.lit("entered").alias("change"), "n")
    left = hits.filter(F.col("next_step").isNotNull()).select(
        F.col("next_step").alias("step"), "token", F.lit("left").alias("change"), F.col("_next_n").alias("n"))
    return entered.unionByName(left).select(F.col("step").cast("int"), "token", "change",
                                            F.col("n").cast("long"))


def top_words_by_step(stepped_lines: DataFrame, k: int = 100, numbers: str = "strict") -> DataFrame:
    """``(step, rnk, token, n)``: the top-k words of every cumulative step."""
    steps = output_steps(stepped_lines)
    spread = _carry_forward(running_word_counts(stepped_lines, numbers=numbers), steps)
    order = Window.partitionBy("step").orderBy(F.col("n").desc(), F.col("token").asc())
    ranked = spread.withColumn("rnk", F.row_number().over(order)).filter(F.col("rnk") <= k)
    return ranked.select("step", F.col("rnk").cast("int").alias("rnk"), "token", "n")


def top_word_rank_changes(stepped_lines: DataFrame, k: int = 100, numbers: str = "strict") -> DataFrame:
    """``(step, token, rnk, n, prev_rnk)``: each step's top-k words with their previous rank."""
    top = top_words_by_step(stepped_lines, k=k, numbers=numbers)
    steps = output_steps(stepped_lines)
    previous = steps.select("step", F.lag("step").over(Window.orderBy("step")).alias("_prev"))
    earlier = top.select(F.col("step").alias("_prev"), "token", F.col("rnk").alias("prev_rnk"))
    out = top.join(F.broadcast(previous), "step").join(earlier, ["_prev", "token"], "left")
    return out.select("step", "token", "rnk", "n", "prev_rnk")


def report_stability(stepped_lines: DataFrame, report: DataFrame) -> DataFrame:
    """Per output step and task, how the report's rows changed since the previous step.

    ``report`` is :func:`corpus_growth_report` over ``stepped_lines``, in place of
    which their :func:`step_files` do.  One row
    per output step and each of the four tasks: ``report_rows`` (rows at this
    step), ``unchanged`` (terms listed at the previous step too, with the same
    count), ``recounted`` (listed at both steps, count changed), ``entered``
    (not listed at the previous step; every row at the first step) and
    ``left`` (listed at the previous step, gone now).

    Each step's report is matched to the previous output step's by a full
    outer join on ``(step, task, term)``; the report is bounded by the number
    of steps times the report size, and the step table is broadcast.
    """
    steps = output_steps(stepped_lines)
    ordered = steps.select("step", F.lag("step").over(Window.orderBy("step")).alias("_prev"))
    now = report.select("step", "task", "term", "n")
    following = ordered.filter(F.col("_prev").isNotNull()).select(F.col("step").alias("_next"), "_prev")
    before = report.join(F.broadcast(following), F.col("step") == F.col("_prev")).select(
        F.col("_next").alias("step"), "task", "term", F.col("n").alias("_pn"))
    matched = now.join(before, ["step", "task", "term"], "full")
    changes = matched.groupBy("step", "task").agg(
        F.count("n").alias("report_rows"),
        F.count_if(F.col("n") == F.col("_pn")).alias("unchanged"),
        F.count_if(F.col("n") != F.col("_pn")).alias("recounted"),
        F.count_if(F.col("n").isNotNull() & F.col("_pn").isNull()).alias("entered"),
        F.count_if(F.col("n").isNull() & F.col("_pn").isNotNull()).alias("left"))
    grid = steps.select("step", F.explode(F.array(*[F.lit(t) for t in (TASK1, TASK2, TASK3, TASK4)])).alias("task"))
    out = grid.join(changes, ["step", "task"], "left")
    counts = ["report_rows", "unchanged", "recounted", "entered", "left"]
    return out.select(F.col("step").cast("int").alias("step"), "task",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
