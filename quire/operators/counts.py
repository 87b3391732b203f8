"""Keyed counts over a corpus: tokens, pairs, tagged term families and stripes.

Every count is a ``groupBy(...).count()``, which Spark runs as a partial
aggregate inside the scan's tasks followed by one shuffle of the partial sums,
so a hot token costs one row per task, not one row per occurrence.

:func:`term_counts` computes words, word-word pairs and number-word pairs in
one scan and one shuffle; the report and the statistics built on several
families read it through :func:`family`, which selects a family *after* the
aggregate so that every consumer shares the same shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.tokens import NUMBER, WORD, render_pair, token_array, token_kind
from quire.operators.tokens import _check_kind, _shifted_pairs, pair_structs, token_column

FAMILY_WORD = "W"
FAMILY_WORD_WORD = "PWW"
FAMILY_NUMBER_WORD = "PNW"


def line_count(lines: DataFrame) -> DataFrame:
    """``(total_lines)``: every line counts, blank and null ones included."""
    return lines.agg(F.count(F.lit(1)).alias("total_lines"))


def token_totals(lines: DataFrame, numbers: str = "strict", line_col: str = "line") -> DataFrame:
    """``(valid_word_tokens, valid_number_tokens)``: token occurrences per kind."""
    toks = token_column(lines, numbers=numbers, line_col=line_col)
    kind = token_kind("token")
    return toks.agg(F.count_if(kind == WORD).cast("long").alias("valid_word_tokens"),
                    F.count_if(kind == NUMBER).cast("long").alias("valid_number_tokens"))


def token_counts(lines: DataFrame, kind: str | None = None, numbers: str = "strict",
                 line_col: str = "line", with_kind: bool = False) -> DataFrame:
    """``(token, n)``: occurrences of every valid token, optionally of one kind only."""
    _check_kind(kind)
    toks = token_column(lines, numbers=numbers, line_col=line_col)
    if kind is not None:
        toks = toks.filter(token_kind("token") == kind)
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    if with_kind:
        counts = counts.select("token", token_kind("token").alias("kind"), "n")
    return counts


def word_counts(lines: DataFrame, numbers: str = "strict", line_col: str = "line") -> DataFrame:
    """``(token, n)`` for words only, numbers excluded, as the report counts them."""
    return token_counts(lines, kind=WORD, numbers=numbers, line_col=line_col)


def token_counts_by(lines: DataFrame, by: list[str], numbers: str = "strict",
                    line_col: str = "line") -> DataFrame:
    """``(*by, token, kind, n)``: token frequencies per group, both kinds."""
    toks = token_column(lines, numbers=numbers, line_col=line_col, keep=by)
    counts = toks.groupBy(*by, "token").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*by, "token", token_kind("token").alias("kind"), "n")


def pair_counts(lines: DataFrame, window: int = 2, first: str | None = None,
                second: str | None = None, numbers: str = "strict", line_col: str = "line",
                split: bool = False) -> DataFrame:
    """Counts of ordered pairs within ``window`` tokens, distances pooled.

    ``first`` and ``second`` keep one kind on each side, applied after pairing.
    Returns ``(term, n)``, or ``(first_token, second_token, n)`` when ``split``.
    """
    _check_kind(first)
    _check_kind(second)
    arr = lines.select(token_array(line_col, numbers).alias("_toks")).filter(F.size("_toks") > 1)
    rows = arr.select(F.inline(pair_structs(F.col("_toks"), window)))
    if first is not None:
        rows = rows.filter(token_kind("first_token") == first)
    if second is not None:
        rows = rows.filter(token_kind("second_token") == second)
    counts = rows.groupBy("first_token", "second_token").agg(F.count(F.lit(1)).alias("n"))
    if split:
        return counts
    return counts.select(render_pair("first_token", "second_token").alias("term"), "n")


def adjacent_pair_counts(lines: DataFrame, numbers: str = "strict", line_col: str = "line") -> DataFrame:
    """``(term, n)``: ordered adjacent pairs of any kinds."""
    return pair_counts(lines, window=1, numbers=numbers, line_col=line_col)


def word_pair_counts(lines: DataFrame, window: int = 2, numbers: str = "strict",
                     line_col: str = "line", split: bool = False) -> DataFrame:
    """``(term, n)``: word-then-word pairs within ``window`` tokens."""
    return pair_counts(lines, window=window, first=WORD, second=WORD, numbers=numbers,
                       line_col=line_col, split=split)


def number_word_pair_counts(lines: DataFrame, window: int = 2, numbers: str = "strict",
                            line_col: str = "line") -> DataFrame:
    """``(term, n)``: number-then-word pairs within ``window`` tokens."""
    return pair_counts(lines, window=window, first=NUMBER, second=WORD, numbers=numbers,
                       line_col=line_col)


def term_rows(lines: DataFrame, window: int = 2, numbers: str = "strict", line_col: str = "line",
              keep: list[str] | None = None) -> DataFrame:
    """Tagged occurrences ``(*keep, family, first_token, second_token)`` before counting.

    A word alone is ``(W, word, null)``; pairs keep both tokens.  Only single
    words, word-word pairs and number-word pairs are kept.  Each line's
    unigrams and pairs are one array expanded by a single generator.
    """
    keep = list(keep or [])
    arr = lines.select(*keep, token_array(line_col, numbers).alias("_toks")).filter(F.size("_toks") > 0)
    rows = arr.select(*keep, F.inline(pair_structs(F.col("_toks"), window, unigrams=True)))
    single = F.col("second_token").isNull()
    rows = rows.filter(F.when(single, token_kind("first_token")).otherwise(token_kind("second_token")) == WORD)
    return rows.select(*keep, _family_of("first_token", "second_token").alias("family"), "first_token", "second_token")


def _family_of(first: str, second: str) -> Column:
    """The family of a term that belongs to one of the three."""
    return (F.when(F.col(second).isNull(), F.lit(FAMILY_WORD))
             .when(token_kind(first) == WORD, F.lit(FAMILY_WORD_WORD))
             .otherwise(F.lit(FAMILY_NUMBER_WORD)))


def _family_of_term(term: str) -> Column:
    """The family of a rendered term; no token holds a colon, and the first one begins the term."""
    return (F.when(~F.contains(term, F.lit(":")), F.lit(FAMILY_WORD))
             .when(token_kind(term) == WORD, F.lit(FAMILY_WORD_WORD))
             .otherwise(F.lit(FAMILY_NUMBER_WORD)))


def term_key(family_col: Column, first: Column, second: Column) -> Column:
    """The term of a tagged row: the word itself, or the rendered pair."""
    return F.when(family_col == FAMILY_WORD, first).otherwise(render_pair(first, second))


def term_counts(lines: DataFrame, window: int = 2, numbers: str = "strict",
                line_col: str = "line", by: list[str] | None = None) -> DataFrame:
    """``(*by, family, term, n)``: the three tagged families from one scan and one shuffle.

    ``W`` holds single words, ``PWW`` word-then-word pairs and ``PNW``
    number-then-word pairs within ``window`` tokens.  ``by`` adds grouping
    columns (for example a shard) ahead of the family.  Occurrences are
    grouped on the term alone: one short key takes less memory and time than
    two tokens, and the family follows from it.
    """
    by = list(by or [])
    rows = term_rows(lines, window=window, numbers=numbers, line_col=line_col, keep=by)
    term = F.concat_ws(":", "first_token", "second_token").alias("term")
    counts = rows.groupBy(*by, term).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*by, _family_of_term("term").alias("family"), "term", "n")


def family_test(names: tuple[str, ...] | list[str], target: int | None = None) -> Column:
    """Row test for term-count rows of the given families (and count ``target``).

    The test compares the aggregate's output ``n`` with a value chosen by the
    family, so Catalyst cannot split it and keeps it above the aggregate: all
    consumers of one term-count table then share a single shuffle instead of
    each re-scanning and re-tokenising the corpus.
    """
    bound = F.lit(1) if target is None else F.lit(int(target))
    chosen = F.when(F.col("family").isin(*names), bound)
    return (F.col("n") >= chosen) if target is None else (F.col("n") == chosen)


def family(counts: DataFrame, name: str, drop: bool = True) -> DataFrame:
    """The rows of one family of :func:`term_counts`, sharing its shuffle."""
    picked = counts.filter(family_test([name]))
    return picked.drop("family") if drop else picked


def neighbour_rows(lines: DataFrame, numbers: str = "strict", line_col: str = "line",
                   keep_isolated: bool = False) -> DataFrame:
    """Adjacent pairs in both directions as ``(token, neighbor)``.

    With ``keep_isolated`` a line holding a single token also yields
    ``(token, null)``, so tokens never adjacent to another still appear.
    """
    arr = lines.select(token_array(line_col, numbers).alias("_toks")).filter(F.size("_toks") > 0)
    m = F.greatest(F.size("_toks") - 1, F.lit(0))
    left = F.slice("_toks", F.lit(1), m)
    right = F.slice("_toks", F.lit(2), m)
    entries = F.concat(F.arrays_zip(left.alias("token"), right.alias("neighbor")),
                       F.arrays_zip(right.alias("token"), left.alias("neighbor")))
    if keep_isolated:
        lone = F.array(F.struct(F.element_at("_toks", 1).alias("token"),
                                F.lit(None).cast("string").alias("neighbor")))
        entries = F.when(F.size("_toks") == 1, lone).otherwise(entries)
    return arr.select(F.inline(entries))


def stripes_long_form(lines: DataFrame, numbers: str = "strict", line_col: str = "line") -> DataFrame:
    """``(token, neighbor, n)``: symmetric adjacent-neighbour counts as flat rows.

    ``n(a, b) = count(a:b) + count(b:a)``, so ``n(a, a)`` is twice the count of
    ``a:a``.  The flat form never holds a token's neighbours in one row, so it
    suits very common tokens.
    """
    rows = neighbour_rows(lines, numbers=numbers, line_col=line_col)
    return rows.groupBy("token", "neighbor").agg(F.count(F.lit(1)).alias("n"))


def stripes(lines: DataFrame, numbers: str = "strict", line_col: str = "line") -> DataFrame:
    """``(token, stripe)``: each token's neighbour map, empty for isolated tokens.

    Neighbours are counted flat in one shuffle and nested last, with entries in
    neighbour order.  A stripe holds one entry per distinct neighbour, so a map
    row grows with the vocabulary; :func:`stripes_long_form` has no such row.
    """
    rows = neighbour_rows(lines, numbers=numbers, line_col=line_col, keep_isolated=True)
    flat = rows.groupBy("token", "neighbor").agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(F.col("neighbor").isNotNull(), F.struct("neighbor", "n"))
    nested = flat.groupBy("token").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    return nested.select("token", F.map_from_entries("_entries").cast("map<string,bigint>").alias("stripe"))


def stripe_top_neighbors(long_form: DataFrame, k: int = 10) -> DataFrame:
    """``(token, rnk, neighbor, n)``: each token's ``k`` most frequent neighbours.

    Ordered by ``n`` descending then neighbour; ties are cut at ``k``.  The
    rank filter becomes a per-task group limit before the shuffle.
    """
    order = Window.partitionBy("token").orderBy(F.col("n").desc(), F.col("neighbor").asc())
    ranked = long_form.withColumn("rnk", F.row_number().over(order)).filter(F.col("rnk") <= k)
    return ranked.select("token", F.col("rnk").cast("int").alias("rnk"), "neighbor", "n")


def pair_relative_frequency(pairs: DataFrame) -> DataFrame:
    """``(first_token, second_token, n, rel_freq)`` from split pair counts.

    ``rel_freq`` is ``n`` over the total of the pairs that share the first
    word; per first word the values sum to one.
    """
    totals = pairs.groupBy("first_token").agg(F.sum("n").alias("_total"))
    joined = pairs.join(totals, "first_token")
    return joined.select("first_token", "second_token", "n",
                         (F.col("n") / F.col("_total")).alias("rel_freq"))


def with_rare_summed(counts: DataFrame, name: str, min_count: int) -> DataFrame:
    """Term counts in which one row with a null term stands for all terms of a family below ``min_count``.

    Every task sums its rare terms before anything is shuffled, so the result
    and the shuffle hold frequent terms only, while totals over ``n`` stay exact.
    """
    term = F.when((F.col("family") != name) | (F.col("n") >= min_count), F.col("term"))
    return counts.select("family", term.alias("term"), "n").groupBy("family", "term").agg(F.sum("n").alias("n"))


def word_pair_pmi(pairs: DataFrame, words: DataFrame, min_count: int = 5) -> DataFrame:
    """``(first_token, second_token, n, pmi)`` for pairs seen at least ``min_count`` times.

    ``pmi = ln((n / M) / ((c(a) / W) * (c(b) / W)))`` where ``M`` is the total
    of all pair counts and ``W`` of all word counts; both are scalar subqueries.
    """
    total_pairs = pairs.agg(F.sum("n").cast("double")).scalar()
    total_words = words.agg(F.sum("n").cast("double")).scalar()
    frequent = pairs.filter(F.col("n") >= min_count)
    first = words.select(F.col("token").alias("first_token"), F.col("n").alias("_ca"))
    second = words.select(F.col("token").alias("second_token"), F.col("n").alias("_cb"))
    joined = frequent.join(first, "first_token").join(second, "second_token")
    pmi = F.ln((F.col("n") / total_pairs)
               / ((F.col("_ca") / total_words) * (F.col("_cb") / total_words)))
    return joined.select("first_token", "second_token", "n", pmi.alias("pmi"))


def pair_distance_profile(lines: DataFrame, window: int = 2, numbers: str = "strict",
                          line_col: str = "line") -> DataFrame:
    """How much each extra distance adds to the word-word and number-word pair counts.

    One row per family (``PWW`` word-then-word, ``PNW`` number-then-word) and
    distance ``1..window``: ``pairs`` (occurrences at that distance),
    ``distinct_pairs`` (distinct ordered pairs seen at that distance) and
    ``new_pairs`` (distinct pairs whose smallest distance is this one, i.e.
    that no shorter distance already produced).  Pairing happens before the
    kind filter, as in the report.

    One shuffle on the pair key keeps a per-distance count for each pair (a
    partial aggregate, so a hot pair costs one row per task); the profile is
    then a second, tiny aggregate over ``2 * window`` groups.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    arr = lines.select(token_array(line_col, numbers).alias("_toks")).filter(F.size("_toks") > 1)
    def tagged(d: int) -> Column:
        return F.transform(_shifted_pairs(F.col("_toks"), F.lit(d)), lambda p: F.struct(
            F.lit(d).alias("distance"), p["first_token"].alias("first_token"),
            p["second_token"].alias("second_token")))

    by_distance = [tagged(d) for d in range(1, window + 1)]
    rows = arr.select(F.inline(F.concat(*by_distance) if window > 1 else by_distance[0]))
    rows = rows.filter(token_kind("second_token") == WORD)
    family_col = F.when(token_kind("first_token") == WORD, F.lit(FAMILY_WORD_WORD)).otherwise(
        F.lit(FAMILY_NUMBER_WORD))
    per_pair = rows.groupBy(family_col.alias("family"), "first_token", "second_token").agg(
        *[F.count_if(F.col("distance") == d).alias(f"_n{d}") for d in range(1, window + 1)])
    nearest = F.coalesce(*[F.when(F.col(f"_n{d}") > 0, F.lit(d)) for d in range(1, window + 1)])
    per_distance = per_pair.select("family", F.inline(F.array(*[
        F.struct(F.lit(d).alias("distance"), F.col(f"_n{d}").alias("n"), (nearest == d).alias("new"))
        for d in range(1, window + 1)])))
    profile = per_distance.groupBy("family", "distance").agg(
        F.sum("n").cast("long").alias("pairs"),
        F.count_if(F.col("n") > 0).cast("long").alias("distinct_pairs"),
        F.count_if("new").cast("long").alias("new_pairs"))
    return profile.select("family", F.col("distance").cast("int").alias("distance"),
                          "pairs", "distinct_pairs", "new_pairs")
