"""Invariants that hold for any corpus, checked on generated lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quire.operators import counts as C
from quire.operators import report as R
from quire.operators.tokens import token_column

PIECES = ["census", "counted", "people", "well-known", "2011", "2011.", "-1234", "short", "1990s", "x",
          "Census", "ZÜRICHSEE", "......"]
SEPARATORS = [" ", ", ", "_", "'", "\t", " (", ") "]

lines_strategy = st.lists(
    st.lists(st.tuples(st.sampled_from(PIECES), st.sampled_from(SEPARATORS)), max_size=8).map(
        lambda parts: "".join(p + s for p, s in parts)),
    min_size=1, max_size=12)


def _df(spark, lines, parts):
    return spark.createDataFrame([(line,) for line in lines], "line string").repartition(parts)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=lines_strategy)
def test_count_invariants(spark, lines):
    df = _df(spark, lines, 3)
    totals = C.token_totals(df).first()
    counts = {r.token: r.n for r in C.token_counts(df).collect()}
    assert sum(counts.values()) == totals.valid_word_tokens + totals.valid_number_tokens
    sizes = [len(r.t) for r in df.selectExpr("line").select(
        __import__("quire.functions.tokens", fromlist=["token_array"]).token_array("line").alias("t")).collect()]
    pairs = {r.term: r.n for r in C.adjacent_pair_counts(df).collect()}
    assert sum(pairs.values()) == sum(max(m - 1, 0) for m in sizes)
    stripes = {r.token: dict(r.stripe) for r in C.stripes(df).collect()}
    assert set(stripes) == set(counts)
    for a, stripe in stripes.items():
        for b, n in stripe.items():
            assert n == pairs.get(f"{a}:{b}", 0) + pairs.get(f"{b}:{a}", 0) or (a == b and n == 2 * pairs[f"{a}:{a}"])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=lines_strategy)
def test_families_and_partitioning(spark, lines):
    one, many = _df(spark, lines, 1), _df(spark, lines, 5)
    tc = {(r.family, r.term): r.n for r in C.term_counts(many).collect()}
    words = {("W", r.token): r.n for r in C.word_counts(one).collect()}
    pww = {("PWW", r.term): r.n for r in C.word_pair_counts(one).collect()}
    pnw = {("PNW", r.term): r.n for r in C.number_word_pair_counts(one).collect()}
    assert tc == {**words, **pww, **pnw}
    a = sorted(map(tuple, R.frequency_report(one, target=2, k=3).collect()))
    b = sorted(map(tuple, R.frequency_report(many, target=2, k=3).collect()))
    assert a == b
    assert token_column(one).count() == sum(words.values()) + sum(
        1 for _ in token_column(one).filter("token rlike '[0-9.]'").collect())

