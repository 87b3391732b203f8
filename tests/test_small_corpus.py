"""Counts, stripes, the report and growth on a five-line corpus with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.operators import counts as C
from quire.operators import growth as G
from quire.operators import report as R

LINES = [
    ("AA", 1, "In 2011 the census counted people"),
    ("AA", 2, "The 2011 census counted the census again."),
    ("AB", 1, "Solitary"),
    ("AB", 2, ""),
    ("AC", 1, "people people people"),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(LINES, "shard string, line_no int, line string") \
        .withColumn("path", F.concat(F.col("shard"), F.lit("/f"))).select("path", "shard", "line_no", "line")


@pytest.fixture(scope="module")
def shards(spark):
    return spark.createDataFrame([("AA", 1), ("AB", 2), ("AC", 3), ("AD", 4)], "shard string, step int")


def as_dict(df, key="term"):
    return {r[key]: r["n"] for r in df.collect()}


def test_totals(corpus):
    assert C.line_count(corpus).first().total_lines == 5
    t = C.token_totals(corpus).first()
    assert (t.valid_word_tokens, t.valid_number_tokens) == (10, 2)


def test_token_counts(corpus):
    assert as_dict(C.token_counts(corpus), "token") == {
        "2011": 2, "census": 3, "counted": 2, "people": 4, "solitary": 1}


def test_adjacent_pairs(corpus):
    assert as_dict(C.adjacent_pair_counts(corpus)) == {
        "2011:census": 2, "census:counted": 2, "counted:census": 1, "counted:people": 1, "people:people": 2}


def test_word_pairs(corpus):
    assert as_dict(C.word_pair_counts(corpus)) == {
        "census:census": 1, "census:counted": 2, "census:people": 1, "counted:census": 1,
        "counted:people": 1, "people:people": 3}


def test_number_word_pairs(corpus):
    assert as_dict(C.number_word_pair_counts(corpus)) == {"2011:census": 2, "2011:counted": 2}


def test_stripes(corpus):
    got = {r.token: dict(r.stripe) for r in C.stripes(corpus).collect()}
    assert got == {"2011": {"census": 2}, "census": {"2011": 2, "counted": 3},
                   "counted": {"census": 3, "people": 1}, "people": {"counted": 1, "people": 4},
                   "solitary": {}}


def test_long_form_matches_stripes(corpus):
    long = {(r.token, r.neighbor): r.n for r in C.stripes_long_form(corpus).collect()}
    nested = {(r.token, k): v for r in C.stripes(corpus).collect() for k, v in r.stripe.items()}
    assert long == nested
    assert all(long[(b, a)] == n for (a, b), n in long.items())


def test_report(corpus):
    rows = R.frequency_report(corpus, target=3, k=2).orderBy("task", "rnk").collect()
    assert [(r.task, r.rnk, r.term, r.n) for r in rows] == [
        ("TASK1", 1, "census", 3), ("TASK2", 1, "people:people", 3),
        ("TASK3", 1, "people", 4), ("TASK3", 2, "census", 3),
        ("TASK4", 1, "2011:census", 2), ("TASK4", 2, "2011:counted", 2)]


def test_growth_rows_per_task(corpus, shards):
    stepped = G.with_steps(corpus, shards)
    report = G.corpus_growth_report(stepped, target=3, k=2)
    counts = {r.step: (r.task1, r.task2, r.task3, r.task4)
              for r in R.report_task_counts(report, by=["step"]).collect()}
    assert counts == {1: (1, 0, 2, 2), 2: (1, 0, 2, 2), 3: (1, 1, 2, 2)}


def test_growth_step_equals_report_on_prefix(corpus, shards):
    stepped = G.with_steps(corpus, shards)
    report = G.corpus_growth_report(stepped, target=3, k=2)
    for step in (1, 2, 3):
        prefix = stepped.filter(F.col("step") <= step)
        expected = {tuple(r) for r in R.frequency_report(prefix, target=3, k=2).collect()}
        got = {tuple(r)[1:] for r in report.filter(F.col("step") == step).collect()}
        assert got == expected, step


def test_growth_follows_only_terms_that_a_report_can_list(spark):
    rows = [(1, "W", f"{a}word", 9) for a in "abcdefgh"] + [(s, "W", "latecomer", 5) for s in (2, 3)]
    rows += [(s, "PWW", "reaches:target", 10) for s in (1, 2, 3)] + [(s, "PWW", "seldom:together", 3) for s in (1, 2, 3)]
    rows += [(3, "W", "rareword", 2)]
    per_step = spark.createDataFrame(rows, "step int, family string, term string, n long")
    found = {r.term for r in G.reportable_terms(per_step, target=30, k=1).collect()}
    assert found == {f"{a}word" for a in "abcdefgh"} | {"latecomer", "reaches:target"}


def test_rare_pairs_are_summed_and_words_kept(spark):
    rows = [("W", "census", 1), ("PWW", "census:people", 5), ("PWW", "people:census", 2), ("PWW", "people:people", 1)]
    counts = C.with_rare_summed(spark.createDataFrame(rows, "family string, term string, n long"), "PWW", 5)
    assert {tuple(r) for r in counts.collect()} == {("W", "census", 1), ("PWW", "census:people", 5), ("PWW", None, 3)}


def test_growth_summary_and_vocabulary(corpus, shards):
    stepped = G.with_steps(corpus, shards)
    report = G.corpus_growth_report(stepped, target=3, k=2)
    summary = {r.step: (r.label, r.files, r.total_lines) for r in G.growth_summary(stepped, shards, report).collect()}
    assert summary == {1: ("AA", 1, 5), 2: ("AA_AB", 2, 5), 3: ("AA_AB_AC", 3, 6)}
    vocab = {r.step: tuple(r)[1:] for r in G.vocabulary_growth(stepped).collect()}
    assert vocab == {1: (6, 2, 3, 1, 3), 2: (7, 2, 4, 1, 1), 3: (10, 2, 4, 1, 0)}


def test_tie_order_uses_rendered_pairs(spark):
    df = spark.createDataFrame([("2011 census",), ("2011. census",), ("20110 census",)], "line string")
    rows = R.top_number_word_pairs(C.number_word_pair_counts(df), k=3).collect()
    assert [r.term for r in rows] == ["2011.:census", "20110:census", "2011:census"]


def test_numbers_hold_positions(spark):
    df = spark.createDataFrame([("before 1999 2000 afterwards",)], "line string")
    assert C.word_pair_counts(df).count() == 0
    assert as_dict(C.number_word_pair_counts(df)) == {"1999:afterwards": 1, "2000:afterwards": 1}


def test_top_k_prefix_property(corpus):
    small = [tuple(r) for r in R.top_words(C.word_counts(corpus), k=2).collect()]
    large = [tuple(r) for r in R.top_words(C.word_counts(corpus), k=4).collect()]
    assert large[:2] == small


def test_pair_distance_profile(corpus):
    got = {(r.family, r.distance): (r.pairs, r.distinct_pairs, r.new_pairs)
           for r in C.pair_distance_profile(corpus).collect()}
    assert got == {("PWW", 1): (6, 4, 4), ("PWW", 2): (3, 3, 2),
                   ("PNW", 1): (2, 1, 1), ("PNW", 2): (2, 1, 1)}


def test_pair_distance_profile_agrees_with_pooled_counts(corpus):
    profile = C.pair_distance_profile(corpus, window=3).collect()
    for family, pooled in (("PWW", C.word_pair_counts(corpus, window=3)),
                           ("PNW", C.number_word_pair_counts(corpus, window=3))):
        rows = [r for r in profile if r.family == family]
        assert sum(r.pairs for r in rows) == sum(r.n for r in pooled.collect())
        assert sum(r.new_pairs for r in rows) == pooled.count()


def test_report_stability_matches_prefix_reports(corpus, shards):
    stepped = G.with_steps(corpus, shards)
    report = G.corpus_growth_report(stepped, target=3, k=2)
    got = {(r.step, r.task): tuple(r)[2:] for r in G.report_stability(stepped, report).collect()}
    expected, previous = {}, {}
    for step in (1, 2, 3):
        rows = R.frequency_report(stepped.filter(F.col("step") <= step), target=3, k=2).collect()
        for task in R.TASKS:
            now = {r.term: r.n for r in rows if r.task == task}
            before = previous.get(task, {})
            expected[(step, task)] = (
                len(now),
                sum(1 for t, n in now.items() if before.get(t) == n),
                sum(1 for t, n in now.items() if t in before and before[t] != n),
                sum(1 for t in now if t not in before),
                sum(1 for t in before if t not in now))
            previous[task] = now
    assert got == expected


def test_shard_vocabulary_overlap(corpus, shards):
    stepped = G.with_steps(corpus, shards)
    got = {r.step: tuple(r)[1:] for r in G.shard_vocabulary_overlap(stepped).collect()}
    assert got == {1: ("AA", 3, 0, 3, 0.0), 2: ("AB", 1, 0, 1, 0.0), 3: ("AC", 1, 1, 0, 1.0)}
    new = {r.step: r.new_words for r in G.vocabulary_growth(stepped).collect()}
    assert new == {step: row[3] for step, row in got.items()}
