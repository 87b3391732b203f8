"""Limits of language and quality rest on all labelled texts and withstand a few odd ones."""

from __future__ import annotations

import random

from quire.llm import language

LETTERS = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}


def made_up(rng, letters, n=40):
    return " ".join("".join(rng.choices(letters, range(len(letters), 0, -1), k=rng.randrange(2, 7))) for _ in range(n))


def test_mislabelled_texts_do_not_let_an_unlearned_language_pass(spark):
    # Made-up languages; a few texts carry the wrong label on purpose.
    rng = random.Random(8)
    rows = [(i, made_up(rng, LETTERS[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 300)]
    rows += [(1000 + i, made_up(rng, LETTERS["cc"]), "aa") for i in range(8)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_texts=100)
    new = [(i, made_up(rng, LETTERS[lang])) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    got = {r.doc_id: r.rejected for r in language.identify(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got == {i: i % 3 == 2 for i, _ in new}


def test_texts_without_letters_and_models_without_texts(spark):
    rows = [(i, made_up(random.Random(i), LETTERS["aa"]), "aa") for i in range(40)]
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "\u2764\ufe0f 123 \u00bd"), (4, "abc")], "doc_id long, text string")
    learned = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.lang_pred for r in language.identify(texts, learned).collect()} == {1: "und", 2: "und", 3: "und", 4: "aa"}
    nothing = language.learn(spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string"))
    assert {(r.lang_pred, r.score, r.rejected) for r in language.identify(texts, nothing).collect()} == {("und", 0.0, True)}
