"""Loss differences against plain counting, and the same for texts in the target and texts left out of it."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import loss_difference

SCHEMA = "doc_id long, text string"


def test_texts_like_the_target_score_higher(spark):
    docs = [(i, " ".join(f"{'good' if i % 2 else 'plain'}{(i * 7 + j * j) % 23} text" for j in range(60))) for i in range(80)] + [(900, None), (901, " ")]
    frame = spark.createDataFrame(docs, SCHEMA)
    got = {r.doc_id: r.score for r in loss_difference.score(frame, F.col("doc_id") % 4 == 1).collect()}
    assert min(got[i] for i in range(1, 80, 2)) > max(got[i] for i in range(0, 80, 2)) and got[900] is None and got[901] is None


def test_texts_of_the_target_gain_nothing_from_being_in_it(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.3, 80) % 5000) for _ in range(600)]
    frame = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = {r.doc_id: r.score for r in loss_difference.score(frame, F.col("doc_id") < 300).collect()}
    inside, outside = (np.array([got[i] for i in part]) for part in (range(300), range(300, 600)))
    assert abs(inside.mean() - outside.mean()) < 4 * np.hypot(inside.std(), outside.std()) / math.sqrt(300)


def brute_force(texts, halves, target, prior):
    """Losses of every text, from counters of the words and pairs of the other half."""
    cut = [[None, *re.findall(r"\w+|[^\w\s]+", t or ""), None] for t in texts]
    singles, pairs = ({(s, h): Counter() for s in (0, 1) for h in (0, 1)} for _ in range(2))
    for i, (words, half) in enumerate(zip(cut, halves, strict=True)):
        for side in ((0, 1) if i in target else (0,)):
            if len(words) > 2:
                singles[side, half].update(words[1:])
                pairs[side, half].update(zip(words, words[1:], strict=False))
    every = singles[0, 0] + singles[0, 1]
    for words, half in zip(cut, halves, strict=True):
        size = min(singles[s, 1 - half].total() for s in (0, 1))
        losses = []
        for side in (1, 0):
            ones, twos = singles[side, 1 - half], pairs[side, 1 - half]
            scale, loss = size / ones.total(), 0.0
            for a, b in zip(words, words[1:], strict=False):
                single = (ones[b] * scale + prior * every[b] / every.total()) / (size + prior)
                loss -= math.log((twos[a, b] * scale + prior * single) / (ones[a] * scale + prior))
            losses.append(loss / (len(words) - 1))
        yield losses if len(words) > 2 else [None, None]


def test_losses_equal_those_of_plain_counting(spark, monkeypatch):
    # Rare words and pairs among many common ones, one very long text, copies, signs, and texts without words.
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.3, 60) % 5000) + " !! Yes" for _ in range(60)] + ["so it goes on " * 100_000, None, "", " \n"]
    texts.append(texts[0])
    monkeypatch.setattr(loss_difference, "SHARD_TEXT", 200_000)
    # Columns named like new ones are replaced.
    frame = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("score", F.lit("x")).withColumn("_digest", F.lit(1)).repartition(3)
    halves = [r.half for r in frame.orderBy("doc_id").select((F.xxhash64("text").bitwiseAND(F.lit(1))).alias("half")).collect()]
    got = {r.doc_id: r for r in loss_difference.score(frame, F.col("doc_id") < 20, drop=("text",), prior=30.0).collect()}
    assert len(got) == len(texts) and got[61].n_tokens == 0 and got[60].n_tokens == 400_000
    for i, wanted in enumerate(brute_force(texts, halves, range(20), 30.0)):
        found = [got[i].target_loss, got[i].background_loss]
        assert found == wanted if wanted[0] is None else found == pytest.approx(wanted, abs=1e-9)


def test_nothing_to_compare_with(spark):
    texts = spark.createDataFrame([(1, "a b"), (2, None), (3, "c d e")], SCHEMA)
    assert {(r.doc_id, r.n_tokens, r.score) for r in loss_difference.score(texts, F.lit(None).cast("boolean")).collect()} == {(1, 2, None), (2, 0, None), (3, 3, None)}
    assert loss_difference.score(texts.limit(0), F.lit(True)).collect() == []
