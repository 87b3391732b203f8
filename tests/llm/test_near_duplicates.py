"""Signatures estimate weighted overlap; classes equal brute force; items are found in long documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from quire.llm import decontaminate, near_duplicates


def words(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


def bag(text):
    w = (text or "").split()
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def overlap(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_registers_agree_as_often_as_weighted_sets_overlap():
    elements = np.random.default_rng(2).integers(0, 2**63, 59).astype(np.uint64)
    weights = np.random.default_rng(1).integers(1, 12, (2, 59))
    n, same = 100, []
    for i in range(n):
        signature = near_duplicates.bag_min_hash(np.tile(elements + np.uint64(i), 2), weights.ravel(), np.repeat([0, 1], 59), 2)
        same.append((signature[0] == signature[1]).mean())
    true = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs(np.mean(same) - true) < 0.02


def test_signature_does_not_depend_on_the_other_texts_of_a_batch():
    elements = np.random.default_rng(6).integers(0, 2**63, (600, 46)).astype(np.uint64)
    bags = np.repeat(np.arange(600), 46)
    together = near_duplicates.bag_min_hash(elements.ravel(), np.ones(elements.size, np.int64), bags, 600)
    for i in range(20):
        alone = near_duplicates.bag_min_hash(elements[i], np.ones(46, np.int64), np.zeros(46, np.int64), 1)
        assert (alone[0] == together[i]).all()


def test_classes_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "...", "one two", "one two", "a b c d e"]
    for _ in range(12):
        base = words(rng, rng.choice([30, 80, 400]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)] + [(None, texts[8]), (7, ""), (16, "a b c d e")]
    label = {i: i for i, _ in rows if i is not None}
    bags = [(i, bag(t.replace("...", "") if t else t)) for i, t in rows if i is not None]
    for _ in range(len(rows)):
        for i, a in bags:
            for j, b in bags:
                if a and b and overlap(a, b) >= 0.8:
                    label[i] = label[j] = min(label[i], label[j])
    got = near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == label
    assert [r.class_id for r in got if r.doc_id is None] == [None]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.classes(empty).count() == 0
    assert decontaminate.find_items(empty, spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")).count() == 0


def test_items_inside_long_documents(spark):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, rng.randrange(5, 90)))) for i in range(40)] + [(90, None), (91, "too short"), (92, "")]
    docs, wanted = [(1000, None), (1001, "")], set()
    for i, text in items[:40]:
        body = words(rng, rng.randrange(20, 6000))
        at = rng.randrange(len(body))
        docs.append((i, " ".join([*body[:at], text.upper() + ",", *body[at:]])))
        wanted.add((i, i))
        docs.append((i + 100, " ".join([*body[:at], *text.split()[: len(text.split()) // 2], *body[at:]])))
    frame, tests = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_items(frame, tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted and min(r.containment for r in found) == 1
    assert {r.doc_id for r in decontaminate.without_items(frame, tests).collect()} == {d for d, _ in docs} - {i for i, _ in wanted}
