"""Word and shingle hashes against plain Python, and model probabilities that sum to one."""

from __future__ import annotations

import re

import numpy as np

from quire.llm import kneser_ney, words


def test_words_match_plain_splitting_across_block_cuts():
    texts = ["One two, TWO!", None, "", "...", "ünï 日本 x_y", "ab cd " * 50, "z" * 300]
    hashes, offsets = words.word_hashes(texts)
    plain = [re.findall(r"[^\W_]+", (t or "").lower()) for t in texts]
    assert np.diff(offsets).tolist() == [len(p) for p in plain]
    names = {}
    for h, w in zip(hashes.tolist(), sum(plain, []), strict=True):
        assert names.setdefault(w, h) == h
    assert len(set(names.values())) == len(names)


def test_long_text_gives_the_words_of_its_parts(monkeypatch):
    text = " ".join(f"w{i}" for i in range(5000))
    whole, _ = words.word_hashes([text, "tail"])
    monkeypatch.setattr(words.blocks, "__defaults__", (512,))
    cut, offsets = words.word_hashes([text, "tail"])
    assert whole.tolist() == cut.tolist() and offsets.tolist() == [0, 5000, 5001]


def test_shingles_stay_inside_a_text():
    hashes, offsets = words.word_hashes(["a b c d e f", "x y", "", "a b c d e"])
    got, bounds = words.shingles(hashes, offsets)
    assert np.diff(bounds).tolist() == [2, 1, 0, 1]
    assert got[0] == got[3] and len(set(got.tolist())) == 3


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts():
    rng = np.random.default_rng(5)
    text = rng.integers(1, 9, 400).astype(np.uint64)
    line, places = kneser_ney.padded(text, np.array([0, 400]), 3)
    grams = np.stack([line[places - 2], line[places - 1], line[places]], axis=1)
    distinct, counts = np.unique(grams, axis=0, return_counts=True)
    model = kneser_ney.fit(distinct, np.stack([counts, counts * (distinct[:, 2] < 6)], axis=1), vocabulary=10)
    for context in ([3, 4], [0, 0], [99, 5], [99, 98]):
        texts = np.array([[*context, w] for w in range(1, 11)], np.uint64)
        scores = model.score(texts.ravel(), np.arange(0, 31, 3)).reshape(10, 3, 2)[:, 2]
        assert np.allclose(np.exp(scores).sum(axis=0), 1, atol=1e-3)
