"""Phrase mining against plain counting, and automata against dictionaries, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from quire.llm import collocations, count_automata

SCHEMA = "doc_id long, text string, lang string, phrase string"


def _plain(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q[s:s + k] for q, a in frequent.items() for k in range(2, len(q)) for s in range(len(q) - k + 1) if 100 * a >= 80 * f[q[s:s + k]]}
        found = []
        for p, a in frequent.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(5)
    words = ["new", "York", "city", "hall", "of", "the", "x'y", "ÄÖ", "é", " z", "日本", "a-b", "10"]
    weights = [9, 8, 7, 5, 20, 30, 2, 2, 2, 1, 2, 2, 1]
    def text():
        return "".join(w + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", ";"]) for w in rng.choices(words, weights, k=rng.randint(0, 90)))
    rows = [(i, text(), rng.choice(["en", "en", "de", None]), "clash") for i in range(900)]
    rows += [(901, None, "en", None), (901, "", None, None), (902, "?!", "zz", None), (903, "new york city hall. " * 4000, "en", None), rows[0], rows[0]]
    monkeypatch.setattr(collocations, "RANGE", 2000)
    monkeypatch.setattr(collocations, "TOP", 120)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in collocations.mine(frame).collect())
    wanted = _plain([(t, lang) for _, t, lang, _ in rows], 30, 120)
    assert len(wanted) > 240 and got == wanted
    assert collocations.mine(frame.limit(0)).collect() == []


def test_automata_add_up_and_give_back_their_counts():
    rng = np.random.default_rng(2)
    def made(n):
        words, rows = pa.array(["a", "b", "c", "é"]), rng.integers(0, 5, (n, 4))
        rows[:, 0] = np.maximum(rows[:, 0], 1)
        return count_automata.build(words, np.where(np.cumprod(rows > 0, axis=1) > 0, rows, 0)), rows
    (one, a), (two, b) = made(200), made(500)
    def plain(*parts):
        return Counter(tuple(r) for rows in parts for r in np.where(np.cumprod(rows > 0, axis=1) > 0, rows, 0).tolist())
    again = count_automata.from_bytes(one.words, one.to_bytes())
    assert dict(zip(map(tuple, again.paths().tolist()), again.counts.tolist(), strict=True)) == plain(a)
    both = count_automata.union([again, two])
    assert dict(zip(map(tuple, both.paths().tolist()), both.counts.tolist(), strict=True)) == plain(a, b)
    assert both.weights()[0].sum() == 700
    assert count_automata.compose(one, two).tolist() == [plain(b)[tuple(p)] for p in one.paths().tolist()]
