"""License detection against a plain Python version on made-up texts."""

from __future__ import annotations

import random
import re

from quire.llm import licenses
from quire.llm.license_rules import GROUPS

SCHEMA = "doc_id long, text string"


def _plain(text: str | None) -> tuple:
    """Words, phrase places and settled signatures, found one by one."""
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for i in range(len(words)) for p, label in licenses.PHRASES.items() if words[i:i + len(p.split())] == p.split()]
    hits = []
    for i in range(len(words)):
        rest = " ".join(words[i:i + licenses.SPAN])
        first = next(((level, label, m) for level, (_, labels) in enumerate(GROUPS) for label, patterns in labels.items() for p in patterns
                      if (m := re.match(f"(?:{p})(?= |$)", rest))), None)
        if first:
            hits.append((i, i + len(first[2].group().split(" ")), first[0], first[1]))

    def beaten(a, b):
        held, holds = a[0] > b[0] and a[1] <= b[1], b[0] > a[0] and b[1] <= a[1]
        return (held and b[2] <= a[2]) or (holds and b[2] < a[2])

    own = [h[3] for h in hits if not any(beaten(h, other) for other in hits)]
    base = [label for _, label in places]
    return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            ",".join(sorted(set(base))), ",".join(sorted(set(base + own))))


def test_scan_equals_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["MIT License", "Apache License,\n# Version 2.0", "GNU General Public License", "as published by the Free Software Foundation; either version 2",
             "of the License, or (at your option) any later version", "CC BY", "-NC 4.0", "mit", "licence", "gnu", "SPDX-License-Identifier: MIT", "or later",
             "Permission is hereby granted, free of charge, to any person obtaining a copy", "ÄÖ", "K", "x.y", "the", "3", "BSD 3-Clause", "GPLv3"]
    texts = [None, "", "...", "CC BYTE", "cc by", "apache\x00license", "mit license" * 3, "MIT License " * 3000]
    texts += [rng.choice([" ", " ", ", ", "\n * "]).join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(2, "cc by"), (None, "cc by")]
    got = licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()
    seen = sorted((r.text or "", (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)) for r in got)
    assert seen == sorted((t or "", _plain(t)) for _, t in rows)
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in got)


def test_surer_and_longer_signatures_stay(spark):
    texts = ["under the GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: Apache-2.0", "all rights reserved",
             "Redistribution and use in source and binary forms, with or without modification, are permitted"]
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["lgpl-2.1", "apache-2.0", "proprietary", "bsd"]
    assert [(d.start, d.end) for d in rows[0].detections] == [(2, 10)]


def test_empty_tables_and_columns_with_the_same_names(spark):
    clash = spark.createDataFrame([(1, "cc by", "kept", 5)], "doc_id long, text string, row string, score int")
    assert licenses.scan(clash).select("row", "score", "n_words").collect() == [("kept", 0.6, 2)]
    assert licenses.scan(spark.createDataFrame([], SCHEMA)).count() == 0
