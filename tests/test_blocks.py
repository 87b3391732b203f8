"""Article blocks and delivery merges against plain Python, on made-up files."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from quire.operators.blocks import articles_from_lines, stray_lines, with_blocks
from quire.plans.corpus_files_jobs import extract_articles, merge_delivery
from quire.sources.parted_table import PartedTable

LINES = "path string, line_no int, line string, shard string, loaded_at timestamp"
STORED = "path string, line_no int, line string, shard string, doc_id long, loaded_at timestamp"
DAY = datetime(2026, 3, 1)


def _files(seed, count=12):
    rng = random.Random(seed)
    header = lambda i: f'<doc id="{i if i % 7 else "x"}" url="u{i}" title="T "q" {i}">'
    kinds = [lambda i: header(i), lambda i: "</doc>", lambda i: "", lambda i: f"text {i}", lambda i: " </doc>", lambda i: header(i) + " more"]
    return {f"AA/f{f}": [rng.choices(kinds, [2, 2, 2, 8, 1, 1])[0](i) for i in range(rng.randint(1, 60))] for f in range(count)}


def _plain(files):
    """``(blocks, strays, block of every line)``, going through each file in order."""
    blocks, strays, owner = [], [], {}
    for path, lines in files.items():
        current = None
        for n, line in enumerate(lines, 1):
            if line.startswith("<doc ") and line.endswith(">"):
                ident = line.split('"')[1]
                current = [path, n, "AA", int(ident) if ident != "x" else None, line.split('"')[3], line[line.index('title="') + 7:-2], [], False]
                blocks.append(current)
            elif current and line == "</doc>":
                owner[path, n], current[7], current = current[3], True, None
                continue
            elif current:
                current[6].append(line)
            elif line.strip():
                strays.append((path, n, line))
            owner[path, n] = current[3] if current else None
    return sorted((*b[:6], "\n".join(b[6]), b[7]) for b in blocks), sorted(strays), owner


def _frame(spark, files, day=0):
    rows = [(path, n, line, "AA", DAY + timedelta(days=day)) for path, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES)


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_blocks_do_not_depend_on_stretches(spark, stretch):
    files = _files(1)
    wanted, strays, _ = _plain(files)
    tagged = with_blocks(_frame(spark, files), stretch).cache()
    assert sorted(articles_from_lines(tagged).collect(), key=lambda r: r[:2]) == wanted and len(wanted) > 20
    assert sorted(map(tuple, stray_lines(tagged).collect())) == strays


def test_extraction_is_written_and_replaced(spark, workdir):
    out = os.path.join(workdir, "out")
    for seed in (2, 3):
        files = _files(seed)
        wanted, strays, _ = _plain(files)
        assert extract_articles(_frame(spark, files), out).count() == len(wanted)
        assert spark.read.parquet(f"{out}/strays").count() == len(strays)


def test_merge_replaces_whole_files_once(spark, workdir):
    old, new = _files(4, 30), _files(5, 8)
    new |= {"AA/fresh": ['<doc id="5" url="u" title="T">', "x", "</doc>", "y"]}
    table = PartedTable(spark, os.path.join(workdir, "corpus"), STORED, parts=8)
    start = [(path, n, line, "AA", 99, DAY + timedelta(days=3 if path == "AA/f2" and n == 1 else 0)) for path, lines in old.items() for n, line in enumerate(lines, 1)]
    table.replace(spark.createDataFrame(start, STORED), range(8))
    untouched = table.note()["places"]
    owner = _plain(new)[2]
    kept = [row for row in start if row[0] not in new or row[0] == "AA/f2"]
    added = [(path, n, line, "AA", owner[path, n], DAY + timedelta(days=2)) for path, lines in new.items() if path != "AA/f2" for n, line in enumerate(lines, 1)]
    order = lambda rows: sorted(map(tuple, rows), key=lambda r: r[:2])
    assert order(merge_delivery(table, _frame(spark, new, 2)).collect()) == order(kept + added)
    places, version = table.note()["places"], table.current_version()
    assert 0 < sum(places[p] == untouched.get(p) for p in places) < len(places)
    assert order(merge_delivery(table, _frame(spark, new, 2)).collect()) == order(kept + added) and table.current_version() == version
    assert merge_delivery(PartedTable(spark, os.path.join(workdir, "new"), STORED), _frame(spark, new)).count() == sum(map(len, new.values()))
