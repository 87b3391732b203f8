"""Readers and sinks: folder trees, text columns, and write-then-read round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quire.operators import counts as C
from quire.operators import report as R
from quire.sources import sinks
from quire.sources.corpus import read_corpus, split_lines
from quire.sources.tables import VersionedTable
from quire.sources.text_files import split_paths


def _tree(root):
    files = {
        "AA/f0": b"\xef\xbb\xbfone\r\ntwo\rthree\n\nbad\xff\n",
        "AA/sub/f1": b"deep",
        "AA/_hid": b"no\n",
        "AA/.crc": b"no\n",
        "AB/f0": b"four\n",
        "AB/empty": b"",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)


def test_folder_tree(spark, workdir):
    _tree(workdir)
    lines = read_corpus(spark, [os.path.join(workdir, "AA"), os.path.join(workdir, "AB")], root=workdir)
    got = sorted((r.path, r.shard, r.line_no, r.line) for r in lines.collect())
    assert got == [("AA/f0", "AA", 1, "one"), ("AA/f0", "AA", 2, "two"), ("AA/f0", "AA", 3, "three"),
                   ("AA/f0", "AA", 4, ""), ("AA/f0", "AA", 5, "bad�"), ("AA/sub/f1", "AA", 1, "deep"),
                   ("AB/f0", "AB", 1, "four")]
    flat = read_corpus(spark, os.path.join(workdir, "AA"), recursive=False)
    assert flat.count() == 5
    both = read_corpus(spark, f"{workdir}/AA,{workdir}/AB", recursive=False)
    assert {(r.path, r.shard) for r in both.collect()} == {("AA/f0", "AA"), ("AB/f0", "AB")}


def test_split_paths_keeps_globs():
    assert split_paths("a/{x,y}/b,c") == ["a/{x,y}/b", "c"]
    assert split_paths(["a,b", "c"]) == ["a", "b", "c"]


def test_split_lines(spark):
    df = spark.createDataFrame([(1, "a\r\nb\rc\n"), (2, ""), (3, None), (4, "x\n\ny"), (1, "again")],
                               "doc_id long, text string")
    got = sorted(tuple(r) for r in split_lines(df, "text").collect())
    assert got == [(1, 1, "a"), (1, 1, "again"), (1, 2, "b"), (1, 3, "c"), (4, 1, "x"), (4, 2, ""), (4, 3, "y")]


def test_counts_and_report_round_trip(spark, workdir):
    lines = spark.createDataFrame([("census counted census 2011 census",), ("counted people people",)], "line string")
    counts = C.token_counts(lines)
    out = os.path.join(workdir, "counts")
    sinks.write_counts(counts, out, key="token")
    back = spark.read.option("sep", "\t").csv(out, schema="token string, n long")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
    text = [r.value for r in spark.read.text(out).collect()]
    assert text == sorted(text)
    report = R.frequency_report(lines, target=2, k=3)
    rpath = os.path.join(workdir, "report")
    sinks.write_report(report, rpath)
    parts = [f for f in os.listdir(rpath) if f.startswith("part-")]
    assert len(parts) == 1
    written = [line.rstrip("\n").split("\t") for line in open(os.path.join(rpath, parts[0]))]
    expected = [(r.task, r.term, str(r.n)) for r in report.orderBy("task", "rnk").collect()]
    assert [tuple(w) for w in written] == expected
    try:
        sinks.write_report(report, rpath)
        raise AssertionError("an existing output must not be overwritten")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "exist" in str(exc).lower()


def test_stripes_and_totals_files(spark, workdir):
    lines = spark.createDataFrame([("census counted census",), ("solitary",)], "line string")
    out = os.path.join(workdir, "stripes")
    sinks.write_stripes(C.stripes(lines), out)
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text == ["census\t counted:2", "counted\t census:2", "solitary\t"]
    tpath = os.path.join(workdir, "totals")
    sinks.write_totals([C.line_count(lines), C.token_totals(lines)], tpath)
    assert [r.value for r in spark.read.text(tpath).collect()] == [
        "TOTAL_LINES=2", "VALID_WORD_TOKENS=4", "VALID_NUMBER_TOKENS=0"]


def test_tsv_and_per_step_files(spark, workdir):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "step int, label string")
    path = os.path.join(workdir, "tsv")
    sinks.write_tsv(df, path, order=["step"])
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    assert open(os.path.join(path, part)).read().splitlines() == ["step\tlabel", "1\ta", "2\tb"]
    report = spark.createDataFrame([(1, "TASK3", 1, "x", 5), (2, "TASK3", 1, "y", 7), (2, "TASK1", 1, "z", 3)],
                                   "step int, task string, rnk int, term string, n long")
    rpath = os.path.join(workdir, "steps")
    sinks.write_report_per_group(report, rpath, by="step")
    assert sorted(d for d in os.listdir(rpath) if d.startswith("step=")) == ["step=1", "step=2"]
    two = spark.read.text(os.path.join(rpath, "step=2")).collect()
    assert [r.value for r in two] == ["TASK1\tz\t3", "TASK3\ty\t7"]


def test_versioned_table(spark, workdir):
    table = VersionedTable(spark, os.path.join(workdir, "table"))
    assert table.read() is None
    table.commit(spark.range(3), {"merged": [1]})
    table.commit(spark.range(5), {"merged": [1, 2]})
    assert table.versions() == [1, 2]
    assert table.read().count() == 5
    assert table.note() == {"merged": [1, 2]}
    os.makedirs(os.path.join(workdir, "table", "v=00000003", "data"))
    assert table.current_version() == 2
    assert table.commit(spark.range(1)) == 4
    assert table.read().agg(F.count("*")).first()[0] == 1
