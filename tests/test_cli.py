"""The command line end to end: arguments in, files out, exit status."""

from __future__ import annotations

import os

from quire.plans import growth_jobs, text_jobs
from quire.plans.cli import run


def _part(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [line for p in parts for line in open(os.path.join(folder, p), encoding="utf-8").read().splitlines()]


def test_report_from_a_line_table(spark, sf0001, workdir):
    out = os.path.join(workdir, "report")
    code = run(["report", "--format", "table", "--input", os.path.join(sf0001, "article_lines.parquet"),
                "--output", out, "--target", "3", "--k", "5"], spark=spark)
    assert code == 0
    expected = [f"{r.task}\t{r.term}\t{r.n}" for r in
                text_jobs.frequency_report(spark, sf0001, target=3, k=5).orderBy("task", "rnk").collect()]
    assert _part(out) == expected
    assert run(["report", "--format", "table", "--input", os.path.join(sf0001, "article_lines.parquet"),
                "--output", out], spark=spark) == 1


def test_counts_and_totals_from_text_files(spark, workdir):
    tree = os.path.join(workdir, "AA")
    os.makedirs(tree)
    with open(os.path.join(tree, "f"), "w") as fh:
        fh.write("census counted census 2011 census\ncounted people\n")
    counts = os.path.join(workdir, "counts")
    assert run(["counts", "--input", tree, "--output", counts], spark=spark) == 0
    assert _part(counts) == ["2011\t1", "census\t3", "counted\t2", "people\t1"]
    totals = os.path.join(workdir, "totals")
    assert run(["totals", "--input", tree, "--output", totals], spark=spark) == 0
    assert _part(totals) == ["TOTAL_LINES=2", "VALID_WORD_TOKENS=6", "VALID_NUMBER_TOKENS=1"]


def test_summary_and_growth(spark, sf0001, workdir):
    lines, shards = os.path.join(sf0001, "article_lines.parquet"), os.path.join(sf0001, "shards.parquet")
    summary = os.path.join(workdir, "summary")
    assert run(["summary", "--input", lines, "--shards", shards, "--output", summary], spark=spark) == 0
    text = _part(summary)
    assert text[0] == "step\tlabel\tfiles\ttask1\ttask2\ttask3\ttask4\ttotal_lines"
    assert len(text) - 1 == growth_jobs.growth_summary(spark, sf0001).count()
    growth = os.path.join(workdir, "growth")
    assert run(["growth", "--input", lines, "--shards", shards, "--output", growth], spark=spark) == 0
    assert any(d.startswith("step=") for d in os.listdir(growth))
    clean = os.path.join(workdir, "clean")
    assert run(["clean", "--input", lines, "--output", clean], spark=spark) == 0
    assert run(["clean", "--input", lines, "--output", clean], spark=spark) == 0
    assert spark.read.parquet(clean).count() == text_jobs.corpus_lines(spark, sf0001).count()
