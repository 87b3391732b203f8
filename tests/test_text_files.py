"""Text files read in small ranges, against plain Python."""

from __future__ import annotations

import os
import random
import re

import pytest

from quire.operators.report import frequency_report
from quire.plans.cli import run
from quire.plans.corpus_files_jobs import check_text_files, report_from_text_files
from quire.sources.corpus import read_corpus


@pytest.fixture()
def small_ranges(spark):
    """Makes Spark cut files every few bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "17b", "spark.sql.files.openCostInBytes": "1b", "spark.sql.files.minPartitionNum": "64"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _lines(data: bytes) -> list[str]:
    text = data.decode("utf-8", "replace").removeprefix("﻿")
    return re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", text)) if text else []


def test_lines_do_not_depend_on_ranges(spark, workdir, small_ranges):
    rng = random.Random(1)
    pieces = [b"a", b"bc", b"\r", b"\n", b"\r\n", b"\xff", b"\xc3\xa4", b"\xe2\x82", b" "]
    names = ["f{}", "_sub/g{}", "x y/h[1]{}", "k%20+{}", "q,{}", "z{{}}{}"]
    wanted = {}
    for i in range(18):
        data = (b"\xef\xbb\xbf" if i % 3 == 0 else b"") + b"".join(rng.choices(pieces, k=rng.randint(0, 120)))
        name = names[i % 6].format(i)
        os.makedirs(os.path.dirname(os.path.join(workdir, name)), exist_ok=True)
        with open(os.path.join(workdir, name), "wb") as out:
            out.write(data)
        wanted |= {(name, n): line for n, line in enumerate(_lines(data), 1)}
    for hidden in ("_a=b", "_metadata", ".crc"):
        with open(os.path.join(workdir, hidden), "w") as out:
            out.write("hidden\n")
    got = read_corpus(spark, workdir).collect()
    assert {(r.path, r.line_no): r.line for r in got} == wanted and len(got) == len(wanted)


def test_report_over_several_folders(spark, workdir, small_ranges):
    text = "census counted 2011 census people\r\ncounted people census 1999 people\n" * 20
    for folder in ("AA", "AB/deep", "AC"):
        os.makedirs(os.path.join(workdir, folder))
        with open(os.path.join(workdir, folder, "f"), "w", newline="") as out:
            out.write(text)
    folders = [os.path.join(workdir, "A[AB]"), os.path.join(workdir, "AC")]
    lines = spark.createDataFrame([(line,) for line in text.splitlines() * 3], "line string")
    wanted = sorted(map(tuple, frequency_report(lines, target=120, k=3).collect()))
    assert wanted and sorted(map(tuple, report_from_text_files(spark, folders, target=120, k=3).collect())) == wanted
    out = os.path.join(workdir, "report")
    arguments = ["report", "--input", *folders, "--output", out, "--target", "120", "--k", "3"]
    assert run(arguments, spark=spark) == 0 and run(arguments, spark=spark) == 1
    written = [line for part in sorted(os.listdir(out)) if part.startswith("part-") for line in open(os.path.join(out, part)).read().splitlines()]
    assert written == [f"{task}\t{term}\t{n}" for task, _, term, n in wanted]


def test_no_files_and_no_folder(spark, workdir):
    assert report_from_text_files(spark, workdir).count() == 0
    with pytest.raises(FileNotFoundError):
        read_corpus(spark, os.path.join(workdir, "missing"))


def test_first_look_at_new_files(spark):
    lines = spark.createDataFrame([("b", 1, "census 2011"), ("a", 2, "x\tpeople"), ("a", 1, "")], "path string, line_no int, line string")
    got = [tuple(r) for r in check_text_files(lines).orderBy("ord").collect()]
    assert got == [(1, "TOTAL_LINES", "3"), (2, "LINE_1", ""), (3, "LINE_2", "x\tpeople"), (4, "LINE_3", "census 2011"), (5, "VALID_WORD_TOKENS", "2"),
                   (6, "VALID_NUMBER_TOKENS", "1"), (7, "TOKEN_1", "WORD\tpeople"), (8, "TOKEN_2", "WORD\tcensus"), (9, "TOKEN_3", "NUMBER\t2011")]
    assert [r.value for r in check_text_files(lines.limit(0)).collect()] == ["0", "0", "0"]
