"""Token totals kept up to date as lines arrive: late, out of order, replaced, and after a stop."""

from __future__ import annotations

import pytest

from quire.operators.merge import merge_step_counts
from quire.sources.tables import VersionedTable

FIRST = [(1, "people counted people"), (2, "census 2011"), (3, "people again")]


def lines(spark, rows):
    return spark.createDataFrame(rows, "step int, line string")


def totals(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture()
def full_run(spark, workdir):
    """The totals of rows that are merged at once into a new table."""
    return lambda name, rows: totals(merge_step_counts(VersionedTable(spark, f"{workdir}/{name}"), lines(spark, rows)))


def test_known_totals(full_run):
    assert full_run("all", FIRST) == [
        ("2011", "NUMBER", 1, 2), ("census", "WORD", 1, 2), ("counted", "WORD", 1, 1), ("people", "WORD", 3, 1)]


@pytest.mark.parametrize("later", [
    [*FIRST, (1, "census of latecomers")],               # a line arrives late in a merged step
    [(1, "people replaced"), *FIRST[1:]],                 # a line is replaced
    [(0, "census before all others"), *FIRST],            # a step arrives after those that follow it
    [*FIRST, (2, None), (4, "")],                         # lines without text
])
def test_later_lines_give_the_totals_of_one_full_run(spark, workdir, full_run, later):
    table = VersionedTable(spark, f"{workdir}/kept")
    merge_step_counts(table, lines(spark, FIRST))
    assert totals(merge_step_counts(table, lines(spark, later))) == full_run("once", later)


def test_stop_and_resume(spark, workdir, full_run):
    table = VersionedTable(spark, f"{workdir}/kept")
    assert totals(merge_step_counts(table, lines(spark, FIRST), stop_after=1)) == full_run("one", FIRST[:1])
    assert totals(merge_step_counts(table, lines(spark, FIRST))) == full_run("all", FIRST)
    merge_step_counts(table, lines(spark, FIRST))
    assert len(table.versions()) == 3  # one a step: the last run found nothing changed


def test_no_lines(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/kept")
    assert totals(merge_step_counts(table, lines(spark, []))) == []
