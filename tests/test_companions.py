"""Groups of made-up passengers."""

from __future__ import annotations

from quire.operators.companions import travel_groups

SCHEMA = "passenger_id long, voyage_id long, survived int, name string, sib_sp int, parch int, ticket string"


def test_groups_join_through_tickets_and_relatives(spark):
    rows = [(5, 1, 1, "Orr, Ms. A", 1, 0, "T1"), (4, 1, 0, " Orr , Mr. B", 0, 2, "T2"), (3, 1, 1, "Lund, Mr. C", 0, 0, "T2"),
            (2, 1, 0, "Orr, Mr. D", 0, 0, "T3"),  # the same surname, but no relatives aboard
            (1, 2, 0, "Orr, Ms. E", 1, 0, "T1"),  # another voyage
            (7, 1, 1, ", Mr. F", 1, 0, ""), (8, 1, 1, ", Mr. G", 1, 0, "")]
    got = {r.passenger_id: tuple(r)[1:] for r in travel_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {5: (3, 3, 0.5), 4: (3, 3, 1.0), 3: (3, 3, 0.5), 2: (2, 1, None), 1: (1, 1, None), 7: (7, 1, None), 8: (8, 1, None)}


def test_no_passengers(spark):
    assert travel_groups(spark.createDataFrame([], SCHEMA)).collect() == []
