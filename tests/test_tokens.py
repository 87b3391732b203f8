"""The token rule under both number rules, on hand-sized lines."""

from __future__ import annotations

import pytest

from quire.operators.tokens import forward_pairs, typed_tokens

CASES = [
    ("Census CENSUS", ["census", "census"]),
    ("census.", []),
    ("short", []),
    ("-----", []),
    ("201", []),
    ("1990s", []),
    ("1990-1995", []),
    ("1,000,000", []),
    ("well-known", ["well-known"]),
    ("------", ["------"]),
    ("2011", ["2011"]),
    ("2011.", ["2011."]),
    ("....", ["...."]),
    ("10.0.0.1", ["10.0.0.1"]),
    ("-1234", ["-1234"]),
    ("a" * 24, ["a" * 24]),
    ("a" * 25, []),
    ("1" * 16, ["1" * 16]),
    ("1" * 17, []),
    ("formula_12", ["formula"]),
    ("nation's", ["nation"]),
    ("Zürichsee", ["richsee"]),
    ("İstanbul", ["stanbul"]),
    ("", []),
    (None, []),
]


def _tokens(spark, lines, numbers="strict"):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, line string")
    rows = typed_tokens(df, numbers=numbers, keep=["line_no"]).orderBy("line_no", "pos").collect()
    out = {i: [] for i in range(len(lines))}
    for r in rows:
        out[r.line_no].append((r.token, r.kind))
    return out


def test_strict_rule(spark):
    got = _tokens(spark, [c[0] for c in CASES])
    for i, (line, expected) in enumerate(CASES):
        assert [t for t, _ in got[i]] == expected, line


def test_kinds(spark):
    got = _tokens(spark, ["well-known 2011. ------ -1234 ...."])
    assert got[0] == [("well-known", "WORD"), ("2011.", "NUMBER"), ("------", "WORD"),
                      ("-1234", "NUMBER"), ("....", "NUMBER")]


@pytest.mark.parametrize("numbers,short,long", [("strict", ["-123"], []), ("sign_extra", [], ["-" + "1" * 16])])
def test_number_rules_disagree_on_the_sign(spark, numbers, short, long):
    got = _tokens(spark, ["-123", "-" + "1" * 16], numbers=numbers)
    assert [t for t, _ in got[0]] == short
    assert [t for t, _ in got[1]] == long


def test_positions_count_valid_tokens_only(spark):
    df = spark.createDataFrame([("p", 1, "before 1999, x 2000 afterwards")], "path string, line_no int, line string")
    rows = forward_pairs(df, window=2).orderBy("pos", "distance").collect()
    got = [(r.pos, r.distance, r.first_token, r.second_token) for r in rows]
    assert got == [(0, 1, "before", "1999"), (0, 2, "before", "2000"), (1, 1, "1999", "2000"),
                   (1, 2, "1999", "afterwards"), (2, 1, "2000", "afterwards")]


def test_window_must_be_positive(spark):
    df = spark.createDataFrame([("p", 1, "census counted")], "path string, line_no int, line string")
    with pytest.raises(ValueError):
        forward_pairs(df, window=0)
