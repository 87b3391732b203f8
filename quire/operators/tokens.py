"""Typed tokens and forward pairs of a corpus.

Both operators work line by line with array expressions, so they need no
shuffle: a line's tokens are one array, and a pair at distance ``d`` zips the
array with itself shifted by ``d``.  Distance is counted in valid tokens only,
pairs never cross a line, and kind filters apply after pairing, so numbers keep
their positions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.tokens import NUMBER, WORD, token_array, token_kind

KINDS = (WORD, NUMBER)


def _check_kind(kind: str | None) -> None:
    if kind is not None and kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS} or None, got {kind!r}")


def with_token_array(lines: DataFrame, line_col: str = "line", numbers: str = "strict",
                     out: str = "tokens") -> DataFrame:
    """Add the ordered valid tokens of each line as an array column."""
    return lines.withColumn(out, token_array(line_col, numbers))


def typed_tokens(lines: DataFrame, numbers: str = "strict", kind: str | None = None,
                 keep: Iterable[str] = ("path", "line_no"), line_col: str = "line") -> DataFrame:
    """One row per valid token: ``(*keep, pos, token, kind)``.

    ``pos`` is the 0-based index among the line's valid tokens.  ``numbers``
    picks the number rule (``strict`` or ``sign_extra``); ``kind`` keeps one
    kind only.  Null and empty lines give nothing.
    """
    _check_kind(kind)
    keep = list(keep)
    toks = lines.select(*keep, F.posexplode(token_array(line_col, numbers)).alias("pos", "token"))
    toks = toks.select(*keep, F.col("pos").cast("int").alias("pos"), "token",
                       token_kind("token").alias("kind"))
    if kind is not None:
        toks = toks.filter(F.col("kind") == kind)
    return toks


def token_column(lines: DataFrame, numbers: str = "strict", line_col: str = "line",
                 keep: Iterable[str] = ()) -> DataFrame:
    """Valid tokens without positions: ``(*keep, token)``, the cheapest form for counting."""
    keep = list(keep)
    return lines.select(*keep, F.explode(token_array(line_col, numbers)).alias("token"))


def _shifted_pairs(tokens: Column, distance: Column) -> Column:
    """Array of ``(first_token, second_token)`` structs at the given distance."""
    m = F.greatest(F.size(tokens) - distance, F.lit(0))
    return F.arrays_zip(F.slice(tokens, F.lit(1), m).alias("first_token"),
                        F.slice(tokens, distance + 1, m).alias("second_token"))


def pair_structs(tokens: Column, window: int = 2, unigrams: bool = False) -> Column:
    """All forward pairs of a token array as one array of ``(first_token, second_token)`` structs.

    With ``unigrams`` each token also appears alone as ``(token, null)``
    (``arrays_zip`` pads the empty side with nulls).  One array per line feeds
    a single ``inline``, which keeps the whole expansion in generated code.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    parts = []
    if unigrams:
        parts.append(F.arrays_zip(tokens.alias("first_token"),
                                  F.array().cast("array<string>").alias("second_token")))
    for d in range(1, window + 1):
        parts.append(_shifted_pairs(tokens, F.lit(d)))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def pair_rows(lines: DataFrame, window: int = 2, numbers: str = "strict", line_col: str = "line",
              keep: Iterable[str] = (), min_distance: int = 1, with_pos: bool = False) -> DataFrame:
    """``(*keep, distance, [pos,] first_token, second_token)`` for distances ``min_distance..window``.

    ``min_distance=0`` adds each token paired with itself, i.e. the unigrams,
    which lets one scan feed token and pair counts together.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    keep = list(keep)
    arr = lines.select(*keep, token_array(line_col, numbers).alias("_toks"))
    arr = arr.filter(F.size("_toks") > 0)
    by_distance = arr.select(*keep, "_toks",
                             F.explode(F.sequence(F.lit(min_distance), F.lit(window))).alias("distance"))
    zipped = _shifted_pairs(F.col("_toks"), F.col("distance"))
    if with_pos:
        rows = by_distance.select(*keep, "distance", F.posexplode(zipped).alias("pos", "_p"))
        return rows.select(*keep, F.col("pos").cast("int").alias("pos"),
                           F.col("distance").cast("int").alias("distance"),
                           F.col("_p.first_token").alias("first_token"),
                           F.col("_p.second_token").alias("second_token"))
    rows = by_distance.select(*keep, "distance", F.explode(zipped).alias("_p"))
    return rows.select(*keep, F.col("distance").cast("int").alias("distance"),
                       F.col("_p.first_token").alias("first_token"),
                       F.col("_p.second_token").alias("second_token"))


def forward_pairs(lines: DataFrame, window: int = 2, numbers: str = "strict",
                  first: str | None = None, second: str | None = None,
                  keep: Iterable[str] = ("path", "line_no")) -> DataFrame:
    """Each token with the next ``window`` tokens of its line.

    ``(*keep, pos, distance, first_token, first_kind, second_token, second_kind)``.
    A line with ``m`` tokens gives ``sum(max(m - d, 0))`` rows over ``d``.
    ``first`` and ``second`` optionally keep one kind on each side, after pairing.
    """
    _check_kind(first)
    _check_kind(second)
    keep = list(keep)
    rows = pair_rows(lines, window=window, numbers=numbers, keep=keep, with_pos=True)
    rows = rows.select(*keep, "pos", "distance",
                       "first_token", token_kind("first_token").alias("first_kind"),
                       "second_token", token_kind("second_token").alias("second_kind"))
    if first is not None:
        rows = rows.filter(F.col("first_kind") == first)
    if second is not None:
        rows = rows.filter(F.col("second_kind") == second)
    return rows
