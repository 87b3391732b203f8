"""The corpus token rule as Spark column expressions.

A line is lower-cased (locale-independent full case mapping), cut into pieces
at every run of characters other than ``a-z``, ``0-9``, ``.`` and ``-``, and
only the pieces that *entirely* match a word or a number are kept, in order.

One ``regexp_extract_all`` does the cut and the validation at once: a match
must start and end at piece boundaries (the look-behind and look-ahead), so it
covers a whole piece.  This stays inside the JVM and whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that make up a piece; everything else separates pieces.
PIECE_CHARS = "a-z0-9.-"

# A word: 6 to 24 letters or hyphens.
WORD_PATTERN = "[a-z-]{6,24}"

# Numbers under the two rules.  "strict": 4 to 16 digits or dots, or a minus
# sign followed by 3 to 15 of them (the sign counts towards the length).
# "sign_extra": an optional minus sign that does not count, then 4 to 16.
NUMBER_PATTERNS = {
    "strict": "[0-9.]{4,16}|-[0-9.]{3,15}",
    "sign_extra": "-?[0-9.]{4,16}",
}

WORD = "WORD"
NUMBER = "NUMBER"

# Line breaks a line reader accepts.
LINE_BREAK = "\r\n|\r|\n"


def token_pattern(numbers: str = "strict") -> str:
    """Regex matching exactly the valid pieces of a lower-cased line."""
    try:
        number = NUMBER_PATTERNS[numbers]
    except KeyError:
        raise ValueError(f"numbers must be one of {sorted(NUMBER_PATTERNS)}, got {numbers!r}")
    return f"(?<![{PIECE_CHARS}])(?:{WORD_PATTERN}|{number})(?![{PIECE_CHARS}])"


def token_array(line: Column | str, numbers: str = "strict") -> Column:
    """The ordered valid tokens of ``line``; an empty array for null or empty lines."""
    col = F.col(line) if isinstance(line, str) else line
    found = F.regexp_extract_all(F.lower(col), F.lit(token_pattern(numbers)), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def token_kind(token: Column | str) -> Column:
    """``WORD`` or ``NUMBER`` for a valid token, read from its first one or two characters.

    A number starts with a digit or a dot, or with a minus sign followed by
    one; a word starts with a letter or a hyphen followed by a letter or a
    hyphen.  Comparing character codes avoids a regular expression per row.
    """
    col = F.col(token) if isinstance(token, str) else token
    lead = F.when(F.ascii(col) == 45, F.ascii(F.substring(col, 2, 1))).otherwise(F.ascii(col))
    return F.when(lead.between(46, 57), F.lit(NUMBER)).otherwise(F.lit(WORD))


def render_pair(first: Column | str, second: Column | str) -> Column:
    """A pair's key as written in reports: ``first:second``."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(":"),
                    F.col(second) if isinstance(second, str) else second)
