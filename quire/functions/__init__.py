"""Column expressions shared by the operators."""

from quire.functions.stats import DEFAULT_FILL, finite, imputed, imputed_median
from quire.functions.tokens import (LINE_BREAK, NUMBER, WORD, render_pair, token_array,
                                    token_kind, token_pattern)

__all__ = [
    "DEFAULT_FILL", "LINE_BREAK", "NUMBER", "WORD", "finite", "imputed",
    "imputed_median", "render_pair", "token_array", "token_kind", "token_pattern",
]
