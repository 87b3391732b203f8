"""Column expressions for imputation and imputed aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FILL = 23.0


def imputed(col: Column | str, fill: float = DEFAULT_FILL) -> Column:
    """``col`` with null and NaN replaced by ``fill``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(float(fill))), F.lit(float(fill)))


def imputed_median(col: Column | str, fill: float = DEFAULT_FILL) -> Column:
    """Exact median of ``col`` after imputing null and NaN with ``fill``.

    A reusable aggregate for ``groupBy(...).agg(...)``: an even count averages
    the two middle values.  It runs as Spark's built-in percentile aggregate,
    which keeps one count per distinct value and merges partial buffers, so it
    suits columns with a bounded number of distinct values such as ages.  For
    unbounded value sets use ``quire.operators.tabular.exact_median``.
    """
    return F.median(imputed(col, fill))


def finite(col: Column | str) -> Column:
    """``col`` with NaN turned into null, so that aggregates skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def female_flag(sex: Column | str) -> Column:
    """1.0 when the trimmed, lower-cased spelling starts with ``f``, else 0.0."""
    c = F.col(sex) if isinstance(sex, str) else sex
    return F.when(F.lower(F.trim(c)).startswith("f"), F.lit(1.0)).otherwise(F.lit(0.0))


def normalised_sex(sex: Column | str) -> Column:
    """Trimmed, lower-cased sex, with the one-letter forms spelled out; null stays null."""
    c = F.lower(F.trim(F.col(sex) if isinstance(sex, str) else sex))
    return (F.when(c == "m", F.lit("male"))
             .when(c == "f", F.lit("female"))
             .otherwise(c))
