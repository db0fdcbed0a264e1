"""Ratios, shares, growth and rounding.

Division never raises: a zero or null divisor gives NULL.  Rounding is half to
even on the decimal digit, computed as ``rint(x * 10^n) / 10^n`` (so 3.125 gives
3.12 and -3.125 gives -3.12), and ``+ 0.0`` turns a negative zero into zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_even(x, digits: int) -> Column:
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def share_pct(part, whole, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half to even; NULL when ``whole`` is 0."""
    return round_half_even(ratio(_col(part) * F.lit(100), whole), digits)


def growth_pct(current, previous, digits: int = 2) -> Column:
    """``100 * (current / previous - 1)`` from unrounded values, rounded half to even."""
    return round_half_even(F.lit(100.0) * (ratio(current, previous) - F.lit(1.0)), digits)


# The same rules as SQL text, for large expressions built in one piece
# (one call into Spark instead of one per sub-expression).


def ratio_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(CAST(({numerator}) AS DOUBLE), CAST(({denominator}) AS DOUBLE))"


def round_half_even_sql(x: str, digits: int) -> str:
    scale = repr(float(10**digits))
    return f"(rint(({x}) * {scale}D) / {scale}D + 0.0D)"


def growth_pct_sql(current: str, previous: str, digits: int = 2) -> str:
    return round_half_even_sql(f"100.0D * ({ratio_sql(current, previous)} - 1.0D)", digits)
