"""Exact percentages.

Rates are reported as ``decimal(5,2)`` rounded half away from zero.  Integer
arithmetic gives the exact hundredths: ``(20000*n + d) div (2*d)`` equals
``round_half_up(10000*n/d)`` for n >= 0 and d > 0.  A double would round 201
of 20,000 to 1.0, and a decimal division rounds once at its own scale before
the final rounding, which can lift a value sitting just below a half.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hundredths_to_pct(hundredths: Column, precision: int = 5) -> Column:
    """Turn an integer count of hundredths into ``decimal(precision,2)``."""
    return (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(
        f"decimal({precision},2)")


def exact_hundredths(numerator, denominator) -> Column:
    """``round_half_up(10000 * numerator / denominator)`` as a long.

    NULL when the numerator is NULL or the denominator is not positive.
    """
    n = _c(numerator).cast("long")
    d = _c(denominator).cast("long")
    quotient = F.call_function("div", n * 20000 + d, d * 2)
    return F.when((d > 0) & n.isNotNull(), quotient)


def exact_pct(numerator, denominator, precision: int = 5) -> Column:
    """``100 * numerator / denominator`` as ``decimal(precision,2)``, rounded
    half up; NULL when the numerator is NULL (every flag unknown) or the
    denominator is not positive."""
    return hundredths_to_pct(exact_hundredths(numerator, denominator), precision)
