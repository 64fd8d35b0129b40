"""Calendar parts that Spark has no single built-in for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def week_of_year_sunday(d) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday.

    This is not the ISO week of ``weekofyear``: 2000-12-31 is week 54 here.
    """
    d = _c(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))  # 1 = Sunday
    return (F.call_function("div", F.dayofyear(d) + jan1_weekday - 2, F.lit(7)) + 1).cast("int")


def month_start(d) -> Column:
    """First day of the date's month."""
    return F.trunc(_c(d), "month")
