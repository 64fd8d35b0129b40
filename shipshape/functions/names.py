"""Item-name matching and grouping.

Names are compared ignoring case and trailing blanks but respecting accents
and leading blanks: 'Ab ' and 'aB' are one name, 'café' and 'cafe' are two.
Grouping, joining and de-duplicating by name all go through ``name_key``, a
collated string, so they agree with one another.  A group reports its smallest spelling in binary
order (``min`` of the raw name), which keeps the output deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_key(name="stock_item_name") -> Column:
    """A name as it compares with others, by the rules of Unicode rather than
    by its lower-case form: a final sigma equals any other, a letter equals its
    composed and full-width spellings, and accents count."""
    return F.collate(_c(name), "UNICODE_CI_RTRIM")


def matches_pattern(name, pattern: str) -> Column:
    """Case-insensitive SQL ``LIKE`` ('%' any run, '_' one character)."""
    return _c(name).ilike(pattern)


def matches_all(name, patterns) -> Column:
    """Name matches every pattern in ``patterns`` (case-insensitive)."""
    if isinstance(patterns, str):
        patterns = [patterns]
    cond = F.lit(True)
    for p in patterns:
        cond = cond & matches_pattern(name, p)
    return cond
