"""Line-level fulfilment measures.

Quantities belong to the order line; the expected date belongs to the order
and the delivery time to the invoice, so all lines of one order and invoice
share on-time, OTIF and lateness.  An unconfirmed delivery (no delivery time)
leaves on-time, OTIF and lateness unknown (NULL) -- even for a short line,
because "short" alone does not make the order late.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def delivery_date(confirmed_delivery_time="confirmed_delivery_time") -> Column:
    """Calendar day of the confirmed delivery time (time of day dropped).

    Comparing the raw time with a date would count a delivery during the due
    day as late.
    """
    return F.to_date(_c(confirmed_delivery_time))


def date_key(d) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def total_line_value(quantity="quantity", unit_price="unit_price") -> Column:
    """Ordered quantity times unit price, without tax, as the exact product."""
    return _c(quantity) * _c(unit_price)


def is_in_full(quantity="quantity", picked_quantity="picked_quantity") -> Column:
    """Picked at least what was ordered; over-picking counts as in full."""
    return F.coalesce(_c(picked_quantity) >= _c(quantity), F.lit(False))


def is_on_time(confirmed_delivery_time="confirmed_delivery_time",
               expected_delivery_date="expected_delivery_date") -> Column:
    """Delivered on or before the expected day; NULL while unconfirmed."""
    d = delivery_date(confirmed_delivery_time)
    return F.when(d.isNotNull(), F.coalesce(d <= _c(expected_delivery_date), F.lit(False)))


def is_otif(quantity="quantity", picked_quantity="picked_quantity",
            confirmed_delivery_time="confirmed_delivery_time",
            expected_delivery_date="expected_delivery_date") -> Column:
    """In full and on time; NULL while unconfirmed, even when short.

    A bare ``in_full & on_time`` would give FALSE for a short unconfirmed line
    (``false AND NULL`` is false), hence the explicit guard.
    """
    d = delivery_date(confirmed_delivery_time)
    return F.when(d.isNotNull(),
                  is_in_full(quantity, picked_quantity)
                  & is_on_time(confirmed_delivery_time, expected_delivery_date))


def days_late(confirmed_delivery_time="confirmed_delivery_time",
              expected_delivery_date="expected_delivery_date") -> Column:
    """Whole calendar days after the expected date; 0 if early; NULL if
    unconfirmed (``greatest(NULL, 0)`` would give 0, hence the guard)."""
    d = delivery_date(confirmed_delivery_time)
    return F.when(d.isNotNull(),
                  F.greatest(F.datediff(d, _c(expected_delivery_date)), F.lit(0)))


def backorder_quantity(quantity="quantity", picked_quantity="picked_quantity") -> Column:
    """Units ordered but not picked, never below zero."""
    return F.greatest(_c(quantity) - _c(picked_quantity), F.lit(0))
