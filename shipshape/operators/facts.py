"""The order-line fulfilment fact.

One row per current order line whose order exists and has a current invoice;
an order with several current invoices repeats its lines once per invoice
(the key audit reports that).  Lines without an invoice are open orders and
stay out.  Both joins use ``order_id``, so one hash partitioning of the order
side serves both, and only the line side is shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions import measures as M
from shipshape.sources.extracts import latest_per_key

FACT_COLUMNS = [
    "order_line_id", "order_id", "customer_id", "stock_item_id", "salesperson_person_id",
    "picked_by_person_id", "order_date_key", "expected_delivery_date_key", "quantity",
    "picked_quantity", "unit_price", "total_line_value", "is_in_full", "is_on_time",
    "is_otif", "days_late", "backorder_quantity",
]


def scored_lines(order_lines: DataFrame, sales_orders: DataFrame, invoices: DataFrame,
                 reduce_versions: bool = True) -> DataFrame:
    """Join current lines to their order and current invoice and score them.

    Returns the fact columns before narrowing (``total_line_value`` is the
    exact product) plus ``order_date``, ``expected_delivery_date`` and
    ``confirmed_delivery_time`` for jobs that need the dates themselves.
    """
    lines = latest_per_key(order_lines, "order_line_id") if reduce_versions else order_lines
    invs = latest_per_key(invoices, "invoice_id") if reduce_versions else invoices
    lines = lines.select("order_line_id", "order_id", "stock_item_id", "quantity",
                         "picked_quantity", "unit_price")
    orders = sales_orders.select("order_id", "customer_id", "salesperson_person_id",
                                 "picked_by_person_id", "order_date",
                                 "expected_delivery_date")
    invs = invs.select("order_id", "confirmed_delivery_time")
    # Lines meet orders first: when the caller has already narrowed the lines
    # (say, to one product family) both joins stay small; on the full fact
    # all three sides shuffle once on order_id either way.
    joined = lines.join(orders, "order_id", "inner").join(invs, "order_id", "inner")
    return joined.select(
        "order_line_id", "order_id", "customer_id", "stock_item_id",
        "salesperson_person_id", "picked_by_person_id",
        M.date_key("order_date").alias("order_date_key"),
        M.date_key("expected_delivery_date").alias("expected_delivery_date_key"),
        "quantity", "picked_quantity", "unit_price",
        M.total_line_value().alias("total_line_value"),
        M.is_in_full().alias("is_in_full"),
        M.is_on_time().alias("is_on_time"),
        M.is_otif().alias("is_otif"),
        M.days_late().alias("days_late"),
        M.backorder_quantity().alias("backorder_quantity"),
        "order_date", "expected_delivery_date", "confirmed_delivery_time",
    )


def narrow_fact(scored: DataFrame) -> DataFrame:
    """Cast scored lines to the fact's declared columns and types.

    ``total_line_value`` narrows to ``decimal(18,2)``; under ANSI mode a value
    that does not fit raises instead of turning NULL.
    """
    return scored.select(*[
        F.col("total_line_value").cast("decimal(18,2)").alias("total_line_value")
        if c == "total_line_value" else F.col(c) for c in FACT_COLUMNS])


def fact_orders(order_lines: DataFrame, sales_orders: DataFrame, invoices: DataFrame,
                reduce_versions: bool = True) -> DataFrame:
    """The fact, 17 columns, from raw (or already current) extracts."""
    return narrow_fact(scored_lines(order_lines, sales_orders, invoices, reduce_versions))


def fact_with_dates(order_lines: DataFrame, sales_orders: DataFrame,
                    invoices: DataFrame) -> DataFrame:
    """Fact columns plus ``order_date``, ``expected_delivery_date`` and
    ``confirmed_delivery_time``, for jobs that work on the dates themselves."""
    scored = scored_lines(order_lines, sales_orders, invoices)
    extra = ["order_date", "expected_delivery_date", "confirmed_delivery_time"]
    return scored.select(*[
        F.col("total_line_value").cast("decimal(18,2)").alias("total_line_value")
        if c == "total_line_value" else F.col(c) for c in FACT_COLUMNS + extra])
