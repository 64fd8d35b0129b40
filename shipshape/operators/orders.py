"""Order lifecycle around the fact: what loaded, what is still open, what is
waiting for a delivery confirmation, and which confirmations came late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.rates import exact_pct
from shipshape.sources.extracts import latest_per_key


def _invoice_summary(current_invoices: DataFrame) -> DataFrame:
    """Per order: current invoices and how many of them are unconfirmed."""
    return (current_invoices.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("_invoices"),
                 F.count_if(F.col("confirmed_delivery_time").isNull()).alias("_unconfirmed")))


def load_reconciliation(order_lines: DataFrame, sales_orders: DataFrame,
                        invoices: DataFrame) -> DataFrame:
    """One row reconciling current source lines with loaded fact rows.

    Each current line meets its order's invoice summary once (a left join on
    ``order_id``), so a single aggregation yields every figure: a line loads
    once per current invoice of an existing order, and its fact rows are
    unconfirmed once per unconfirmed invoice.
    """
    lines = latest_per_key(order_lines, "order_line_id").select("order_line_id", "order_id")
    header = (sales_orders.select("order_id")
              .join(_invoice_summary(latest_per_key(invoices, "invoice_id")), "order_id"))
    per_line = lines.join(header, "order_id", "left")
    totals = per_line.agg(
        F.count(F.lit(1)).alias("source_lines"),
        F.coalesce(F.sum("_invoices"), F.lit(0)).cast("long").alias("loaded_lines"),
        F.count_if(F.col("_invoices").isNull()).alias("uninvoiced_lines"),
        F.coalesce(F.sum("_unconfirmed"), F.lit(0)).cast("long").alias("unconfirmed_lines"),
        F.count_distinct(F.when(F.col("_unconfirmed") > 0, F.col("order_id")))
         .alias("unconfirmed_orders"))
    return totals.select("source_lines", "loaded_lines", "uninvoiced_lines",
                         exact_pct("loaded_lines", "source_lines").alias("loaded_pct"),
                         "unconfirmed_lines", "unconfirmed_orders")


def uninvoiced_open_orders(order_lines: DataFrame, sales_orders: DataFrame,
                           invoices: DataFrame) -> DataFrame:
    """Orders with current lines but no current invoice: the open orders the
    fact leaves out, with their line count and value."""
    lines = latest_per_key(order_lines, "order_line_id")
    per_order = (lines.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.sum(F.col("quantity") * F.col("unit_price")).alias("_value")))
    invoiced = latest_per_key(invoices, "invoice_id").select("order_id")
    return (sales_orders.select("order_id", "customer_id", "order_date")
            .join(per_order, "order_id", "inner")
            .join(invoiced, "order_id", "left_anti")
            .select("order_id", "customer_id", "order_date", "line_count",
                    F.col("_value").cast("decimal(28,2)").alias("order_value")))


def unconfirmed_deliveries(order_lines: DataFrame, sales_orders: DataFrame,
                           invoices: DataFrame) -> DataFrame:
    """Current invoices of existing orders still lacking a delivery time."""
    pending = (latest_per_key(invoices, "invoice_id")
               .where(F.col("confirmed_delivery_time").isNull())
               .select("invoice_id", "order_id", "customer_id", "invoice_date"))
    lines_per_order = (latest_per_key(order_lines, "order_line_id")
                       .groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines")))
    return (pending.join(sales_orders.select("order_id", "expected_delivery_date"), "order_id")
            .join(lines_per_order, "order_id", "left")
            .select("invoice_id", "order_id", "customer_id", "invoice_date",
                    "expected_delivery_date",
                    F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("line_count")))


def late_confirmations(invoices: DataFrame) -> DataFrame:
    """Invoices whose current version is confirmed while an earlier version
    was not: ``invoice_id, order_id, first_seen, confirmed_at``.

    A version without a delivery time can never tie the current version's
    edit time (equal edit times mean identical rows), so any unconfirmed
    version is an earlier one.
    """
    per_invoice = invoices.groupBy("invoice_id").agg(
        F.max_by(F.struct("order_id", "confirmed_delivery_time"), "last_edited_when")
         .alias("_current"),
        F.min("last_edited_when").alias("first_seen"),
        F.count_if(F.col("confirmed_delivery_time").isNull()).alias("_unconfirmed_versions"))
    return (per_invoice
            .where(F.col("_current.confirmed_delivery_time").isNotNull()
                   & (F.col("_unconfirmed_versions") > 0))
            .select("invoice_id", F.col("_current.order_id").alias("order_id"), "first_seen",
                    F.col("_current.confirmed_delivery_time").alias("confirmed_at")))


def late_confirmation_impact(invoices: DataFrame, sales_orders: DataFrame,
                             fact: DataFrame) -> DataFrame:
    """Late confirmations with the fact lines they rescored and whether the
    delivery turned out on time (NULL when the order is unknown)."""
    fact_lines = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("_fact_lines"))
    orders = sales_orders.select("order_id", "expected_delivery_date")
    return (late_confirmations(invoices)
            .join(fact_lines, "order_id", "left")
            .join(orders, "order_id", "left")
            .select("invoice_id", "order_id", "first_seen", "confirmed_at",
                    F.coalesce(F.col("_fact_lines"), F.lit(0)).cast("long").alias("fact_lines"),
                    F.when(F.col("expected_delivery_date").isNotNull(),
                           F.to_date("confirmed_at") <= F.col("expected_delivery_date"))
                     .alias("is_on_time")))
