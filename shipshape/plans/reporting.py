"""OTIF reporting jobs along the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import reporting as R
from shipshape.operators.facts import fact_with_dates
from shipshape.operators.failure_risk import otif_failure_risk as failure_risk
from shipshape.operators.restatement import otif_restatement_history as restatement_history
from shipshape.plans import common as C


def otif_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """OTIF rates and totals by order year, customer category, size and picker."""
    src = C.sources(spark, source_dir)
    return R.otif_scorecard(C.fact(src), C.customers_dim(src), C.items_dim(src),
                            C.people_dim(src))


def otif_by_size(spark: SparkSession, source_dir: str,
                 family: str = C.FAMILY_PATTERN) -> DataFrame:
    """OTIF rate per size within a product family."""
    src = C.sources(spark, source_dir)
    return R.otif_by_size(C.family_fact(src, family), src.raw("stock_items"), family)


def otif_outliers(spark: SparkSession, source_dir: str, family: str = C.FAMILY_PATTERN,
                  min_gap_pct: float = 25.0) -> DataFrame:
    """Sizes of a family whose OTIF lies ``min_gap_pct`` points below the median size."""
    return R.otif_outliers(otif_by_size(spark, source_dir, family), min_gap_pct)


def otif_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """OTIF by order month with quarter, year and grand-total subtotals."""
    return R.otif_calendar_rollup(C.fact(C.sources(spark, source_dir)))


def order_fulfilment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoiced order: lines, short lines, value and the shared delivery result."""
    return R.order_fulfilment_summary(C.fact(C.sources(spark, source_dir)))


def days_late_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed fact lines and orders per whole days late."""
    return R.days_late_distribution(C.fact(C.sources(spark, source_dir)))


def rolling_otif_by_item(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Trailing ``days``-day OTIF per item for each order date."""
    return R.rolling_otif_by_item(C.fact_dates(C.sources(spark, source_dir)), days)


def salesperson_monthly_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salespeople ranked by invoiced line value within each order month."""
    src = C.sources(spark, source_dir)
    return R.salesperson_monthly_ranking(C.fact_dates(src), src.raw("people"))


def worst_customers_by_otif(spark: SparkSession, source_dir: str, min_lines: int = 50,
                            top: int = 20) -> DataFrame:
    """The ``top`` customers with the lowest OTIF among those with ``min_lines`` lines."""
    src = C.sources(spark, source_dir)
    return R.worst_customers_by_otif(C.fact(src), src.raw("customers"), min_lines, top)


def backorder_value_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and value left unpicked per item."""
    src = C.sources(spark, source_dir)
    return R.backorder_value_by_item(C.fact(src), src.raw("stock_items"))


def abc_item_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items classed A, B or C by their cumulative share of invoiced value."""
    C.ensure_checkpoint_dir(spark)
    return R.abc_item_classification(C.fact(C.sources(spark, source_dir)))


def sales_by_buying_group_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced value, lines and customers per buying group and order month."""
    src = C.sources(spark, source_dir)
    return R.sales_by_buying_group_month(C.fact_dates(src), C.customers_dim(src))


def otif_restatement_history(spark: SparkSession, source_dir: str, first: str = "2013-02-01",
                             last: str = "2016-09-01") -> DataFrame:
    """OTIF of each order month as it was known at each later month start."""
    src = C.sources(spark, source_dir)
    return restatement_history(src.raw("order_lines"), src.raw("sales_orders"), src.raw("invoices"),
                               first, last)


def otif_failure_risk(spark: SparkSession, source_dir: str, since: str = "2016-01-01") -> DataFrame:
    """Probability of an OTIF failure for every line of the orders placed from
    ``since`` on, learnt from what was known the day before."""
    src = C.sources(spark, source_dir)
    start = F.lit(since).cast("timestamp_ntz")
    past = fact_with_dates(*[src.raw(t).where(F.col("last_edited_when") < start)
                             for t in ("order_lines", "sales_orders", "invoices")]) \
        .where((F.col("order_date") < F.lit(since).cast("date")) & F.col("is_otif").isNotNull())
    orders = src.raw("sales_orders").where(F.col("order_date") >= F.lit(since).cast("date")) \
        .select("order_id", "order_date", "expected_delivery_date")
    lines = src.current("order_lines") \
        .select("order_line_id", "order_id", "stock_item_id").join(orders, "order_id")
    return failure_risk(past, lines)
