"""Stock, replenishment and supplier jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import demand as D
from shipshape.operators import inventory as I
from shipshape.operators import replenishment as R
from shipshape.operators import stock_ledger as L
from shipshape.operators.analysis import current_purchase_lines
from shipshape.plans import common as C

# First and last order date of the data: windows "over the last N days" end here.
DATA_START = "2013-01-01"
DATA_END = "2016-05-31"


def _purchase_lines(src):
    return current_purchase_lines(src.raw("purchase_order_lines"), src.raw("purchase_orders"))


def days_of_cover(spark: SparkSession, source_dir: str, end: str = DATA_END,
                  window_days: int = 90) -> DataFrame:
    """Days each holding lasts at the item's average daily sales over the last ``window_days``."""
    src = C.sources(spark, source_dir)
    last = dt.date.fromisoformat(end)
    first = last - dt.timedelta(days=window_days - 1)
    return I.days_of_cover(C.fact_dates(src), src.raw("stock_item_holdings"), first, last,
                           window_days)


def below_reorder_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdings under their reorder level, with the quantity to reach target."""
    src = C.sources(spark, source_dir)
    return I.below_reorder_level(src.raw("stock_item_holdings"), src.raw("stock_items"))


def open_purchase_commitments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outers ordered but not received on unfinalized purchase lines, per item."""
    src = C.sources(spark, source_dir)
    return I.open_purchase_commitments(_purchase_lines(src), src.raw("stock_items"))


def monthly_flow_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold against units received per item and month."""
    src = C.sources(spark, source_dir)
    return I.monthly_flow_by_item(C.fact_dates(src), _purchase_lines(src), src.raw("stock_items"))


def picker_daily_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, current lines and units picked per picker and day."""
    src = C.sources(spark, source_dir)
    return I.picker_daily_lines(src.raw("sales_orders"), src.current("order_lines"))


def supplier_lead_time_variability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, spread, median and 90th percentile of purchase lead times per supplier."""
    src = C.sources(spark, source_dir)
    return I.supplier_lead_time_variability(_purchase_lines(src), src.raw("suppliers"))


def item_lead_time_variability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of purchase lead times per stock item against its planned lead time."""
    src = C.sources(spark, source_dir)
    return I.item_lead_time_variability(_purchase_lines(src), src.raw("stock_items"))


def misattributed_purchase_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase lines whose order went to a supplier that doesn't supply the item."""
    src = C.sources(spark, source_dir)
    return I.misattributed_purchase_lines(_purchase_lines(src), src.raw("stock_items"))


def supplier_otif_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed order lines per supplier with an overdue purchase of their item."""
    src = C.sources(spark, source_dir)
    return I.supplier_otif_impact(C.fact(src), _purchase_lines(src), src.raw("suppliers"))


def supplier_receipt_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Received purchase lines on time per supplier, and how late the others were."""
    return I.supplier_receipt_timeliness(_purchase_lines(C.sources(spark, source_dir)))


def stock_at_failed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated stock of the item on the order date of each line that
    failed OTIF, rebuilt from today's holdings and later movements."""
    src = C.sources(spark, source_dir)
    return I.stock_at_failed_orders(C.fact_dates(src), src.current("order_lines"),
                                    _purchase_lines(src), src.raw("stock_item_holdings"),
                                    src.raw("stock_items"))


def weekly_demand_forecast(spark: SparkSession, source_dir: str,
                           lookback: int = 4) -> DataFrame:
    """Trailing-average weekly demand forecast per item against actuals."""
    from shipshape.operators.forecast import moving_average_forecast, weekly_demand
    return moving_average_forecast(weekly_demand(C.fact_dates(C.sources(spark, source_dir))),
                                   lookback)


def supplier_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outers received against ordered on finalized purchase lines, per
    supplier and purchase-order month."""
    src = C.sources(spark, source_dir)
    return I.supplier_fill_rate(_purchase_lines(src), src.raw("suppliers"))


def stock_depletion_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every item's stock month by month and its days out of stock, from the
    movement ledger.  ``unbalanced_holdings`` reports the items whose ledger
    doesn't add up to the stock on hand."""
    src = C.sources(spark, source_dir)
    return L.stock_depletion_history(L.daily_changes(src.raw("stock_movements")),
                                     src.raw("stock_item_holdings"), DATA_START,
                                     DATA_END[:8] + "01")


def unbalanced_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose stock movements don't add up to the quantity on hand."""
    src = C.sources(spark, source_dir)
    return L.unbalanced_holdings(L.daily_changes(src.raw("stock_movements")),
                                 src.raw("stock_item_holdings"))


def otif_failure_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed order lines per item: late, out of stock, or short-picked from stock."""
    src = C.sources(spark, source_dir)
    return L.otif_failure_causes(C.fact_dates(src), L.daily_changes(src.raw("stock_movements")),
                                 src.raw("stock_item_holdings"))


def backorder_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which backordered lines can ship from current stock, oldest order first."""
    src = C.sources(spark, source_dir)
    return L.backorder_allocation(src.current("order_lines"), src.raw("sales_orders"),
                                  src.raw("stock_item_holdings"))


def demand_after_failure(spark: SparkSession, source_dir: str, within_days: int = 90) -> DataFrame:
    """How often customers reorder an item after failed and after good lines."""
    last = dt.date.fromisoformat(DATA_END) - dt.timedelta(days=within_days)
    return D.demand_after_failure(C.fact_dates(C.sources(spark, source_dir)), last.isoformat(),
                                  within_days)


def reorder_point_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reorder levels against the demand that arises during the lead time."""
    src = C.sources(spark, source_dir)
    return D.reorder_point_review(C.fact_dates(src), src.raw("stock_items"),
                                  src.raw("stock_item_holdings"), DATA_START, DATA_END)


def stock_ageing(spark: SparkSession, source_dir: str, today: str = DATA_END) -> DataFrame:
    """Age of each item's stock on hand, and the value of stock older than a year."""
    src = C.sources(spark, source_dir)
    return L.stock_ageing(L.daily_changes(src.raw("stock_movements")),
                          src.raw("stock_item_holdings"), today)


def stock_issue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and items whose picked units differ from those booked out of stock."""
    src = C.sources(spark, source_dir)
    return L.stock_issue_reconciliation(src.current("order_lines"), src.raw("stock_movements"))


def supplier_purchase_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """What to buy from each supplier now, in whole outers."""
    src = C.sources(spark, source_dir)
    orders = src.raw("purchase_orders").select("purchase_order_id").distinct()
    return R.supplier_purchase_plan(
        src.raw("stock_item_holdings"), src.raw("stock_items"),
        src.current("purchase_order_lines").join(orders, "purchase_order_id", "left_semi"),
        src.current("order_lines"), src.raw("sales_orders"), src.raw("suppliers"))


def replenishment_replay(spark: SparkSession, source_dir: str, start: str = DATA_START,
                         end: str = DATA_END) -> DataFrame:
    """Would each item's reorder settings have kept it in stock?"""
    src = C.sources(spark, source_dir)
    day = F.datediff("order_date", F.lit(start).cast("date"))
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    demand = C.fact_dates(src).where(F.col("quantity") > 0) \
        .groupBy("stock_item_id", day.alias("day")).agg(F.sum("quantity").alias("units")) \
        .where(F.col("day").between(0, days - 1))
    return R.replenishment_replay(demand, src.raw("stock_item_holdings"), src.raw("stock_items"), days)
