"""Stock and replenishment views: cover, reorder needs, open commitments,
monthly flow, picking throughput and stock when orders failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def days_of_cover(fact_dates: DataFrame, holdings: DataFrame, window_start, window_end,
                  window_days: int) -> DataFrame:
    """Days the stock on hand lasts at the item's average daily sales over a
    window of order dates; NULL when the item sold nothing in it."""
    sold = (fact_dates.where(F.col("order_date").between(F.lit(window_start), F.lit(window_end)))
                      .groupBy("stock_item_id")
                      .agg(F.sum("quantity").cast("long").alias("_sold")))
    units = F.coalesce(F.col("_sold"), F.lit(0)).cast("long")
    return (holdings.select("stock_item_id", "quantity_on_hand")
                    .join(sold, "stock_item_id", "left")
                    .select("stock_item_id", "quantity_on_hand", units.alias("units_sold_90d"),
                            F.when(units > 0, F.col("quantity_on_hand").cast("double")
                                   / (units.cast("double") / F.lit(float(window_days))))
                             .alias("days_of_cover")))


def below_reorder_level(holdings: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Holdings under their reorder level, with the quantity to reach target."""
    names = stock_items.select("stock_item_id", "stock_item_name")
    return (holdings.where(F.col("quantity_on_hand") < F.col("reorder_level"))
                    .join(names, "stock_item_id", "left")
                    .select("stock_item_id", "stock_item_name", "quantity_on_hand",
                            "reorder_level", "target_stock_level",
                            (F.col("target_stock_level") - F.col("quantity_on_hand"))
                            .alias("shortfall_to_target")))


def open_purchase_commitments(purchase_lines: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Outers ordered but not yet received on unfinalized purchase lines, per
    item, with the earliest expected delivery of their purchase orders.

    ``purchase_lines`` are current purchase lines joined to their orders.
    """
    open_lines = purchase_lines.where(~F.col("is_order_line_finalized")
                                      & (F.col("ordered_outers") > F.col("received_outers")))
    per_item = (open_lines.groupBy("stock_item_id")
                          .agg(F.count(F.lit(1)).alias("open_lines"),
                               F.count_distinct("purchase_order_id").alias("open_pos"),
                               F.sum(F.col("ordered_outers") - F.col("received_outers"))
                                .cast("long").alias("outstanding_outers"),
                               F.min("po_expected_delivery_date").alias("earliest_expected")))
    per_outer = stock_items.select("stock_item_id", "quantity_per_outer")
    return (per_item.join(per_outer, "stock_item_id", "left")
                    .select("stock_item_id", "open_lines", "open_pos", "outstanding_outers",
                            (F.col("outstanding_outers") * F.col("quantity_per_outer"))
                            .cast("long").alias("outstanding_units"),
                            "earliest_expected"))


def monthly_flow_by_item(fact_dates: DataFrame, purchase_lines: DataFrame,
                         stock_items: DataFrame) -> DataFrame:
    """Units sold on invoiced lines against units received on purchase lines,
    per item and month.  Each side is reduced to (item, month) before the
    full outer join."""
    sold = (fact_dates.groupBy("stock_item_id", F.trunc("order_date", "month").alias("month"))
                      .agg(F.sum("quantity").cast("long").alias("_sold")))
    received = (purchase_lines.where(F.col("last_receipt_date").isNotNull())
                              .groupBy("stock_item_id",
                                       F.trunc("last_receipt_date", "month").alias("month"))
                              .agg(F.sum("received_outers").cast("long").alias("_outers")))
    per_outer = stock_items.select("stock_item_id", "quantity_per_outer")
    outers = F.coalesce(F.col("_outers"), F.lit(0)).cast("long")
    return (sold.join(received, ["stock_item_id", "month"], "full")
                .join(per_outer, "stock_item_id", "left")
                .select("stock_item_id", "month",
                        F.coalesce(F.col("_sold"), F.lit(0)).cast("long").alias("units_sold"),
                        outers.alias("outers_received"),
                        (outers * F.col("quantity_per_outer")).cast("long")
                        .alias("units_received")))


def picker_daily_lines(sales_orders: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Orders, current lines and units picked per picker and pick day."""
    picked = (sales_orders.where(F.col("picked_by_person_id").isNotNull()
                                 & F.col("picking_completed_when").isNotNull())
                          .select("order_id", "picked_by_person_id",
                                  F.to_date("picking_completed_when").alias("pick_date")))
    per_order = (current_lines.groupBy("order_id")
                              .agg(F.count(F.lit(1)).alias("_lines"),
                                   F.sum("picked_quantity").alias("_units")))
    return (picked.join(per_order, "order_id", "left")
                  .groupBy("picked_by_person_id", "pick_date")
                  .agg(F.count(F.lit(1)).alias("orders_picked"),
                       F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines_picked"),
                       F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units_picked")))


def supplier_lead_time_variability(purchase_lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Spread of actual lead times (order date to last receipt) per supplier:
    mean, sample standard deviation, median and 90th percentile, the
    percentiles interpolated linearly at p*(n-1).  ``percentile`` keeps a
    value->count map per group, so partial aggregation stays small even for
    a supplier with a third of all lines."""
    received = purchase_lines.where(F.col("last_receipt_date").isNotNull()).select(
        "supplier_id", F.datediff("last_receipt_date", "po_order_date").alias("lead_days"))
    stats = (received.groupBy("supplier_id")
                     .agg(F.count(F.lit(1)).alias("receipt_lines"),
                          F.avg("lead_days").alias("mean_lead_days"),
                          F.stddev_samp("lead_days").alias("stddev_lead_days"),
                          F.percentile("lead_days", 0.5).alias("median_lead_days"),
                          F.percentile("lead_days", 0.9).alias("p90_lead_days")))
    names = suppliers.select("supplier_id", "supplier_name")
    return stats.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "receipt_lines", "mean_lead_days",
        F.when(F.col("receipt_lines") > 1, F.col("stddev_lead_days")).alias("stddev_lead_days"),
        F.col("median_lead_days").cast("double").alias("median_lead_days"),
        F.col("p90_lead_days").cast("double").alias("p90_lead_days"))


def item_lead_time_variability(purchase_lines: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Spread of actual lead times (order date to last receipt) per stock item
    and the lines that took longer than the item's planned lead time."""
    received = purchase_lines.where(F.col("last_receipt_date").isNotNull()).select(
        "stock_item_id", F.datediff("last_receipt_date", "po_order_date").alias("lead_days"))
    planned = stock_items.select("stock_item_id", F.col("lead_time_days").alias("planned_lead_days"))
    # Counted per length first, so a busy item meets its plan in few rows.
    lengths = received.groupBy("stock_item_id", "lead_days").agg(F.count(F.lit(1)).alias("_lines")) \
        .join(planned, "stock_item_id", "left")
    over = lengths.groupBy("stock_item_id", "planned_lead_days").agg(
        F.sum(F.when(F.col("lead_days") > F.col("planned_lead_days"), F.col("_lines"))
              .when(F.col("planned_lead_days").isNotNull(), 0)).alias("over_plan_lines"))
    stats = received.groupBy("stock_item_id").agg(
        F.count(F.lit(1)).alias("receipt_lines"), F.avg("lead_days").alias("mean_lead_days"),
        F.stddev_samp("lead_days").alias("_stddev"),
        F.percentile("lead_days", 0.9).cast("double").alias("p90_lead_days"))
    return stats.join(over, "stock_item_id").select(
        "stock_item_id", "planned_lead_days", "receipt_lines", "mean_lead_days",
        F.when(F.col("receipt_lines") > 1, F.col("_stddev")).alias("stddev_lead_days"),
        "p90_lead_days", "over_plan_lines")


def misattributed_purchase_lines(purchase_lines: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Purchase lines ordered from another supplier than the item's own."""
    own = stock_items.select("stock_item_id", F.col("supplier_id").alias("item_supplier_id"))
    return purchase_lines.withColumnRenamed("supplier_id", "order_supplier_id") \
        .join(own, "stock_item_id").where("order_supplier_id != item_supplier_id") \
        .select("purchase_order_line_id", "purchase_order_id", "stock_item_id",
                "order_supplier_id", "item_supplier_id", "ordered_outers", "received_outers")


def supplier_otif_impact(fact: DataFrame, purchase_lines: DataFrame,
                         suppliers: DataFrame) -> DataFrame:
    """Per supplier, the fact lines that failed OTIF on a day when a purchase
    of their item from it was open past its expected date.

    Failed lines are summed per item and day, and overlapping overdue spells
    of an item and supplier are merged, so a day meets one spell per supplier
    at most, however many lines an item has.
    """
    failed = fact.where(~F.col("is_otif")).groupBy(
        "stock_item_id", F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd").alias("day")) \
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_line_value").alias("_value"))
    first = F.greatest("po_order_date", F.date_add("po_expected_delivery_date", 1))
    beyond = F.when(F.col("is_order_line_finalized"), F.col("last_receipt_date")) \
        .otherwise(F.lit("9999-12-31").cast("date"))
    spells = purchase_lines.where("po_expected_delivery_date is not null") \
        .groupBy("stock_item_id", "supplier_id", first.alias("first")) \
        .agg(F.max(beyond).alias("beyond")).where("first < beyond")
    in_order = Window.partitionBy("stock_item_id", "supplier_id").orderBy("first")
    reached = F.max("beyond").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spells = spells.withColumn("_apart", F.coalesce((F.col("first") > reached).cast("int"), F.lit(0))) \
        .withColumn("_spell", F.sum("_apart").over(in_order)) \
        .groupBy("stock_item_id", "supplier_id", "_spell") \
        .agg(F.min("first").alias("first"), F.max("beyond").alias("beyond"))
    hit = failed.join(spells, "stock_item_id").where("day >= first and day < beyond")
    found = hit.groupBy("supplier_id").agg(
        F.sum("_lines").alias("affected_lines"),
        F.count_distinct("stock_item_id").alias("affected_items"),
        F.sum("_value").cast("decimal(28,2)").alias("affected_value"))
    return found.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left") \
        .select("supplier_id", "supplier_name", "affected_lines", "affected_items",
                "affected_value")


def supplier_receipt_timeliness(purchase_lines: DataFrame) -> DataFrame:
    """Received purchase lines per supplier that arrived by the expected
    date, and the average lateness of the others."""
    from shipshape.functions.rates import exact_pct
    lines = purchase_lines.where(F.col("last_receipt_date").isNotNull()
                                 & F.col("po_expected_delivery_date").isNotNull())
    late_by = F.datediff("last_receipt_date", "po_expected_delivery_date")
    g = (lines.groupBy("supplier_id")
              .agg(F.count(F.lit(1)).alias("received_lines"),
                   F.count_if(late_by <= 0).alias("on_time_lines"),
                   F.avg(F.when(late_by > 0, late_by)).alias("mean_days_late")))
    return g.select("supplier_id", "received_lines", "on_time_lines",
                    (F.col("received_lines") - F.col("on_time_lines")).alias("late_lines"),
                    exact_pct("on_time_lines", "received_lines").alias("on_time_pct"),
                    "mean_days_late")


def stock_at_failed_orders(fact_dates: DataFrame, current_lines: DataFrame,
                           purchase_lines: DataFrame, holdings: DataFrame,
                           stock_items: DataFrame) -> DataFrame:
    """Estimated stock on hand of the item at the start of the order date,
    for every fact line that failed OTIF.

    Holdings are only known today, so stock on a past day is rebuilt from
    movements after it: today's quantity plus units picked since (they left
    the shelf) minus units received since (outers times units per outer).
    Movements are reduced to one row per (item, day) and failed lines to
    their distinct (item, order date) probes; a window per item then sums
    all movements on or after each day, so the busiest item's window holds
    at most two rows per calendar day.  Items without holdings give NULL.
    """
    picked = (current_lines.where(F.col("picking_completed_when").isNotNull())
                           .groupBy("stock_item_id",
                                    F.to_date("picking_completed_when").alias("day"))
                           .agg(F.sum("picked_quantity").cast("long").alias("_out")))
    per_outer = stock_items.select("stock_item_id", "quantity_per_outer")
    received = (purchase_lines.where(F.col("last_receipt_date").isNotNull())
                              .join(per_outer, "stock_item_id", "left")
                              .groupBy("stock_item_id", F.col("last_receipt_date").alias("day"))
                              .agg((-F.sum(F.col("received_outers")
                                           * F.coalesce("quantity_per_outer", F.lit(1))))
                                   .cast("long").alias("_out")))
    failed = fact_dates.where(F.col("is_otif") == F.lit(False))
    probes = failed.select("stock_item_id", F.col("order_date").alias("day")).distinct() \
                   .withColumn("_out", F.lit(0).cast("long"))
    events = picked.unionByName(received).unionByName(probes) \
                   .groupBy("stock_item_id", "day").agg(F.sum("_out").alias("_out"))
    since = (F.sum("_out").over(
        Window.partitionBy("stock_item_id").orderBy(F.col("day").desc())
              .rowsBetween(Window.unboundedPreceding, 0)))
    after = events.select("stock_item_id", F.col("day").alias("order_date"),
                          since.alias("_out_since"))
    on_hand = holdings.select("stock_item_id", "quantity_on_hand")
    return (failed.select("order_line_id", "order_id", "stock_item_id", "order_date",
                          "quantity", "picked_quantity", "is_in_full", "is_on_time")
                  .join(after, ["stock_item_id", "order_date"], "left")
                  .join(on_hand, "stock_item_id", "left")
                  .select("order_line_id", "order_id", "stock_item_id", "order_date",
                          "quantity", "picked_quantity", "is_in_full", "is_on_time",
                          "quantity_on_hand",
                          (F.col("quantity_on_hand") + F.col("_out_since")).cast("long")
                          .alias("estimated_stock_on_order_date")))


def supplier_fill_rate(purchase_lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier and month of the purchase order: finalized purchase
    lines, outers ordered and received on them, and the fill rate (received
    over ordered, exact, rounded half up to 2 places; NULL when nothing was
    ordered).  Open lines are left out, since they may still be filled."""
    from shipshape.functions.rates import exact_pct
    final = purchase_lines.where(F.col("is_order_line_finalized"))
    g = (final.groupBy("supplier_id", F.trunc("po_order_date", "month").alias("order_month"))
              .agg(F.count(F.lit(1)).alias("finalized_lines"),
                   F.sum("ordered_outers").cast("long").alias("outers_ordered"),
                   F.sum("received_outers").cast("long").alias("outers_received")))
    names = suppliers.select("supplier_id", "supplier_name")
    return g.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "order_month", "finalized_lines", "outers_ordered",
        "outers_received",
        exact_pct(F.col("outers_received"), F.col("outers_ordered"), precision=7)
        .alias("fill_rate_pct"))
