"""Root-cause analyses of a product family with poor OTIF.

The family is a case-insensitive ``LIKE`` pattern on the item name.  Several
analyses group by item *name* (so items sharing a name merge); names compare
ignoring case and trailing blanks, and each group reports its smallest
spelling.  Family filters apply to the small item table first, so the large
sides only ever meet the few matching item ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions.names import matches_all, matches_pattern, name_key
from shipshape.functions.rates import exact_pct
from shipshape.sources.extracts import latest_per_key


def family_items(items: DataFrame, pattern) -> DataFrame:
    """Items whose name matches the pattern (or all of a list of patterns),
    with their name key."""
    cond = matches_all("stock_item_name", pattern) if not isinstance(pattern, str) \
        else matches_pattern("stock_item_name", pattern)
    return items.where(cond).withColumn("_name_key", name_key("stock_item_name"))


def current_purchase_lines(po_lines: DataFrame, purchase_orders: DataFrame,
                           reduce_versions: bool = True, items: DataFrame | None = None
                           ) -> DataFrame:
    """Latest version of each purchase order line whose purchase order exists,
    with the order's supplier, order date and expected delivery date.  With
    ``items`` only their lines go on to meet the purchase orders."""
    lines = latest_per_key(po_lines, "purchase_order_line_id") if reduce_versions else po_lines
    if items is not None:
        lines = lines.join(items.select("stock_item_id"), "stock_item_id", "left_semi")
    pos = purchase_orders.select(
        "purchase_order_id", "supplier_id", F.col("order_date").alias("po_order_date"),
        F.col("expected_delivery_date").alias("po_expected_delivery_date"))
    return lines.join(pos, "purchase_order_id", "inner")


def otif_rate(otif_lines, known_lines, all_lines):
    """OTIF rate over all lines, NULL when no line has a known outcome."""
    return exact_pct(F.when(known_lines > 0, otif_lines), all_lines)


def otif_by_item(fact: DataFrame, items: DataFrame, pattern: str) -> DataFrame:
    """Per (item name, lead time) of the family: lines, quantity, quantity on
    lines that failed OTIF, and the OTIF rate.

    ``total_orders`` counts lines (the name is historical).  The rate divides
    OTIF lines by *all* lines, unconfirmed ones included; an averaged flag
    would drop them and overstate the rate.  Unconfirmed lines add nothing to
    ``quantity_on_late_orders``.  Worst first, unknown rates before all.
    """
    fam = family_items(items, pattern).select("stock_item_id", "stock_item_name",
                                              "lead_time_days", "_name_key")
    f = fact.select("stock_item_id", "quantity", "is_otif")
    grouped = (f.join(fam, "stock_item_id", "inner")
                .groupBy("_name_key", "lead_time_days")
                .agg(F.min("stock_item_name").alias("stock_item_name"),
                     F.count(F.lit(1)).alias("total_orders"),
                     F.sum("quantity").alias("total_quantity"),
                     F.sum(F.when(F.col("is_otif") == F.lit(False), F.col("quantity"))
                            .otherwise(0)).alias("quantity_on_late_orders"),
                     F.count_if(F.col("is_otif")).alias("_otif"),
                     F.count("is_otif").alias("_known")))
    spelling = F.min("stock_item_name").over(Window.partitionBy("_name_key"))
    return (grouped.select(
                spelling.alias("stock_item_name"), "lead_time_days", "total_orders",
                F.col("total_quantity").cast("long").alias("total_quantity"),
                F.col("quantity_on_late_orders").cast("long").alias("quantity_on_late_orders"),
                otif_rate(F.col("_otif"), F.col("_known"), F.col("total_orders"))
                .alias("otif_pct"), "_name_key")
            .orderBy(F.col("otif_pct").asc_nulls_first(), "_name_key", "lead_time_days")
            .drop("_name_key"))


def purchase_shortfall(po_lines: DataFrame, purchase_orders: DataFrame, items: DataFrame,
                       patterns, tolerance: int = 1) -> DataFrame:
    """Purchase lines of matching items received more than ``tolerance``
    outers short, per item name.

    A shortfall of exactly ``tolerance`` is left out.  ``is_finalized`` is 1
    when any kept line is finalized.
    """
    fam = family_items(items, patterns).select("stock_item_id", "stock_item_name", "_name_key")
    lines = current_purchase_lines(po_lines, purchase_orders, items=fam)
    kept = (lines.where((F.col("ordered_outers") - F.col("received_outers")) > tolerance)
                 .join(fam, "stock_item_id", "inner"))
    out = (kept.groupBy("_name_key")
               .agg(F.min("stock_item_name").alias("stock_item_name"),
                    F.count(F.lit(1)).alias("total_po_lines"),
                    F.count_distinct("purchase_order_id").alias("total_pos"),
                    F.sum("ordered_outers").cast("long").alias("total_ordered"),
                    F.sum("received_outers").cast("long").alias("total_received"),
                    F.min("po_order_date").alias("first_po"),
                    F.max("po_order_date").alias("last_po"),
                    F.max(F.col("is_order_line_finalized").cast("int")).alias("is_finalized")))
    return (out.select("stock_item_name", "total_po_lines", "total_pos", "total_ordered",
                       "total_received",
                       (F.col("total_ordered") - F.col("total_received")).alias("total_missed"),
                       "first_po", "last_po", "is_finalized", "_name_key")
               .orderBy("stock_item_name", "_name_key").drop("_name_key"))


def valid_from_histogram(stock_items: DataFrame) -> DataFrame:
    """Items per calendar date of ``valid_from``, largest first; one dominant
    date points to a bulk migration rather than real product history."""
    return (stock_items.groupBy(F.to_date("valid_from").alias("valid_from_date"))
                       .agg(F.count(F.lit(1)).alias("item_count"))
                       .orderBy(F.col("item_count").desc(), "valid_from_date"))


def sales_by_item(fact: DataFrame, items: DataFrame, pattern: str) -> DataFrame:
    """Per family item name: invoiced lines (``total_sales_orders``, lines
    despite the name) and ordered units on them."""
    fam = family_items(items, pattern).select("stock_item_id", "stock_item_name", "_name_key")
    return (fact.select("stock_item_id", "order_line_id", "quantity")
                .join(fam, "stock_item_id", "inner")
                .groupBy("_name_key")
                .agg(F.min("stock_item_name").alias("stock_item_name"),
                     F.count_distinct("order_line_id").alias("total_sales_orders"),
                     F.sum("quantity").cast("long").alias("total_units_sold"))
                .select("stock_item_name", "total_sales_orders", "total_units_sold"))


def purchases_by_item(po_lines: DataFrame, purchase_orders: DataFrame, items: DataFrame,
                      pattern: str) -> DataFrame:
    """Per family item name: distinct purchase orders, outers received, and
    ordered outers per *line* truncated to an integer (``avg_outers_per_po``;
    the name is historical).  Lines ordering 1 and 2 give 1, not 1.5 or 2."""
    fam = family_items(items, pattern).select("stock_item_id", "stock_item_name", "_name_key")
    lines = current_purchase_lines(po_lines, purchase_orders, items=fam)
    return (lines.join(fam, "stock_item_id", "inner")
                 .groupBy("_name_key")
                 .agg(F.min("stock_item_name").alias("stock_item_name"),
                      F.count_distinct("purchase_order_id").alias("total_pos"),
                      F.sum("received_outers").cast("long").alias("total_outers_received"),
                      F.call_function("div", F.sum("ordered_outers").cast("long"),
                                      F.count(F.lit(1))).alias("avg_outers_per_po"))
                 .select("stock_item_name", "total_pos", "total_outers_received",
                         "avg_outers_per_po"))


def replenishment_gap(sales: DataFrame, purchases: DataFrame,
                      units_per_outer: int = 12) -> DataFrame:
    """Units sold against units replenished per item name, largest gap first.

    Both sides are already one row per name, so the join cannot multiply
    sales by purchases.  Names join ignoring case and trailing blanks.  An
    item never bought keeps NULL purchase columns and a NULL gap (sorted
    last); items bought but never sold are absent.
    """
    s = sales.withColumn("_name_key", name_key("stock_item_name"))
    p = purchases.select(name_key("stock_item_name").alias("_name_key"), "total_pos",
                         "total_outers_received", "avg_outers_per_po")
    joined = s.join(p, "_name_key", "left")
    gap = F.col("total_units_sold") - F.col("total_outers_received") * units_per_outer
    return (joined.select(
                "stock_item_name", "total_sales_orders", "total_units_sold", "total_pos",
                "total_outers_received",
                (F.col("total_outers_received") * units_per_outer).cast("long")
                .alias("total_units_replenished"),
                (F.col("avg_outers_per_po") * units_per_outer).cast("long")
                .alias("avg_units_per_delivery"),
                gap.cast("long").alias("replenishment_gap"), "_name_key")
            .orderBy(F.col("replenishment_gap").desc_nulls_last(), "_name_key")
            .drop("_name_key"))


def stock_on_hand(holdings: DataFrame, items: DataFrame, pattern: str) -> DataFrame:
    """Current holdings of each family item; items without holdings are absent."""
    fam = family_items(items, pattern).select("stock_item_id", "stock_item_name")
    h = holdings.select("stock_item_id", "quantity_on_hand", "bin_location",
                        "last_stocktake_quantity", "last_edited_when")
    return (fam.join(h, "stock_item_id", "inner")
               .select("stock_item_name", "quantity_on_hand", "bin_location",
                       "last_stocktake_quantity", "last_edited_when")
               .orderBy("stock_item_name", "bin_location"))


def purchase_count_anomalies(po_lines: DataFrame, purchase_orders: DataFrame,
                             items: DataFrame, pattern: str,
                             factor: float = 5.0) -> DataFrame:
    """Family items bought on at least ``factor`` times as many purchase
    orders as the family's median item -- a sign of misattributed purchasing
    records.  Items are taken by id, not merged by name.  The median is a
    scalar subquery over the per-item counts, which are bounded by the
    family's size."""
    fam = family_items(items, pattern).select("stock_item_id", "stock_item_name")
    lines = current_purchase_lines(po_lines, purchase_orders, items=fam)
    per_item = (lines.join(fam, "stock_item_id", "inner")
                     .groupBy("stock_item_id", "stock_item_name")
                     .agg(F.count_distinct("purchase_order_id").alias("total_pos")))
    median = per_item.select(F.median("total_pos").cast("double")).scalar()
    return (per_item.withColumn("family_median_pos", median)
                    .where(F.col("total_pos") >= F.lit(factor) * F.col("family_median_pos"))
                    .select("stock_item_id", "stock_item_name", "total_pos",
                            "family_median_pos",
                            (F.col("total_pos") / F.col("family_median_pos")).alias("ratio")))


def family_investigation(fact: DataFrame, po_lines: DataFrame, purchase_orders: DataFrame,
                         items: DataFrame, holdings: DataFrame, pattern: str,
                         size_pattern: str = "%XL%", tolerance: int = 1,
                         units_per_outer: int = 12, min_gap_pct: float = 25.0,
                         anomaly_factor: float = 5.0) -> DataFrame:
    """The whole root-cause study in one table, one row per item name of the
    family: OTIF (lines and rate), sales, purchasing (orders, receipts,
    shortfall lines), replenishment gap, stock on hand and the date from which the
    item is valid, with four flags:

    * ``poor_otif``: rate at least ``min_gap_pct`` points below the family's
      median name;
    * ``suspect_purchasing``: purchase orders at least ``anomaly_factor``
      times the family median;
    * ``bulk_migrated``: valid from the date that over half of all items
      share, which marks a data migration rather than product history;
    * ``shortfall``: purchase lines received more than ``tolerance`` short.

    Every part is reduced to one row per name before the joins, so no part
    multiplies another.
    """
    fam = family_items(items, pattern)
    otif = (fact.select("stock_item_id", "is_otif").join(fam.select("stock_item_id", "_name_key"),
                                                         "stock_item_id")
                .groupBy("_name_key")
                .agg(F.count(F.lit(1)).alias("line_count"),
                     F.count_if(F.col("is_otif")).alias("_otif"),
                     F.count("is_otif").alias("_known"))
                .select("_name_key", "line_count",
                        otif_rate(F.col("_otif"), F.col("_known"), F.col("line_count"))
                        .alias("otif_pct")))
    sales = sales_by_item(fact, items, pattern)
    purchases = purchases_by_item(po_lines, purchase_orders, items, pattern)
    gap = replenishment_gap(sales, purchases, units_per_outer).withColumn(
        "_name_key", name_key("stock_item_name"))
    short = (purchase_shortfall(po_lines, purchase_orders, items, [pattern, size_pattern],
                                tolerance)
             .select(name_key("stock_item_name").alias("_name_key"),
                     F.col("total_po_lines").alias("shortfall_lines"),
                     F.col("total_missed").alias("outers_missed")))
    stock = (fam.join(holdings.select("stock_item_id", "quantity_on_hand"), "stock_item_id")
                .groupBy("_name_key")
                .agg(F.sum("quantity_on_hand").cast("long").alias("quantity_on_hand")))
    names = fam.groupBy("_name_key").agg(F.min("stock_item_name").alias("stock_item_name"),
                                         F.min("size").alias("size"),
                                         F.min(F.to_date("valid_from")).alias("valid_from"))
    # The date from which over half of all items are valid, if there is one.
    migration = items.groupBy(F.to_date("valid_from").alias("day")).agg(F.count("*").alias("n")) \
        .agg(F.max_by("day", "n").alias("day"), (2 * F.max("n") > F.sum("n")).alias("bulk")) \
        .select(F.when(F.col("bulk"), F.col("day"))).scalar()
    joined = (names.join(otif, "_name_key", "left")
                   .join(gap.drop("stock_item_name"), "_name_key", "left")
                   .join(short, "_name_key", "left")
                   .join(stock, "_name_key", "left"))
    median_otif = otif.select(F.median(F.col("otif_pct").cast("double"))).scalar()
    median_pos = purchases.select(F.median("total_pos").cast("double")).scalar()
    return joined.select(
        "stock_item_name", "size", "valid_from",
        F.coalesce(F.col("valid_from") == migration, F.lit(False)).alias("bulk_migrated"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"), "otif_pct",
        "total_units_sold", "total_pos", "total_units_replenished", "replenishment_gap",
        F.coalesce("shortfall_lines", F.lit(0)).alias("shortfall_lines"),
        F.coalesce("outers_missed", F.lit(0)).alias("outers_missed"),
        "quantity_on_hand",
        (F.col("otif_pct").cast("double") <= median_otif - F.lit(min_gap_pct))
        .alias("poor_otif"),
        (F.col("total_pos") >= median_pos * F.lit(anomaly_factor)).alias("suspect_purchasing"),
        (F.coalesce("shortfall_lines", F.lit(0)) > 0).alias("shortfall"),
    ).orderBy(F.col("otif_pct").asc_nulls_first(), "stock_item_name")
