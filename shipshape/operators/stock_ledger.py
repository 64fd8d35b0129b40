"""Stock through time, rebuilt from the ledger of stock movements.

Holdings are known only as they stand now, so the stock of an earlier day is
today's quantity less all movements since.  Movements are first summed per
item and day; windows then run over an item's days, so the busiest item's
window is bounded by the calendar, not by its number of movements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_changes(movements: DataFrame) -> DataFrame:
    """Units in and out per item and day; copies of a movement count once."""
    once = movements.select("stock_movement_id", "stock_item_id", "quantity",
                            F.to_date("occurred_when").alias("day")) \
        .dropDuplicates(["stock_movement_id"])
    return once.groupBy("stock_item_id", "day").agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("units_in"),
        F.sum(F.greatest(-F.col("quantity"), F.lit(0))).alias("units_out"))


def _moved_since(including_today: bool) -> Column:
    """Net units moved after the row's day, or from it on, given one row per
    item and day.  Summed from the last day backwards, since Spark evaluates a
    frame that only grows in one pass."""
    return F.coalesce(F.sum(F.col("units_in") - F.col("units_out")).over(
        Window.partitionBy("stock_item_id").orderBy(F.col("day").desc())
              .rowsBetween(Window.unboundedPreceding, 0 if including_today else -1)), F.lit(0))


def stock_depletion_history(changes: DataFrame, holdings: DataFrame, first_month: str,
                            last_month: str) -> DataFrame:
    """Monthly movements, closing and lowest stock and days out of stock of
    every item held, from ``daily_changes``.

    Stock only changes on days with movements, so each such day and each first
    of a month starts a spell of constant stock that ends within the month.
    """
    first, last = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    months = holdings.select("stock_item_id", F.explode(F.sequence(
        first, last, F.expr("INTERVAL 1 MONTH"))).alias("day"), F.lit(0).alias("units_in"),
        F.lit(0).alias("units_out"))
    days = months.unionByName(changes).groupBy("stock_item_id", "day").agg(
        F.sum("units_in").alias("units_in"), F.sum("units_out").alias("units_out"))
    next_day = F.lead("day").over(Window.partitionBy("stock_item_id").orderBy("day"))
    end = F.add_months(last, 1)
    spells = days.select("*", _moved_since(including_today=False).alias("_later"),
                         F.least(next_day, end).alias("_until")) \
        .where((F.col("day") >= first) & (F.col("day") < end)) \
        .join(holdings.select("stock_item_id", "quantity_on_hand"), "stock_item_id") \
        .withColumn("_stock", F.col("quantity_on_hand") - F.col("_later"))
    length = F.datediff("_until", "day")
    return spells.groupBy("stock_item_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("units_in").alias("units_in"), F.sum("units_out").alias("units_out"),
        F.max_by("_stock", "day").alias("closing_stock"), F.min("_stock").alias("lowest_stock"),
        F.sum(F.when(F.col("_stock") <= 0, length).otherwise(0)).cast("int")
        .alias("days_out_of_stock"))


def unbalanced_holdings(changes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Items whose movements don't add up to the quantity on hand, with the
    difference; an item held without any movement counts as having moved 0."""
    moved = changes.groupBy("stock_item_id").agg(
        F.sum(F.col("units_in") - F.col("units_out")).alias("_moved"))
    total = F.coalesce("_moved", F.lit(0)).cast("long")
    return holdings.join(moved, "stock_item_id", "left").select(
        "stock_item_id", "quantity_on_hand", total.alias("units_moved"),
        (F.col("quantity_on_hand") - total).alias("difference")).where("difference != 0")


def otif_failure_causes(fact_dates: DataFrame, changes: DataFrame,
                        holdings: DataFrame) -> DataFrame:
    """Lines that failed OTIF per item and cause.

    'late' lines were in full.  A short line is 'out_of_stock' if the item
    opened its order date with less than the ordered quantity, 'short_pick' if
    there was enough, and 'unknown_stock' if the item has no holdings row.
    """
    failed = fact_dates.where(~F.col("is_otif")).groupBy(
        "stock_item_id", F.col("order_date").alias("day"), "quantity", "is_in_full").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(~F.col("is_on_time")).alias("_late"),
        F.sum("backorder_quantity").alias("_missing"))
    asked = failed.select("stock_item_id", "day", F.lit(0).alias("units_in"),
                          F.lit(0).alias("units_out"))
    since = changes.unionByName(asked).groupBy("stock_item_id", "day").agg(
        F.sum("units_in").alias("units_in"), F.sum("units_out").alias("units_out")) \
        .select("stock_item_id", "day", _moved_since(including_today=True).alias("_since"))
    opening = F.col("quantity_on_hand") - F.col("_since")
    cause = (F.when(F.col("is_in_full"), "late")
              .when(F.col("quantity_on_hand").isNull(), "unknown_stock")
              .when(opening < F.col("quantity"), "out_of_stock")
              .otherwise("short_pick"))
    return failed.join(since, ["stock_item_id", "day"]) \
        .join(holdings.select("stock_item_id", "quantity_on_hand"), "stock_item_id", "left") \
        .groupBy("stock_item_id", cause.alias("cause")).agg(
            F.sum("_lines").alias("failed_lines"), F.sum("_late").alias("late_lines"),
            F.sum("_missing").alias("missing_units"))


def backorder_allocation(current_lines: DataFrame, sales_orders: DataFrame,
                         holdings: DataFrame) -> DataFrame:
    """Current stock shared out among the backordered lines, oldest first.

    What earlier lines of the item need is summed in two steps, over its
    earlier days and then over the lines of the day itself, so no window holds
    more than the calendar or one day of one item.
    """
    orders = sales_orders.where("is_undersupply_backordered").select("order_id", "order_date")
    short = current_lines.where("picked_quantity < quantity").select(
        "order_line_id", "order_id", "stock_item_id",
        (F.col("quantity").cast("long") - F.col("picked_quantity")).alias("outstanding_units")) \
        .join(orders, "order_id")
    earlier_days = Window.partitionBy("stock_item_id").orderBy("order_date") \
        .rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy("stock_item_id", "order_date").orderBy("order_line_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    days = short.groupBy("stock_item_id", "order_date") \
        .agg(F.sum("outstanding_units").alias("_units")) \
        .join(holdings.select("stock_item_id", "quantity_on_hand"), "stock_item_id", "left") \
        .select("stock_item_id", "order_date",
                (F.greatest("quantity_on_hand", F.lit(0))
                 - F.coalesce(F.sum("_units").over(earlier_days), F.lit(0))).alias("_left"))
    left = F.col("_left") - F.coalesce(F.col("_before"), F.lit(0))
    return short.withColumn("_before", F.sum("outstanding_units").over(same_day)) \
        .join(days, ["stock_item_id", "order_date"]).select(
            "order_line_id", "order_id", "stock_item_id", "order_date", "outstanding_units",
            F.least("outstanding_units", F.greatest(left, F.lit(0))).alias("allocated_units"))


#: Upper age limits in days of the groups that stock on hand is split into.
AGE_GROUPS = {"units_to_90": 90, "units_91_to_180": 180, "units_181_to_365": 365,
              "units_over_365": None}


def stock_ageing(changes: DataFrame, holdings: DataFrame, today: str) -> DataFrame:
    """Age of the stock on hand, given that the oldest units leave first, and
    the value of what is older than a year.

    What is left of an item are then its latest arrivals, so each day's units
    count as far as the arrivals after it don't already make up the stock.
    An item brings at most one number per day.
    """
    after = F.coalesce(F.sum("units_in").over(
        Window.partitionBy("stock_item_id").orderBy(F.col("day").desc())
              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    arrivals = changes.where("units_in > 0").select(
        "stock_item_id", F.datediff(F.lit(today).cast("date"), "day").alias("age"), "units_in",
        after.alias("after")).groupBy("stock_item_id").agg(
        F.collect_list(F.struct("age", "units_in", "after")).alias("_arrivals"),
        F.sum("units_in").alias("_all"))
    on_hand = F.col("quantity_on_hand").cast("long")

    def units(least: int | None, most: int | None) -> Column:
        def of_age(a: Column) -> Column:
            return (F.lit(True) if least is None else a["age"] > least) \
                & (F.lit(True) if most is None else a["age"] <= most)
        return F.coalesce(F.aggregate(
            F.filter("_arrivals", of_age), F.lit(0).cast("long"), lambda total, a: total + F.greatest(
                F.lit(0), F.least(a["units_in"], on_hand - a["after"]))), F.lit(0))

    limits = [None, *AGE_GROUPS.values()]
    groups = [units(low, high).alias(name)
              for name, low, high in zip(AGE_GROUPS, limits, limits[1:])]
    return holdings.where("quantity_on_hand > 0").join(arrivals, "stock_item_id", "left").select(
        "stock_item_id", "quantity_on_hand", *groups,
        F.greatest(F.lit(0), on_hand - F.coalesce("_all", F.lit(0))).alias("unexplained_units"),
        "last_cost_price").withColumn(
        "old_stock_value", (F.col("units_over_365") * F.col("last_cost_price")).cast("decimal(28,2)")) \
        .drop("last_cost_price")


def stock_issue_reconciliation(current_lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Orders and items whose picked units differ from those booked out of stock."""
    picked = current_lines.select("order_id", "stock_item_id",
                                  F.col("picked_quantity").cast("long").alias("picked"),
                                  F.lit(0).cast("long").alias("issued"))
    issued = movements.where("movement_type = 'sale'").dropDuplicates(["stock_movement_id"]) \
        .select("order_id", "stock_item_id", F.lit(0).cast("long").alias("picked"),
                (-F.col("quantity").cast("long")).alias("issued"))
    both = picked.unionByName(issued).groupBy("order_id", "stock_item_id").agg(
        F.coalesce(F.sum("picked"), F.lit(0)).alias("picked_units"),
        F.coalesce(F.sum("issued"), F.lit(0)).alias("issued_units"))
    return both.withColumn("difference_units", F.col("picked_units") - F.col("issued_units")) \
        .where("difference_units != 0")
