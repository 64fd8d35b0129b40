"""How demand reacts to poor service, and whether reorder levels cover it.

The fact is reduced to one row per day and item (and customer) first, so every
window is bounded by the calendar however busy the item is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions.rates import exact_pct


def demand_after_failure(fact_dates: DataFrame, last_scored_day: str,
                         within_days: int = 90) -> DataFrame:
    """Per item, how often a customer orders it again within ``within_days``
    after a line that met OTIF and after one that failed.

    Only lines ordered up to ``last_scored_day`` are scored, so that enough
    days of data follow; any later line counts as a reorder.  Orders of the
    same day don't.
    """
    scored = F.col("order_date") <= F.lit(last_scored_day).cast("date")
    days = fact_dates.groupBy("customer_id", "stock_item_id", "order_date").agg(
        F.count_if(scored & F.col("is_otif")).alias("_good"),
        F.count_if(scored & ~F.col("is_otif")).alias("_failed"))
    following = F.lead("order_date").over(
        Window.partitionBy("customer_id", "stock_item_id").orderBy("order_date"))
    again = F.coalesce(F.datediff(following, "order_date") <= within_days, F.lit(False))
    return days.withColumn("_again", again).groupBy("stock_item_id").agg(
        F.sum("_good").alias("good_lines"),
        F.sum(F.when(F.col("_again"), F.col("_good")).otherwise(0)).alias("good_reordered"),
        F.sum("_failed").alias("failed_lines"),
        F.sum(F.when(F.col("_again"), F.col("_failed")).otherwise(0)).alias("failed_reordered")) \
        .where("good_lines + failed_lines > 0").select(
            "stock_item_id", "good_lines", "good_reordered",
            exact_pct("good_reordered", "good_lines").alias("good_reorder_pct"),
            "failed_lines", "failed_reordered",
            exact_pct("failed_reordered", "failed_lines").alias("failed_reorder_pct"))


def reorder_point_review(fact_dates: DataFrame, stock_items: DataFrame, holdings: DataFrame,
                         first_day: str, last_day: str) -> DataFrame:
    """Reorder level of each item held against the mean and the peak demand
    that arises during its supplier's lead time.

    Units enter a running sum on the day they were ordered and leave it one
    lead time later, so its highest value is the most that any window of that
    many days holds.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    items = holdings.select("stock_item_id", "reorder_level").join(
        stock_items.where("lead_time_days >= 1").select("stock_item_id", "lead_time_days"),
        "stock_item_id")
    daily = fact_dates.where((F.col("quantity") > 0) & F.col("order_date").between(first, last)) \
        .groupBy("stock_item_id", "order_date").agg(F.sum("quantity").alias("_units"))
    steps = daily.join(items, "stock_item_id").select(
        "stock_item_id", F.expr("""inline(array(
            struct(order_date AS day, _units AS _step, _units AS _ordered),
            struct(date_add(order_date, lead_time_days) AS day, -_units AS _step,
                   0L AS _ordered)))""")) \
        .groupBy("stock_item_id", "day").agg(F.sum("_step").alias("_step"),
                                             F.sum("_ordered").alias("_ordered"))
    running = F.sum("_step").over(Window.partitionBy("stock_item_id").orderBy("day"))
    demand = steps.withColumn("_open", running).groupBy("stock_item_id").agg(
        F.sum("_ordered").alias("_total"), F.max("_open").alias("_peak"))
    peak = F.coalesce("_peak", F.lit(0))
    days = F.datediff(last, first) + 1
    mean = F.coalesce("_total", F.lit(0)).cast("double") / days * F.col("lead_time_days")
    return items.join(demand, "stock_item_id", "left").select(
        "stock_item_id", "lead_time_days", "reorder_level",
        mean.alias("mean_lead_time_demand"), peak.alias("peak_lead_time_demand"),
        (F.col("reorder_level") - mean).alias("safety_stock"),
        F.greatest(peak - F.col("reorder_level"), F.lit(0)).cast("long")
        .alias("level_shortfall"))
