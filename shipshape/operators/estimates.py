"""Approximate aggregates for large data, each with a stated error bound.

Spark's sketches merge partially per partition, so even a group holding a
third of all rows is summarised map-side and ships one small sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_days_late_percentiles(fact: DataFrame, dim_customer: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of days late per customer category,
    with the exact count of confirmed lines.  ``percentile_approx`` returns
    values of the group whose rank error is at most 1/accuracy."""
    confirmed = fact.where(F.col("days_late").isNotNull()).select("customer_id", "days_late")
    categories = dim_customer.select("customer_id", "customer_category")
    q = F.percentile_approx("days_late", [0.5, 0.9, 0.99], accuracy)
    g = (confirmed.join(categories, "customer_id", "inner")
                  .groupBy("customer_category")
                  .agg(F.count(F.lit(1)).alias("confirmed_lines"), q.alias("_q")))
    return g.select("customer_category", "confirmed_lines",
                    F.col("_q")[0].cast("int").alias("p50_days_late"),
                    F.col("_q")[1].cast("int").alias("p90_days_late"),
                    F.col("_q")[2].cast("int").alias("p99_days_late"))


def approx_distinct_customers_per_item(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact line count and HyperLogLog++ estimate of distinct customers per
    item (relative standard deviation ``rsd``; small counts are exact)."""
    return (fact.groupBy("stock_item_id")
                .agg(F.count(F.lit(1)).alias("line_count"),
                     F.approx_count_distinct("customer_id", rsd).alias("distinct_customers")))


def heavy_hitter_items(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items with at least ``min_share`` of all fact lines.

    Per-item counts come from a partially aggregated group-by, which is exact
    and needs memory only per distinct item, so it meets any error bound a
    frequency sketch would; the total is a scalar subquery.
    """
    counts = fact.groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.select(F.sum("est_lines")).scalar()
    return (counts.where(F.col("est_lines") >= total * F.lit(min_share))
                  .select("stock_item_id", "est_lines",
                          (F.col("est_lines") / total).alias("est_share")))
