"""Weekly demand forecast per item, compared with actual invoiced demand.

Demand is the ordered quantity of fact lines by order week (weeks start on
Monday).  Weeks without sales count as zero demand, from each item's first
week to the last week of the data.  The forecast for a week is the mean
demand of the ``lookback`` weeks before it (a trailing moving average); the
comparison reports the error and the absolute percentage error.  Each item's
series holds one row per week, so the per-item window stays bounded by the
calendar however skewed the items are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_demand(fact_dates: DataFrame) -> DataFrame:
    """``(stock_item_id, week_start, actual_units)`` with zero-demand weeks.

    A last week that the orders don't cover up to its Saturday is left out,
    since its demand is only partly known.
    """
    weekly = (fact_dates.groupBy("stock_item_id",
                                 F.to_date(F.date_trunc("week", "order_date")).alias("week_start"))
                        .agg(F.sum("quantity").cast("long").alias("_units"),
                             F.max("order_date").alias("_last_day")))
    covered = weekly.select(F.max("_last_day")).scalar()
    weekly = weekly.where(F.date_add("week_start", 5) <= covered)
    last_week = weekly.select(F.max("week_start")).scalar()
    spans = weekly.groupBy("stock_item_id").agg(F.min("week_start").alias("_first"))
    grid = spans.select("stock_item_id", F.explode(F.sequence(
        "_first", last_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return (grid.join(weekly, ["stock_item_id", "week_start"], "left")
                .select("stock_item_id", "week_start",
                        F.coalesce("_units", F.lit(0)).cast("long").alias("actual_units")))


def moving_average_forecast(demand: DataFrame, lookback: int = 4) -> DataFrame:
    """Forecast each week as the mean of the previous ``lookback`` weeks and
    compare with the actual; the first week of an item has no forecast."""
    history = (Window.partitionBy("stock_item_id").orderBy("week_start")
               .rowsBetween(-lookback, -1))
    f = demand.select("*", F.avg("actual_units").over(history).alias("forecast_units"),
                      F.count("actual_units").over(history).alias("history_weeks"))
    err = F.col("actual_units") - F.col("forecast_units")
    return (f.where(F.col("history_weeks") > 0)
             .select("stock_item_id", "week_start", "actual_units", "forecast_units",
                     "history_weeks", err.alias("forecast_error"),
                     F.when(F.col("actual_units") > 0,
                            F.abs(err) / F.col("actual_units") * 100).alias("abs_pct_error")))


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """Per item: weeks forecast, mean absolute error, bias and weighted
    absolute percentage error (total |error| over total actual)."""
    return (forecast.groupBy("stock_item_id")
                    .agg(F.count(F.lit(1)).alias("weeks"),
                         F.avg(F.abs("forecast_error")).alias("mean_abs_error"),
                         F.avg("forecast_error").alias("bias"),
                         (F.sum(F.abs("forecast_error")) /
                          F.nullif(F.sum("actual_units"), F.lit(0)) * 100).alias("wape")))
