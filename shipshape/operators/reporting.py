"""OTIF reporting along the star: scorecards, rollups, rankings, outliers.

Rates divide by all lines of a group, unconfirmed lines included, and are
NULL when no line in the group has a known outcome.  Where a report groups
by dimension attributes and many lines share the fact's keys for them, the
fact is first reduced to one row per combination of these keys, so the
dimension joins see fewer rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions.names import matches_pattern
from shipshape.functions.rates import exact_pct
from shipshape.operators.windows import running_total


def _rate(flag_true, flag_known, lines):
    return exact_pct(F.when(flag_known > 0, flag_true), lines)


def _order_date(key_col="order_date_key"):
    return F.to_date(F.col(key_col).cast("string"), "yyyyMMdd")


# Attributes a scorecard can be grouped by: where each comes from and how.
# Fact-level parts of the order date need no join; customer and item
# attributes come from their dimensions (joined inner, the fact's declared
# references); salesperson and picker names come from the people dimension
# (joined left, so an unknown person forms a NULL group).
_DATE_ATTRIBUTES = {
    "order_year": lambda: F.call_function("div", F.col("order_date_key"), F.lit(10000))
                            .cast("int"),
    "order_quarter": lambda: (F.call_function("div", F.call_function(
        "div", F.col("order_date_key"), F.lit(100)) % 100 - 1, F.lit(3)) + 1).cast("int"),
    "order_month": lambda: (F.call_function("div", F.col("order_date_key"), F.lit(100)) % 100)
                             .cast("int"),
    "order_date": lambda: _order_date(),
}
_CUSTOMER_ATTRIBUTES = ("customer_name", "customer_category", "buying_group",
                        "delivery_method_id", "is_on_credit_hold", "payment_days")
_ITEM_ATTRIBUTES = ("stock_item_name", "supplier_name", "brand", "size", "is_chiller_stock",
                    "lead_time_days")
_PEOPLE_ATTRIBUTES = {"salesperson_name": "salesperson_person_id",
                      "picker_name": "picked_by_person_id"}
SCORECARD_BY = ("order_year", "customer_category", "size", "picker_name")


# Summed measures; each total also counts its known values, since a sum over
# none is NULL.
_SUMMED = {"value": "total_line_value", "days_late": "days_late",
           "backorder": "backorder_quantity"}
_TOTALS = ("lines", "unconfirmed", "on_time", "on_time_known", "in_full", "otif", "otif_known",
           *_SUMMED, *[f"{name}_known" for name in _SUMMED])


def line_totals(fact: DataFrame, keys) -> DataFrame:
    """Counts and sums of the fact's lines by ``keys``.

    Totals of disjoint sets of lines add up (``summed_totals``), and those of
    lines that are replaced may be taken off again.
    """
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_otif").isNull()).alias("unconfirmed"),
        F.count_if(F.col("is_on_time")).alias("on_time"),
        F.count("is_on_time").alias("on_time_known"),
        F.count_if(F.col("is_in_full")).alias("in_full"),
        F.count_if(F.col("is_otif")).alias("otif"),
        F.count("is_otif").alias("otif_known"),
        *[F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)" if name == "value" else "long")
          .alias(name) for name, column in _SUMMED.items()],
        *[F.count(column).alias(f"{name}_known") for name, column in _SUMMED.items()])


def totals_of_each_line(fact: DataFrame, keys) -> DataFrame:
    """``line_totals`` before any are added up: one row per line, which needs
    no shuffle.  Worth it where hardly two lines share their ``keys``."""
    def one(holds) -> F.Column:
        return F.coalesce(holds, F.lit(False)).cast("long")

    return fact.select(
        *keys, F.lit(1).cast("long").alias("lines"),
        F.col("is_otif").isNull().cast("long").alias("unconfirmed"),
        one(F.col("is_on_time")).alias("on_time"),
        F.col("is_on_time").isNotNull().cast("long").alias("on_time_known"),
        one(F.col("is_in_full")).alias("in_full"), one(F.col("is_otif")).alias("otif"),
        F.col("is_otif").isNotNull().cast("long").alias("otif_known"),
        *[F.coalesce(F.col(column), F.lit(0)).cast("decimal(38,2)" if name == "value" else "long")
          .alias(name) for name, column in _SUMMED.items()],
        *[F.col(column).isNotNull().cast("long").alias(f"{name}_known")
          for name, column in _SUMMED.items()])


def summed_totals(totals: DataFrame, keys) -> DataFrame:
    """Totals added up by ``keys``."""
    return totals.groupBy(*keys).agg(*[
        F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in _TOTALS])


def _scorecard_keys(by) -> list:
    """What lines must be grouped by before the dimensions are joined."""
    unknown = [b for b in by if b not in _DATE_ATTRIBUTES and b not in _CUSTOMER_ATTRIBUTES
               and b not in _ITEM_ATTRIBUTES and b not in _PEOPLE_ATTRIBUTES]
    if unknown:
        raise ValueError(f"cannot group a scorecard by {unknown}")
    return [*[_DATE_ATTRIBUTES[b]().alias(b) for b in by if b in _DATE_ATTRIBUTES],
            "customer_id", "stock_item_id",
            *sorted({_PEOPLE_ATTRIBUTES[b] for b in by if b in _PEOPLE_ATTRIBUTES})]


def otif_scorecard(fact: DataFrame, dim_customer: DataFrame, dim_stock_item: DataFrame,
                   dim_people: DataFrame, by=SCORECARD_BY) -> DataFrame:
    """Rates and totals grouped by any mix of order-date parts
    (``order_year``, ``order_quarter``, ``order_month``, ``order_date``),
    customer attributes, item attributes, ``salesperson_name`` and
    ``picker_name``.

    Attributes are joined to the lines, which are then totalled once, by what
    the report groups by.  Hardly two lines of a task share customer, item and
    person, so totals by those would only add a shuffle as large as the fact.
    Customers and items always join inner (the fact's declared references);
    people join left.
    """
    by = list(by)
    lines = fact.select(*_scorecard_keys(by), "is_on_time", "is_in_full", "is_otif",
                        *_SUMMED.values())
    return _rates(line_totals(_with_attributes(lines, dim_customer, dim_stock_item, dim_people, by),
                              by), by)


def otif_scorecard_of_totals(totals: DataFrame, dim_customer: DataFrame, dim_stock_item: DataFrame,
                             dim_people: DataFrame, by=SCORECARD_BY) -> DataFrame:
    """``otif_scorecard`` from ``line_totals`` by order date key, customer,
    item, salesperson and picker in place of the fact.  Totals of the same
    keys may come in several rows, and may take one another back."""
    by = list(by)
    partial = summed_totals(totals, _scorecard_keys(by)).where("lines != 0")
    return _rates(summed_totals(_with_attributes(partial, dim_customer, dim_stock_item, dim_people,
                                                 by), by), by)


def _with_attributes(rows: DataFrame, dim_customer: DataFrame, dim_stock_item: DataFrame,
                     dim_people: DataFrame, by: list) -> DataFrame:
    """``rows`` of known customers and items with the attributes in ``by``."""
    customers = dim_customer.select("customer_id",
                                    *[b for b in by if b in _CUSTOMER_ATTRIBUTES])
    items = dim_stock_item.select("stock_item_id", *[b for b in by if b in _ITEM_ATTRIBUTES])
    joined = (rows.join(customers, "customer_id", "inner")
                  .join(items, "stock_item_id", "inner"))
    for name, person_col in _PEOPLE_ATTRIBUTES.items():
        if name in by:
            people = dim_people.select(F.col("person_id").alias(person_col),
                                       F.col("full_name").alias(name))
            joined = joined.join(people, person_col, "left")
    return joined


def _rates(totals: DataFrame, by: list) -> DataFrame:
    """The scorecard's columns from totals by ``by``."""
    total = {c: F.col(c) for c in _TOTALS}

    def known_sum(name: str, kind: str):
        return F.when(total[f"{name}_known"] > 0, total[name]).cast(kind)

    return totals.select(
        *by,
        total["lines"].cast("long").alias("line_count"),
        total["unconfirmed"].cast("long").alias("unconfirmed_lines"),
        _rate(total["on_time"], total["on_time_known"], total["lines"]).alias("on_time_pct"),
        exact_pct(total["in_full"], total["lines"]).alias("in_full_pct"),
        _rate(total["otif"], total["otif_known"], total["lines"]).alias("otif_pct"),
        known_sum("value", "decimal(28,2)").alias("total_line_value"),
        known_sum("days_late", "long").alias("total_days_late"),
        known_sum("backorder", "long").alias("total_backorder_quantity"))


def otif_by_size(fact: DataFrame, items: DataFrame, pattern: str) -> DataFrame:
    """OTIF per size within a product family (a NULL size is its own group)."""
    fam = items.where(matches_pattern("stock_item_name", pattern)).select("stock_item_id", "size")
    g = (fact.select("stock_item_id", "is_otif").join(fam, "stock_item_id", "inner")
             .groupBy("size")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.count_if(F.col("is_otif")).alias("otif_lines"),
                  F.count("is_otif").alias("_known")))
    return g.select("size", "line_count", "otif_lines",
                    _rate(F.col("otif_lines"), F.col("_known"), F.col("line_count"))
                    .alias("otif_pct"))


def otif_outliers(scorecard: DataFrame, min_gap_pct: float = 25.0,
                  groups=("size",)) -> DataFrame:
    """Groups whose OTIF rate lies at least ``min_gap_pct`` points below the
    median group (mean of the two middle rates for an even count).

    ``scorecard`` is any grouped OTIF result with ``line_count`` and
    ``otif_pct`` (``otif_by_size``, ``otif_scorecard``), ``groups`` its group
    columns.  The median is a scalar subquery over the grouped rows; groups
    with an unknown rate are never outliers.
    """
    groups = list(groups)
    median = scorecard.select(F.median(F.col("otif_pct").cast("double"))).scalar()
    return (scorecard.where(F.col("otif_pct").isNotNull())
                     .withColumn("median_otif_pct", median)
                     .where(F.col("otif_pct").cast("double")
                            <= F.col("median_otif_pct") - F.lit(float(min_gap_pct)))
                     .select(*groups, "line_count", "otif_pct", "median_otif_pct",
                             (F.col("median_otif_pct") - F.col("otif_pct").cast("double"))
                             .alias("gap_pct")))


def otif_calendar_rollup(fact: DataFrame) -> DataFrame:
    """OTIF by order month with quarter, year and grand-total subtotals.

    The fact is reduced per month first, so the rollup's row expansion works
    on at most one row per month.
    """
    key = F.col("order_date_key")
    month = F.call_function("div", key, F.lit(100)) % 100
    monthly = (fact.groupBy(F.call_function("div", key, F.lit(10000)).cast("int").alias("year"),
                            F.call_function("div", month - 1, F.lit(3)).cast("int")
                            .__add__(1).alias("quarter"),
                            month.cast("int").alias("month"))
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("is_otif")).alias("otif"),
                        F.count_if(F.col("is_otif").isNull()).alias("unknown")))
    rolled = (monthly.rollup("year", "quarter", "month")
                     .agg(F.grouping_id().alias("_gid"),
                          F.sum("n").cast("long").alias("line_count"),
                          F.sum("otif").cast("long").alias("otif_lines"),
                          F.sum("unknown").cast("long").alias("unconfirmed_lines")))
    level = (F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter")
              .when(F.col("_gid") == 3, "year").otherwise("all"))
    known = F.col("line_count") - F.col("unconfirmed_lines")
    return rolled.select(level.alias("level"), "year", "quarter", "month", "line_count",
                         "otif_lines", "unconfirmed_lines",
                         _rate(F.col("otif_lines"), known, F.col("line_count")).alias("otif_pct"))


def order_fulfilment_summary(fact: DataFrame) -> DataFrame:
    """One row per invoiced order.  Lines of an order share on-time and
    lateness; if several invoices make them differ, on-time is NULL if any
    is NULL, else false if any is false, and lateness is the largest."""
    g = fact.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date_key").alias("_date_key"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(~F.col("is_in_full")).alias("short_lines"),
        F.sum("total_line_value").alias("_value"),
        F.count_if(F.col("is_on_time").isNull()).alias("_unknown"),
        F.bool_and("is_on_time").alias("_all_on_time"),
        F.max("days_late").alias("_days_late"))
    on_time = F.when(F.col("_unknown") == 0, F.col("_all_on_time"))
    return g.select("order_id", "customer_id", _order_date("_date_key").alias("order_date"),
                    "line_count", "short_lines",
                    F.col("_value").cast("decimal(28,2)").alias("order_value"),
                    (F.col("short_lines") == 0).alias("all_in_full"),
                    on_time.alias("is_on_time"),
                    F.when(on_time.isNotNull(), F.col("_days_late")).alias("days_late"))


def days_late_distribution(fact: DataFrame) -> DataFrame:
    """Confirmed fact lines and distinct orders per whole days late."""
    return (fact.where(F.col("days_late").isNotNull())
                .groupBy("days_late")
                .agg(F.count(F.lit(1)).alias("line_count"),
                     F.count_distinct("order_id").alias("order_count")))


def rolling_otif_by_item(fact_dates: DataFrame, days: int = 28) -> DataFrame:
    """Trailing ``days``-day OTIF per item for each date it was ordered.

    Lines are first reduced to one row per (item, order date), so the window
    of even the busiest item holds at most one row per calendar day.
    """
    daily = (fact_dates.groupBy("stock_item_id", "order_date")
                       .agg(F.count(F.lit(1)).alias("n"),
                            F.count_if(F.col("is_otif")).alias("otif"),
                            F.count("is_otif").alias("known")))
    frame = (Window.partitionBy("stock_item_id")
             .orderBy(F.unix_date("order_date")).rangeBetween(-(days - 1), 0))
    w = daily.select("stock_item_id", "order_date",
                     F.sum("n").over(frame).alias("window_lines"),
                     F.sum("otif").over(frame).alias("window_otif_lines"),
                     F.sum("known").over(frame).alias("_known"))
    return w.select("stock_item_id", "order_date",
                    F.col("window_lines").cast("long").alias("window_lines"),
                    F.col("window_otif_lines").cast("long").alias("window_otif_lines"),
                    _rate(F.col("window_otif_lines"), F.col("_known"), F.col("window_lines"))
                    .alias("window_otif_pct"))


def salesperson_monthly_ranking(fact_dates: DataFrame, people: DataFrame) -> DataFrame:
    """Salespeople ranked by invoiced line value within each order month
    (ties share a rank, the next rank skips)."""
    monthly = (fact_dates.groupBy(F.trunc("order_date", "month").alias("order_month"),
                                  "salesperson_person_id")
                         .agg(F.sum("total_line_value").cast("decimal(28,2)")
                              .alias("total_line_value")))
    names = people.select(F.col("person_id").alias("salesperson_person_id"), "full_name")
    ranked = Window.partitionBy("order_month").orderBy(F.col("total_line_value").desc())
    return (monthly.join(names, "salesperson_person_id", "left")
                   .select("order_month", "salesperson_person_id", "full_name",
                           "total_line_value", F.rank().over(ranked).alias("sales_rank")))


def worst_customers_by_otif(fact: DataFrame, customers: DataFrame, min_lines: int = 50,
                            top: int = 20) -> DataFrame:
    """The ``top`` customers with the lowest OTIF among those with at least
    ``min_lines`` fact lines, ties by customer id.  The top-k runs as a
    per-partition top-k and a merge; names are looked up for those k ids
    only, through a broadcast semi-join."""
    per_customer = (fact.groupBy("customer_id")
                        .agg(F.count(F.lit(1)).alias("line_count"),
                             F.count_if(F.col("is_otif")).alias("_otif"),
                             F.count("is_otif").alias("_known")))
    rated = per_customer.select("customer_id", "line_count",
                                _rate(F.col("_otif"), F.col("_known"), F.col("line_count"))
                                .alias("otif_pct"))
    worst = (rated.where((F.col("line_count") >= min_lines) & F.col("otif_pct").isNotNull())
                  .orderBy("otif_pct", "customer_id").limit(top))
    names = (customers.select("customer_id", "customer_name")
                      .join(F.broadcast(worst.select("customer_id")), "customer_id", "left_semi"))
    order = Window.orderBy("otif_pct", "customer_id")
    return (worst.join(names, "customer_id", "left")
                 .select(F.row_number().over(order).alias("rank_no"), "customer_id",
                         "customer_name", "line_count", "otif_pct"))


def backorder_value_by_item(fact: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Units and value left unpicked per item, over short lines."""
    short = (fact.where(F.col("backorder_quantity") > 0)
                 .groupBy("stock_item_id")
                 .agg(F.count(F.lit(1)).alias("short_lines"),
                      F.sum("backorder_quantity").cast("long").alias("backorder_quantity"),
                      F.sum(F.col("backorder_quantity") * F.col("unit_price"))
                       .cast("decimal(28,2)").alias("backorder_value")))
    names = stock_items.select("stock_item_id", "stock_item_name")
    return short.join(names, "stock_item_id", "left").select(
        "stock_item_id", "stock_item_name", "short_lines", "backorder_quantity",
        "backorder_value")


def abc_item_classification(fact: DataFrame, a_share: float = 0.80,
                            b_share: float = 0.95) -> DataFrame:
    """Class A, B or C by cumulative share of invoiced line value.

    Items are ordered by revenue (largest first, ties by id); an item is A
    when the share before it is under ``a_share``, B under ``b_share``, else
    C.  The running total is distributed (see ``running_total``); class
    limits compare exact decimal sums.
    """
    revenue = (fact.groupBy("stock_item_id")
                   .agg(F.sum("total_line_value").cast("decimal(28,2)").alias("revenue")))
    total = revenue.select(F.sum("revenue")).scalar()
    ranked = running_total(revenue, [F.col("revenue").desc(), F.col("stock_item_id").asc()],
                           "revenue", output="_cumulative")
    before = F.col("_cumulative") - F.col("revenue")
    klass = (F.when(before < total * F.lit(Decimal(str(a_share))), "A")
              .when(before < total * F.lit(Decimal(str(b_share))), "B")
              .otherwise("C"))
    return ranked.select("stock_item_id", "revenue",
                         (F.col("revenue").cast("double") / total.cast("double"))
                         .alias("revenue_share"),
                         (F.col("_cumulative").cast("double") / total.cast("double"))
                         .alias("cumulative_share"),
                         klass.alias("abc_class"))


def sales_by_buying_group_month(fact_dates: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Invoiced value, lines and distinct customers per buying group and
    order month.  The fact is reduced to one row per (customer, month)
    before the customer join, so distinct customers are a plain count."""
    per_customer = (fact_dates.groupBy("customer_id",
                                       F.trunc("order_date", "month").alias("order_month"))
                              .agg(F.count(F.lit(1)).alias("n"),
                                   F.sum("total_line_value").alias("v")))
    groups = dim_customer.select("customer_id", "buying_group")
    return (per_customer.join(groups, "customer_id", "inner")
                        .groupBy("buying_group", "order_month")
                        .agg(F.sum("n").cast("long").alias("line_count"),
                             F.count(F.lit(1)).alias("customer_count"),
                             F.sum("v").cast("decimal(28,2)").alias("total_line_value")))
