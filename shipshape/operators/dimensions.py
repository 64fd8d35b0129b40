"""Dimensions of the OTIF star: calendar, customer, stock item, delivery
method and people.  Dimensions keep source ids as keys and hold no history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.calendar import week_of_year_sunday
from shipshape.functions.measures import date_key
from shipshape.sources.schemas import struct_of

DIM_DATE_SCHEMA = struct_of(
    "date_key int, full_date date, day_of_week tinyint, day_name string, "
    "day_of_month tinyint, day_of_year smallint, week_number tinyint, month tinyint, "
    "month_name string, quarter tinyint, quarter_name string, year smallint, "
    "is_weekend boolean")

# Narrow integer columns of the calendar and their declared types.
DIM_DATE_NARROW = {
    "day_of_week": "tinyint", "day_of_month": "tinyint", "day_of_year": "smallint",
    "week_number": "tinyint", "month": "tinyint", "quarter": "tinyint", "year": "smallint",
}


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def dim_date(spark: SparkSession, start, end, narrow: bool = True) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Sunday is day 1, names are full English words, the week number counts
    Sunday-started weeks with week 1 holding 1 January, and weekends are days
    1 and 7.  Empty when ``start > end``.  With ``narrow=False`` the small
    integer columns stay ``int`` so an audit can check them before the cast.
    """
    start, end = _as_date(start), _as_date(end)
    if start > end:
        empty = spark.createDataFrame([], DIM_DATE_SCHEMA)
        return empty if narrow else empty.select(
            *[F.col(c).cast("int").alias(c) if c in DIM_DATE_NARROW else F.col(c)
              for c in empty.columns])
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return _calendar(days, narrow)


def calendar_span(*dates) -> DataFrame:
    """One row ``(start, end)``: whole calendar years covering every date in
    the given date columns (each given as a one-column DataFrame)."""
    lows = [d.select(F.min(d.columns[0]).alias("lo"), F.max(d.columns[0]).alias("hi"))
            for d in dates]
    both = lows[0]
    for more in lows[1:]:
        both = both.unionByName(more)
    return both.agg(F.trunc(F.min("lo"), "year").alias("start"),
                    F.add_months(F.trunc(F.max("hi"), "year"), 12).alias("_next")) \
               .select("start", F.date_sub("_next", 1).alias("end"))


def dim_date_covering(span: DataFrame, narrow: bool = True) -> DataFrame:
    """The calendar of ``dim_date`` for the span in a one-row ``(start,
    end)`` DataFrame, generated where the span is computed (no round trip
    through the driver)."""
    days = span.select(F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY")))
                       .alias("full_date"))
    return _calendar(days, narrow)


def _calendar(days: DataFrame, narrow: bool) -> DataFrame:
    d = F.col("full_date")
    wide = days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_of_year_sunday(d).alias("week_number"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
    if not narrow:
        return wide
    return wide.select(*[F.col(c).cast(DIM_DATE_NARROW[c]).alias(c) if c in DIM_DATE_NARROW
                         else F.col(c) for c in wide.columns])


def dim_customer(customers: DataFrame, categories: DataFrame,
                 buying_groups: DataFrame) -> DataFrame:
    """Customers with a known category, named category and buying group.

    An unknown category drops the customer (inner join); a missing or unknown
    buying group becomes 'No Buying Group' (left join).  The lookups are small
    and Spark broadcasts them when their measured size is under the broadcast
    threshold; otherwise both joins shuffle on their keys.
    """
    c = customers.select("customer_id", "customer_name", "customer_category_id",
                         "buying_group_id", "delivery_method_id", "credit_limit",
                         "is_on_credit_hold", "payment_days", "delivery_postal_code")
    cat = categories.select("customer_category_id",
                            F.col("customer_category_name").alias("customer_category"))
    bg = buying_groups.select("buying_group_id", "buying_group_name")
    return (c.join(cat, "customer_category_id", "inner")
             .join(bg, "buying_group_id", "left")
             .select("customer_id", "customer_name", "customer_category",
                     F.coalesce(F.col("buying_group_name"), F.lit("No Buying Group"))
                      .alias("buying_group"),
                     "delivery_method_id", "credit_limit", "is_on_credit_hold",
                     "payment_days", "delivery_postal_code"))


def dim_stock_item(stock_items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every stock item with its supplier's name (NULL when no supplier row)."""
    s = suppliers.select("supplier_id", "supplier_name")
    return (stock_items.join(s, "supplier_id", "left")
            .select("stock_item_id", "stock_item_name", "supplier_id", "supplier_name",
                    "brand", "size", "is_chiller_stock", "lead_time_days",
                    "unit_price", "tax_rate"))


def delivery_methods_in_use(*tables: DataFrame) -> DataFrame:
    """Delivery method ids referenced by the given extracts, without names.

    The extracts carry no delivery-method lookup, so this is the best
    available source for the dimension; names stay NULL until one is given.
    """
    ids = None
    for t in tables:
        part = t.select("delivery_method_id").where(F.col("delivery_method_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return (ids.distinct()
               .select("delivery_method_id",
                       F.lit(None).cast("string").alias("delivery_method_name")))


def dim_delivery_method(delivery_methods: DataFrame) -> DataFrame:
    """Id and name of each delivery method."""
    return delivery_methods.select("delivery_method_id", "delivery_method_name")


def dim_people(people: DataFrame) -> DataFrame:
    """Everyone, with no filter on the employee or salesperson flags."""
    return people.select("person_id", "full_name", "is_employee", "is_salesperson",
                         "email_address")
