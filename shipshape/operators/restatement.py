"""How reported rates changed as late rows arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions import measures as M
from shipshape.functions.rates import exact_pct


def _known_from(edited: Column) -> Column:
    """First day of a month that comes after ``edited``."""
    return F.add_months(F.trunc(edited, "month"), 1)


def _spells(df: DataFrame, key: str | None) -> DataFrame:
    """Each version with the first month start at which it is known (``_from``)
    and that at which a later version of its ``key`` replaces it (``_until``,
    NULL for the last); versions replaced before any month starts are gone."""
    later = F.lit(None).cast("date")
    if key is not None:
        later = _known_from(F.lead("last_edited_when").over(
            Window.partitionBy(key).orderBy("last_edited_when")))
    return df.withColumn("_from", _known_from(F.col("last_edited_when"))) \
        .withColumn("_until", later).where("_until is null or _from < _until")


def otif_restatement_history(order_lines: DataFrame, sales_orders: DataFrame, invoices: DataFrame,
                             first: str, last: str) -> DataFrame:
    """OTIF per order month as it was known at each first of a month from
    ``first`` to ``last``.

    The fact isn't rebuilt for every month.  A line, its order and its invoice
    make a fact row while a version of each is in force, so each combination
    adds to the counts at the month it begins and takes off at the month it
    ends; the changes per month are then added up over time.
    """
    lines = _spells(order_lines, "order_line_id").select(
        "order_id", "quantity", "picked_quantity", "_from", "_until")
    orders = _spells(sales_orders, None).select(
        "order_id", "order_date", "expected_delivery_date", F.col("_from").alias("_order_from"))
    bills = _spells(invoices, "invoice_id").select(
        "order_id", "confirmed_delivery_time", F.col("_from").alias("_bill_from"),
        F.col("_until").alias("_bill_until"))
    otif = M.is_otif()
    joined = lines.join(orders, "order_id").join(bills, "order_id").select(
        F.trunc("order_date", "month").alias("order_month"), otif.alias("_otif"),
        F.greatest("_from", "_order_from", "_bill_from", F.lit(first).cast("date")).alias("_begin"),
        F.least("_until", "_bill_until").alias("_end")) \
        .where("_end is null or _begin < _end")
    changes = (joined.groupBy("order_month", "_begin", "_end", "_otif").agg(F.count("*").alias("_n"))
               .select("order_month", "_otif", F.explode(F.array(
                   F.struct(F.col("_begin").alias("known_at"), F.col("_n").alias("n")),
                   F.struct(F.col("_end").alias("known_at"), (-F.col("_n")).alias("n")))).alias("c"))
               .select("order_month", "_otif", "c.*").where(F.col("known_at") <= F.lit(last).cast("date")))
    n = F.col("n")
    monthly = changes.groupBy("order_month", "known_at").agg(
        F.sum("n").alias("line_count"),
        F.sum(F.when(F.col("_otif").isNull(), n).otherwise(0)).alias("unconfirmed_lines"),
        F.sum(F.when(F.col("_otif"), n).otherwise(0)).alias("otif_lines"))
    months = monthly.groupBy("order_month").agg(F.min("known_at").alias("_first")).select(
        "order_month", F.explode(F.sequence("_first", F.lit(last).cast("date"),
                                            F.expr("INTERVAL 1 MONTH"))).alias("known_at"))
    so_far = Window.partitionBy("order_month").orderBy("known_at")  # at most one row per month
    counts = months.join(monthly, ["order_month", "known_at"], "left").select(
        "order_month", "known_at", *[
            F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
            for c in ("line_count", "unconfirmed_lines", "otif_lines")]).where("line_count > 0")
    known = F.col("line_count") > F.col("unconfirmed_lines")
    return counts.withColumn("otif_pct", exact_pct(F.when(known, F.col("otif_lines")),
                                                   F.col("line_count")))
