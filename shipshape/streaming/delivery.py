"""Invoice-stream jobs: OTIF per expected delivery day, and late alerts.

Both keep the invoice versions of a file stream as a current-state table (see
``intake``) and meet the order side as it stands when they are read, so it
doesn't matter whether an order or its invoice arrives first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.rates import exact_pct
from shipshape.sources.extracts import latest_per_key
from shipshape.streaming import intake
from shipshape.streaming.sources import run, stream_extract, table_exists


def order_outcomes(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per order with current lines: expected date, lines and in-full lines --
    everything an invoice needs to score its order's lines."""
    lines = (latest_per_key(order_lines, "order_line_id")
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.count_if(F.coalesce(F.col("picked_quantity") >= F.col("quantity"),
                                        F.lit(False))).alias("in_full_lines")))
    return sales_orders.select("order_id", "expected_delivery_date").join(lines, "order_id")


def invoice_contributions(invoices: DataFrame, outcomes: DataFrame,
                          keep: tuple = ()) -> DataFrame:
    """What one current invoice adds to its expected day: its order's lines,
    all unconfirmed while the delivery time is missing, else the in-full
    lines count as OTIF when delivered by the expected day.  An invoice whose
    order is unknown adds nothing.  ``keep`` names extra columns to carry."""
    d = F.to_date("confirmed_delivery_time")
    joined = invoices.select("invoice_id", "order_id", "confirmed_delivery_time", *keep) \
                     .join(outcomes, "order_id", "left")
    lines = F.coalesce(F.col("line_count"), F.lit(0)).cast("long")
    return joined.select(
        "invoice_id", *keep, "expected_delivery_date", lines.alias("line_count"),
        F.when(d.isNull(), lines).otherwise(0).cast("long").alias("unconfirmed_lines"),
        F.when(d.isNotNull() & (d <= F.col("expected_delivery_date")),
               F.coalesce(F.col("in_full_lines"), F.lit(0))).otherwise(0).cast("long")
         .alias("otif_lines"))


def delivery_otif_by_day(invoices: DataFrame, sales_orders: DataFrame,
                         order_lines: DataFrame) -> DataFrame:
    """OTIF per expected delivery day from current invoices: one row per day
    that has fact lines.  A late confirmation revises its order's day."""
    days = invoice_contributions(invoices, order_outcomes(sales_orders, order_lines)) \
        .groupBy("expected_delivery_date") \
        .agg(*[F.sum(c).cast("long").alias(c)
               for c in ("line_count", "unconfirmed_lines", "otif_lines")]) \
        .where("expected_delivery_date is not null and line_count > 0")
    known = F.col("line_count") - F.col("unconfirmed_lines")
    return days.select("*", exact_pct(F.when(known > 0, F.col("otif_lines")),
                                      F.col("line_count")).alias("otif_pct"))


def scored_versions(invoices: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Each invoice version with its order's expected date, the confirmed
    delivery date and the days late (NULL while unconfirmed)."""
    orders = sales_orders.select("order_id", "expected_delivery_date")
    confirmed = F.to_date("confirmed_delivery_time")
    return (invoices.join(orders, "order_id", "inner")
                    .select("invoice_id", "order_id", "customer_id", "expected_delivery_date",
                            confirmed.alias("confirmed_date"),
                            F.datediff(confirmed, F.col("expected_delivery_date"))
                             .alias("days_late"),
                            "last_edited_when"))


EVENT_COLUMNS = ["invoice_id", "order_id", "customer_id", "expected_delivery_date",
                 "confirmed_date", "days_late"]


def _latest_events(events: DataFrame) -> DataFrame:
    """The latest event of each invoice."""
    return events.groupBy("invoice_id") \
        .agg(F.max_by(F.struct(*events.columns), "step").alias("latest")).select("latest.*")


def store_alert_events(spark: SparkSession, target: str, sales_orders: DataFrame, step: int,
                       min_days_late: int, touched: DataFrame | None = None) -> None:
    """Compare the invoices that are late now with the alerts in force and
    store what changed as the events of ``step``: an alert is raised once,
    revised when a newer version changes the lateness and withdrawn when the
    invoice is no longer late.  ``touched`` limits the comparison to its
    ``invoice_id`` values.  A step that is repeated replaces its own events.
    """
    current = intake.current_state(spark, "invoices", target)
    path = os.path.join(target, "alerts")
    before = spark.read.parquet(path).where(F.col("step") < step) \
        if table_exists(spark, path) else None
    if touched is not None:
        touched = touched.select("invoice_id").distinct()
        current = current.join(touched, "invoice_id", "left_semi")
        before = before and before.join(touched, "invoice_id", "left_semi")
    late = scored_versions(current, sales_orders).where(F.col("days_late") > min_days_late) \
        .select(*EVENT_COLUMNS)
    if before is None:
        events = late.withColumn("event", F.lit("raised"))
    else:
        old = _latest_events(before).where("event != 'withdrawn'")
        both = late.alias("new").join(old.alias("old"), "invoice_id", "full")
        gone, known = F.col("new.order_id").isNull(), F.col("old.order_id").isNotNull()
        events = both.where(gone | ~known | (F.col("new.days_late") != F.col("old.days_late"))) \
            .select("invoice_id", *[F.coalesce(f"new.{c}", f"old.{c}").alias(c)
                                    for c in EVENT_COLUMNS[1:]],
                    F.when(gone, "withdrawn").when(known, "revised").otherwise("raised")
                    .alias("event"))
    events.write.mode("overwrite").parquet(os.path.join(path, f"step={step}"))


def run_late_delivery_alerts(spark: SparkSession, invoices_location: str,
                             sales_orders: DataFrame, target: str, min_days_late: int = 7,
                             max_files_per_trigger: int | None = None,
                             every: str | None = None):
    """Store alert events below ``target/alerts``.

    Each micro-batch stores its invoice versions and compares the invoices it
    touches with the alerts in force.  At the end of a run all invoices are
    compared once more, which catches those whose order arrived after them.
    With ``every`` the query keeps running on that schedule and is returned.
    """
    path = os.path.join(target, "current")

    def write(batch: DataFrame, batch_id: int) -> None:
        intake.store_slice(path, batch, batch_id)
        stored = spark.read.parquet(os.path.join(path, "slices", f"batch_id={batch_id}"))
        store_alert_events(spark, target, sales_orders, 2 * batch_id, min_days_late, stored)

    stream = stream_extract(spark, "invoices", invoices_location, max_files_per_trigger)
    started = run(stream.writeStream.foreachBatch(write)
                  .option("checkpointLocation", os.path.join(target, "_checkpoint")), every)
    if started is None and table_exists(spark, os.path.join(path, "slices")):
        last = spark.read.parquet(os.path.join(path, "slices")).agg(F.max("batch_id")).first()[0]
        if last is not None:
            store_alert_events(spark, target, sales_orders, 2 * last + 1, min_days_late)
    return started


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Alerts in force: per invoice the latest event, when it is not a
    withdrawal."""
    return _latest_events(spark.read.parquet(os.path.join(target, "alerts"))) \
        .where("event != 'withdrawn'").select(*EVENT_COLUMNS)
