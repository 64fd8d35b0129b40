"""Streaming jobs run to completion over the files available now.

Each job keeps its checkpoint and tables below ``target``; by default a
folder below the shared folder that is fixed per source folder, so running
the job again resumes where it stopped and only processes new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shipshape.plans import common as C
from shipshape.session import job_dir, stable_run_id

# Layout version of the streams' checkpoints and tables; a change of state
# layout takes a new default folder instead of resuming an incompatible one.
STATE_LAYOUT = "5"
from shipshape.streaming import delivery, intake


def _target(spark: SparkSession, job: str, source_dir: str, target: str | None) -> str:
    if target:
        return target
    C.ensure_checkpoint_dir(spark)
    return job_dir(spark, job, stable_run_id(source_dir, STATE_LAYOUT))


def stream_order_line_intake(spark: SparkSession, source_dir: str, target: str | None = None,
                             location: str | None = None,
                             max_files_per_trigger: int | None = None,
                             compact: bool = True) -> DataFrame:
    """Stream order-line versions into the current-state table, compact it
    (unless ``compact`` is false), and return it."""
    target = _target(spark, "stream_order_line_intake", source_dir, target)
    location = location or os.path.join(source_dir, "order_lines.parquet")
    intake.run_order_line_intake(spark, location, target, max_files_per_trigger)
    if compact:
        intake.compact_order_lines(spark, target)
    return intake.order_line_current_state(spark, target)


def stream_invoice_intake(spark: SparkSession, source_dir: str, target: str | None = None,
                          location: str | None = None,
                          max_files_per_trigger: int | None = None,
                          compact: bool = True) -> DataFrame:
    """Stream invoice versions into a current-state table of invoices (late
    confirmations replace the unconfirmed version), compact it unless
    ``compact`` is false, and return it."""
    target = _target(spark, "stream_invoice_intake", source_dir, target)
    location = location or os.path.join(source_dir, "invoices.parquet")
    intake.run_intake(spark, "invoices", location, target, max_files_per_trigger)
    if compact:
        intake.compact_intake(spark, "invoices", target)
    return intake.current_state(spark, "invoices", target)


def stream_delivery_otif_by_day(spark: SparkSession, source_dir: str,
                                target: str | None = None, location: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream invoice versions into a current-state table and return OTIF per
    expected delivery day from it and the orders as they stand now."""
    target = _target(spark, "stream_delivery_otif_by_day", source_dir, target)
    src = C.sources(spark, source_dir)
    location = location or os.path.join(source_dir, "invoices.parquet")
    intake.run_intake(spark, "invoices", location, target, max_files_per_trigger)
    intake.compact_intake(spark, "invoices", target)
    return delivery.delivery_otif_by_day(intake.current_state(spark, "invoices", target),
                                         src.raw("sales_orders"), src.raw("order_lines"))


def late_delivery_alerts(spark: SparkSession, source_dir: str, target: str | None = None,
                         location: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream invoice versions into alerts for deliveries over seven days
    late; returns every alert emitted so far."""
    target = _target(spark, "late_delivery_alerts", source_dir, target)
    src = C.sources(spark, source_dir)
    location = location or os.path.join(source_dir, "invoices.parquet")
    delivery.run_late_delivery_alerts(spark, location, src.raw("sales_orders"), target,
                                      max_files_per_trigger=max_files_per_trigger)
    return delivery.read_alerts(spark, target)
