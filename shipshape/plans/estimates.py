"""Jobs built on approximate aggregates and iterative resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators import estimates as E
from shipshape.operators.accounts import resolve_bill_to
from shipshape.plans import common as C


def approx_days_late_percentiles(spark: SparkSession, source_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days late per customer category."""
    src = C.sources(spark, source_dir)
    return E.approx_days_late_percentiles(C.fact(src), C.customers_dim(src), accuracy)


def approx_distinct_customers_per_item(spark: SparkSession, source_dir: str,
                                       rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers per item, with exact line counts."""
    return E.approx_distinct_customers_per_item(C.fact(C.sources(spark, source_dir)), rsd)


def heavy_hitter_items(spark: SparkSession, source_dir: str,
                       min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of all fact lines."""
    return E.heavy_hitter_items(C.fact(C.sources(spark, source_dir)), min_share)


def billing_account_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's ultimate billing account and the links followed."""
    C.ensure_checkpoint_dir(spark)
    return resolve_bill_to(C.sources(spark, source_dir).raw("customers"))
