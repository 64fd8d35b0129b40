"""Jobs of the product-family investigation: which sizes fail OTIF, and is
it purchasing, replenishment or stock?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import analysis as A
from shipshape.plans import common as C


def otif_by_item(spark: SparkSession, source_dir: str,
                 family: str = C.FAMILY_PATTERN) -> DataFrame:
    """OTIF rate and quantities per item name and lead time of a product family, worst first."""
    src = C.sources(spark, source_dir)
    return A.otif_by_item(C.family_fact(src, family), src.raw("stock_items"), family)


def purchase_shortfall(spark: SparkSession, source_dir: str, family: str = C.FAMILY_PATTERN,
                       size_pattern: str = C.XL_PATTERN, tolerance: int = 1) -> DataFrame:
    """Purchase lines of a family's matching sizes received more than
    ``tolerance`` outers short, per item name."""
    src = C.sources(spark, source_dir)
    return A.purchase_shortfall(src.raw("purchase_order_lines"), src.raw("purchase_orders"),
                                src.raw("stock_items"), [family, size_pattern], tolerance)


def valid_from_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock items per valid-from date, largest first."""
    return A.valid_from_histogram(C.sources(spark, source_dir).raw("stock_items"))


def sales_by_item(spark: SparkSession, source_dir: str,
                  family: str = C.FAMILY_PATTERN) -> DataFrame:
    """Invoiced lines and units sold per item name of a product family."""
    src = C.sources(spark, source_dir)
    return A.sales_by_item(C.family_fact(src, family), src.raw("stock_items"), family)


def purchases_by_item(spark: SparkSession, source_dir: str,
                      family: str = C.FAMILY_PATTERN) -> DataFrame:
    """Purchase orders, outers received and truncated outers per line per item name of a family."""
    src = C.sources(spark, source_dir)
    return A.purchases_by_item(src.raw("purchase_order_lines"), src.raw("purchase_orders"),
                               src.raw("stock_items"), family)


def replenishment_gap(spark: SparkSession, source_dir: str, family: str = C.FAMILY_PATTERN,
                      units_per_outer: int = 12) -> DataFrame:
    """Units sold against units replenished per item name of a family, largest gap first."""
    src = C.sources(spark, source_dir)
    sales = A.sales_by_item(C.family_fact(src, family), src.raw("stock_items"), family)
    purchases = A.purchases_by_item(src.raw("purchase_order_lines"),
                                    src.raw("purchase_orders"), src.raw("stock_items"), family)
    return A.replenishment_gap(sales, purchases, units_per_outer)


def stock_on_hand(spark: SparkSession, source_dir: str,
                  family: str = C.FAMILY_PATTERN) -> DataFrame:
    """Current holdings of each item of a product family."""
    src = C.sources(spark, source_dir)
    return A.stock_on_hand(src.raw("stock_item_holdings"), src.raw("stock_items"), family)


def purchase_count_anomalies(spark: SparkSession, source_dir: str,
                             family: str = C.FAMILY_PATTERN, factor: float = 5.0) -> DataFrame:
    """Family items bought on ``factor`` times the family's median number of purchase orders."""
    src = C.sources(spark, source_dir)
    return A.purchase_count_anomalies(src.raw("purchase_order_lines"),
                                      src.raw("purchase_orders"), src.raw("stock_items"),
                                      family, factor)


def item_family_investigation(spark: SparkSession, source_dir: str,
                              family: str = C.FAMILY_PATTERN) -> DataFrame:
    """The root-cause study of a product family as one table per item name."""
    src = C.sources(spark, source_dir)
    return A.family_investigation(C.family_fact(src, family), src.raw("purchase_order_lines"),
                                  src.raw("purchase_orders"), src.raw("stock_items"),
                                  src.raw("stock_item_holdings"), family)
