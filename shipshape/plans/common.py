"""Shared inputs of the jobs: extracts, the fact, the family under study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators.dimensions import dim_customer, dim_people, dim_stock_item
from shipshape.operators.facts import fact_orders, fact_with_dates
from shipshape.sources.extracts import Sources

# The product family investigated for poor OTIF, and the size filter of the
# purchase-shortfall step ('%XL%' also matches XXL, 3XL and 4XL).
FAMILY_PATTERN = "%harbor crew tee%(red)%"
XL_PATTERN = "%XL%"
# Calendar span of the warehouse's date dimension.
CALENDAR_START = "2013-01-01"
CALENDAR_END = "2016-12-31"


def sources(spark: SparkSession, source_dir: str) -> Sources:
    """Extract reader for one source folder."""
    return Sources(spark, source_dir)


def fact(src: Sources) -> DataFrame:
    """The OTIF fact built from the folder's extracts."""
    return fact_orders(src.raw("order_lines"), src.raw("sales_orders"), src.raw("invoices"))


def family_fact(src: Sources, pattern: str) -> DataFrame:
    """The fact restricted to items whose name matches ``pattern``.

    Current lines are reduced to the family's item ids before meeting orders
    and invoices, so the joins only see the family's lines.  Family
    membership is decided on the current version of each line.
    """
    from shipshape.functions.names import matches_pattern
    ids = src.raw("stock_items").where(matches_pattern("stock_item_name", pattern)) \
        .select("stock_item_id")
    lines = src.current("order_lines").join(ids, "stock_item_id", "left_semi")
    return fact_orders(lines, src.raw("sales_orders"), src.current("invoices"),
                       reduce_versions=False)


def fact_dates(src: Sources) -> DataFrame:
    """The fact with order, expected and delivery dates."""
    return fact_with_dates(src.raw("order_lines"), src.raw("sales_orders"), src.raw("invoices"))


def customers_dim(src: Sources) -> DataFrame:
    """Customer dimension from the folder's extracts."""
    return dim_customer(src.raw("customers"), src.raw("customer_categories"),
                        src.raw("buying_groups"))


def items_dim(src: Sources) -> DataFrame:
    """Stock item dimension from the folder's extracts."""
    return dim_stock_item(src.raw("stock_items"), src.raw("suppliers"))


def people_dim(src: Sources) -> DataFrame:
    """People dimension from the folder's extracts."""
    return dim_people(src.raw("people"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the cluster's shared folder."""
    from shipshape.session import shared_dir
    return shared_dir(spark)
