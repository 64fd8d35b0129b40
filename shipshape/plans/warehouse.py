"""Warehouse jobs: dimensions, the fact and its per-line measures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators import dimensions as D
from shipshape.plans import common as C


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension covering, in whole years, every order date and
    expected delivery date of the sales orders."""
    orders = C.sources(spark, source_dir).raw("sales_orders")
    span = D.calendar_span(orders.select("order_date"), orders.select("expected_delivery_date"))
    return D.dim_date_covering(span)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: known categories, named category and buying group."""
    return C.customers_dim(C.sources(spark, source_dir))


def dim_stock_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock item dimension with supplier names."""
    return C.items_dim(C.sources(spark, source_dir))


def dim_delivery_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id and name of every delivery method in the lookup extract."""
    return D.dim_delivery_method(
        spark.read.parquet(os.path.join(source_dir, "delivery_methods.parquet")))


def dim_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """People dimension, everyone included."""
    return C.people_dim(C.sources(spark, source_dir))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line OTIF fact."""
    return C.fact(C.sources(spark, source_dir))


def _measure(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    return C.fact(C.sources(spark, source_dir)).select("order_line_id", column)


def total_line_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact line: ordered quantity times unit price, without tax."""
    return _measure(spark, source_dir, "total_line_value")


def is_in_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact line: picked at least the ordered quantity."""
    return _measure(spark, source_dir, "is_in_full")


def is_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact line: delivered by the expected day; NULL while unconfirmed."""
    return _measure(spark, source_dir, "is_on_time")


def is_otif(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact line: in full and on time; NULL while unconfirmed."""
    return _measure(spark, source_dir, "is_otif")


def days_late(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact line: days after the expected date, 0 if not late."""
    return _measure(spark, source_dir, "days_late")


def backorder_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact line: units ordered but not picked."""
    return _measure(spark, source_dir, "backorder_quantity")
