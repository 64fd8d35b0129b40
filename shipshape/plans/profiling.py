"""Exploration jobs run before designing the dimensions: which schemas and
tables the source system has, how big they are, and what their columns hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import profiling as P
from shipshape.plans import common as C
from shipshape.sources.schemas import EXTRACT_SCHEMAS, SCHEMA_OF_TABLE

# The core tables whose columns are profiled.
PROFILED_TABLES = ("sales_orders", "order_lines", "invoices", "customers", "stock_items",
                   "people")


def _tables(spark: SparkSession, source_dir: str) -> dict:
    src = C.sources(spark, source_dir)
    return {(SCHEMA_OF_TABLE[t], t): src.raw(t) for t in EXTRACT_SCHEMAS}


def schema_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source schemas with their table and row counts."""
    return P.schema_inventory(_tables(spark, source_dir))


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source tables by schema with their row counts."""
    return P.table_inventory(_tables(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of the core extracts: type, nulls, exact distinct count, minimum and maximum."""
    src = C.sources(spark, source_dir)
    return P.profile_tables({t: src.raw(t) for t in PROFILED_TABLES})


def column_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``column_profile`` with estimated distinct counts (about 2% error)."""
    src = C.sources(spark, source_dir)
    return P.profile_tables({t: src.raw(t) for t in PROFILED_TABLES}, approximate=True)


def explore_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole exploration in one table: every column of every extract with
    its schema, its table's size and the schema's size, and its profile
    (estimated distinct counts, so it stays cheap on large sources)."""
    src = C.sources(spark, source_dir)
    tables = _tables(spark, source_dir)
    inventory = P.table_inventory(tables)
    schemas = P.schema_inventory(tables).select(
        "table_schema", F.col("table_count").alias("schema_table_count"),
        F.col("row_count").alias("schema_row_count"))
    profile = P.profile_tables({t: src.raw(t) for t in EXTRACT_SCHEMAS}, approximate=True)
    return (inventory.withColumnRenamed("row_count", "table_row_count")
            .join(schemas, "table_schema")
            .join(profile, "table_name")
            .select("table_schema", "schema_table_count", "schema_row_count", "table_name",
                    "table_row_count", "ordinal_position", "column_name", "data_type",
                    "null_count", "distinct_count", "min_value", "max_value")
            .orderBy("table_schema", "table_name", "ordinal_position"))
