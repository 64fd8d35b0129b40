"""Data-quality jobs over the raw extracts and the built warehouse."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import orders as O
from shipshape.operators import quality as Q
from shipshape.operators.id_blocks import rows_with_ids, store_ids
from shipshape.operators.table_rules import WAREHOUSE_RULES
from shipshape.operators.dimensions import dim_date as build_dim_date
from shipshape.operators.facts import FACT_COLUMNS, scored_lines
from shipshape.plans import common as C
from shipshape.session import job_dir, stable_run_id
from shipshape.sources.extracts import current_rows
from shipshape.sources.schemas import EXTRACT_SCHEMAS, VERSIONED_TABLES, key_column


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL keys (the first column) in each raw extract."""
    src = C.sources(spark, source_dir)
    return Q.primary_key_violations(src.all_raw(), {t: key_column(t) for t in EXTRACT_SCHEMAS},
                                    mostly_unique=EXTRACT_SCHEMAS.keys() - VERSIONED_TABLES)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact references with no row in the customer, item, date or people
    dimension."""
    src = C.sources(spark, source_dir)
    return Q.foreign_key_violations(
        C.fact(src), C.customers_dim(src), C.items_dim(src),
        build_dim_date(spark, C.CALENDAR_START, C.CALENDAR_END), C.people_dim(src))


def warehouse_tables_unchecked(spark: SparkSession, src) -> dict[str, DataFrame]:
    """The warehouse tables as built, before any narrowing cast."""
    scored = scored_lines(src.raw("order_lines"), src.raw("sales_orders"), src.raw("invoices"))
    return {
        "dim_date": build_dim_date(spark, C.CALENDAR_START, C.CALENDAR_END, narrow=False),
        "dim_customer": C.customers_dim(src),
        "dim_stock_item": C.items_dim(src),
        "dim_people": C.people_dim(src),
        "fact_orders": scored.select(*FACT_COLUMNS),
    }


def column_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in required columns, over-long strings and out-of-range numbers
    in each warehouse table, checked before narrowing."""
    tables = warehouse_tables_unchecked(spark, C.sources(spark, source_dir))
    return reduce(lambda a, b: a.unionByName(b), [
        Q.column_violations(name, df, WAREHOUSE_RULES[name]) for name, df in tables.items()])


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source lines against loaded, uninvoiced and unconfirmed fact lines, in one row."""
    src = C.sources(spark, source_dir)
    return O.load_reconciliation(src.raw("order_lines"), src.raw("sales_orders"),
                                 src.raw("invoices"))


def constant_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice-extract columns holding one value throughout."""
    return Q.constant_columns(C.sources(spark, source_dir).raw("invoices"))


# Every reference between the extracts: relation name -> (child table,
# child column, parent table, parent key).
SOURCE_RELATIONS = {
    "order_lines.order_id": ("order_lines", "order_id", "sales_orders", "order_id"),
    "order_lines.stock_item_id": ("order_lines", "stock_item_id", "stock_items", "stock_item_id"),
    "purchase_order_lines.stock_item_id":
        ("purchase_order_lines", "stock_item_id", "stock_items", "stock_item_id"),
    "stock_item_holdings.stock_item_id":
        ("stock_item_holdings", "stock_item_id", "stock_items", "stock_item_id"),
    "invoices.order_id": ("invoices", "order_id", "sales_orders", "order_id"),
    "sales_orders.customer_id": ("sales_orders", "customer_id", "customers", "customer_id"),
    "customers.bill_to_customer_id":
        ("customers", "bill_to_customer_id", "customers", "customer_id"),
    "sales_orders.salesperson_person_id":
        ("sales_orders", "salesperson_person_id", "people", "person_id"),
    "sales_orders.picked_by_person_id":
        ("sales_orders", "picked_by_person_id", "people", "person_id"),
    "sales_orders.contact_person_id":
        ("sales_orders", "contact_person_id", "people", "person_id"),
    "customers.customer_category_id":
        ("customers", "customer_category_id", "customer_categories", "customer_category_id"),
    "customers.buying_group_id":
        ("customers", "buying_group_id", "buying_groups", "buying_group_id"),
    "stock_items.supplier_id": ("stock_items", "supplier_id", "suppliers", "supplier_id"),
    "purchase_orders.supplier_id": ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    "purchase_order_lines.purchase_order_id":
        ("purchase_order_lines", "purchase_order_id", "purchase_orders", "purchase_order_id"),
}


def source_referential_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values with no parent row across every reference between the
    extracts.

    The values without a parent are found among all versions of the rows.  Only
    the lines and invoices that ever held one are then reduced to their current
    version and counted, so sound rows are neither sorted nor shuffled.
    """
    src = C.sources(spark, source_dir)
    by_child: dict[str, dict[str, str]] = {}
    by_parent: dict[str, dict[str, str]] = {}
    for rel, (child, col, parent, key) in SOURCE_RELATIONS.items():
        by_child.setdefault(child, {})[rel] = col
        by_parent.setdefault(parent, {})[rel] = key
    parents = [(src.raw(t), rels) for t, rels in by_parent.items()]
    folder = job_dir(spark, "source_referential_audit")
    Q.orphan_blocks([(src.raw(t), rels) for t, rels in by_child.items()], parents) \
        .write.parquet(os.path.join(folder, "orphans"))
    orphans = spark.read.parquet(os.path.join(folder, "orphans"))
    children = []
    for table, rels in by_child.items():
        rows, key = src.raw(table), key_column(table)
        if table in VERSIONED_TABLES:
            ids = store_ids(Q.keys_of_orphans(rows, key, rels, orphans), os.path.join(folder, table))
            rows = current_rows(rows_with_ids(rows, key, ids)
                                .unionByName(rows.where(F.col(key).isNull())), table)
        children.append((rows, rels))
    return Q.orphan_references(children, parents)


def extract_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, exact repeats and multi-version keys of every raw extract."""
    src = C.sources(spark, source_dir)
    return reduce(lambda a, b: a.unionByName(b), [
        Q.duplicate_report(t, src.raw(t), key_column(t)) for t in EXTRACT_SCHEMAS])


def quarantine_invalid_order_lines(spark: SparkSession, source_dir: str,
                                   target: str | None = None) -> DataFrame:
    """Validate current order lines; store passing lines as the staged table
    and failing lines, with their first failing rule, as the quarantine.

    The two tables lie under ``target`` (default: a folder below the shared
    folder fixed by the source folder) as ``staged`` and ``quarantine`` and
    replace those of an earlier run.  Returns the quarantined lines as stored.
    """
    src = C.sources(spark, source_dir)
    C.ensure_checkpoint_dir(spark)
    unknown = os.path.join(job_dir(spark, "quarantine_invalid_order_lines"), "unknown")
    Q.unknown_line_references(src.raw("order_lines"), src.raw("sales_orders"),
                              src.raw("stock_items")).write.parquet(unknown)
    checked = Q.validate_order_lines(src.current("order_lines"),
                                     spark.read.parquet(unknown)).checkpoint()
    target = target or job_dir(spark, "quarantine_invalid_order_lines", stable_run_id(source_dir))
    checked.where("reason is null").drop("reason") \
        .write.mode("overwrite").parquet(os.path.join(target, "staged"))
    checked.where("reason is not null") \
        .write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    return spark.read.parquet(os.path.join(target, "quarantine")) \
        .select("order_line_id", "order_id", "stock_item_id", "reason")


def item_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item names shared by several items once case and trailing blanks are ignored."""
    return Q.item_name_collisions(C.sources(spark, source_dir).raw("stock_items"))


def late_confirmation_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices confirmed in a later version, with the fact lines they rescored."""
    src = C.sources(spark, source_dir)
    return O.late_confirmation_impact(src.raw("invoices"), src.raw("sales_orders"), C.fact(src))


def uninvoiced_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with current lines but no current invoice."""
    src = C.sources(spark, source_dir)
    return O.uninvoiced_open_orders(src.raw("order_lines"), src.raw("sales_orders"),
                                    src.raw("invoices"))


def unconfirmed_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current invoices still waiting for a delivery confirmation."""
    src = C.sources(spark, source_dir)
    return O.unconfirmed_deliveries(src.raw("order_lines"), src.raw("sales_orders"),
                                    src.raw("invoices"))
