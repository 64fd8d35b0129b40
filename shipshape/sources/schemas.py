"""Declared schemas of the twelve source extracts.

Ids are ``bigint``, money ``decimal(18,2)``, tax and weight ``decimal(18,3)``,
and times ``timestamp_ntz`` so that the calendar day of a time never shifts
with the session time zone.  The key of every extract is its first column.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, ByteType, DataType, DateType, DecimalType,
                               IntegerType, LongType, ShortType, StringType, StructField,
                               StructType, TimestampNTZType)

_SIMPLE_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "smallint": ShortType(),
    "tinyint": ByteType(), "string": StringType(), "boolean": BooleanType(),
    "date": DateType(), "timestamp_ntz": TimestampNTZType(),
}


def _data_type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def struct_of(columns: str) -> StructType:
    """Schema from ``"name type, name type, ..."`` (flat, simple types only)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, type_name = part.split()
        fields.append(StructField(name, _data_type(type_name), True))
    return StructType(fields)

_DDL = {
    "customer_categories":
        "customer_category_id bigint, customer_category_name string",
    "buying_groups":
        "buying_group_id bigint, buying_group_name string",
    "people":
        "person_id bigint, full_name string, preferred_name string, "
        "is_employee boolean, is_salesperson boolean, email_address string, "
        "phone_number string",
    "suppliers":
        "supplier_id bigint, supplier_name string, supplier_reference string, "
        "payment_days int",
    "stock_items":
        "stock_item_id bigint, stock_item_name string, supplier_id bigint, "
        "brand string, size string, lead_time_days int, quantity_per_outer int, "
        "is_chiller_stock boolean, tax_rate decimal(18,3), unit_price decimal(18,2), "
        "recommended_retail_price decimal(18,2), typical_weight_per_unit decimal(18,3), "
        "search_details string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "stock_item_holdings":
        "stock_item_id bigint, quantity_on_hand int, bin_location string, "
        "last_stocktake_quantity int, last_cost_price decimal(18,2), "
        "reorder_level int, target_stock_level int, last_edited_when timestamp_ntz",
    "customers":
        "customer_id bigint, customer_name string, bill_to_customer_id bigint, "
        "customer_category_id bigint, buying_group_id bigint, delivery_method_id bigint, "
        "credit_limit decimal(18,2), is_on_credit_hold boolean, payment_days int, "
        "delivery_postal_code string, phone_number string, account_opened_date date, "
        "last_edited_when timestamp_ntz",
    "sales_orders":
        "order_id bigint, customer_id bigint, salesperson_person_id bigint, "
        "picked_by_person_id bigint, contact_person_id bigint, order_date date, "
        "expected_delivery_date date, customer_purchase_order_number string, "
        "is_undersupply_backordered boolean, comments string, "
        "picking_completed_when timestamp_ntz, last_edited_when timestamp_ntz",
    "order_lines":
        "order_line_id bigint, order_id bigint, stock_item_id bigint, description string, "
        "package_type_id int, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
        "picked_quantity int, picking_completed_when timestamp_ntz, "
        "last_edited_when timestamp_ntz",
    "invoices":
        "invoice_id bigint, order_id bigint, customer_id bigint, delivery_method_id bigint, "
        "invoice_date date, confirmed_delivery_time timestamp_ntz, "
        "confirmed_received_by string, total_dry_items int, last_edited_when timestamp_ntz",
    "purchase_orders":
        "purchase_order_id bigint, supplier_id bigint, order_date date, "
        "expected_delivery_date date, delivery_method_id bigint, contact_person_id bigint, "
        "is_order_finalized boolean, supplier_reference string, "
        "last_edited_when timestamp_ntz",
    "purchase_order_lines":
        "purchase_order_line_id bigint, purchase_order_id bigint, stock_item_id bigint, "
        "description string, package_type_id int, ordered_outers int, received_outers int, "
        "expected_unit_price_per_outer decimal(18,2), last_receipt_date date, "
        "is_order_line_finalized boolean, last_edited_when timestamp_ntz",
}

EXTRACT_SCHEMAS: dict[str, StructType] = {
    name: struct_of(ddl) for name, ddl in _DDL.items()
}

# The ledger of stock movements is read with a declared schema too, but isn't
# one of the master and order extracts that the audits and profiles cover.
LEDGER_SCHEMAS: dict[str, StructType] = {
    "stock_movements": struct_of(
        "stock_movement_id bigint, stock_item_id bigint, movement_type string, "
        "order_id bigint, occurred_when timestamp_ntz, quantity int"),
}

# Source system schema that owns each extract, for the inventory jobs.
SCHEMA_OF_TABLE = {
    "customers": "sales",
    "customer_categories": "sales",
    "buying_groups": "sales",
    "sales_orders": "sales",
    "order_lines": "sales",
    "invoices": "sales",
    "stock_items": "warehouse",
    "stock_item_holdings": "warehouse",
    "suppliers": "purchasing",
    "purchase_orders": "purchasing",
    "purchase_order_lines": "purchasing",
    "people": "application",
}

# Extracts that carry every extracted version of a row; the current row per
# key is the one with the latest last_edited_when.
VERSIONED_TABLES = ("order_lines", "invoices", "purchase_order_lines")


def key_column(table: str) -> str:
    """Key of an extract: its first declared column."""
    return EXTRACT_SCHEMAS[table].fields[0].name
