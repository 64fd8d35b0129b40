"""Column rules of the warehouse tables: required columns, string
length limits and numeric ranges that their declared types impose."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class ColumnRules:
    """What a table's stored columns must satisfy.

    ``nullable`` lists the columns allowed to hold NULL; every other column
    is required.  ``max_length`` bounds strings in characters.  ``ranges``
    gives the inclusive bounds of columns that are narrowed on store.
    """
    nullable: frozenset = field(default_factory=frozenset)
    max_length: dict = field(default_factory=dict)
    ranges: dict = field(default_factory=dict)


TINYINT = (-128, 127)
SMALLINT = (-32768, 32767)
DECIMAL_18_2 = (Decimal("-9999999999999999.99"), Decimal("9999999999999999.99"))

DIM_DATE = ColumnRules(
    max_length={"day_name": 10, "month_name": 10, "quarter_name": 6},
    ranges={"day_of_week": TINYINT, "day_of_month": TINYINT, "day_of_year": SMALLINT,
            "week_number": TINYINT, "month": TINYINT, "quarter": TINYINT, "year": SMALLINT})

DIM_CUSTOMER = ColumnRules(
    nullable=frozenset({"credit_limit"}),
    max_length={"customer_name": 100, "customer_category": 50, "buying_group": 50,
                "delivery_postal_code": 10})

DIM_STOCK_ITEM = ColumnRules(
    nullable=frozenset({"supplier_name", "brand", "size"}),
    max_length={"stock_item_name": 100, "supplier_name": 100, "brand": 50, "size": 20})

DIM_PEOPLE = ColumnRules(
    nullable=frozenset({"email_address"}),
    max_length={"full_name": 50, "email_address": 256})

FACT_ORDERS = ColumnRules(
    nullable=frozenset({"picked_by_person_id", "is_on_time", "is_otif", "days_late"}),
    ranges={"total_line_value": DECIMAL_18_2})

WAREHOUSE_RULES = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_stock_item": DIM_STOCK_ITEM,
    "dim_people": DIM_PEOPLE,
    "fact_orders": FACT_ORDERS,
}

# Declared keys of the warehouse tables.
WAREHOUSE_KEYS = {
    "dim_date": "date_key",
    "dim_customer": "customer_id",
    "dim_stock_item": "stock_item_id",
    "dim_people": "person_id",
    "fact_orders": "order_line_id",
}
