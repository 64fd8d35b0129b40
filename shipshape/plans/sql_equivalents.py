"""Plain-SQL statements of what the jobs compute, for checking them.

Each constant is one self-contained statement over the raw extracts (as
tables or views named after them) in the DuckDB dialect.  They restate each
job's result the simple way -- no attention to scale -- so the test-suite
can compare the Spark job against an independent engine.  Spark-specific
choices do not leak in: rates use integer arithmetic, name keys use
``lower(rtrim(name, ' '))``.
"""

from __future__ import annotations


def pct(n: str, d: str) -> str:
    """Exact rate in hundredths, rounded half up, as DECIMAL(5,2)."""
    return (f"CAST(CAST((20000 * CAST({n} AS BIGINT) + CAST({d} AS BIGINT)) // "
            f"(2 * CAST({d} AS BIGINT)) AS DOUBLE) / 100 AS DECIMAL(5,2))")


def name_key(col: str) -> str:
    return f"lower(rtrim({col}, ' '))"


def date_key(col: str) -> str:
    return f"CAST(strftime({col}, '%Y%m%d') AS INTEGER)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CURRENT_LINES = """current_lines AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)"""

CURRENT_INVOICES = """current_invoices AS (
  SELECT * FROM invoices
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY last_edited_when DESC) = 1)"""

CURRENT_PO_LINES = """current_po_lines AS (
  SELECT l.*, p.supplier_id, p.order_date AS po_order_date,
         p.expected_delivery_date AS po_expected_delivery_date
  FROM (SELECT * FROM purchase_order_lines
        QUALIFY row_number() OVER (PARTITION BY purchase_order_line_id
                                   ORDER BY last_edited_when DESC) = 1) l
  JOIN purchase_orders p ON l.purchase_order_id = p.purchase_order_id)"""

FACT = f"""fact AS (
  SELECT l.order_line_id, l.order_id, o.customer_id, l.stock_item_id,
         o.salesperson_person_id, o.picked_by_person_id,
         {date_key('o.order_date')} AS order_date_key,
         {date_key('o.expected_delivery_date')} AS expected_delivery_date_key,
         l.quantity, l.picked_quantity, l.unit_price,
         CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS total_line_value,
         coalesce(l.picked_quantity >= l.quantity, false) AS is_in_full,
         CASE WHEN i.confirmed_delivery_time IS NULL THEN NULL
              ELSE CAST(i.confirmed_delivery_time AS DATE) <= o.expected_delivery_date END
           AS is_on_time,
         CASE WHEN i.confirmed_delivery_time IS NULL THEN NULL
              ELSE l.picked_quantity >= l.quantity
                   AND CAST(i.confirmed_delivery_time AS DATE) <= o.expected_delivery_date END
           AS is_otif,
         CASE WHEN i.confirmed_delivery_time IS NULL THEN NULL
              ELSE CAST(greatest(date_diff('day', o.expected_delivery_date,
                                           CAST(i.confirmed_delivery_time AS DATE)), 0)
                        AS INTEGER) END AS days_late,
         CAST(greatest(l.quantity - l.picked_quantity, 0) AS INTEGER) AS backorder_quantity,
         o.order_date, o.expected_delivery_date, i.confirmed_delivery_time
  FROM current_lines l
  JOIN sales_orders o ON l.order_id = o.order_id
  JOIN current_invoices i ON i.order_id = o.order_id)"""

WITH_FACT = _with(CURRENT_LINES, CURRENT_INVOICES, FACT)

FACT_COLUMNS = ("order_line_id, order_id, customer_id, stock_item_id, salesperson_person_id, "
                "picked_by_person_id, order_date_key, expected_delivery_date_key, quantity, "
                "picked_quantity, unit_price, total_line_value, is_in_full, is_on_time, "
                "is_otif, days_late, backorder_quantity")

FAMILY = "'%harbor crew tee%(red)%'"

DIM_CUSTOMER_BODY = """SELECT c.customer_id, c.customer_name,
       cc.customer_category_name AS customer_category,
       coalesce(bg.buying_group_name, 'No Buying Group') AS buying_group,
       c.delivery_method_id, c.credit_limit, c.is_on_credit_hold, c.payment_days,
       c.delivery_postal_code
FROM customers c
JOIN customer_categories cc ON c.customer_category_id = cc.customer_category_id
LEFT JOIN buying_groups bg ON c.buying_group_id = bg.buying_group_id"""

DIM_CUSTOMER = DIM_CUSTOMER_BODY

DIM_STOCK_ITEM = """SELECT s.stock_item_id, s.stock_item_name, s.supplier_id, p.supplier_name,
       s.brand, s.size, s.is_chiller_stock, s.lead_time_days, s.unit_price, s.tax_rate
FROM stock_items s LEFT JOIN suppliers p ON s.supplier_id = p.supplier_id"""

DIM_PEOPLE = """SELECT person_id, full_name, is_employee, is_salesperson, email_address
FROM people"""

DIM_DATE_BODY = f"""SELECT {date_key('d')} AS date_key, d AS full_date,
       CAST(dayofweek(d) + 1 AS TINYINT) AS day_of_week, dayname(d) AS day_name,
       CAST(day(d) AS TINYINT) AS day_of_month, CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) + 1 - 2) // 7 + 1 AS TINYINT)
         AS week_number,
       CAST(month(d) AS TINYINT) AS month, monthname(d) AS month_name,
       CAST(quarter(d) AS TINYINT) AS quarter, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
       CAST(year(d) AS SMALLINT) AS year, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(DATE '2013-01-01', DATE '2016-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY))"""

DIM_DATE = DIM_DATE_BODY.replace(
    "range(DATE '2013-01-01', DATE '2016-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY)",
    "range((SELECT CAST(date_trunc('year', least(min(order_date), "
    "min(expected_delivery_date))) AS DATE) FROM sales_orders), "
    "(SELECT CAST(date_trunc('year', greatest(max(order_date), max(expected_delivery_date))) "
    "+ INTERVAL 1 YEAR AS DATE) FROM sales_orders), INTERVAL 1 DAY)")

FACT_ORDERS = WITH_FACT + f"SELECT {FACT_COLUMNS} FROM fact"

TOTAL_LINE_VALUE = WITH_FACT + "SELECT order_line_id, total_line_value FROM fact"
IS_IN_FULL = WITH_FACT + "SELECT order_line_id, is_in_full FROM fact"
IS_ON_TIME = WITH_FACT + "SELECT order_line_id, is_on_time FROM fact"
IS_OTIF = WITH_FACT + "SELECT order_line_id, is_otif FROM fact"
DAYS_LATE = WITH_FACT + "SELECT order_line_id, days_late FROM fact"
BACKORDER_QUANTITY = WITH_FACT + "SELECT order_line_id, backorder_quantity FROM fact"

OTIF_BY_ITEM = WITH_FACT + f"""SELECT
       min(min(s.stock_item_name)) OVER (PARTITION BY {name_key('s.stock_item_name')})
         AS stock_item_name, s.lead_time_days,
       count(*) AS total_orders, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CASE WHEN f.is_otif = false THEN f.quantity ELSE 0 END) AS BIGINT)
         AS quantity_on_late_orders,
       CASE WHEN count(f.is_otif) = 0 THEN NULL
            ELSE {pct('count(*) FILTER (WHERE f.is_otif)', 'count(*)')} END AS otif_pct
FROM fact f JOIN stock_items s ON f.stock_item_id = s.stock_item_id
WHERE s.stock_item_name ILIKE {FAMILY}
GROUP BY {name_key('s.stock_item_name')}, s.lead_time_days"""

PURCHASE_SHORTFALL = _with(CURRENT_PO_LINES) + f"""SELECT min(s.stock_item_name) AS stock_item_name,
       count(*) AS total_po_lines, count(DISTINCT l.purchase_order_id) AS total_pos,
       CAST(sum(l.ordered_outers) AS BIGINT) AS total_ordered,
       CAST(sum(l.received_outers) AS BIGINT) AS total_received,
       CAST(sum(l.ordered_outers) - sum(l.received_outers) AS BIGINT) AS total_missed,
       min(l.po_order_date) AS first_po, max(l.po_order_date) AS last_po,
       CAST(max(CAST(l.is_order_line_finalized AS INTEGER)) AS INTEGER) AS is_finalized
FROM current_po_lines l JOIN stock_items s ON l.stock_item_id = s.stock_item_id
WHERE s.stock_item_name ILIKE {FAMILY} AND s.stock_item_name ILIKE '%XL%'
  AND l.ordered_outers - l.received_outers > 1
GROUP BY {name_key('s.stock_item_name')}"""

VALID_FROM_HISTOGRAM = """SELECT CAST(valid_from AS DATE) AS valid_from_date, count(*) AS item_count
FROM stock_items GROUP BY 1"""

SALES_BY_ITEM_BODY = f"""SELECT min(s.stock_item_name) AS stock_item_name,
       count(DISTINCT f.order_line_id) AS total_sales_orders,
       CAST(sum(f.quantity) AS BIGINT) AS total_units_sold
FROM fact f JOIN stock_items s ON f.stock_item_id = s.stock_item_id
WHERE s.stock_item_name ILIKE {FAMILY}
GROUP BY {name_key('s.stock_item_name')}"""

SALES_BY_ITEM = WITH_FACT + SALES_BY_ITEM_BODY

PURCHASES_BY_ITEM_BODY = f"""SELECT min(s.stock_item_name) AS stock_item_name,
       count(DISTINCT l.purchase_order_id) AS total_pos,
       CAST(sum(l.received_outers) AS BIGINT) AS total_outers_received,
       CAST(sum(l.ordered_outers) // count(*) AS BIGINT) AS avg_outers_per_po
FROM current_po_lines l JOIN stock_items s ON l.stock_item_id = s.stock_item_id
WHERE s.stock_item_name ILIKE {FAMILY}
GROUP BY {name_key('s.stock_item_name')}"""

PURCHASES_BY_ITEM = _with(CURRENT_PO_LINES) + PURCHASES_BY_ITEM_BODY

REPLENISHMENT_GAP = _with(CURRENT_LINES, CURRENT_INVOICES, FACT, CURRENT_PO_LINES,
                          f"sales AS ({SALES_BY_ITEM_BODY})",
                          f"purchases AS ({PURCHASES_BY_ITEM_BODY})") + f"""SELECT
       s.stock_item_name, s.total_sales_orders, s.total_units_sold, p.total_pos,
       p.total_outers_received, CAST(p.total_outers_received * 12 AS BIGINT)
         AS total_units_replenished,
       CAST(p.avg_outers_per_po * 12 AS BIGINT) AS avg_units_per_delivery,
       CAST(s.total_units_sold - p.total_outers_received * 12 AS BIGINT) AS replenishment_gap
FROM sales s LEFT JOIN purchases p
  ON {name_key('s.stock_item_name')} = {name_key('p.stock_item_name')}"""

STOCK_ON_HAND = f"""SELECT s.stock_item_name, h.quantity_on_hand, h.bin_location,
       h.last_stocktake_quantity, h.last_edited_when
FROM stock_items s JOIN stock_item_holdings h ON s.stock_item_id = h.stock_item_id
WHERE s.stock_item_name ILIKE {FAMILY}"""

PURCHASE_COUNT_ANOMALIES = _with(CURRENT_PO_LINES, f"""per_item AS (
  SELECT s.stock_item_id, s.stock_item_name, count(DISTINCT l.purchase_order_id) AS total_pos
  FROM current_po_lines l JOIN stock_items s ON l.stock_item_id = s.stock_item_id
  WHERE s.stock_item_name ILIKE {FAMILY}
  GROUP BY 1, 2)""", """med AS (SELECT CAST(median(total_pos) AS DOUBLE) AS m FROM per_item)""") + \
    """SELECT stock_item_id, stock_item_name, total_pos, m AS family_median_pos,
       total_pos / m AS ratio
FROM per_item, med WHERE total_pos >= 5 * m"""


# --- data quality -----------------------------------------------------------

_TABLE_KEYS = {
    "customer_categories": "customer_category_id", "buying_groups": "buying_group_id",
    "people": "person_id", "suppliers": "supplier_id", "stock_items": "stock_item_id",
    "stock_item_holdings": "stock_item_id", "customers": "customer_id",
    "sales_orders": "order_id", "order_lines": "order_line_id", "invoices": "invoice_id",
    "purchase_orders": "purchase_order_id", "purchase_order_lines": "purchase_order_line_id",
}
_VERSIONED = ("order_lines", "invoices", "purchase_order_lines")

PRIMARY_KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in _TABLE_KEYS.items())

_FK_RELATIONS = [
    ("customer", "customer_id", "dim_customer", "customer_id"),
    ("stock_item", "stock_item_id", "dim_stock_item", "stock_item_id"),
    ("order_date", "order_date_key", "dim_date", "date_key"),
    ("expected_date", "expected_delivery_date_key", "dim_date", "date_key"),
    ("salesperson", "salesperson_person_id", "dim_people", "person_id"),
    ("picker", "picked_by_person_id", "dim_people", "person_id"),
]

FOREIGN_KEY_VIOLATIONS = _with(
    CURRENT_LINES, CURRENT_INVOICES, FACT,
    f"dim_customer AS ({DIM_CUSTOMER_BODY})", f"dim_stock_item AS ({DIM_STOCK_ITEM})",
    f"dim_people AS ({DIM_PEOPLE})", f"dim_date AS ({DIM_DATE_BODY})") + "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, CAST(f.{col} AS BIGINT) AS key_value, count(*) AS row_count "
    f"FROM fact f WHERE f.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {dim} d WHERE d.{key} = f.{col}) GROUP BY 2"
    for rel, col, dim, key in _FK_RELATIONS)


def _column_checks(table: str, columns: list[str], nullable: set, lengths: dict) -> list[str]:
    out = []
    for c in columns:
        if c not in nullable:
            out.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'null' AS rule, "
                       f"count(*) FILTER (WHERE {c} IS NULL) AS row_count FROM {table}")
        if c in lengths:
            out.append(f"SELECT '{table}', '{c}', 'too_long', "
                       f"count(*) FILTER (WHERE length({c}) > {lengths[c]}) FROM {table}")
    return out


_WAREHOUSE_COLUMNS = {
    "dim_date": (["date_key", "full_date", "day_of_week", "day_name", "day_of_month",
                  "day_of_year", "week_number", "month", "month_name", "quarter",
                  "quarter_name", "year", "is_weekend"], set(),
                 {"day_name": 10, "month_name": 10, "quarter_name": 6}),
    "dim_customer": (["customer_id", "customer_name", "customer_category", "buying_group",
                      "delivery_method_id", "credit_limit", "is_on_credit_hold",
                      "payment_days", "delivery_postal_code"], {"credit_limit"},
                     {"customer_name": 100, "customer_category": 50, "buying_group": 50,
                      "delivery_postal_code": 10}),
    "dim_stock_item": (["stock_item_id", "stock_item_name", "supplier_id", "supplier_name",
                        "brand", "size", "is_chiller_stock", "lead_time_days", "unit_price",
                        "tax_rate"], {"supplier_name", "brand", "size"},
                       {"stock_item_name": 100, "supplier_name": 100, "brand": 50, "size": 20}),
    "dim_people": (["person_id", "full_name", "is_employee", "is_salesperson",
                    "email_address"], {"email_address"},
                   {"full_name": 50, "email_address": 256}),
    "fact_orders": ([c.strip() for c in FACT_COLUMNS.split(",")],
                    {"picked_by_person_id", "is_on_time", "is_otif", "days_late"}, {}),
}

COLUMN_VIOLATIONS = _with(
    CURRENT_LINES, CURRENT_INVOICES, FACT, f"fact_orders AS (SELECT {FACT_COLUMNS} FROM fact)",
    f"dim_customer AS ({DIM_CUSTOMER_BODY})", f"dim_stock_item AS ({DIM_STOCK_ITEM})",
    f"dim_people AS ({DIM_PEOPLE})", f"dim_date AS ({DIM_DATE_BODY})") + \
    "SELECT * FROM (\n" + "\nUNION ALL\n".join(
        check for t, (cols, nullable, lengths) in _WAREHOUSE_COLUMNS.items()
        for check in _column_checks(t, cols, nullable, lengths)) + "\n) WHERE row_count > 0"

LOAD_RECONCILIATION = WITH_FACT + f"""SELECT s.source_lines, f.loaded_lines,
       u.uninvoiced_lines, {pct('f.loaded_lines', 's.source_lines')} AS loaded_pct,
       f.unconfirmed_lines, f.unconfirmed_orders
FROM (SELECT count(*) AS source_lines FROM current_lines) s,
     (SELECT count(*) AS loaded_lines,
             count(*) FILTER (WHERE is_otif IS NULL) AS unconfirmed_lines,
             count(DISTINCT order_id) FILTER (WHERE is_otif IS NULL) AS unconfirmed_orders
      FROM fact) f,
     (SELECT count(*) AS uninvoiced_lines FROM current_lines l
      WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.order_line_id = l.order_line_id)) u"""

_INVOICE_COLUMNS = ["invoice_id", "order_id", "customer_id", "delivery_method_id",
                    "invoice_date", "confirmed_delivery_time", "confirmed_received_by",
                    "total_dry_items", "last_edited_when"]

CONSTANT_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count({c}) = 0 THEN NULL "
    f"ELSE CAST(min({c}) AS VARCHAR) END AS value, count(*) AS row_count FROM invoices "
    f"HAVING count({c}) = 0 OR (count({c}) = count(*) AND count(DISTINCT {c}) = 1)"
    for c in _INVOICE_COLUMNS)

_SOURCE_RELATIONS = [
    ("order_lines.order_id", "order_lines", "order_id", "sales_orders", "order_id"),
    ("order_lines.stock_item_id", "order_lines", "stock_item_id", "stock_items", "stock_item_id"),
    ("purchase_order_lines.stock_item_id", "purchase_order_lines", "stock_item_id",
     "stock_items", "stock_item_id"),
    ("stock_item_holdings.stock_item_id", "stock_item_holdings", "stock_item_id",
     "stock_items", "stock_item_id"),
    ("invoices.order_id", "invoices", "order_id", "sales_orders", "order_id"),
    ("sales_orders.customer_id", "sales_orders", "customer_id", "customers", "customer_id"),
    ("customers.bill_to_customer_id", "customers", "bill_to_customer_id", "customers",
     "customer_id"),
    ("sales_orders.salesperson_person_id", "sales_orders", "salesperson_person_id", "people",
     "person_id"),
    ("sales_orders.picked_by_person_id", "sales_orders", "picked_by_person_id", "people",
     "person_id"),
    ("sales_orders.contact_person_id", "sales_orders", "contact_person_id", "people",
     "person_id"),
    ("customers.customer_category_id", "customers", "customer_category_id",
     "customer_categories", "customer_category_id"),
    ("customers.buying_group_id", "customers", "buying_group_id", "buying_groups",
     "buying_group_id"),
    ("stock_items.supplier_id", "stock_items", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders.supplier_id", "purchase_orders", "supplier_id", "suppliers",
     "supplier_id"),
    ("purchase_order_lines.purchase_order_id", "purchase_order_lines", "purchase_order_id",
     "purchase_orders", "purchase_order_id"),
]


def _current_sql(table: str) -> str:
    if table in _VERSIONED:
        return (f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY "
                f"{_TABLE_KEYS[table]} ORDER BY last_edited_when DESC) = 1)")
    return f"(SELECT DISTINCT * FROM {table})"


SOURCE_REFERENTIAL_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, CAST(c.{col} AS BIGINT) AS key_value, count(*) AS row_count "
    f"FROM {_current_sql(child)} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{col}) GROUP BY 2"
    for rel, child, col, parent, key in _SOURCE_RELATIONS)

EXTRACT_DUPLICATE_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, r.n AS row_count, d.n AS distinct_rows, "
    f"r.n - d.n AS repeated_rows, v.n AS versioned_keys "
    f"FROM (SELECT count(*) AS n FROM {t}) r, "
    f"(SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {t})) d, "
    f"(SELECT count(*) AS n FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2)) v"
    for t, k in _TABLE_KEYS.items())

QUARANTINE_INVALID_ORDER_LINES = _with(CURRENT_LINES) + """SELECT * FROM (
  SELECT l.order_line_id, l.order_id, l.stock_item_id,
         CASE WHEN l.order_id IS NULL
                   OR NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = l.order_id)
                THEN 'missing_order'
              WHEN l.stock_item_id IS NULL
                   OR NOT EXISTS (SELECT 1 FROM stock_items s
                                  WHERE s.stock_item_id = l.stock_item_id)
                THEN 'unknown_item'
              WHEN l.quantity <= 0 OR l.picked_quantity < 0 THEN 'bad_quantity'
              WHEN l.unit_price IS NULL OR l.unit_price <= 0 THEN 'bad_price'
         END AS reason
  FROM current_lines l) WHERE reason IS NOT NULL"""

ITEM_NAME_COLLISIONS = f"""SELECT min(stock_item_name) AS stock_item_name, count(*) AS item_count,
       count(DISTINCT stock_item_name) AS spelling_count
FROM stock_items GROUP BY {name_key('stock_item_name')} HAVING count(*) >= 2"""

LATE_CONFIRMATION_IMPACT = WITH_FACT + """, per_invoice AS (
  SELECT invoice_id, min(last_edited_when) AS first_seen,
         count(*) FILTER (WHERE confirmed_delivery_time IS NULL) AS unconfirmed_versions
  FROM invoices GROUP BY invoice_id)
SELECT c.invoice_id, c.order_id, p.first_seen, c.confirmed_delivery_time AS confirmed_at,
       coalesce((SELECT count(*) FROM fact f WHERE f.order_id = c.order_id), 0) AS fact_lines,
       CASE WHEN o.order_id IS NULL THEN NULL
            ELSE CAST(c.confirmed_delivery_time AS DATE) <= o.expected_delivery_date END
         AS is_on_time
FROM current_invoices c JOIN per_invoice p ON c.invoice_id = p.invoice_id
LEFT JOIN sales_orders o ON o.order_id = c.order_id
WHERE c.confirmed_delivery_time IS NOT NULL AND p.unconfirmed_versions > 0"""

UNINVOICED_OPEN_ORDERS = _with(CURRENT_LINES, CURRENT_INVOICES) + """SELECT o.order_id,
       o.customer_id, o.order_date, count(*) AS line_count,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(28,2)) AS order_value
FROM sales_orders o JOIN current_lines l ON l.order_id = o.order_id
WHERE NOT EXISTS (SELECT 1 FROM current_invoices i WHERE i.order_id = o.order_id)
GROUP BY o.order_id, o.customer_id, o.order_date"""

UNCONFIRMED_DELIVERIES = _with(CURRENT_LINES, CURRENT_INVOICES) + """SELECT i.invoice_id,
       i.order_id, i.customer_id, i.invoice_date, o.expected_delivery_date,
       (SELECT count(*) FROM current_lines l WHERE l.order_id = i.order_id) AS line_count
FROM current_invoices i JOIN sales_orders o ON o.order_id = i.order_id
WHERE i.confirmed_delivery_time IS NULL"""


# --- source profiling ---------------------------------------------------------

_SCHEMA_OF = {
    "customers": "sales", "customer_categories": "sales", "buying_groups": "sales",
    "sales_orders": "sales", "order_lines": "sales", "invoices": "sales",
    "stock_items": "warehouse", "stock_item_holdings": "warehouse",
    "suppliers": "purchasing", "purchase_orders": "purchasing",
    "purchase_order_lines": "purchasing", "people": "application",
}

TABLE_INVENTORY = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS table_schema, '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t, s in _SCHEMA_OF.items())

SCHEMA_INVENTORY = f"""SELECT table_schema, count(*) AS table_count,
       CAST(sum(row_count) AS BIGINT) AS row_count
FROM ({TABLE_INVENTORY}) GROUP BY table_schema"""


def _text(expr: str, type_name: str) -> str:
    if type_name.startswith("timestamp"):
        return (f"regexp_replace(strftime({expr}, '%Y-%m-%d %H:%M:%S.%f'), "
                f"'\\.?0+$', '')")
    return f"CAST({expr} AS VARCHAR)"


def _profile(tables: dict[str, list[tuple[str, str]]], distinct: str) -> str:
    parts = []
    for t, cols in tables.items():
        for pos, (c, type_name) in enumerate(cols, start=1):
            parts.append(
                f"SELECT '{t}' AS table_name, {pos} AS ordinal_position, '{c}' AS column_name, "
                f"'{type_name}' AS data_type, count(*) - count({c}) AS null_count, "
                f"{distinct.format(c=c)} AS distinct_count, "
                f"{_text(f'min({c})', type_name)} AS min_value, "
                f"{_text(f'max({c})', type_name)} AS max_value FROM {t}")
    return "\nUNION ALL\n".join(parts)


_PROFILED_COLUMNS = {
    "sales_orders": [("order_id", "bigint"), ("customer_id", "bigint"),
                     ("salesperson_person_id", "bigint"), ("picked_by_person_id", "bigint"),
                     ("contact_person_id", "bigint"), ("order_date", "date"),
                     ("expected_delivery_date", "date"),
                     ("customer_purchase_order_number", "string"),
                     ("is_undersupply_backordered", "boolean"), ("comments", "string"),
                     ("picking_completed_when", "timestamp_ntz"),
                     ("last_edited_when", "timestamp_ntz")],
    "order_lines": [("order_line_id", "bigint"), ("order_id", "bigint"),
                    ("stock_item_id", "bigint"), ("description", "string"),
                    ("package_type_id", "int"), ("quantity", "int"),
                    ("unit_price", "decimal(18,2)"), ("tax_rate", "decimal(18,3)"),
                    ("picked_quantity", "int"), ("picking_completed_when", "timestamp_ntz"),
                    ("last_edited_when", "timestamp_ntz")],
    "invoices": [("invoice_id", "bigint"), ("order_id", "bigint"), ("customer_id", "bigint"),
                 ("delivery_method_id", "bigint"), ("invoice_date", "date"),
                 ("confirmed_delivery_time", "timestamp_ntz"),
                 ("confirmed_received_by", "string"), ("total_dry_items", "int"),
                 ("last_edited_when", "timestamp_ntz")],
    "customers": [("customer_id", "bigint"), ("customer_name", "string"),
                  ("bill_to_customer_id", "bigint"), ("customer_category_id", "bigint"),
                  ("buying_group_id", "bigint"), ("delivery_method_id", "bigint"),
                  ("credit_limit", "decimal(18,2)"), ("is_on_credit_hold", "boolean"),
                  ("payment_days", "int"), ("delivery_postal_code", "string"),
                  ("phone_number", "string"), ("account_opened_date", "date"),
                  ("last_edited_when", "timestamp_ntz")],
    "stock_items": [("stock_item_id", "bigint"), ("stock_item_name", "string"),
                    ("supplier_id", "bigint"), ("brand", "string"), ("size", "string"),
                    ("lead_time_days", "int"), ("quantity_per_outer", "int"),
                    ("is_chiller_stock", "boolean"), ("tax_rate", "decimal(18,3)"),
                    ("unit_price", "decimal(18,2)"),
                    ("recommended_retail_price", "decimal(18,2)"),
                    ("typical_weight_per_unit", "decimal(18,3)"),
                    ("search_details", "string"), ("valid_from", "timestamp_ntz"),
                    ("valid_to", "timestamp_ntz")],
    "people": [("person_id", "bigint"), ("full_name", "string"),
               ("preferred_name", "string"), ("is_employee", "boolean"),
               ("is_salesperson", "boolean"), ("email_address", "string"),
               ("phone_number", "string")],
}

COLUMN_PROFILE = _profile(_PROFILED_COLUMNS, "count(DISTINCT {c})")


# --- reporting ---------------------------------------------------------------

def _rate_sql(true_count: str, known: str, lines: str) -> str:
    return f"CASE WHEN {known} = 0 THEN NULL ELSE {pct(true_count, lines)} END"


OTIF_SCORECARD = _with(CURRENT_LINES, CURRENT_INVOICES, FACT,
                       f"dim_customer AS ({DIM_CUSTOMER_BODY})",
                       f"dim_stock_item AS ({DIM_STOCK_ITEM})") + f"""SELECT
       CAST(f.order_date_key // 10000 AS INTEGER) AS order_year, c.customer_category, s.size,
       p.full_name AS picker_name, count(*) AS line_count,
       count(*) FILTER (WHERE f.is_otif IS NULL) AS unconfirmed_lines,
       {_rate_sql('count(*) FILTER (WHERE f.is_on_time)', 'count(f.is_on_time)', 'count(*)')}
         AS on_time_pct,
       {pct('count(*) FILTER (WHERE f.is_in_full)', 'count(*)')} AS in_full_pct,
       {_rate_sql('count(*) FILTER (WHERE f.is_otif)', 'count(f.is_otif)', 'count(*)')}
         AS otif_pct,
       CAST(sum(f.total_line_value) AS DECIMAL(28,2)) AS total_line_value,
       CAST(sum(f.days_late) AS BIGINT) AS total_days_late,
       CAST(sum(f.backorder_quantity) AS BIGINT) AS total_backorder_quantity
FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_stock_item s ON f.stock_item_id = s.stock_item_id
LEFT JOIN people p ON p.person_id = f.picked_by_person_id
GROUP BY 1, 2, 3, 4"""

OTIF_BY_SIZE_BODY = f"""SELECT s.size, count(*) AS line_count,
       count(*) FILTER (WHERE f.is_otif) AS otif_lines,
       {_rate_sql('count(*) FILTER (WHERE f.is_otif)', 'count(f.is_otif)', 'count(*)')}
         AS otif_pct
FROM fact f JOIN stock_items s ON f.stock_item_id = s.stock_item_id
WHERE s.stock_item_name ILIKE {FAMILY}
GROUP BY s.size"""

OTIF_BY_SIZE = WITH_FACT + OTIF_BY_SIZE_BODY

OTIF_OUTLIERS = _with(CURRENT_LINES, CURRENT_INVOICES, FACT,
                      f"by_size AS ({OTIF_BY_SIZE_BODY})",
                      "med AS (SELECT median(CAST(otif_pct AS DOUBLE)) AS m FROM by_size)") + \
    """SELECT size, line_count, otif_pct, m AS median_otif_pct,
       m - CAST(otif_pct AS DOUBLE) AS gap_pct
FROM by_size, med
WHERE otif_pct IS NOT NULL AND CAST(otif_pct AS DOUBLE) <= m - 25"""

_ROLLUP_SELECT = """count(*) AS line_count, count(*) FILTER (WHERE is_otif) AS otif_lines,
       count(*) FILTER (WHERE is_otif IS NULL) AS unconfirmed_lines,
       {rate} AS otif_pct""".format(
    rate=_rate_sql("count(*) FILTER (WHERE is_otif)", "count(is_otif)", "count(*)"))

OTIF_CALENDAR_ROLLUP = WITH_FACT + f""", parts AS (
  SELECT CAST(order_date_key // 10000 AS INTEGER) AS y,
         CAST(((order_date_key // 100) % 100 - 1) // 3 + 1 AS INTEGER) AS q,
         CAST((order_date_key // 100) % 100 AS INTEGER) AS m, is_otif FROM fact)
SELECT 'month' AS level, y AS year, q AS quarter, m AS month, {_ROLLUP_SELECT}
FROM parts GROUP BY y, q, m
UNION ALL SELECT 'quarter', y, q, NULL, {_ROLLUP_SELECT} FROM parts GROUP BY y, q
UNION ALL SELECT 'year', y, NULL, NULL, {_ROLLUP_SELECT} FROM parts GROUP BY y
UNION ALL SELECT 'all', NULL, NULL, NULL, {_ROLLUP_SELECT} FROM parts"""

ORDER_FULFILMENT_SUMMARY = WITH_FACT + """SELECT order_id, min(customer_id) AS customer_id,
       CAST(strptime(CAST(min(order_date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS order_date,
       count(*) AS line_count, count(*) FILTER (WHERE NOT is_in_full) AS short_lines,
       CAST(sum(total_line_value) AS DECIMAL(28,2)) AS order_value,
       count(*) FILTER (WHERE NOT is_in_full) = 0 AS all_in_full,
       CASE WHEN count(*) FILTER (WHERE is_on_time IS NULL) > 0 THEN NULL
            ELSE bool_and(is_on_time) END AS is_on_time,
       CASE WHEN count(*) FILTER (WHERE is_on_time IS NULL) > 0 THEN NULL
            ELSE max(days_late) END AS days_late
FROM fact GROUP BY order_id"""

DAYS_LATE_DISTRIBUTION = WITH_FACT + """SELECT days_late, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count
FROM fact WHERE days_late IS NOT NULL GROUP BY days_late"""

ROLLING_OTIF_BY_ITEM = WITH_FACT + f""", days AS (
  SELECT DISTINCT stock_item_id, order_date FROM fact),
win AS (
  SELECT d.stock_item_id, d.order_date, count(*) AS window_lines,
         count(*) FILTER (WHERE f.is_otif) AS window_otif_lines,
         count(f.is_otif) AS known
  FROM days d JOIN fact f ON f.stock_item_id = d.stock_item_id
   AND f.order_date BETWEEN d.order_date - INTERVAL 27 DAY AND d.order_date
  GROUP BY 1, 2)
SELECT stock_item_id, CAST(order_date AS DATE) AS order_date, window_lines, window_otif_lines,
       {_rate_sql('window_otif_lines', 'known', 'window_lines')} AS window_otif_pct
FROM win"""

SALESPERSON_MONTHLY_RANKING = WITH_FACT + """, monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, salesperson_person_id,
         CAST(sum(total_line_value) AS DECIMAL(28,2)) AS total_line_value
  FROM fact GROUP BY 1, 2)
SELECT m.order_month, m.salesperson_person_id, p.full_name, m.total_line_value,
       CAST(rank() OVER (PARTITION BY m.order_month ORDER BY m.total_line_value DESC)
            AS INTEGER) AS sales_rank
FROM monthly m LEFT JOIN people p ON p.person_id = m.salesperson_person_id"""

WORST_CUSTOMERS_BY_OTIF = WITH_FACT + f""", rated AS (
  SELECT customer_id, count(*) AS line_count,
         {_rate_sql('count(*) FILTER (WHERE is_otif)', 'count(is_otif)', 'count(*)')} AS otif_pct
  FROM fact GROUP BY customer_id),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY otif_pct, customer_id) AS INTEGER) AS rank_no, *
  FROM rated WHERE line_count >= 50 AND otif_pct IS NOT NULL)
SELECT r.rank_no, r.customer_id, c.customer_name, r.line_count, r.otif_pct
FROM ranked r LEFT JOIN customers c ON c.customer_id = r.customer_id
WHERE r.rank_no <= 20"""

BACKORDER_VALUE_BY_ITEM = WITH_FACT + """SELECT f.stock_item_id, s.stock_item_name,
       count(*) AS short_lines, CAST(sum(f.backorder_quantity) AS BIGINT) AS backorder_quantity,
       CAST(sum(f.backorder_quantity * f.unit_price) AS DECIMAL(28,2)) AS backorder_value
FROM fact f LEFT JOIN stock_items s ON s.stock_item_id = f.stock_item_id
WHERE f.backorder_quantity > 0
GROUP BY f.stock_item_id, s.stock_item_name"""

ABC_ITEM_CLASSIFICATION = WITH_FACT + """, revenue AS (
  SELECT stock_item_id, CAST(sum(total_line_value) AS DECIMAL(28,2)) AS revenue
  FROM fact GROUP BY 1),
cum AS (
  SELECT stock_item_id, revenue,
         sum(revenue) OVER (ORDER BY revenue DESC, stock_item_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         sum(revenue) OVER () AS total
  FROM revenue)
SELECT stock_item_id, revenue, CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) AS revenue_share,
       CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN running - revenue < 0.80 * total THEN 'A'
            WHEN running - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM cum"""

SALES_BY_BUYING_GROUP_MONTH = _with(CURRENT_LINES, CURRENT_INVOICES, FACT,
                                    f"dim_customer AS ({DIM_CUSTOMER_BODY})") + """SELECT
       c.buying_group, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       count(*) AS line_count, count(DISTINCT f.customer_id) AS customer_count,
       CAST(sum(f.total_line_value) AS DECIMAL(28,2)) AS total_line_value
FROM fact f JOIN dim_customer c ON c.customer_id = f.customer_id
GROUP BY 1, 2"""


# --- stock, replenishment, suppliers --------------------------------------------

DAYS_OF_COVER = WITH_FACT + """, sold AS (
  SELECT stock_item_id, CAST(sum(quantity) AS BIGINT) AS units
  FROM fact WHERE order_date BETWEEN DATE '2016-03-03' AND DATE '2016-05-31' GROUP BY 1)
SELECT h.stock_item_id, h.quantity_on_hand, coalesce(s.units, 0) AS units_sold_90d,
       CASE WHEN coalesce(s.units, 0) = 0 THEN NULL
            ELSE h.quantity_on_hand / (s.units / 90.0) END AS days_of_cover
FROM stock_item_holdings h LEFT JOIN sold s ON s.stock_item_id = h.stock_item_id"""

BELOW_REORDER_LEVEL = """SELECT h.stock_item_id, s.stock_item_name, h.quantity_on_hand,
       h.reorder_level, h.target_stock_level,
       h.target_stock_level - h.quantity_on_hand AS shortfall_to_target
FROM stock_item_holdings h LEFT JOIN stock_items s ON s.stock_item_id = h.stock_item_id
WHERE h.quantity_on_hand < h.reorder_level"""

OPEN_PURCHASE_COMMITMENTS = _with(CURRENT_PO_LINES) + """SELECT l.stock_item_id,
       count(*) AS open_lines, count(DISTINCT l.purchase_order_id) AS open_pos,
       CAST(sum(l.ordered_outers - l.received_outers) AS BIGINT) AS outstanding_outers,
       CAST(sum(l.ordered_outers - l.received_outers) * any_value(s.quantity_per_outer)
            AS BIGINT) AS outstanding_units,
       min(l.po_expected_delivery_date) AS earliest_expected
FROM current_po_lines l LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
WHERE NOT l.is_order_line_finalized AND l.ordered_outers > l.received_outers
GROUP BY l.stock_item_id"""

MONTHLY_FLOW_BY_ITEM = _with(CURRENT_LINES, CURRENT_INVOICES, FACT, CURRENT_PO_LINES) + """,
sold AS (
  SELECT stock_item_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(sum(quantity) AS BIGINT) AS units FROM fact GROUP BY 1, 2),
rec AS (
  SELECT stock_item_id, CAST(date_trunc('month', last_receipt_date) AS DATE) AS month,
         CAST(sum(received_outers) AS BIGINT) AS outers
  FROM current_po_lines WHERE last_receipt_date IS NOT NULL GROUP BY 1, 2),
keys AS (SELECT stock_item_id, month FROM sold UNION SELECT stock_item_id, month FROM rec)
SELECT k.stock_item_id, k.month, coalesce(s.units, 0) AS units_sold,
       coalesce(r.outers, 0) AS outers_received,
       CAST(coalesce(r.outers, 0) * i.quantity_per_outer AS BIGINT) AS units_received
FROM keys k
LEFT JOIN sold s ON s.stock_item_id = k.stock_item_id AND s.month = k.month
LEFT JOIN rec r ON r.stock_item_id = k.stock_item_id AND r.month = k.month
LEFT JOIN stock_items i ON i.stock_item_id = k.stock_item_id"""

PICKER_DAILY_LINES = _with(CURRENT_LINES) + """SELECT o.picked_by_person_id,
       CAST(o.picking_completed_when AS DATE) AS pick_date, count(DISTINCT o.order_id)
         AS orders_picked,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines_picked,
       CAST(coalesce(sum(l.units), 0) AS BIGINT) AS units_picked
FROM sales_orders o
LEFT JOIN (SELECT order_id, count(*) AS n, sum(picked_quantity) AS units
           FROM current_lines GROUP BY 1) l ON l.order_id = o.order_id
WHERE o.picked_by_person_id IS NOT NULL AND o.picking_completed_when IS NOT NULL
GROUP BY 1, 2"""

SUPPLIER_LEAD_TIME_VARIABILITY = _with(CURRENT_PO_LINES) + """, lt AS (
  SELECT supplier_id, date_diff('day', po_order_date, last_receipt_date) AS lead_days
  FROM current_po_lines WHERE last_receipt_date IS NOT NULL)
SELECT lt.supplier_id, s.supplier_name, count(*) AS receipt_lines,
       avg(lead_days) AS mean_lead_days,
       CASE WHEN count(*) > 1 THEN stddev_samp(lead_days) END AS stddev_lead_days,
       quantile_cont(lead_days, 0.5) AS median_lead_days,
       quantile_cont(lead_days, 0.9) AS p90_lead_days
FROM lt LEFT JOIN suppliers s ON s.supplier_id = lt.supplier_id
GROUP BY lt.supplier_id, s.supplier_name"""

SUPPLIER_RECEIPT_TIMELINESS = _with(CURRENT_PO_LINES) + f"""SELECT supplier_id,
       count(*) AS received_lines,
       count(*) FILTER (WHERE last_receipt_date <= po_expected_delivery_date) AS on_time_lines,
       count(*) FILTER (WHERE last_receipt_date > po_expected_delivery_date) AS late_lines,
       {pct("count(*) FILTER (WHERE last_receipt_date <= po_expected_delivery_date)",
            "count(*)")} AS on_time_pct,
       avg(date_diff('day', po_expected_delivery_date, last_receipt_date))
         FILTER (WHERE last_receipt_date > po_expected_delivery_date) AS mean_days_late
FROM current_po_lines
WHERE last_receipt_date IS NOT NULL AND po_expected_delivery_date IS NOT NULL
GROUP BY supplier_id"""


# --- stateful jobs: their final results as batch statements -----------------------

STREAM_ORDER_LINE_INTAKE = _with(CURRENT_LINES) + "SELECT * FROM current_lines"

STREAM_DELIVERY_OTIF_BY_DAY = WITH_FACT + f"""SELECT expected_delivery_date,
       count(*) AS line_count, count(*) FILTER (WHERE is_otif IS NULL) AS unconfirmed_lines,
       count(*) FILTER (WHERE is_otif) AS otif_lines,
       {_rate_sql('count(*) FILTER (WHERE is_otif)', 'count(is_otif)', 'count(*)')} AS otif_pct
FROM fact GROUP BY expected_delivery_date"""

LATE_DELIVERY_ALERTS = _with(CURRENT_INVOICES) + """SELECT i.invoice_id, i.order_id,
       i.customer_id, o.expected_delivery_date,
       CAST(i.confirmed_delivery_time AS DATE) AS confirmed_date,
       CAST(date_diff('day', o.expected_delivery_date, CAST(i.confirmed_delivery_time AS DATE))
            AS INTEGER) AS days_late
FROM current_invoices i JOIN sales_orders o ON o.order_id = i.order_id
WHERE i.confirmed_delivery_time IS NOT NULL
  AND date_diff('day', o.expected_delivery_date, CAST(i.confirmed_delivery_time AS DATE)) > 7"""

REFRESH_FACT_LATE_CONFIRMATIONS = FACT_ORDERS

STAGE_SOURCE_EXTRACTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(DISTINCT {k}) AS rows_current, "
    f"count(*) - count({k}) AS rows_invalid FROM {t}" for t, k in _TABLE_KEYS.items())

PUBLISH_WAREHOUSE = _with(CURRENT_LINES, CURRENT_INVOICES, FACT) + f"""SELECT 'dim_date' AS table_name,
       (SELECT count(*) FROM ({DIM_DATE_BODY})) AS row_count
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM ({DIM_CUSTOMER_BODY}))
UNION ALL SELECT 'dim_stock_item', (SELECT count(*) FROM stock_items)
UNION ALL SELECT 'dim_people', (SELECT count(*) FROM people)
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact)"""

DIM_DELIVERY_METHOD = """SELECT delivery_method_id, delivery_method_name FROM delivery_methods"""

SUPPLIER_FILL_RATE = _with(CURRENT_PO_LINES) + f"""SELECT l.supplier_id, s.supplier_name,
       CAST(date_trunc('month', l.po_order_date) AS DATE) AS order_month,
       count(*) AS finalized_lines, CAST(sum(l.ordered_outers) AS BIGINT) AS outers_ordered,
       CAST(sum(l.received_outers) AS BIGINT) AS outers_received,
       CASE WHEN sum(l.ordered_outers) > 0 THEN
         CAST(CAST((20000 * sum(l.received_outers) + sum(l.ordered_outers))
                   // (2 * sum(l.ordered_outers)) AS DOUBLE) / 100 AS DECIMAL(7,2)) END
         AS fill_rate_pct
FROM current_po_lines l LEFT JOIN suppliers s ON s.supplier_id = l.supplier_id
WHERE l.is_order_line_finalized
GROUP BY 1, 2, 3"""

STREAM_INVOICE_INTAKE = _with(CURRENT_INVOICES) + "SELECT * FROM current_invoices"

ITEM_LEAD_TIME_VARIABILITY = _with(CURRENT_PO_LINES) + """, lt AS (
  SELECT l.stock_item_id, s.lead_time_days AS planned,
         date_diff('day', l.po_order_date, l.last_receipt_date) AS lead_days
  FROM current_po_lines l LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
  WHERE l.last_receipt_date IS NOT NULL)
SELECT stock_item_id, planned AS planned_lead_days, count(*) AS receipt_lines,
       avg(lead_days) AS mean_lead_days,
       CASE WHEN count(*) > 1 THEN stddev_samp(lead_days) END AS stddev_lead_days,
       quantile_cont(lead_days, 0.9) AS p90_lead_days,
       CASE WHEN planned IS NOT NULL THEN count(*) FILTER (WHERE lead_days > planned) END
         AS over_plan_lines
FROM lt GROUP BY stock_item_id, planned"""

MISATTRIBUTED_PURCHASE_LINES = _with(CURRENT_PO_LINES) + """SELECT l.purchase_order_line_id,
       l.purchase_order_id, l.stock_item_id, l.supplier_id AS order_supplier_id,
       s.supplier_id AS item_supplier_id, l.ordered_outers, l.received_outers
FROM current_po_lines l JOIN stock_items s ON s.stock_item_id = l.stock_item_id
WHERE l.supplier_id <> s.supplier_id"""

SUPPLIER_OTIF_IMPACT = WITH_FACT.rstrip() + f""", {CURRENT_PO_LINES}, failed AS (
  SELECT *, strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM fact WHERE is_otif = false)
SELECT x.supplier_id, s.supplier_name, count(*) AS affected_lines,
       count(DISTINCT x.stock_item_id) AS affected_items,
       CAST(sum(x.total_line_value) AS DECIMAL(28,2)) AS affected_value
FROM (SELECT DISTINCT p.supplier_id, f.order_line_id, f.stock_item_id, f.total_line_value
      FROM failed f JOIN current_po_lines p ON p.stock_item_id = f.stock_item_id
       AND p.po_order_date <= f.day AND p.po_expected_delivery_date < f.day
       AND (p.last_receipt_date > f.day OR NOT p.is_order_line_finalized)) x
LEFT JOIN suppliers s ON s.supplier_id = x.supplier_id
GROUP BY x.supplier_id, s.supplier_name"""

MOVEMENTS = """movements AS (
  SELECT DISTINCT stock_movement_id, stock_item_id, quantity,
         CAST(occurred_when AS DATE) AS day FROM stock_movements)"""

STOCK_DEPLETION_HISTORY = _with(MOVEMENTS) + """, changes AS (
  SELECT stock_item_id, day, sum(greatest(quantity, 0)) AS units_in,
         sum(greatest(-quantity, 0)) AS units_out FROM movements GROUP BY ALL),
ends AS (
  SELECT h.stock_item_id, d.day, coalesce(c.units_in, 0) AS units_in,
         coalesce(c.units_out, 0) AS units_out,
         h.quantity_on_hand
           - (SELECT coalesce(sum(quantity), 0) FROM movements m
              WHERE m.stock_item_id = h.stock_item_id AND m.day > DATE '2016-05-31')
           - coalesce(sum(coalesce(c.units_in, 0) - coalesce(c.units_out, 0)) OVER (
               PARTITION BY h.stock_item_id ORDER BY d.day
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS stock
  FROM stock_item_holdings h
  CROSS JOIN (SELECT CAST(range AS DATE) AS day
              FROM range(DATE '2013-01-01', DATE '2016-06-01', INTERVAL 1 DAY)) d
  LEFT JOIN changes c ON c.stock_item_id = h.stock_item_id AND c.day = d.day)
SELECT stock_item_id, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(sum(units_in) AS BIGINT) AS units_in, CAST(sum(units_out) AS BIGINT) AS units_out,
       CAST(arg_max(stock, day) AS BIGINT) AS closing_stock,
       CAST(min(stock) AS BIGINT) AS lowest_stock,
       CAST(count(*) FILTER (WHERE stock <= 0) AS INTEGER) AS days_out_of_stock
FROM ends GROUP BY 1, 2"""

UNBALANCED_HOLDINGS = _with(MOVEMENTS) + """SELECT h.stock_item_id, h.quantity_on_hand,
       CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS units_moved,
       CAST(h.quantity_on_hand - coalesce(sum(m.quantity), 0) AS BIGINT) AS difference
FROM stock_item_holdings h LEFT JOIN movements m ON m.stock_item_id = h.stock_item_id
GROUP BY 1, 2 HAVING h.quantity_on_hand <> coalesce(sum(m.quantity), 0)"""

OTIF_FAILURE_CAUSES = WITH_FACT.rstrip() + f""", {MOVEMENTS}, failed AS (
  SELECT f.*, h.quantity_on_hand, h.quantity_on_hand
           - coalesce((SELECT sum(m.quantity) FROM movements m
                       WHERE m.stock_item_id = f.stock_item_id AND m.day >= f.order_date), 0)
           AS opening
  FROM fact f LEFT JOIN stock_item_holdings h ON h.stock_item_id = f.stock_item_id
  WHERE f.is_otif = false)
SELECT stock_item_id,
       CASE WHEN is_in_full THEN 'late' WHEN quantity_on_hand IS NULL THEN 'unknown_stock'
            WHEN opening < quantity THEN 'out_of_stock' ELSE 'short_pick' END AS cause,
       count(*) AS failed_lines, count(*) FILTER (WHERE is_on_time = false) AS late_lines,
       CAST(sum(backorder_quantity) AS BIGINT) AS missing_units
FROM failed GROUP BY 1, 2"""

BACKORDER_ALLOCATION = _with(CURRENT_LINES) + """, short AS (
  SELECT l.order_line_id, l.order_id, l.stock_item_id, o.order_date,
         CAST(l.quantity - l.picked_quantity AS BIGINT) AS outstanding_units,
         greatest(coalesce(h.quantity_on_hand, 0), 0) AS stock
  FROM current_lines l JOIN sales_orders o ON o.order_id = l.order_id
  LEFT JOIN stock_item_holdings h ON h.stock_item_id = l.stock_item_id
  WHERE l.picked_quantity < l.quantity AND o.is_undersupply_backordered)
SELECT order_line_id, order_id, stock_item_id, order_date, outstanding_units,
       CAST(least(outstanding_units, greatest(0, stock + outstanding_units
         - sum(outstanding_units) OVER (PARTITION BY stock_item_id
                                        ORDER BY order_date, order_line_id))) AS BIGINT)
         AS allocated_units
FROM short"""

DEMAND_AFTER_FAILURE = WITH_FACT.rstrip() + f""", scored AS (
  SELECT f.stock_item_id, f.is_otif,
         EXISTS (SELECT 1 FROM fact g WHERE g.customer_id = f.customer_id
                 AND g.stock_item_id = f.stock_item_id
                 AND g.order_date > f.order_date AND g.order_date <= f.order_date + 90) AS again
  FROM fact f WHERE f.is_otif IS NOT NULL AND f.order_date <= DATE '2016-03-02'),
counted AS (
  SELECT stock_item_id, count(*) FILTER (WHERE is_otif) AS good_lines,
         count(*) FILTER (WHERE is_otif AND again) AS good_reordered,
         count(*) FILTER (WHERE NOT is_otif) AS failed_lines,
         count(*) FILTER (WHERE NOT is_otif AND again) AS failed_reordered
  FROM scored GROUP BY stock_item_id)
SELECT stock_item_id, good_lines, good_reordered,
       CASE WHEN good_lines > 0 THEN {pct('good_reordered', 'good_lines')} END
         AS good_reorder_pct,
       failed_lines, failed_reordered,
       CASE WHEN failed_lines > 0 THEN {pct('failed_reordered', 'failed_lines')} END
         AS failed_reorder_pct
FROM counted"""

REORDER_POINT_REVIEW = WITH_FACT.rstrip() + """, ordered AS (
  SELECT stock_item_id, order_date, sum(quantity) AS units FROM fact
  WHERE quantity > 0 AND order_date BETWEEN DATE '2013-01-01' AND DATE '2016-05-31'
  GROUP BY 1, 2),
demand AS (
  SELECT h.stock_item_id, s.lead_time_days, h.reorder_level,
         coalesce((SELECT sum(units) FROM ordered o WHERE o.stock_item_id = h.stock_item_id), 0)
           AS total,
         coalesce((SELECT max(w.units) FROM (
             SELECT a.stock_item_id, a.order_date, t.lead_time_days, sum(b.units) AS units
             FROM ordered a JOIN stock_items t ON t.stock_item_id = a.stock_item_id
             JOIN ordered b ON b.stock_item_id = a.stock_item_id AND b.order_date <= a.order_date
              AND b.order_date > a.order_date - t.lead_time_days
             GROUP BY 1, 2, 3) w WHERE w.stock_item_id = h.stock_item_id), 0) AS peak
  FROM stock_item_holdings h JOIN stock_items s ON s.stock_item_id = h.stock_item_id
  WHERE s.lead_time_days >= 1)
SELECT stock_item_id, lead_time_days, reorder_level,
       CAST(total AS DOUBLE) / 1247 * lead_time_days AS mean_lead_time_demand,
       CAST(peak AS BIGINT) AS peak_lead_time_demand,
       reorder_level - CAST(total AS DOUBLE) / 1247 * lead_time_days AS safety_stock,
       CAST(greatest(peak - reorder_level, 0) AS BIGINT) AS level_shortfall
FROM demand"""

STOCK_AGEING = """WITH arrivals AS (
  SELECT stock_item_id, CAST(occurred_when AS DATE) AS day, sum(quantity) AS units
  FROM (SELECT DISTINCT ON (stock_movement_id) * FROM stock_movements) WHERE quantity > 0
  GROUP BY ALL),
later AS (
  SELECT *, DATE '2016-05-31' - day AS age, coalesce(sum(units) OVER (
    PARTITION BY stock_item_id ORDER BY day DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer FROM arrivals),
held AS (SELECT *, row_number() OVER () AS n FROM stock_item_holdings WHERE quantity_on_hand > 0),
kept AS (
  SELECT h.n, l.age, greatest(0, least(l.units, h.quantity_on_hand - l.newer)) AS units
  FROM held h JOIN later l USING (stock_item_id)),
groups AS (
  SELECT n, sum(units) FILTER (age <= 90) AS a, sum(units) FILTER (age BETWEEN 91 AND 180) AS b,
         sum(units) FILTER (age BETWEEN 181 AND 365) AS c, sum(units) FILTER (age > 365) AS d,
         sum(units) AS e FROM kept GROUP BY n)
SELECT stock_item_id, quantity_on_hand, CAST(coalesce(a, 0) AS BIGINT) AS units_to_90,
       CAST(coalesce(b, 0) AS BIGINT) AS units_91_to_180,
       CAST(coalesce(c, 0) AS BIGINT) AS units_181_to_365,
       CAST(coalesce(d, 0) AS BIGINT) AS units_over_365,
       CAST(quantity_on_hand - coalesce(e, 0) AS BIGINT) AS unexplained_units,
       CAST(coalesce(d, 0) * last_cost_price AS DECIMAL(28,2)) AS old_stock_value
FROM held LEFT JOIN groups USING (n)"""

STOCK_ISSUE_RECONCILIATION = _with(CURRENT_LINES) + """, both_sides AS (
  SELECT order_id, stock_item_id, picked_quantity AS picked, 0 AS issued FROM current_lines
  UNION ALL
  SELECT order_id, stock_item_id, 0, -quantity
  FROM (SELECT DISTINCT ON (stock_movement_id) * FROM stock_movements) WHERE movement_type = 'sale'),
sums AS (
  SELECT order_id, stock_item_id, CAST(coalesce(sum(picked), 0) AS BIGINT) AS picked_units,
         CAST(coalesce(sum(issued), 0) AS BIGINT) AS issued_units FROM both_sides GROUP BY ALL)
SELECT *, picked_units - issued_units AS difference_units FROM sums
WHERE picked_units <> issued_units"""

SUPPLIER_PURCHASE_PLAN = _with(CURRENT_LINES) + """, open_purchases AS (
  SELECT stock_item_id, sum(ordered_outers - received_outers) AS outers
  FROM (SELECT * FROM purchase_order_lines
        QUALIFY row_number() OVER (PARTITION BY purchase_order_line_id
                                   ORDER BY last_edited_when DESC) = 1)
  WHERE NOT is_order_line_finalized AND ordered_outers > received_outers
    AND purchase_order_id IN (SELECT purchase_order_id FROM purchase_orders)
  GROUP BY 1),
waiting AS (
  SELECT l.stock_item_id, sum(l.quantity - l.picked_quantity) AS units
  FROM current_lines l JOIN sales_orders o ON l.order_id = o.order_id
  WHERE l.picked_quantity < l.quantity AND o.is_undersupply_backordered GROUP BY 1),
levels AS (
  SELECT h.*, i.supplier_id, CAST(i.quantity_per_outer AS BIGINT) AS q,
         CAST(coalesce(p.outers, 0) * i.quantity_per_outer AS BIGINT) AS on_order_units,
         CAST(coalesce(w.units, 0) AS BIGINT) AS backordered_units
  FROM stock_item_holdings h JOIN stock_items i ON h.stock_item_id = i.stock_item_id
  LEFT JOIN open_purchases p ON h.stock_item_id = p.stock_item_id
  LEFT JOIN waiting w ON h.stock_item_id = w.stock_item_id
  WHERE i.quantity_per_outer >= 1),
plan AS (
  SELECT *, quantity_on_hand + on_order_units - backordered_units AS available_units,
         (target_stock_level - available_units + q - 1) // q AS buy_outers FROM levels)
SELECT stock_item_id, supplier_id, s.supplier_name, on_order_units, backordered_units,
       available_units, buy_outers,
       CAST(buy_outers * q * last_cost_price AS DECIMAL(28,2)) AS buy_value
FROM plan LEFT JOIN suppliers s USING (supplier_id)
WHERE available_units < reorder_level AND target_stock_level > available_units"""

OTIF_RESTATEMENT_HISTORY = f"""WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2013-02-01', DATE '2016-09-01', INTERVAL 1 MONTH)) AS DATE)
    AS known_at),
lines AS (
  SELECT * FROM months JOIN order_lines l ON l.last_edited_when < known_at
  QUALIFY row_number() OVER (PARTITION BY known_at, order_line_id ORDER BY last_edited_when DESC) = 1),
bills AS (
  SELECT * FROM months JOIN invoices i ON i.last_edited_when < known_at
  QUALIFY row_number() OVER (PARTITION BY known_at, invoice_id ORDER BY last_edited_when DESC) = 1),
fact AS (
  SELECT l.known_at, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
         CASE WHEN b.confirmed_delivery_time IS NULL THEN NULL
              ELSE coalesce(l.picked_quantity >= l.quantity, false) AND coalesce(
                CAST(b.confirmed_delivery_time AS DATE) <= o.expected_delivery_date, false) END AS is_otif
  FROM lines l JOIN sales_orders o ON l.order_id = o.order_id AND o.last_edited_when < l.known_at
  JOIN bills b ON l.order_id = b.order_id AND l.known_at = b.known_at)
SELECT order_month, known_at, count(*) AS line_count, count(*) - count(is_otif) AS unconfirmed_lines,
       count(*) FILTER (is_otif) AS otif_lines,
       CASE WHEN count(is_otif) > 0 THEN {pct('count(*) FILTER (is_otif)', 'count(*)')} END AS otif_pct
FROM fact GROUP BY 1, 2"""
