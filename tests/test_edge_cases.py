"""Hand-computed cases for line scoring, the analyses and the calendar.

The rows below are made up for the tests; they pin down readings of the
rules that the job and its SQL statement could otherwise share by mistake.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shipshape.operators import analysis as A
from shipshape.operators import dimensions as D
from shipshape.operators.facts import fact_orders
from shipshape.operators.reporting import otif_by_size, otif_outliers
from shipshape.sources.schemas import EXTRACT_SCHEMAS

TS = dt.datetime
EXPECTED = dt.date(2016, 2, 28)

# (picked, confirmed delivery) -> in_full, on_time, otif, days_late, backorder
LINE_CASES = [
    (10, TS(2016, 2, 26, 9), (True, True, True, 0, 0)),        # early
    (10, TS(2016, 2, 28, 23, 59, 59), (True, True, True, 0, 0)),  # last second of the day
    (10, TS(2016, 2, 29, 0, 0, 0), (True, False, False, 1, 0)),   # first second after
    (7, TS(2016, 2, 28, 8), (False, True, False, 0, 3)),       # short, on time
    (0, TS(2016, 3, 1, 8), (False, False, False, 2, 10)),      # short and late over leap day
    (12, TS(2016, 2, 28, 8), (True, True, True, 0, 0)),        # over-picked
    (10, None, (True, None, None, None, 0)),                   # full, unconfirmed
    (4, None, (False, None, None, None, 6)),                   # short, unconfirmed
]


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def _sources(spark, cases, item_id=1, extra_line_without_invoice=True):
    lines, orders, invoices = [], [], []
    stamp = TS(2016, 3, 5)
    for i, (picked, confirmed, _) in enumerate(cases, start=1):
        lines.append(_row(EXTRACT_SCHEMAS["order_lines"], order_line_id=i, order_id=i,
                          stock_item_id=item_id, description="x", package_type_id=1,
                          quantity=10, unit_price=Decimal("1.25"), tax_rate=Decimal("15.000"),
                          picked_quantity=picked, last_edited_when=stamp))
        orders.append(_row(EXTRACT_SCHEMAS["sales_orders"], order_id=i, customer_id=1,
                           salesperson_person_id=2, contact_person_id=3,
                           order_date=dt.date(2016, 2, 20), expected_delivery_date=EXPECTED,
                           is_undersupply_backordered=False, last_edited_when=stamp))
        invoices.append(_row(EXTRACT_SCHEMAS["invoices"], invoice_id=100 + i, order_id=i,
                             customer_id=1, delivery_method_id=3,
                             invoice_date=dt.date(2016, 2, 21),
                             confirmed_delivery_time=confirmed, total_dry_items=1,
                             last_edited_when=stamp))
    if extra_line_without_invoice:
        n = len(cases) + 1
        lines.append(_row(EXTRACT_SCHEMAS["order_lines"], order_line_id=n, order_id=n,
                          stock_item_id=item_id, description="x", package_type_id=1,
                          quantity=10, unit_price=Decimal("1.25"), tax_rate=Decimal("15.000"),
                          picked_quantity=10, last_edited_when=stamp))
        orders.append(_row(EXTRACT_SCHEMAS["sales_orders"], order_id=n, customer_id=1,
                           salesperson_person_id=2, contact_person_id=3,
                           order_date=dt.date(2016, 2, 20), expected_delivery_date=EXPECTED,
                           is_undersupply_backordered=False, last_edited_when=stamp))
    return (spark.createDataFrame(lines, EXTRACT_SCHEMAS["order_lines"]),
            spark.createDataFrame(orders, EXTRACT_SCHEMAS["sales_orders"]),
            spark.createDataFrame(invoices, EXTRACT_SCHEMAS["invoices"]))


def test_line_scoring_cases(spark):
    fact = fact_orders(*_sources(spark, LINE_CASES)).orderBy("order_line_id").collect()
    assert len(fact) == len(LINE_CASES)          # the line without an invoice is left out
    for row, (_, _, expected) in zip(fact, LINE_CASES):
        got = (row.is_in_full, row.is_on_time, row.is_otif, row.days_late,
               row.backorder_quantity)
        assert got == expected, (row.order_line_id, got, expected)
        assert row.total_line_value == Decimal("12.50")
        assert row.expected_delivery_date_key == 20160228


def _items(spark, rows):
    schema = EXTRACT_SCHEMAS["stock_items"]
    return spark.createDataFrame([
        _row(schema, stock_item_id=i, stock_item_name=name, supplier_id=1, size=size,
             lead_time_days=7, quantity_per_outer=12, is_chiller_stock=False,
             tax_rate=Decimal("15.000"), unit_price=Decimal("1.25"),
             typical_weight_per_unit=Decimal("0.100"), search_details="",
             valid_from=TS(2016, 5, 31), valid_to=TS(9999, 12, 31))
        for i, name, size in rows], schema)


def test_otif_by_item_counts_unconfirmed_in_the_divisor(spark):
    fact = fact_orders(*_sources(spark, LINE_CASES))
    items = _items(spark, [(1, "Tee (Red) XL", "XL")])
    [row] = A.otif_by_item(fact, items, "%tee%").collect()
    assert (row.total_orders, row.total_quantity, row.quantity_on_late_orders) == (8, 80, 30)
    assert row.otif_pct == Decimal("37.50")


def test_unconfirmed_only_item_has_null_rate_sorted_first(spark):
    cases = LINE_CASES + [(10, None, None)]
    lines, orders, invoices = _sources(spark, cases, extra_line_without_invoice=False)
    lines = lines.withColumn("stock_item_id", F.when(F.col("order_line_id") == 9, 2)
                             .otherwise(F.col("stock_item_id")))
    fact = fact_orders(lines, orders, invoices)
    items = _items(spark, [(1, "Tee (Red) XL", "XL"), (2, "Tee (Red) L", "L")])
    rows = A.otif_by_item(fact, items, "%tee%").collect()
    assert rows[0].stock_item_name == "Tee (Red) L" and rows[0].otif_pct is None
    assert rows[0].quantity_on_late_orders == 0


def test_exact_rate_rounds_half_up(spark):
    from shipshape.functions.rates import exact_pct
    got = spark.range(1).select(exact_pct(F.lit(201), F.lit(20000)).alias("a"),
                                exact_pct(F.lit(1), F.lit(8)).alias("b"),
                                exact_pct(F.lit(2), F.lit(3)).alias("c"),
                                exact_pct(F.lit(0), F.lit(0)).alias("d")).first()
    assert (got.a, got.b, got.c, got.d) == (Decimal("1.01"), Decimal("12.50"),
                                            Decimal("66.67"), None)


def _po(spark, lines):
    pol, po = EXTRACT_SCHEMAS["purchase_order_lines"], EXTRACT_SCHEMAS["purchase_orders"]
    stamp = TS(2016, 1, 1)
    po_rows = {pid for _, pid, *_ in lines}
    return (spark.createDataFrame([
        _row(pol, purchase_order_line_id=lid, purchase_order_id=pid, stock_item_id=item,
             description="x", package_type_id=7, ordered_outers=o, received_outers=r,
             is_order_line_finalized=fin, last_edited_when=stamp)
        for lid, pid, item, o, r, fin in lines], pol),
        spark.createDataFrame([
            _row(po, purchase_order_id=pid, supplier_id=1, order_date=dt.date(2015, 1, pid),
                 delivery_method_id=3, contact_person_id=1, is_order_finalized=True,
                 last_edited_when=stamp) for pid in sorted(po_rows)], po))


def test_purchase_shortfall_tolerance_and_size_pattern(spark):
    lines, pos = _po(spark, [(1, 1, 1, 10, 10, True), (2, 1, 1, 10, 9, True),
                             (3, 1, 1, 10, 8, True), (4, 1, 1, 10, 0, False),
                             (5, 2, 2, 10, 0, True), (6, 2, 3, 10, 0, True),
                             (7, 2, 4, 10, 0, True)])
    items = _items(spark, [(1, "Tee (Red) XL", "XL"), (2, "Tee (Red) L", "L"),
                           (3, "Tee (Red) XXL", "XXL"), (4, "Tee (Red) 4XL", "4XL")])
    rows = {r.stock_item_name: r for r in
            A.purchase_shortfall(lines, pos, items, ["%tee%", "%XL%"]).collect()}
    assert set(rows) == {"Tee (Red) XL", "Tee (Red) XXL", "Tee (Red) 4XL"}
    xl = rows["Tee (Red) XL"]
    assert (xl.total_po_lines, xl.total_pos, xl.total_ordered, xl.total_received,
            xl.total_missed, xl.is_finalized) == (2, 1, 20, 8, 12, 1)


def test_valid_from_histogram_drops_time_of_day(spark):
    items = _items(spark, [(1, "a", None), (2, "b", None), (3, "c", None)]).withColumn(
        "valid_from", F.when(F.col("stock_item_id") == 1, F.lit(TS(2016, 5, 31)))
        .when(F.col("stock_item_id") == 2, F.lit(TS(2016, 5, 31, 23, 59, 59)))
        .otherwise(F.lit(TS(2016, 6, 1))))
    rows = [(r.valid_from_date, r.item_count) for r in A.valid_from_histogram(items).collect()]
    assert rows == [(dt.date(2016, 5, 31), 2), (dt.date(2016, 6, 1), 1)]


def test_truncated_average_and_gap(spark):
    lines, pos = _po(spark, [(1, 1, 1, 1, 1, True), (2, 2, 1, 2, 2, True)])
    items = _items(spark, [(1, "Tee (Red) M", "M"), (2, "Tee (Red) S", "S")])
    purchases = A.purchases_by_item(lines, pos, items, "%tee%")
    [p] = purchases.collect()
    assert p.avg_outers_per_po == 1
    sales = spark.createDataFrame([("TEE (red) m  ", 5, 50), ("Tee (Red) S", 1, 4)],
                                  "stock_item_name string, total_sales_orders long, "
                                  "total_units_sold long")
    rows = A.replenishment_gap(sales, purchases).collect()
    assert [r.stock_item_name for r in rows] == ["TEE (red) m  ", "Tee (Red) S"]
    m, s = rows
    assert (m.total_units_replenished, m.avg_units_per_delivery, m.replenishment_gap) == \
        (36, 12, 14)
    assert s.total_pos is None and s.replenishment_gap is None


def test_name_join_respects_accents(spark):
    sales = spark.createDataFrame([("café", 1, 10)], "stock_item_name string, "
                                  "total_sales_orders long, total_units_sold long")
    purchases = spark.createDataFrame([("cafe", 1, 1, 1)], "stock_item_name string, "
                                      "total_pos long, total_outers_received long, "
                                      "avg_outers_per_po long")
    [row] = A.replenishment_gap(sales, purchases).collect()
    assert row.total_pos is None


def test_outliers_against_the_median(spark):
    by_size = spark.createDataFrame(
        [("S", 10, Decimal("99.00")), ("M", 10, Decimal("98.00")), ("L", 10, Decimal("97.00")),
         ("XL", 10, Decimal("17.00")), ("4XL", 10, Decimal("24.00")), ("5XL", 0, None)],
        "size string, line_count long, otif_pct decimal(5,2)")
    rows = {r.size: r for r in otif_outliers(by_size, 25).collect()}
    assert set(rows) == {"XL", "4XL"}
    assert rows["XL"].median_otif_pct == 97.0 and rows["XL"].gap_pct == 80.0


def test_customer_and_item_dimension_lookups(spark):
    customers = spark.createDataFrame(
        [(1, "A", 1, 1, 1, None, False, 7, "00001", "p", dt.date(2013, 1, 1), TS(2013, 1, 1), 1),
         (2, "B", 2, None, 1, None, False, 7, "00002", "p", dt.date(2013, 1, 1), TS(2013, 1, 1), 2),
         (3, "C", 9, 1, 1, None, False, 7, "00003", "p", dt.date(2013, 1, 1), TS(2013, 1, 1), 3)],
        "customer_id long, customer_name string, customer_category_id long, "
        "buying_group_id long, delivery_method_id long, credit_limit decimal(18,2), "
        "is_on_credit_hold boolean, payment_days int, delivery_postal_code string, "
        "phone_number string, account_opened_date date, last_edited_when timestamp_ntz, "
        "bill_to_customer_id long")
    categories = spark.createDataFrame([(1, "Shop"), (2, "Store")],
                                       "customer_category_id long, customer_category_name string")
    groups = spark.createDataFrame([(1, "Group")], "buying_group_id long, buying_group_name string")
    rows = {r.customer_id: r for r in D.dim_customer(customers, categories, groups).collect()}
    assert set(rows) == {1, 2}
    assert rows[2].buying_group == "No Buying Group"
    items = _items(spark, [(1, "a", None)]).withColumn("supplier_id", F.lit(99).cast("long"))
    suppliers = spark.createDataFrame([(1, "S")], "supplier_id long, supplier_name string")
    [item] = D.dim_stock_item(items, suppliers).collect()
    assert item.supplier_name is None


@pytest.mark.parametrize("day,dow,name,week,weekend", [
    (dt.date(2000, 12, 31), 1, "Sunday", 54, True),
    (dt.date(2013, 1, 5), 7, "Saturday", 1, True),
    (dt.date(2013, 1, 6), 1, "Sunday", 2, True),
    (dt.date(2013, 12, 31), 3, "Tuesday", 53, False),
    (dt.date(2016, 1, 1), 6, "Friday", 1, False),
    (dt.date(2016, 2, 29), 2, "Monday", 10, False),
])
def test_calendar_days(spark, day, dow, name, week, weekend):
    [row] = D.dim_date(spark, day, day).collect()
    assert (row.day_of_week, row.day_name, row.week_number, row.is_weekend) == \
        (dow, name, week, weekend)
    assert row.date_key == day.year * 10000 + day.month * 100 + day.day


def test_calendar_span_and_empty_range(spark):
    dates = D.dim_date(spark, "2013-01-01", "2016-12-31")
    assert dates.count() == 1461
    assert dates.where("is_weekend").count() == 417
    assert D.dim_date(spark, "2016-01-02", "2016-01-01").count() == 0


def test_otif_by_size_keeps_null_size_group(spark):
    fact = fact_orders(*_sources(spark, LINE_CASES))
    items = _items(spark, [(1, "Tee (Red)", None)])
    [row] = otif_by_size(fact, items, "%tee%").collect()
    assert row.size is None and row.line_count == 8 and row.otif_pct == Decimal("37.50")


def test_scorecard_by_other_attributes_adds_up(spark, small_dir):
    from shipshape.operators.reporting import otif_scorecard
    from shipshape.plans import common as C
    src = C.sources(spark, small_dir)
    fact = C.fact(src)
    cards = otif_scorecard(fact, C.customers_dim(src), C.items_dim(src), C.people_dim(src),
                           by=["order_quarter", "buying_group", "salesperson_name"])
    assert cards.columns[:3] == ["order_quarter", "buying_group", "salesperson_name"]
    default = otif_scorecard(fact, C.customers_dim(src), C.items_dim(src), C.people_dim(src))
    total = cards.agg(F.sum("line_count")).first()[0]
    assert total == default.agg(F.sum("line_count")).first()[0]
    with pytest.raises(ValueError):
        otif_scorecard(fact, C.customers_dim(src), C.items_dim(src), C.people_dim(src),
                       by=["no_such_attribute"])


def test_outliers_on_a_scorecard(spark, small_dir):
    from shipshape.operators.reporting import otif_scorecard
    from shipshape.plans import common as C
    src = C.sources(spark, small_dir)
    card = otif_scorecard(C.fact(src), C.customers_dim(src), C.items_dim(src), C.people_dim(src),
                          by=["customer_category"])
    rows = otif_outliers(card, 0, groups=["customer_category"]).collect()
    assert rows and all(r.gap_pct >= 0 for r in rows)


def test_delivery_method_dimension_from_a_lookup_or_from_use(spark):
    lookup = spark.createDataFrame([(3, "Delivery Van"), (1, "Post")],
                                   "delivery_method_id long, delivery_method_name string")
    assert sorted(tuple(r) for r in D.dim_delivery_method(lookup).collect()) == \
        [(1, "Post"), (3, "Delivery Van")]
    used = spark.createDataFrame([(3,), (3,), (None,), (5,)], "delivery_method_id long")
    rows = sorted(tuple(r) for r in D.delivery_methods_in_use(used, used).collect())
    assert rows == [(3, None), (5, None)]


def test_session_settings_and_run_ids():
    from shipshape.session import RECOMMENDED_CONF, stable_run_id
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.ansi.enabled"] == "true"
    assert stable_run_id("a", "1") == stable_run_id("a", "1") != stable_run_id("b", "1")
