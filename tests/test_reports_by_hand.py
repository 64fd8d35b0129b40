"""Reports on a few rows whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

from shipshape.operators import inventory, orders, reporting


def day(text):
    return dt.date.fromisoformat(text)


def test_rolling_rate_forgets_the_29th_day(spark):
    fact = spark.createDataFrame(
        [(1, day("2016-01-01"), False), (1, day("2016-01-28"), True), (1, day("2016-01-29"), True),
         (1, day("2016-01-29"), None), (2, day("2016-01-29"), None)],
        "stock_item_id long, order_date date, is_otif boolean")
    rows = {(r[0], r[1].day): tuple(r[2:]) for r in reporting.rolling_otif_by_item(fact).collect()}
    assert rows == {(1, 1): (1, 0, Decimal("0.00")), (1, 28): (2, 1, Decimal("50.00")),
                    (1, 29): (3, 2, Decimal("66.67")), (2, 29): (1, 0, None)}


def test_an_order_is_on_time_only_if_all_of_it_is(spark):
    fact = spark.createDataFrame(
        [(1, 7, 20160105, Decimal(10), True, True, 0), (1, 7, 20160105, Decimal(5), False, False, 3),
         (2, 7, 20160106, Decimal(1), True, True, 0), (2, 7, 20160106, Decimal(1), True, None, None)],
        "order_id long, customer_id long, order_date_key int, total_line_value decimal(18,2),"
        " is_in_full boolean, is_on_time boolean, days_late int")
    rows = {r.order_id: r for r in reporting.order_fulfilment_summary(fact).collect()}
    assert tuple(rows[1]) == (1, 7, day("2016-01-05"), 2, 1, Decimal("15.00"), False, False, 3)
    assert tuple(rows[2]) == (2, 7, day("2016-01-06"), 2, 0, Decimal("2.00"), True, None, None)


def test_worst_customers_need_enough_lines_and_a_known_outcome(spark):
    lines = [(c, ok) for c, oks in {1: [True, False], 2: [False, False], 3: [None, None], 4: [False],
                                    5: [True, False]}.items() for ok in oks]
    fact = spark.createDataFrame(lines, "customer_id long, is_otif boolean")
    names = spark.createDataFrame([(1, "a"), (2, "b")], "customer_id long, customer_name string")
    rows = reporting.worst_customers_by_otif(fact, names, min_lines=2, top=3).collect()
    assert [tuple(r) for r in rows] == [(1, 2, "b", 2, Decimal("0.00")), (2, 1, "a", 2, Decimal("50.00")),
                                        (3, 5, None, 2, Decimal("50.00"))]


def test_monthly_flow_keeps_months_with_one_side_only(spark):
    sold = spark.createDataFrame([(1, day("2016-01-05"), 4), (1, day("2016-01-30"), 2)],
                                 "stock_item_id long, order_date date, quantity int")
    bought = spark.createDataFrame([(1, day("2016-02-01"), 3), (1, None, 9)],
                                   "stock_item_id long, last_receipt_date date, received_outers int")
    items = spark.createDataFrame([(1, 10)], "stock_item_id long, quantity_per_outer int")
    rows = {r[1]: tuple(r[2:]) for r in inventory.monthly_flow_by_item(sold, bought, items).collect()}
    assert rows == {day("2016-01-01"): (6, 0, 0), day("2016-02-01"): (0, 3, 30)}


def test_lead_times_of_a_supplier(spark):
    start = day("2016-01-01")
    lines = spark.createDataFrame([(1, start, start + dt.timedelta(d)) for d in (2, 4, 6)]
                                  + [(2, start, start), (2, start, None)],
                                  "supplier_id long, po_order_date date, last_receipt_date date")
    names = spark.createDataFrame([(1, "x")], "supplier_id long, supplier_name string")
    rows = {r[0]: tuple(r[1:]) for r in
            inventory.supplier_lead_time_variability(lines, names).collect()}
    assert rows[1][:5] == ("x", 3, 4.0, 2.0, 4.0) and abs(rows[1][5] - 5.6) < 1e-9
    assert rows[2] == (None, 1, 0.0, None, 0.0, 0.0)


def test_a_late_confirmation_counts_its_fact_lines(spark):
    times = [dt.datetime(2016, 1, d, 12) for d in (5, 8, 9)]
    invoices = spark.createDataFrame(
        [(1, 10, None, times[0]), (1, 10, times[1], times[2]), (2, 11, times[0], times[0])],
        "invoice_id long, order_id long, confirmed_delivery_time timestamp_ntz,"
        " last_edited_when timestamp_ntz")
    sales = spark.createDataFrame([(10, day("2016-01-08"))], "order_id long, expected_delivery_date date")
    fact = spark.createDataFrame([(10,), (10,), (11,)], "order_id long")
    rows = orders.late_confirmation_impact(invoices, sales, fact).collect()
    assert [(r.invoice_id, r.order_id, r.fact_lines, r.is_on_time) for r in rows] == [(1, 10, 2, True)]


def test_a_failed_line_counts_once_per_overdue_supplier(spark):
    """Two overlapping spells of one supplier, a later one, and another supplier."""
    fact = spark.createDataFrame(
        [(1, 20160110, False, Decimal(5)), (1, 20160110, False, Decimal(6)), (1, 20160120, False, Decimal(7)),
         (1, 20160105, False, Decimal(8)), (1, 20160110, True, Decimal(9))],
        "stock_item_id long, order_date_key int, is_otif boolean, total_line_value decimal(18,2)")
    lines = spark.createDataFrame(
        [(1, 1, day("2016-01-01"), day("2016-01-05"), True, day("2016-01-12")),
         (1, 1, day("2016-01-01"), day("2016-01-08"), True, day("2016-01-15")),
         (1, 1, day("2016-01-01"), day("2016-01-18"), False, None),
         (1, 2, day("2016-01-01"), day("2016-01-09"), True, day("2016-01-11"))],
        "stock_item_id long, supplier_id long, po_order_date date, po_expected_delivery_date date,"
        " is_order_line_finalized boolean, last_receipt_date date")
    names = spark.createDataFrame([(1, "x"), (2, "y")], "supplier_id long, supplier_name string")
    rows = {tuple(r) for r in inventory.supplier_otif_impact(fact, lines, names).collect()}
    assert rows == {(1, "x", 3, 1, Decimal("18.00")), (2, "y", 2, 1, Decimal("11.00"))}


def test_a_scorecard_totals_lines_once(spark):
    # Made up for the test: year, customer, item, picker; on time, in full, OTIF; value, late, short.
    fact = spark.createDataFrame(
        [(20150101, 1, 5, 8, True, True, True, Decimal(10), 0, 0),
         (20150601, 2, 6, 9, False, True, False, Decimal(5), 3, 0),
         (20150601, 1, 5, None, None, False, None, Decimal(1), None, 2),
         (20150601, 1, 5, 7, None, True, None, None, None, None),  # nobody has number 7
         (20160101, 3, 5, 8, True, True, True, Decimal(1), 0, 0),  # unknown customer
         (20160101, None, 5, 8, True, True, True, Decimal(1), 0, 0),
         (20160101, 1, 7, 8, True, True, True, Decimal(1), 0, 0)],  # unknown item
        "order_date_key int, customer_id long, stock_item_id long, picked_by_person_id long,"
        " is_on_time boolean, is_in_full boolean, is_otif boolean, total_line_value decimal(18,2),"
        " days_late int, backorder_quantity int")
    customers = spark.createDataFrame([(1, "Shop"), (2, "Shop")],
                                      "customer_id long, customer_category string")
    items = spark.createDataFrame([(5, None), (6, None), (6, None)], "stock_item_id long, size string")
    people = spark.createDataFrame([(8, "Ann"), (9, "Ann")], "person_id long, full_name string")
    card = reporting.otif_scorecard(fact, customers, items, people)
    third = Decimal("33.33")
    assert sorted((tuple(r) for r in card.collect()), key=lambda r: r[3] or "") == [
        (2015, "Shop", None, None, 2, 2, None, Decimal("50.00"), None, Decimal("1.00"), None, 2),
        (2015, "Shop", None, "Ann", 3, 0, third, Decimal("100.00"), third, Decimal("20.00"), 6, 0)]
    # Totals by anything finer would be shuffled once more.
    assert card._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
