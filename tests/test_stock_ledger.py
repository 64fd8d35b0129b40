"""Stock history, failure causes and allocation on rows worked out by hand."""

import datetime as dt

from shipshape.operators import demand, stock_ledger

HOLDINGS = "stock_item_id long, quantity_on_hand int, reorder_level int"
MOVEMENTS = "stock_movement_id long, stock_item_id long, occurred_when timestamp_ntz, quantity int"


def _day(text):
    return dt.date.fromisoformat(text)


def _movements(spark):
    # Made up for the test: 10 in, 10 out, 4 in; one movement arrives twice.
    rows = [(1, 1, dt.datetime(2013, 1, 5, 23, 30), 10), (2, 1, dt.datetime(2013, 1, 20, 8), -10),
            (2, 1, dt.datetime(2013, 1, 20, 8), -10), (3, 1, dt.datetime(2013, 2, 3, 9), 4)]
    return stock_ledger.daily_changes(spark.createDataFrame(rows, MOVEMENTS))


def test_months_without_movements_keep_their_stock(spark):
    holdings = spark.createDataFrame([(1, 4, 0), (2, 7, 0)], HOLDINGS)
    got = {(r[0], r[1].month): tuple(r[2:]) for r in stock_ledger.stock_depletion_history(
        _movements(spark), holdings, "2013-01-01", "2013-03-01").collect()}
    assert got == {
        # In, out, closing, lowest, days out: empty on 1-4 and 20-31 January, 1-2 February.
        (1, 1): (10, 10, 0, 0, 16), (1, 2): (4, 0, 4, 0, 2), (1, 3): (0, 0, 4, 4, 0),
        (2, 1): (0, 0, 7, 7, 0), (2, 2): (0, 0, 7, 7, 0), (2, 3): (0, 0, 7, 7, 0)}
    report = stock_ledger.unbalanced_holdings(_movements(spark), holdings).collect()
    assert [tuple(r) for r in report] == [(2, 7, 0, 7)]


def test_failure_causes_use_the_stock_at_the_start_of_the_day(spark):
    day = _day("2013-01-20")
    rows = [(1, day, 10, False, True, False, 3), (1, day, 11, False, True, False, 5),
            (1, day, 2, True, False, False, 0), (9, day, 1, False, False, False, 1),
            (1, day, 2, True, True, True, 0), (1, day, 2, False, None, None, 2)]
    fact = spark.createDataFrame(rows, "stock_item_id long, order_date date, quantity int, "
                                       "is_in_full boolean, is_on_time boolean, is_otif boolean, "
                                       "backorder_quantity int")
    got = stock_ledger.otif_failure_causes(
        fact, _movements(spark), spark.createDataFrame([(1, 4, 0)], HOLDINGS)).collect()
    assert {tuple(r) for r in got} == {(1, "short_pick", 1, 0, 3), (1, "out_of_stock", 1, 0, 5),
                                       (1, "late", 1, 1, 0), (9, "unknown_stock", 1, 1, 1)}


def test_stock_goes_to_the_oldest_orders_first(spark):
    lines = spark.createDataFrame(
        [(1, 20, 1, 5, 0), (2, 10, 1, 4, 1), (3, 10, 1, 6, 0), (4, 10, 2, 3, 0), (5, 10, 3, 3, 0),
         (6, 30, 1, 9, 0), (7, 10, 1, 2, 2)],
        "order_line_id long, order_id long, stock_item_id long, quantity int, picked_quantity int")
    orders = spark.createDataFrame(
        [(10, _day("2016-01-01"), True), (20, _day("2016-01-02"), True),
         (30, _day("2015-01-01"), False)],
        "order_id long, order_date date, is_undersupply_backordered boolean")
    holdings = spark.createDataFrame([(1, 11, 0), (2, -5, 0)], HOLDINGS)
    got = {r.order_line_id: r.allocated_units
           for r in stock_ledger.backorder_allocation(lines, orders, holdings).collect()}
    assert got == {2: 3, 3: 6, 1: 2, 4: 0, 5: 0}


def test_peak_demand_counts_consecutive_days(spark):
    fact = spark.createDataFrame(
        [(1, _day("2013-01-01"), 5), (1, _day("2013-01-03"), 4), (1, _day("2013-01-04"), 4),
         (1, _day("2013-01-04"), 1)], "stock_item_id long, order_date date, quantity int")
    items = spark.createDataFrame([(1, 3), (2, 2), (3, 0)], "stock_item_id long, lead_time_days int")
    holdings = spark.createDataFrame([(1, 0, 6), (2, 0, 5), (3, 0, 5)], HOLDINGS)
    got = {tuple(r) for r in demand.reorder_point_review(
        fact, items, holdings, "2013-01-01", "2013-01-07").collect()}
    assert got == {(1, 3, 6, 6.0, 9, 0.0, 3), (2, 2, 5, 0.0, 0, 5.0, 0)}


def test_reorders_of_the_same_day_do_not_count(spark):
    rows = [(1, 1, _day("2016-01-01"), True), (1, 1, _day("2016-01-01"), False),
            (1, 1, _day("2016-03-31"), None), (1, 1, _day("2016-06-30"), True),
            (2, 1, _day("2016-01-01"), True)]
    fact = spark.createDataFrame(rows, "customer_id long, stock_item_id long, order_date date, "
                                       "is_otif boolean")
    row, = demand.demand_after_failure(fact, "2016-04-01").collect()
    assert [float(v) for v in row] == [1, 2, 1, 50, 1, 1, 100]
