"""Jobs without a SQL statement, checked against direct computations in
pandas on the small extracts."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from shipshape.operators.windows import running_total
from shipshape.plans import inventory, profiling
from shipshape.plans.sql_equivalents import CURRENT_LINES, CURRENT_PO_LINES, WITH_FACT, _with
from tests.helpers import duck


def test_weekly_forecast_is_trailing_mean_of_filled_weeks(spark, small_dir):
    _, rows = duck(small_dir, WITH_FACT + "SELECT stock_item_id, order_date, quantity FROM fact")
    weekly = defaultdict(int)
    for item, day, qty in rows:
        weekly[(item, day - dt.timedelta(days=day.weekday()))] += qty
    # The last week counts only if the orders reach its Saturday.
    covered = max(day for _, day, _ in rows)
    last = max(w for _, w in weekly if w + dt.timedelta(days=5) <= covered)
    expected = {}
    for item in {i for i, _ in weekly}:
        first = min(w for i, w in weekly if i == item)
        series, week = [], first
        while week <= last:
            series.append((week, weekly.get((item, week), 0)))
            week += dt.timedelta(days=7)
        for k in range(1, len(series)):
            history = [u for _, u in series[max(0, k - 4):k]]
            expected[(item, series[k][0])] = (series[k][1], sum(history) / len(history))
    got = {(r.stock_item_id, r.week_start): (r.actual_units, r.forecast_units)
           for r in inventory.weekly_demand_forecast(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (actual, forecast) in expected.items():
        assert got[key][0] == actual and abs(got[key][1] - forecast) < 1e-9


def test_stock_at_failed_orders_replays_later_movements(spark, small_dir):
    _, failed = duck(small_dir, WITH_FACT + "SELECT order_line_id, stock_item_id, order_date "
                                            "FROM fact WHERE is_otif = false")
    _, picks = duck(small_dir, _with(CURRENT_LINES) +
                    "SELECT stock_item_id, CAST(picking_completed_when AS DATE), picked_quantity "
                    "FROM current_lines WHERE picking_completed_when IS NOT NULL")
    _, receipts = duck(small_dir, _with(CURRENT_PO_LINES) +
                       "SELECT l.stock_item_id, l.last_receipt_date, "
                       "l.received_outers * coalesce(s.quantity_per_outer, 1) "
                       "FROM current_po_lines l LEFT JOIN stock_items s "
                       "ON s.stock_item_id = l.stock_item_id "
                       "WHERE l.last_receipt_date IS NOT NULL")
    _, holdings = duck(small_dir, "SELECT stock_item_id, quantity_on_hand FROM "
                                  "stock_item_holdings")
    on_hand = dict(holdings)
    moves = defaultdict(list)
    for item, day, units in picks:
        moves[item].append((day, units))
    for item, day, units in receipts:
        moves[item].append((day, -units))
    got = {r.order_line_id: r.estimated_stock_on_order_date
           for r in inventory.stock_at_failed_orders(spark, small_dir).collect()}
    assert len(got) == len(failed)
    for line, item, day in failed:
        if item not in on_hand:
            assert got[line] is None
            continue
        later = sum(u for d, u in moves[item] if d >= day)
        assert got[line] == on_hand[item] + later, line


def test_exploration_covers_every_column_of_every_extract(spark, small_dir):
    rows = profiling.explore_source_schemas(spark, small_dir).collect()
    inventory_rows = {r.table_name: r.row_count
                      for r in profiling.table_inventory(spark, small_dir).collect()}
    from shipshape.sources.schemas import EXTRACT_SCHEMAS
    assert len(rows) == sum(len(s.fields) for s in EXTRACT_SCHEMAS.values())
    for r in rows:
        assert r.table_row_count == inventory_rows[r.table_name]
        assert r.null_count <= r.table_row_count


def test_running_total_across_partitions_with_ties(spark):
    # Made up for the test: many equal amounts, ordered by amount then id.
    values = [(i, Decimal(i % 7) + Decimal("0.25")) for i in range(1, 2001)]
    df = spark.createDataFrame(values, "id long, amount decimal(20,2)")
    got = running_total(df, [F.col("amount").desc(), F.col("id").asc()], "amount",
                        partitions=7).collect()
    ordered = sorted(values, key=lambda v: (-v[1], v[0]))
    expected, acc = {}, Decimal(0)
    for i, amount in ordered:
        acc += amount
        expected[i] = acc
    assert {r.id: r.running_total for r in got} == expected
    assert pd.Series([r.running_total for r in got]).notna().all()


def test_forecast_accuracy_summarises_each_item(spark, small_dir):
    from shipshape.operators.forecast import forecast_accuracy
    weekly = inventory.weekly_demand_forecast(spark, small_dir)
    summary = {r.stock_item_id: r for r in forecast_accuracy(weekly).collect()}
    weeks = {r.stock_item_id: r["count"] for r in weekly.groupBy("stock_item_id").count().collect()}
    assert summary.keys() == weeks.keys()
    for item, r in summary.items():
        assert r.weeks == weeks[item] and r.mean_abs_error >= 0
        assert r.wape is None or r.wape >= 0
