"""The replay of reorder settings against a walk through the days, and the
failure risk against what happened."""

import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from shipshape.operators.failure_risk import otif_failure_risk
from shipshape.plans import inventory, reporting, warehouse


def walk(demand, item, holding, days):
    stock, due = holding["target_stock_level"], defaultdict(int)
    served = out = purchases = bought = 0
    for day in range(days):
        stock += due.pop(day, 0)
        asked = demand.get(day, 0)
        served += min(max(stock, 0), asked)
        stock -= asked
        out += stock <= 0
        level = stock + sum(due.values())
        if level < holding["reorder_level"] and level < holding["target_stock_level"]:
            outers = math.ceil((holding["target_stock_level"] - level) / item["quantity_per_outer"])
            due[day + item["lead_time_days"]] += outers * item["quantity_per_outer"]
            purchases, bought = purchases + 1, bought + outers
    return sum(demand.values()), served, out, purchases, bought, stock


def test_replay_matches_a_walk_through_the_days(spark, small_dir):
    start, days = dt.date(2013, 1, 1), 1247
    orders = {r.order_id: r.order_date for r in
              spark.read.parquet(f"{small_dir}/sales_orders.parquet").collect()}
    demand = defaultdict(lambda: defaultdict(int))
    for r in warehouse.fact_orders(spark, small_dir).collect():
        if r.quantity > 0:
            demand[r.stock_item_id][(orders[r.order_id] - start).days] += r.quantity

    def rows(name):
        return pq.read_table(os.path.join(small_dir, f"{name}.parquet")).to_pylist()

    items = {r["stock_item_id"]: r for r in rows("stock_items")}
    expected = {h["stock_item_id"]: walk(demand[h["stock_item_id"]], items[h["stock_item_id"]], h, days)
                for h in rows("stock_item_holdings") if h["stock_item_id"] in items}
    found = {r[0]: tuple(r)[1:] for r in inventory.replenishment_replay(spark, small_dir).collect()}
    assert found == expected and any(r[3] for r in found.values())


def test_failure_risk_predicts_later_failures(spark, medium_dir):
    risks = {r.order_line_id: r for r in reporting.otif_failure_risk(spark, medium_dir).collect()}
    fact = warehouse.fact_orders(spark, medium_dir).where("is_otif is not null").collect()
    past = [not r.is_otif for r in fact if r.order_date_key < 20160101]
    share = sum(past) / len(past)
    later = [(risks[r.order_line_id].failure_probability, not r.is_otif)
             for r in fact if r.order_date_key >= 20160101]

    def loss(rows):
        return -sum(math.log(p if failed else 1 - p) for p, failed in rows) / len(rows)

    assert all(0 < r.failure_probability < 1 for r in risks.values())
    assert loss(later) < loss([(share, failed) for _, failed in later])
    by_item = defaultdict(list)
    for r in fact:
        if r.order_date_key < 20160101:
            by_item[r.stock_item_id].append(not r.is_otif)
    poor = {i for i, failed in by_item.items()
            if len(failed) >= 100 and sum(failed) > 5 * share * len(failed)}
    assert all(r.failure_probability > 2 * share for r in risks.values() if r.stock_item_id in poor)


def test_failure_risk_without_a_past_and_for_new_values(spark):
    kinds = "order_line_id long, order_id long, stock_item_id long, order_date date," \
            " expected_delivery_date date, is_otif boolean"
    day = dt.date(2016, 1, 4)
    rows = [(i, i, 1 + i % 2, day, day, bool(i % 2)) for i in range(400)]
    table = spark.createDataFrame(rows, kinds)
    new = spark.createDataFrame([(1, 1, 1, day, day, None), (2, 1, 2, day, day, None),
                                 (3, 1, 99, day, None, None)], kinds)
    found = {r.order_line_id: r.failure_probability for r in otif_failure_risk(table, new).collect()}
    assert found[1] > 0.8 and found[2] < 0.2 and abs(found[3] - 0.5) < 1e-9
    blank = otif_failure_risk(table.where("false"), new).collect()
    assert [r.failure_probability for r in blank] == [0.5] * 3
