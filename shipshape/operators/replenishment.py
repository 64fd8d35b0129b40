"""Buying stock: what to buy now, and how the reorder settings would have done."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE = 1000  # items that are replayed at once


def supplier_purchase_plan(holdings: DataFrame, stock_items: DataFrame, purchase_lines: DataFrame,
                           current_lines: DataFrame, sales_orders: DataFrame,
                           suppliers: DataFrame) -> DataFrame:
    """Whole outers to buy of each item whose available stock is below its
    reorder level.

    Available is what is on hand and still to come from open purchases, less
    what customers wait for.  ``purchase_lines`` are current lines of existing
    purchase orders, ``current_lines`` current order lines.
    """
    open_lines = purchase_lines.where("not is_order_line_finalized"
                                      " and ordered_outers > received_outers") \
        .groupBy("stock_item_id").agg(F.sum(
            F.col("ordered_outers").cast("long") - F.col("received_outers")).alias("_open_outers"))
    waiting = sales_orders.where("is_undersupply_backordered").select("order_id")
    short = current_lines.where("picked_quantity < quantity") \
        .select("order_id", "stock_item_id",
                (F.col("quantity").cast("long") - F.col("picked_quantity")).alias("_short")) \
        .join(waiting, "order_id") \
        .groupBy("stock_item_id").agg(F.sum("_short").alias("_short"))
    items = stock_items.where("quantity_per_outer >= 1") \
        .select("stock_item_id", "supplier_id", "quantity_per_outer")
    outer, level = F.col("quantity_per_outer").cast("long"), F.col("available_units")
    missing = F.col("target_stock_level") - level
    return (holdings.join(items, "stock_item_id")
            .join(open_lines, "stock_item_id", "left").join(short, "stock_item_id", "left")
            .withColumn("on_order_units", outer * F.coalesce("_open_outers", F.lit(0)))
            .withColumn("backordered_units", F.coalesce("_short", F.lit(0)))
            .withColumn("available_units", F.col("quantity_on_hand") + F.col("on_order_units")
                        - F.col("backordered_units"))
            .where((level < F.col("reorder_level")) & (missing > 0))
            .withColumn("buy_outers", F.call_function("div", missing + outer - 1, outer))
            .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
            .select("stock_item_id", "supplier_id", "supplier_name", "on_order_units",
                    "backordered_units", "available_units", "buy_outers",
                    (F.col("buy_outers") * outer * F.col("last_cost_price"))
                    .cast("decimal(28,2)").alias("buy_value")))


REPLAY = ("stock_item_id bigint, demand_units bigint, served_units bigint, stockout_days int,"
          " purchase_count int, outers_bought bigint, closing_stock bigint")


def replay(demand: np.ndarray, reorder: np.ndarray, target: np.ndarray, outer: np.ndarray,
           lead: np.ndarray) -> tuple[np.ndarray, ...]:
    """Served units, days without stock, purchases, outers bought and closing
    stock of items with ``demand`` per day (a row per item)."""
    items, days = demand.shape
    stock, on_order = target.copy(), np.zeros(items, np.int64)
    due = np.zeros((items, days + int(lead.max(initial=0)) + 1), np.int64)
    served, out, purchases, bought = (np.zeros(items, np.int64) for _ in range(4))
    every = np.arange(items)
    for day in range(days):
        stock += due[:, day]
        on_order -= due[:, day]
        served += np.clip(stock, 0, demand[:, day])
        stock -= demand[:, day]
        out += stock <= 0
        missing = np.where(stock + on_order < reorder, target - stock - on_order, 0)
        outers = np.maximum(-(-missing // outer), 0)
        due[every, day + lead] += outers * outer
        on_order += outers * outer
        purchases += outers > 0
        bought += outers
    return served, out, purchases, bought, stock


def replenishment_replay(demand: DataFrame, holdings: DataFrame, stock_items: DataFrame,
                         days: int) -> DataFrame:
    """Replay of every item's daily demand under its own reorder settings.

    ``demand`` has ``stock_item_id``, ``day`` (from 0 to ``days - 1``) and
    ``units``.  Each day purchases that are due arrive, then demand is served or
    left waiting, then whole outers are bought if stock and purchases under
    way are below the reorder level.  A day depends on all days before, which
    no window can express, so tasks walk through the days, thousands of items
    at a time; an item brings at most one number per day.
    """
    by_item = demand.groupBy("stock_item_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "units"))).alias("demand"))
    settings = holdings.join(
        stock_items.where("lead_time_days >= 1 and quantity_per_outer >= 1")
        .select("stock_item_id", "lead_time_days", "quantity_per_outer"), "stock_item_id") \
        .select("stock_item_id", *[F.col(c).cast("long").alias(c) for c in (
            "reorder_level", "target_stock_level", "quantity_per_outer", "lead_time_days")])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                asked = np.zeros((len(part), days), np.int64)
                for i, row in enumerate(part.column("demand").to_pylist()):
                    for x in row or ():
                        asked[i, x["day"]] = x["units"]
                found = replay(asked, *(part.column(c).to_numpy() for c in (
                    "reorder_level", "target_stock_level", "quantity_per_outer", "lead_time_days")))
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("stock_item_id"), pa.array(asked.sum(axis=1)),
                     *(pa.array(x).cast(kind) for x, kind in zip(found, kinds))],
                    [c.split()[0] for c in REPLAY.split(", ")])

    return settings.join(by_item, "stock_item_id", "left").mapInArrow(walk, REPLAY)
