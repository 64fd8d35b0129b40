"""The family study on a few rows, worked out by hand."""

import datetime as dt

from shipshape.operators.analysis import family_investigation, otif_by_item

MIGRATED, LATER = dt.datetime(2016, 5, 31), dt.datetime(2014, 2, 3)


def _items(spark):
    return spark.createDataFrame(
        [(1, "Plain Tee XL ", "XL", 7, MIGRATED), (2, "Plain tee XL", "XL", 9, MIGRATED),
         (3, "Plain tee S", "S", 7, LATER), (4, "Mug", None, 7, MIGRATED)],
        "stock_item_id long, stock_item_name string, size string, lead_time_days int,"
        " valid_from timestamp_ntz")


def _fact(spark):
    return spark.createDataFrame(
        [(1, 10, 5, False), (2, 11, 6, True), (3, 12, 7, True), (3, 13, 1, None), (4, 14, 9, True)],
        "stock_item_id long, order_line_id long, quantity int, is_otif boolean")


def test_one_name_has_one_spelling_for_all_lead_times(spark):
    rows = otif_by_item(_fact(spark), _items(spark), "%plain tee%").collect()
    assert {(r.stock_item_name, r.lead_time_days) for r in rows} == {
        ("Plain Tee XL ", 7), ("Plain Tee XL ", 9), ("Plain tee S", 7)}


def test_study_joins_all_parts_per_name(spark):
    day = dt.date(2015, 1, 5)
    lines = spark.createDataFrame(
        [(1, 100, 1, 10, 2, True, MIGRATED), (2, 101, 2, 3, 3, True, MIGRATED),
         (3, 102, 3, 1, 1, True, MIGRATED)],
        "purchase_order_line_id long, purchase_order_id long, stock_item_id long,"
        " ordered_outers int, received_outers int, is_order_line_finalized boolean,"
        " last_edited_when timestamp_ntz")
    orders = spark.createDataFrame(
        [(i, 1, day, day) for i in (100, 101, 102)],
        "purchase_order_id long, supplier_id long, order_date date, expected_delivery_date date")
    holdings = spark.createDataFrame([(1, 4), (2, 5), (3, 6)],
                                     "stock_item_id long, quantity_on_hand int")
    found = {r.size: r for r in family_investigation(
        _fact(spark), lines, orders, _items(spark), holdings, "%plain tee%").collect()}
    large, small = found["XL"], found["S"]
    assert (large.valid_from, large.bulk_migrated) == (MIGRATED.date(), True)
    assert (small.valid_from, small.bulk_migrated) == (LATER.date(), False)
    assert (large.line_count, float(large.otif_pct), large.quantity_on_hand) == (2, 50.0, 9)
    assert (large.total_pos, large.total_units_sold, large.total_units_replenished) == (2, 11, 60)
    assert (large.shortfall_lines, large.outers_missed, large.shortfall) == (1, 8, True)
    assert (small.line_count, float(small.otif_pct), small.shortfall) == (2, 50.0, False)
