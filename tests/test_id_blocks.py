"""Small sets of ids meet large tables without a shuffle of the table."""

import os

from shipshape.operators import quality
from shipshape.operators.id_blocks import rows_with_ids, store_ids
from tests.helpers import rows_of


def test_stored_ids_pick_their_rows_without_a_shuffle(spark, scratch):
    values = [-2 ** 63, -65, -64, -1, 0, 63, 64, 64, 10 ** 15, 2 ** 63 - 1, None]
    table = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "id long, place int")
    wanted = [-2 ** 63, -64, 0, 64, 65, 2 ** 63 - 1, None, 0]
    ids = store_ids(spark.createDataFrame([(v,) for v in wanted], "id long"),
                    os.path.join(scratch, "ids"))
    found = rows_with_ids(table, "id", ids)
    assert sorted(r.place for r in found.collect()) == [0, 2, 4, 6, 7, 9]
    assert found.columns == table.columns
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_rows_that_name_a_missing_parent_are_suspected(spark):
    lines = spark.createDataFrame([(1, 10, 5), (2, 11, 5), (3, 99, 6), (4, None, 7), (4, 10, 5)],
                                  "line long, order_id long, item long")
    parents = [(spark.createDataFrame([(10,), (11,)], "id long"), {"order": "id"}),
               (spark.createDataFrame([(5,), (6,)], "id long"), {"item": "id"})]
    relations = {"order": "order_id", "item": "item"}
    orphans = quality.orphan_blocks([(lines, relations)], parents)
    assert rows_of(orphans.collect()) == rows_of([("order", 1, 1 << 35), ("item", 0, 1 << 7)])
    assert sorted(r[0] for r in quality.keys_of_orphans(lines, "line", relations, orphans)
                  .collect()) == [3, 4]


def test_order_lines_are_validated_where_they_are(spark, scratch):
    # Made up for the test: (line, order, item, ordered, picked, price) and the rule that fails.
    cases = [((1, 10, 5, 1, 1, 2), None), ((2, 12, 5, 1, 1, 2), "missing_order"),
             ((3, None, 7, 0, 1, 2), "missing_order"), ((4, 11, 7, 0, 1, 2), "unknown_item"),
             ((5, 11, None, 1, 1, 2), "unknown_item"), ((6, 11, 6, 0, 1, None), "bad_quantity"),
             ((7, 11, 6, 1, -1, 2), "bad_quantity"), ((8, 11, 6, None, None, None), "bad_price"),
             ((9, -1, 6, 1, 1, 0), "missing_order"), ((10, 10, 6, 1, 1, 0), "bad_price")]
    lines = spark.createDataFrame(
        [row for row, _ in cases], "order_line_id long, order_id long, stock_item_id long, "
                                   "quantity int, picked_quantity int, unit_price int")
    orders = spark.createDataFrame([(10,), (11,), (11,), (None,)], "order_id long")
    items = spark.createDataFrame([(5,), (6,), (6,), (None,)], "stock_item_id long")
    path = os.path.join(scratch, "unknown")
    quality.unknown_line_references(lines, orders, items).write.parquet(path)
    checked = quality.validate_order_lines(lines, spark.read.parquet(path))
    assert {r.order_line_id: r.reason for r in checked.collect()} \
        == {row[0]: reason for row, reason in cases}
    assert checked.count() == len(cases)
    assert "hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()
