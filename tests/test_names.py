"""Which item names count as one."""

import pytest
from pyspark.sql import functions as F

from shipshape.functions.names import name_key
from shipshape.operators.quality import item_name_collisions


@pytest.mark.parametrize(("one", "two", "same"), [
    ("Ab  ", "aB", True), (" Ab", "Ab", False), ("Café", "CAFÉ ", True), ("café", "cafe", False),
    ("ΟΔΟΣ", "οδος", True), ("ΟΔΟΣ", "οδοσ", True), ("café", "café", True),
    ("İ", "i", False), ("a b", "ab", False), ("a-b", "ab", False), ("", " ", True)])
def test_names_compare_by_unicode_rules(spark, one, two, same):
    names = spark.createDataFrame([(1, one), (2, two)], "id long, name string")
    assert names.groupBy(name_key("name")).count().count() == (1 if same else 2)
    left, right = names.where("id = 1"), names.where("id = 2").select(F.col("name").alias("other"))
    joined = left.join(right, name_key("name") == name_key("other"))
    assert joined.count() == int(same)


def test_collisions_report_the_smallest_spelling(spark):
    items = spark.createDataFrame([(i, n) for i, n in enumerate(
        ["ΟΔΟΣ", "οδος ", "οδοσ", "cup", "cups"])], "stock_item_id long, stock_item_name string")
    assert [tuple(r) for r in item_name_collisions(items).collect()] == [("ΟΔΟΣ", 3, 3)]
