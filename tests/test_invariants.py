"""Invariants of the fact and its reports, and audits against planted faults."""

from pyspark.sql import functions as F

from shipshape.operators import quality as Qa
from shipshape.operators.dimensions import dim_date
from shipshape.operators.table_rules import DIM_CUSTOMER
from shipshape.plans import common as C
from shipshape.plans import investigation, quality, reporting
from tests.helpers import rows_of


def test_measures_agree_with_each_other(spark, medium_dir):
    fact = C.fact(C.sources(spark, medium_dir))
    bad = fact.where(
        # on-time, OTIF and lateness are unknown together
        (F.col("is_on_time").isNull() != F.col("is_otif").isNull())
        | (F.col("is_on_time").isNull() != F.col("days_late").isNull())
        # in full exactly when nothing is backordered
        | (F.col("is_in_full") != (F.col("backorder_quantity") == 0))
        # OTIF needs both
        | (F.col("is_otif") & ~(F.col("is_in_full") & F.col("is_on_time")))
        # late exactly when days late is positive
        | (F.col("is_on_time") != (F.col("days_late") == 0)))
    assert bad.count() == 0


def test_reconciliation_adds_up(spark, medium_dir):
    [r] = quality.load_reconciliation(spark, medium_dir).collect()
    assert r.loaded_lines + r.uninvoiced_lines == r.source_lines
    assert r.unconfirmed_orders <= r.unconfirmed_lines <= r.loaded_lines


def test_scorecard_and_rollup_cover_every_line(spark, medium_dir):
    src = C.sources(spark, medium_dir)
    lines = C.fact(src).count()
    card = reporting.otif_scorecard(spark, medium_dir)
    assert card.agg(F.sum("line_count")).first()[0] == lines
    rollup = reporting.otif_calendar_rollup(spark, medium_dir)
    for level in ("month", "quarter", "year", "all"):
        assert rollup.where(F.col("level") == level).agg(F.sum("line_count")).first()[0] == lines


def test_results_ignore_partition_count_and_time_zone(spark, medium_dir):
    first = rows_of(investigation.otif_by_item(spark, medium_dir).collect())
    days = rows_of(reporting.days_late_distribution(spark, medium_dir).collect())
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert rows_of(investigation.otif_by_item(spark, medium_dir).collect()) == first
        assert rows_of(reporting.days_late_distribution(spark, medium_dir).collect()) == days
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_audits_clean_then_find_planted_faults(spark, small_dir):
    src = C.sources(spark, small_dir)
    fact = C.fact(src)
    customers, items, people = C.customers_dim(src), C.items_dim(src), C.people_dim(src)
    dates = dim_date(spark, "2013-01-01", "2016-12-31")
    declared = ("customer", "stock_item", "order_date", "expected_date")
    clean = Qa.foreign_key_violations(fact, customers, items, dates, people, declared)
    assert clean.count() == 0
    # Planted faults, made up for the test: dimension rows removed.
    cust_ids = [r.customer_id for r in fact.select("customer_id").distinct().limit(2).collect()]
    broken = Qa.foreign_key_violations(
        fact, customers.where(~F.col("customer_id").isin(cust_ids)), items,
        dates.where(F.col("year") != 2016), people, declared)
    found = {(r.relation, r.key_value) for r in broken.collect()}
    assert {("customer", c) for c in cust_ids} <= found
    assert any(rel == "order_date" for rel, _ in found)
    assert Qa.column_violations("dim_customer", customers, DIM_CUSTOMER).count() == 0
    # Planted faults, made up for the test: a missing name and a long postal code.
    faulty = (customers.withColumn("customer_name",
                                   F.when(F.col("customer_id") == cust_ids[0], None)
                                    .otherwise(F.col("customer_name")))
                       .withColumn("delivery_postal_code",
                                   F.when(F.col("customer_id") == cust_ids[1], "12345678901")
                                    .otherwise(F.col("delivery_postal_code"))))
    found = {(r.column_name, r.rule, r.row_count) for r in
             Qa.column_violations("dim_customer", faulty, DIM_CUSTOMER).collect()}
    assert found == {("customer_name", "null", 1), ("delivery_postal_code", "too_long", 1)}
