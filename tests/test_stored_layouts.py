"""Order buckets, kept totals and key audits: results and what they shuffle."""

import contextlib
import io
import os

import pytest

from shipshape.operators import quality, reporting
from shipshape.operators.facts import fact_orders
from shipshape.operators.reporting import SCORECARD_BY
from shipshape.plans import common as C
from shipshape.plans import publishing
from shipshape.plans import sql_equivalents as Q
from shipshape.sources.buckets import bucketed_table
from tests.helpers import assert_same, rows_of


@pytest.fixture()
def shuffled_joins(spark):
    """No side is small enough to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_fact_from_order_buckets_joins_without_a_shuffle(spark, small_dir, scratch, shuffled_joins):
    target = os.path.join(scratch, "it's staged")
    staged = publishing.stage_order_buckets(spark, small_dir, target, buckets=4)
    fact = fact_orders(**staged, reduce_versions=False)
    assert plan(fact).count("SortMergeJoin") == 2 and "Exchange" not in plan(fact)
    assert_same(fact, small_dir, Q.FACT_ORDERS)
    # A later session knows the folder only.
    name = spark.sql("SHOW TABLES LIKE 'bucketed_*'").collect()
    for row in name:
        spark.sql(f"DROP TABLE {row.tableName}")
    found = {t: bucketed_table(spark, os.path.join(target, t), "order_id", 4)
             for t in publishing.ORDER_TABLES}
    again = fact_orders(**found, reduce_versions=False)
    assert "Exchange" not in plan(again)
    assert_same(again, small_dir, Q.FACT_ORDERS)


def test_kept_totals_give_the_scorecard_of_a_full_build(spark, small_dir, scratch):
    target = os.path.join(scratch, "refresh")
    for _ in range(2):  # the second run has nothing to merge
        assert_same(publishing.otif_scorecard_incremental(spark, small_dir, target), small_dir,
                    Q.OTIF_SCORECARD)
    first = spark.read.parquet(os.path.join(target, "totals", "merge=0"))
    change = spark.read.parquet(os.path.join(target, "totals", "merge=1"))
    assert 0 < change.count() < first.count()


def test_a_late_confirmation_changes_only_its_own_totals(spark, small_dir, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    target, later = os.path.join(scratch, "refresh"), os.path.join(scratch, "later")
    publishing.otif_scorecard_incremental(spark, small_dir, target)
    os.makedirs(later)
    for name in os.listdir(small_dir):
        os.symlink(os.path.join(small_dir, name), os.path.join(later, name))
    fact = C.fact(C.sources(spark, small_dir))
    order = fact.where("is_otif is null").agg({"order_id": "min"}).first()[0]
    invoices = pq.read_table(os.path.join(small_dir, "invoices.parquet"))
    # Made up for the test: the delivery of this order is confirmed after all.
    extra = [r for r in invoices.to_pylist() if r["order_id"] == order][-1:]
    extra[0].update(confirmed_delivery_time=extra[0]["last_edited_when"],
                    last_edited_when=extra[0]["last_edited_when"].replace(year=2030))
    os.unlink(os.path.join(later, "invoices.parquet"))
    pq.write_table(pa.concat_tables([invoices, pa.Table.from_pylist(extra, invoices.schema)]),
                   os.path.join(later, "invoices.parquet"))
    assert_same(publishing.otif_scorecard_incremental(spark, later, target), later, Q.OTIF_SCORECARD)
    change = spark.read.parquet(os.path.join(target, "totals", "merge=2"))
    lines = fact.where(f"order_id = {order}")
    keys = list(publishing.TOTAL_KEYS)
    assert rows_of(change.select(keys).collect()) == rows_of(lines.select(keys).distinct().collect())
    assert set(SCORECARD_BY) == {"order_year", "customer_category", "size", "picker_name"}


def test_key_audit_finds_repeats_in_any_block(spark):
    keys = [*range(-200, 5000), 7, 7, -130, 10 ** 15, 10 ** 15, None, None, 2 ** 63 - 1, -2 ** 63]
    table = spark.createDataFrame([(k, "x") for k in keys], "k long, v string")
    expected = {7: 3, -130: 2, 10 ** 15: 2, None: 2}
    for unique in ((), {"t"}):
        rows = quality.primary_key_violations({"t": table}, {"t": "k"}, unique).collect()
        assert {r.key_value: r.row_count for r in rows} == expected
    clean = table.where("k between 100 and 4000")
    assert quality._suspects(clean, "k").isEmpty()  # nothing left to shuffle


def test_key_audit_leaves_sound_keys_where_they_are(spark, scratch):
    table = spark.createDataFrame([(k,) for k in [*range(500), 7, 130, 130, None]], "k long")
    rows = quality.primary_key_violations({"t": table}, {"t": "k"}, {"t"},
                                          os.path.join(scratch, "audit")).collect()
    assert {r.key_value: r.row_count for r in rows} == {7: 2, 130: 3, None: 1}
    suspects = quality._suspects(table, "k", os.path.join(scratch, "blocks"))
    assert suspects.count() == 64 + 1 + 64 + 2 + 1  # the blocks of 7 and 130, and the missing key
    assert "hashpartitioning" not in suspects._jdf.queryExecution().executedPlan().toString()


def test_orphans_next_to_parents(spark):
    child = spark.createDataFrame([(k,) for k in (-65, -64, -1, 0, 63, 64, 64, 127, 9 ** 18, None)],
                                  "c long")
    parent = spark.createDataFrame([(k,) for k in (-64, 0, 0, 63, 127, 9 ** 18, None)], "p long")
    rows = quality.orphan_references([(child, {"r": "c"})], [(parent, {"r": "p"})]).collect()
    assert {r.key_value: r.row_count for r in rows} == {-65: 1, -1: 1, 64: 2}


def test_totals_of_each_line_add_up_and_may_be_taken_back(spark, small_dir):
    src = C.sources(spark, small_dir)
    fact, keys = C.fact(src), list(publishing.TOTAL_KEYS)
    each = reporting.totals_of_each_line(fact, keys)
    whole = reporting.line_totals(fact, keys)
    assert each.dtypes == whole.dtypes
    assert rows_of(reporting.summed_totals(each, keys).collect()) == rows_of(whole.collect())
    sums = [c for c in each.columns if c not in keys]
    back = each.withColumns({c: (-each[c]).cast(each.schema[c].dataType) for c in sums})
    dims = C.customers_dim(src), C.items_dim(src), C.people_dim(src)
    assert reporting.otif_scorecard_of_totals(each.unionByName(back), *dims).isEmpty()
