"""Stored and streaming jobs: restarts, arrival order, audits, reruns."""

import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shipshape.plans import publishing, sql_equivalents as Q, streams
from shipshape.sources.extracts import SchemaMismatch
from tests.helpers import assert_same, duck, rows_of


def _land(table, folder, parts):
    """Write ``parts`` (lists of row indices) as files landing one by one."""
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(parts):
        pq.write_table(table.take(idx), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.01)


def _scrambled_parts(table, n_parts):
    """Split rows newest-first into files, then re-send the first rows as exact
    repeats in the last file: versions arrive out of order and twice."""
    order = sorted(range(table.num_rows),
                   key=lambda i: table.column("last_edited_when")[i].as_py(), reverse=True)
    size = len(order) // n_parts + 1
    parts = [order[k:k + size] for k in range(0, len(order), size)]
    parts.append(order[:50])
    return parts


def test_order_line_intake_survives_restart_and_disorder(spark, small_dir, scratch):
    lines = pq.read_table(os.path.join(small_dir, "order_lines.parquet"))
    parts = _scrambled_parts(lines, 4)
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    _land(lines, landing, parts[:2])
    streams.stream_order_line_intake(spark, small_dir, target=target, location=landing,
                                     max_files_per_trigger=1, compact=False)
    for i, idx in enumerate(parts[2:], start=2):
        pq.write_table(lines.take(idx), os.path.join(landing, f"part-{i:03d}.parquet"))
        time.sleep(0.01)
    result = streams.stream_order_line_intake(spark, small_dir, target=target,
                                              location=landing, max_files_per_trigger=1)
    assert_same(result, small_dir, Q.STREAM_ORDER_LINE_INTAKE)
    again = streams.stream_order_line_intake(spark, small_dir, target=target, location=landing)
    assert rows_of(again.collect()) == rows_of(result.collect())


def test_compacted_intake_reads_snapshot_and_newer_slices(spark, small_dir, scratch):
    lines = pq.read_table(os.path.join(small_dir, "order_lines.parquet"))
    parts = _scrambled_parts(lines, 3)
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    _land(lines, landing, parts[:2])
    streams.stream_order_line_intake(spark, small_dir, target=target, location=landing,
                                     max_files_per_trigger=1, compact=True)
    for i, idx in enumerate(parts[2:], start=2):
        pq.write_table(lines.take(idx), os.path.join(landing, f"part-{i:03d}.parquet"))
        time.sleep(0.01)
    result = streams.stream_order_line_intake(spark, small_dir, target=target,
                                              location=landing, max_files_per_trigger=1,
                                              compact=False)
    assert_same(result, small_dir, Q.STREAM_ORDER_LINE_INTAKE)
    assert os.path.isdir(os.path.join(target, "current", "_snapshots"))


def test_delivery_days_revised_by_late_confirmations(spark, small_dir, scratch):
    invoices = pq.read_table(os.path.join(small_dir, "invoices.parquet"))
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "days")
    parts = _scrambled_parts(invoices, 3)
    _land(invoices, landing, parts[:1])
    streams.stream_delivery_otif_by_day(spark, small_dir, target=target, location=landing,
                                        max_files_per_trigger=1)
    for i, idx in enumerate(parts[1:], start=1):
        pq.write_table(invoices.take(idx), os.path.join(landing, f"part-{i:03d}.parquet"))
        time.sleep(0.01)
    result = streams.stream_delivery_otif_by_day(spark, small_dir, target=target,
                                                 location=landing, max_files_per_trigger=1)
    assert_same(result, small_dir, Q.STREAM_DELIVERY_OTIF_BY_DAY)


def test_late_alerts_emitted_once(spark, small_dir, scratch):
    invoices = pq.read_table(os.path.join(small_dir, "invoices.parquet"))
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "alerts")
    parts = _scrambled_parts(invoices, 3)
    _land(invoices, landing, parts[:2])
    streams.late_delivery_alerts(spark, small_dir, target=target, location=landing,
                                 max_files_per_trigger=1)
    pq.write_table(invoices.take(parts[2]), os.path.join(landing, "part-002.parquet"))
    pq.write_table(invoices.take(parts[3]), os.path.join(landing, "part-003.parquet"))
    result = streams.late_delivery_alerts(spark, small_dir, target=target, location=landing,
                                          max_files_per_trigger=1)
    assert_same(result, small_dir, Q.LATE_DELIVERY_ALERTS)
    ids = [r.invoice_id for r in result.collect()]
    assert len(ids) == len(set(ids))
    raised = spark.read.parquet(os.path.join(target, "alerts")).where("event = 'raised'")
    assert raised.count() == raised.select("invoice_id").distinct().count()


def test_alert_withdrawn_when_a_newer_version_is_on_time(spark, small_dir, scratch):
    invoices = pq.read_table(os.path.join(small_dir, "invoices.parquet"))
    orders = pq.read_table(os.path.join(small_dir, "sales_orders.parquet")).to_pylist()
    expected = {o["order_id"]: o["expected_delivery_date"] for o in orders}
    import datetime as dt
    rows = [r for r in invoices.to_pylist() if r["order_id"] in expected][:2]
    # Made up for the test: the first invoice is delivered 20 days late, then
    # corrected to its expected day; the second is 9 days late, repeated.
    first, second = dict(rows[0]), dict(rows[1])
    late = dt.datetime.combine(expected[first["order_id"]], dt.time(10)) + dt.timedelta(days=20)
    first.update(confirmed_delivery_time=late, last_edited_when=dt.datetime(2017, 1, 1))
    fixed = dict(first, confirmed_delivery_time=late - dt.timedelta(days=20),
                 last_edited_when=dt.datetime(2017, 1, 2))
    second.update(confirmed_delivery_time=dt.datetime.combine(
        expected[second["order_id"]], dt.time(9)) + dt.timedelta(days=9),
        last_edited_when=dt.datetime(2017, 1, 1))
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "alerts")
    os.makedirs(landing)
    for i, batch in enumerate([[first, second], [second], [fixed]]):
        pq.write_table(pa.Table.from_pylist(batch, invoices.schema),
                       os.path.join(landing, f"part-{i}.parquet"))
        time.sleep(0.01)
    result = streams.late_delivery_alerts(spark, small_dir, target=target, location=landing,
                                          max_files_per_trigger=1)
    assert [(r.invoice_id, r.days_late) for r in result.collect()] == [(second["invoice_id"], 9)]
    events = sorted(r.event for r in spark.read.parquet(os.path.join(target, "alerts")).collect())
    assert events == ["raised", "raised", "withdrawn"]


def _copy_sources(src, dst):
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(src, name), os.path.join(dst, name))
    return dst


def test_publish_refuses_and_writes_nothing_on_repeated_keys(spark, small_dir, scratch):
    sources = _copy_sources(small_dir, os.path.join(scratch, "src"))
    invoices = pq.read_table(os.path.join(sources, "invoices.parquet"))
    # Made up for the test: a second invoice for an order that already has one,
    # which repeats the order's lines in the fact.
    extra = invoices.slice(0, 1).to_pylist()[0]
    extra["invoice_id"] = 10 ** 12
    bad = pa.concat_tables([invoices, pa.Table.from_pylist([extra], invoices.schema)])
    pq.write_table(bad, os.path.join(sources, "invoices.parquet"))
    target = os.path.join(scratch, "warehouse")
    with pytest.raises(publishing.AuditFailed) as failure:
        publishing.publish_warehouse(spark, sources, target=target)
    assert any(c.audit == "key" and c.subject == "fact_orders" for c in failure.value.counts)
    assert not os.path.exists(target)


def test_publish_is_repeatable(spark, small_dir, scratch):
    target = os.path.join(scratch, "warehouse")
    first = {r.table_name: r.row_count
             for r in publishing.publish_warehouse(spark, small_dir, target=target).collect()}
    fact_first = rows_of(publishing.published_table(spark, target, "fact_orders").collect())
    second = {r.table_name: r.row_count
              for r in publishing.publish_warehouse(spark, small_dir, target=target).collect()}
    assert first == second and first["dim_date"] == 1461
    assert rows_of(publishing.published_table(spark, target, "fact_orders").collect()) == fact_first
    dates = publishing.published_table(spark, target, "dim_date")
    assert dict(dates.dtypes)["day_of_week"] == "tinyint"


def test_stage_rejects_schema_mismatch(spark, small_dir, scratch):
    sources = _copy_sources(small_dir, os.path.join(scratch, "src"))
    people = pq.read_table(os.path.join(sources, "people.parquet"))
    # Made up for the test: the key delivered as text instead of an integer.
    retyped = people.set_column(0, "person_id", people.column(0).cast(pa.string()))
    pq.write_table(retyped, os.path.join(sources, "people.parquet"))
    with pytest.raises(SchemaMismatch):
        publishing.stage_source_extracts(spark, sources, target=os.path.join(scratch, "stage"))


def test_stage_tables_hold_current_rows_and_rerun_identically(spark, small_dir, scratch):
    target = os.path.join(scratch, "stage")
    stats = {r.table_name: r for r in
             publishing.stage_source_extracts(spark, small_dir, target=target).collect()}
    lines = spark.read.parquet(os.path.join(target, "current", "order_lines"))
    assert lines.count() == stats["order_lines"].rows_current
    assert_same(lines, small_dir, Q.STREAM_ORDER_LINE_INTAKE)
    before = rows_of(lines.collect())
    publishing.stage_source_extracts(spark, small_dir, target=target).collect()
    assert rows_of(spark.read.parquet(os.path.join(target, "current", "order_lines"))
                   .collect()) == before


def test_refresh_resumes_without_duplicating(spark, small_dir, scratch):
    target = os.path.join(scratch, "refresh")
    first = publishing.refresh_fact_late_confirmations(spark, small_dir, target=target)
    assert_same(first, small_dir, Q.FACT_ORDERS)
    second = publishing.refresh_fact_late_confirmations(spark, small_dir, target=target)
    assert_same(second, small_dir, Q.FACT_ORDERS)
    marks = spark.read.json(os.path.join(target, "marks")).collect()
    assert sorted(m.merge for m in marks) == [0, 1]


def test_refresh_from_the_initial_load_alone_differs(spark, small_dir, scratch):
    """The rows after the cut-off matter: late confirmations rescore lines."""
    target = os.path.join(scratch, "refresh")
    publishing.refresh_fact_late_confirmations(spark, small_dir, target=target,
                                               cutoff="2016-05-01 00:00:00")
    marks = spark.read.json(os.path.join(target, "marks")).orderBy("merge").collect()
    assert marks[0].invoices < marks[1].invoices
    rescored = spark.read.parquet(os.path.join(target, "fact", "merge=1"))
    assert rescored.where("is_otif IS NOT NULL").count() > 0


def test_refresh_over_several_merges_matches_full_build(spark, small_dir, scratch):
    import datetime as dt

    import pyarrow.compute as pc

    target = os.path.join(scratch, "refresh")
    cuts = [dt.datetime(2016, 5, 10), dt.datetime(2016, 5, 25), None]
    for n, cut in enumerate(cuts):
        folder = os.path.join(scratch, f"extract{n}")
        os.makedirs(folder)
        for name in os.listdir(small_dir):
            table = pq.read_table(os.path.join(small_dir, name))
            if cut is not None and name in ("order_lines.parquet", "invoices.parquet",
                                            "sales_orders.parquet"):
                table = table.filter(pc.less(table["last_edited_when"],
                                             pa.scalar(cut, pa.timestamp("us"))))
            pq.write_table(table, os.path.join(folder, name))
        result = publishing.refresh_fact_late_confirmations(spark, folder, target=target,
                                                            cutoff="2016-05-01 00:00:00")
        assert_same(result, folder, Q.FACT_ORDERS)
    marks = spark.read.json(os.path.join(target, "marks")).collect()
    assert sorted(m.merge for m in marks) == [0, 1, 2, 3]


def test_publish_can_partition_the_fact_by_month(spark, small_dir, scratch):
    target = os.path.join(scratch, "warehouse")
    counts = {r.table_name: r.row_count for r in publishing.publish_warehouse(
        spark, small_dir, target=target, fact_by_month=True).collect()}
    _, fact = duck(small_dir, Q.FACT_ORDERS)
    assert counts["fact_orders"] == len(fact)
    fact = publishing.published_table(spark, target, "fact_orders")
    assert fact.select("order_month").distinct().count() > 1


def test_intake_can_keep_running(spark, small_dir, scratch):
    from shipshape.streaming import intake
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    lines = pq.read_table(os.path.join(small_dir, "order_lines.parquet"))
    _land(lines, landing, [list(range(lines.num_rows))])
    query = intake.run_order_line_intake(spark, landing, target, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(intake.order_line_current_state(spark, target), small_dir,
                Q.STREAM_ORDER_LINE_INTAKE)


def test_invoice_intake_keeps_the_latest_version(spark, small_dir, scratch):
    invoices = pq.read_table(os.path.join(small_dir, "invoices.parquet"))
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    _land(invoices, landing, _scrambled_parts(invoices, 3))
    result = streams.stream_invoice_intake(spark, small_dir, target=target, location=landing,
                                           max_files_per_trigger=1)
    assert_same(result, small_dir, Q.STREAM_INVOICE_INTAKE)


def _folder_until(small_dir, folder, cuts):
    """Copy of the extracts in which the named ones end before a time."""
    import pyarrow.compute as pc
    os.makedirs(folder)
    for name in os.listdir(small_dir):
        table = pq.read_table(os.path.join(small_dir, name))
        cut = cuts.get(name.removesuffix(".parquet"))
        if cut is not None:
            table = table.filter(pc.less(table["last_edited_when"],
                                         pa.scalar(cut, pa.timestamp("us"))))
        pq.write_table(table, os.path.join(folder, name))
    return folder


def test_refresh_loses_nothing_when_one_extract_lags(spark, small_dir, scratch):
    import datetime as dt
    target = os.path.join(scratch, "refresh")
    early = _folder_until(small_dir, os.path.join(scratch, "early"),
                          {"invoices": dt.datetime(2016, 5, 16)})
    first = publishing.refresh_fact_late_confirmations(spark, early, target=target)
    assert_same(first, early, Q.FACT_ORDERS)
    assert_same(publishing.refresh_fact_late_confirmations(spark, small_dir, target=target),
                small_dir, Q.FACT_ORDERS)


def test_refresh_may_start_before_all_rows_and_repeats_a_stopped_merge(spark, small_dir, scratch):
    target = os.path.join(scratch, "refresh")
    # Made up for the test: what a merge stopped before its mark leaves behind.
    pq.write_table(pq.read_table(os.path.join(small_dir, "invoices.parquet")).slice(0, 5),
                   _made(os.path.join(target, "state", "invoices", "merge=1")) + "/part.parquet")
    result = publishing.refresh_fact_late_confirmations(spark, small_dir, target=target,
                                                        cutoff="1990-01-01 00:00:00")
    assert_same(result, small_dir, Q.FACT_ORDERS)


def _made(folder):
    os.makedirs(folder)
    return folder


def test_publish_refuses_an_overflow_and_keeps_the_earlier_tables(spark, small_dir, scratch):
    from decimal import Decimal
    target = os.path.join(scratch, "warehouse")
    publishing.publish_warehouse(spark, small_dir, target=target).collect()
    before = rows_of(publishing.published_table(spark, target, "fact_orders").collect())
    sources = _copy_sources(small_dir, os.path.join(scratch, "src"))
    lines = pq.read_table(os.path.join(sources, "order_lines.parquet"))
    invoiced = set(pq.read_table(os.path.join(sources, "invoices.parquet"))["order_id"].to_pylist())
    # Made up for the test: a newer version of a line worth exactly 10^16.
    extra = next(r for r in lines.to_pylist() if r["order_id"] in invoiced)
    extra.update(quantity=10, unit_price=Decimal(10) ** 15,
                 last_edited_when=extra["last_edited_when"].replace(year=2030))
    pq.write_table(pa.concat_tables([lines, pa.Table.from_pylist([extra], lines.schema)]),
                   os.path.join(sources, "order_lines.parquet"))
    with pytest.raises(publishing.AuditFailed) as failure:
        publishing.publish_warehouse(spark, sources, target=target)
    assert [(c.audit, c.finding_count) for c in failure.value.counts] == [("column:out_of_range", 1)]
    assert failure.value.findings.count() == 1
    assert rows_of(publishing.published_table(spark, target, "fact_orders").collect()) == before


def test_publish_stores_delivery_methods_when_given(spark, small_dir, scratch):
    methods = spark.read.parquet(os.path.join(small_dir, "delivery_methods.parquet"))
    counts = publishing.publish_warehouse(spark, small_dir, target=os.path.join(scratch, "w"),
                                          delivery_methods=methods).collect()
    assert ("dim_delivery_method", 10) in [tuple(r) for r in counts]


def test_invoices_may_arrive_before_their_orders(spark, small_dir, scratch):
    orders = pq.read_table(os.path.join(small_dir, "sales_orders.parquet"))
    early = _copy_sources(small_dir, os.path.join(scratch, "early"))
    pq.write_table(orders.slice(0, orders.num_rows // 2), os.path.join(early, "sales_orders.parquet"))
    landing = os.path.join(small_dir, "invoices.parquet")
    for job, sql in ((streams.stream_delivery_otif_by_day, Q.STREAM_DELIVERY_OTIF_BY_DAY),
                     (streams.late_delivery_alerts, Q.LATE_DELIVERY_ALERTS)):
        target = os.path.join(scratch, job.__name__)
        assert_same(job(spark, early, target=target, location=landing), early, sql)
        result = job(spark, small_dir, target=target, location=landing)
        assert_same(result, small_dir, sql)
        plan = result._jdf.queryExecution().toString()
        assert "Python" not in plan and "Pandas" not in plan


def test_stored_results_of_two_folders_stay_apart(spark, small_dir, medium_dir):
    from shipshape.plans import quality
    first = quality.quarantine_invalid_order_lines(spark, small_dir)
    staged = publishing.stage_source_extracts(spark, small_dir)
    quality.quarantine_invalid_order_lines(spark, medium_dir)
    publishing.stage_source_extracts(spark, medium_dir)
    assert_same(first, small_dir, Q.QUARANTINE_INVALID_ORDER_LINES)
    assert_same(staged, small_dir, Q.STAGE_SOURCE_EXTRACTS)
