"""Jobs that promise an order return their rows in it."""

from shipshape.plans import investigation, profiling


def _is_sorted(keys):
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_otif_by_item_worst_first_unknown_rates_first(spark, medium_dir):
    rates = [r.otif_pct for r in investigation.otif_by_item(spark, medium_dir).collect()]
    known = [r for r in rates if r is not None]
    nulls_first = rates[:len(rates) - len(known)]
    assert all(r is None for r in nulls_first) and _is_sorted(known)


def test_valid_from_histogram_largest_first(spark, medium_dir):
    counts = [r.item_count for r in investigation.valid_from_histogram(spark, medium_dir).collect()]
    assert counts == sorted(counts, reverse=True)


def test_replenishment_gap_largest_first_unknown_last(spark, medium_dir):
    gaps = [r.replenishment_gap for r in investigation.replenishment_gap(spark, medium_dir).collect()]
    known = [g for g in gaps if g is not None]
    assert gaps[:len(known)] == sorted(known, reverse=True)
    assert all(g is None for g in gaps[len(known):])


def test_name_sorted_reports(spark, medium_dir):
    for job in (investigation.purchase_shortfall, investigation.stock_on_hand):
        names = [r.stock_item_name for r in job(spark, medium_dir).collect()]
        assert _is_sorted(names), job.__name__


def test_inventories_and_profile_in_catalog_order(spark, small_dir):
    schemas = [r.table_schema for r in profiling.schema_inventory(spark, small_dir).collect()]
    assert _is_sorted(schemas)
    tables = [(r.table_schema, r.table_name)
              for r in profiling.table_inventory(spark, small_dir).collect()]
    assert _is_sorted(tables)
    columns = [(r.table_name, r.ordinal_position)
               for r in profiling.column_profile(spark, small_dir).collect()]
    assert _is_sorted(columns)
