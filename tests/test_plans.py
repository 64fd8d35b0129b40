"""Plan shape: built-in expressions only, and no product of two inputs."""

import contextlib
import io

import pytest

from shipshape.plans import (estimates, inventory, investigation, profiling, quality,
                             reporting, warehouse)

# Jobs that only build a DataFrame (the stored and streaming jobs write as
# they run and are covered by their own tests).
LAZY_JOBS = {
    warehouse: ["dim_customer", "dim_stock_item", "dim_delivery_method", "dim_people",
                "fact_orders", "total_line_value", "is_in_full", "is_on_time", "is_otif",
                "days_late", "backorder_quantity"],
    investigation: ["otif_by_item", "purchase_shortfall", "valid_from_histogram",
                    "sales_by_item", "purchases_by_item", "replenishment_gap", "stock_on_hand",
                    "purchase_count_anomalies", "item_family_investigation"],
    quality: ["primary_key_violations", "foreign_key_violations", "column_violations",
              "load_reconciliation", "constant_columns", "source_referential_audit",
              "extract_duplicate_report", "item_name_collisions", "late_confirmation_impact",
              "uninvoiced_open_orders", "unconfirmed_deliveries"],
    profiling: ["schema_inventory", "table_inventory", "column_profile",
                "column_profile_approx", "explore_source_schemas"],
    reporting: ["otif_scorecard", "otif_by_size", "otif_outliers", "otif_calendar_rollup",
                "order_fulfilment_summary", "days_late_distribution", "rolling_otif_by_item",
                "salesperson_monthly_ranking", "worst_customers_by_otif",
                "backorder_value_by_item", "sales_by_buying_group_month"],
    inventory: ["days_of_cover", "below_reorder_level", "open_purchase_commitments",
                "monthly_flow_by_item", "picker_daily_lines", "supplier_lead_time_variability",
                "supplier_receipt_timeliness", "stock_at_failed_orders",
                "weekly_demand_forecast", "supplier_fill_rate", "item_lead_time_variability",
                "misattributed_purchase_lines", "supplier_otif_impact"],
    estimates: ["approx_days_late_percentiles", "approx_distinct_customers_per_item",
                "heavy_hitter_items"],
}
CASES = [(m, n) for m, names in LAZY_JOBS.items() for n in names]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_has_no_python_udf_or_product(spark, small_dir, module, name):
    df = getattr(module, name)(spark, small_dir)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert "Scan parquet" in plan
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_scans_read_only_the_columns_they_need(spark, small_dir):
    df = warehouse.is_in_full(spark, small_dir)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines_scan = [ln for ln in out.getvalue().splitlines()
                  if "FileScan parquet" in ln and "order_lines" in ln]
    assert lines_scan and "description" not in lines_scan[0]
