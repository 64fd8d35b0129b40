"""Every runnable job by name, for the command line."""

from __future__ import annotations

from shipshape.plans import (estimates, inventory, investigation, profiling, publishing,
                             quality, reporting, streams, warehouse)

_MODULES = (warehouse, publishing, investigation, quality, profiling, reporting, inventory,
            estimates, streams)

_JOB_NAMES = {
    warehouse: ["dim_date", "dim_customer", "dim_stock_item", "dim_delivery_method",
                "dim_people", "fact_orders", "total_line_value", "is_in_full", "is_on_time",
                "is_otif", "days_late", "backorder_quantity"],
    publishing: ["publish_warehouse", "stage_source_extracts",
                 "refresh_fact_late_confirmations", "fact_from_order_buckets",
                 "otif_scorecard_incremental"],
    investigation: ["otif_by_item", "purchase_shortfall", "valid_from_histogram",
                    "sales_by_item", "purchases_by_item", "replenishment_gap", "stock_on_hand",
                    "purchase_count_anomalies", "item_family_investigation"],
    quality: ["primary_key_violations", "foreign_key_violations", "column_violations",
              "load_reconciliation", "constant_columns", "source_referential_audit",
              "extract_duplicate_report", "quarantine_invalid_order_lines",
              "item_name_collisions", "late_confirmation_impact", "uninvoiced_open_orders",
              "unconfirmed_deliveries"],
    profiling: ["schema_inventory", "table_inventory", "column_profile",
                "column_profile_approx", "explore_source_schemas"],
    reporting: ["otif_scorecard", "otif_by_size", "otif_outliers", "otif_calendar_rollup",
                "order_fulfilment_summary", "days_late_distribution", "rolling_otif_by_item",
                "salesperson_monthly_ranking", "worst_customers_by_otif",
                "backorder_value_by_item", "abc_item_classification",
                "sales_by_buying_group_month", "otif_restatement_history", "otif_failure_risk"],
    inventory: ["days_of_cover", "below_reorder_level", "open_purchase_commitments",
                "monthly_flow_by_item", "picker_daily_lines", "supplier_lead_time_variability",
                "supplier_receipt_timeliness", "stock_at_failed_orders",
                "weekly_demand_forecast", "supplier_fill_rate", "item_lead_time_variability",
                "misattributed_purchase_lines", "supplier_otif_impact", "stock_depletion_history",
                "unbalanced_holdings", "otif_failure_causes", "backorder_allocation",
                "demand_after_failure", "reorder_point_review", "stock_ageing",
                "stock_issue_reconciliation", "supplier_purchase_plan", "replenishment_replay"],
    estimates: ["approx_days_late_percentiles", "approx_distinct_customers_per_item",
                "heavy_hitter_items", "billing_account_rollup"],
    streams: ["stream_order_line_intake", "stream_invoice_intake", "stream_delivery_otif_by_day",
              "late_delivery_alerts"],
}

JOBS = {name: getattr(module, name) for module in _MODULES for name in _JOB_NAMES[module]}
