"""Every job with a SQL statement of its result matches it on DuckDB."""

import pytest

from shipshape.plans import sql_equivalents as Q
from shipshape.plans import inventory, investigation, profiling, quality, reporting, warehouse
from tests.helpers import assert_same

CASES = [
    ("otif_by_item", investigation.otif_by_item, Q.OTIF_BY_ITEM),
    ("purchase_shortfall", investigation.purchase_shortfall, Q.PURCHASE_SHORTFALL),
    ("valid_from_histogram", investigation.valid_from_histogram, Q.VALID_FROM_HISTOGRAM),
    ("sales_by_item", investigation.sales_by_item, Q.SALES_BY_ITEM),
    ("purchases_by_item", investigation.purchases_by_item, Q.PURCHASES_BY_ITEM),
    ("replenishment_gap", investigation.replenishment_gap, Q.REPLENISHMENT_GAP),
    ("stock_on_hand", investigation.stock_on_hand, Q.STOCK_ON_HAND),
    ("purchase_count_anomalies", investigation.purchase_count_anomalies,
     Q.PURCHASE_COUNT_ANOMALIES),
    ("total_line_value", warehouse.total_line_value, Q.TOTAL_LINE_VALUE),
    ("is_in_full", warehouse.is_in_full, Q.IS_IN_FULL),
    ("is_on_time", warehouse.is_on_time, Q.IS_ON_TIME),
    ("is_otif", warehouse.is_otif, Q.IS_OTIF),
    ("days_late", warehouse.days_late, Q.DAYS_LATE),
    ("backorder_quantity", warehouse.backorder_quantity, Q.BACKORDER_QUANTITY),
    ("dim_date", warehouse.dim_date, Q.DIM_DATE),
    ("dim_customer", warehouse.dim_customer, Q.DIM_CUSTOMER),
    ("dim_stock_item", warehouse.dim_stock_item, Q.DIM_STOCK_ITEM),
    ("dim_people", warehouse.dim_people, Q.DIM_PEOPLE),
    ("fact_orders", warehouse.fact_orders, Q.FACT_ORDERS),
    ("primary_key_violations", quality.primary_key_violations, Q.PRIMARY_KEY_VIOLATIONS),
    ("foreign_key_violations", quality.foreign_key_violations, Q.FOREIGN_KEY_VIOLATIONS),
    ("column_violations", quality.column_violations, Q.COLUMN_VIOLATIONS),
    ("load_reconciliation", quality.load_reconciliation, Q.LOAD_RECONCILIATION),
    ("constant_columns", quality.constant_columns, Q.CONSTANT_COLUMNS),
    ("source_referential_audit", quality.source_referential_audit,
     Q.SOURCE_REFERENTIAL_AUDIT),
    ("extract_duplicate_report", quality.extract_duplicate_report,
     Q.EXTRACT_DUPLICATE_REPORT),
    ("quarantine_invalid_order_lines", quality.quarantine_invalid_order_lines,
     Q.QUARANTINE_INVALID_ORDER_LINES),
    ("item_name_collisions", quality.item_name_collisions, Q.ITEM_NAME_COLLISIONS),
    ("late_confirmation_impact", quality.late_confirmation_impact,
     Q.LATE_CONFIRMATION_IMPACT),
    ("uninvoiced_open_orders", quality.uninvoiced_open_orders, Q.UNINVOICED_OPEN_ORDERS),
    ("unconfirmed_deliveries", quality.unconfirmed_deliveries, Q.UNCONFIRMED_DELIVERIES),
    ("schema_inventory", profiling.schema_inventory, Q.SCHEMA_INVENTORY),
    ("table_inventory", profiling.table_inventory, Q.TABLE_INVENTORY),
    ("column_profile", profiling.column_profile, Q.COLUMN_PROFILE),
    ("otif_scorecard", reporting.otif_scorecard, Q.OTIF_SCORECARD),
    ("otif_by_size", reporting.otif_by_size, Q.OTIF_BY_SIZE),
    ("otif_outliers", reporting.otif_outliers, Q.OTIF_OUTLIERS),
    ("otif_calendar_rollup", reporting.otif_calendar_rollup, Q.OTIF_CALENDAR_ROLLUP),
    ("order_fulfilment_summary", reporting.order_fulfilment_summary, Q.ORDER_FULFILMENT_SUMMARY),
    ("days_late_distribution", reporting.days_late_distribution, Q.DAYS_LATE_DISTRIBUTION),
    ("rolling_otif_by_item", reporting.rolling_otif_by_item, Q.ROLLING_OTIF_BY_ITEM),
    ("salesperson_monthly_ranking", reporting.salesperson_monthly_ranking, Q.SALESPERSON_MONTHLY_RANKING),
    ("worst_customers_by_otif", reporting.worst_customers_by_otif, Q.WORST_CUSTOMERS_BY_OTIF),
    ("backorder_value_by_item", reporting.backorder_value_by_item, Q.BACKORDER_VALUE_BY_ITEM),
    ("abc_item_classification", reporting.abc_item_classification, Q.ABC_ITEM_CLASSIFICATION),
    ("sales_by_buying_group_month", reporting.sales_by_buying_group_month, Q.SALES_BY_BUYING_GROUP_MONTH),
    ("days_of_cover", inventory.days_of_cover, Q.DAYS_OF_COVER),
    ("below_reorder_level", inventory.below_reorder_level, Q.BELOW_REORDER_LEVEL),
    ("open_purchase_commitments", inventory.open_purchase_commitments, Q.OPEN_PURCHASE_COMMITMENTS),
    ("monthly_flow_by_item", inventory.monthly_flow_by_item, Q.MONTHLY_FLOW_BY_ITEM),
    ("picker_daily_lines", inventory.picker_daily_lines, Q.PICKER_DAILY_LINES),
    ("supplier_lead_time_variability", inventory.supplier_lead_time_variability, Q.SUPPLIER_LEAD_TIME_VARIABILITY),
    ("supplier_receipt_timeliness", inventory.supplier_receipt_timeliness, Q.SUPPLIER_RECEIPT_TIMELINESS),
    ("dim_delivery_method", warehouse.dim_delivery_method, Q.DIM_DELIVERY_METHOD),
    ("supplier_fill_rate", inventory.supplier_fill_rate, Q.SUPPLIER_FILL_RATE),
    ("item_lead_time_variability", inventory.item_lead_time_variability,
     Q.ITEM_LEAD_TIME_VARIABILITY),
    ("misattributed_purchase_lines", inventory.misattributed_purchase_lines,
     Q.MISATTRIBUTED_PURCHASE_LINES),
    ("supplier_otif_impact", inventory.supplier_otif_impact, Q.SUPPLIER_OTIF_IMPACT),
    ("stock_depletion_history", inventory.stock_depletion_history, Q.STOCK_DEPLETION_HISTORY),
    ("unbalanced_holdings", inventory.unbalanced_holdings, Q.UNBALANCED_HOLDINGS),
    ("otif_failure_causes", inventory.otif_failure_causes, Q.OTIF_FAILURE_CAUSES),
    ("backorder_allocation", inventory.backorder_allocation, Q.BACKORDER_ALLOCATION),
    ("demand_after_failure", inventory.demand_after_failure, Q.DEMAND_AFTER_FAILURE),
    ("reorder_point_review", inventory.reorder_point_review, Q.REORDER_POINT_REVIEW),
    ("stock_ageing", inventory.stock_ageing, Q.STOCK_AGEING),
    ("stock_issue_reconciliation", inventory.stock_issue_reconciliation,
     Q.STOCK_ISSUE_RECONCILIATION),
    ("supplier_purchase_plan", inventory.supplier_purchase_plan, Q.SUPPLIER_PURCHASE_PLAN),
    ("otif_restatement_history", reporting.otif_restatement_history, Q.OTIF_RESTATEMENT_HISTORY),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
