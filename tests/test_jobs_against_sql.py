"""Every job with reference SQL gives the same multiset of rows as the SQL in DuckDB."""

import pytest

from clickmill.plans import dashboards, graphs, incremental, reports, steps
from compare import assert_same_rows

CASES = [
    (steps.read_raw_clicks, steps.READ_RAW_CLICKS_SQL),
    (steps.read_raw_items, steps.READ_RAW_ITEMS_SQL),
    (steps.parse_event_time_table, steps.PARSE_EVENT_TIME_SQL),
    (steps.cast_raw_clicks, steps.CAST_RAW_CLICKS_SQL),
    (steps.lowercase_source, steps.LOWERCASE_SOURCE_SQL),
    (steps.clicks_with_keys, steps.CLICKS_WITH_KEYS_SQL),
    (steps.items_with_keys, steps.ITEMS_WITH_KEYS_SQL),
    (steps.sparse_clicks, steps.SPARSE_CLICKS_SQL),
    (steps.sparse_items, steps.SPARSE_ITEMS_SQL),
    (steps.complete_clicks, steps.COMPLETE_CLICKS_SQL),
    (steps.complete_items, steps.COMPLETE_ITEMS_SQL),
    (steps.clicks_filled, steps.CLICKS_FILLED_SQL),
    (steps.items_filled, steps.ITEMS_FILLED_SQL),
    (steps.clean_clicks, steps.CLEAN_CLICKS_SQL),
    (steps.clean_items, steps.CLEAN_ITEMS_SQL),
    (steps.superseded_clicks, steps.SUPERSEDED_CLICKS_SQL),
    (steps.conflicting_items, steps.CONFLICTING_ITEMS_SQL),
    (steps.clicks_latest_per_key, steps.CLICKS_LATEST_PER_KEY_SQL),
    (steps.items_one_per_key, steps.ITEMS_ONE_PER_KEY_SQL),
    (steps.clicks_join_items, steps.CLICKS_JOIN_ITEMS_SQL),
    (steps.fill_unmatched_items, steps.FILL_UNMATCHED_ITEMS_SQL),
    (steps.join_by_type, steps.JOIN_BY_TYPE_SQL),
    (steps.derive_event_date_table, steps.DERIVE_EVENT_DATE_SQL),
    (steps.stamp_load_time_table, steps.FINAL_TABLE_SQL),
    (steps.conform_final_schema, steps.FINAL_TABLE_SQL),
    (steps.check_rows_and_columns, steps.CHECK_ROWS_AND_COLUMNS_SQL),
    (steps.build_final_table, steps.FINAL_TABLE_SQL),
    (steps.write_reject_tables, steps.WRITE_REJECT_TABLES_SQL),
    (steps.overwrite_table_load, steps.FINAL_TABLE_SQL),
    (steps.partitioned_final_export, steps.PARTITIONED_FINAL_EXPORT_SQL),
    (reports.null_gate_report, reports.NULL_GATE_REPORT_SQL),
    (reports.duplicate_gate_report, reports.DUPLICATE_GATE_REPORT_SQL),
    (reports.reject_reason_log, reports.REJECT_REASON_LOG_SQL),
    (reports.item_price_history_daily, reports.ITEM_PRICE_HISTORY_DAILY_SQL),
    (reports.orphan_item_clicks, reports.ORPHAN_ITEM_CLICKS_SQL),
    (reports.raw_missing_profile, reports.RAW_MISSING_PROFILE_SQL),
    (reports.unparsed_time_values, reports.UNPARSED_TIME_VALUES_SQL),
    (reports.repeat_view_counts, reports.REPEAT_VIEW_COUNTS_SQL),
    (reports.catalog_price_spread, reports.CATALOG_PRICE_SPREAD_SQL),
    (reports.vendor_name_conflicts, reports.VENDOR_NAME_CONFLICTS_SQL),
    (reports.source_spellings, reports.SOURCE_SPELLINGS_SQL),
    (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    (reports.file_quality_report, reports.FILE_QUALITY_REPORT_SQL),
    (reports.item_latest_version, reports.ITEM_LATEST_VERSION_SQL),
    (reports.item_version_history, reports.ITEM_VERSION_HISTORY_SQL),
    (reports.catalog_price_outliers, reports.CATALOG_PRICE_OUTLIERS_SQL),
    (reports.load_stage_counts, reports.LOAD_STAGE_COUNTS_SQL),
    (dashboards.daily_click_summary, dashboards.DAILY_CLICK_SUMMARY_SQL),
    (dashboards.department_daily_orders, dashboards.DEPARTMENT_DAILY_ORDERS_SQL),
    (dashboards.vendor_funnel, dashboards.VENDOR_FUNNEL_SQL),
    (dashboards.source_device_funnel, dashboards.SOURCE_DEVICE_FUNNEL_SQL),
    (dashboards.session_funnel, dashboards.SESSION_FUNNEL_SQL),
    (dashboards.cart_abandonment, dashboards.CART_ABANDONMENT_SQL),
    (dashboards.top_items_per_department, dashboards.TOP_ITEMS_PER_DEPARTMENT_SQL),
    (dashboards.funnel_cube, dashboards.FUNNEL_CUBE_SQL),
    (dashboards.visitor_first_last_seen, dashboards.VISITOR_FIRST_LAST_SEEN_SQL),
    (dashboards.hourly_traffic_by_device, dashboards.HOURLY_TRAFFIC_BY_DEVICE_SQL),
    (dashboards.rolling_7day_department_orders, dashboards.ROLLING_7DAY_DEPARTMENT_ORDERS_SQL),
    (dashboards.weekly_visitor_retention, dashboards.WEEKLY_VISITOR_RETENTION_SQL),
    (dashboards.session_item_paths, dashboards.SESSION_ITEM_PATHS_SQL),
    (dashboards.next_item_transitions, dashboards.NEXT_ITEM_TRANSITIONS_SQL),
    (incremental.final_table_incremental_merge, incremental.FINAL_TABLE_INCREMENTAL_MERGE_SQL),
    (incremental.final_table_changes, incremental.FINAL_TABLE_CHANGES_SQL),
    (graphs.item_co_views, graphs.ITEM_CO_VIEWS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job, sql",
    [(steps.clean_clicks, steps.CLEAN_CLICKS_SQL), (reports.reject_reason_log, reports.REJECT_REASON_LOG_SQL),
     (dashboards.daily_click_summary, dashboards.DAILY_CLICK_SUMMARY_SQL)],
    ids=["clean_clicks", "reject_reason_log", "daily_click_summary"],
)
def test_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
