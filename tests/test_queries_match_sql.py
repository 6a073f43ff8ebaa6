"""Test that every query expressible in SQL matches its reference SQL and uses scalable execution plans."""

import pytest

from patronage.queries import (
    audits,
    customers,
    loading,
    quality,
    reports,
    scores,
    segments,
    streams,
    trends,
)
from tests.comparing import assert_matches_sql, assert_scalable_plans

SQL_BY_QUERY = {
    loading.scan_orders: loading.BOUND_ORDERS_SQL,
    loading.scan_orders_csv: loading.TYPED_EXPORT_SQL,
    loading.clean_order_export: loading.CLEAN_EXPORT_SQL,
    loading.drop_outliers: loading.ORDERS_WITHOUT_OUTLIERS_SQL,
    loading.strict_load_with_quarantine: loading.ROW_VERDICTS_SQL,
    loading.repair_date_formats: loading.REPAIRED_DATES_SQL,
    quality.null_profile: quality.NULL_PROFILE_SQL,
    quality.format_report: quality.FORMAT_REPORT_SQL,
    quality.invalid_statuses: quality.INVALID_STATUSES_SQL,
    quality.validation_summary: quality.VALIDATION_SUMMARY_SQL,
    quality.iqr_bounds: quality.VALUE_FENCES_SQL,
    quality.flag_outliers: quality.FLAGGED_ORDERS_SQL,
    quality.outlier_summary: quality.OUTLIER_SUMMARY_SQL,
    quality.batch_fence_drift: quality.FENCE_DRIFT_SQL,
    quality.customer_metric_outliers: quality.METRIC_OUTLIERS_SQL,
    audits.stage_counts: audits.STAGE_COUNTS_SQL,
    audits.repeated_order_ids: audits.REPEATED_ORDER_IDS_SQL,
    audits.reconcile_export_with_table: audits.RECONCILIATION_SQL,
    audits.status_rule_audit: audits.STATUS_AUDIT_SQL,
    audits.scoring_rule_disagreement: audits.RULE_DISAGREEMENT_SQL,
    audits.outlier_effect_on_tiers: audits.OUTLIER_EFFECT_SQL,
    customers.orders_kept_by_table_rules: customers.TABLE_RULE_ORDERS_SQL,
    customers.orders_kept_by_file_rules: customers.FILE_RULE_ORDERS_SQL,
    customers.customer_metrics: customers.CUSTOMER_METRICS_SQL,
    customers.customer_metrics_by_file_rules: customers.FILE_RULE_METRICS_SQL,
    customers.order_gaps: customers.ORDER_GAPS_SQL,
    customers.repeat_orders: customers.REPEAT_ORDERS_SQL,
    customers.trailing_year_metrics: customers.TRAILING_YEAR_SQL,
    customers.overdue_customers: customers.OVERDUE_CUSTOMERS_SQL,
    customers.revenue_concentration: customers.REVENUE_CONCENTRATION_SQL,
    customers.cohort_retention: customers.COHORT_RETENTION_SQL,
    scores.score_order_table: scores.SCORE_TABLE_SQL,
    scores.publish_tier_kpis: scores.TIER_KPIS_SQL,
    scores.score_clean_orders: scores.SCORE_FILE_SQL,
    scores.export_tier_summary: scores.EXPORT_TIER_SUMMARY_SQL,
    scores.scores_per_channel: scores.CHANNEL_SCORES_SQL,
    scores.decile_scores: scores.DECILE_SCORES_SQL,
    scores.tier_mix_by_market: scores.MARKET_TIER_MIX_SQL,
    reports.customers_by_score: reports.CUSTOMERS_BY_SCORE_SQL,
    reports.top_customers_per_tier: reports.TOP_CUSTOMERS_SQL,
    reports.winback_list: reports.WINBACK_LIST_SQL,
    reports.lapsed_customers: reports.LAPSED_CUSTOMERS_SQL,
    reports.tier_action_plan: reports.ACTION_PLAN_SQL,
    reports.rfm_cell_grid: reports.CELL_GRID_SQL,
    reports.score_band_limits: reports.BAND_LIMITS_SQL,
    reports.tier_revenue_cube: reports.REVENUE_CUBE_SQL,
    reports.gap_quantiles_by_tier: reports.GAP_QUANTILES_SQL,
    trends.monthly_score_backfill: trends.MONTHLY_SCORES_SQL,
    trends.tier_history: trends.TIER_HISTORY_SQL,
    trends.tier_migration: trends.TIER_MIGRATION_SQL,
    trends.tier_backtest: trends.TIER_BACKTEST_SQL,
    trends.rescore_after_changes: trends.REFRESHED_SCORES_SQL,
    segments.standardize_features: segments.FEATURES_SQL,
    segments.assign_segments: segments.ASSIGNED_SEGMENTS_SQL,
    segments.segment_names: segments.SEGMENT_LEGEND_SQL,
    segments.centre_set_inertia: segments.CENTRE_SET_INERTIA_SQL,
    segments.segment_profile: segments.SEGMENT_PROFILE_SQL,
    segments.tier_segment_crosstab: segments.TIER_SEGMENT_CROSSTAB_SQL,
    segments.segment_migration: segments.SEGMENT_MIGRATION_SQL,
    segments.feature_drift: segments.METRIC_DRIFT_SQL,
    streams.validate_on_ingest: streams.CYCLE_REPORTS_SQL,
    streams.stream_clean_and_rescore: streams.CYCLE_CLEANED_SCORES_SQL,
    streams.stream_customer_metrics: streams.LIVE_METRICS_SQL,
    streams.stream_daily_revenue: streams.DAILY_REVENUE_SQL,
    streams.stream_assign_segments: streams.LIVE_SEGMENTS_SQL,
    streams.stream_activity_spells: streams.ACTIVITY_SPELLS_SQL,
    streams.stream_dedup_orders: streams.LATEST_LOADS_SQL,
    streams.merge_order_changes: streams.MERGED_ORDERS_SQL,
    streams.stream_changed_order_metrics: streams.LIVE_TOTALS_SQL,
    streams.stream_outlier_alerts: streams.OUTLIER_ALERTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, events, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
    assert_scalable_plans(events)


@pytest.mark.parametrize(
    "query",
    [
        scores.score_order_table,
        scores.scores_per_channel,
        scores.decile_scores,
        quality.batch_fence_drift,
        customers.order_gaps,
        customers.trailing_year_metrics,
        reports.tier_revenue_cube,
        streams.stream_outlier_alerts,
    ],
)
def test_matches_sql_on_large_input_code_paths(
    spark, awkward_dir, as_if_large, events, query
):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
    assert_scalable_plans(events)


@pytest.mark.parametrize(
    "query",
    [
        customers.customer_metrics_by_file_rules,
        customers.cohort_retention,
        trends.tier_backtest,
    ],
)
def test_results_are_independent_of_session_time_zone(
    spark, awkward_dir, configure, query
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


def test_all_reference_sql_is_covered():
    modules = (
        audits,
        customers,
        loading,
        quality,
        reports,
        scores,
        segments,
        streams,
        trends,
    )
    defined_statements = {
        value
        for module in modules
        for name, value in vars(module).items()
        if name.endswith("_SQL")
    }
    assert defined_statements == set(SQL_BY_QUERY.values())
