"""Each query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from trailwin.plans import feature_job as fj
from trailwin.plans import feature_runs as pn
from trailwin.plans import features as pf
from trailwin.plans import ingest as pi
from trailwin.plans import profiles as pp
from trailwin.plans import quality as pq
from trailwin.plans import reports as pr

CASES = {
    "trailing_features": (pf.trailing_features, pf.TRAILING_FEATURES_SQL),
    "backfill_features": (pf.backfill_features, pf.BACKFILL_FEATURES_SQL),
    "features_multi_window": (pf.features_multi_window, pf.FEATURES_MULTI_WINDOW_SQL),
    "point_in_time_features": (pf.point_in_time_features, pf.POINT_IN_TIME_FEATURES_SQL),
    "late_row_feature_drift": (pf.late_row_feature_drift, pf.LATE_ROW_FEATURE_DRIFT_SQL),
    "feature_deltas": (pf.feature_deltas, pf.FEATURE_DELTAS_SQL),
    "feature_summary_stats": (pf.feature_summary_stats, pf.FEATURE_SUMMARY_STATS_SQL),
    "features_wide_by_date": (pf.features_wide_by_date, pf.FEATURES_WIDE_BY_DATE_SQL),
    "feature_correlations": (pf.feature_correlations, pf.FEATURE_CORRELATIONS_SQL),
    "wire_velocity_alerts": (pf.wire_velocity_alerts, pf.WIRE_VELOCITY_ALERTS_SQL),
    "card_spend_anomalies": (pf.card_spend_anomalies, pf.CARD_SPEND_ANOMALIES_SQL),
    "recency_features": (pf.recency_features, pf.RECENCY_FEATURES_SQL),
    "customer_daily_rollup": (pf.customer_daily_rollup, pf.CUSTOMER_DAILY_ROLLUP_SQL),
    "features_preview": (pf.features_preview, pf.FEATURES_PREVIEW_SQL),
    "violation_counts": (pq.violation_counts, pq.VIOLATION_COUNTS_SQL),
    "quality_trend_by_load_day": (pq.quality_trend_by_load_day, pq.QUALITY_TREND_BY_LOAD_DAY_SQL),
    "orphan_type_codes": (pq.orphan_type_codes, pq.ORPHAN_TYPE_CODES_SQL),
    "distinct_type_codes": (pq.distinct_type_codes, pq.DISTINCT_TYPE_CODES_SQL),
    "bad_direction_values": (pq.bad_direction_values, pq.BAD_DIRECTION_VALUES_SQL),
    "negative_amount_rows": (pq.negative_amount_rows, pq.NEGATIVE_AMOUNT_ROWS_SQL),
    "profile_head": (pp.profile_head, pp.PROFILE_HEAD_SQL),
    "profile_distinct_customers": (pp.profile_distinct_customers, pp.PROFILE_DISTINCT_CUSTOMERS_SQL),
    "profile_columns": (pp.profile_columns, pp.PROFILE_COLUMNS_SQL),
    "profile_nulls": (pp.profile_nulls, pp.PROFILE_NULLS_SQL),
    "profile_numeric": (pp.profile_numeric, pp.PROFILE_NUMERIC_SQL),
    "profile_shape": (pp.profile_shape, pp.PROFILE_SHAPE_SQL),
    "daily_volume_by_type": (pr.daily_volume_by_type, pr.DAILY_VOLUME_BY_TYPE_SQL),
    "type_direction_cube": (pr.type_direction_cube, pr.TYPE_DIRECTION_CUBE_SQL),
    "monthly_rollup": (pr.monthly_rollup, pr.MONTHLY_ROLLUP_SQL),
    "customer_type_pivot": (pr.customer_type_pivot, pr.CUSTOMER_TYPE_PIVOT_SQL),
    "top_card_spenders_monthly": (pr.top_card_spenders_monthly, pr.TOP_CARD_SPENDERS_MONTHLY_SQL),
    "customer_first_last_seen": (pr.customer_first_last_seen, pr.CUSTOMER_FIRST_LAST_SEEN_SQL),
    "inter_transaction_gaps": (pr.inter_transaction_gaps, pr.INTER_TRANSACTION_GAPS_SQL),
    "running_net_flow": (pr.running_net_flow, pr.RUNNING_NET_FLOW_SQL),
    "monthly_cohort_retention": (pr.monthly_cohort_retention, pr.MONTHLY_COHORT_RETENTION_SQL),
    "channel_mix": (pr.channel_mix, pr.CHANNEL_MIX_SQL),
    "large_transaction_alerts": (pr.large_transaction_alerts, pr.LARGE_TRANSACTION_ALERTS_SQL),
    "weekday_profile": (pr.weekday_profile, pr.WEEKDAY_PROFILE_SQL),
    "customer_median_card_value": (pr.customer_median_card_value, pr.CUSTOMER_MEDIAN_CARD_VALUE_SQL),
    "duplicate_row_report": (pr.duplicate_row_report, pr.DUPLICATE_ROW_REPORT_SQL),
    "conflicting_transaction_ids": (pr.conflicting_transaction_ids, pr.CONFLICTING_TRANSACTION_IDS_SQL),
    "late_arrival_report": (pr.late_arrival_report, pr.LATE_ARRIVAL_REPORT_SQL),
    "near_duplicate_customer_ids": (pr.near_duplicate_customer_ids, pr.NEAR_DUPLICATE_CUSTOMER_IDS_SQL),
    "hot_customer_detection": (pr.hot_customer_detection, pr.HOT_CUSTOMER_DETECTION_SQL),
    "lookup_ingest": (pi.lookup_ingest, pi.LOOKUP_INGEST_SQL),
    "drop_header_check": (pi.drop_header_check, pi.DROP_HEADER_CHECK_SQL),
    "drop_line_quality": (pi.drop_line_quality, pi.DROP_LINE_QUALITY_SQL),
    "redelivered_drops": (pi.redelivered_drops, pi.REDELIVERED_DROPS_SQL),
    "feature_job_end_to_end": (fj.feature_job_end_to_end, fj.FEATURE_JOB_REPORT_SQL),
    "feature_job_custom_settings": (fj.feature_job_custom_settings, fj.FEATURE_JOB_CUSTOM_SETTINGS_SQL),
    "features_csv_export": (fj.features_csv_export, fj.FEATURES_CSV_EXPORT_SQL),
    "features_partitioned_write": (fj.features_partitioned_write, fj.FEATURES_PARTITIONED_WRITE_SQL),
    "quarantine_then_features": (fj.quarantine_then_features, fj.QUARANTINE_THEN_FEATURES_SQL),
    "incremental_feature_refresh": (fj.incremental_feature_refresh, fj.INCREMENTAL_FEATURE_REFRESH_SQL),
    "table_profile_job": (pp.table_profile_job, pp.TABLE_PROFILE_JOB_SQL),
    "scan_fact_csv": (pi.scan_fact_csv, pi.SCAN_FACT_CSV_SQL),
    "typed_transactions": (pi.typed_transactions, pi.TYPED_TRANSACTIONS_SQL),
    "scan_lookup_csv": (pi.scan_lookup_csv, pi.SCAN_LOOKUP_CSV_SQL),
    "join_lookup": (pi.join_lookup, pi.JOIN_LOOKUP_SQL),
    "join_trailing_window": (pf.join_trailing_window, pf.JOIN_TRAILING_WINDOW_SQL),
    "feature_store_sync": (pn.feature_store_sync, pn.FEATURE_STORE_SYNC_SQL),
    "feature_distribution_shift": (pn.feature_distribution_shift, pn.FEATURE_DISTRIBUTION_SHIFT_SQL),
    "customer_feature_history": (pn.customer_feature_history, pn.CUSTOMER_FEATURE_HISTORY_SQL),
    "validation_report": (pq.validation_report, fj.VALIDATION_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_small_tables(spark, small_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, small_dir).collect(), duck(small_dir).execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir).collect(), duck(odd_dir).execute(sql).fetchall())


@pytest.mark.parametrize(
    "name", ["point_in_time_features", "late_arrival_report", "quality_trend_by_load_day", "scan_fact_csv", "feature_job_custom_settings"]
)
def test_landing_days_do_not_depend_on_the_session_time_zone(spark, small_dir, name):
    query, sql = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = query(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(got, duck(small_dir).execute(sql).fetchall())
