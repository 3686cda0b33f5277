"""Each batch query against its reference SQL in DuckDB, on the smallest tables and on the odd tables.

The odd tables carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tablecheck import assert_same_rows, data_dir, duck_query
from txnscope.plans import events, features, profiles, reports

CASES = [
    (features.conformed_transactions_query, features.CONFORMED_TRANSACTIONS_SQL),
    (features.row_count_query, features.ROW_COUNT_SQL),
    (features.amount_features_query, features.AMOUNT_FEATURES_SQL),
    (features.user_features_query, features.USER_FEATURES_SQL),
    (features.merchant_features_query, features.MERCHANT_FEATURES_SQL),
    (features.time_features_query, features.TIME_FEATURES_SQL),
    (features.fraud_risk_score_query, features.FRAUD_RISK_SCORE_SQL),
    (features.fraud_feature_job_query, features.FRAUD_FEATURES_SQL),
    (features.features_by_date_query, features.FEATURES_BY_DATE_SQL),
    (features.bounded_file_rewrite_query, features.BOUNDED_FILE_REWRITE_SQL),
    (profiles.user_spend_profile_query, profiles.USER_SPEND_PROFILE_SQL),
    (profiles.merchant_profile_query, profiles.MERCHANT_PROFILE_SQL),
    (profiles.user_category_spend_query, profiles.USER_CATEGORY_SPEND_SQL),
    (profiles.user_profile_upsert_query, profiles.USER_PROFILE_UPSERT_SQL),
    (reports.top_risk_transactions_query, reports.TOP_RISK_TRANSACTIONS_SQL),
    (reports.riskiest_users_query, reports.RISKIEST_USERS_SQL),
    (reports.merchant_fraud_ranking_query, reports.MERCHANT_FRAUD_RANKING_SQL),
    (reports.amount_bin_distribution_query, reports.AMOUNT_BIN_DISTRIBUTION_SQL),
    (reports.fraud_rate_by_hour_query, reports.FRAUD_RATE_BY_HOUR_SQL),
    (reports.fraud_rate_by_time_flags_query, reports.FRAUD_RATE_BY_TIME_FLAGS_SQL),
    (reports.country_currency_spend_query, reports.COUNTRY_CURRENCY_SPEND_SQL),
    (reports.category_daily_spend_query, reports.CATEGORY_DAILY_SPEND_SQL),
    (reports.duplicate_transaction_ids_query, reports.DUPLICATE_TRANSACTION_IDS_SQL),
    (reports.deduplicated_transactions_query, reports.DEDUPLICATED_TRANSACTIONS_SQL),
    (reports.merchant_name_variants_query, reports.MERCHANT_NAME_VARIANTS_SQL),
    (reports.time_column_mismatches_query, reports.TIME_COLUMN_MISMATCHES_SQL),
    (reports.unknown_merchant_rows_query, reports.UNKNOWN_MERCHANT_ROWS_SQL),
    (reports.transaction_quality_checks_query, reports.TRANSACTION_QUALITY_CHECKS_SQL),
    (reports.fraud_score_auc_query, reports.FRAUD_SCORE_AUC_SQL),
    (reports.risk_score_calibration_query, reports.RISK_SCORE_CALIBRATION_SQL),
    (events.validated_events_query, events.VALIDATED_EVENTS_SQL),
    (events.malformed_event_rejects_query, events.MALFORMED_EVENT_REJECTS_SQL),
    (events.window_category_stats_query, events.WINDOW_CATEGORY_STATS_SQL),
    (events.hourly_category_stats_query, events.HOURLY_CATEGORY_STATS_SQL),
    (events.arrival_window_category_stats_query, events.ARRIVAL_WINDOW_CATEGORY_STATS_SQL),
    (events.window_summary_query, events.WINDOW_SUMMARY_SQL),
    (events.window_result_records_query, events.WINDOW_RESULT_RECORDS_SQL),
    (events.event_latency_query, events.EVENT_LATENCY_SQL),
    (events.latency_percentiles_query, events.LATENCY_PERCENTILES_SQL),
    (events.recent_latency_percentiles_query, events.RECENT_LATENCY_PERCENTILES_SQL),
    (events.latency_percentiles_by_category_query, events.LATENCY_PERCENTILES_BY_CATEGORY_SQL),
    (events.run_summary_query, events.RUN_SUMMARY_SQL),
    (events.event_feature_table_query, events.EVENT_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__.removesuffix("_query") for q, _ in CASES])
def test_matches_reference_sql(spark, query, sql, scale):
    tables = data_dir(scale)
    result = query(spark, tables)
    expected = duck_query(sql, tables)
    assert_same_rows(result, expected)
