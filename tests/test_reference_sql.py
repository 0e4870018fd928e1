"""Every deterministic report equals its reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duck
from shoplens.operators import accounts, orders, products
from shoplens.operators import evaluation as E
from shoplens.operators import features as FT
from shoplens.operators import funnel as FN
from shoplens.operators import prepare as P
from shoplens.operators import revenue as RV
from shoplens.operators import rfm as R
from shoplens.operators import summary as SM
from shoplens.plans import incremental, landing, queries, reconciliation, reporting, streams

CASES = {
    "row_audit": (queries.row_audit, P.ROW_AUDIT_SQL),
    "clean_events": (queries.clean_events, P.CLEAN_EVENTS_SQL),
    "enrich_events": (queries.enrich_events, P.ENRICH_EVENTS_SQL),
    "purchase_rows": (queries.purchase_rows, P.PURCHASE_ROWS_SQL),
    "null_default_audit": (queries.null_default_audit, P.NULL_DEFAULT_AUDIT_SQL),
    "exact_duplicate_audit": (queries.exact_duplicate_audit, P.EXACT_DUPLICATE_AUDIT_SQL),
    "late_arrival_audit": (queries.late_arrival_audit, P.LATE_ARRIVAL_AUDIT_SQL),
    "event_counts": (queries.event_counts, FN.EVENT_COUNTS_SQL),
    "event_totals": (queries.event_totals, FN.EVENT_TOTALS_SQL),
    "funnel": (queries.funnel, FN.FUNNEL_SQL),
    "funnel_stages": (queries.funnel_stages, FN.FUNNEL_STAGES_SQL),
    "event_shares": (queries.event_shares, FN.EVENT_SHARES_SQL),
    "daypart_pivot": (queries.daypart_pivot, FN.DAYPART_PIVOT_SQL),
    "daypart_conversion": (queries.daypart_conversion, FN.DAYPART_CONVERSION_SQL),
    "best_daypart": (queries.best_daypart, FN.BEST_DAYPART_SQL),
    "daypart_series": (queries.daypart_series, FN.DAYPART_SERIES_SQL),
    "daily_funnel": (queries.daily_funnel, FN.DAILY_FUNNEL_SQL),
    "hourly_conversion_grid": (queries.hourly_conversion_grid, FN.HOURLY_CONVERSION_GRID_SQL),
    "weekend_conversion": (queries.weekend_conversion, FN.WEEKEND_CONVERSION_SQL),
    "category_funnel": (queries.category_funnel, FN.CATEGORY_FUNNEL_SQL),
    "brand_funnel": (queries.brand_funnel, FN.BRAND_FUNNEL_SQL),
    "price_band_funnel": (queries.price_band_funnel, FN.PRICE_BAND_FUNNEL_SQL),
    "product_conversion": (queries.product_conversion, FN.PRODUCT_CONVERSION_SQL),
    "user_stage_reach": (queries.user_stage_reach, FN.USER_STAGE_REACH_SQL),
    "session_funnel": (queries.session_funnel, FN.SESSION_FUNNEL_SQL),
    "session_summary": (queries.session_summary, FN.SESSION_SUMMARY_SQL),
    "brand_sales": (queries.brand_sales, RV.BRAND_SALES_SQL),
    "top_brands": (queries.top_brands, RV.TOP_BRANDS_SQL),
    "top_brand": (queries.top_brand, RV.TOP_BRAND_SQL),
    "brand_ranking": (queries.brand_ranking, RV.BRAND_RANKING_SQL),
    "price_band_revenue": (queries.price_band_revenue, RV.PRICE_BAND_REVENUE_SQL),
    "brand_band_revenue_cube": (queries.brand_band_revenue_cube, RV.BRAND_BAND_REVENUE_CUBE_SQL),
    "category_brand_revenue_rollup": (queries.category_brand_revenue_rollup, RV.CATEGORY_BRAND_REVENUE_ROLLUP_SQL),
    "daily_revenue_trend": (queries.daily_revenue_trend, RV.DAILY_REVENUE_TREND_SQL),
    "brand_revenue_pareto": (queries.brand_revenue_pareto, RV.BRAND_REVENUE_PARETO_SQL),
    "brand_daypart_revenue": (queries.brand_daypart_revenue, RV.BRAND_DAYPART_REVENUE_SQL),
    "top_products_per_brand": (queries.top_products_per_brand, RV.TOP_PRODUCTS_PER_BRAND_SQL),
    "product_price_changes": (queries.product_price_changes, RV.PRODUCT_PRICE_CHANGES_SQL),
    "brand_switching": (queries.brand_switching, RV.BRAND_SWITCHING_SQL),
    "late_row_impact": (queries.late_row_impact, RV.LATE_ROW_IMPACT_SQL),
    "weekly_category_trend": (queries.weekly_category_trend, RV.WEEKLY_CATEGORY_TREND_SQL),
    "anchor_date": (queries.anchor_date, R.ANCHOR_DATE_SQL),
    "rfm_scores": (queries.rfm_scores, R.RFM_SCORES_SQL),
    "rfm_segments": (queries.rfm_segments, R.RFM_SEGMENTS_SQL),
    "segment_profile": (queries.segment_profile, R.SEGMENT_PROFILE_SQL),
    "segment_shares": (queries.segment_shares, R.SEGMENT_SHARES_SQL),
    "rfm_segments_as_of": (queries.rfm_segments_as_of, R.RFM_SEGMENTS_AS_OF_SQL),
    "segment_migration": (queries.segment_migration, R.SEGMENT_MIGRATION_SQL),
    "segment_brand_revenue": (queries.segment_brand_revenue, R.SEGMENT_BRAND_REVENUE_SQL),
    "repeat_purchase_rate": (queries.repeat_purchase_rate, R.REPEAT_PURCHASE_RATE_SQL),
    "cohort_retention": (queries.cohort_retention, R.COHORT_RETENTION_SQL),
    "executive_summary": (queries.executive_summary, SM.EXECUTIVE_SUMMARY_SQL),
    "user_features": (queries.user_features, FT.USER_FEATURES_SQL),
    "user_day_features": (queries.user_day_features, FT.USER_DAY_FEATURES_SQL),
    "feature_vectors": (queries.feature_vectors, FT.FEATURE_VECTORS_SQL),
    "train_test_split": (queries.train_test_split, FT.TRAIN_TEST_SPLIT_SQL),
    "roc_auc": (queries.roc_auc, E.ROC_AUC_SQL),
    "confusion_matrix": (queries.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    "classification_metrics": (queries.classification_metrics, E.CLASSIFICATION_METRICS_SQL),
    "roc_curve": (queries.roc_curve, E.ROC_CURVE_SQL),
    "model_run_comparison": (queries.model_run_comparison, E.MODEL_RUN_COMPARISON_SQL),
    "score_calibration": (queries.score_calibration, E.SCORE_CALIBRATION_SQL),
    "rfm_incremental_merge": (incremental.rfm_incremental_merge, incremental.RFM_INCREMENTAL_MERGE_SQL),
    "csv_event_ingest": (landing.csv_event_ingest, landing.CSV_EVENT_INGEST_SQL),
    "csv_quarantine": (landing.csv_quarantine, landing.CSV_QUARANTINE_SQL),
    "daily_partitioned_events": (reporting.daily_partitioned_events, reporting.DAILY_PARTITIONED_EVENTS_SQL),
    "report_export": (reporting.report_export, reporting.REPORT_EXPORT_SQL),
    "event_stream_ingest": (streams.event_stream_ingest, streams.EVENT_STREAM_INGEST_SQL),
    "streaming_event_counts": (streams.streaming_event_counts, streams.STREAMING_EVENT_COUNTS_SQL),
    "streaming_brand_revenue": (streams.streaming_brand_revenue, streams.STREAMING_BRAND_REVENUE_SQL),
    "streaming_dedupe": (streams.streaming_dedupe, streams.STREAMING_DEDUPE_SQL),
    "product_catalog": (queries.product_catalog, products.PRODUCT_CATALOG_SQL),
    "brand_price_position": (queries.brand_price_position, products.BRAND_PRICE_POSITION_SQL),
    "abandoned_carts": (queries.abandoned_carts, products.ABANDONED_CARTS_SQL),
    "order_baskets": (queries.order_baskets, orders.ORDER_BASKETS_SQL),
    "automated_accounts": (queries.automated_accounts, accounts.AUTOMATED_ACCOUNTS_SQL),
    "bought_together": (queries.bought_together, orders.BOUGHT_TOGETHER_SQL),
    "price_at_order": (queries.price_at_order, orders.PRICE_AT_ORDER_SQL),
    "sales_anomalies": (queries.sales_anomalies, RV.SALES_ANOMALIES_SQL),
    "inactivity_sessions": (streams.inactivity_sessions, streams.INACTIVITY_SESSIONS_SQL),
    "live_order_matching": (streams.live_order_matching, streams.LIVE_ORDER_MATCHING_SQL),
    "order_event_reconciliation": (reconciliation.order_event_reconciliation, orders.ORDER_EVENT_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_sf0001(spark, sf0001, name):
    query, sql = CASES[name]
    assert diff(query(spark, sf0001), duck(sf0001), sql) is None


ODD_CASES = ["clean_events", "row_audit", "null_default_audit", "exact_duplicate_audit", "funnel", "event_counts",
             "brand_sales", "brand_ranking", "brand_revenue_pareto", "rfm_segments", "segment_profile",
             "user_features", "top_products_per_brand", "daily_revenue_trend", "roc_auc", "roc_curve",
             "classification_metrics", "model_run_comparison", "streaming_dedupe", "rfm_incremental_merge",
             "session_funnel", "segment_migration", "category_brand_revenue_rollup", "repeat_purchase_rate",
             "product_price_changes", "csv_event_ingest", "csv_quarantine", "session_summary",
             "brand_switching", "late_row_impact", "cohort_retention",
             "weekly_category_trend", "product_catalog", "brand_price_position", "abandoned_carts", "order_baskets",
             "automated_accounts", "order_event_reconciliation", "bought_together", "price_at_order", "sales_anomalies",
             "inactivity_sessions", "live_order_matching"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = CASES[name]
    assert diff(query(spark, odd_dir), duck(odd_dir), sql) is None
