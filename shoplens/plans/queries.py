"""Named reports over a folder holding the input tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<table>.parquet`` with declared schemas and returns the report as
a lazy DataFrame.  They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import accounts
from shoplens.operators import approx as AP
from shoplens.operators import clusters, drift
from shoplens.operators import evaluation as E
from shoplens.operators import features as FT
from shoplens.operators import funnel as FN
from shoplens.operators import orders, paths
from shoplens.operators import prepare as P
from shoplens.operators import products, recommend, repurchase
from shoplens.operators import revenue as RV
from shoplens.operators import rfm as R
from shoplens.operators import summary as SM
from shoplens.sources.tables import holdout_scores_in, order_lines_in, shop_events_in


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return shop_events_in(spark, folder)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return P.clean_events(raw_events(spark, folder))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return P.enrich_events(cleaned(spark, folder))


# --- cleaning and audits -------------------------------------------------

def clean_events(spark, folder):
    return cleaned(spark, folder)


def enrich_events(spark, folder):
    return enriched(spark, folder)


def purchase_rows(spark, folder):
    return P.purchase_rows(enriched(spark, folder))


def row_audit(spark, folder):
    return P.row_audit(raw_events(spark, folder))


def null_default_audit(spark, folder):
    return P.null_default_audit(raw_events(spark, folder))


def exact_duplicate_audit(spark, folder):
    return P.exact_duplicate_audit(raw_events(spark, folder))


def late_arrival_audit(spark, folder):
    return P.late_arrival_audit(raw_events(spark, folder))


# --- counts and funnels ----------------------------------------------------

def event_counts(spark, folder):
    return FN.event_counts(cleaned(spark, folder))


def event_totals(spark, folder):
    return FN.event_totals(cleaned(spark, folder))


def funnel(spark, folder):
    return FN.funnel(cleaned(spark, folder))


def funnel_stages(spark, folder):
    return FN.funnel_stages(cleaned(spark, folder))


def event_shares(spark, folder):
    return FN.event_shares(cleaned(spark, folder))


def daypart_pivot(spark, folder):
    return FN.daypart_pivot(enriched(spark, folder))


def daypart_conversion(spark, folder):
    return FN.daypart_conversion(enriched(spark, folder))


def best_daypart(spark, folder):
    return FN.best_daypart(enriched(spark, folder))


def daypart_series(spark, folder):
    return FN.daypart_series(enriched(spark, folder))


def daily_funnel(spark, folder):
    return FN.daily_funnel(enriched(spark, folder))


def hourly_conversion_grid(spark, folder):
    return FN.hourly_conversion_grid(enriched(spark, folder))


def weekend_conversion(spark, folder):
    return FN.weekend_conversion(enriched(spark, folder))


def category_funnel(spark, folder):
    return FN.category_funnel(enriched(spark, folder))


def brand_funnel(spark, folder):
    return FN.brand_funnel(cleaned(spark, folder))


def price_band_funnel(spark, folder):
    return FN.price_band_funnel(enriched(spark, folder))


def product_conversion(spark, folder):
    return FN.product_conversion(cleaned(spark, folder))


def user_stage_reach(spark, folder):
    return FN.user_stage_reach(cleaned(spark, folder))


def session_funnel(spark, folder):
    return FN.session_funnel(cleaned(spark, folder))


def session_summary(spark, folder):
    return FN.session_summary(cleaned(spark, folder))


# --- revenue ---------------------------------------------------------------

def brand_sales(spark, folder):
    return RV.brand_sales(enriched(spark, folder))


def top_brands(spark, folder, k: int = 10):
    return RV.top_brands(enriched(spark, folder), k)


def top_brand(spark, folder):
    return RV.top_brand(enriched(spark, folder))


def brand_ranking(spark, folder):
    return RV.brand_ranking(enriched(spark, folder))


def price_band_revenue(spark, folder):
    return RV.price_band_revenue(enriched(spark, folder))


def brand_band_revenue_cube(spark, folder):
    return RV.brand_band_revenue_cube(enriched(spark, folder))


def category_brand_revenue_rollup(spark, folder):
    return RV.category_brand_revenue_rollup(enriched(spark, folder))


def daily_revenue_trend(spark, folder):
    return RV.daily_revenue_trend(enriched(spark, folder))


def brand_revenue_pareto(spark, folder):
    return RV.brand_revenue_pareto(enriched(spark, folder))


def brand_daypart_revenue(spark, folder):
    return RV.brand_daypart_revenue(enriched(spark, folder))


def top_products_per_brand(spark, folder):
    return RV.top_products_per_brand(enriched(spark, folder))


def product_price_changes(spark, folder):
    return RV.product_price_changes(cleaned(spark, folder))


def brand_switching(spark, folder):
    return RV.brand_switching(enriched(spark, folder))


def late_row_impact(spark, folder):
    return RV.late_row_impact(enriched(spark, folder))


def weekly_category_trend(spark, folder):
    return RV.weekly_category_trend(enriched(spark, folder))


# --- RFM -------------------------------------------------------------------

def anchor_date(spark, folder):
    return R.anchor_date(enriched(spark, folder))


def rfm_scores(spark, folder):
    return R.rfm_scores(enriched(spark, folder))


def rfm_segments(spark, folder):
    return R.rfm_segments(enriched(spark, folder))


def segment_profile(spark, folder):
    return R.segment_profile(R.rfm_segments(enriched(spark, folder)))


def segment_shares(spark, folder):
    return R.segment_shares(R.rfm_segments(enriched(spark, folder)))


def rfm_segments_as_of(spark, folder, as_of: str = "2025-11-01"):
    return R.rfm_segments_as_of(enriched(spark, folder), as_of)


def segment_migration(spark, folder, d1: str = "2025-10-31", d2: str = "2025-11-30"):
    return R.segment_migration(enriched(spark, folder), d1, d2)


def segment_brand_revenue(spark, folder):
    return R.segment_brand_revenue(enriched(spark, folder))


def repeat_purchase_rate(spark, folder):
    return R.repeat_purchase_rate(enriched(spark, folder))


def cohort_retention(spark, folder):
    return R.cohort_retention(enriched(spark, folder))


# --- features and split ------------------------------------------------------

def user_features(spark, folder):
    return FT.user_features(enriched(spark, folder))


def user_day_features(spark, folder):
    return FT.user_day_features(enriched(spark, folder))


def feature_vectors(spark, folder):
    return FT.feature_vectors(enriched(spark, folder))


def train_test_split(spark, folder):
    return FT.train_test_split(cleaned(spark, folder))


# --- approximate estimates -----------------------------------------------------

def approx_distinct_products(spark, folder):
    return AP.approx_distinct_products(enriched(spark, folder))


def approx_daily_users(spark, folder):
    return AP.approx_daily_users(enriched(spark, folder))


def approx_brand_price_quantiles(spark, folder):
    return AP.approx_brand_price_quantiles(enriched(spark, folder))


def approx_top_brands(spark, folder):
    return AP.approx_top_brands(enriched(spark, folder))


def sampled_funnel(spark, folder):
    return AP.sampled_funnel(cleaned(spark, folder))


def cart_to_purchase_lag(spark, folder):
    return AP.cart_to_purchase_lag(cleaned(spark, folder))


# --- evaluation of scored model runs ------------------------------------------

def roc_auc(spark, folder):
    return E.roc_auc(holdout_scores_in(spark, folder))


def roc_auc_binned(spark, folder):
    return E.roc_auc_binned(holdout_scores_in(spark, folder))


def roc_curve(spark, folder):
    return E.roc_curve(holdout_scores_in(spark, folder))


def confusion_matrix(spark, folder):
    return E.confusion_matrix(holdout_scores_in(spark, folder))


def classification_metrics(spark, folder):
    return E.classification_metrics(holdout_scores_in(spark, folder))


def score_calibration(spark, folder):
    return E.score_calibration(holdout_scores_in(spark, folder))


def model_run_comparison(spark, folder):
    return E.model_run_comparison(holdout_scores_in(spark, folder))


def executive_summary(spark, folder):
    return SM.executive_summary(enriched(spark, folder))


# --- products, orders and accounts -------------------------------------------

def product_catalog(spark, folder):
    return products.product_catalog(raw_events(spark, folder))


def brand_price_position(spark, folder):
    return products.brand_price_position(cleaned(spark, folder))


def abandoned_carts(spark, folder):
    return products.abandoned_carts(cleaned(spark, folder))


def order_baskets(spark, folder):
    return orders.order_baskets(order_lines_in(spark, folder))


def automated_accounts(spark, folder):
    return accounts.automated_accounts(cleaned(spark, folder))


def bought_together(spark, folder):
    return orders.bought_together(order_lines_in(spark, folder))


def buyer_clusters(spark, folder):
    return clusters.buyer_clusters(R.rfm_scores(enriched(spark, folder)))


def product_recommendations(spark, folder):
    return recommend.recommendations(cleaned(spark, folder))


def price_at_order(spark, folder):
    return orders.price_at_order(raw_events(spark, folder), order_lines_in(spark, folder))


def sales_anomalies(spark, folder):
    return RV.sales_anomalies(enriched(spark, folder))


def purchase_paths(spark, folder):
    return paths.purchase_paths(cleaned(spark, folder))


def repurchase_curve(spark, folder):
    return repurchase.repurchase_curve(enriched(spark, folder))


def model_input_drift(spark, folder):
    return drift.model_input_drift(enriched(spark, folder))
