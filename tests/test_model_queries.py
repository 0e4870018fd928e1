"""The named model queries and the report job on the shop tables: held-out accuracy and structure."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fixtures import edge_events
from shoplens.operators import evaluation as E
from shoplens.operators import features as FT
from shoplens.operators import funnel as FN
from shoplens.operators import prepare as P
from shoplens.operators import propensity as PR
from shoplens.plans import model_job as MJ
from shoplens.plans import reporting as RP
from shoplens.sources.tables import shop_events_in


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _auc(scored, score="score"):
    runs = scored.select(F.lit("m").alias("model_run"), F.monotonically_increasing_id().alias("score_id"),
                         F.col("user_id"), "purchased", F.col(score).alias("score"), "prediction")
    return E.roc_auc(runs).first().auc


def test_forest_beats_chance_on_held_out_users(spark, sf001):
    scored = MJ.propensity_forest(spark, sf001)
    split = FT.train_test_split(P.clean_events(shop_events_in(spark, sf001)))
    test_users = {r.user_id for r in split.where("split = 'test'").collect()}
    rows = scored.collect()
    assert {r.user_id for r in rows} == test_users
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert _auc(scored, "probability") > 0.7


def test_no_leak_inputs_ignore_purchase_rows(spark):
    ev = P.prepared_events(edge_events(spark))
    prof = {r.user_id: r for r in FT.no_leak_features(ev).collect()}
    for uid in (2, 3, 4, 5, 6, 7):  # buyers with purchase rows only
        r = prof[uid]
        assert (r.total_events, r.unique_products, r.avg_price, r.max_price, r.purchased) == (0, 0, 0.0, 0.0, 1)
    assert (prof[1].total_events, prof[1].view_count, prof[1].cart_count, prof[1].purchased) == (2, 1, 1, 1)
    assert prof[8].purchased == 0 and prof[8].total_events == 4


def test_user_day_rows_follow_their_users_side(spark, sf001):
    scored = MJ.propensity_user_day(spark, sf001)
    split = FT.train_test_split(P.clean_events(shop_events_in(spark, sf001)))
    sides = scored.join(split, "user_id").groupBy("split").count().collect()
    assert [r.split for r in sides] == ["test"]
    labels = {r.purchased for r in scored.select("purchased").distinct().collect()}
    assert labels == {0, 1}


def test_parity_run_card(spark, sf001):
    card = MJ.reference_parity_model(spark, sf001).collect()
    assert len(card) == 1
    row = card[0]
    users = FT.user_features(P.prepared_events(shop_events_in(spark, sf001))).count()
    assert row.train_users + row.test_users == users and row.models_fitted == 13
    for m in (row.auc, row.accuracy, row.precision, row.recall, row.f1):
        assert 0.0 <= m <= 1.0


def test_report_job_writes_every_report_and_reruns_cleanly(spark, sf001, scratch_dir):
    raw = shop_events_in(spark, sf001)
    out = os.path.join(scratch_dir, "reports")
    first = {r.report: r.rows for r in RP.run_report_job(raw, out).collect()}
    assert set(first) == {"row_audit", "event_counts", "funnel", "daypart_series", "top_brands",
                          "price_band_revenue", "rfm_segments", "segment_profile", "event_totals", "user_features",
                          "cv_results", "propensity_scores", "feature_importance", "propensity_model_job"}
    ev = P.prepared_events(raw)
    assert first["funnel"] == 1 and first["daypart_series"] == 4 and first["cv_results"] == 4
    assert first["feature_importance"] == 9 and first["propensity_model_job"] == 1
    assert first["event_counts"] == FN.event_counts(ev).count()
    assert first["user_features"] == FT.user_features(ev).count()
    card = spark.read.parquet(os.path.join(out, "propensity_model_job")).first()
    assert card.models_fitted == 13 and card.train_users + card.test_users == first["user_features"]
    second = {r.report: r.rows for r in RP.run_report_job(raw, out).collect()}
    assert second == first


def test_report_job_fails_on_one_label_class(spark, scratch_dir):
    only_buyers = edge_events(spark).where(F.col("event_type") == "purchase")
    with pytest.raises(PR.SingleClassError):
        RP.run_report_job(only_buyers, os.path.join(scratch_dir, "fails"))
