"""Boundary, null and degenerate cases of cleaning, funnels, revenue and RFM."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import edge_events, events_frame
from shoplens.operators import features as FT
from shoplens.operators import funnel as FN
from shoplens.operators import prepare as P
from shoplens.operators import revenue as RV
from shoplens.operators import rfm as R


@pytest.fixture(scope="module")
def ev(spark):
    cached = P.prepared_events(edge_events(spark)).cache()
    yield cached
    cached.unpersist()


def test_cleaning_drops_incomplete_rows(spark, ev):
    raw = edge_events(spark)
    audit = P.row_audit(raw).first()
    assert (audit.rows_in, audit.rows_out, audit.rows_dropped) == (22, 19, 3)
    assert ev.select("product_id").distinct().count() == 12
    assert R.anchor_date(ev).first().anchor_date == dt.date(2024, 3, 31)


def test_defaults_are_filled(ev):
    row = ev.where("product_id = 7").first()
    assert row.price == 0.0 and row.price_category == "budget"
    assert ev.where("product_id = 9").first().brand == "unknown"
    assert ev.where("product_id = 5").first().category_code == "unknown"


def test_undated_rows_are_night_and_weekday(ev):
    row = ev.where("product_id = 11").first()
    assert row.time_segment == "night" and row.is_weekend == 0 and row.event_hour is None


def test_funnel_rates(ev):
    f = FN.funnel(ev).first()
    assert (f.views, f.carts, f.purchases) == (3, 2, 13)
    assert f.view_to_cart == pytest.approx(66.6667, abs=1e-4)
    assert f.conversion_rate == pytest.approx(433.3333, abs=1e-4)
    assert f.cart_abandonment == pytest.approx(-550.0)


def test_daypart_conversion_and_best(ev):
    rates = {r.time_segment: r.conversion_rate for r in FN.daypart_conversion(ev).collect()}
    assert rates == pytest.approx({"morning": 133.3333333, "afternoon": 400.0, "evening": 100.0, "night": 300.0})
    best = FN.best_daypart(ev).first()
    assert best.time_segment == "afternoon" and best.conversion_rate == pytest.approx(400.0)


def test_brand_revenue_ranking(ev):
    ranking = [(r.rank, r.brand, r.revenue) for r in RV.brand_ranking(ev).orderBy("rank").collect()]
    assert ranking == [(1, "unknown", 700.0), (2, "acme", 650.0), (3, "bolt", 299.98), (4, "core", 120.0),
                       (5, "dune", 120.0), (6, "echo", 5.0)]
    bolt = RV.brand_sales(ev).where("brand = 'bolt'").first()
    assert bolt.num_sales == 4 and bolt.avg_sale == pytest.approx(74.995)


def test_price_band_revenue(ev):
    bands = {r.price_category: r.revenue for r in RV.price_band_revenue(ev).collect()}
    assert bands == pytest.approx({"budget": 74.99, "mid-range": 469.99, "premium": 1350.0})


def test_rfm_limits(ev):
    seg = {r.user_id: (r.recency, r.frequency, r.monetary, r.segment) for r in R.rfm_segments(ev).collect()}
    assert seg == {
        1: (7, 3, 500.0, "VIP"),
        2: (7, 3, 499.99, "Loyal"),
        3: (15, 2, 49.99, "Loyal"),
        4: (16, 2, 20.0, "Active"),
        5: (30, 1, 700.0, "Active"),
        6: (31, 1, 120.0, "At-Risk"),
        7: (None, 1, 5.0, "At-Risk"),
    }


def test_segment_profile(ev):
    prof = {r.segment: r for r in R.segment_profile(R.rfm_segments(ev)).collect()}
    assert [prof[s].rank for s in ("VIP", "Active", "Loyal", "At-Risk")] == [1, 2, 3, 4]
    assert prof["At-Risk"].avg_recency == pytest.approx(31.0)
    assert prof["Loyal"].avg_spend == pytest.approx(274.99)
    assert prof["Active"].avg_purchases == pytest.approx(1.5)


def test_feature_vectors(ev):
    vec = {r.user_id: (r.features, r.purchased) for r in FT.feature_vectors(ev).collect()}
    assert vec[1][0] == pytest.approx([5, 3, 1, 1, 1, 180, 250, 3, 0.5]) and vec[1][1] == 1
    assert vec[3][0] == pytest.approx([2, 2, 0, 0, 2, 24.995, 49.99, 0, 0]) and vec[3][1] == 1
    assert vec[8][0] == pytest.approx([4, 3, 2, 1, 2, 180, 250, 4, 1 / 3]) and vec[8][1] == 0


def test_empty_input_gives_zero_funnel_and_dense_series(spark):
    ev = P.prepared_events(events_frame(spark, []))
    f = FN.funnel(ev).first()
    assert (f.views, f.carts, f.purchases, f.conversion_rate) == (0, 0, 0, 0.0)
    series = [(r.slot, r.time_segment, r.conversion_rate) for r in FN.daypart_series(ev).orderBy("slot").collect()]
    assert series == [(1, "morning", 0.0), (2, "afternoon", 0.0), (3, "evening", 0.0), (4, "night", 0.0)]
    assert RV.brand_sales(ev).count() == 0 and R.rfm_segments(ev).count() == 0
    assert FN.best_daypart(ev).count() == 0 and RV.top_brand(ev).count() == 0
    assert FN.hourly_conversion_grid(ev).count() == 168
    assert [r.share_pct for r in FN.event_shares(ev).collect()] == [None, None, None]


def test_purchases_without_views(spark):
    rows = [("2024-01-01 10:00:00", "purchase", 1, "x", "b", 10.0, 1),
            ("2024-01-01 11:00:00", "purchase", 2, "x", "b", 10.0, 2)]
    f = FN.funnel(P.prepared_events(events_frame(spark, rows))).first()
    assert (f.view_to_cart, f.conversion_rate, f.cart_abandonment) == (0.0, 200.0, -200.0)


def test_nan_price_counts_as_zero(spark):
    rows = [("2024-01-01 10:00:00", "purchase", 1, "x", "b", float("nan"), 1)]
    ev = P.prepared_events(events_frame(spark, rows))
    assert ev.first().price == 0.0
    audit = {r.column_name: r.filled for r in P.null_default_audit(events_frame(spark, rows)).collect()}
    assert audit == {"brand": 0, "category_code": 0, "price": 1}


def test_exact_type_and_brand_matching(spark):
    rows = [("2024-01-01 10:00:00", "VIEW", 1, "x", "kalo", 1.0, 1),
            ("2024-01-01 10:00:00", "cart ", 1, "x", "Kalo", 1.0, 1),
            ("2024-01-01 10:00:00", "purchase", 1, "x", "kalo ", 1.0, 1),
            ("2024-01-01 10:00:00", "purchase", 1, "x", "kalo", 2.0, 1)]
    ev = P.prepared_events(events_frame(spark, rows))
    f = FN.funnel(ev).first()
    assert (f.views, f.carts, f.purchases) == (0, 0, 2)
    assert {r.brand for r in RV.brand_sales(ev).collect()} == {"kalo ", "kalo"}
    assert {r.event_type for r in FN.event_counts(ev).collect()} == {"VIEW", "cart ", "purchase"}


def test_results_do_not_depend_on_partitioning(spark, ev):
    spread = ev.repartition(7, F.rand(seed=3))
    for report in (RV.brand_ranking, FN.funnel, R.rfm_segments, RV.brand_revenue_pareto):
        assert sorted(report(ev).collect()) == sorted(report(spread).collect())
