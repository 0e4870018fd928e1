"""Cross-report invariants on the shop tables, and independence from data layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import features as FT
from shoplens.operators import funnel as FN
from shoplens.operators import prepare as P
from shoplens.operators import revenue as RV
from shoplens.operators import rfm as R
from shoplens.sources.tables import shop_events_in


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def ev(request, spark, sf0001):
    folder = sf0001 if request.param == "sf0001" else request.getfixturevalue("odd_dir")
    cached = P.prepared_events(shop_events_in(spark, folder)).cache()
    yield cached
    cached.unpersist()  # later plan checks must see the Parquet scan, not this cache


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_counts_add_up(ev):
    total = ev.count()
    assert _sum(FN.event_counts(ev), "events") == total
    assert _sum(FN.daypart_pivot(ev), "view") + _sum(FN.daypart_pivot(ev), "cart") \
        + _sum(FN.daypart_pivot(ev), "purchase") + _sum(FN.daypart_pivot(ev), "other_types") == total
    totals = FN.event_totals(ev).first()
    assert totals.total_events == total
    assert totals.purchase_events == P.purchases(ev).count()
    assert _sum(FN.weekend_conversion(ev), "events") == total


def test_revenue_agrees_across_reports(ev):
    brand = _sum(RV.brand_sales(ev), "revenue")
    for other in (_sum(RV.price_band_revenue(ev), "revenue"), _sum(R.rfm_scores(ev), "monetary"),
                  _sum(R.segment_brand_revenue(ev), "revenue"), _sum(RV.brand_ranking(ev), "revenue")):
        assert other == pytest.approx(brand, abs=1e-6)
    cube_total = RV.brand_band_revenue_cube(ev).where("brand is null and price_category is null").first()
    assert cube_total.revenue == pytest.approx(brand, abs=1e-6)


def test_segments_partition_the_buyers(ev):
    segs = R.rfm_segments(ev)
    buyers = P.purchases(ev).select("user_id").distinct().count()
    assert segs.count() == buyers
    assert _sum(R.segment_profile(segs), "buyers") == buyers
    shares = R.segment_shares(segs)
    if buyers:
        assert _sum(shares, "share_pct") == pytest.approx(100.0)


def test_split_is_complete_and_disjoint(ev):
    split = FT.train_test_split(ev)
    users = ev.select("user_id").distinct().count()
    assert split.count() == users == split.select("user_id").distinct().count()
    assert split.where("split = 'train' and fold is null").count() == 0
    assert split.where("split = 'test' and fold is not null").count() == 0
    assert {r.fold for r in split.where("split = 'train'").select("fold").distinct().collect()} <= {0, 1, 2}


def test_reports_ignore_data_layout(ev):
    shuffled = ev.repartition(13, F.rand(seed=1))
    for report in (FN.funnel, FN.daypart_series, RV.top_brands, RV.brand_revenue_pareto, RV.top_products_per_brand,
                   lambda e: R.segment_profile(R.rfm_segments(e)), FT.user_features):
        first = sorted(report(ev).collect(), key=repr)
        second = sorted(report(shuffled).collect(), key=repr)
        assert len(first) == len(second)
        for a, b in zip(first, second):
            assert tuple(a) == pytest.approx(tuple(b)) if any(isinstance(v, float) for v in a) else a == b


def test_shares_ranks_and_split_stability(ev):
    shares = [r.share_pct for r in FN.event_shares(ev).collect() if r.share_pct is not None]
    if shares:
        assert sum(shares) == pytest.approx(100.0)
    top8 = RV.top_brands(ev, 8).orderBy("rank").collect()
    assert [r.rank for r in top8] == list(range(1, len(top8) + 1)) and len(top8) <= 8
    pareto = RV.brand_revenue_pareto(ev).orderBy("rank").collect()
    if pareto and pareto[-1].cumulative_pct is not None:
        assert pareto[-1].cumulative_pct == pytest.approx(100.0)
        assert [r.rank for r in pareto] == list(range(1, len(pareto) + 1))
    whole = {r.user_id: (r.split, r.fold) for r in FT.train_test_split(ev).collect()}
    some = ev.where(F.pmod(F.col("user_id"), F.lit(3)) == 0)
    part = {r.user_id: (r.split, r.fold) for r in FT.train_test_split(some).collect()}
    assert part == {u: whole[u] for u in part}
