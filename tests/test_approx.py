"""Sketch and sample estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import approx as AP
from shoplens.operators import funnel as FN
from shoplens.operators import prepare as P
from shoplens.operators import revenue as RV
from shoplens.sources.tables import shop_events_in


@pytest.fixture(scope="module")
def ev(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cached = P.prepared_events(shop_events_in(spark, folder)).cache()
    yield cached
    cached.unpersist()


def _within(est, exact, pct, small):
    return abs(est - exact) <= (small if exact < 100 else pct * exact)


def test_distinct_products_and_users_per_day(spark, ev):
    dated = ev.where(F.col("event_date").isNotNull())
    exact = {r.event_date: r for r in dated.groupBy("event_date").agg(
        F.count_distinct("product_id").alias("p"), F.count_distinct("user_id").alias("u"),
        F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("user_id"))).alias("b")).collect()}
    for r in AP.approx_distinct_products(ev).collect():
        assert _within(r.products_est, exact[r.event_date].p, 0.05, 5)
    for r in AP.approx_daily_users(ev).collect():
        assert _within(r.users_est, exact[r.event_date].u, 0.05, 5)
        assert _within(r.buyers_est, exact[r.event_date].b, 0.05, 5)


def test_price_quantiles_are_sale_prices_near_the_rank(spark, ev):
    sales = {}
    for r in P.purchases(ev).select("brand", "price").collect():
        sales.setdefault(r.brand, []).append(r.price)
    for r in AP.approx_brand_price_quantiles(ev).collect():
        prices = sales[r.brand]
        assert r.num_sales == len(prices)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert value in prices
            at_or_below = sum(1 for p in prices if p <= value)
            below = sum(1 for p in prices if p < value)
            target = q * len(prices)
            slack = 0.01 * len(prices) + 1
            assert below - slack <= target <= at_or_below + slack


def test_top_brands_by_sales(spark, ev):
    n = P.purchases(ev).count()
    exact = {r.brand: r.num_sales for r in RV.brand_sales(ev).collect()}
    got = AP.approx_top_brands(ev).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) <= 10
    for r in got:
        assert abs(r.sales_est - exact[r.brand]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    must = {b for b, c in exact.items() if c > tenth + 0.002 * n}
    assert must <= {r.brand for r in got}


def test_sampled_funnel_within_bound(spark, ev):
    est = AP.sampled_funnel(ev).first()
    exact = FN.funnel(ev).first()
    p = 0.01
    for e, x in ((est.views_est, exact.views), (est.carts_est, exact.carts), (est.purchases_est, exact.purchases)):
        assert abs(e - x) <= 4 * math.sqrt(x * (1 - p) / p) + 1 / p


def test_cart_to_purchase_lag_against_plain_python(spark, ev):
    firsts = {}
    for r in ev.where("event_time is not null and event_type in ('cart', 'purchase')") \
            .select("user_id", "product_id", "event_type", "event_time", "category_code").collect():
        slot = firsts.setdefault((r.user_id, r.product_id), {})
        if r.event_type not in slot or r.event_time < slot[r.event_type][0]:
            slot[r.event_type] = (r.event_time, r.category_code.split(".")[0])
    lags = {}
    for slot in firsts.values():
        if "cart" in slot and "purchase" in slot and slot["purchase"][0] >= slot["cart"][0]:
            seconds = (slot["purchase"][0] - slot["cart"][0]).total_seconds()
            lags.setdefault(slot["purchase"][1], []).append(seconds)
    got = {r.top_category: r for r in AP.cart_to_purchase_lag(ev).collect()}
    assert set(got) == set(lags)
    for cat, values in lags.items():
        r = got[cat]
        assert r.pairs == len(values)
        assert r.mean_lag_sec == pytest.approx(sum(values) / len(values))
        for q, value in ((0.5, r.p50_lag_sec), (0.9, r.p90_lag_sec)):
            assert any(abs(value - v) < 1e-6 for v in values)
            below = sum(1 for v in values if v < value - 1e-6)
            at_or_below = sum(1 for v in values if v <= value + 1e-6)
            slack = 0.01 * len(values) + 1
            assert below - slack <= q * len(values) <= at_or_below + slack
