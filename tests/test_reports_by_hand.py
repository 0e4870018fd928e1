"""Reports over the event log against plain Python, on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from shoplens.plans import queries

STAGES = ("view", "cart", "purchase")


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    return queries.clean_events(spark, odd_dir).collect()


def share(part: float, whole: float) -> float:
    return part / (whole or 1) * 100


def stage_counts(events, key) -> dict:
    counts = defaultdict(Counter)
    for e in events:
        counts[key(e)][e.event_type] += 1
    return {k: tuple(c[s] for s in STAGES) for k, c in counts.items()}


def test_brand_funnel(spark, odd_dir, events):
    got = {r.brand: tuple(r)[1:] for r in queries.brand_funnel(spark, odd_dir).collect()}
    expected = stage_counts(events, lambda e: e.brand)
    assert got.keys() == expected.keys()
    for brand, (views, carts, purchases) in expected.items():
        assert got[brand] == pytest.approx((views, carts, purchases, share(carts, views), share(purchases, views),
                                            share(carts - purchases, carts)))


def test_daily_funnel(spark, odd_dir, events):
    got = {r.event_date: tuple(r)[1:] for r in queries.daily_funnel(spark, odd_dir).collect()}
    dated = [e for e in events if e.event_time is not None]
    expected = stage_counts(dated, lambda e: e.event_time.date())
    assert got.keys() == expected.keys()
    for day, (views, carts, purchases) in expected.items():
        assert got[day] == pytest.approx((views, carts, purchases, share(purchases, views), share(carts - purchases, carts)))


def test_product_conversion(spark, odd_dir, events):
    got = {r.product_id: r for r in queries.product_conversion(spark, odd_dir).collect()}
    users, revenue = defaultdict(set), Counter()
    for e in events:
        users[e.product_id].add(e.user_id)
        revenue[e.product_id] += e.price if e.event_type == "purchase" else 0
    expected = stage_counts(events, lambda e: e.product_id)
    assert got.keys() == expected.keys()
    for product, (views, carts, purchases) in expected.items():
        r = got[product]
        assert (r.views, r.carts, r.purchases, r.distinct_users) == (views, carts, purchases, len(users[product]))
        assert (r.revenue or 0, r.conversion_rate) == pytest.approx((revenue[product], purchases / (views + 1) * 100), nan_ok=True)


def test_user_stage_reach(spark, odd_dir, events):
    reached = {s: {e.user_id for e in events if e.event_type == s} for s in STAGES}
    got = {r.stage: (r.events, r.users, r.pct_of_viewers) for r in queries.user_stage_reach(spark, odd_dir).collect()}
    assert got == {s: (sum(e.event_type == s for e in events), len(reached[s]),
                       pytest.approx(share(len(reached[s]), len(reached["view"])))) for s in STAGES}


def test_exact_duplicate_audit(spark, odd_dir):
    rows = defaultdict(list)
    for r in queries.raw_events(spark, odd_dir).collect():
        plain = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
        rows[r.event_time and r.event_time.date()].append(plain)
    got = {r.event_date: tuple(r)[1:] for r in queries.exact_duplicate_audit(spark, odd_dir).collect()}
    assert got == {day: (len(of), len(set(of)), len(of) - len(set(of))) for day, of in rows.items()}


def band(price: float) -> str:
    return "budget" if price < 50 else "mid-range" if price < 200 else "premium"


def sales(events, key) -> dict:
    """Revenue and number of purchases per ``key``."""
    sold = defaultdict(list)
    for e in events:
        if e.event_type == "purchase":
            sold[key(e)].append(e.price)
    return {k: (pytest.approx(math.fsum(prices), abs=1e-6), len(prices)) for k, prices in sold.items()}


def test_price_band_funnel(spark, odd_dir, events):
    got = {r.price_category: tuple(r)[1:] for r in queries.price_band_funnel(spark, odd_dir).collect()}
    assert got == {b: (views, carts, purchases, pytest.approx(purchases / (views + 1) * 100))
                   for b, (views, carts, purchases) in stage_counts(events, lambda e: band(e.price)).items()}


def test_category_funnel(spark, odd_dir, events):
    def category(e):
        return e.category_code.split(".")[0]

    got = {r.top_category: r for r in queries.category_funnel(spark, odd_dir).collect()}
    revenue = sales(events, category)
    expected = stage_counts(events, category)
    assert got.keys() == expected.keys()
    for name, (views, carts, purchases) in expected.items():
        r = got[name]
        assert (r.views, r.carts, r.purchases, r.conversion_rate) == (views, carts, purchases, pytest.approx(share(purchases, views)))
        assert (r.revenue or 0) == revenue.get(name, (0, 0))[0]


def test_brand_daypart_revenue(spark, odd_dir, events):
    def daypart(e):
        hour = e.event_time.hour if e.event_time else 0
        return "morning" if 6 <= hour < 12 else "afternoon" if 12 <= hour < 18 else "evening" if 18 <= hour < 23 else "night"

    got = {(r.brand, r.time_segment): (r.revenue, r.num_sales) for r in queries.brand_daypart_revenue(spark, odd_dir).collect()}
    assert got == sales(events, lambda e: (e.brand, daypart(e)))


def test_top_products_per_brand(spark, odd_dir, events):
    cents = defaultdict(Counter)
    for e in events:
        if e.event_type == "purchase":
            cents[e.brand][e.product_id] += round(e.price * 100)
    expected = {(brand, rank): product for brand, of in cents.items()
                for rank, product in enumerate(sorted(of, key=lambda p: (-of[p], p))[:3], 1)}
    assert {(r.brand, r.rank): r.product_id for r in queries.top_products_per_brand(spark, odd_dir).collect()} == expected


def test_daily_revenue_trend(spark, odd_dir, events):
    sold = defaultdict(list)
    for e in events:
        if e.event_type == "purchase" and e.event_time:
            sold[e.event_time.date()].append(e.price)
    got = sorted(queries.daily_revenue_trend(spark, odd_dir).collect())
    first, last = min(sold), max(sold)
    assert [r.event_date for r in got] == [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    daily = [math.fsum(sold.get(r.event_date, [])) for r in got]
    for n, r in enumerate(got):
        week = daily[max(0, n - 6):n + 1]
        assert tuple(r)[1:] == pytest.approx((daily[n], len(sold.get(r.event_date, [])), sum(week), sum(week) / len(week)), abs=1e-6)


def segments(events, day: dt.date) -> dict:
    """Segment of every buyer as it stood on ``day``."""
    bought = defaultdict(list)
    for e in events:
        if e.event_type == "purchase" and e.event_time and e.event_time.date() <= day:
            bought[e.user_id].append((e.event_time.date(), round(e.price * 100)))
    found = {}
    for user, rows in bought.items():
        recency, spent = (day - max(rows)[0]).days, sum(cents for _, cents in rows)
        found[user] = "VIP" if recency <= 7 and len(rows) >= 3 and spent >= 50_000 else \
            "Loyal" if recency <= 15 and len(rows) >= 2 else "Active" if recency <= 30 else "At-Risk"
    return found


def test_segments_as_of_a_day_and_their_migration(spark, odd_dir, events):
    got = {r.user_id: r.segment for r in queries.rfm_segments_as_of(spark, odd_dir).collect()}
    assert got == segments(events, dt.date(2025, 11, 1))
    before, after = (segments(events, day) for day in (dt.date(2025, 10, 31), dt.date(2025, 11, 30)))
    moved = Counter((before.get(user, "New"), segment) for user, segment in after.items())
    assert {(r.from_segment, r.to_segment): r.users for r in queries.segment_migration(spark, odd_dir).collect()} == moved


def test_late_arrival_audit(spark, odd_dir):
    hour = dt.timedelta(hours=1)
    expected = Counter()
    for r in queries.raw_events(spark, odd_dir).collect():
        if r.event_time:
            delay = r.received_at - r.event_time
            expected[r.event_time.date(), "on_time" if delay < hour else "late_hours" if delay < 24 * hour else "late_days"] += 1
    assert {(r.event_date, r.delay_band): r.rows for r in queries.late_arrival_audit(spark, odd_dir).collect()} == expected


def test_repeat_purchase_rate(spark, odd_dir, events):
    days = defaultdict(set)
    for e in events:
        if e.event_type == "purchase" and e.event_time:
            days[e.user_id].add(e.event_time.date())
    weeks = defaultdict(list)
    for bought in days.values():
        weeks[min(bought) - dt.timedelta(days=min(bought).weekday())].append(len(bought) > 1)
    got = {r[0]: tuple(r)[1:] for r in queries.repeat_purchase_rate(spark, odd_dir).collect()}
    assert got == {week: (len(of), sum(of), pytest.approx(share(sum(of), len(of)))) for week, of in weeks.items()}
