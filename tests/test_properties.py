"""Property tests: random small event logs against plain-Python computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import events_frame
from shoplens.operators import funnel as FN
from shoplens.operators import prepare as P
from shoplens.operators import revenue as RV
from shoplens.operators import rfm as R

TYPES = ["view", "cart", "purchase", "VIEW", "cart ", "remove_from_cart", None]
BRANDS = ["acme", "Acme", "acme ", "bolt", None]
# Made-up events: time, type, product, category, brand, price, user.
EVENT = st.tuples(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2025, 9, 1), max_value=dt.datetime(2025, 12, 1))
              .map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S"))),
    st.sampled_from(TYPES),
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from(["a.b", "c", None]),
    st.sampled_from(BRANDS),
    st.one_of(st.none(), st.integers(-500, 80000).map(lambda c: c / 100)),
    st.one_of(st.none(), st.integers(1, 5)),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _clean(rows):
    out = []
    for t, kind, product, code, brand, price, user in rows:
        if user is None or product is None or kind is None:
            continue
        out.append((t, kind, product, code or "unknown", brand or "unknown", 0.0 if price is None else price, user))
    return out


@SETTINGS
@given(st.lists(EVENT, max_size=40))
def test_funnel_and_brand_revenue(spark, rows):
    ev = P.prepared_events(events_frame(spark, rows))
    clean = _clean(rows)
    kinds = Counter(r[1] for r in clean)
    f = FN.funnel(ev).first()
    assert (f.views, f.carts, f.purchases) == (kinds["view"], kinds["cart"], kinds["purchase"])
    g = kinds["view"] if kinds["view"] > 0 else 1
    assert f.conversion_rate == pytest.approx(kinds["purchase"] / g * 100)
    cents = defaultdict(int)
    for r in clean:
        if r[1] == "purchase":
            cents[r[4]] += round(r[5] * 100)
    got = {r.brand: r.revenue for r in RV.brand_sales(ev).collect()}
    assert got == pytest.approx({b: c / 100 for b, c in cents.items()})
    ranked = [r.brand for r in RV.brand_ranking(ev).orderBy("rank").collect()]
    assert ranked == sorted(cents, key=lambda b: (-cents[b], b.encode()))


@SETTINGS
@given(st.lists(EVENT, max_size=40))
def test_rfm_segments(spark, rows):
    ev = P.prepared_events(events_frame(spark, rows))
    clean = _clean(rows)
    dates = [dt.date.fromisoformat(r[0][:10]) for r in clean if r[0]]
    anchor = max(dates) if dates else None
    buyers = defaultdict(list)
    for r in clean:
        if r[1] == "purchase":
            buyers[r[6]].append(r)
    expected = {}
    for user, rs in buyers.items():
        dated = [dt.date.fromisoformat(r[0][:10]) for r in rs if r[0]]
        recency = (anchor - max(dated)).days if dated and anchor else None
        spent = sum(round(r[5] * 100) for r in rs)
        n = len(rs)
        if recency is not None and recency <= 7 and n >= 3 and spent >= 50000:
            seg = "VIP"
        elif recency is not None and recency <= 15 and n >= 2:
            seg = "Loyal"
        elif recency is not None and recency <= 30:
            seg = "Active"
        else:
            seg = "At-Risk"
        expected[user] = (recency, n, seg)
    got = {r.user_id: (r.recency, r.frequency, r.segment) for r in R.rfm_segments(ev).collect()}
    assert got == expected
