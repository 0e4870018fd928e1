"""Repurchase curve, drift of model inputs and sales forecast against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fixtures import edge_events, events_frame
from shoplens.operators import drift, repurchase
from shoplens.operators.features import FEATURE_COLUMNS, user_features
from shoplens.operators.prepare import prepared_events
from shoplens.plans import sales_forecast

FIRST = dt.date(2025, 6, 1)


def at(day: int, second: int = 0) -> str:
    return str(dt.datetime.combine(FIRST, dt.time()) + dt.timedelta(days=day, seconds=second))


def test_repurchase_curve(spark):
    rng = random.Random(5)
    bought = [(rng.randrange(60), rng.randint(1, 25)) for _ in range(90)]
    rows = [(at(day), "purchase", 1, None, None, 1.0, user) for day, user in bought + bought[:30]]
    rows += [(None, "purchase", 1, None, None, 1.0, 1), (at(70), "view", 1, None, None, 1.0, 99), (at(69), "Purchase", 1, None, None, 1.0, 1)]
    dates = defaultdict(set)
    for day, user in bought:
        dates[user].add(day)
    waits = [(nxt - day, True) if nxt else (70 - day, False)
             for days in dates.values() for day, nxt in zip(sorted(days), sorted(days)[1:] + [None])]
    want, stayed = {}, 1.0
    for days in sorted({wait for wait, ended in waits if ended}):
        waiting, returned = sum(wait >= days for wait, _ in waits), waits.count((days, True))
        stayed *= 1 - returned / waiting
        want[days] = (waiting, returned, pytest.approx(100 * stayed))
    got = repurchase.repurchase_curve(prepared_events(events_frame(spark, rows)))
    assert {r.days: (r.waiting, r.returned, r.not_returned_pct) for r in got.collect()} == want
    assert repurchase.repurchase_curve(prepared_events(events_frame(spark, rows[:1]))).count() == 0
    assert repurchase.repurchase_curve(prepared_events(events_frame(spark, []))).count() == 0


def test_drift_of_model_inputs(spark):
    rng = random.Random(6)
    rows = [(at(rng.randrange(100)), rng.choice(["view", "view", "cart", "purchase"]), rng.randint(1, 9), None, None,
             rng.choice([None, 0.1, 3.33, 70.0]), rng.randint(1, 40)) for _ in range(600)]
    rows += [(at(99), "view", 1, None, None, 5.0, 1), (None, "view", 1, None, None, 5.0, 77)]
    rows += [(at(day), "cart", 1, None, None, 500.0, 1) for day in (39, 40, 69, 70) for _ in range(day)]  # on the edges of both periods
    got = {r.feature: r for r in drift.model_input_drift(prepared_events(events_frame(spark, rows))).collect()}
    periods = [user_features(prepared_events(events_frame(spark, [r for r in rows if r[0] and at(a) <= r[0] < at(b)]))).toPandas()
               for a, b in ((40, 70), (70, 100))]
    assert set(got) == set(FEATURE_COLUMNS)
    for name, r in got.items():
        earlier, recent = (p[name].to_numpy(float).round(6) for p in periods)
        gap = max(abs((earlier <= x).mean() - (recent <= x).mean()) for x in np.concatenate([earlier, recent]))
        assert (r.users_earlier, r.users_recent) == (len(earlier), len(recent))
        assert (r.mean_earlier, r.mean_recent, r.drift) == pytest.approx((periods[0][name].mean(), periods[1][name].mean(), gap))


@pytest.mark.parametrize("rows, users", [([], 0), ([(at(0), "view", 1, None, None, 1.0, 1)], 1)])
def test_drift_without_an_earlier_period(spark, rows, users):
    got = drift.model_input_drift(prepared_events(events_frame(spark, rows))).collect()
    assert len(got) == 9
    assert {(r.users_earlier, r.users_recent, r.mean_earlier, r.drift) for r in got} == {(0, users, None, None)}


def sales(rng: np.random.Generator, days: int) -> list[tuple]:
    """Three categories with a weekday pattern, one of them new."""
    rows = [("1970-01-01 00:00:00", "purchase", 1, "toys.soft", None, 1.0, 1)]
    for day in range(days):
        busy = 2.0 if (FIRST + dt.timedelta(days=day)).weekday() == 5 else 1.0
        for code, mean in (("toys.cars", 25), ("home", 40), (None, 20 if day > days - 30 else 0)):
            rows += [(at(day, i), "purchase", 1, code, None, 1.0, 1) for i in range(rng.poisson(mean * busy))]
    return rows


def test_forecast_beats_the_week_before_and_knows_nothing_later(spark, scratch_dir):
    rows = sales(np.random.default_rng(1), 90)
    rows += [(at(85), "purchase", 1, "new", None, 1.0, 1), (at(90), "view", 1, "home", None, 1.0, 1)]
    got = sales_forecast.forecast_sales(events_frame(spark, rows), f"{scratch_dir}/a").collect()
    sold = Counter(((r[3] or "unknown").split(".")[0], r[0][:10]) for r in rows if r[1] == "purchase")
    assert {(r.top_category, str(r.event_date)): r.sales for r in got} == {
        (c, at(day)[:10]): sold[c, at(day)[:10]] for c in ("toys", "home", "unknown") for day in range(83, 90)}
    naive = sum(abs(r.sales - sold[r.top_category, str(r.event_date - dt.timedelta(days=7))]) for r in got)
    assert sum(abs(r.sales - r.forecast) for r in got) < naive

    ahead = spark.read.parquet(f"{scratch_dir}/a/forecast").collect()
    assert {(r.top_category, str(r.event_date)) for r in ahead} == {(c, at(day)[:10]) for c in ("toys", "home", "unknown") for day in range(90, 97)}
    assert all(0 < r.forecast < 100 for r in ahead)

    cut = [r for r in rows if r[0] < at(83)] + rows[-1:]
    again = sales_forecast.forecast_sales(events_frame(spark, cut), f"{scratch_dir}/b").collect()
    assert {(r.top_category, r.event_date, r.forecast) for r in again} == {(r.top_category, r.event_date, r.forecast) for r in got}
    assert {r.sales for r in again} == {0}


def test_forecast_of_few_or_no_sales(spark, scratch_dir):
    assert sales_forecast.forecast_sales(events_frame(spark, []), f"{scratch_dir}/none").count() == 0
    got = sales_forecast.forecast_sales(edge_events(spark), f"{scratch_dir}/few").collect()
    assert len(got) == 7 * len({r.top_category for r in got}) and all(0 <= r.forecast < 10 for r in got)
    long_ago = [(at(0), "purchase", 1, "home", None, 1.0, 1), (at(200), "view", 1, "home", None, 1.0, 1)]
    assert {(r.sales, r.forecast) for r in sales_forecast.forecast_sales(events_frame(spark, long_ago), f"{scratch_dir}/old").collect()} == {(0, 0.0)}
