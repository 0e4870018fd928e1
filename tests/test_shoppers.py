"""Forecast, clusters, recommendations, paths and audience sizes.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import events_frame
from shoplens.operators import clusters, paths, recommend
from shoplens.operators.prepare import clean_events
from shoplens.plans import audience, next_week

DAY = dt.datetime(2025, 9, 1)


def shopper_log(seed: int = 1, days: int = 35):
    """Users with an odd id cart a lot and buy every few days; the others only look."""
    rng = random.Random(seed)
    rows = [(None, "purchase", 1, None, None, 1.0, 2)]
    for user in range(1, 121):
        for day in range(days):
            if rng.random() < 0.4:
                at = DAY + dt.timedelta(days=day, seconds=rng.randrange(86_000))
                kinds = ["view", "cart", "purchase"] if user % 2 and rng.random() < 0.5 else ["view"]
                rows += [(str(at + dt.timedelta(seconds=i)), kind, rng.randint(1, 30), "toys", "acme", 5.0, user) for i, kind in enumerate(kinds)]
    return rows


def test_forecast_ranks_buyers_first_and_ignores_the_week_it_predicts(spark, scratch_dir):
    rows = shopper_log()
    tested = next_week.forecast_buyers(events_frame(spark, rows), f"{scratch_dir}/a").toPandas()
    bought = tested[tested.purchased_next_week == 1].score
    other = tested[tested.purchased_next_week == 0].score
    assert np.mean(bought.to_numpy()[:, None] > other.to_numpy()[None]) > 0.7

    last = max(r[0] for r in rows if r[0])
    changed = [r for r in rows if not r[0] or r[0] < "2025-09-29"] + [(last, "view", 1, None, None, 1.0, 500)]
    again = next_week.forecast_buyers(events_frame(spark, changed), f"{scratch_dir}/b").toPandas()
    assert dict(zip(tested.user_id, tested.score)) == dict(zip(again.user_id, again.score))
    assert again.purchased_next_week.sum() == 0
    forecast = spark.read.parquet(f"{scratch_dir}/b/forecast")
    assert forecast.count() == len({r[6] for r in changed if r[0]})


def test_forecast_without_buyers_or_events(spark, scratch_dir):
    looked = next_week.forecast_buyers(events_frame(spark, [(str(DAY + dt.timedelta(days=d)), "view", 1, None, None, 1.0, d) for d in range(20)]), scratch_dir)
    assert {(r.score, r.purchased_next_week) for r in looked.collect()} == {(0.0, 0)}
    assert next_week.forecast_buyers(events_frame(spark, []), scratch_dir).count() == 0


def test_clusters_find_groups_and_keep_equal_buyers_together(spark):
    rng = random.Random(2)
    centres = [(1, 2, 50.0), (60, 1, 20.0), (5, 40, 900.0), (30, 5, 4000.0)]
    rows = [(i, r + rng.randint(0, 2), f + rng.randint(0, 1), m + rng.randint(0, 9)) for i in range(200) for r, f, m in [centres[i % 4]]]
    rows += [(1000 + i, *rows[i][1:]) for i in range(20)] + [(2000, None, 1, 1.0)]
    schema = "user_id long, recency int, frequency long, monetary double"
    got = {r.user_id: r.cluster for r in clusters.buyer_clusters(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 220
    assert len({(i % 4, got[i]) for i in range(200)}) == 4
    assert all(got[1000 + i] == got[i] for i in range(20))
    for few in (0, 1, 3):
        small = clusters.buyer_clusters(spark.createDataFrame([(i, i % few, 1, 5.0) for i in range(2 * few)], schema)).collect()
        assert len({r.cluster for r in small}) == few == len({(r.recency, r.cluster) for r in small})


def test_recommendations_follow_taste_better_than_popularity(spark):
    rng = random.Random(6)
    liked = {user: [p for p in range(200) if p % 4 == user % 4] for user in range(160)}
    rows, kept = [], set()
    for user, products in liked.items():
        for product in rng.sample(products, 25):
            rows.append(("2025-09-01 10:00:00", "view", product, None, None, 1.0, user))
        kept.update((user, p) for p in rng.sample(products, 5))
    popular = {p for p, _ in Counter(r[2] for r in rows).most_common(10)}
    got = recommend.recommendations(clean_events(events_frame(spark, rows))).collect()
    assert Counter(r.user_id for r in got) == Counter({user: 10 for user in liked})
    assert sum((r.user_id, r.product_id) in kept for r in got) > 1.5 * sum(p in popular for _, p in kept)


def test_paths_equal_a_search_over_all_subsequences(spark):
    rng = random.Random(8)
    rows, trails = [], []
    for user in range(60):
        steps = [rng.choice(["a", "b", "c", None]) for _ in range(rng.randint(0, 6))]
        at = [DAY + dt.timedelta(minutes=i) for i in range(len(steps) + 1)]
        rows += [(str(t), "view", 1, code, None, 1.0, user) for t, code in zip(at, steps)]
        if user % 5:
            rows += [(str(at[-1]), "purchase", 1, "late", None, 1.0, user)] * 2
            codes = [code for code in steps if code]
            trails.append([code for i, code in enumerate(codes) if i == 0 or codes[i - 1] != code])
    follows = Counter()
    for trail in trails:
        follows.update({tuple(code for i, code in enumerate(trail) if mask >> i & 1) for mask in range(1, 1 << len(trail))})
    got = {tuple(r.path): (r.sessions, r.share_pct) for r in paths.purchase_paths(clean_events(events_frame(spark, rows)), 3, 0.05).collect()}
    assert got == {path: (n, pytest.approx(n / len(trails) * 100)) for path, n in follows.items() if n >= 3 and n >= 0.05 * len(trails)}
    assert max(map(len, got)) > 2


def test_audience_of_any_period_from_the_summaries_alone(spark, scratch_dir):
    rows = shopper_log(days=20)
    audience.write_summaries(events_frame(spark, rows + rows), scratch_dir + "/daily")
    asked = [(3, 3), (0, 19), (5, 11), (40, 50), (9, 2)]
    dates = [tuple((DAY + dt.timedelta(days=d)).date() for d in period) for period in asked]
    got = {(r.from_date, r.to_date): (r.users_est, r.buyers_est) for r in audience.users_in_periods(
        spark.read.parquet(scratch_dir + "/daily"), spark.createDataFrame(dates, "from_date date, to_date date")).collect()}
    for first, last in dates:
        inside = [r for r in rows if r[0] and str(first) <= r[0][:10] <= str(last)]
        exact = (len({r[6] for r in inside}), len({r[6] for r in inside if r[1] == "purchase"}))
        assert got[first, last] == pytest.approx(exact, abs=5)


@pytest.mark.parametrize("job", ["inactivity_sessions", "match_orders"])
def test_streams_resume_between_deliveries(spark, sf0001, scratch_dir, job):
    """Both jobs give the result of one run when the log comes in pieces, in order of receipt, with a restart after each."""
    from shoplens.streaming import jobs as J

    # A device clock's default time lies too far back to be counted for sure.
    events = spark.read.parquet(f"{sf0001}/shop_events.parquet").where("event_time > '2000-01-01'")
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")

    def run(source, out):
        args = (f"{source}/events", f"{source}/lines") if job == "match_orders" else (f"{source}/events",)
        return getattr(J, job)(spark, *args, out)

    cuts = ["2025-01-01", "2025-09-20", "2025-10-10", "2025-11-05", "2026-06-01"]
    for first, last in zip(cuts, cuts[1:]):
        events.where(F.col("received_at").between(first, F.lit(last).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))) \
            .coalesce(1).write.mode("append").parquet(f"{scratch_dir}/pieces/events")
        lines.where(F.col("purchased_at").between(first, F.lit(last).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))) \
            .coalesce(1).write.mode("append").parquet(f"{scratch_dir}/pieces/lines")
        found = run(f"{scratch_dir}/pieces", f"{scratch_dir}/resumed")
    events.coalesce(1).write.parquet(f"{scratch_dir}/whole/events")
    lines.coalesce(1).write.parquet(f"{scratch_dir}/whole/lines")
    once = run(f"{scratch_dir}/whole", f"{scratch_dir}/once")
    assert sorted(map(str, found.collect())) == sorted(map(str, once.collect()))
    assert found.count() > 0
