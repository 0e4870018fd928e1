"""Order reports against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from fixtures import events_frame
from shoplens.operators import orders
from shoplens.schema import ORDER_LINES

START = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def lines_frame(spark, rows):
    """Order lines from (order, line, seconds after the start, product, price)."""
    return spark.createDataFrame([(o, n, START + dt.timedelta(seconds=t), 1, "s", p, 1, price) for o, n, t, p, price in rows], ORDER_LINES)


@pytest.mark.parametrize("part", [200, 4])
def test_pairs_of_large_and_small_orders(spark, monkeypatch, part):
    monkeypatch.setattr(orders, "PART_PRODUCTS", part)  # 4: most orders are cut into parts
    rng = random.Random(3)
    baskets = {o: rng.sample(range(60), size) for o, size in enumerate([40, 1, 2, 2, 5, 9, 13, 30, 1, 3])}
    rows = [(o, n, 0, p, 1.0) for o, products in baskets.items() for n, p in enumerate(products)]
    rows += rows[:20] + [(0, 99, 5, baskets[0][0], 2.0)]  # delivered again; the same product on a second line
    together = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    alone = Counter(p for products in baskets.values() for p in products)
    got = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift)
           for r in orders.bought_together(lines_frame(spark, rows)).collect()}
    assert got == {(a, b): (n, alone[a], alone[b], pytest.approx(n * len(baskets) / (alone[a] * alone[b]))) for (a, b), n in together.items()}


def test_last_price_logged_before_each_order_line(spark):
    rng = random.Random(4)
    logged = [(rng.choice([None, *range(0, 20_000, 500)]), rng.randint(1, 4), rng.choice([None, float("nan"), 0.0, -1.0, 5.0, 7.5])) for _ in range(150)]
    raw = events_frame(spark, [(None if t is None else str((START + dt.timedelta(seconds=t)).replace(tzinfo=None)), "view", p, None, None, price, 1)
                               for t, p, price in logged])
    rows = [(o, 1, rng.randrange(0, 22_000, 250), rng.randint(1, 5), rng.choice([None, float("nan"), 6.0])) for o in range(80)]
    got = {r.order_id: r for r in orders.price_at_order(raw, lines_frame(spark, rows + rows[:9])).collect()}
    assert len(got) == len(rows)
    for order, _, at, product, charged in rows:
        before = [(t, price) for t, p, price in logged if t is not None and t < at and p == product and price is not None and price == price]
        price = max(before)[1] if before else None
        assert got[order].logged_price == price
        gap = None if price is None or charged is None or charged != charged else charged - price
        assert got[order].price_gap == gap
