"""Product reports against results worked out by hand."""

from __future__ import annotations

from fixtures import events_frame
from shoplens.operators import products
from shoplens.operators.prepare import clean_events


def test_carts_are_kept_by_a_purchase_up_to_seven_days_later(spark):
    # Made up for the test; 2024-03-04 is a Monday.
    rows = [
        ("2024-03-04 10:00:00", "cart", 1, None, "acme", 5.0, 1),
        ("2024-03-11 10:00:00", "purchase", 1, None, "bolt", 5.0, 1),  # exactly seven days later, under another brand
        ("2024-03-04 10:00:00", "cart", 1, None, "acme", 5.0, 2),
        ("2024-03-04 10:00:00", "cart", 1, None, "acme", 5.0, 2),  # repeated row
        ("2024-03-11 10:00:01", "purchase", 1, None, "acme", 5.0, 2),  # one second too late
        ("2024-03-05 10:00:00", "cart", 2, None, None, 5.0, 3),
        ("2024-03-05 09:59:59", "purchase", 2, None, None, 5.0, 3),  # before the cart
        (None, "purchase", 2, None, None, 5.0, 3),
    ]
    got = products.abandoned_carts(clean_events(events_frame(spark, rows))).collect()
    assert sorted((r.brand, str(r.week), r.carted_pairs, r.abandoned_pairs, r.abandonment_rate) for r in got) == [
        ("acme", "2024-03-04", 2, 1, 50.0), ("unknown", "2024-03-04", 1, 1, 100.0)]
