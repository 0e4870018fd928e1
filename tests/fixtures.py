"""Small hand-made event tables for boundary and null-handling tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shoplens.schema import SHOP_EVENTS

# event_time, event_type, product_id, category_code, brand, price, user_id
EDGE_ROWS = [
    ("2024-03-20 05:59:59", "purchase", 1, "tools", "acme", 200.00, 1),
    ("2024-03-22 06:00:00", "purchase", 2, "tools", "acme", 250.00, 1),
    ("2024-03-24 11:59:59", "purchase", 3, "toys", "bolt", 50.00, 1),
    ("2024-03-20 12:00:00", "purchase", 4, "toys", "bolt", 199.99, 2),
    ("2024-03-22 17:59:59", "purchase", 1, "tools", "acme", 200.00, 2),
    ("2024-03-24 18:00:00", "purchase", 5, None, "core", 100.00, 2),
    ("2024-03-10 22:59:59", "purchase", 6, "toys", "bolt", 49.99, 3),
    ("2024-03-16 23:00:00", "purchase", 7, "toys", "bolt", None, 3),
    ("2024-03-14 09:00:00", "purchase", 8, "home", "core", 10.00, 4),
    ("2024-03-15 09:00:00", "purchase", 8, "home", "core", 10.00, 4),
    ("2024-03-01 13:00:00", "purchase", 9, "home", None, 700.00, 5),
    ("2024-02-29 13:00:00", "purchase", 10, "home", "dune", 120.00, 6),
    (None, "purchase", 11, "home", "echo", 5.00, 7),
    ("2024-03-31 08:00:00", "view", 1, "tools", "acme", 200.00, 8),
    ("2024-03-30 08:05:00", "view", 2, "tools", "acme", 250.00, 8),
    ("2024-03-29 14:00:00", "cart", 2, "tools", "acme", 250.00, 8),
    ("2024-03-29 14:10:00", "wishlist", 12, "tools", "acme", 20.00, 8),
    ("2024-03-19 19:00:00", "view", 1, "tools", "acme", 200.00, 1),
    ("2024-03-19 19:05:00", "cart", 1, "tools", "acme", 200.00, 1),
    ("2024-04-30 10:00:00", "purchase", 1, "tools", "acme", 200.00, None),
    ("2024-04-30 10:00:00", "purchase", None, "tools", "acme", 200.00, 1),
    ("2024-04-30 10:00:00", None, 1, "tools", "acme", 200.00, 1),
]


def _ts(text):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def events_frame(spark, rows):
    """A shop_events-shaped DataFrame from (time, type, product, category, brand, price, user) tuples."""
    full = []
    for i, (t, kind, product, code, brand, price, user) in enumerate(rows):
        ts = _ts(t)
        full.append((ts, kind, product, 1000 + (product or 0), code, brand, price, user, f"s-{user}",
                     ts or _ts("2024-05-01 00:00:00")))
    return spark.createDataFrame(full, SHOP_EVENTS)


def edge_events(spark):
    return events_frame(spark, EDGE_ROWS)
