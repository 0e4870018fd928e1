"""Accounts that behave like programs rather than shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.prepare import CLEAN_EVENTS_SQL


def automated_accounts(clean: DataFrame) -> DataFrame:
    """Accounts active in all 24 hours of the day that never bought, with their share of the log.

    Events are counted per account and day first, so an account with a large
    part of the log is spread over many tasks.
    """
    days = clean.groupBy("user_id", C.utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), C.type_count("view").alias("views"), C.type_count("cart").alias("carts"),
        C.type_count("purchase").alias("purchases"),
        F.bit_or(F.when(F.col("event_time").isNotNull(), F.call_function("shiftleft", F.lit(1), C.utc_hour("event_time")))).alias("hours"))
    accounts = days.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in ("events", "views", "carts", "purchases")],
        F.count("day").alias("active_days"), F.bit_or("hours").alias("hours"))
    total = clean.agg(F.count(F.lit(1))).scalar()
    return accounts.where((F.col("hours") == (1 << 24) - 1) & (F.col("purchases") == 0)) \
        .select("user_id", "events", "views", "carts", "active_days", (F.col("events") / total * 100).alias("pct_of_events"))


# Reference SQL (DuckDB dialect).

AUTOMATED_ACCOUNTS_SQL = f"""
WITH e AS (SELECT *, event_time AT TIME ZONE 'UTC' AS t FROM ({CLEAN_EVENTS_SQL}))
SELECT user_id, count(*) AS events, count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
       count(DISTINCT CAST(t AS DATE)) AS active_days, count(*) / (SELECT count(*) FROM e) * 100 AS pct_of_events
FROM e GROUP BY 1 HAVING count(DISTINCT hour(t)) = 24 AND count(*) FILTER (event_type = 'purchase') = 0
"""
