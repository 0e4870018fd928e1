"""Streaming jobs over ``<folder>/shop_events.parquet``, with their state under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.funnel import EVENT_COUNTS_SQL
from shoplens.operators.prepare import CLEAN_EVENTS_SQL
from shoplens.operators.revenue import BRAND_SALES_SQL
from shoplens.session import job_dir
from shoplens.sources.tables import table_path
from shoplens.streaming import jobs as J


# Files per micro-batch: a backlog is worked off in bounded batches (the
# available-now trigger still processes everything that is there).  Streams
# with a watermark take the whole backlog as one batch instead: files need not
# be in order of arrival, and a later batch would drop their rows as late.  So
# does the removal of re-deliveries, which compares every batch with the rows
# stored before.
FILES_PER_BATCH = 100


def _args(spark: SparkSession, folder: str, job: str):
    return spark, table_path(folder, "shop_events"), job_dir(spark, job, folder)


def event_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into a cleaned events table that survives restarts."""
    return J.ingest_events(*_args(spark, folder, "event_stream_ingest"),
                 max_files_per_trigger=FILES_PER_BATCH)


def streaming_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of cleaned events per event type."""
    return J.running_event_counts(*_args(spark, folder, "streaming_event_counts"),
                 max_files_per_trigger=FILES_PER_BATCH)


def streaming_hourly_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly funnel counts by event time, tolerating two hours of lateness."""
    return J.hourly_funnel(*_args(spark, folder, "streaming_hourly_funnel"))


def streaming_brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running purchase revenue and sales per brand."""
    return J.running_brand_revenue(*_args(spark, folder, "streaming_brand_revenue"),
                 max_files_per_trigger=FILES_PER_BATCH)


def streaming_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned stream with exact re-deliveries removed."""
    return J.dedupe_events(*_args(spark, folder, "streaming_dedupe"))


def inactivity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's visits, each ended by 30 minutes without an event."""
    return J.inactivity_sessions(*_args(spark, folder, "inactivity_sessions"))


def live_order_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines confirmed by a purchase in the log, from two streams."""
    return J.match_orders(spark, table_path(folder, "shop_events"), table_path(folder, "order_lines"),
                          job_dir(spark, "live_order_matching", folder))


# Reference SQL (DuckDB dialect) for the final state of each stream.

EVENT_STREAM_INGEST_SQL = CLEAN_EVENTS_SQL

STREAMING_EVENT_COUNTS_SQL = EVENT_COUNTS_SQL

STREAMING_BRAND_REVENUE_SQL = f"SELECT brand, revenue, num_sales FROM ({BRAND_SALES_SQL})"

STREAMING_DEDUPE_SQL = f"SELECT DISTINCT * FROM ({CLEAN_EVENTS_SQL})"

INACTIVITY_SESSIONS_SQL = f"""
WITH e AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before FROM ({CLEAN_EVENTS_SQL}) WHERE event_time IS NOT NULL),
v AS (SELECT *, count_if(before IS NULL OR event_time > before + INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM e)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
       CAST(count_if(event_type = 'view') AS BIGINT) AS views, CAST(count_if(event_type = 'cart') AS BIGINT) AS carts,
       CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases
FROM v GROUP BY user_id, visit
"""

LIVE_ORDER_MATCHING_SQL = f"""
SELECT DISTINCT l.order_id, l.line_no, e.event_time, l.purchased_at, l.user_id, l.user_session, l.product_id
FROM order_lines l JOIN ({CLEAN_EVENTS_SQL}) e USING (user_id, user_session, product_id)
WHERE e.event_type = 'purchase' AND e.event_time BETWEEN l.purchased_at - INTERVAL 10 SECOND AND l.purchased_at + INTERVAL 10 SECOND
"""
