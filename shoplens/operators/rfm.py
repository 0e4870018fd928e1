"""Recency, frequency and monetary (RFM) scores and buyer segments.

A buyer is a user with at least one event whose type is exactly
'purchase'.  Recency is counted from an anchor date: by default the latest
event date of any type in the cleaned log, which is evaluated once as a
scalar subquery and inlined, so no join against a one-row table is needed.
Spend is summed in exact cents, so the 500.00 VIP limit is compared exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.prepare import ENRICH_EVENTS_SQL, purchases

SEGMENTS = ("VIP", "Loyal", "Active", "At-Risk")


def anchor_date(ev: DataFrame) -> DataFrame:
    """One row: the latest event date over all cleaned events (null if none)."""
    return ev.agg(F.max("event_date").alias("anchor_date"))


def _before_day_end(value) -> Column:
    """``event_time`` earlier than the end of UTC day ``value`` (a date or ISO text): a filter the scan can use.

    Equivalent to ``event_date <= value`` for dated rows, but on the stored
    column, so Parquet row groups lying wholly after the day are skipped.
    """
    day = dt.date.fromisoformat(value) if isinstance(value, str) else value
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return F.col("event_time") < F.lit(end)


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def _buyer_totals(ev: DataFrame) -> DataFrame:
    return purchases(ev).groupBy("user_id").agg(
        F.max("event_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum(C.cents("price")).alias("_cents"))


def rfm_scores_cents(ev: DataFrame, as_of=None) -> DataFrame:
    """Per buyer: recency, frequency, monetary and spend in cents (``_cents``)."""
    anchor = anchor_date(ev).scalar() if as_of is None else _as_date(as_of)
    return (_buyer_totals(ev)
            .select("user_id", C.recency(anchor, "_last").alias("recency"), "frequency", "_cents")
            .withColumn("monetary", C.money("_cents")))


def rfm_scores(ev: DataFrame, as_of=None) -> DataFrame:
    """Recency (days since the last purchase), frequency and monetary value per buyer."""
    return rfm_scores_cents(ev, as_of).select("user_id", "recency", "frequency", "monetary")


def _segmented(scores: DataFrame) -> DataFrame:
    return scores.withColumn("segment", C.segment_rule("recency", "frequency", "_cents"))


def rfm_segments(ev: DataFrame, as_of=None) -> DataFrame:
    """RFM scores plus the buyer's segment (VIP, Loyal, Active or At-Risk)."""
    return _segmented(rfm_scores_cents(ev, as_of)).select("user_id", "recency", "frequency", "monetary", "segment")


def rfm_segments_as_of(ev: DataFrame, as_of="2025-11-01") -> DataFrame:
    """Segments as they stood on ``as_of``, from dated events up to that day only."""
    day = _as_date(as_of)
    past = ev.where(F.col("event_date").isNotNull() & (F.col("event_date") <= day))
    if not isinstance(as_of, Column):
        past = past.where(_before_day_end(as_of))
    return rfm_segments(past, as_of=day)


def segment_profile(segments: DataFrame) -> DataFrame:
    """Buyers and mean spend, purchases and recency per segment, ranked by mean spend.

    There are at most four segments, so the rank window sees at most four rows.
    """
    prof = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("buyers"), F.avg("monetary").alias("avg_spend"),
        F.avg("frequency").alias("avg_purchases"), F.avg("recency").alias("avg_recency"))
    rank = F.row_number().over(Window.orderBy(F.desc("avg_spend"), F.asc("segment")))
    return prof.select(rank.alias("rank"), "segment", "buyers", "avg_spend", "avg_purchases", "avg_recency")


def segment_shares(segments: DataFrame) -> DataFrame:
    """Each segment's buyers and percentage of all buyers (at most four rows)."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("buyers"))
    total = counts.select(F.sum("buyers")).scalar()
    return counts.select("segment", "buyers", (F.col("buyers") / total * 100).alias("share_pct"))


def segment_migration(ev: DataFrame, d1="2025-10-31", d2="2025-11-30") -> DataFrame:
    """How buyers moved between segments from ``d1`` to ``d2`` ('New' if not a buyer at d1).

    Both snapshots come from one aggregation per user with conditional
    aggregates for the earlier date, so no join of the two snapshots is needed.
    """
    day1, day2 = _as_date(d1), _as_date(d2)
    early = F.col("event_date") <= day1
    bought = purchases(ev).where(F.col("event_date").isNotNull() & (F.col("event_date") <= day2))
    if not isinstance(d2, Column):
        bought = bought.where(_before_day_end(d2))
    per_user = (bought
                .groupBy("user_id").agg(
                    F.max("event_date").alias("last2"), F.count(F.lit(1)).alias("freq2"),
                    F.sum(C.cents("price")).alias("cents2"),
                    F.max(F.when(early, F.col("event_date"))).alias("last1"),
                    F.count_if(early).alias("freq1"),
                    F.sum(F.when(early, C.cents("price"))).alias("cents1")))
    to_seg = C.segment_rule(C.recency(day2, "last2"), F.col("freq2"), F.col("cents2"))
    from_seg = F.when(F.col("freq1") > 0, C.segment_rule(C.recency(day1, "last1"), F.col("freq1"),
                                                         F.col("cents1"))).otherwise(F.lit("New"))
    return per_user.groupBy(from_seg.alias("from_segment"), to_seg.alias("to_segment")) \
        .agg(F.count(F.lit(1)).alias("users"))


def segment_brand_revenue(ev: DataFrame) -> DataFrame:
    """Purchase revenue, sales and distinct buyers per (segment, brand).

    Purchases are first reduced to one row per (user, brand); a window per
    user over these rows gives the buyer's totals and so the segment.
    """
    per_user_brand = purchases(ev).groupBy("user_id", "brand").agg(
        F.sum(C.cents("price")).alias("_cents"), F.count(F.lit(1)).alias("_n"), F.max("event_date").alias("_last"))
    buyer = Window.partitionBy("user_id")
    segment = C.segment_rule(C.recency(anchor_date(ev).scalar(), "_buyer_last"), F.col("_buyer_n"), F.col("_buyer_cents"))
    joined = per_user_brand.withColumns({
        "_buyer_last": F.max("_last").over(buyer), "_buyer_n": F.sum("_n").over(buyer),
        "_buyer_cents": F.sum("_cents").over(buyer)}).withColumn("segment", segment)
    return (joined.groupBy("segment", "brand")
            .agg(F.sum("_cents").alias("_cents"), F.sum("_n").alias("num_sales"), F.count(F.lit(1)).alias("buyers"))
            .select("segment", "brand", C.money("_cents").alias("revenue"), "num_sales", "buyers"))


def repeat_purchase_rate(ev: DataFrame) -> DataFrame:
    """Share of buyers who bought on two or more distinct days, per week of their first purchase.

    Weeks start on Monday.  Only dated purchases count.  The distinct-day
    count per buyer is planned on (user, date) first, so a buyer with many
    purchases is spread over several tasks.
    """
    per_buyer = (purchases(ev).where(F.col("event_date").isNotNull()).groupBy("user_id")
                 .agg(F.min("event_date").alias("_first"), F.count_distinct("event_date").alias("_days")))
    week = F.date_trunc("week", F.col("_first")).cast("date")
    return (per_buyer.groupBy(week.alias("cohort_week"))
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_days") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers") * 100))


def cohort_retention(ev: DataFrame) -> DataFrame:
    """Users by the week of their first dated event, and the share of each cohort active in each later week.

    Weeks start on Monday; ``week_offset`` 0 is the cohort's own week, so
    its ``active_users`` is the cohort size.  Activity is reduced to distinct
    (user, week) pairs first, which a partial aggregation does inside each
    task; the per-cohort window that reads the size sees one row per week.
    """
    weeks = (ev.where(F.col("event_date").isNotNull())
             .select("user_id", F.date_trunc("week", F.col("event_date")).cast("date").alias("week")).distinct())
    users = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    offset = (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    active = (users.groupBy("cohort_week", offset.alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "week_offset", "active_users", size.alias("cohort_users")) \
        .withColumn("retention_pct", F.col("active_users") / F.col("cohort_users") * 100)


# Reference SQL (DuckDB dialect).

_CENTS = "CAST(round(price * 100) AS BIGINT)"

ANCHOR_DATE_SQL = f"SELECT max(event_date) AS anchor_date FROM ({ENRICH_EVENTS_SQL})"


def _scores_sql(events: str, anchor: str) -> str:
    return f"""
SELECT user_id, CAST(date_diff('day', max(event_date), {anchor}) AS INTEGER) AS recency,
       count(*) AS frequency, sum({_CENTS}) AS cents
FROM ({events}) WHERE event_type = 'purchase' GROUP BY 1
"""


def _segments_sql(scores: str) -> str:
    return f"""
SELECT user_id, recency, frequency, CAST(cents AS DOUBLE) / 100 AS monetary,
       CASE WHEN recency <= 7 AND frequency >= 3 AND cents >= 50000 THEN 'VIP'
            WHEN recency <= 15 AND frequency >= 2 THEN 'Loyal'
            WHEN recency <= 30 THEN 'Active'
            ELSE 'At-Risk' END AS segment
FROM ({scores})
"""


RFM_SCORES_SQL = f"""
SELECT user_id, recency, frequency, CAST(cents AS DOUBLE) / 100 AS monetary
FROM ({_scores_sql(ENRICH_EVENTS_SQL, f'(SELECT max(event_date) FROM ({ENRICH_EVENTS_SQL}))')})
"""

RFM_SEGMENTS_SQL = _segments_sql(_scores_sql(ENRICH_EVENTS_SQL, f"(SELECT max(event_date) FROM ({ENRICH_EVENTS_SQL}))"))


def _segments_as_of_sql(day: str) -> str:
    dated = f"SELECT * FROM ({ENRICH_EVENTS_SQL}) WHERE event_date IS NOT NULL AND event_date <= DATE '{day}'"
    return _segments_sql(_scores_sql(dated, f"DATE '{day}'"))


RFM_SEGMENTS_AS_OF_SQL = _segments_as_of_sql("2025-11-01")

SEGMENT_PROFILE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_spend DESC, segment) AS INTEGER) AS rank, *
FROM (SELECT segment, count(*) AS buyers, avg(monetary) AS avg_spend, avg(frequency) AS avg_purchases,
             avg(recency) AS avg_recency
      FROM ({RFM_SEGMENTS_SQL}) GROUP BY 1)
"""

SEGMENT_SHARES_SQL = f"""
SELECT segment, buyers, buyers / sum(buyers) OVER () * 100 AS share_pct
FROM (SELECT segment, count(*) AS buyers FROM ({RFM_SEGMENTS_SQL}) GROUP BY 1)
"""

SEGMENT_MIGRATION_SQL = f"""
SELECT coalesce(a.segment, 'New') AS from_segment, b.segment AS to_segment, count(*) AS users
FROM ({_segments_as_of_sql('2025-11-30')}) b LEFT JOIN ({_segments_as_of_sql('2025-10-31')}) a USING (user_id)
GROUP BY 1, 2
"""

SEGMENT_BRAND_REVENUE_SQL = f"""
SELECT s.segment, p.brand, CAST(sum({_CENTS}) AS DOUBLE) / 100 AS revenue, count(*) AS num_sales,
       count(DISTINCT p.user_id) AS buyers
FROM (SELECT * FROM ({ENRICH_EVENTS_SQL}) WHERE event_type = 'purchase') p
JOIN ({RFM_SEGMENTS_SQL}) s USING (user_id)
GROUP BY 1, 2
"""

REPEAT_PURCHASE_RATE_SQL = f"""
SELECT cohort_week, buyers, repeat_buyers, CAST(repeat_buyers AS DOUBLE) / buyers * 100 AS repeat_rate
FROM (SELECT CAST(date_trunc('week', first_day) AS DATE) AS cohort_week, count(*) AS buyers,
             CAST(count_if(days >= 2) AS BIGINT) AS repeat_buyers
      FROM (SELECT user_id, min(event_date) AS first_day, count(DISTINCT event_date) AS days
            FROM ({ENRICH_EVENTS_SQL}) WHERE event_type = 'purchase' AND event_date IS NOT NULL GROUP BY 1)
      GROUP BY 1)
"""

COHORT_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
           FROM ({ENRICH_EVENTS_SQL}) WHERE event_date IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
a AS (SELECT f.cohort_week, CAST(date_diff('day', f.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
             count(*) AS active_users
      FROM w JOIN f USING (user_id) GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, a.active_users, z.active_users AS cohort_users,
       CAST(a.active_users AS DOUBLE) / z.active_users * 100 AS retention_pct
FROM a JOIN a z ON z.cohort_week = a.cohort_week AND z.week_offset = 0
"""
