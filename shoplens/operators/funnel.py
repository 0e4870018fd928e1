"""Event counts, funnels and conversion breakdowns.

Every report here is one hash aggregation with conditional counts
(``count_if``), which Spark runs as a partial aggregate in each task and a
small final aggregate after the shuffle; none of them sorts or joins raw
events.  Event types compare exactly, so 'VIEW' or 'cart ' never count as a
funnel stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.functions.columns import FUNNEL_STAGES, add_one_pct, guarded_pct, type_count
from shoplens.operators.prepare import CLEAN_EVENTS_SQL, ENRICH_EVENTS_SQL


def stage_counts():
    """View, cart and purchase counts (exact type matches) as aggregate columns."""
    return [type_count("view").alias("views"), type_count("cart").alias("carts"),
            type_count("purchase").alias("purchases")]


def funnel_rates(df: DataFrame) -> DataFrame:
    """Add the three funnel rates to a table with views, carts and purchases."""
    return df.withColumns({
        "view_to_cart": guarded_pct("carts", "views"),
        "conversion_rate": guarded_pct("purchases", "views"),
        "cart_abandonment": guarded_pct(F.col("carts") - F.col("purchases"), "carts"),
    })


def event_counts(ev: DataFrame) -> DataFrame:
    """Cleaned events per exact event-type value."""
    return ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def event_totals(ev: DataFrame) -> DataFrame:
    """All events, purchase events and distinct products, as one row."""
    return ev.agg(F.count(F.lit(1)).alias("total_events"), type_count("purchase").alias("purchase_events"),
                  F.count_distinct("product_id").alias("unique_products"))


def funnel(ev: DataFrame) -> DataFrame:
    """Event-level funnel: views, carts, purchases and the three rates.

    Rates count events, not users, and ignore order, so they may exceed 100
    and abandonment may be negative.  A zero denominator counts as 1.  Always
    exactly one row.
    """
    return funnel_rates(ev.agg(*stage_counts()))


def funnel_stages(ev: DataFrame) -> DataFrame:
    """The funnel as three ordered stage rows."""
    counts = ev.agg(*stage_counts())
    return counts.select(F.inline(F.array(
        F.struct(F.lit(1).alias("stage_order"), F.lit("view").alias("stage"), F.col("views").alias("events")),
        F.struct(F.lit(2).alias("stage_order"), F.lit("cart").alias("stage"), F.col("carts").alias("events")),
        F.struct(F.lit(3).alias("stage_order"), F.lit("purchase").alias("stage"), F.col("purchases").alias("events")),
    )))


def event_shares(ev: DataFrame) -> DataFrame:
    """Count and percentage of each funnel stage among the three stages only.

    The share is null when none of the three stages occurs.
    """
    counts = ev.agg(*stage_counts())
    total = F.col("views") + F.col("carts") + F.col("purchases")
    rows = [F.struct(F.lit(stage).alias("event_type"), F.col(c).alias("events"),
                     (F.try_divide(F.col(c), total) * 100).alias("share_pct"))
            for stage, c in zip(FUNNEL_STAGES, ("views", "carts", "purchases"))]
    return counts.select(F.inline(F.array(*rows)))


def daypart_pivot(ev: DataFrame) -> DataFrame:
    """Event counts per daypart: one column per funnel stage plus all other types."""
    return ev.groupBy("time_segment").agg(
        type_count("view").alias("view"), type_count("cart").alias("cart"),
        type_count("purchase").alias("purchase"),
        F.count_if(~F.col("event_type").isin(*FUNNEL_STAGES)).alias("other_types"),
    )


def daypart_conversion(ev: DataFrame) -> DataFrame:
    """Purchases per view (add-one smoothed) for each daypart present."""
    return (ev.groupBy("time_segment")
            .agg(type_count("view").alias("views"), type_count("purchase").alias("purchases"))
            .withColumn("conversion_rate", add_one_pct("purchases", "views")))


def best_daypart(ev: DataFrame) -> DataFrame:
    """The daypart with the highest conversion; ties go to the name sorting first."""
    return (daypart_conversion(ev).orderBy(F.desc("conversion_rate"), F.asc("time_segment"))
            .limit(1).select("time_segment", "conversion_rate"))


def daypart_series(ev: DataFrame) -> DataFrame:
    """Conversion for all four dayparts in fixed order; 0 where a daypart has no events.

    One global aggregate with two conditional counts per daypart, unpivoted
    into four rows, so no join against a list of dayparts is needed.
    """
    aggs = []
    for name in C.DAYPART_ORDER:
        in_part = F.col("time_segment") == F.lit(name)
        aggs.append(F.count_if(in_part & (F.col("event_type") == "view")).alias(f"{name}_views"))
        aggs.append(F.count_if(in_part & (F.col("event_type") == "purchase")).alias(f"{name}_purchases"))
    counts = ev.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("slot"), F.lit(name).alias("time_segment"),
                     add_one_pct(f"{name}_purchases", f"{name}_views").alias("conversion_rate"))
            for i, name in enumerate(C.DAYPART_ORDER)]
    return counts.select(F.inline(F.array(*rows)))


def daily_funnel(ev: DataFrame) -> DataFrame:
    """The funnel per UTC calendar day (undated rows left out)."""
    return (ev.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(*stage_counts())
            .withColumns({"conversion_rate": guarded_pct("purchases", "views"),
                          "cart_abandonment": guarded_pct(F.col("carts") - F.col("purchases"), "carts")}))


def hourly_conversion_grid(ev: DataFrame) -> DataFrame:
    """Views, purchases and conversion for all 168 weekday-hour cells.

    The aggregate has at most 7 x 24 rows, a bound fixed by the calendar,
    so it is broadcast onto the 168-cell grid.
    """
    spark = ev.sparkSession
    counts = (ev.where(F.col("event_time").isNotNull()).groupBy("day_of_week", "event_hour")
              .agg(type_count("view").alias("views"), type_count("purchase").alias("purchases")))
    grid = _weekday_hour_grid(spark)
    return (grid.join(F.broadcast(counts), ["day_of_week", "event_hour"], "left")
            .select("day_of_week", "event_hour",
                    F.coalesce("views", F.lit(0)).alias("views"),
                    F.coalesce("purchases", F.lit(0)).alias("purchases"))
            .withColumn("conversion_rate", add_one_pct("purchases", "views")))


def _weekday_hour_grid(spark: SparkSession) -> DataFrame:
    cell = F.col("id")
    return spark.range(0, 7 * 24, 1, 1).select(
        (F.floor(cell / 24) + 1).cast("int").alias("day_of_week"),
        F.pmod(cell, F.lit(24)).cast("int").alias("event_hour"))


def weekend_conversion(ev: DataFrame) -> DataFrame:
    """Weekend against weekday: events, funnel counts and conversion, always two rows."""
    wk = F.col("is_weekend") == 1
    aggs = []
    for tag, cond in (("we", wk), ("wd", ~wk)):
        aggs += [F.count_if(cond).alias(f"{tag}_events"),
                 F.count_if(cond & (F.col("event_type") == "view")).alias(f"{tag}_views"),
                 F.count_if(cond & (F.col("event_type") == "cart")).alias(f"{tag}_carts"),
                 F.count_if(cond & (F.col("event_type") == "purchase")).alias(f"{tag}_purchases")]
    counts = ev.agg(*aggs)
    rows = [F.struct(F.lit(flag).alias("is_weekend"), F.col(f"{tag}_events").alias("events"),
                     F.col(f"{tag}_views").alias("views"), F.col(f"{tag}_carts").alias("carts"),
                     F.col(f"{tag}_purchases").alias("purchases"))
            for flag, tag in ((1, "we"), (0, "wd"))]
    return counts.select(F.inline(F.array(*rows))).withColumn("conversion_rate", add_one_pct("purchases", "views"))


def _revenue_of_purchases():
    is_purchase = F.col("event_type") == F.lit("purchase")
    return C.money(F.sum(F.when(is_purchase, C.cents("price")).otherwise(F.lit(0)))).alias("revenue")


def category_funnel(ev: DataFrame) -> DataFrame:
    """Funnel counts, purchase revenue and conversion per top-level category."""
    return (ev.groupBy(C.top_category("category_code").alias("top_category"))
            .agg(*stage_counts(), _revenue_of_purchases())
            .withColumn("conversion_rate", guarded_pct("purchases", "views")))


def brand_funnel(ev: DataFrame) -> DataFrame:
    """Funnel counts and the three funnel rates per exact brand value."""
    return funnel_rates(ev.groupBy("brand").agg(*stage_counts()))


def price_band_funnel(ev: DataFrame) -> DataFrame:
    """Funnel counts and add-one conversion per price band of each event's own price."""
    return (ev.groupBy("price_category").agg(*stage_counts())
            .withColumn("conversion_rate", add_one_pct("purchases", "views")))


def product_conversion(ev: DataFrame) -> DataFrame:
    """Funnel counts, revenue, distinct users and conversion for every product.

    The distinct-user count is planned as an aggregate on (product, user)
    first, so a product with a huge audience is spread over many tasks.
    """
    return (ev.groupBy("product_id")
            .agg(*stage_counts(), _revenue_of_purchases(), F.count_distinct("user_id").alias("distinct_users"))
            .withColumn("conversion_rate", add_one_pct("purchases", "views")))


def user_stage_reach(ev: DataFrame) -> DataFrame:
    """Events and distinct users that reached each funnel stage.

    Two-level aggregation: per user first (partial aggregation collapses a
    hyperactive user inside each task), then one global row unpivoted into
    the three stages.
    """
    per_user = (ev.where(F.col("event_type").isin(*FUNNEL_STAGES)).groupBy("user_id")
                .agg(*[type_count(s).alias(s) for s in FUNNEL_STAGES]))
    totals = per_user.agg(*[F.sum(s).alias(f"{s}_events") for s in FUNNEL_STAGES],
                          *[F.count_if(F.col(s) > 0).alias(f"{s}_users") for s in FUNNEL_STAGES])
    rows = [F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(f"{s}_events"), F.lit(0)).cast("long").alias("events"),
                     F.col(f"{s}_users").alias("users"))
            for s in FUNNEL_STAGES]
    out = totals.select(F.inline(F.array(*rows)), F.col("view_users").alias("_viewers"))
    return out.select("stage", "events", "users", guarded_pct("users", "_viewers").alias("pct_of_viewers"))


def session_funnel(ev: DataFrame) -> DataFrame:
    """Sessions that reached each funnel stage, and their share of all sessions.

    A session reaches a stage when it holds at least one event of exactly
    that type, in any order.  Rows without a session id are left out.  One
    aggregation per session first (partial aggregation collapses a long
    session inside each task), then one global row unpivoted into stages.
    """
    per_session = (ev.where(F.col("user_session").isNotNull()).groupBy("user_session")
                   .agg(*[type_count(s).alias(s) for s in FUNNEL_STAGES]))
    totals = per_session.agg(F.count(F.lit(1)).alias("_sessions"),
                             *[F.count_if(F.col(s) > 0).alias(f"{s}_sessions") for s in FUNNEL_STAGES])
    rows = [F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"),
                     F.col(f"{s}_sessions").alias("sessions")) for i, s in enumerate(FUNNEL_STAGES)]
    out = totals.select(F.inline(F.array(*rows)), "_sessions", F.col("view_sessions").alias("_viewing"))
    return out.select("stage_order", "stage", "sessions",
                      F.try_divide(F.col("sessions") * 100.0, F.col("_sessions")).alias("pct_of_sessions"),
                      guarded_pct("sessions", "_viewing").alias("pct_of_viewing_sessions"))


def session_summary(ev: DataFrame) -> DataFrame:
    """One row per shopping session: who, when, how much, and how far down the funnel.

    Over cleaned events with a session id.  ``user_id`` is the smallest user
    seen in the session and ``users`` the number of distinct users (normally
    1); first and last event time ignore undated rows; ``duration_sec`` is
    their difference in whole seconds.  Reached flags use exact event types.
    Events are first reduced to one row per session, user and product, which
    the two distinct counts then work on.
    """
    per_product = ev.where(F.col("user_session").isNotNull()).groupBy("user_session", "user_id", "product_id").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.count(F.lit(1)).alias("_n"),
        *[type_count(s).alias(f"_{s}") for s in FUNNEL_STAGES])
    agg = per_product.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"), F.count_distinct("user_id").alias("users"),
        F.min("_first").alias("first_event"), F.max("_last").alias("last_event"), F.sum("_n").alias("events"),
        F.count_distinct("product_id").alias("products"), *[F.sum(f"_{s}").alias(f"_{s}") for s in FUNNEL_STAGES])
    duration = F.unix_seconds("last_event") - F.unix_seconds("first_event")
    return agg.select("user_session", "user_id", "users", "first_event", "last_event", duration.alias("duration_sec"),
                      "events", "products", *[(F.col(f"_{s}") > 0).cast("int").alias(f"reached_{s}")
                                              for s in FUNNEL_STAGES])


# Reference SQL (DuckDB dialect).


_STAGES_SQL = """CAST(count_if(event_type = 'view') AS BIGINT) AS views,
       CAST(count_if(event_type = 'cart') AS BIGINT) AS carts,
       CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases"""


def _g(d: str) -> str:
    return f"(CASE WHEN {d} > 0 THEN {d} ELSE 1 END)"


EVENT_COUNTS_SQL = f"SELECT event_type, count(*) AS events FROM ({CLEAN_EVENTS_SQL}) GROUP BY 1"

EVENT_TOTALS_SQL = f"""
SELECT count(*) AS total_events, CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchase_events,
       count(DISTINCT product_id) AS unique_products
FROM ({CLEAN_EVENTS_SQL})
"""

FUNNEL_SQL = f"""
SELECT views, carts, purchases,
       CAST(carts AS DOUBLE) / {_g('views')} * 100 AS view_to_cart,
       CAST(purchases AS DOUBLE) / {_g('views')} * 100 AS conversion_rate,
       CAST(carts - purchases AS DOUBLE) / {_g('carts')} * 100 AS cart_abandonment
FROM (SELECT {_STAGES_SQL} FROM ({CLEAN_EVENTS_SQL}))
"""

FUNNEL_STAGES_SQL = f"""
WITH c AS (SELECT {_STAGES_SQL} FROM ({CLEAN_EVENTS_SQL}))
SELECT 1 AS stage_order, 'view' AS stage, views AS events FROM c
UNION ALL SELECT 2, 'cart', carts FROM c
UNION ALL SELECT 3, 'purchase', purchases FROM c
"""

EVENT_SHARES_SQL = f"""
WITH c AS (SELECT {_STAGES_SQL} FROM ({CLEAN_EVENTS_SQL})),
s AS (SELECT 'view' AS event_type, views AS events, views + carts + purchases AS total FROM c
      UNION ALL SELECT 'cart', carts, views + carts + purchases FROM c
      UNION ALL SELECT 'purchase', purchases, views + carts + purchases FROM c)
SELECT event_type, events, CASE WHEN total > 0 THEN CAST(events AS DOUBLE) / total * 100 END AS share_pct FROM s
"""

DAYPART_PIVOT_SQL = f"""
SELECT time_segment,
       CAST(count_if(event_type = 'view') AS BIGINT) AS "view",
       CAST(count_if(event_type = 'cart') AS BIGINT) AS cart,
       CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchase,
       CAST(count_if(event_type NOT IN ('view', 'cart', 'purchase')) AS BIGINT) AS other_types
FROM ({ENRICH_EVENTS_SQL}) GROUP BY 1
"""

DAYPART_CONVERSION_SQL = f"""
SELECT time_segment, views, purchases, CAST(purchases AS DOUBLE) / (views + 1) * 100 AS conversion_rate
FROM (SELECT time_segment, CAST(count_if(event_type = 'view') AS BIGINT) AS views,
             CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases
      FROM ({ENRICH_EVENTS_SQL}) GROUP BY 1)
"""

BEST_DAYPART_SQL = f"""
SELECT time_segment, conversion_rate FROM ({DAYPART_CONVERSION_SQL})
ORDER BY conversion_rate DESC, time_segment LIMIT 1
"""

DAYPART_SERIES_SQL = f"""
SELECT s.slot, s.time_segment, coalesce(d.conversion_rate, 0.0) AS conversion_rate
FROM (VALUES (1, 'morning'), (2, 'afternoon'), (3, 'evening'), (4, 'night')) AS s(slot, time_segment)
LEFT JOIN ({DAYPART_CONVERSION_SQL}) d USING (time_segment)
"""

DAILY_FUNNEL_SQL = f"""
SELECT event_date, views, carts, purchases,
       CAST(purchases AS DOUBLE) / {_g('views')} * 100 AS conversion_rate,
       CAST(carts - purchases AS DOUBLE) / {_g('carts')} * 100 AS cart_abandonment
FROM (SELECT event_date, {_STAGES_SQL} FROM ({ENRICH_EVENTS_SQL}) WHERE event_date IS NOT NULL GROUP BY 1)
"""

HOURLY_CONVERSION_GRID_SQL = f"""
WITH c AS (
  SELECT day_of_week, event_hour, CAST(count_if(event_type = 'view') AS BIGINT) AS views,
         CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases
  FROM ({ENRICH_EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(d.d AS INTEGER) AS day_of_week, CAST(h.h AS INTEGER) AS event_hour,
       coalesce(c.views, 0) AS views, coalesce(c.purchases, 0) AS purchases,
       CAST(coalesce(c.purchases, 0) AS DOUBLE) / (coalesce(c.views, 0) + 1) * 100 AS conversion_rate
FROM range(1, 8) d(d) CROSS JOIN range(0, 24) h(h)
LEFT JOIN c ON c.day_of_week = d.d AND c.event_hour = h.h
"""

WEEKEND_CONVERSION_SQL = f"""
WITH c AS (SELECT is_weekend, count(*) AS events, {_STAGES_SQL} FROM ({ENRICH_EVENTS_SQL}) GROUP BY 1)
SELECT w.is_weekend, coalesce(events, 0) AS events, coalesce(views, 0) AS views, coalesce(carts, 0) AS carts,
       coalesce(purchases, 0) AS purchases,
       CAST(coalesce(purchases, 0) AS DOUBLE) / (coalesce(views, 0) + 1) * 100 AS conversion_rate
FROM (VALUES (1), (0)) AS w(is_weekend) LEFT JOIN c USING (is_weekend)
"""

CATEGORY_FUNNEL_SQL = f"""
SELECT top_category, views, carts, purchases, revenue,
       CAST(purchases AS DOUBLE) / {_g('views')} * 100 AS conversion_rate
FROM (SELECT split_part(category_code, '.', 1) AS top_category, {_STAGES_SQL},
             CAST(sum(CASE WHEN event_type = 'purchase' THEN CAST(round(price * 100) AS BIGINT) ELSE 0 END)
                  AS DOUBLE) / 100 AS revenue
      FROM ({ENRICH_EVENTS_SQL}) GROUP BY 1)
"""

BRAND_FUNNEL_SQL = f"""
SELECT brand, views, carts, purchases,
       CAST(carts AS DOUBLE) / {_g('views')} * 100 AS view_to_cart,
       CAST(purchases AS DOUBLE) / {_g('views')} * 100 AS conversion_rate,
       CAST(carts - purchases AS DOUBLE) / {_g('carts')} * 100 AS cart_abandonment
FROM (SELECT brand, {_STAGES_SQL} FROM ({CLEAN_EVENTS_SQL}) GROUP BY 1)
"""

PRICE_BAND_FUNNEL_SQL = f"""
SELECT price_category, views, carts, purchases, CAST(purchases AS DOUBLE) / (views + 1) * 100 AS conversion_rate
FROM (SELECT price_category, {_STAGES_SQL} FROM ({ENRICH_EVENTS_SQL}) GROUP BY 1)
"""

PRODUCT_CONVERSION_SQL = f"""
SELECT product_id, views, carts, purchases, revenue, distinct_users,
       CAST(purchases AS DOUBLE) / (views + 1) * 100 AS conversion_rate
FROM (SELECT product_id, {_STAGES_SQL},
             CAST(sum(CASE WHEN event_type = 'purchase' THEN CAST(round(price * 100) AS BIGINT) ELSE 0 END)
                  AS DOUBLE) / 100 AS revenue,
             count(DISTINCT user_id) AS distinct_users
      FROM ({CLEAN_EVENTS_SQL}) GROUP BY 1)
"""

USER_STAGE_REACH_SQL = f"""
WITH ev AS ({CLEAN_EVENTS_SQL}),
s AS (SELECT st.stage, CAST(count_if(ev.event_type = st.stage) AS BIGINT) AS events,
             count(DISTINCT CASE WHEN ev.event_type = st.stage THEN ev.user_id END) AS users
      FROM (VALUES ('view'), ('cart'), ('purchase')) AS st(stage) LEFT JOIN ev ON ev.event_type = st.stage
      GROUP BY 1)
SELECT stage, events, users,
       CAST(users AS DOUBLE) / (SELECT CASE WHEN users > 0 THEN users ELSE 1 END FROM s WHERE stage = 'view') * 100
         AS pct_of_viewers
FROM s
"""

SESSION_FUNNEL_SQL = f"""
WITH per AS (
  SELECT user_session, count_if(event_type = 'view') AS v, count_if(event_type = 'cart') AS c,
         count_if(event_type = 'purchase') AS p
  FROM ({CLEAN_EVENTS_SQL}) WHERE user_session IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS n, CAST(count_if(v > 0) AS BIGINT) AS vs, CAST(count_if(c > 0) AS BIGINT) AS cs,
             CAST(count_if(p > 0) AS BIGINT) AS ps FROM per),
s AS (SELECT 1 AS stage_order, 'view' AS stage, vs AS sessions, n, vs FROM t
      UNION ALL SELECT 2, 'cart', cs, n, vs FROM t
      UNION ALL SELECT 3, 'purchase', ps, n, vs FROM t)
SELECT stage_order, stage, sessions,
       CASE WHEN n > 0 THEN sessions * 100.0 / n END AS pct_of_sessions,
       CAST(sessions AS DOUBLE) / {_g('vs')} * 100 AS pct_of_viewing_sessions
FROM s
"""

SESSION_SUMMARY_SQL = f"""
SELECT user_session, user_id, users, first_event, last_event,
       epoch(date_trunc('second', last_event))::BIGINT - epoch(date_trunc('second', first_event))::BIGINT
         AS duration_sec,
       events, products,
       CAST(v > 0 AS INTEGER) AS reached_view, CAST(c > 0 AS INTEGER) AS reached_cart,
       CAST(p > 0 AS INTEGER) AS reached_purchase
FROM (SELECT user_session, min(user_id) AS user_id, count(DISTINCT user_id) AS users,
             min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS events,
             count(DISTINCT product_id) AS products, count_if(event_type = 'view') AS v,
             count_if(event_type = 'cart') AS c, count_if(event_type = 'purchase') AS p
      FROM ({CLEAN_EVENTS_SQL}) WHERE user_session IS NOT NULL GROUP BY 1)
"""
