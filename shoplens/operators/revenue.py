"""Purchase revenue by brand, price band, category, day and product.

Revenue is summed in whole cents as 64-bit integers (exact, order
independent) and converted back to currency at the end.  Brand names
compare exactly: 'kalo', 'Kalo' and 'kalo ' are three brands, and
'unknown' (a missing brand) competes like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.prepare import CLEAN_EVENTS_SQL, ENRICH_EVENTS_SQL, purchases
from shoplens.operators.ranking import count_changes, global_row_number, running_sum


def _sales():
    return [F.sum(C.cents("price")).alias("_cents"), F.count(F.lit(1)).alias("num_sales")]


def _with_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", C.money("_cents"))


def brand_sales_cents(ev: DataFrame) -> DataFrame:
    """Per brand: revenue in cents (``_cents``), revenue and number of sales."""
    return _with_revenue(purchases(ev).groupBy("brand").agg(*_sales()))


def brand_sales(ev: DataFrame) -> DataFrame:
    """Revenue, number of sales and mean sale per brand over purchase events."""
    return (brand_sales_cents(ev)
            .select("brand", "revenue", "num_sales", (F.col("revenue") / F.col("num_sales")).alias("avg_sale")))


def _by_revenue():
    return [F.desc("_cents"), F.asc("brand")]


def top_brands(ev: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the highest revenue, ranked 1..k (ties to the name sorting first).

    Sort-and-limit plans as a per-task top-k followed by a final top-k, so
    only k rows per task cross the network; the rank window then sees at
    most k rows.
    """
    sales = brand_sales_cents(ev).withColumn("avg_sale", F.col("revenue") / F.col("num_sales"))
    top = sales.orderBy(*_by_revenue()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_by_revenue())))
    return ranked.select("rank", "brand", "revenue", "num_sales", "avg_sale")


def top_brand(ev: DataFrame) -> DataFrame:
    """The single best-earning brand and its revenue; no row without purchases."""
    return top_brands(ev, 1).select("brand", "revenue")


def brand_ranking(ev: DataFrame) -> DataFrame:
    """Every brand ranked by revenue, descending, ties by name; ranks have no gaps."""
    ranked = global_row_number(brand_sales_cents(ev), _by_revenue(), "rank")
    return ranked.select("rank", "brand", "revenue")


def brand_revenue_pareto(ev: DataFrame) -> DataFrame:
    """Each brand's share of revenue and the cumulative share down the ranking.

    The total comes from a scalar subquery (one small aggregate, no join);
    shares are null when the total is 0.
    """
    sales = brand_sales_cents(ev)
    total = sales.select(F.sum("_cents")).scalar()
    # One ordered pass gives both the running revenue and the rank (a running count).
    cum = running_sum(sales, _by_revenue(), {"_cum_cents": "_cents", "_rank": F.lit(1)})
    share = F.when(total != 0, F.col("_cents") / total * 100)
    cumulative = F.when(total != 0, F.col("_cum_cents") / total * 100)
    return cum.select(F.col("_rank").cast("int").alias("rank"), "brand", "revenue", share.alias("share_pct"),
                      cumulative.alias("cumulative_pct"))


def revenue_by(ev: DataFrame, *keys: str) -> DataFrame:
    """Purchase revenue and number of sales grouped by ``keys``."""
    return _with_revenue(purchases(ev).groupBy(*keys).agg(*_sales())).drop("_cents")


def price_band_revenue(ev: DataFrame) -> DataFrame:
    """Purchase revenue and sales per price band."""
    return revenue_by(ev, "price_category").select("price_category", "revenue", "num_sales")


def brand_daypart_revenue(ev: DataFrame) -> DataFrame:
    """Purchase revenue and sales per brand and daypart."""
    return revenue_by(ev, "brand", "time_segment").select("brand", "time_segment", "revenue", "num_sales")


def brand_band_revenue_cube(ev: DataFrame) -> DataFrame:
    """Revenue by brand and price band with every subtotal and the grand total.

    Cleaned brands and bands are never null, so a null marks a subtotal.
    """
    cube = purchases(ev).cube("brand", "price_category").agg(*_sales())
    return _with_revenue(cube).select("brand", "price_category", "revenue", "num_sales")


def category_brand_revenue_rollup(ev: DataFrame) -> DataFrame:
    """Revenue, sales and buyers rolled up from (category code, brand) to category to total.

    Distinct buyers per grouping set come from one pre-aggregation by
    (category, brand, user) that the rollup then counts, instead of a
    distinct aggregate expanded once per grouping set over raw rows.
    """
    per_user = purchases(ev).groupBy("category_code", "brand", "user_id").agg(*_sales())
    rolled = per_user.rollup("category_code", "brand").agg(
        F.sum("_cents").alias("_cents"), F.sum("num_sales").alias("num_sales"),
        F.count_distinct("user_id").alias("buyers"))
    return _with_revenue(rolled).select("category_code", "brand", "revenue", "num_sales", "buyers")


def daily_revenue_trend(ev: DataFrame) -> DataFrame:
    """Daily purchase revenue on a gap-free date series with trailing 7-day total and mean.

    One aggregate per day with sales; each then fills the days up to the next
    one with zeros.  The windows see one row per calendar day.
    """
    by_day = Window.orderBy("event_date")
    daily = (purchases(ev).where(F.col("event_date").isNotNull()).groupBy("event_date")
             .agg(F.sum(C.cents("price")).alias("_cents"), F.count(F.lit(1)).alias("num_sales"))
             .withColumn("_until", F.coalesce(F.date_sub(F.lead("event_date").over(by_day), 1), F.col("event_date"))))
    days = daily.select("*", F.explode(F.sequence("event_date", "_until")).alias("_day"))
    sold = F.col("_day") == F.col("event_date")
    series = days.select(F.col("_day").alias("event_date"), F.when(sold, F.col("_cents")).otherwise(0).alias("_cents"),
                         F.when(sold, F.col("num_sales")).otherwise(0).alias("num_sales"))
    week = by_day.rowsBetween(-6, 0)
    total = C.money(F.sum("_cents").over(week))
    return series.select("event_date", C.money("_cents").alias("revenue"), "num_sales", total.alias("revenue_7d"),
                         (total / F.count(F.lit(1)).over(week)).alias("avg_7d"))


def top_products_per_brand(ev: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products of every brand by revenue (ties to the smaller id).

    The rank filter lets Spark insert a per-task group limit before the
    shuffle by brand, so even a brand with most of the catalogue sends only
    k candidates per task to its reducer.
    """
    per_product = purchases(ev).groupBy("brand", "product_id").agg(*_sales())
    w = Window.partitionBy("brand").orderBy(F.desc("_cents"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return _with_revenue(ranked).select("brand", "rank", "product_id", "revenue", "num_sales")


def product_price_changes(ev: DataFrame) -> DataFrame:
    """Products whose observed price changed: first and last price and the number of changes.

    Over dated cleaned events of any type, ordered by event time (ties by
    receipt time, then price).  A change is a price different from the
    previous event's price for the same product.
    """
    dated = ev.where(F.col("event_time").isNotNull()).select("product_id", "event_time", "received_at", "price")
    changes = count_changes(dated, "product_id", [F.col("event_time"), F.col("received_at"), F.col("price")], "price",
                            part=C.unix_hour("event_time"))
    return changes.where(F.col("changes") > 0).select(
        "product_id", F.col("rows").alias("events"), F.col("first").alias("first_price"),
        F.col("last").alias("last_price"), "changes")


def brand_switching(ev: DataFrame) -> DataFrame:
    """Per top-level category: repeat buyers, how many bought two or more brands, and how often they switched.

    Over dated purchase events.  A repeat buyer of a category bought in it
    at least twice; a switcher bought at least two distinct brands there
    (which is exactly when some consecutive pair of purchases differs in
    brand); ``switches`` counts consecutive pairs with different brands, in
    event-time order (ties by receipt time, then brand), over repeat buyers.
    """
    rows = (purchases(ev).where(F.col("event_time").isNotNull())
            .select(C.top_category("category_code").alias("top_category"), "user_id", "event_time", "received_at",
                    "brand"))
    buyers = count_changes(rows, ["top_category", "user_id"],
                           [F.col("event_time"), F.col("received_at"), F.col("brand")], "brand",
                           part=C.unix_hour("event_time"))
    return (buyers.where(F.col("rows") >= 2).groupBy("top_category")
            .agg(F.count(F.lit(1)).alias("repeat_buyers"), F.count_if(F.col("changes") > 0).alias("switchers"),
                 F.sum("changes").alias("switches"))
            .select("top_category", "repeat_buyers", "switchers",
                    (F.col("switchers") / F.col("repeat_buyers") * 100).alias("switch_rate"), "switches"))


def late_row_impact(ev: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per event date, how much of the events, purchases and revenue arrived late.

    A row is late when it was received ``late_after_hours`` or more after
    its event time.  Shows what a daily report computed before the late
    rows landed would have missed.  One aggregation with conditional sums.
    """
    late = (F.unix_micros("received_at") - F.unix_micros("event_time")) >= late_after_hours * C.MICROS_PER_HOUR
    is_purchase = F.col("event_type") == F.lit("purchase")
    cents = F.when(is_purchase, C.cents("price")).otherwise(F.lit(0))
    daily = (ev.where(F.col("event_date").isNotNull()).groupBy("event_date")
             .agg(F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events"),
                  F.count_if(is_purchase).alias("purchases"), F.count_if(is_purchase & late).alias("late_purchases"),
                  F.sum(cents).alias("_cents"), F.sum(F.when(late, cents).otherwise(F.lit(0))).alias("_late_cents")))
    return daily.select("event_date", "events", "late_events", "purchases", "late_purchases",
                        C.money("_cents").alias("revenue"), C.money("_late_cents").alias("late_revenue"),
                        F.when(F.col("_cents") != 0, F.col("_late_cents") / F.col("_cents") * 100)
                        .alias("late_revenue_pct"))


def weekly_category_trend(ev: DataFrame) -> DataFrame:
    """Purchases and revenue per top-level category and Monday week, with the change on the week before.

    Over dated purchase events.  ``prev_revenue`` is the category's revenue
    in the calendar week before (0 when it sold nothing then) and
    ``revenue_change_pct`` the change against it, null when it was 0.  A window
    over the weekly aggregate gives the category's last week with sales.
    """
    weekly = (purchases(ev).where(F.col("event_date").isNotNull())
              .groupBy(C.top_category("category_code").alias("top_category"),
                       F.date_trunc("week", F.col("event_date")).cast("date").alias("week"))
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum(C.cents("price")).alias("_cents")))
    earlier = Window.partitionBy("top_category").orderBy("week")
    is_next = F.lag("week").over(earlier) == F.date_sub("week", 7)
    joined = weekly.withColumn("_prev", F.when(is_next, F.lag("_cents").over(earlier)))
    prev = F.coalesce("_prev", F.lit(0))
    change = F.when(prev != 0, (F.col("_cents") - prev) / prev * 100)
    return joined.select("top_category", "week", "purchases", C.money("_cents").alias("revenue"),
                         C.money(prev).alias("prev_revenue"), change.alias("revenue_change_pct"))


def _median(ordered: Column) -> Column:
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def sales_anomalies(ev: DataFrame, limit: float = 5.0) -> DataFrame:
    """Each brand's sales per day and hour against its usual sales in that hour of the day.

    ``usual`` and ``spread`` are the median and the median deviation from it
    over all days with any sale, so days without sales of the brand count as 0
    and a few sudden jumps do not move them.  A deviation of ``limit`` spreads
    (of one sale at least) is an anomaly.  A brand's hour has one value per day
    at most, however many sales there were.
    """
    sales = purchases(ev).where(F.col("event_date").isNotNull()).groupBy("brand", "event_hour", "event_date").agg(F.count(F.lit(1)).alias("sales"))
    days = sales.select(F.collect_set("event_date")).scalar()
    hours = sales.groupBy("brand", "event_hour").agg(F.collect_list(F.struct("event_date", "sales")).alias("_sold")).withColumn("_days", days)
    quiet = F.array_repeat(F.lit(0).cast("long"), F.size("_days") - F.size("_sold"))
    usual = hours.withColumn("_counts", F.concat(F.col("_sold.sales"), quiet)).withColumn("usual", _median(F.sort_array("_counts")))
    apart = usual.withColumn("_apart", F.transform("_counts", lambda n: F.abs(n - F.col("usual")))).withColumn("spread", _median(F.sort_array("_apart")))
    missed = F.transform(F.array_except("_days", F.col("_sold.event_date")),
                         lambda day: F.struct(day.alias("event_date"), F.lit(0).cast("long").alias("sales")))
    shown = F.when(F.col("usual") > 0, F.concat("_sold", missed)).otherwise(F.col("_sold"))
    deviation = (F.col("sales") - F.col("usual")) / F.greatest("spread", F.lit(1.0))
    return apart.select("brand", "event_hour", "usual", "spread", F.inline(shown)) \
        .select("brand", "event_date", "event_hour", "sales", "usual", "spread", deviation.alias("deviation")) \
        .withColumn("is_anomaly", (F.abs("deviation") >= limit).cast("int"))


# Reference SQL (DuckDB dialect).  Money is summed in whole cents.

_PURCHASES = f"(SELECT * FROM ({ENRICH_EVENTS_SQL}) WHERE event_type = 'purchase')"
_CENTS = "CAST(round(price * 100) AS BIGINT)"

BRAND_SALES_SQL = f"""
SELECT brand, revenue, num_sales, revenue / num_sales AS avg_sale
FROM (SELECT brand, CAST(sum({_CENTS}) AS DOUBLE) / 100 AS revenue, count(*) AS num_sales
      FROM {_PURCHASES} GROUP BY 1)
"""

_BRAND_CENTS = f"SELECT brand, sum({_CENTS}) AS c, count(*) AS num_sales FROM {_PURCHASES} GROUP BY 1"

TOP_BRANDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY c DESC, brand) AS INTEGER) AS rank, brand,
       CAST(c AS DOUBLE) / 100 AS revenue, num_sales, CAST(c AS DOUBLE) / 100 / num_sales AS avg_sale
FROM ({_BRAND_CENTS}) ORDER BY c DESC, brand LIMIT 10
"""

TOP_BRAND_SQL = f"SELECT brand, revenue FROM ({TOP_BRANDS_SQL}) WHERE rank = 1"

BRAND_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY c DESC, brand) AS INTEGER) AS rank, brand, CAST(c AS DOUBLE) / 100 AS revenue
FROM ({_BRAND_CENTS})
"""

BRAND_REVENUE_PARETO_SQL = f"""
WITH b AS ({_BRAND_CENTS}), t AS (SELECT sum(c) AS total FROM b)
SELECT CAST(row_number() OVER (ORDER BY c DESC, brand) AS INTEGER) AS rank, brand, CAST(c AS DOUBLE) / 100 AS revenue,
       CASE WHEN total <> 0 THEN c / total * 100 END AS share_pct,
       CASE WHEN total <> 0 THEN sum(c) OVER (ORDER BY c DESC, brand ROWS UNBOUNDED PRECEDING) / total * 100 END
         AS cumulative_pct
FROM b, t
"""

PRICE_BAND_REVENUE_SQL = f"""
SELECT price_category, CAST(sum({_CENTS}) AS DOUBLE) / 100 AS revenue, count(*) AS num_sales
FROM {_PURCHASES} GROUP BY 1
"""

BRAND_DAYPART_REVENUE_SQL = f"""
SELECT brand, time_segment, CAST(sum({_CENTS}) AS DOUBLE) / 100 AS revenue, count(*) AS num_sales
FROM {_PURCHASES} GROUP BY 1, 2
"""

BRAND_BAND_REVENUE_CUBE_SQL = f"""
SELECT brand, price_category, CAST(sum({_CENTS}) AS DOUBLE) / 100 AS revenue, count(*) AS num_sales
FROM {_PURCHASES} GROUP BY CUBE (brand, price_category)
"""

CATEGORY_BRAND_REVENUE_ROLLUP_SQL = f"""
SELECT category_code, brand, CAST(sum({_CENTS}) AS DOUBLE) / 100 AS revenue, count(*) AS num_sales,
       count(DISTINCT user_id) AS buyers
FROM {_PURCHASES} GROUP BY ROLLUP (category_code, brand)
"""

DAILY_REVENUE_TREND_SQL = f"""
WITH d AS (SELECT event_date, sum({_CENTS}) AS c, count(*) AS n FROM {_PURCHASES}
           WHERE event_date IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(x.day AS DATE) AS event_date
      FROM d, (SELECT min(event_date) AS lo, max(event_date) AS hi FROM d) b,
           LATERAL generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS x(day)
      GROUP BY 1),
j AS (SELECT s.event_date, coalesce(d.c, 0) AS c, coalesce(d.n, 0) AS n FROM s LEFT JOIN d USING (event_date))
SELECT a.event_date, CAST(a.c AS DOUBLE) / 100 AS revenue, a.n AS num_sales,
       CAST(sum(b.c) AS DOUBLE) / 100 AS revenue_7d, CAST(sum(b.c) AS DOUBLE) / 100 / count(*) AS avg_7d
FROM j a JOIN j b ON b.event_date BETWEEN a.event_date - 6 AND a.event_date
GROUP BY a.event_date, a.c, a.n
"""

TOP_PRODUCTS_PER_BRAND_SQL = f"""
SELECT brand, rank, product_id, CAST(c AS DOUBLE) / 100 AS revenue, num_sales
FROM (SELECT brand, product_id, c, num_sales,
             CAST(row_number() OVER (PARTITION BY brand ORDER BY c DESC, product_id) AS INTEGER) AS rank
      FROM (SELECT brand, product_id, sum({_CENTS}) AS c, count(*) AS num_sales FROM {_PURCHASES} GROUP BY 1, 2))
WHERE rank <= 3
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH d AS (
  SELECT product_id, price,
         lag(price) OVER (PARTITION BY product_id ORDER BY event_time, received_at, price) AS prev,
         first_value(price) OVER (PARTITION BY product_id ORDER BY event_time, received_at, price
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_price,
         last_value(price) OVER (PARTITION BY product_id ORDER BY event_time, received_at, price
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_price
  FROM ({CLEAN_EVENTS_SQL}) WHERE event_time IS NOT NULL)
SELECT product_id, count(*) AS events, any_value(first_price) AS first_price, any_value(last_price) AS last_price,
       CAST(count_if(prev IS NOT NULL AND prev <> price) AS BIGINT) AS changes
FROM d GROUP BY 1 HAVING count_if(prev IS NOT NULL AND prev <> price) > 0
"""

BRAND_SWITCHING_SQL = f"""
WITH p AS (
  SELECT split_part(category_code, '.', 1) AS top_category, user_id, brand,
         lag(brand) OVER (PARTITION BY split_part(category_code, '.', 1), user_id
                          ORDER BY event_time, received_at, brand) AS prev
  FROM ({CLEAN_EVENTS_SQL}) WHERE event_type = 'purchase' AND event_time IS NOT NULL),
b AS (SELECT top_category, user_id, count(*) AS n, count(DISTINCT brand) AS brands,
             count_if(prev IS NOT NULL AND prev <> brand) AS changes
      FROM p GROUP BY 1, 2)
SELECT top_category, count(*) AS repeat_buyers, CAST(count_if(brands >= 2) AS BIGINT) AS switchers,
       CAST(count_if(brands >= 2) AS DOUBLE) / count(*) * 100 AS switch_rate, CAST(sum(changes) AS BIGINT) AS switches
FROM b WHERE n >= 2 GROUP BY 1
"""

LATE_ROW_IMPACT_SQL = f"""
WITH e AS (
  SELECT event_date, event_type = 'purchase' AS p,
         epoch_us(received_at) - epoch_us(event_time) >= 86400000000 AS late,
         CASE WHEN event_type = 'purchase' THEN {_CENTS} ELSE 0 END AS c
  FROM ({ENRICH_EVENTS_SQL}) WHERE event_date IS NOT NULL)
SELECT event_date, count(*) AS events, CAST(count_if(late) AS BIGINT) AS late_events,
       CAST(count_if(p) AS BIGINT) AS purchases, CAST(count_if(p AND late) AS BIGINT) AS late_purchases,
       CAST(sum(c) AS DOUBLE) / 100 AS revenue, CAST(sum(CASE WHEN late THEN c ELSE 0 END) AS DOUBLE) / 100 AS late_revenue,
       CASE WHEN sum(c) <> 0 THEN sum(CASE WHEN late THEN c ELSE 0 END) / sum(c) * 100 END AS late_revenue_pct
FROM e GROUP BY 1
"""

WEEKLY_CATEGORY_TREND_SQL = f"""
WITH w AS (
  SELECT split_part(category_code, '.', 1) AS top_category, CAST(date_trunc('week', event_date) AS DATE) AS week,
         count(*) AS purchases, sum({_CENTS}) AS c
  FROM {_PURCHASES} WHERE event_date IS NOT NULL GROUP BY 1, 2)
SELECT a.top_category, a.week, a.purchases, CAST(a.c AS DOUBLE) / 100 AS revenue,
       CAST(coalesce(b.c, 0) AS DOUBLE) / 100 AS prev_revenue,
       CASE WHEN coalesce(b.c, 0) <> 0 THEN (a.c - b.c) / b.c * 100 END AS revenue_change_pct
FROM w a LEFT JOIN w b ON b.top_category = a.top_category AND b.week = a.week - 7
"""

SALES_ANOMALIES_SQL = f"""
WITH s AS (SELECT brand, event_date, event_hour, count(*) AS n FROM ({ENRICH_EVENTS_SQL})
           WHERE event_type = 'purchase' AND event_date IS NOT NULL GROUP BY ALL),
g AS (SELECT b.brand, d.event_date, b.event_hour, coalesce(s.n, 0) AS sales
      FROM (SELECT DISTINCT brand, event_hour FROM s) b CROSS JOIN (SELECT DISTINCT event_date FROM s) d
      LEFT JOIN s ON s.brand = b.brand AND s.event_hour = b.event_hour AND s.event_date = d.event_date),
u AS (SELECT *, median(sales) OVER (PARTITION BY brand, event_hour) AS usual FROM g),
p AS (SELECT *, median(abs(sales - usual)) OVER (PARTITION BY brand, event_hour) AS spread FROM u)
SELECT brand, event_date, event_hour, sales, usual, spread, (sales - usual) / greatest(spread, 1) AS deviation,
       CAST(abs((sales - usual) / greatest(spread, 1)) >= 5 AS INTEGER) AS is_anomaly
FROM p WHERE sales > 0 OR usual > 0
"""
