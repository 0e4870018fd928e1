"""Reports about products: a catalogue drawn from the log, price positions and abandoned carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.prepare import CLEAN_EVENTS_SQL

ABANDONED_AFTER = 7 * C.MICROS_PER_DAY


def product_catalog(raw: DataFrame) -> DataFrame:
    """One row per product: its usual brand and category, last known price and last day seen.

    Single events often lack brand or category; the most frequent value fills
    the gap, the one that sorts first if several are equally frequent.
    """
    brand = F.nullif(F.btrim(F.lower("brand")), F.lit(""))
    priced = F.col("event_time").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    return raw.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.coalesce(F.mode(brand, True), F.lit("unknown")).alias("brand"),
        F.coalesce(F.mode(F.nullif("category_code", F.lit("")), True), F.lit("unknown")).alias("category_code"),
        F.max(F.when(priced, F.struct("event_time", "price")))["price"].alias("last_price"),
        C.utc_date(F.max("event_time")).alias("last_seen"))


def brand_price_position(clean: DataFrame) -> DataFrame:
    """Each brand's exact median sale price against its top-level category's, per month.

    Sales are first counted per price, so the medians work on few rows however
    many sales a brand has.
    """
    sales = clean.where((F.col("event_type") == "purchase") & F.col("event_time").isNotNull()) \
        .groupBy(F.trunc(C.utc_date("event_time"), "month").alias("month"), C.top_category("category_code").alias("top_category"),
                 "brand", "price").agg(F.count(F.lit(1)).alias("n"))
    median = F.percentile("price", 0.5, F.col("n"))
    brands = sales.groupBy("month", "top_category", "brand").agg(F.sum("n").alias("num_sales"), median.alias("brand_median"))
    categories = sales.groupBy("month", "top_category").agg(median.alias("category_median"))
    return brands.join(categories, ["month", "top_category"]).withColumn(
        "price_index", F.when(F.col("category_median") != 0, F.col("brand_median") / F.col("category_median")))


def abandoned_carts(clean: DataFrame, within: int = ABANDONED_AFTER) -> DataFrame:
    """User-product pairs carted per brand and week, and how many were not bought ``within`` that many microseconds.

    A cart row can only be followed by purchases of its own or the next period
    of that length, so pairs are split by period and no long history meets in
    one task.
    """
    at = F.unix_micros("event_time")
    period = F.floor(at / within)
    bought = F.col("event_type") == "purchase"
    steps = clean.where(F.col("event_type").isin("cart", "purchase") & F.col("event_time").isNotNull()).select(
        "user_id", "product_id", F.when(~bought, F.col("brand")).alias("brand"),
        F.when(~bought, F.trunc(C.utc_date("event_time"), "week")).alias("week"), at.alias("at"), bought.alias("bought"),
        F.explode(F.when(bought, F.array(period - 1, period)).otherwise(F.array(period))).alias("period")).distinct()
    following = Window.partitionBy("user_id", "product_id", "period").orderBy("at").rangeBetween(0, within)
    pairs = steps.withColumn("kept", F.max("bought").over(following)).where(~F.col("bought")) \
        .groupBy("brand", "week", "user_id", "product_id").agg(F.max("kept").alias("kept"))
    counts = pairs.groupBy("brand", "week").agg(F.count(F.lit(1)).alias("carted_pairs"), F.count_if(~F.col("kept")).alias("abandoned_pairs"))
    return counts.withColumn("abandonment_rate", F.col("abandoned_pairs") / F.col("carted_pairs") * 100)


# Reference SQL (DuckDB dialect).

PRODUCT_CATALOG_SQL = """
WITH e AS (SELECT *, nullif(trim(lower(brand), ' '), '') AS b, nullif(category_code, '') AS c FROM shop_events WHERE product_id IS NOT NULL),
b AS (SELECT product_id, b FROM e WHERE b IS NOT NULL GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, b) = 1),
c AS (SELECT product_id, c FROM e WHERE c IS NOT NULL GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, c) = 1),
p AS (SELECT product_id, price FROM e WHERE event_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, price DESC) = 1),
s AS (SELECT product_id, CAST(max(event_time) AT TIME ZONE 'UTC' AS DATE) AS last_seen FROM e GROUP BY 1)
SELECT product_id, coalesce(b, 'unknown') AS brand, coalesce(c, 'unknown') AS category_code, price AS last_price, last_seen
FROM s LEFT JOIN b USING (product_id) LEFT JOIN c USING (product_id) LEFT JOIN p USING (product_id)
"""

BRAND_PRICE_POSITION_SQL = f"""
WITH s AS (SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month, split_part(category_code, '.', 1) AS top_category, brand, price
           FROM ({CLEAN_EVENTS_SQL}) WHERE event_type = 'purchase' AND event_time IS NOT NULL),
c AS (SELECT month, top_category, median(price) AS category_median FROM s GROUP BY ALL)
SELECT month, top_category, brand, count(*) AS num_sales, median(price) AS brand_median, any_value(category_median) AS category_median,
       CASE WHEN any_value(category_median) <> 0 THEN median(price) / any_value(category_median) END AS price_index
FROM s JOIN c USING (month, top_category) GROUP BY month, top_category, brand
"""

ABANDONED_CARTS_SQL = f"""
WITH e AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE event_time IS NOT NULL),
p AS (SELECT brand, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week, user_id, product_id,
             bool_or(EXISTS (SELECT 1 FROM e b WHERE b.event_type = 'purchase' AND b.user_id = a.user_id AND b.product_id = a.product_id
                             AND b.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 168 HOUR)) AS kept
      FROM e a WHERE event_type = 'cart' GROUP BY ALL)
SELECT brand, week, count(*) AS carted_pairs, count(*) FILTER (NOT kept) AS abandoned_pairs,
       count(*) FILTER (NOT kept) / count(*) * 100 AS abandonment_rate FROM p GROUP BY ALL
"""
