"""The order system's lines: baskets, and how they agree with the purchases in the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.prepare import CLEAN_EVENTS_SQL

# Products of one order that are paired in one task; larger orders are cut into parts of about this size.
PART_PRODUCTS = 200
_WAYS = 64

PURCHASE_KEY = ["user_id", "user_session", "product_id", "purchased_at"]


def order_baskets(lines: DataFrame) -> DataFrame:
    """Lines, distinct products, units and value of every order.

    Lines delivered again count once.  A missing quantity counts as one unit,
    a missing price as nothing.
    """
    units = F.coalesce("quantity", F.lit(1))
    price = F.when(F.isnan("unit_price"), 0.0).otherwise(F.coalesce("unit_price", F.lit(0.0)))
    return lines.dropDuplicates(["order_id", "line_no"]).groupBy("order_id").agg(
        C.utc_date(F.min("purchased_at")).alias("order_date"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"), F.sum(units).alias("units"),
        C.money(F.sum(units * C.cents(price))).alias("value"))


def matched_purchases(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Every logged purchase and every order line once, with ``is_line`` and whether the other side has it (``matched``).

    Both agree on user, session, product and time; a missing value agrees with
    nothing.  Both sides are stacked and compared within their key, which takes
    one shuffle and never multiplies rows.
    """
    logged = clean.where(F.col("event_type") == "purchase") \
        .select("user_id", "user_session", "product_id", F.col("event_time").alias("purchased_at")).distinct()
    both = logged.withColumn("is_line", F.lit(False)).unionByName(
        lines.dropDuplicates(["order_id", "line_no"]).withColumn("is_line", F.lit(True)), allowMissingColumns=True)
    same = Window.partitionBy(*PURCHASE_KEY)
    known = F.lit(True)
    for name in PURCHASE_KEY:
        known = known & F.col(name).isNotNull()
    return both.withColumn("matched", known & (F.min("is_line").over(same) != F.max("is_line").over(same)))


def reconciliation(matched: DataFrame) -> DataFrame:
    """Purchases and order lines per day, and how many of each the other side has."""
    line, found = F.col("is_line"), F.col("matched")
    return matched.groupBy(C.utc_date("purchased_at").alias("event_date")).agg(
        F.count_if(~line).alias("purchases"), F.count_if(~line & found).alias("purchases_matched"),
        F.count_if(line).alias("lines"), F.count_if(line & found).alias("lines_matched"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of different products found in the same order, and their lift over chance.

    An order's products are cut into parts, and each two parts meet under a key
    of their own, so the pairs of a very large order are made by many tasks.
    """
    items = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    way = F.pmod(F.xxhash64("product_id"), F.lit(_WAYS))
    # Only orders of several parts are looked up, under several keys each, as one of them may hold much of the table.
    large = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PART_PRODUCTS) \
        .select("order_id", F.ceil(F.col("n") / PART_PRODUCTS).cast("int").alias("_parts"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_WAYS - 1).cast("long"))).alias("_way"))
    cut = items.withColumn("_way", way).join(large, ["order_id", "_way"], "left") \
        .withColumn("_parts", F.coalesce("_parts", F.lit(1))) \
        .withColumn("_part", F.pmod(F.xxhash64("product_id", F.lit(1)), "_parts").cast("int"))
    met = cut.select("order_id", "product_id", "_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other"))
    first, second = F.least("_part", "_other"), F.greatest("_part", "_other")
    parts = met.groupBy("order_id", first.alias("_first"), second.alias("_second")).agg(
        F.collect_list(F.when(F.col("_part") == first, F.col("product_id"))).alias("a"),
        F.collect_list(F.when(F.col("_part") == second, F.col("product_id"))).alias("b"))
    within = F.col("_first") == F.col("_second")
    # Within one part both lists are the same, so each pair would come twice.
    pairs = parts.select("_first", "_second", "b", F.explode("a").alias("_a")).select("_a", within.alias("_within"), F.explode("b").alias("_b")) \
        .where(~F.col("_within") | (F.col("_a") < F.col("_b")))
    together = pairs.groupBy(F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b")) \
        .agg(F.count(F.lit(1)).alias("orders_together"))
    bought = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    orders = lines.select(F.count_distinct("order_id")).scalar()
    return together.join(bought.toDF("product_a", "orders_a"), "product_a").join(bought.toDF("product_b", "orders_b"), "product_b") \
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def price_at_order(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order line with the product's last price logged before the purchase, and the gap to the price charged.

    Lines and logged prices are stacked and run through in order of time within
    a product's hour, which keeps popular products from piling up in one task.
    What was known before the hour comes from a table of hourly last prices.
    """
    lines = lines.dropDuplicates(["order_id", "line_no"])
    known = raw.where(F.col("event_time").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")) \
        .groupBy("product_id", F.col("event_time").alias("_at")).agg(F.max("price").alias("price"))
    hour = F.date_trunc("hour", "_at")
    logged = known.select("product_id", "_at", hour.alias("_hour"), F.struct(F.col("_at").alias("at"), "price").alias("_logged"))
    charged = lines.select("product_id", F.col("purchased_at").alias("_at"), "order_id", "line_no", "unit_price") \
        .withColumn("_hour", hour)
    # At equal times the line comes first: only earlier prices count.
    so_far = Window.partitionBy("product_id", "_hour").orderBy("_at", F.col("_logged").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stacked = logged.unionByName(charged, allowMissingColumns=True)
    in_hour = stacked.withColumn("_last", F.last("_logged", ignorenulls=True).over(so_far)).where(F.col("order_id").isNotNull())
    hours = stacked.groupBy("product_id", "_hour").agg(F.max("_logged").alias("_final"))
    earlier = Window.partitionBy("product_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("product_id", "_hour", F.last("_final", ignorenulls=True).over(earlier).alias("_earlier"))
    price = F.coalesce("_last", "_earlier")
    # Dealt by both keys, or the join would deal the lines by product alone, as the window does.
    return in_hour.join(before.repartition("product_id", "_hour"), ["product_id", "_hour"]).select(
        "order_id", "line_no", "product_id", "unit_price", price["at"].alias("logged_at"), price["price"].alias("logged_price"),
        F.when(~F.isnan("unit_price"), F.col("unit_price") - price["price"]).alias("price_gap"))


# Reference SQL (DuckDB dialect).

_LINES = "SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_no) = 1"

ORDER_BASKETS_SQL = f"""
SELECT order_id, CAST(min(purchased_at) AT TIME ZONE 'UTC' AS DATE) AS order_date, count(*) AS lines, count(DISTINCT product_id) AS products,
       CAST(sum(coalesce(quantity, 1)) AS BIGINT) AS units,
       sum(coalesce(quantity, 1) * CASE WHEN unit_price IS NULL OR isnan(unit_price) THEN 0.0 ELSE unit_price END) AS value
FROM ({_LINES}) GROUP BY 1
"""

ORDER_EVENT_RECONCILIATION_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, user_session, product_id, event_time AS t FROM ({CLEAN_EVENTS_SQL}) WHERE event_type = 'purchase'),
l AS (SELECT user_id, user_session, product_id, purchased_at AS t FROM ({_LINES})),
sides AS (
  SELECT t, 1 AS p, CAST((user_id, user_session, product_id, t) IN (SELECT (user_id, user_session, product_id, t) FROM l WHERE user_session IS NOT NULL)
                         AND user_session IS NOT NULL AND t IS NOT NULL AS INT) AS pm, 0 AS l, 0 AS lm FROM p
  UNION ALL
  SELECT t, 0, 0, 1, CAST((user_id, user_session, product_id, t) IN (SELECT (user_id, user_session, product_id, t) FROM p WHERE user_session IS NOT NULL AND t IS NOT NULL)
                          AND user_session IS NOT NULL AND user_id IS NOT NULL AS INT) FROM l)
SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS event_date, CAST(sum(p) AS BIGINT) AS purchases, CAST(coalesce(sum(pm), 0) AS BIGINT) AS purchases_matched,
       CAST(sum(l) AS BIGINT) AS lines, CAST(coalesce(sum(lm), 0) AS BIGINT) AS lines_matched FROM sides GROUP BY 1
"""

BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM i GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_lines) / (CAST(any_value(na.orders) AS DOUBLE) * any_value(nb.orders)) AS lift
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id GROUP BY 1, 2
"""

PRICE_AT_ORDER_SQL = f"""
WITH p AS (SELECT product_id, event_time, max(price) AS price FROM shop_events
           WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY 1, 2)
SELECT l.order_id, l.line_no, l.product_id, l.unit_price, p.event_time AS logged_at, p.price AS logged_price,
       CASE WHEN NOT isnan(l.unit_price) THEN l.unit_price - p.price END AS price_gap
FROM ({_LINES}) l ASOF LEFT JOIN p ON l.product_id = p.product_id AND l.purchased_at > p.event_time
"""
