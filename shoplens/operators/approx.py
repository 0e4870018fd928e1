"""Sketch-based and sampled estimates for quick looks at very large logs.

Each estimate is a single pass whose per-task state has a bounded size
(HyperLogLog sketches, a quantile summary, a frequent-items sketch) or a
Bernoulli sample, so cost stays flat however many rows one day, brand or
product holds.  Distinct counts use DataSketches HLL sketches: they stay
small while a group has few distinct values and merge across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.prepare import purchases

# log2 of the HLL sketch size: 2^14 buckets, a relative standard error near 0.8%.
HLL_LG_K = 14


def approx_distinct(col, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-null values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_products(ev: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact events and estimated distinct products per UTC day."""
    return (ev.where(F.col("event_date").isNotNull()).groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"), approx_distinct("product_id", lg_k).alias("products_est")))


def approx_daily_users(ev: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated daily active users and daily buyers."""
    buyer = F.when(F.col("event_type") == F.lit("purchase"), F.col("user_id"))
    return (ev.where(F.col("event_date").isNotNull()).groupBy("event_date")
            .agg(approx_distinct("user_id", lg_k).alias("users_est"),
                 approx_distinct(buyer, lg_k).alias("buyers_est")))


def approx_brand_price_quantiles(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact sales and approximate median and 90th-percentile sale price per brand.

    The returned quantiles are prices that occur among the brand's sales;
    their rank error is at most 1/accuracy of the brand's sales.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (purchases(ev).groupBy("brand").agg(F.count(F.lit(1)).alias("num_sales"), q.alias("_q"))
            .select("brand", "num_sales", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_top_brands(ev: DataFrame, k: int = 10, tracked: int = 10000) -> DataFrame:
    """The k most-sold brands by purchases from one frequent-items sketch pass.

    Each task keeps a sketch of at most ``tracked`` brands; the sketches are
    merged into one, so memory is bounded however many brands there are.
    """
    top = purchases(ev).agg(F.expr(f"approx_top_k(brand, {int(k)}, {int(tracked)})").alias("_top"))
    items = top.select(F.inline("_top")).toDF("brand", "sales_est")
    ranked = items.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("sales_est"), F.asc("brand"))))
    return ranked.select(F.col("rank").cast("int"), "brand", F.col("sales_est").cast("long"))


def sampled_funnel(ev: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """The funnel estimated from a Bernoulli sample of events, scaled up by 1/fraction."""
    sample = ev.sample(withReplacement=False, fraction=fraction, seed=seed)
    est = sample.agg(*[(C.type_count(t) / fraction).alias(f"{name}_est")
                       for t, name in (("view", "views"), ("cart", "carts"), ("purchase", "purchases"))])
    return est.select("views_est", "carts_est", "purchases_est",
                      C.guarded_pct("carts_est", "views_est").alias("view_to_cart"),
                      C.guarded_pct("purchases_est", "views_est").alias("conversion_rate"),
                      C.guarded_pct(F.col("carts_est") - F.col("purchases_est"), "carts_est").alias("cart_abandonment"))


def cart_to_purchase_lag(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Time from a shopper's first cart addition of a product to their first purchase of it, per top category.

    Over dated events.  A (user, product) pair counts when both happened and
    the first purchase is not before the first cart addition; its category
    is the top-level category of that first purchase.  ``pairs`` and
    ``mean_lag_sec`` are exact; the median and 90th percentile are
    approximate (values that occur, rank error at most 1/accuracy), so no
    category's pairs are ever gathered in one place.
    """
    dated = ev.where(F.col("event_time").isNotNull() & F.col("event_type").isin("cart", "purchase"))
    is_cart = F.col("event_type") == F.lit("cart")
    is_purchase = F.col("event_type") == F.lit("purchase")
    pairs = dated.groupBy("user_id", "product_id").agg(
        F.min(F.when(is_cart, F.col("event_time"))).alias("_cart"),
        F.min(F.when(is_purchase, F.col("event_time"))).alias("_purchase"),
        F.min_by(C.top_category("category_code"), F.when(is_purchase, F.col("event_time"))).alias("top_category"))
    lag = (F.unix_micros("_purchase") - F.unix_micros("_cart")) / 1_000_000
    bought = pairs.where(F.col("_cart").isNotNull() & F.col("_purchase").isNotNull()
                         & (F.col("_purchase") >= F.col("_cart"))).select("top_category", lag.alias("lag_sec"))
    q = F.percentile_approx("lag_sec", [0.5, 0.9], accuracy)
    return (bought.groupBy("top_category")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("lag_sec").alias("mean_lag_sec"), q.alias("_q"))
            .select("top_category", "pairs", "mean_lag_sec", F.col("_q")[0].alias("p50_lag_sec"),
                    F.col("_q")[1].alias("p90_lag_sec")))
