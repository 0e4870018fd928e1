"""Products to show each shopper, learned from what similar shoppers did."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How much one event of each kind says about a shopper's interest; other kinds say nothing.
INTEREST = {"view": 1.0, "cart": 3.0, "purchase": 5.0}


def interest(clean: DataFrame) -> DataFrame:
    """``user_id, product_id, interest``: weighted events on a log scale, so that a crawler's thousands of views count little more."""
    weight = F.coalesce(*[F.when(F.col("event_type") == kind, F.lit(value)) for kind, value in INTEREST.items()])
    return clean.withColumn("_weight", weight).where(F.col("_weight").isNotNull()).groupBy("user_id", "product_id") \
        .agg(F.log1p(F.sum("_weight")).cast("float").alias("interest"))


def recommendations(clean: DataFrame, k: int = 10, rank: int = 4, iterations: int = 8, seed: int = 42) -> DataFrame:
    """The ``k`` products that suit each shopper best: ``user_id, rank, product_id, score``.

    Alternating least squares on implicit feedback.  Few factors and strong
    regularisation let a product's popularity decide where a shopper's taste is
    not clear.  The model compares blocks of shoppers with blocks of products,
    so the work grows with the product of both numbers.  Products that a shopper
    already knows may be among them, as shoppers come back to them.  Every
    shopper with a view, cart or purchase gets ``k`` products, or all if the log
    has fewer.  Ids must fit 32 bits.
    """
    seen = interest(clean)
    if seen.isEmpty():
        return clean.sparkSession.createDataFrame([], "user_id long, rank int, product_id long, score double")
    model = ALS(userCol="user_id", itemCol="product_id", ratingCol="interest", implicitPrefs=True, alpha=1.0,
                regParam=1.0, rank=rank, maxIter=iterations, seed=seed).fit(seen)
    best = model.recommendForAllUsers(k).select("user_id", F.posexplode("recommendations").alias("_at", "_best"))
    return best.select(F.col("user_id").cast("long"), (F.col("_at") + 1).alias("rank"),
                       F.col("_best.product_id").cast("long").alias("product_id"), F.col("_best.rating").cast("double").alias("score"))
