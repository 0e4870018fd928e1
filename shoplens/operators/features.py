"""Per-user (or per-user-day) behaviour profiles, model inputs and the user split.

A profile is one aggregation keyed by user.  Its only distinct count
(products) is planned by Spark as an aggregate on (user, product) before the
aggregate on user, so a hyperactive account such as a crawler is spread over
many tasks rather than landing whole in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.prepare import CLEAN_EVENTS_SQL, ENRICH_EVENTS_SQL

# The nine model inputs, in vector order.
FEATURE_COLUMNS = ["total_events", "unique_products", "view_count", "cart_count", "weekend_activity",
                   "avg_price", "max_price", "engagement_score", "cart_rate"]

PROFILE_COLUMNS = ["total_events", "unique_products", "view_count", "cart_count", "weekend_activity",
                   "avg_price", "max_price", "purchase_count", "engagement_score", "cart_rate", "purchased"]


def _is(t: str) -> Column:
    return F.col("event_type") == F.lit(t)


def behaviour_profile(ev: DataFrame, keys=("user_id",), inputs: Column | None = None) -> DataFrame:
    """Activity counts, prices, engagement and the purchase label per key.

    ``inputs`` optionally restricts the rows the features are computed from
    (for example, to keep purchase rows out of the model inputs); the label
    ``purchased`` always looks at every row.  A key with no input rows gets
    zero features.  Prices cover all of a key's events, not only purchases.
    """
    keep = F.lit(True) if inputs is None else inputs
    cents = F.when(keep, C.cents("price"))
    agg = ev.groupBy(*keys).agg(
        F.count_if(keep).alias("total_events"),
        F.count_distinct(F.when(keep, F.col("product_id"))).alias("unique_products"),
        F.count_if(keep & _is("view")).alias("view_count"),
        F.count_if(keep & _is("cart")).alias("cart_count"),
        F.count_if(keep & (F.col("is_weekend") == 1)).alias("weekend_activity"),
        F.sum(cents).alias("_cents"),
        F.max(F.when(keep, F.col("price"))).alias("_max_price"),
        F.count_if(keep & _is("purchase")).alias("purchase_count"),
        F.count_if(_is("purchase")).alias("_all_purchases"),
    )
    avg_price = F.coalesce(C.money("_cents") / F.col("total_events"), F.lit(0.0))
    return agg.select(
        *keys, "total_events", "unique_products", "view_count", "cart_count", "weekend_activity",
        avg_price.alias("avg_price"), F.coalesce("_max_price", F.lit(0.0)).alias("max_price"), "purchase_count",
        C.engagement("view_count", "cart_count").alias("engagement_score"),
        (F.col("cart_count") / (F.col("view_count") + 1)).alias("cart_rate"),
        C.buyer_label("_all_purchases").alias("purchased"),
    )


def user_features(ev: DataFrame) -> DataFrame:
    """One behaviour profile per user.

    The inputs include purchase rows, so ``total_events`` minus views and
    carts reveals ``purchase_count`` and the label leaks into the features;
    this is the default being reproduced.  See ``no_leak_features``.
    """
    return behaviour_profile(ev)


def user_day_features(ev: DataFrame) -> DataFrame:
    """The behaviour profile per user and UTC calendar day (undated rows left out)."""
    return behaviour_profile(ev.where(F.col("event_date").isNotNull()), keys=("user_id", "event_date"))


def no_leak_features(ev: DataFrame) -> DataFrame:
    """Profiles from browsing rows only: purchase rows feed the label, never the inputs."""
    return behaviour_profile(ev, inputs=~_is("purchase"))


def feature_array(cols=FEATURE_COLUMNS) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def feature_vectors(ev: DataFrame) -> DataFrame:
    """The nine model inputs per user as an array of doubles, with the label."""
    return user_features(ev).select("user_id", feature_array().alias("features"), "purchased")


def with_split(df: DataFrame, train_pct: int = 80, folds: int = 3, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``fold`` from a stable hash of user_id.

    Membership depends on the user id alone, never on partitioning or on
    other users, so all of a user's rows fall on one side and reruns agree.
    """
    h = C.split_hash("user_id", seed)
    train = F.pmod(h, F.lit(100)) < train_pct
    return df.withColumns({
        "split": F.when(train, F.lit("train")).otherwise(F.lit("test")),
        "fold": F.when(train, F.pmod(F.floor(h / 100), F.lit(folds))).cast("int"),
    })


def train_test_split(ev: DataFrame, train_pct: int = 80, folds: int = 3, seed: int = 42) -> DataFrame:
    """Every user with their side of the 80/20 split and, for training users, a CV fold."""
    users = ev.select("user_id").distinct()
    return with_split(users, train_pct, folds, seed).select("user_id", "split", "fold")


# Reference SQL (DuckDB dialect).


def _profile_sql(keys: str, where: str = "TRUE") -> str:
    return f"""
SELECT {keys}, total_events, unique_products, view_count, cart_count, weekend_activity,
       CAST(cents AS DOUBLE) / 100 / total_events AS avg_price, max_price, purchase_count,
       view_count + 2 * cart_count AS engagement_score, CAST(cart_count AS DOUBLE) / (view_count + 1) AS cart_rate,
       CAST(purchase_count > 0 AS INTEGER) AS purchased
FROM (SELECT {keys}, count(*) AS total_events, count(DISTINCT product_id) AS unique_products,
             CAST(count_if(event_type = 'view') AS BIGINT) AS view_count,
             CAST(count_if(event_type = 'cart') AS BIGINT) AS cart_count,
             CAST(count_if(is_weekend = 1) AS BIGINT) AS weekend_activity,
             sum(CAST(round(price * 100) AS BIGINT)) AS cents, max(price) AS max_price,
             CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchase_count
      FROM ({ENRICH_EVENTS_SQL}) WHERE {where} GROUP BY {keys})
"""


USER_FEATURES_SQL = _profile_sql("user_id")

USER_DAY_FEATURES_SQL = _profile_sql("user_id, event_date", "event_date IS NOT NULL")

FEATURE_VECTORS_SQL = f"""
SELECT user_id,
       [CAST(total_events AS DOUBLE), unique_products, view_count, cart_count, weekend_activity, avg_price, max_price,
        engagement_score, cart_rate] AS features,
       purchased
FROM ({USER_FEATURES_SQL})
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT user_id, CASE WHEN h % 100 < 80 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN h % 100 < 80 THEN CAST((h // 100) % 3 AS INTEGER) END AS fold
FROM (SELECT user_id, CAST('0x' || substr(md5('42:' || user_id), 1, 8) AS UBIGINT) AS h
      FROM (SELECT DISTINCT user_id FROM ({CLEAN_EVENTS_SQL})))
"""
