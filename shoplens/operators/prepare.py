"""Cleaning, enrichment and data-quality audits of the event log.

``clean_events`` and ``enrich_events`` are the inputs of every other report.
Both are narrow (no shuffle) projections and filters that Catalyst folds into
the Parquet scan: the null filter on the required keys becomes a pushed
``IsNotNull`` filter and unused columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.schema import EVENT_COLUMNS

REQUIRED = ("user_id", "product_id", "event_type")
TEXT_DEFAULTS = {"brand": "unknown", "category_code": "unknown"}
PRICE_DEFAULT = 0.0


def is_complete(required=REQUIRED) -> Column:
    """True when every required field is present."""
    cond = None
    for name in required:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def drop_incomplete(raw: DataFrame, required=REQUIRED) -> DataFrame:
    """Drop rows that miss a user, a product or an event type."""
    return raw.where(is_complete(required))


def _price_missing(col: str = "price") -> Column:
    return F.col(col).isNull() | F.isnan(F.col(col))


def fill_defaults(df: DataFrame, text_defaults=TEXT_DEFAULTS, price_default: float = PRICE_DEFAULT) -> DataFrame:
    """Missing brand/category become 'unknown'; a missing or NaN price becomes 0.0.

    Empty strings, odd event types, zero and negative prices are kept as they are.
    """
    filled = {name: F.coalesce(F.col(name), F.lit(value)) for name, value in text_defaults.items()}
    filled["price"] = F.when(_price_missing(), F.lit(price_default)).otherwise(F.col("price"))
    return df.withColumns(filled)


def clean_events(raw: DataFrame) -> DataFrame:
    """The cleaned event log: complete rows with defaults filled, repeats kept."""
    return fill_defaults(drop_incomplete(raw))


def with_time_features(df: DataFrame, ts: str = "event_time") -> DataFrame:
    """Add UTC hour, date, weekday, weekend flag and daypart of ``ts``."""
    hour = C.utc_hour(ts)
    dow = C.utc_day_of_week(ts)
    return df.withColumns({
        "event_hour": hour,
        "event_date": C.utc_date(ts),
        "day_of_week": dow,
        "is_weekend": C.is_weekend(dow),
        "time_segment": C.daypart(hour),
    })


def enrich_events(clean: DataFrame) -> DataFrame:
    """Cleaned events plus time features and the price band."""
    return with_time_features(clean).withColumn("price_category", C.price_band("price"))


def prepared_events(raw: DataFrame) -> DataFrame:
    """Raw log -> cleaned and enriched events."""
    return enrich_events(clean_events(raw))


PURCHASE_COLUMNS = ["user_id", "product_id", "brand", "price", "price_category", "event_time", "event_date"]


def purchases(ev: DataFrame) -> DataFrame:
    """Rows whose event type is exactly 'purchase'."""
    return ev.where(F.col("event_type") == F.lit("purchase"))


def purchase_rows(ev: DataFrame) -> DataFrame:
    """Purchase events narrowed to the fields revenue and buyer reports use."""
    return purchases(ev).select(*PURCHASE_COLUMNS)


def row_audit(raw: DataFrame, required=REQUIRED) -> DataFrame:
    """Rows before and after the required-field filter, in one pass."""
    return (raw.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(is_complete(required)).alias("rows_out"))
            .withColumn("rows_dropped", F.col("rows_in") - F.col("rows_out")))


def null_default_audit(raw: DataFrame) -> DataFrame:
    """How many kept rows had brand, category_code or price filled in by cleaning."""
    kept = drop_incomplete(raw)
    counts = kept.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("brand").isNull()).alias("brand"),
        F.count_if(F.col("category_code").isNull()).alias("category_code"),
        F.count_if(_price_missing()).alias("price"),
    )
    long = counts.select(
        "kept",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("filled"))
            for name in ("brand", "category_code", "price")
        ])).alias("c"),
    )
    share = F.when(F.col("kept") > 0, F.col("c.filled") / F.col("kept") * 100).otherwise(F.lit(0.0))
    return long.select(F.col("c.column_name").alias("column_name"), F.col("c.filled").alias("filled"),
                       share.cast("double").alias("share_pct"))


def exact_duplicate_audit(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeats of the raw log per UTC event date.

    Rows are grouped on all columns (null equals null, NaN equals NaN), which
    hashes on every column at once, so one hot user or product does not pile
    up in a single task; partial aggregation collapses repeats before the
    shuffle.
    """
    groups = raw.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (groups.groupBy(C.utc_date("event_time").alias("event_date"))
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def late_arrival_audit(raw: DataFrame) -> DataFrame:
    """Rows per UTC event date and delay band between event time and receipt."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    band = (F.when(delay < C.MICROS_PER_HOUR, F.lit("on_time"))
            .when(delay < C.MICROS_PER_DAY, F.lit("late_hours"))
            .otherwise(F.lit("late_days")))
    return (raw.where(F.col("event_time").isNotNull())
            .groupBy(C.utc_date("event_time").alias("event_date"), band.alias("delay_band"))
            .agg(F.count(F.lit(1)).alias("rows")))


# Reference SQL (DuckDB dialect, input tables as views under their names).
# Times are converted to UTC wall-clock before hours, dates and weekdays.

CLEAN_EVENTS_SQL = """
SELECT event_time, event_type, product_id, category_id,
       coalesce(category_code, 'unknown') AS category_code,
       coalesce(brand, 'unknown') AS brand,
       CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END AS price,
       user_id, user_session, received_at
FROM shop_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL
"""

ENRICH_EVENTS_SQL = f"""
SELECT *,
       CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN event_hour BETWEEN 6 AND 11 THEN 'morning'
            WHEN event_hour BETWEEN 12 AND 17 THEN 'afternoon'
            WHEN event_hour BETWEEN 18 AND 22 THEN 'evening'
            ELSE 'night' END AS time_segment,
       CASE WHEN price < 50 THEN 'budget' WHEN price < 200 THEN 'mid-range' ELSE 'premium' END AS price_category
FROM (
  SELECT *,
         CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS event_hour,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date,
         CAST(dayofweek(timezone('UTC', event_time)) + 1 AS INTEGER) AS day_of_week
  FROM ({CLEAN_EVENTS_SQL})
)
"""

PURCHASE_ROWS_SQL = f"""
SELECT user_id, product_id, brand, price, price_category, event_time, event_date
FROM ({ENRICH_EVENTS_SQL}) WHERE event_type = 'purchase'
"""

ROW_AUDIT_SQL = """
SELECT count(*) AS rows_in,
       CAST(count_if(user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL) AS BIGINT) AS rows_out,
       count(*) - CAST(count_if(user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL) AS BIGINT)
         AS rows_dropped
FROM shop_events
"""

NULL_DEFAULT_AUDIT_SQL = """
WITH kept AS (
  SELECT * FROM shop_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL
), c AS (
  SELECT count(*) AS n,
         CAST(count_if(brand IS NULL) AS BIGINT) AS b,
         CAST(count_if(category_code IS NULL) AS BIGINT) AS cc,
         CAST(count_if(price IS NULL OR isnan(price)) AS BIGINT) AS p
  FROM kept
)
SELECT column_name, filled, CASE WHEN n > 0 THEN filled / n * 100 ELSE 0.0 END AS share_pct
FROM (SELECT 'brand' AS column_name, b AS filled, n FROM c
      UNION ALL SELECT 'category_code', cc, n FROM c
      UNION ALL SELECT 'price', p, n FROM c)
"""

EXACT_DUPLICATE_AUDIT_SQL = """
WITH g AS (
  SELECT event_time, count(*) AS copies
  FROM shop_events
  GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
           user_session, received_at
)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS repeated_rows
FROM g GROUP BY 1
"""

LATE_ARRIVAL_AUDIT_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       CASE WHEN epoch_us(received_at) - epoch_us(event_time) < 3600000000 THEN 'on_time'
            WHEN epoch_us(received_at) - epoch_us(event_time) < 86400000000 THEN 'late_hours'
            ELSE 'late_days' END AS delay_band,
       count(*) AS rows
FROM shop_events WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""
