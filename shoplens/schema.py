"""Declared schemas of the input tables, so reads never infer types."""

from pyspark.sql import types as T

SHOP_EVENTS = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

EVENT_COLUMNS = [f.name for f in SHOP_EVENTS.fields]

EVENT_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

HOLDOUT_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model_run", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("purchased", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("purchased_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
])

# Fields of one landed CSV line, in header order, with the type each is parsed to.
CSV_FIELDS = [
    ("event_time", T.TimestampType()),
    ("event_type", T.StringType()),
    ("product_id", T.LongType()),
    ("category_id", T.LongType()),
    ("category_code", T.StringType()),
    ("brand", T.StringType()),
    ("price", T.DoubleType()),
    ("user_id", T.LongType()),
    ("user_session", T.StringType()),
]
CSV_HEADER = ",".join(name for name, _ in CSV_FIELDS)
