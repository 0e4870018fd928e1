"""Streaming versions of the ingest and the running reports.

Every job reads the event log with the file stream source, applies the
same ``clean_events`` rules as the batch reports, keeps its progress and
state in a checkpoint folder and writes through a sink that tolerates
replays, so stopping at any point and restarting from the checkpoint gives
the same final table: no row lost, none written twice.

* ``ingest_events``: cleaned rows appended through the file sink, whose
  commit log makes each micro-batch land exactly once.
* ``running_event_counts`` / ``running_brand_revenue``: stateful aggregates
  in complete mode; each micro-batch rewrites the small result table, so a
  replayed batch writes the same content again.
* ``hourly_funnel``: one-hour event-time windows with a two-hour watermark
  in append mode, so each window is written once when it closes; windows
  still open at the end are read from the checkpointed state.  Rows older
  than the watermark are dropped by Spark, so every row within two hours of
  the newest event seen is counted.
* ``dedupe_events``: each micro-batch writes its distinct rows that earlier
  batches have not stored, to a folder named after the batch.
* ``inactivity_sessions``: session windows, closed once rows seven days newer
  have come; open ones are read from the state like open hours.
* ``match_orders``: order lines joined to logged purchases within seconds,
  with a watermark on both sides.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from shoplens.functions import columns as C
from shoplens.operators.prepare import clean_events
from shoplens.schema import EVENT_COLUMNS, ORDER_LINES, SHOP_EVENTS
from shoplens.sources.tables import stream_source


def cleaned_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log at ``source`` read as a stream and cleaned row by row."""
    return clean_events(stream_source(spark, source, SHOP_EVENTS, max_files_per_trigger))


def _run(writer, checkpoint: str, path: str | None = None) -> None:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()


def ingest_events(spark: SparkSession, source: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append cleaned rows to ``out_dir/events``; returns that table."""
    stream = cleaned_stream(spark, source, max_files_per_trigger)
    _run(stream.writeStream.format("parquet").outputMode("append"), f"{out_dir}/_checkpoint/events",
         f"{out_dir}/events")
    return _read(spark, f"{out_dir}/events", SHOP_EVENTS)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table a job wrote at ``path``; empty (with ``schema``) if no micro-batch has run yet."""
    try:
        table = spark.read.schema(schema).parquet(path)
        table.schema
        return table
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _overwrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def running_event_counts(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned events per exact event type so far, kept in ``out_dir/event_counts``."""
    counts = cleaned_stream(spark, source, max_files_per_trigger).groupBy("event_type") \
        .agg(F.count(F.lit(1)).alias("events"))
    path = f"{out_dir}/event_counts"
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_table(path)),
         f"{out_dir}/_checkpoint/event_counts")
    return _read(spark, path, "event_type string, events bigint")


def running_brand_revenue(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase revenue and sales per brand so far; late rows count whenever they arrive."""
    sales = (cleaned_stream(spark, source, max_files_per_trigger).where(F.col("event_type") == F.lit("purchase"))
             .groupBy("brand").agg(F.sum(C.cents("price")).alias("_cents"), F.count(F.lit(1)).alias("num_sales")))
    path = f"{out_dir}/brand_revenue"
    _run(sales.writeStream.outputMode("complete").foreachBatch(_overwrite_table(path)),
         f"{out_dir}/_checkpoint/brand_revenue")
    table = _read(spark, path, "brand string, _cents bigint, num_sales bigint")
    return table.select("brand", C.money("_cents").alias("revenue"), "num_sales")


def hourly_funnel(spark: SparkSession, source: str, out_dir: str, lateness: str = "2 hours",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Views, carts and purchases per one-hour event-time window, closing windows after ``lateness``.

    Append mode emits each window once, when the watermark passes its end,
    through the file sink (exactly once across restarts).  Windows still
    open when the available input is exhausted are read from the query's
    checkpointed state with the state data source, so the returned table
    holds every window with counted rows: closed ones from the sink, open
    ones from state, never both.
    """
    stream = cleaned_stream(spark, source, max_files_per_trigger).where(F.col("event_time").isNotNull())
    windows = (stream.withWatermark("event_time", lateness)
               .groupBy(F.window("event_time", "1 hour").alias("w"))
               .agg(C.type_count("view").alias("views"), C.type_count("cart").alias("carts"),
                    C.type_count("purchase").alias("purchases"))
               .select(F.col("w.start").alias("window_start"), "views", "carts", "purchases"))
    checkpoint = f"{out_dir}/_checkpoint/hourly"
    _run(windows.writeStream.format("parquet").outputMode("append"), checkpoint, f"{out_dir}/hourly_closed")
    closed = _read(spark, f"{out_dir}/hourly_closed", HOURLY_SCHEMA)
    return closed.unionByName(open_windows(spark, checkpoint))


HOURLY_SCHEMA = "window_start timestamp, views bigint, carts bigint, purchases bigint"


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows held in the aggregation state of ``checkpoint`` (not yet closed by the watermark).

    The state value of each window is its three counts, in the order the
    aggregation declares them.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
        state.schema
    except (AnalysisException, SparkRuntimeException):  # no committed micro-batch yet
        return spark.createDataFrame([], HOURLY_SCHEMA)
    # The state value's fields are unnamed counts; a struct cast names them by position.
    counts = F.col("value").cast("struct<views:bigint,carts:bigint,purchases:bigint>")
    return state.select(F.col("key.window.start").alias("window_start"), counts.alias("c")) \
        .select("window_start", "c.views", "c.carts", "c.purchases")


def dedupe_events(spark: SparkSession, source: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned rows with exact re-deliveries removed, appended to ``out_dir/deduped``.

    Each micro-batch writes its distinct rows that no earlier batch stored,
    into a folder of its own.  A re-delivery carries its original's
    ``received_at``, so only the stored rows of the batch's days are read for
    the comparison.  They are read again for every batch of those days, so a
    backlog costs least as a single batch.  It needs no watermark: files may
    come in any order, and a row counts however late it is.  A replayed batch
    overwrites its own folder and compares with earlier ones only, so it gives
    the same result.
    """
    path = f"{out_dir}/deduped"

    def write(batch: DataFrame, batch_id: int) -> None:
        day = C.utc_date("received_at")
        days = [row.day for row in batch.select(day.alias("day")).distinct().collect()]  # one row per day
        stored = _read(batch.sparkSession, path, STORED_ROWS).where(
            (F.col("batch") < batch_id) & (F.col("day").isin([d for d in days if d]) | F.col("day").isNull()))
        # One grouping takes out copies inside the batch and stored rows alike, so each row is shuffled once at most.
        both = batch.select(*EVENT_COLUMNS, F.lit(False).alias("known")) \
            .union(stored.select(*EVENT_COLUMNS, F.lit(True).alias("known")))
        both.groupBy(*EVENT_COLUMNS).agg(F.bool_or("known").alias("known")).where(~F.col("known")).drop("known") \
            .withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")

    _run(cleaned_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write),
         f"{out_dir}/_checkpoint/dedupe")
    return _read(spark, path, STORED_ROWS).select(*EVENT_COLUMNS)


# A visit ends after this long without an event; exactly 30 minutes still belong to it.
VISIT_GAP = "30 minutes 1 microsecond"
LATE_BY = "7 days"
_VISIT_COUNTS = "visit_start timestamp, visit_end timestamp, events bigint, views bigint, carts bigint, purchases bigint"


def inactivity_sessions(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every user's visits, cut where no event came for 30 minutes, whatever session ids the log has.

    A visit stays in the stream's state, where later rows may extend it or join
    it to another, until rows seven days newer have come; then it is written
    once.  Visits still open when the input ends are read from the state.  Rows
    that come later than that may be left out.
    """
    stream = cleaned_stream(spark, source, max_files_per_trigger).where(F.col("event_time").isNotNull())
    visits = (stream.withWatermark("event_time", LATE_BY)
              .groupBy("user_id", F.session_window("event_time", VISIT_GAP).alias("w"))
              .agg(F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"), F.count(F.lit(1)).alias("events"),
                   C.type_count("view").alias("views"), C.type_count("cart").alias("carts"), C.type_count("purchase").alias("purchases"))
              .drop("w"))
    checkpoint = f"{out_dir}/_checkpoint/visits"
    _run(visits.writeStream.format("parquet").outputMode("append"), checkpoint, f"{out_dir}/visits_closed")
    closed = _read(spark, f"{out_dir}/visits_closed", f"user_id bigint, {_VISIT_COUNTS}")
    return closed.unionByName(_open_visits(spark, checkpoint))


def _open_visits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Visits held in the state of ``checkpoint``; the fields of a state value come in the order of the aggregates."""
    try:
        state = spark.read.format("statestore").load(checkpoint)
        state.schema
    except (AnalysisException, SparkRuntimeException):  # no committed micro-batch yet
        return spark.createDataFrame([], f"user_id bigint, {_VISIT_COUNTS}")
    fields = "user_id:bigint,w:struct<start:timestamp,end:timestamp>," + _VISIT_COUNTS.replace(", ", ",").replace(" ", ":")
    return state.select(F.col("value").cast(f"struct<{fields}>").alias("v")).select("v.*").drop("w")


MATCH_WITHIN = "10 seconds"


def match_orders(spark: SparkSession, events: str, lines: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines confirmed by a logged purchase, both read as streams: one row per line and time of a matching purchase.

    User, session and product agree and the times lie at most ten seconds
    apart.  Each side is kept only as long as the other may still bring a match:
    purchases may be logged up to seven days late, order lines arrive in order.
    The slower stream sets the pace, so neither side's speed changes the result.
    Rows delivered again match again; the table returned has each match once.
    """
    bought = cleaned_stream(spark, events, max_files_per_trigger).where((F.col("event_type") == "purchase") & F.col("event_time").isNotNull()) \
        .select("event_time", *[F.col(name).alias(f"_{name}") for name in MATCH_KEY]).withWatermark("event_time", LATE_BY)
    ordered = stream_source(spark, lines, ORDER_LINES, max_files_per_trigger) \
        .select("order_id", "line_no", "purchased_at", *MATCH_KEY).withWatermark("purchased_at", "0 seconds")
    near = F.expr(f"event_time BETWEEN purchased_at - INTERVAL {MATCH_WITHIN} AND purchased_at + INTERVAL {MATCH_WITHIN}")
    for name in MATCH_KEY:
        near = near & (F.col(name) == F.col(f"_{name}"))
    matches = ordered.join(bought, near).select("order_id", "line_no", "event_time", "purchased_at", *MATCH_KEY)
    _run(matches.writeStream.format("parquet").outputMode("append"), f"{out_dir}/_checkpoint/matches", f"{out_dir}/matches")
    return _read(spark, f"{out_dir}/matches", MATCHES).dropDuplicates(["order_id", "line_no", "event_time"])


MATCH_KEY = ["user_id", "user_session", "product_id"]
MATCHES = "order_id bigint, line_no bigint, event_time timestamp, purchased_at timestamp, user_id bigint, user_session string, product_id bigint"


STORED_ROWS = StructType([*SHOP_EVENTS, StructField("batch", LongType()), StructField("day", DateType())])
