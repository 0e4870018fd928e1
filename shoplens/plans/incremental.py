"""A per-buyer purchase summary kept current as the event log grows.

Purchases are totalled per event date and buyer (undated ones are a date of
their own).  The batch log records how many purchases each date's totals cover.
A run counts the log's purchases per date, totals the dates whose count
differs again, and adds them as a new version; the buyer table sums each
date's newest totals.  Late and undated purchases therefore count whenever
they arrive, and a run that finds nothing new changes nothing.

The log entry is written after the totals it describes, so a version without
an entry does not count and a rerun rewrites it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.prepare import CLEAN_EVENTS_SQL, clean_events, purchases
from shoplens.session import job_dir
from shoplens.sources.tables import shop_events_in

UNDATED = "undated"
_LOG = "batch string, purchases bigint, v int"
_TOTALS = "batch string, user_id bigint, last_purchase_date date, frequency bigint, _cents bigint, v int"


def batch_key() -> F.Column:
    """The batch of an event: its UTC date as text, or 'undated'."""
    return F.coalesce(C.utc_date("event_time").cast("string"), F.lit(UNDATED))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        table = spark.read.schema(schema).parquet(path)
        table.schema
        return table
    except AnalysisException:  # nothing merged yet
        return spark.createDataFrame([], schema)


def newest_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch, v, purchases``: the version that holds each date's current totals, one row per date."""
    return _read(spark, f"{out_dir}/log", _LOG).groupBy("batch") \
        .agg(F.max("v").alias("v"), F.max_by("purchases", "v").alias("purchases"))


def buyer_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Last purchase date, number of purchases and money spent of every buyer."""
    newest = newest_batches(spark, out_dir).select("batch", "v")
    current = _read(spark, f"{out_dir}/totals", _TOTALS).join(F.broadcast(newest), ["batch", "v"])
    return current.groupBy("user_id").agg(
        F.max("last_purchase_date").alias("last_purchase_date"), F.sum("frequency").alias("frequency"),
        C.money(F.sum("_cents")).alias("monetary"))


def merge_new_batches(raw: DataFrame, out_dir: str) -> int:
    """Total the dates whose purchases changed since the last run; returns the committed version.

    ``raw`` is the whole event log, which only grows: a date is recognised as
    changed by its number of purchases.
    """
    spark = raw.sparkSession
    version = _read(spark, f"{out_dir}/log", _LOG).agg(F.max("v")).first()[0] or 0
    bought = purchases(clean_events(raw)).withColumn("batch", batch_key())
    known = newest_batches(spark, out_dir).select("batch", "purchases")
    counts = bought.groupBy("batch").agg(F.count(F.lit(1)).alias("purchases"))
    changed = [row.batch for row in counts.join(F.broadcast(known), ["batch", "purchases"], "left_anti").collect()]  # dates
    if not changed:
        return version
    nxt = version + 1
    totals = f"{out_dir}/totals/v={nxt}"
    bought.where(F.col("batch").isin(changed)).groupBy("batch", "user_id").agg(
        F.max(C.utc_date("event_time")).alias("last_purchase_date"), F.count(F.lit(1)).alias("frequency"),
        F.sum(C.cents("price")).alias("_cents")).write.mode("overwrite").parquet(totals)
    # Counted from what was written, so the log entry fits the totals even if events arrived in between.
    spark.read.parquet(totals).groupBy("batch").agg(F.sum("frequency").alias("purchases")) \
        .write.mode("overwrite").parquet(f"{out_dir}/log/v={nxt}")
    return nxt


def rfm_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the buyer table up to date with the log and return it."""
    out = job_dir(spark, "rfm_incremental_merge", folder)
    merge_new_batches(shop_events_in(spark, folder), out)
    return buyer_table(spark, out)


# Reference SQL (DuckDB dialect): the merged table equals a full recomputation.

RFM_INCREMENTAL_MERGE_SQL = f"""
SELECT user_id, max(CAST(timezone('UTC', event_time) AS DATE)) AS last_purchase_date, count(*) AS frequency,
       CAST(sum(CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / 100 AS monetary
FROM ({CLEAN_EVENTS_SQL}) WHERE event_type = 'purchase' GROUP BY 1
"""
