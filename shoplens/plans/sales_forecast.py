"""Forecast of the daily sales of every top-level category for seven days, to plan stock.

A category is expected to sell its mean of the last weeks, times a factor for
the day of the week that all categories share.  Days without sales count, from
the first day that the log covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.operators.prepare import prepared_events, purchases
from shoplens.operators.rfm import anchor_date
from shoplens.session import new_run_dir
from shoplens.sources.tables import shop_events_in

WEEK = 7
LEARNED_DAYS = 8 * WEEK
# Days of average sales that each weekday's own are mixed with, so that few sales do not make a pattern.
STEADY_DAYS = 8


def daily_sales(ev: DataFrame) -> DataFrame:
    """``top_category, event_date, sales`` for every category and date with a dated purchase."""
    return purchases(ev).where(F.col("event_date").isNotNull()) \
        .groupBy(C.top_category("category_code").alias("top_category"), "event_date").agg(F.count(F.lit(1)).alias("sales"))


def weekday_factors(recent: DataFrame, start: dt.date) -> DataFrame:
    """``weekday, factor``: sales on each day of the week against the mean day, between the first date of ``recent`` and ``start``."""
    covered = recent.agg(F.min("event_date").alias("first")) \
        .select(F.explode(F.sequence("first", F.date_sub(F.lit(start), 1))).alias("event_date"))
    by_weekday = covered.join(recent.groupBy("event_date").agg(F.sum("sales").alias("sales")), "event_date", "left") \
        .groupBy(F.dayofweek("event_date").alias("weekday")).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    totals = by_weekday.agg(F.sum("sales") / F.sum("n")).scalar()
    return by_weekday.select("weekday", ((F.col("sales") / totals + STEADY_DAYS) / (F.col("n") + STEADY_DAYS)).alias("factor"))


def expected_sales(daily: DataFrame, categories: DataFrame, start: dt.date) -> DataFrame:
    """``top_category, event_date, forecast`` of ``categories`` for the seven days from ``start``, learned from the dates before it.

    A category that is new within the weeks learned from is averaged over the
    days since its first sale, a week at least.
    """
    past = daily.where(F.col("event_date") < F.lit(start))
    recent = past.where(F.col("event_date") >= F.lit(start - dt.timedelta(days=LEARNED_DAYS)))
    covered = recent.agg(F.datediff(F.lit(start), F.min("event_date"))).scalar()
    known = F.greatest(F.least(covered, F.datediff(F.lit(start), "first")), F.lit(WEEK))
    level = past.groupBy("top_category").agg(F.min("event_date").alias("first")) \
        .join(recent.groupBy("top_category").agg(F.sum("sales").alias("sales")), "top_category") \
        .select("top_category", (F.col("sales") / known).alias("level"))
    days = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=WEEK - 1))))
    return categories.join(level, "top_category", "left").select("top_category", "level", days.alias("event_date")) \
        .withColumn("weekday", F.dayofweek("event_date")).join(weekday_factors(recent, start), "weekday", "left") \
        .select("top_category", "event_date", (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast"))


def forecast_sales(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write ``forecast`` for the seven days from the log's last date on; return the test on the seven days before it.

    The last date may be incomplete, so it is neither tested nor learned from.
    Both cover the categories that had sold before the tested days.  A log
    without dated events gives no rows.  ``out_dir`` must be new.
    """
    spark = raw.sparkSession
    ev = prepared_events(raw)
    last = anchor_date(ev).first()[0] or dt.date(1970, 1, 1)
    daily_sales(ev).write.parquet(f"{out_dir}/daily")  # a row per category and date, read several times below
    daily = spark.read.parquet(f"{out_dir}/daily")
    tested_from = last - dt.timedelta(days=WEEK)
    categories = daily.where(F.col("event_date") < F.lit(tested_from)).select("top_category").distinct()
    expected_sales(daily, categories, last).write.parquet(f"{out_dir}/forecast")
    return expected_sales(daily, categories, tested_from).join(daily, ["top_category", "event_date"], "left") \
        .select("top_category", "event_date", F.coalesce("sales", F.lit(0)).alias("sales"), "forecast")


def sales_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the sales of the log in ``folder``; every run writes to a new folder under the job's."""
    return forecast_sales(shop_events_in(spark, folder), new_run_dir(spark, "sales_forecast", folder))
