"""Jobs that write report tables: the export, the full report job and date partitions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import features as FT
from shoplens.operators import funnel as FN
from shoplens.operators import prepare as P
from shoplens.operators import revenue as RV
from shoplens.operators import rfm as R
from shoplens.plans.model_job import run_model_job
from shoplens.session import job_dir
from shoplens.sources.reports import read_report, write_report, write_reports
from shoplens.sources.tables import shop_events_in

# --- report export -----------------------------------------------------------


def export_reports(raw: DataFrame, folder: str) -> DataFrame:
    """Write the funnel, brand sales and segment profile into ``folder`` and read them back."""
    ev = P.prepared_events(raw)
    reports = {"funnel": FN.funnel(ev), "brand_sales": RV.brand_sales(ev),
               "segment_profile": R.segment_profile(R.rfm_segments(ev))}
    return write_reports(reports, folder)


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write funnel, brand sales and segment profile to one subfolder each and list what reads back."""
    return export_reports(shop_events_in(spark, folder), job_dir(spark, "report_export", folder))


# --- the full report job -------------------------------------------------------

REPORT_JOB_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


def run_report_job(raw: DataFrame, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Clean the log, write every report table and the propensity model outputs.

    Every report reads just the columns it needs from the log.  The
    report writes and the model job are independent Spark jobs, submitted
    together from a small thread pool so the cluster works on them side by
    side.  Any failing step raises, so the job never reports partial
    success; every table is written in overwrite mode, so a rerun replaces
    earlier output.  Returns one row per report with the row count read back.
    """
    spark = raw.sparkSession
    ev = P.prepared_events(raw)
    segments = R.rfm_segments(ev).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {
            "row_audit": P.row_audit(raw),
            "event_counts": FN.event_counts(ev),
            "funnel": FN.funnel(ev),
            "daypart_series": FN.daypart_series(ev),
            "top_brands": RV.top_brands(ev),
            "price_band_revenue": RV.price_band_revenue(ev),
            "rfm_segments": segments,
            "segment_profile": R.segment_profile(segments),
            "event_totals": FN.event_totals(ev),
            "user_features": FT.user_features(ev),
        }
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            model = pool.submit(run_model_job, raw, f"{out_dir}/_model", ev)
            writes = [pool.submit(write_report, df, out_dir, name) for name, df in tables.items()]
            for w in writes:
                w.result()
            model_paths = model.result()
        for name in ("cv_results", "propensity_scores", "feature_importance"):
            write_report(spark.read.parquet(model_paths[name]), out_dir, name)
        write_report(spark.read.parquet(model_paths["model_card"]), out_dir, "propensity_model_job")
    finally:
        segments.unpersist()
    names = list(tables) + ["cv_results", "propensity_scores", "feature_importance", "propensity_model_job"]
    counts = [(name, read_report(spark, out_dir, name).count()) for name in names]
    return spark.createDataFrame(counts, REPORT_JOB_SCHEMA)


def shopper_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end job: clean, write every report table, tune and score the model; list the tables."""
    return run_report_job(shop_events_in(spark, folder), job_dir(spark, "shopper_report_job", folder))


# --- date-partitioned events ---------------------------------------------------


def write_daily_partitions(ev: DataFrame, path: str, dealt: bool = False) -> None:
    """Write enriched events partitioned by event_date, replacing only the dates present.

    Dynamic partition overwrite touches only the partitions this input
    holds; undated rows go to the null-date partition.  A rebalance on the
    date lets adaptive execution split a heavy day over several tasks and
    merge light ones, so file sizes stay even.  Rows that are ``dealt`` out by
    date already are written as they lie, without another shuffle.
    """
    ((ev if dealt else ev.hint("rebalance", "event_date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))


def partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored in each event_date partition (null for undated rows); empty if nothing was written."""
    try:
        table = spark.read.parquet(path)
        table.schema
    except AnalysisException:
        return spark.createDataFrame([], "event_date date, rows bigint")
    return table.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def daily_partitioned_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write enriched events partitioned by event date and list the rows stored per partition."""
    path = f"{job_dir(spark, 'daily_partitioned_events', folder)}/events"
    write_daily_partitions(P.prepared_events(shop_events_in(spark, folder)), path)
    return partition_sizes(spark, path)


# Reference SQL (DuckDB dialect).

DAILY_PARTITIONED_EVENTS_SQL = f"SELECT event_date, count(*) AS rows FROM ({P.ENRICH_EVENTS_SQL}) GROUP BY 1"

REPORT_EXPORT_SQL = f"""
SELECT 'funnel' AS table_name, CAST(1 AS BIGINT) AS rows, 6 AS columns
UNION ALL SELECT 'brand_sales', count(*), 4 FROM ({RV.BRAND_SALES_SQL})
UNION ALL SELECT 'segment_profile', count(*), 6 FROM ({R.SEGMENT_PROFILE_SQL})
"""
