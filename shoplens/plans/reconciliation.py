"""Compare the order system with the event log and set aside what either side is missing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import orders
from shoplens.operators.prepare import clean_events
from shoplens.session import job_dir
from shoplens.sources.tables import order_lines_in, shop_events_in


def reconcile(raw: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``purchases_without_line`` and ``lines_without_purchase`` under ``out_dir``; return the daily counts."""
    spark = raw.sparkSession
    orders.matched_purchases(clean_events(raw), lines).write.parquet(f"{out_dir}/matched")
    matched = spark.read.parquet(f"{out_dir}/matched")
    missing = matched.where(~F.col("matched"))
    missing.where(~F.col("is_line")).select(*orders.PURCHASE_KEY).write.parquet(f"{out_dir}/purchases_without_line")
    missing.where("is_line").select(*lines.columns).write.parquet(f"{out_dir}/lines_without_purchase")
    return orders.reconciliation(matched)


def order_event_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the tables in ``folder``; every run writes to a new folder under the job's."""
    out_dir = f"{job_dir(spark, 'order_event_reconciliation', folder)}/{uuid.uuid4().hex}"
    return reconcile(shop_events_in(spark, folder), order_lines_in(spark, folder), out_dir)
