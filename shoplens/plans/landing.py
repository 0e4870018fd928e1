"""Landed CSV export files -> typed events and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import job_dir
from shoplens.sources import landed_csv as L
from shoplens.sources.tables import event_files_in


def _load(spark: SparkSession, folder: str) -> str:
    out = job_dir(spark, "landed_csv", folder)
    L.ingest(event_files_in(spark, folder), out)
    return out


def csv_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load new landed files (each once) and return the typed events table."""
    return L.committed(spark, _load(spark, folder), "events")


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load new landed files (each once) and return the invalid lines with their first failing check."""
    return L.committed(spark, _load(spark, folder), "quarantine")


CSV_EVENT_INGEST_SQL = L.CSV_EVENT_INGEST_SQL

CSV_QUARANTINE_SQL = L.CSV_QUARANTINE_SQL
