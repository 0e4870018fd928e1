"""Readers for the input tables, always with a declared schema.

A reader takes either a table path (a Parquet file or folder) or a folder
holding ``<name>.parquet``; the declared schema means no inference job and
lets Catalyst prune the scan to the columns a report actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import schema as S
from shoplens.session import file_status


# What Spark's CSV reader puts for an empty field without quotes, which is a null; a quoted one is an empty text.
_NO_VALUE = "\0null\0"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Read one table with a declared schema.

    ``fmt`` may be any Spark file format; for ``csv`` the header row is
    honoured, types come from ``schema`` rather than inference, and quoted
    texts may hold quotes (doubled) and line breaks.  Such files cannot be
    split, so one task reads each.  With ``multiLine=False``, for files whose
    texts hold no line breaks, several tasks share a large file.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, escape='"', nullValue=_NO_VALUE)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_shop_events(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The shopper event log."""
    return read_table(spark, path, S.SHOP_EVENTS, fmt, **options)


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of landed CSV export files."""
    return read_table(spark, path, S.EVENT_FILES)


def read_holdout_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of past propensity-model runs with their observed labels."""
    return read_table(spark, path, S.HOLDOUT_SCORES)


def shop_events_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_shop_events(spark, table_path(folder, "shop_events"))


def event_files_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_files(spark, table_path(folder, "event_files"))


def holdout_scores_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_holdout_scores(spark, table_path(folder, "holdout_scores"))


def order_lines_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "order_lines"), S.ORDER_LINES)


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file table read as a stream.

    A folder streams every Parquet file in it; a single file streams from its
    folder with a file-name filter, since the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    status = file_status(spark, path)
    if status and not status.isDirectory():
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
