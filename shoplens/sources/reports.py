"""Writing report tables to a folder and reading them back."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
                              T.StructField("columns", T.IntegerType())])


def write_report(df: DataFrame, folder: str, name: str, fmt: str = "parquet") -> str:
    """Write one report into ``<folder>/<name>``, replacing earlier content there."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def read_report(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}")


def write_reports(reports: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> DataFrame:
    """Write each report to its own subfolder and check what reads back.

    Returns one row per report: its name, and the row and column counts of
    the table as read back.  Fails if what reads back differs from what was
    written: column names and types, or any row (compared as multisets).
    Reports are small aggregates, so the comparison is cheap.
    """
    spark = next(iter(reports.values())).sparkSession
    rows = []
    for name, report in reports.items():
        # Kept while it is written and compared, so the source is read once.
        df = report.persist(StorageLevel.MEMORY_AND_DISK)
        write_report(df, folder, name, fmt)
        back = read_report(spark, folder, name, fmt)
        written = [(f.name, f.dataType) for f in df.schema.fields]
        read = [(f.name, f.dataType) for f in back.schema.fields]
        if written != read:
            raise ValueError(f"report {name} reads back as {read}, written as {written}")
        if back.exceptAll(df).take(1) or df.exceptAll(back).take(1):
            raise ValueError(f"report {name} reads back with different rows")
        rows.append((name, back.count(), len(back.columns)))
        df.unpersist()
    return spark.createDataFrame(rows, EXPORT_SCHEMA)
