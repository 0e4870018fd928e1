"""Erase shoppers who asked for deletion from every stored table, and prove that nothing of them is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.landed_csv import user_of_line
from shoplens.sources.tables import table_path


def shopper_columns() -> dict[str, Column]:
    """Every table that holds shoppers, with the shopper of a row."""
    return {"shop_events": F.col("user_id"), "event_files": user_of_line("line"),
            "holdout_scores": F.col("user_id"), "order_lines": F.col("user_id")}


def erase_shoppers(spark: SparkSession, folder: str, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the tables of ``folder`` without the ``user_id`` in ``requests`` to ``out_dir``, which must be new.

    All other rows stay as they are, those without a shopper included, and the
    input is not changed.  ``out_dir`` has the same layout as ``folder``, so
    the job can run on its own output.  Returns one row per table:
    ``table_name, rows_before, rows_erased, rows_left``, the last as read back.
    Fails if an erased shopper is left or if any other row is missing.
    """
    erased = requests.select(F.col("user_id").alias("_shopper")).distinct()
    counts = []
    for name, shopper in shopper_columns().items():
        # Read with the stored schema, so that columns this library does not know are kept too.
        before = spark.read.parquet(table_path(folder, name))
        before.withColumn("_shopper", shopper).join(erased, "_shopper", "left_anti").drop("_shopper").write.parquet(table_path(out_dir, name))
        left = spark.read.parquet(table_path(out_dir, name))
        found = [table.select(shopper.alias("_shopper")).join(erased, "_shopper", "left_semi").count() for table in (before, left)]
        rows = before.count(), found[0], left.count()
        if found[1] or rows[0] != rows[1] + rows[2]:
            raise RuntimeError(f"{name}: {found[1]} rows of erased shoppers are left; {rows[0]} rows before, {rows[1]} to erase, {rows[2]} left")
        counts.append((name, *rows))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
