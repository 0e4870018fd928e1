"""Running totals over billions of rows without one task per group.

Rows are cut into buckets by the leading bits of an evenly spread 64-bit
order key.  A small table holds each bucket's total; running it up gives the
amount before every bucket, and a window inside the bucket does the rest.  A
group holding most of the rows is therefore spread over as many buckets as
its size asks for, and every value depends on the rows alone, so a lost task
recomputes to the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def group_key(column: str | Column) -> Column:
    """A string key that is never null and keeps null apart from every value."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def running_totals(rows: DataFrame, group: str, spread: str, ties: list[str], value: str, n_rows: int,
                   stratum: str | None = None, about: DataFrame | None = None) -> DataFrame:
    """Add ``total_before`` and ``group_total``: sums of the long column ``value``.

    Within ``group`` (never null) the order is ``stratum``, ``spread``,
    ``ties``.  ``spread`` is a long that takes all 64-bit values about equally
    often.  ``n_rows`` is the number of rows, which sets the bucket count.
    ``about`` may hold further columns, one row per group; they come with the
    bucket totals, so that the rows need no join by group.
    """
    bits = max(0, (n_rows // ROWS_PER_BUCKET).bit_length())
    keys = [group, "_stratum", "_bucket"]
    cut = rows.withColumns({"_stratum": F.col(stratum) if stratum else F.lit(0),
                            "_bucket": F.shiftright(spread, 64 - bits) if bits else F.lit(0).cast("long")})
    sums = cut.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    in_order = Window.partitionBy(group).orderBy("_stratum", "_bucket")
    before = sums.select(
        *keys, F.coalesce(F.sum("_sum").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"),
        F.sum("_sum").over(Window.partitionBy(group)).alias("group_total"))
    if about is not None:
        before = before.join(about, group)
    inside = Window.partitionBy(*keys).orderBy(spread, *ties).rowsBetween(Window.unboundedPreceding, 0)
    # Dealt by all keys, or the join would deal the rows by group alone, as ``before`` is, and a hot group to one task.
    return cut.join(before.repartition(*keys), keys) \
        .withColumn("total_before", F.col("_base") + F.sum(value).over(inside) - F.col(value)) \
        .drop("_stratum", "_bucket", "_base")
