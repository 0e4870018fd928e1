"""How long buyers take to buy again, counting those who are still waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.prepare import purchases
from shoplens.operators.rfm import anchor_date


def repurchase_curve(ev: DataFrame) -> DataFrame:
    """Share of buyers who have not come back, by days since they bought (a Kaplan-Meier curve).

    A buying day is a user's date with purchases; its wait ends at the user's
    next one, or is still open on the log's last date.  One row per number of
    days after which someone came back: ``waiting`` buying days whose wait is
    that long or longer, ``returned`` ones that ended just then, and
    ``not_returned_pct``.  Undated purchases are left out; without a second
    buying day there are no rows.
    """
    days = purchases(ev).where(F.col("event_date").isNotNull()).select("user_id", "event_date").distinct()
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    waits = days.select("event_date", following.alias("_next")).groupBy(
        F.datediff(F.coalesce("_next", anchor_date(ev).scalar()), "event_date").alias("days")).agg(
        F.count(F.lit(1)).alias("_waits"), F.count("_next").alias("returned"))
    # At most one row per day of the log from here on, so one task may hold them all.
    longest_first, shortest_first = Window.orderBy(F.desc("days")), Window.orderBy("days")
    stayed = 1 - F.col("returned") / F.col("waiting")
    return waits.withColumn("waiting", F.sum("_waits").over(longest_first)).where("returned > 0") \
        .select("days", "waiting", "returned", (100 * F.product(stayed).over(shortest_first)).alias("not_returned_pct"))
