"""Active users and buyers of any period, from daily summaries instead of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.prepare import prepared_events
from shoplens.session import job_dir
from shoplens.sources.tables import shop_events_in

# 2^14 registers: a standard error of 0.8% and at most 16 KB per sketch.
SKETCH_BITS = 14
DEFAULT_DAYS = (7, 30)


def write_summaries(raw: DataFrame, path: str) -> None:
    """Write one row per UTC day with events: ``event_date`` and sketches of its ``users`` and ``buyers``."""
    ev = prepared_events(raw).where(F.col("event_date").isNotNull())
    buyer = F.when(F.col("event_type") == "purchase", F.col("user_id"))
    ev.groupBy("event_date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
                                 F.hll_sketch_agg(buyer, SKETCH_BITS).alias("buyers")).write.mode("overwrite").parquet(path)


def usual_periods(summaries: DataFrame, lengths=DEFAULT_DAYS) -> DataFrame:
    """For every day with events, the periods of ``lengths`` days that end on it."""
    return summaries.select(F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_days"), F.col("event_date").alias("to_date")) \
        .select(F.date_sub("to_date", F.col("_days") - 1).alias("from_date"), "to_date")


def users_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct users and buyers of each period (``from_date`` to ``to_date``, both included).

    Who is active on several days counts once, because sketches of the same
    user merge.  A period without events, or with its dates the wrong way
    round, has none.
    """
    asked = periods.select("from_date", "to_date").distinct()
    days = asked.where("from_date <= to_date").select("*", F.explode(F.sequence("from_date", "to_date")).alias("event_date"))
    merged = days.join(summaries, "event_date").groupBy("from_date", "to_date").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_est") for name in ("users", "buyers")])
    return asked.join(merged, ["from_date", "to_date"], "left").fillna(0, ["users_est", "buyers_est"])


def users_in_any_period(spark: SparkSession, folder: str, periods: DataFrame | None = None) -> DataFrame:
    """Summarise the log in ``folder`` by day and answer ``periods``, by default the weeks and months up to each day."""
    path = f"{job_dir(spark, 'users_in_any_period', folder)}/daily"
    write_summaries(shop_events_in(spark, folder), path)
    summaries = spark.read.parquet(path)
    return users_in_periods(summaries, usual_periods(summaries) if periods is None else periods)
