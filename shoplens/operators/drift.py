"""How far the inputs of the propensity model have moved since the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.features import FEATURE_COLUMNS, behaviour_profile, feature_array
from shoplens.operators.ranking import running_sum
from shoplens.operators.rfm import anchor_date

PERIOD_DAYS = 30
PERIODS = ("earlier", "recent")


def model_input_drift(ev: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Users, mean and drift of each model input, in the log's last ``days`` days and the ``days`` before them.

    Profiles are made from each period's events alone.  ``drift`` is the
    Kolmogorov-Smirnov distance: the largest gap between the two periods'
    shares of users at or below any value, from 0 (alike) to 1.  A period
    without users has a null mean, and drift is null then.
    """
    age = F.datediff(anchor_date(ev).scalar(), "event_date")
    period = F.when(age < days, F.lit("recent")).when(age < 2 * days, F.lit("earlier"))
    profiles = behaviour_profile(ev.withColumn("_period", period).where(F.col("_period").isNotNull()), keys=("_period", "user_id"))
    values = profiles.select("_period", F.posexplode(feature_array()).alias("_input", "_value"))

    def here(p: str, value):
        return F.when(F.col("_period") == p, value)

    levels = values.groupBy("_input", F.round("_value", 6).alias("_level")).agg(
        *[F.count(here(p, F.lit(1))).alias(f"_n_{p}") for p in PERIODS],
        *[F.coalesce(F.sum(here(p, F.col("_value"))), F.lit(0.0)).alias(f"_sum_{p}") for p in PERIODS])
    ranked = running_sum(levels, [F.col("_level")], {f"_upto_{p}": f"_n_{p}" for p in PERIODS}, group=("_input",))
    totals = ranked.groupBy("_input").agg(*[F.sum(f"_{c}_{p}").alias(f"{c}_{p}") for c in ("n", "sum") for p in PERIODS])
    share = {p: F.try_divide(f"_upto_{p}", f"n_{p}") for p in PERIODS}
    gaps = ranked.join(F.broadcast(totals), "_input").groupBy("_input").agg(F.max(F.abs(share["recent"] - share["earlier"])).alias("drift"))
    inputs = ev.sparkSession.createDataFrame(list(enumerate(FEATURE_COLUMNS)), "_input int, feature string")
    return inputs.join(totals, "_input", "left").join(gaps, "_input", "left").select(
        "feature", *[F.coalesce(f"n_{p}", F.lit(0)).alias(f"users_{p}") for p in PERIODS],
        *[F.try_divide(f"sum_{p}", f"n_{p}").alias(f"mean_{p}") for p in PERIODS], "drift")
