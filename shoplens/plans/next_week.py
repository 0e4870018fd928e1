"""Forecast of who buys in the next seven days, from past behaviour alone.

The model learns one week behind the week it is tested on: its inputs end where
its label begins, and nothing dated later takes part.  The same model then
scores every shopper for the week after the log's last day.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import features as FT
from shoplens.operators import propensity as PR
from shoplens.operators.prepare import prepared_events, purchases
from shoplens.operators.rfm import anchor_date
from shoplens.session import job_dir
from shoplens.sources.tables import shop_events_in

WEEK = dt.timedelta(days=7)
ROWS_PER_TASK = 100_000


def _day_start(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))


def profiles_before(ev: DataFrame, day: dt.date) -> DataFrame:
    """Behaviour profile of every user with an event dated before ``day``, from those events alone."""
    return FT.user_features(ev.where(F.col("event_time") < _day_start(day))).drop(PR.LABEL)


def with_buyers(profiles: DataFrame, ev: DataFrame, day: dt.date) -> DataFrame:
    """Add the label: 1 for users with a purchase in the seven days from ``day`` on."""
    week = (F.col("event_time") >= _day_start(day)) & (F.col("event_time") < _day_start(day + WEEK))
    buyers = purchases(ev).where(week).select("user_id", F.lit(1).alias(PR.LABEL)).distinct()
    return profiles.join(buyers, "user_id", "left").fillna(0, [PR.LABEL])


def _learn(train: DataFrame):
    """A scoring function fitted on ``train``; with one label class only, everyone gets its value.

    Rows are dealt and sorted by user, because a forest's bootstrap samples
    follow the order of rows: equal rows then give an equal model.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    rows, bought = train.agg(F.count(F.lit(1)), F.coalesce(F.sum(PR.LABEL), F.lit(0))).first()
    if bought in (0, rows):
        train.unpersist()
        return lambda profiles: profiles.select("user_id", F.lit(float(bought > 0)).alias("score"))
    ordered = PR.assemble(train).repartition(rows // ROWS_PER_TASK + 1, "user_id").sortWithinPartitions("user_id")
    model = PR.forest(num_trees=50, max_depth=6).fit(ordered)
    train.unpersist()
    return lambda profiles: PR.score(model, PR.assemble(profiles), keep=("user_id",)).drop("prediction")


def forecast_buyers(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write ``tested`` (the latest week, with what came true) and ``forecast`` (the week after the log); return ``tested``.

    ``forecast`` has ``user_id`` and ``score`` for every user with a dated
    event.  A log without dated events gives two empty tables.
    """
    spark = raw.sparkSession
    ev = prepared_events(raw).where(F.col("event_time").isNotNull())
    last = anchor_date(ev).first()[0] or dt.date(1970, 1, 1)
    tested_from = last - WEEK + dt.timedelta(days=1)
    learned_from = tested_from - WEEK
    score = _learn(with_buyers(profiles_before(ev, learned_from), ev, learned_from))
    before = profiles_before(ev, tested_from)
    tested = with_buyers(before.select("user_id"), ev, tested_from).withColumnRenamed(PR.LABEL, "purchased_next_week")
    tested.join(score(before), "user_id").write.mode("overwrite").parquet(f"{out_dir}/tested")
    score(profiles_before(ev, last + dt.timedelta(days=1))).write.mode("overwrite").parquet(f"{out_dir}/forecast")
    return spark.read.parquet(f"{out_dir}/tested")


def next_week_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Test the forecast on the log's latest week and write the one for the week after it."""
    return forecast_buyers(shop_events_in(spark, folder), job_dir(spark, "next_week_buyers", folder))
