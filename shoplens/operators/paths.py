"""Paths through the product categories that lead to a purchase."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_SESSIONS = 10
MIN_SHARE = 0.001


def buying_trails(clean: DataFrame) -> DataFrame:
    """``user_id, user_session, trail``: the categories seen before a session's first purchase, in order.

    Only sessions with a dated purchase have a row; 'unknown' is left out, then
    equal neighbours become one step.
    """
    session = ["user_id", "user_session"]
    dated = clean.where(F.col("event_time").isNotNull() & F.col("user_session").isNotNull())
    bought = dated.where(F.col("event_type") == "purchase").groupBy(*session).agg(F.min("event_time").alias("_bought"))
    steps = dated.where(F.col("category_code") != "unknown").select(*session, "event_time", "category_code").distinct() \
        .join(bought, session).where(F.col("event_time") < F.col("_bought"))
    before = F.lag("category_code").over(Window.partitionBy(*session).orderBy("event_time", "category_code"))
    turns = steps.withColumn("_before", before).where(~F.col("category_code").eqNullSafe(F.col("_before")))
    trails = turns.groupBy(*session).agg(F.sort_array(F.collect_list(F.struct("event_time", "category_code")))["category_code"].alias("trail"))
    return bought.select(*session).join(trails, session, "left").withColumn("trail", F.coalesce("trail", F.array().cast("array<string>")))


def purchase_paths(clean: DataFrame, min_sessions: int = MIN_SESSIONS, min_share: float = MIN_SHARE) -> DataFrame:
    """Every path that enough buying sessions follow, with or without other steps between: ``path, sessions, share_pct``.

    PrefixSpan grows paths step by step and follows only the frequent ones.
    There is no limit to their length.
    """
    trails = buying_trails(clean).select("trail").persist(StorageLevel.MEMORY_AND_DISK)
    sessions, longest = trails.agg(F.count(F.lit(1)), F.max(F.size("trail"))).first()
    if not longest:
        trails.unpersist()
        return clean.sparkSession.createDataFrame([], "path array<string>, sessions long, share_pct double")
    least = max(min_sessions, math.ceil(min_share * sessions))
    # PrefixSpan takes a share and rounds the number of sessions up.
    span = PrefixSpan(minSupport=min(1.0, (least - 0.5) / sessions), maxPatternLength=longest, sequenceCol="sequence")
    found = span.findFrequentSequentialPatterns(trails.select(F.transform("trail", lambda step: F.array(step)).alias("sequence")))
    return found.where(F.col("freq") >= least).select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"),
                                                      (F.col("freq") / sessions * 100).alias("share_pct"))
