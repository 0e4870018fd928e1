"""One clean history of all events, from the event log and the landed CSV exports together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.prepare import CLEAN_EVENTS_SQL, clean_events
from shoplens.functions import columns as C
from shoplens.plans.landing import CSV_EVENT_INGEST_SQL, csv_event_ingest
from shoplens.plans.reporting import write_daily_partitions
from shoplens.schema import CSV_FIELDS
from shoplens.session import job_dir
from shoplens.sources.tables import shop_events_in

FIELDS = [name for name, _ in CSV_FIELDS]
SIDES = ("in_log", "in_files")
# Each day's events are dealt out in so many shares, so that several tasks work on a heavy day.
SHARES_PER_DAY = 32


def event_history(logged: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per event of either side and its date, with ``in_log`` and ``in_files`` telling which ones hold it.

    Both sides are cleaned first.  Events are the same if all their fields are
    equal, nulls included; repeats on a side do not matter.
    """
    def side(events: DataFrame, name: str) -> DataFrame:
        return clean_events(events).select(*FIELDS, *[F.lit(int(s == name)).alias(s) for s in SIDES])

    both = side(logged, "in_log").union(side(landed, "in_files")).withColumns(
        {"event_date": C.utc_date("event_time"), "_share": F.pmod(F.xxhash64(*FIELDS), F.lit(SHARES_PER_DAY))})
    # Dealt out by day once, for the grouping and for files by day alike.
    return both.repartition("event_date", "_share").groupBy("event_date", "_share", *FIELDS) \
        .agg(*[F.max(s).alias(s) for s in SIDES]).drop("_share")


def write_history(history: DataFrame, path: str) -> DataFrame:
    """Write the history partitioned by event date and read it back.

    A rerun replaces every date that it finds events for, so no event is
    stored twice; it expects sources that only grow.
    """
    write_daily_partitions(history, path, dealt=True)
    return history.sparkSession.read.schema(history.schema).parquet(path).select(*FIELDS, *SIDES)


def event_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load new landed files, setting invalid lines aside, and bring the history in line with both sources."""
    history = event_history(shop_events_in(spark, folder), csv_event_ingest(spark, folder))
    return write_history(history, f"{job_dir(spark, 'event_history', folder)}/events")


# Reference SQL (DuckDB dialect).

_FIELDS_SQL = ", ".join(FIELDS)

EVENT_HISTORY_SQL = f"""
WITH landed AS (
  SELECT event_time, event_type, product_id, category_id, coalesce(category_code, 'unknown') AS category_code,
         coalesce(brand, 'unknown') AS brand, coalesce(price, 0) AS price, user_id, user_session
  FROM ({CSV_EVENT_INGEST_SQL}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IS NOT NULL)
SELECT {_FIELDS_SQL}, max(in_log) AS in_log, max(in_files) AS in_files
FROM (SELECT {_FIELDS_SQL}, 1 AS in_log, 0 AS in_files FROM ({CLEAN_EVENTS_SQL})
      UNION ALL SELECT {_FIELDS_SQL}, 0, 1 FROM landed)
GROUP BY ALL
"""
