"""The joint event history and the erasure of shoppers.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff, duck
from fixtures import events_frame
from shoplens.plans import erasure, history
from shoplens.schema import CSV_HEADER, EVENT_FILES, HOLDOUT_SCORES, ORDER_LINES

NOON = dt.datetime(2025, 9, 1, 12, tzinfo=dt.timezone.utc)
LINES = [
    CSV_HEADER,
    "2025-09-01 12:00:00 UTC,view,1,1001,,acme,5.0,50,s-50",
    '2025-09-01 12:00:00 UTC,view,1,1001,"a,""b""",acme,5.0,"50",s-50\r',
    "2025-09-01 12:00:00 UTC,view,1,1001,,acme,5.0,7,s-7",
    "2025-09-01 12:00:00 UTC,view,1,1001,,ACME,5.0,7,s-7",
    "2025-09-01 12:00:00 UTC,view,1,1001,,acme,5.0,,s-7",
    "no time,view,,,,,,50,too,many,fields",
    "no time,view,50",
    ",,,,,,50,150,",
    "",
]


@pytest.fixture()
def folder(spark, scratch_dir) -> str:
    """A folder of small tables; the file of lines is delivered twice."""
    rows = [("2025-09-01 12:00:00", "view", 1, None, "acme", 5.0, 7), ("2025-09-01 12:00:00", "view", 1, "unknown", "acme", 5.0, 7),
            (None, "cart", 2, None, None, None, 50), (None, "cart", 2, None, None, 0.0, 50), ("2025-09-02 12:00:00", "view", 2, None, None, None, None)]
    tables = {
        "shop_events": events_frame(spark, rows),
        "event_files": spark.createDataFrame([("a.csv", n, line, NOON + dt.timedelta(days=d)) for d in (0, 1) for n, line in enumerate(LINES)], EVENT_FILES),
        "holdout_scores": spark.createDataFrame([(1, "m", 50, NOON, 1, 0.5, 1.0), (2, "m", 51, NOON, None, None, None)], HOLDOUT_SCORES),
        "order_lines": spark.createDataFrame([], ORDER_LINES),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/in/{name}.parquet")
    return f"{scratch_dir}/in"


def test_history_holds_each_event_once(spark, folder):
    want = {("view", "acme", 7, 1, 1), ("view", "ACME", 7, 0, 1), ("cart", "unknown", 50, 1, 0), ("view", "acme", 50, 0, 1)}
    for _ in range(2):  # a rerun adds nothing
        got = history.event_history_job(spark, folder).collect()
        assert {(r.event_type, r.brand, r.user_id, r.in_log, r.in_files) for r in got} == want
        assert len(got) == 5  # one shopper's two lines differ in their category


def test_history_of_nothing(spark, scratch_dir):
    empty = events_frame(spark, [])
    assert history.write_history(history.event_history(empty, empty), f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_history_equals_reference_sql(spark, tables, request):
    tables = request.getfixturevalue(tables)
    assert diff(history.event_history_job(spark, tables), duck(tables.rstrip("/")), history.EVENT_HISTORY_SQL) is None


def test_erasure_takes_requested_shoppers_out_of_every_table(spark, folder, scratch_dir):
    requests = spark.createDataFrame([(50,), (50,), (150,), (None,), (999,)], "user_id long")
    counts = erasure.erase_shoppers(spark, folder, requests, f"{scratch_dir}/out").collect()
    assert {tuple(r) for r in counts} == {("shop_events", 5, 2, 3), ("event_files", 20, 8, 12), ("holdout_scores", 2, 1, 1), ("order_lines", 0, 0, 0)}
    kept = [line for line in LINES if line not in (LINES[1], LINES[2], LINES[6], LINES[8])]
    left = spark.read.parquet(f"{scratch_dir}/out/event_files.parquet")
    assert sorted(r.line for r in left.collect()) == sorted(kept * 2)
    assert left.columns == EVENT_FILES.names
    again = erasure.erase_shoppers(spark, f"{scratch_dir}/out", requests, f"{scratch_dir}/again").collect()
    assert {r.table_name: r.rows_erased for r in again} == dict.fromkeys(("shop_events", "event_files", "holdout_scores", "order_lines"), 0)


def test_history_is_dealt_out_by_day_once(spark, folder):
    events = spark.read.parquet(f"{folder}/shop_events.parquet")
    plan = history.event_history(events, events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(event_date") == 1 == plan.count("Exchange ")
