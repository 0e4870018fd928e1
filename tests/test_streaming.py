"""Streaming jobs: stopped and restarted from their checkpoints, they end equal to the batch reports."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators import funnel as FN
from shoplens.operators import prepare as P
from shoplens.operators import revenue as RV
from shoplens.plans import streams
from shoplens.sources.tables import read_shop_events, shop_events_in
from shoplens.streaming import jobs as J


@pytest.fixture(scope="module")
def split_log(spark, sf0001, tmp_path_factory):
    """The sf0.001 log rewritten as four files in arrival (received_at) order, as a collector lands it."""
    base = tmp_path_factory.mktemp("log")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    (shop_events_in(spark, sf0001).repartitionByRange(4, "received_at").sortWithinPartitions("received_at")
     .write.parquet(str(base / "all")))
    files = sorted(glob.glob(str(base / "all" / "*.parquet")))
    assert len(files) == 4
    return files


def _feed(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_counts_and_revenue_survive_restart(spark, split_log, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    _feed(split_log[:2], src)
    J.ingest_events(spark, src, out, max_files_per_trigger=1)
    J.running_event_counts(spark, src, out, max_files_per_trigger=1)
    J.running_brand_revenue(spark, src, out)
    _feed(split_log[2:], src)  # the restart sees the rest of the log
    events = J.ingest_events(spark, src, out, max_files_per_trigger=1)
    counts = J.running_event_counts(spark, src, out, max_files_per_trigger=1)
    revenue = J.running_brand_revenue(spark, src, out)
    J.ingest_events(spark, src, out)  # a rerun with nothing new adds nothing
    everything = read_shop_events(spark, src)
    clean = P.clean_events(everything)
    assert _rows(J.ingest_events(spark, src, out)) == _rows(clean)
    assert events.count() == clean.count()
    assert _rows(counts) == _rows(FN.event_counts(clean))
    expected = RV.brand_sales(P.enrich_events(clean)).select("brand", "revenue", "num_sales")
    got = {r.brand: (round(r.revenue, 2), r.num_sales) for r in revenue.collect()}
    assert got == {r.brand: (round(r.revenue, 2), r.num_sales) for r in expected.collect()}


def test_dedupe_and_hourly_funnel(spark, split_log, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    _feed(split_log[:1], src)
    J.dedupe_events(spark, src, out)
    J.hourly_funnel(spark, src, out)
    _feed(split_log[1:], src)
    deduped = J.dedupe_events(spark, src, out)
    hourly = J.hourly_funnel(spark, src, out)
    clean = P.clean_events(read_shop_events(spark, src))
    assert deduped.count() == clean.distinct().count() == deduped.distinct().count()
    # Bounds per window: at least the on-time rows (event time no more than two hours behind the newest
    # event received before them), at most all rows.
    rows = sorted(((r.received_at, r.event_time, r.event_type) for r in
                   clean.where("event_time is not null").select("received_at", "event_time", "event_type").collect()))
    low, high, newest, i = Counter(), Counter(), None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        for _, t, kind in rows[i:j]:
            key = (t.replace(minute=0, second=0, microsecond=0), kind)
            high[key] += 1
            if newest is None or t >= newest - dt.timedelta(hours=2):
                low[key] += 1
        batch_max = max(t for _, t, _ in rows[i:j])
        newest = batch_max if newest is None else max(newest, batch_max)
        i = j
    got = {r.window_start: r for r in hourly.collect()}
    assert len(got) == hourly.count()
    for (start, kind), n in high.items():
        col = {"view": "views", "cart": "carts", "purchase": "purchases"}.get(kind)
        if col is None:
            continue
        value = getattr(got[start], col) if start in got else 0
        assert low[(start, kind)] <= value <= n, (start, kind, sorted(got)[:3], sorted(got)[-3:], len(got))


def test_dedupe_of_files_out_of_order_in_single_batches(spark, split_log, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    for age, name in enumerate(split_log):  # the newest rows are in the oldest file
        shutil.copy(name, src)
        os.utime(os.path.join(src, os.path.basename(name)), (2_000_000 - age * 1000,) * 2)
    expected = _rows(P.clean_events(read_shop_events(spark, src)).distinct())
    assert _rows(J.dedupe_events(spark, src, out, max_files_per_trigger=1)) == expected
    # The same rows delivered again, after a restart, add nothing.
    shutil.copy(split_log[1], os.path.join(src, "again.parquet"))
    assert _rows(J.dedupe_events(spark, src, out, max_files_per_trigger=1)) == expected


def test_dedupe_takes_a_backlog_of_many_files_at_once(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "shop_events.parquet")
    shop_events_in(spark, sf0001).repartitionByRange(120, "received_at").write.parquet(src)
    deduped = streams.streaming_dedupe(spark, scratch_dir)
    assert all("batch=0" in name for name in deduped.inputFiles())  # no later batch had to read stored rows again
    assert _rows(deduped) == _rows(P.clean_events(read_shop_events(spark, src)).distinct())


def test_hourly_funnel_counts_many_files_in_reverse_order(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "shop_events.parquet")
    shop_events_in(spark, sf0001).repartitionByRange(120, F.desc("received_at")).write.parquet(src)
    for name in glob.glob(os.path.join(src, "*.parquet")):  # modified in the order of the names: newest rows first
        age = int(os.path.basename(name).split("-")[1])
        os.utime(name, (1_000_000 + age * 1000,) * 2)
    hourly = streams.streaming_hourly_funnel(spark, scratch_dir)
    dated = P.clean_events(read_shop_events(spark, src)).where("event_time is not null")
    assert hourly.agg(F.sum("views")).first()[0] == dated.where("event_type = 'view'").count()


def test_jobs_over_an_empty_source(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    assert J.ingest_events(spark, src, out).count() == 0
    assert J.running_event_counts(spark, src, out).count() == 0
    assert J.running_brand_revenue(spark, src, out).columns == ["brand", "revenue", "num_sales"]
    assert J.hourly_funnel(spark, src, out).count() == 0
    assert J.dedupe_events(spark, src, out).count() == 0
