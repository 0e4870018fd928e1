"""Jobs that write tables: incremental RFM merge, date partitions, report export."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens.operators import prepare as P
from shoplens.plans import incremental as INC
from shoplens.plans import reporting as RP
from shoplens.sources.tables import shop_events_in


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_merge_equals_full_recomputation(spark, sf0001, scratch_dir):
    raw = shop_events_in(spark, sf0001)
    out = os.path.join(scratch_dir, "rfm")
    early = raw.where(F.col("event_time") < F.lit("2025-10-15").cast("timestamp"))
    assert INC.merge_new_batches(early, out) == 1
    assert INC.merge_new_batches(early, out) == 1  # already merged: no new version
    assert INC.merge_new_batches(raw, out) == 2
    assert INC.merge_new_batches(raw, out) == 2
    table = INC.buyer_table(spark, out)
    assert table.count() == table.select("user_id").distinct().count()
    fresh = os.path.join(scratch_dir, "rfm_full")
    INC.merge_new_batches(raw, fresh)
    assert _rows(table) == _rows(INC.buyer_table(spark, fresh))


def test_merges_of_a_growing_log_count_late_and_undated_purchases(spark, sf0001, scratch_dir):
    raw = shop_events_in(spark, sf0001)
    out, fresh = os.path.join(scratch_dir, "grown"), os.path.join(scratch_dir, "whole")
    for version, day in enumerate(("2025-10-01", "2025-11-01", "2026-01-01"), 1):
        arrived = raw.where(F.col("received_at") < F.lit(day).cast("timestamp"))
        assert INC.merge_new_batches(arrived, out) == version
        assert INC.merge_new_batches(arrived, out) == version
    INC.merge_new_batches(raw, fresh)
    grown = _rows(INC.buyer_table(spark, out))
    assert grown == _rows(INC.buyer_table(spark, fresh))
    assert sum(r[2] for r in grown) == P.purchases(P.clean_events(raw)).count()


def test_daily_partitions_rerun(spark, sf0001, scratch_dir):
    ev = P.prepared_events(shop_events_in(spark, sf0001))
    path = os.path.join(scratch_dir, "daily")
    RP.write_daily_partitions(ev, path)
    before = {r.event_date: r.rows for r in RP.partition_sizes(spark, path).collect()}
    assert sum(before.values()) == ev.count()
    day = sorted(d for d in before if d is not None)[3]
    RP.write_daily_partitions(ev.where(F.col("event_date") == F.lit(day)).limit(5), path)
    after = {r.event_date: r.rows for r in RP.partition_sizes(spark, path).collect()}
    assert after[day] == 5
    assert {d: n for d, n in after.items() if d != day} == {d: n for d, n in before.items() if d != day}
    assert None in after  # undated rows keep their partition


def test_report_export_round_trip_is_idempotent(spark, sf0001, scratch_dir):
    raw = shop_events_in(spark, sf0001)
    folder = os.path.join(scratch_dir, "export")
    first = _rows(RP.export_reports(raw, folder))
    second = _rows(RP.export_reports(raw, folder))
    assert first == second
    assert [r[0] for r in first] == ["brand_sales", "funnel", "segment_profile"]
    assert dict((r[0], r[2]) for r in first) == {"funnel": 6, "brand_sales": 4, "segment_profile": 6}


def test_jobs_over_an_empty_log(spark, sf0001, scratch_dir):
    raw = shop_events_in(spark, sf0001).limit(0)
    path = os.path.join(scratch_dir, "daily_empty")
    RP.write_daily_partitions(P.prepared_events(raw), path)
    assert RP.partition_sizes(spark, path).count() == 0
    listing = {r[0]: r[1] for r in RP.export_reports(raw, os.path.join(scratch_dir, "export_empty")).collect()}
    assert listing == {"funnel": 1, "brand_sales": 0, "segment_profile": 0}
    out = os.path.join(scratch_dir, "rfm_empty")
    assert INC.merge_new_batches(raw, out) == 0 and INC.buyer_table(spark, out).count() == 0
