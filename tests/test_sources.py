"""Readers and writers: CSV event logs, report folders, the summary with a model section."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fixtures import edge_events
from shoplens.operators import prepare as P
from shoplens.operators import summary as SM
from shoplens.sources.reports import read_report, write_reports
from shoplens.sources.tables import read_shop_events, shop_events_in


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_event_log_reads_like_parquet(spark, sf0001, scratch_dir):
    raw = shop_events_in(spark, sf0001)
    path = os.path.join(scratch_dir, "csv")
    micros = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
    (raw.write.option("header", "true").option("timestampFormat", micros)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = read_shop_events(spark, path, fmt="csv", timestampFormat=micros)
    assert back.schema == raw.schema
    assert _rows(P.clean_events(back)) == _rows(P.clean_events(raw))


def test_report_folder_round_trip(spark, scratch_dir):
    ev = P.prepared_events(edge_events(spark))
    reports = {"clean": P.clean_events(edge_events(spark)), "purchases": P.purchase_rows(ev)}
    folder = os.path.join(scratch_dir, "reports")
    listing = {r.table_name: (r.rows, r.columns) for r in write_reports(reports, folder).collect()}
    assert listing == {"clean": (19, 10), "purchases": (13, 7)}
    assert _rows(read_report(spark, folder, "purchases")) == _rows(reports["purchases"])


def test_summary_with_model_section(spark):
    ev = P.prepared_events(edge_events(spark))
    card = spark.createDataFrame([(0.9, 0.8, 0.7, 0.6, 0.65, 13)],
                                 "auc double, accuracy double, precision double, recall double, f1 double, "
                                 "models_fitted int")
    imp = spark.createDataFrame([(f"f{i}", 0.1, i) for i in range(1, 10)],
                                "feature string, importance double, rank int")
    out = SM.executive_summary(ev, card, imp)
    sections = {r.section: r.n for r in out.groupBy("section").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sections == {"records": 1, "funnel": 5, "top_brand": 1, "segments": 4, "totals": 3, "model": 6,
                        "features": 5}
    top = out.where("section = 'top_brand'").first()
    assert (top.item, top.value) == ("unknown", 700.0)


def test_several_tasks_share_a_large_csv_file_without_line_breaks_in_texts(spark, sf0001, scratch_dir):
    from shoplens.sources import tables

    events = tables.shop_events_in(spark, sf0001)
    events.coalesce(1).write.option("header", True).option("escape", '"').option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") \
        .csv(f"{scratch_dir}/csv")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        whole = tables.read_shop_events(spark, f"{scratch_dir}/csv", "csv")
        shared = tables.read_shop_events(spark, f"{scratch_dir}/csv", "csv", multiLine=False)
        assert whole.rdd.getNumPartitions() == 1 < shared.rdd.getNumPartitions()
        assert sorted(map(str, shared.collect())) == sorted(map(str, whole.collect()))
        assert shared.count() == events.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
