"""The landed-CSV parser against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

from shoplens.schema import CSV_HEADER, EVENT_FILES
from shoplens.sources import landed_csv as L
from shoplens.sources.tables import event_files_in

LANDED = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def _plain_python(lines):
    """Plain-Python reading: first delivery per file, strip, skip, validate, type."""
    first = {}
    for name, _, _, landed in lines:
        first[name] = min(first.get(name, landed), landed)
    events, bad = {}, {}
    for name, no, text, landed in lines:
        if landed != first[name]:
            continue
        t = text[:-1] if text.endswith("\r") else text
        t = t[1:] if t.startswith("\ufeff") else t
        if t == "" or t == CSV_HEADER:
            continue
        f = next(csv.reader([t]))
        reason = None
        if len(f) != 9:
            reason = "field_count"
        elif not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC", f[0]) or not _time(f[0]):
            reason = "event_time"
        elif not re.fullmatch(r"-?\d+", f[2]):
            reason = "product_id"
        elif not re.fullmatch(r"-?\d+", f[3]):
            reason = "category_id"
        elif f[7] != "" and not re.fullmatch(r"-?\d+", f[7]):
            reason = "user_id"
        elif f[6] != "" and not re.fullmatch(r"-?\d+(\.\d+)?", f[6]):
            reason = "price"
        if reason:
            bad[(name, no)] = reason
        else:
            events[(name, no)] = (_time(f[0]), f[1] or None, int(f[2]), int(f[3]), f[4] or None, f[5] or None,
                                  float(f[6]) if f[6] else None, int(f[7]) if f[7] else None, f[8] or None)
    return events, bad


def _time(text):
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _spark_sets(spark, lines_df):
    parsed = L.parse_lines(L.lines_of_first_deliveries(lines_df))
    events = {(r.file_name, r.line_no): (r.event_time.replace(tzinfo=dt.timezone.utc), r.event_type, r.product_id,
                                         r.category_id, r.category_code, r.brand, r.price, r.user_id, r.user_session)
              for r in L.typed_events(parsed).collect()}
    bad = {(r.file_name, r.line_no): r.reason for r in L.quarantined(parsed).collect()}
    return events, bad


def test_matches_plain_python_on_landed_files(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = event_files_in(spark, sf0001)
    lines = [(r.file_name, r.line_no, r.line, r.landed_at) for r in df.collect()]
    assert _spark_sets(spark, df) == _plain_python(lines)


def test_odd_lines(spark):
    # Made-up landed lines covering each damage kind and the delivery rule.
    good = "2025-09-01 10:00:00 UTC,view,123,456,a.b,acme,1.50,77,s-1"
    rows = [
        ("f1.csv", 1, "\ufeff" + CSV_HEADER + "\r", LANDED),
        ("f1.csv", 2, good + "\r", LANDED),
        ("f1.csv", 3, "", LANDED),
        ("f1.csv", 4, CSV_HEADER, LANDED),
        ("f1.csv", 5, '2025-09-01 10:00:00 UTC,cart,1,2,,"acme, inc ""x""",,,', LANDED),
        ("f1.csv", 6, "2025-09-01 10:00:00 UTC,view,1,2", LANDED),
        ("f1.csv", 7, good + ",extra", LANDED),
        ("f1.csv", 8, "N/A,view,1,2,a,b,1.0,3,s", LANDED),
        ("f1.csv", 9, "2025-02-30 10:00:00 UTC,view,1,2,a,b,1.0,3,s", LANDED),
        ("f1.csv", 10, "2025-09-01 10:00:00 UTC,view,1x2,2,a,b,1.0,3,s", LANDED),
        ("f1.csv", 11, "2025-09-01 10:00:00 UTC,view,1,2,a,b,\"1,50\",3,s", LANDED),
        ("f1.csv", 12, "2025-09-01 10:00:00 UTC,VIEW,1,2,a,b,1.0,,s", LANDED),
        ("f1.csv", 13, "2025-09-01 10:00:00 UTC,view,1,2x,a,b,1.0,3,s", LANDED),
        ("f1.csv", 14, "2025-09-01 10:00:00 UTC,view,1,2,a,b,1.0,u3,s", LANDED),
        ("f1.csv", 2, "2025-09-01 10:00:00 UTC,view,9,9,a,b,1.0,3,late-copy", LANDED + dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, EVENT_FILES)
    events, bad = _spark_sets(spark, df)
    assert (events, bad) == _plain_python(rows)
    assert events[("f1.csv", 5)][5] == 'acme, inc "x"'
    assert bad == {("f1.csv", 6): "field_count", ("f1.csv", 7): "field_count", ("f1.csv", 8): "event_time",
                   ("f1.csv", 9): "event_time", ("f1.csv", 10): "product_id", ("f1.csv", 11): "price",
                   ("f1.csv", 13): "category_id", ("f1.csv", 14): "user_id"}


def test_ingest_loads_each_file_once(spark, scratch_dir):
    first = spark.createDataFrame([("a.csv", 1, CSV_HEADER, LANDED),
                                   ("a.csv", 2, "2025-09-01 10:00:00 UTC,view,1,2,a,b,1.0,3,s", LANDED)], EVENT_FILES)
    out = os.path.join(scratch_dir, "landing")
    assert L.ingest(first, out) is not None
    assert L.ingest(first, out) is None  # nothing new
    later = first.unionByName(spark.createDataFrame(
        [("a.csv", 2, "2025-09-01 10:00:00 UTC,view,5,5,a,b,1.0,3,s", LANDED + dt.timedelta(hours=1)),
         ("b.csv", 2, "2025-09-02 10:00:00 UTC,cart,7,8,a,b,2.0,3,s", LANDED + dt.timedelta(hours=2))], EVENT_FILES))
    L.ingest(later, out)
    rows = sorted((r.file_name, r.product_id) for r in L.committed(spark, out, "events").collect())
    assert rows == [("a.csv", 1), ("b.csv", 7)]


def test_loads_with_equal_time_and_size_both_stay_and_quotes_are_cheap(spark, scratch_dir):
    schema = "file_name string, line_no bigint, line string, landed_at timestamp"
    at = dt.datetime(2025, 9, 1)

    def lines(name, brand):
        return spark.createDataFrame([(name, 1, CSV_HEADER, at), (name, 2, (
            f'2025-09-01 00:00:00 UTC,view,1000001,2000000000000000001,,{brand},1.50,500000001,s\r'), at)], schema)

    first, second = lines("a.csv", '"' + '""' * 20_000 + '"'), lines("b.csv", "kalo")
    assert L.ingest(first, scratch_dir) != L.ingest(first.union(second), scratch_dir)
    assert L.committed(spark, scratch_dir, "events").count() == 2
