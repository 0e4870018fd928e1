"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("shop_events", "event_files", "holdout_scores", "order_lines")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def spark_rows(df):
    """Collect a Spark DataFrame as normalized tuples, with a UTC session for timestamps."""
    spark = df.sparkSession
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql, tol=1e-9) -> str | None:
    """None when equal; otherwise a short description of the first difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if len(s_rows) != len(d_rows):
        return f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    s_rows.sort(key=_key)
    d_rows.sort(key=_key)
    for a, b in zip(s_rows, d_rows):
        if not _close(a, b, tol):
            return f"rows differ: {a} vs {b}"
    return None
