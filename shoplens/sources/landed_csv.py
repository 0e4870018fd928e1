"""Parse landed CSV export files, stored one line per row, into typed events.

Only the earliest delivery of each file counts.  Each line loses one
trailing carriage return and one leading byte-order mark; header lines and
empty lines are skipped; every other line is split on commas outside double
quotes and validated field by field.  Valid lines become typed events,
invalid ones go to a quarantine table with the first failing check.

Parsing is built from built-in string and regex expressions, so it runs as
one narrow, code-generated pass over the lines; the only shuffle is picking
each file's earliest delivery.

``ingest`` loads each file once across reruns and restarts: it writes the
events and quarantine rows of all not-yet-loaded files under a load id
derived from those files, then commits by writing the manifest of that load
last.  Readers only see loads named in the manifest, so a crash before the
commit leaves nothing visible and the rerun rewrites the same load.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schema import CSV_FIELDS, CSV_HEADER

# Split on commas that are followed by an even number of double quotes,
# i.e. commas outside quoted fields.  Possessive, so that a line with
# thousands of quotes needs neither backtracking nor stack.
_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
_INTEGER = r"^-?\d+$"
_DECIMAL = r"^-?\d+(\.\d+)?$"

# Checks in the order they are reported; the first failing one is the reason.
CHECK_ORDER = ("field_count", "event_time", "product_id", "category_id", "user_id", "price")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, landed_at) of the earliest delivery of each file."""
    return lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))


def lines_of_first_deliveries(lines: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    chosen = first_deliveries(lines) if deliveries is None else deliveries
    return lines.join(chosen.select("file_name", "landed_at"), ["file_name", "landed_at"], "left_semi")


def _as_int(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def _text_of(line: Column | str) -> Column:
    """A line without its trailing carriage return and leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), "^\ufeff", "")


def _fields_of(text: Column) -> Column:
    """Fields of a line's text, without their quotes.

    Most lines hold no quote at all and take the plain split; only lines with
    quotes need the quote-aware pattern.
    """
    has_quote = F.instr(text, '"') > 0
    return F.transform(F.when(has_quote, F.split(text, _SPLIT_OUTSIDE_QUOTES, -1)).otherwise(F.split(text, ",", -1)), _unquote)


def user_of_line(line: Column | str) -> Column:
    """The shopper a line names, valid or not; null if it names none."""
    return _as_int(F.get(_fields_of(_text_of(line)), F.lit([name for name, _ in CSV_FIELDS].index("user_id"))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: ``status`` is 'skip', 'valid' or 'invalid', with typed fields and a reason."""
    staged = lines.withColumn("_text", _text_of("line"))
    skip = (F.col("_text") == F.lit("")) | (F.col("_text") == F.lit(CSV_HEADER))
    staged = staged.withColumn("_fields", _fields_of(F.col("_text")))
    f = {name: F.get(F.col("_fields"), F.lit(i)) for i, (name, _) in enumerate(CSV_FIELDS)}

    event_time = F.when(f["event_time"].rlike(_TIME_TEXT),
                        F.try_to_timestamp(f["event_time"], F.lit("yyyy-MM-dd HH:mm:ss z")))
    product_id = _as_int(f["product_id"])
    category_id = _as_int(f["category_id"])
    user_ok = (f["user_id"] == "") | _as_int(f["user_id"]).isNotNull()
    price_ok = (f["price"] == "") | f["price"].rlike(_DECIMAL)
    reason = (F.when(F.size("_fields") != len(CSV_FIELDS), F.lit("field_count"))
              .when(event_time.isNull(), F.lit("event_time"))
              .when(product_id.isNull(), F.lit("product_id"))
              .when(category_id.isNull(), F.lit("category_id"))
              .when(~user_ok, F.lit("user_id"))
              .when(~price_ok, F.lit("price")))

    def text_or_null(c: Column) -> Column:
        return F.when(c != "", c)

    typed = {
        "event_time": event_time,
        "event_type": text_or_null(f["event_type"]),
        "product_id": product_id,
        "category_id": category_id,
        "category_code": text_or_null(f["category_code"]),
        "brand": text_or_null(f["brand"]),
        "price": F.when(f["price"] != "", f["price"].try_cast("double")),
        "user_id": F.when(f["user_id"] != "", f["user_id"].try_cast("long")),
        "user_session": text_or_null(f["user_session"]),
    }
    status = F.when(skip, F.lit("skip")).when(reason.isNull(), F.lit("valid")).otherwise(F.lit("invalid"))
    return staged.select("file_name", "line_no", "line", "landed_at", status.alias("status"),
                         F.when(~skip, reason).alias("reason"), *[c.alias(n) for n, c in typed.items()])


def _unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undo doubled quotes inside."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


EVENT_OUTPUT = [name for name, _ in CSV_FIELDS] + ["file_name", "line_no"]
QUARANTINE_OUTPUT = ["file_name", "line_no", "line", "reason"]


def typed_events(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "valid").select(*EVENT_OUTPUT)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "invalid").select(*QUARANTINE_OUTPUT)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest(lines: DataFrame, out_dir: str) -> str | None:
    """Load every file not loaded before into ``out_dir``; returns the load id or None.

    Layout: ``events/load_id=..``, ``quarantine/load_id=..`` and the commit
    manifest ``loads/load_id=..`` listing the files of each load.
    """
    spark = lines.sparkSession
    manifest = _read_or_none(spark, f"{out_dir}/loads")
    chosen = first_deliveries(lines)
    if manifest is not None:
        chosen = chosen.join(manifest.select("file_name"), "file_name", "left_anti")
    # One row per new file, used three times below: computed once.
    chosen = chosen.persist(StorageLevel.MEMORY_AND_DISK)
    stats = chosen.agg(F.count(F.lit(1)).alias("n"), F.max("landed_at").alias("last"),
                       F.bit_xor(F.xxhash64("file_name", "landed_at")).alias("files")).first()
    if not stats["n"]:
        chosen.unpersist()
        return None
    # The hash covers every file's name and landing time: only the same files give the same load.
    load_id = f"{stats['last']:%Y%m%dT%H%M%S%f}-{stats['n']}-{stats['files'] & (1 << 64) - 1:016x}"
    # Parsed once and kept while both outputs are written (recomputed from the
    # lines if an executor holding part of it is lost).
    parsed = parse_lines(lines_of_first_deliveries(lines, chosen)).persist(StorageLevel.MEMORY_AND_DISK)
    typed_events(parsed).write.mode("overwrite").parquet(f"{out_dir}/events/load_id={load_id}")
    quarantined(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/load_id={load_id}")
    chosen.write.mode("overwrite").parquet(f"{out_dir}/loads/load_id={load_id}")
    parsed.unpersist()
    chosen.unpersist()
    return load_id


def committed(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rows of ``table`` ('events' or 'quarantine') from committed loads only."""
    manifest = _read_or_none(spark, f"{out_dir}/loads")
    data = _read_or_none(spark, f"{out_dir}/{table}")
    columns = EVENT_OUTPUT if table == "events" else QUARANTINE_OUTPUT
    if manifest is None or data is None:
        no_lines = spark.createDataFrame([], "file_name string, line_no bigint, line string, landed_at timestamp")
        empty = parse_lines(no_lines)
        return (typed_events(empty) if table == "events" else quarantined(empty)).select(*columns)
    loads = manifest.select("load_id").distinct()
    return data.join(loads, "load_id", "left_semi").select(*columns)


# Reference SQL (DuckDB dialect) for the typed events and the quarantine.

_PARSED_SQL = f"""
WITH chosen AS (SELECT file_name, min(landed_at) AS landed_at FROM event_files GROUP BY 1),
lines AS (
  SELECT e.file_name, e.line_no, e.line,
         regexp_replace(regexp_replace(e.line, '\\r$', ''), '^\\x{{FEFF}}', '') AS t
  FROM event_files e JOIN chosen c ON e.file_name = c.file_name AND e.landed_at = c.landed_at),
split AS (
  SELECT *, CASE WHEN strpos(t, '"') > 0
                 THEN regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1)
                 ELSE string_split(t, ',') END AS raw
  FROM lines WHERE t <> '' AND t <> '{CSV_HEADER}'),
fields AS (
  SELECT *, list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                          THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM split),
checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} UTC')
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S UTC') END AS ts,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS pid,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS cid
  FROM fields)
SELECT *,
       CASE WHEN len(f) <> 9 THEN 'field_count'
            WHEN ts IS NULL THEN 'event_time'
            WHEN pid IS NULL THEN 'product_id'
            WHEN cid IS NULL THEN 'category_id'
            WHEN NOT (f[8] = '' OR (regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL))
              THEN 'user_id'
            WHEN NOT (f[7] = '' OR regexp_full_match(f[7], '-?[0-9]+([.][0-9]+)?')) THEN 'price'
       END AS reason
FROM checked
"""

CSV_EVENT_INGEST_SQL = f"""
SELECT timezone('UTC', ts) AS event_time, nullif(f[2], '') AS event_type, pid AS product_id, cid AS category_id,
       nullif(f[5], '') AS category_code, nullif(f[6], '') AS brand, TRY_CAST(nullif(f[7], '') AS DOUBLE) AS price,
       TRY_CAST(nullif(f[8], '') AS BIGINT) AS user_id, nullif(f[9], '') AS user_session, file_name, line_no
FROM ({_PARSED_SQL}) WHERE reason IS NULL
"""

CSV_QUARANTINE_SQL = f"SELECT file_name, line_no, line, reason FROM ({_PARSED_SQL}) WHERE reason IS NOT NULL"
