"""Secret scans over every version of every file, each distinct content once.

The ledger is a folder with two tables: ``scanned`` lists the (blob, rule)
pairs that were searched, ``findings`` holds what was found.  A blob is a
distinct text, addressed by its SHA-256.  A run scans only the pairs the
ledger lacks: new contents with all rules, old contents with new or changed
rules.  Findings then join back to every path that ever held the content.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.text import bind, or_empty
from shoplens.session import file_status


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched from left to right without overlaps; a match counts if ``keep`` matches it too."""

    kind: str
    pattern: str
    keep: str = ""
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
_KEYWORD = r"(?i)(?:password|passwd|secret|token|api_?key)"
# In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", _KEYWORD + _ASSIGNED + r"[A-Za-z0-9+/_.=-]+",
         keep=rf"^{_KEYWORD}{_ASSIGNED}[A-Za-z0-9+/_.=-]{{12,}}$"),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")


def _spans(text: Column, rule: Rule) -> Column:
    """Spans of one rule's matches, in code points, end exclusive.

    The pieces between the matches and the matches themselves alternate, so
    their lengths add up to the positions.
    """
    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, rule.pattern), lambda gap: F.length(gap))
        return bind(gaps, lambda gap: F.aggregate(
            F.transform(found, lambda hit, i: F.struct(hit.alias("hit"), F.get(gap, i).alias("gap"))),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
            lambda acc, x: F.struct(
                (acc["at"] + x["gap"] + F.length(x["hit"])).alias("at"),
                F.when(x["hit"].rlike(rule.keep), F.concat(acc["spans"], F.array(F.struct(
                    (acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + F.length(x["hit"])).alias("end")))))
                .otherwise(acc["spans"]).alias("spans")),
            lambda acc: acc["spans"]))

    return F.when(text.rlike(rule.pattern), bind(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), place))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in rows (``blob``, ``text``, ``rules``: ids to search for): ``blob, rule, kind, start, end``."""
    def found(rule: Rule) -> Column:
        spans = F.transform(_spans(F.col("text"), rule),
                            lambda s: F.struct(F.lit(rule.id).alias("rule"), F.lit(rule.kind).alias("kind"), s.start, s.end))
        return F.when(F.array_contains("rules", rule.id), spans)

    return blobs.select("blob", F.inline(F.flatten(F.array_compact(F.array(*[found(rule) for rule in rules])))))


def blob_id(text: str | Column = "text") -> Column:
    return F.sha2(or_empty(text), 256)


def update_ledger(spark: SparkSession, versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at folder ``ledger`` lacks; return its findings for ``rules``.

    ``versions`` has one row per path and version, with its ``text`` (null:
    empty).  Findings are written before the list of scanned pairs, so a run
    that stops in between is repeated and not skipped; doubled findings of such
    a repeat are removed on reading.
    """
    scanned, findings = f"{ledger}/scanned", f"{ledger}/findings"
    wanted = F.array(*[F.lit(rule.id) for rule in rules])
    done = spark.read.parquet(scanned).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done")) \
        if file_status(spark, scanned) else None

    blobs = versions.select(blob_id().alias("blob")).distinct()
    if done is None:
        lacking = blobs.withColumn("rules", wanted)
    else:
        lacking = blobs.join(done, "blob", "left").withColumn(
            "rules", F.when(F.col("done").isNull(), wanted).otherwise(F.array_except(wanted, "done"))).drop("done").where(F.size("rules") > 0)
    # Written first, so that Spark knows its size: a few new blobs are sent to every task, and known texts are dropped where they are read.
    pending = f"{ledger}/pending/{uuid.uuid4().hex}"
    lacking.write.parquet(pending)
    unseen = spark.read.parquet(pending)
    texts = versions.select(blob_id().alias("blob"), or_empty("text").alias("text"))
    if done is not None:
        texts = texts.join(unseen.select("blob"), "blob", "left_semi")
    # Copies collapse to one row inside each task before the shuffle.
    scan(texts.groupBy("blob").agg(F.first("text").alias("text")).join(unseen, "blob"), rules).write.mode("append").parquet(findings)
    unseen.write.mode("append").parquet(scanned)
    return spark.read.parquet(findings).where(F.col("rule").isin([rule.id for rule in rules])).distinct()


def findings_by_path(versions: DataFrame, findings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``versions`` (without its text) with ``spans``: an array of (start, place, kind, end), sorted.

    ``place`` is the rule's place in ``rules``.  Rows without findings have an
    empty array.
    """
    place = F.coalesce(*[F.when(F.col("kind") == rule.kind, i) for i, rule in enumerate(rules)])
    per_blob = findings.groupBy("blob").agg(F.sort_array(F.collect_list(
        F.struct("start", place.alias("place"), "kind", "end"))).alias("spans"))
    rest = [c for c in versions.columns if c not in ("text", "spans", "blob")]
    return versions.select(*rest, blob_id().alias("blob")).join(per_blob, "blob", "left") \
        .withColumn("spans", F.coalesce("spans", F.array().cast(per_blob.schema["spans"].dataType)))
