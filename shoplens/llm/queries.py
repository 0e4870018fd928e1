"""Reports over a folder of tables: each reads ``<folder>/documents.parquet`` and what else it needs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import alignment, decontamination, language_model, mixing, near_duplicates, quality, repeats, secrets, sharding, toxicity
from shoplens.llm.text import or_empty, words
from shoplens.session import job_dir, shared_dir
from shoplens.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run, where every executor can reach it."""
    return f"{shared_dir(spark)}/shoplens/llm/{name}-{uuid.uuid4().hex}"


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 16 shards of equal row counts that all have the corpus mixture."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", (F.octet_length(or_empty("text")) + 1).cast("long").alias("size"),
                        F.crc32(or_empty("text")).alias("text_crc32"), F.crc32(or_empty("text")).cast("string").alias("text"))
    return sharding.assign_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources' target weights takes from every document."""
    docs = read(spark, folder, "documents").select("doc_id", "source", F.size(words("text")).cast("long").alias("size"))
    shared_dir(spark)
    taken = mixing.systematic_copies(docs.checkpoint(), size="size")
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans as ``kind:start:end`` in code points.

    Each folder has one ledger, so a rerun only scans texts that are new to it.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = secrets.findings_by_path(docs, secrets.update_ledger(spark, docs, job_dir(spark, "secret_ledger", folder)))
    base = F.filter("spans", lambda s: s.kind.isin(*secrets.BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in secrets.BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, likelihood-ratio score and keep-or-drop verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return quality.quality_rules(docs, read(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages found elsewhere are taken out."""
    kept = repeats.without_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a fifth of the ids is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return language_model.score_texts(read(spark, folder, "documents"), held_out)


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, graded as in ``labels``, and whether it is worth a reviewer's look."""
    graded = read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("grade"))
    scored = toxicity.severity(read(spark, folder, "documents"), graded)
    return scored.withColumn("toxic", F.col("severity") >= toxicity.FLAGGED_SEVERITY)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the place."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def similar_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of similar documents that each document belongs to, and its number of links."""
    return near_duplicates.similar_documents(read(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens line up between two tokenizers, and how usual its links are in the corpus."""
    index = alignment.index_documents(read(spark, folder, "documents"), alignment.Tokenizers(), run_dir(spark, "alignment"))
    return alignment.document_scores(index).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
