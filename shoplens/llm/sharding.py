"""Shards that each hold the corpus mixture, by proportional interleaving.

Rows are shuffled by a seeded hash within their source and ranked; rank over
source size is a fraction that advances through every source at the same
pace.  Sorting all rows by it interleaves the sources in proportion, so any
contiguous cut has the mixture of the whole.  Shards are equal cuts: their
row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.ordering import group_key, running_totals
from shoplens.llm.text import or_empty

SHARDS = 16
SEED = 17


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (int, 0 to ``shards`` - 1) and ``slot`` (long, 0, 1, 2, ... within the shard).

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  A null source is a
    source of its own.  Rows with equal ids are ordered by their text; wholly
    equal rows take neighbouring places.  An empty table stays empty.  Columns
    of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    n_rows = docs.count()
    mark = F.xxhash64(F.lit(seed), "doc_id", F.crc32(or_empty("text")))
    shuffled = docs.select(F.struct(*kept).alias("_row"), group_key("source").alias("_source"), mark.alias("_mark"),
                           F.col("doc_id").alias("_id"), F.lit(1).cast("long").alias("_one"))
    ranked = running_totals(shuffled, "_source", "_mark", ["_id"], "_one", n_rows)
    pace = (F.col("total_before") + 0.5) / F.col("group_total")
    merged = ranked.select("_row", "_source", "_mark", "_id", "_one", F.lit("").alias("_all"),
                           ((pace - 0.5) * F.lit(2.0 ** 63)).cast("long").alias("_pace"))
    placed = running_totals(merged, "_all", "_pace", ["_source", "_mark", "_id"], "_one", n_rows) \
        .withColumn("shard", F.expr(f"total_before * {shards} div group_total"))
    start = F.expr(f"(shard * group_total + {shards - 1}) div {shards}")
    return placed.select("_row.*", F.col("shard").cast("int").alias("shard"), (F.col("total_before") - start).alias("slot"))
