"""Quality rules: text measures, and a likelihood ratio against a trusted target.

The ratio compares two multinomials over hashed words and word pairs: one
fitted on trusted documents, one on the whole corpus.  A document's score is
its mean log ratio per n-gram, so long and short texts compare alike, and a
document is kept if its score reaches a fixed threshold.

Both multinomials have ``buckets`` cells however large the corpus is, so the
model is one array that every task can hold.  Counting combines n-grams in
each task before its shuffle; scoring needs no shuffle at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import bind, or_empty, window_hashes, words

BUCKETS = 1 << 15
TRUSTED_SAMPLE = 20_000
MIN_SCORE = -0.2
REPEAT_WINDOW = 5


def repeated_words(hashes: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words inside a window of ``size`` words that occurs more than once, the first occurrence included."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(placed, lambda p: F.aggregate(
            F.array_sort(F.filter(
                F.transform(p, lambda x, k: F.when((x.h == F.get(p, k - 1).h) | (x.h == F.get(p, k + 1).h), x.i)),
                lambda i: i.isNotNull())),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda acc, i: F.struct((i + size).alias("end"), (acc.n + i + size - F.greatest(acc.end, i)).alias("n")),
            lambda acc: acc.n))

    return bind(window_hashes(hashes, size),
                lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    return bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """The cell of every word and of every pair of neighbouring words."""
    return F.transform(F.concat(hashes, window_hashes(hashes, 2)), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Natural log of target over corpus probability for each n-gram cell, with add-one smoothing.

    ``trusted_ids`` (one column ``doc_id``) names the target documents and is
    sent to every task, so its caller bounds it.  Without any trusted text all
    ratios are 0.
    """
    marked = docs.select("doc_id", words("text").alias("_words")) \
        .join(F.broadcast(trusted_ids.select("doc_id", F.lit(1).alias("_trusted"))), "doc_id", "left")
    placed = marked.select("_trusted", "_words", F.posexplode("_words").alias("_at", "_word"))
    following = F.get("_words", F.col("_at") + 1)
    ngrams = F.array(F.xxhash64("_word"), F.when(following.isNotNull(), F.xxhash64(F.xxhash64("_word"), F.xxhash64(following))))
    cells = placed.select("_trusted", F.explode(ngrams).alias("_ngram")).where(F.col("_ngram").isNotNull()) \
        .select("_trusted", F.pmod("_ngram", F.lit(buckets)).cast("int").alias("cell"))
    counts = cells.groupBy("cell").agg(F.count("_trusted").alias("target"), F.count(F.lit(1)).alias("corpus")).collect()
    target, corpus = sum(r.target for r in counts), sum(r.corpus for r in counts)
    ratios = [math.log((corpus + buckets) / (target + buckets))] * buckets
    for r in counts:
        ratios[r.cell] += math.log((r.target + 1) / (r.corpus + 1))
    return ratios if target else [0.0] * buckets


def trusted_documents(labels: DataFrame, limit: int = TRUSTED_SAMPLE) -> DataFrame:
    """Ids of at most ``limit`` documents labelled as good, the same ones on every run."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def quality_rules(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE,
                  buckets: int = BUCKETS) -> DataFrame:
    """Add measures, the score and the verdict to every row of ``docs``.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``base_failed``, ``score`` and ``kept``.  A null
    or empty text has no words and fails.  Repeated rows each get their own
    row.  Columns of ``docs`` with one of these names are replaced.
    """
    ratios = log_ratios(docs, trusted_documents(labels), buckets)
    model = F.from_json(F.lit("[" + ",".join(f"{x:.6f}" for x in ratios) + "]"), "array<double>")
    text = or_empty("text")

    def measures(w: Column) -> Column:
        return bind(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(h).cast("long").alias("n_repeat_words"),
            F.aggregate(ngram_buckets(h, buckets), F.lit(0.0), lambda acc, cell: acc + F.get(model, cell)).alias("sum")))

    out = docs.withColumn("_m", bind(words("text"), measures)).withColumns({
        "n_words": F.col("_m.n_words"),
        "word_chars": F.col("_m.word_chars"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": repeated_lines(text).cast("long"),
        "n_repeat_words": F.col("_m.n_repeat_words"),
    })
    out = out.withColumn("base_failed", (F.col("n_words") < 10)
                         | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    out = out.withColumn("score", F.when(F.col("n_words") > 0, F.col("_m.sum") / (2 * F.col("n_words") - 1)))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)).drop("_m")
