"""Find benchmark items inside training documents.

1. An item-sized window is laid over a document wherever a five-word shingle
   lines it up with an item.  A window of similarity t shares that part of the
   item's shingles, so looking up a little more than the share 1 - t of them
   misses no such window.
2. Windows and items get a 64-bit SimHash of their words.  The fingerprint is
   cut into sixteen blocks; two fingerprints at most 15 bits apart are equal in
   one of them, so a lookup of every block finds all items inside the radius.
   A window is looked up among the items that laid it only, which keeps the
   number of candidates from growing with the benchmark.  A window of similarity
   0.8 is about 9 bits away from its item, and one or two in a hundred are
   outside.
3. The exact similarity of the shingle multisets (shared over total count)
   decides.

The items are a query set: their shingles go to every task in blocks of
bounded size, and the documents' words are read once per block.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import SHINGLE_WORDS, bind, exploded_windows, or_empty, window_hashes, words

MIN_SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 16, 4
RADIUS = BLOCKS - 1
SHINGLES_PER_LOOKUP = 500_000


def simhash(elements: Column) -> Column:
    """64-bit fingerprint: bit b is set if more than half of the elements' hashes have it."""
    return bind(F.transform(elements, lambda w: F.xxhash64(w)), _majority)


def _majority(hashes: Column) -> Column:
    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0).cast("long"),
                           lambda n, h: n + F.call_function("shiftright", h, b).bitwiseAND(F.lit(1).cast("long")))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda acc, b: acc.bitwiseOR(bit(b)))


def _block(fingerprint: Column, k: Column | int) -> Column:
    shifted = F.call_function("shiftright", fingerprint, (F.lit(k) if isinstance(k, int) else k) * BLOCK_BITS)
    return shifted.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1).cast("long"))


def _numbered(shingles: Column) -> Column:
    """Each shingle hashed with how often it came before, so that set operations count repeats."""
    return bind(F.array_sort(shingles),
                lambda s: F.transform(s, lambda x, i: F.xxhash64(x, i - F.array_position(s, x).cast("int"))))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle arrays: repeats count as often as they occur."""
    shared = F.size(F.array_intersect(_numbered(a), _numbered(b)))
    return shared / (F.size(a) + F.size(b) - shared)


def text_mark() -> Column:
    """Copies of a text share the mark; everything up to the last step is done once per mark."""
    return F.xxhash64(or_empty("text"))


def contaminated(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Best match of each document with each item it contains.

    Returns ``doc_id, item_id, start_word, n_words, distance, similarity``.
    Items under five words are too short to be told from chance and match
    nothing; null texts are empty.  A repeated row of ``docs`` gives its
    matches again, a repeated item does not.
    """
    matches = _matches(docs, items, min_similarity)
    return docs.select("doc_id", text_mark().alias("_mark")).join(matches, "_mark").drop("_mark")


def without_contaminated(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents that contain no benchmark item; they stay as they are."""
    bad = _matches(docs, items, min_similarity).select("_mark").distinct()
    return docs.join(bad, text_mark() == bad["_mark"], "left_anti")


def _matches(docs: DataFrame, items: DataFrame, min_similarity: float) -> DataFrame:
    worded = items.select("item_id", words("text").alias("item_words")) \
        .where(F.size("item_words") >= SHINGLE_WORDS).distinct().withColumn("_item", F.xxhash64("item_words"))
    texts = worded.dropDuplicates(["_item"]).select(
        "_item", "item_words", window_hashes(F.col("item_words"), SHINGLE_WORDS).alias("item_shingles"))
    looked_up = F.floor(F.size("item_shingles") * (1 - min_similarity) + 1e-9).cast("int") + 1
    seeds = texts.select("_item", F.size("item_words").alias("n_words"), F.size("item_shingles").alias("_n"),
                         looked_up.alias("_m"), F.posexplode("item_shingles").alias("_at", "shingle")) \
        .where(F.expr("(_at + 1) * _m div _n > _at * _m div _n"))  # spread evenly over the item
    block = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("_k")
    prints = _windows(docs, seeds).withColumn("_print", simhash(F.col("words"))) \
        .select("_mark", "start_word", "words", "_print", F.explode("items").alias("_item")) \
        .select("*", block).withColumn("_value", _block(F.col("_print"), F.col("_k")))
    index = texts.select("_item", "item_shingles", simhash(F.col("item_words")).alias("_item_print")) \
        .select("*", block).withColumn("_value", _block(F.col("_item_print"), F.col("_k")))
    apart = F.col("_print").bitwiseXOR(F.col("_item_print"))
    first = F.coalesce(*[F.when(_block(apart, k) == 0, k) for k in range(BLOCKS)])
    # The index grows with the benchmark, so it is never sent whole to every task.
    close = prints.join(index.hint("merge"), ["_item", "_k", "_value"]) \
        .where((F.col("_k") == first) & (F.bit_count(apart) <= RADIUS)) \
        .withColumn("similarity", similarity(window_hashes(F.col("words"), SHINGLE_WORDS), F.col("item_shingles"))) \
        .where(F.col("similarity") >= min_similarity)
    best = F.max_by(F.struct("start_word", F.size("words").alias("n_words"), F.bit_count(apart).alias("distance"), "similarity"),
                    F.struct("similarity", -F.col("start_word")))
    found = close.groupBy("_mark", "_item").agg(best.alias("_best"))
    return found.join(worded.select("_item", "item_id").hint("merge"), "_item").select("_mark", "item_id", "_best.*")


def _windows(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """The item-sized windows that the seed shingles lay over each distinct text: ``_mark, start_word, words, items``."""
    rows = exploded_windows(docs.select(text_mark().alias("_mark"), words("text").alias("_words")),
                            "_words", SHINGLE_WORDS, "_pos", "shingle").select("_mark", "_pos", "shingle")
    blocks = max(1, ceil(seeds.count() / SHINGLES_PER_LOOKUP))
    laid = []
    for block in range(blocks):
        part = seeds.where(F.pmod(F.xxhash64("_item", "_at"), F.lit(blocks)) == block)
        start = F.col("_pos") - F.col("_at")
        laid.append(rows.join(F.broadcast(part.select("shingle", "_at", "n_words", "_item")), "shingle").select(
            "_mark", F.greatest(start, F.lit(0)).alias("start"), (start + F.col("n_words")).alias("end"), "_item"))
    spans = reduce(DataFrame.union, laid).groupBy("_mark", "start", "end").agg(F.collect_set("_item").alias("items")) \
        .groupBy("_mark").agg(F.collect_list(F.struct("start", "end", "items")).alias("_spans"))
    cut = docs.select(text_mark().alias("_mark"), "text").join(spans, "_mark").select("_mark", F.explode(
        bind(words("text"), lambda w: F.transform("_spans", lambda s: F.struct(
            s.start.alias("start_word"), F.slice(w, s.start + 1, s.end - s.start).alias("words"), s["items"].alias("items"))))).alias("_window"))
    return cut.select("_mark", "_window.*").dropDuplicates(["_mark", "start_word", "words"])
