"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words, and its documents are put in order of
length.  From the longest down, every class of nearly equal lengths gets the whole
number of copies that comes closest to its share; what that takes too much or too
little passes on to the next shorter class.  So the words taken land close to the
target even where a few long texts make up a source.  A document expects its class's
copies over its number of documents.  Expected copies are summed up, one random
offset for the source is added, and a document is emitted once for every whole
number its stretch crosses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.ordering import group_key, running_totals
from shoplens.llm.text import words

WEIGHTS = (5, 2, 1)
MAX_REPEAT = 3
SEED = 29


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """One row per source: ``_source``, ``source_size`` and ``target``, from rows with ``source`` and ``_size``.

    Sources in code point order, null last, take the weights in turn and share
    the size of the whole corpus.  A target stops at ``max_repeat`` times its
    source's size; what is over is shared among the others by weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    capped = sizes.select(group_key("source").alias("_source"), "source_size",
                          F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights)).alias("_weight"),
                          (F.col("source_size") * max_repeat).alias("_cap"))
    # Sources reach their cap in order of cap per weight.  The level is what a unit of weight gets.
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source")
    earlier, everyone = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0))
    sharing = F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    levels = capped.withColumn("_level", left / sharing)
    open_level = F.max(F.when(F.col("_cap") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(everyone)
    return levels.select("_source", "source_size", F.least(
        F.col("_cap").cast("double"), F.coalesce(open_level * F.col("_weight"), F.col("_cap").cast("double"))).alias("target"))


def class_copies(classes: DataFrame, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """``_source, _length, _copies`` from ``_source, _length, _n, _size, _ratio``, one row per class of lengths."""
    in_order = F.reverse(F.array_sort(F.collect_list(F.struct("_length", "_n", "_size", "_ratio"))))

    def share(done, c):
        wanted = F.when(c._size > 0, (c._ratio * c._size + done.carried) * c._n / c._size).otherwise(c._ratio * c._n)
        copies = F.least(F.greatest(F.round(wanted), F.lit(0.0)), (c._n * max_repeat).cast("double"))
        carried = done.carried + c._ratio * c._size - copies * c._size / c._n
        return F.struct(carried.alias("carried"), F.concat(done.classes, F.array(F.struct(
            c._length.alias("_length"), copies.cast("long").alias("_copies")))).alias("classes"))

    start = F.struct(F.lit(0.0).alias("carried"), F.array().cast("array<struct<_length:int,_copies:bigint>>").alias("classes"))
    return classes.groupBy("_source").agg(in_order.alias("_all")) \
        .select("_source", F.inline(F.aggregate("_all", start, share, lambda done: done.classes)))


def _taken(docs: DataFrame, size: str | None, weights: tuple[float, ...], max_repeat: int, seed: int) -> DataFrame:
    """``_row`` (the row of ``docs``), ``source_size``, ``target`` and ``copies``."""
    words_in = (F.col(size) if size else F.size(words("text"))).cast("long")
    sized = docs.select(F.struct(*docs.columns).alias("_row"), "source", F.col("doc_id").alias("_id"), words_in.alias("_size")) \
        .withColumn("_length", F.floor(F.log2(F.col("_size") + 1) * 16).cast("int"))
    classes = sized.groupBy("source", "_length").agg(F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(classes, weights, max_repeat).withColumn("_ratio", ratio)
    named = classes.withColumn("_source", group_key("source")).join(targets, "_source")
    # A class is a group of its own, so that sums start anew in each; the classes before it add whole numbers only.
    about = named.join(class_copies(named, max_repeat), ["_source", "_length"]).select(
        F.struct("_source", "_length").alias("_class"), "source_size", "target", "_copies", "_n")
    rows = sized.withColumns({"_class": F.struct(group_key("source").alias("_source"), "_length"), "_one": F.lit(1).cast("long"),
                              "_mark": F.xxhash64(F.lit(seed), "_id", "_size")}).drop("_length", "source")
    summed = running_totals(rows, "_class", "_mark", ["_id", "_size"], "_one", docs.count(), about=about)
    # In units of 1 / _n copies; whole copies for everyone are set apart, which keeps the sums small.
    everyone, rest = F.expr("_copies div _n"), F.col("_copies") % F.col("_n")
    offset = F.floor(F.pmod(F.xxhash64(F.lit(seed), "_class._source"), F.lit(1 << 24)) / (1 << 24) * F.col("_n"))
    # A stretch shorter than one copy crosses a whole number if it does not fit in what is left of the present one.
    crossed = ((F.col("total_before") * rest + offset) % F.col("_n") + rest >= F.col("_n")).cast("long")
    return summed.select("_row", "source_size", "target", (everyone + crossed).cast("long").alias("copies"))


def systematic_copies(docs: DataFrame, size: str | None = None, weights: tuple[float, ...] = WEIGHTS,
                      max_repeat: int = MAX_REPEAT, seed: int = SEED) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (long: how often the mix takes the row).

    A column of ``docs`` with one of these names is replaced; ``mixed`` keeps all.
    ``docs`` needs ``doc_id`` and ``source``, and ``text`` unless the long
    column ``size`` already gives the number of words.  Rows without words
    follow the same rule and add nothing to the size.  Repeated rows count one
    by one.  A source without any words has target 0 and is left out.
    """
    added = ("source_size", "target", "copies")
    return _taken(docs, size, weights, max_repeat, seed).select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in added], *added)


def mixed(docs: DataFrame, size: str | None = None, weights: tuple[float, ...] = WEIGHTS,
          max_repeat: int = MAX_REPEAT, seed: int = SEED) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with the columns of ``docs`` as they are."""
    taken = _taken(docs, size, weights, max_repeat, seed).where(F.col("copies") > 0)
    return taken.select("_row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
