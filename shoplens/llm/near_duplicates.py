"""Join documents whose word shingles are similar, through a forest of MinHash tries.

Every text gets one key for each of ``TREES`` tries: ``DEPTH`` bytes, each taken
from one MinHash value.  A node of a trie is the run of sorted keys that begin
with the same bytes, so a shorter prefix is a shift of the key.  Texts that meet
in a node of any trie are candidates, and candidates form groups.

The first round matches long prefixes.  Each further round drops one byte and
compares again only the groups that grew by it, until a round changes the links
of no more than one linked text in a thousand (``TARGET_RECALL``).  How short
the prefixes get therefore depends on how close the texts of the corpus are.

Exact similarities are worked out inside a group's task, where each text's
shingles travel once.  Groups beyond ``GROUP_TEXTS`` are cut into parts and
every pair of parts is a task of its own, so no task holds a whole large group
and no pair of texts is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import arrays
from shoplens.llm.components import connected_components
from shoplens.llm.text import SHINGLE_WORDS, or_empty, word_hashes
from shoplens.session import shared_dir

MIN_SIMILARITY = 0.8
TREES, DEPTH = 32, 8  # eight bytes make a long
FIRST_RECALL, TARGET_RECALL = 0.99, 0.999
GROUP_TEXTS, GROUP_WORDS = 1000, 2_000_000
_COLUMNS = 1 << 14


def first_depth(similarity: float, recall: float = FIRST_RECALL) -> int:
    """The longest prefix at which two texts of ``similarity`` meet in some trie with probability ``recall``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity ** depth) ** TREES < recall:
        depth -= 1
    return depth


def _signatures():
    factors = np.random.default_rng(11).integers(0, 1 << 63, (TREES, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = arrays.flat(batch.column("words"))
            for first, last in arrays.pieces(bounds, 100_000):
                own = bounds[first:last + 1]
                values, cuts = arrays.shingles(words[own[0]:own[-1]], own - own[0], SHINGLE_WORDS)
                worded = np.flatnonzero(np.diff(cuts))
                keys = np.zeros((len(worded), TREES), np.uint64)
                for tree in range(TREES if len(worded) else 0):
                    for factor in factors[tree]:
                        least = arrays.mix(np.minimum.reduceat(values * factor, cuts[worded]))
                        keys[:, tree] = keys[:, tree] << np.uint64(8) | least & np.uint64(255)
                yield pa.RecordBatch.from_arrays([
                    batch.column("text_id").slice(first, last - first).take(pa.array(worded)),
                    pa.array(np.diff(own)[worded]),
                    pa.ListArray.from_arrays(np.arange(len(worded) + 1, dtype=np.int32) * TREES, keys.ravel().view(np.int64))],
                    ["text_id", "n_words", "keys"])

    return sign


def _similar(values: np.ndarray, cuts: np.ndarray, min_similarity: float) -> np.ndarray:
    """Which rows of shingles are similar, as a boolean matrix."""
    n = len(cuts) - 1
    row = np.repeat(np.arange(n), np.diff(cuts))
    order = np.lexsort((row, values))
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[new], row[new]
    sizes = np.bincount(row, minlength=n)
    _, column, often = np.unique(values, return_inverse=True, return_counts=True)
    shared_column = np.cumsum(often > 1) - 1
    held = often[column] > 1
    column, row = shared_column[column[held]], row[held]
    both = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        part = np.zeros((n, min(_COLUMNS, int(column[b - 1]) - low + 1)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        both += part @ part.T
    return both >= min_similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-4


def _smallest_reached(similar: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id that it reaches over any number of links."""
    hubs, left = ids.copy(), np.ones(len(ids), bool)
    for first in np.argsort(ids):
        reached = np.array([first])[left[[first]]]
        while len(reached):
            hubs[reached], left[reached] = ids[first], False
            reached = np.flatnonzero(similar[reached].any(axis=0) & left)
    return hubs


def _verify(min_similarity: float):
    def verify(table: pa.Table) -> pa.Table:
        """Links of each text within one task's groups, and the smallest text each one connects to."""
        table = table.combine_chunks()
        group = table.column("group").to_numpy()
        table = table.take(pa.array(np.argsort(group, kind="stable")))
        group, ids, side, copies = (table.column(c).to_numpy() for c in ("group", "text_id", "side", "copies"))
        words, bounds = arrays.flat(table.column("words").combine_chunks())
        values, cuts = arrays.shingles(words, bounds, SHINGLE_WORDS)
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        links, hubs = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for a, b in zip(starts, [*starts[1:], len(ids)]):
            similar = _similar(values[cuts[a]:cuts[b]], cuts[a:b + 1] - cuts[a], min_similarity)
            np.fill_diagonal(similar, False)
            if side[a:b].any():  # two parts of a large group: what links inside a part is another task's work
                similar &= side[a:b, None] != side[None, a:b]
            links[a:b] = similar @ copies[a:b]
            hubs[a:b] = _smallest_reached(similar, ids[a:b])
        return pa.table({"text_id": ids, "links": links, "hub": hubs})

    return verify


def _grouped(keys: DataFrame, depth: int) -> DataFrame:
    """``text_id, group, n_words`` of all texts that meet others in some trie within ``depth`` bytes."""
    placed = keys.withColumn("node", F.shiftrightunsigned("key", 64 - 8 * depth))
    hubs = placed.groupBy("node").agg(F.min("text_id").alias("hub"), F.max("text_id").alias("_last")).where("hub != _last")
    met = placed.join(hubs, "node").groupBy("text_id", "hub").agg(F.first("n_words").alias("n_words")).checkpoint()
    groups = connected_components(met.where("text_id != hub").select(F.col("text_id").alias("a"), F.col("hub").alias("b")))
    return groups.join(met.groupBy("text_id").agg(F.first("n_words").alias("n_words")), F.col("node") == F.col("text_id")) \
        .select("text_id", F.col("label").alias("group"), "n_words").checkpoint()


def _tasks(groups: DataFrame, before: DataFrame | None) -> DataFrame:
    """``text_id, group, side, task`` for the groups that hold texts of more than one group of ``before``.

    A group of several parts gets one task for each pair of parts (i <= j); a
    group of one part shares a task with other small groups.
    """
    known = groups.withColumn("_old", F.col("text_id")) if before is None else groups.join(
        before.select("text_id", F.col("group").alias("_old")), "text_id", "left").withColumn("_old", F.coalesce("_old", "text_id"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / GROUP_TEXTS, F.sum("n_words") / GROUP_WORDS)).cast("int")
    grown = known.groupBy("group").agg(parts.alias("parts"), F.min("_old").alias("_low"), F.max("_old").alias("_high")) \
        .where("_low != _high").select("group", "parts")
    bundles = max(1, groups.count() * 2 // GROUP_TEXTS)
    return groups.join(grown, "group") \
        .withColumn("_part", F.pmod(F.xxhash64("text_id"), F.col("parts")).cast("int")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("_other")) \
        .withColumns({"_i": F.least("_part", "_other"), "_j": F.greatest("_part", "_other")}) \
        .select("text_id", "group", (F.col("_part") != F.col("_i")).cast("int").alias("side"),
                F.when(F.col("parts") == 1, F.pmod(F.xxhash64("group"), F.lit(bundles)))
                .otherwise(F.xxhash64("group", "_i", "_j")).alias("task"))


def _verified(docs: DataFrame, texts: DataFrame, tasks: DataFrame, min_similarity: float) -> DataFrame:
    """``text_id, hub, links`` from the exact similarities within each task."""
    one_copy = docs.select(F.xxhash64(or_empty("text")).alias("_text"), F.col("doc_id").alias("_id"), "text")
    # The id is a join key too, so the copies of a common text do not meet in one task.
    loaded = tasks.join(texts, "text_id") \
        .join(one_copy, (F.col("text_id") == F.col("_text")) & F.col("first_id").eqNullSafe(F.col("_id"))) \
        .dropDuplicates(["text_id", "task"]) \
        .select("text_id", "group", "side", "copies", "task", word_hashes("text").alias("words"))
    return loaded.groupBy("task").applyInArrow(_verify(min_similarity), "text_id long, links long, hub long") \
        .groupBy("text_id", "hub").agg(F.sum("links").alias("links")).checkpoint()


def _links(verified: DataFrame) -> DataFrame:
    return verified.groupBy("text_id").agg(F.sum("links").alias("links")).where("links > 0")


def _forest_join(docs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """``text_id, hub, links``: shorten the matched prefixes until the links settle."""
    keys = docs.select(F.xxhash64(or_empty("text")).alias("text_id"), word_hashes("text").alias("words")) \
        .mapInArrow(_signatures(), "text_id long, n_words long, keys array<long>") \
        .select("text_id", "n_words", F.explode("keys").alias("key")) \
        .groupBy("key", "text_id").agg(F.first("n_words").alias("n_words")).checkpoint()
    depth = first_depth(min_similarity)
    groups = _grouped(keys, depth)
    verified = _verified(docs, texts, _tasks(groups, None), min_similarity)
    while depth > 1:
        depth -= 1
        wider = _grouped(keys, depth)
        tasks = _tasks(wider, groups).checkpoint()
        again = _verified(docs, texts, tasks, min_similarity)
        before = _links(verified)
        changed = _links(again).join(before.withColumnRenamed("links", "_links"), "text_id", "left") \
            .where(~F.col("links").eqNullSafe(F.col("_links"))).count()
        verified = verified.join(tasks.select("text_id").distinct(), "text_id", "left_anti").unionByName(again).checkpoint()
        groups = wider
        if changed <= (1 - TARGET_RECALL) * _links(verified).count():
            break
    return verified


def similar_documents(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Class and number of links of every row of ``docs``: ``doc_id, class_id, n_links``
    (then ``text_id`` and ``label``, the hashes that texts and classes go by).

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is at least ``min_similarity``, or if their texts are
    equal (null: empty).  A class is everything that links connect; its id is
    its smallest ``doc_id``, null if it has none.  Texts under five words have
    one shingle of all their words; texts without words only link to equal
    ones.  A text is known by a 64-bit hash.
    """
    shared_dir(docs.sparkSession)
    text_id = F.xxhash64(or_empty("text"))
    texts = docs.select(text_id.alias("text_id"), "doc_id").groupBy("text_id") \
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id")).checkpoint()
    verified = _forest_join(docs, texts, min_similarity)
    classes = connected_components(verified.select(F.col("text_id").alias("a"), F.col("hub").alias("b")))
    links = verified.groupBy("text_id").agg(F.sum("links").alias("links"))
    classed = texts.join(links, "text_id", "left").join(classes, F.col("text_id") == F.col("node"), "left") \
        .select("text_id", "copies", "first_id", F.coalesce("links", F.lit(0)).alias("links"),
                F.coalesce("label", "text_id").alias("label"))
    named = classed.join(classed.groupBy("label").agg(F.min("first_id").alias("class_id")), "label")
    return docs.select("doc_id", text_id.alias("text_id")).join(named, "text_id") \
        .select("doc_id", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), "text_id", "label")


def one_of_each(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the one with the smallest text hash stays.

    Of repeated rows and copies the one with the smallest ``doc_id`` stays, a
    null id only if there is no other; a hash of the whole row decides between
    equal ids.
    """
    classes = similar_documents(docs, min_similarity).select("text_id", "label").distinct()
    best = classes.groupBy("label").agg(F.min("text_id").alias("_best")).select("_best")
    hashed = [field.name for field in docs.schema if "map<" not in field.dataType.simpleString()]
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*hashed)))
    # Copies shrink to one row before anything is joined.
    return docs.groupBy(F.xxhash64(or_empty("text")).alias("_text")).agg(first.alias("_row")) \
        .join(best, F.col("_text") == F.col("_best"), "left_semi").select("_row.*")
