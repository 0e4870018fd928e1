"""Score texts with a hierarchical Pitman-Yor language model of word pairs.

A word is drawn in the restaurant of the word before it; at the start of a text
that is the end of another.  All these restaurants share one parent over single
words, whose own parent is the uniform distribution.  Customers are seated by
Gibbs sampling: every sweep seats each pair's customers anew, given the tables
of the sweep before.  Tables are averaged over the last sweeps.  A pair seen
once has one table whatever happens, so sweeps only visit the others.

The score of a text is a sum over terms: each word adds the logarithms of its
own probability and of leaving its restaurant for the parent, and each pair
that was seen adds what it is likelier than that.  All counts grow with the
corpus and stay in tables.  Only the most frequent terms, ``HEAD_TERMS`` at
most, go to every task.  All others stay in buckets, which parcels of texts ask
for what they need; questions and answers travel in arrays.

Most pairs occur once.  What such a pair adds follows from its two words, and a
text that was learnt from has no unseen pair.  So only those single pairs get a
term that a held-out text asks for, or that have a word which not every task has.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import arrays
from shoplens.llm.text import or_empty
from shoplens.session import shared_dir, short_lived_shuffles

HEAD_TERMS = 1 << 20
SWEEPS, AVERAGED = 4, 2
DISCOUNT, STRENGTH = 0.6, 20.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 100.0
PIECE_BYTES = 4_000_000
PARCEL_TOKENS = 1_000_000
BUCKET_BYTES = 2_000_000
_IS_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
END = 1  # stands for the end of a text; word hashes are evenly spread, so none is likely to be 1


def tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, A-Z in lower case, then the end; and row bounds.

    A word's hash is a polynomial in its bytes, taken as a difference of
    running sums, so that a whole column takes a few passes over its bytes.
    """
    data, all_bounds = arrays.flat_bytes(texts)
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in arrays.pieces(all_bounds, PIECE_BYTES):
        text, bounds = data[all_bounds[first]:all_bounds[last]], all_bounds[first:last + 1] - all_bounds[first]
        inside = ~_IS_GAP[text]
        apart = np.zeros(len(text) + 1, bool)  # before each byte: no word runs on across here
        apart[bounds] = True
        apart[1:] |= ~np.append(inside[1:], False)
        apart[1:-1] |= ~inside[:-1]
        start, stop = np.flatnonzero(inside & apart[:-1]), np.flatnonzero(inside & apart[1:]) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[text] * _powers(_BASE, len(text)))])
        word = arrays.mix((sums[stop] - sums[start]) * _powers(_INVERSE, len(text))[start])
        ends = np.searchsorted(start, bounds)
        found.append(np.insert(word, ends[1:], np.uint64(END)))
        counts.append(np.diff(ends) + 1)
    return np.concatenate(found), np.cumsum(np.concatenate(counts))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 1 to ``n``, modulo 2^64."""
    return np.cumprod(np.full(n, base, np.uint64))


def contexts_of(words: np.ndarray) -> np.ndarray:
    """The word before each token; every text ends with ``END``, so the next one starts after it."""
    return np.concatenate([np.full(1, END, np.uint64), words])[:len(words)]


def pair_terms(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Terms of word pairs are even, those of single words odd."""
    return ((context << np.uint64(1)) ^ word) & ~np.uint64(1)


def find(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands among ``sorted_values``, and whether it does."""
    place = np.minimum(np.searchsorted(sorted_values, values), max(len(sorted_values) - 1, 0))
    return place, sorted_values[place] == values if len(sorted_values) else np.zeros(len(values), bool)


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, key: np.ndarray) -> np.ndarray:
    """Tables that each dish's customers end up at when they sit down one after the other.

    ``pull`` is the weight of a new table serving the dish.  Past the first 64
    customers of a dish they come in blocks of a sixteenth of those seated, and
    a block opens its expected number of tables, rounded at random.
    """
    tables = (customers > 0).astype(np.float64)
    active, seated, step = np.flatnonzero(customers > 1), 1, 0
    while len(active):
        block = np.minimum(max(1, seated // 16) if seated >= 64 else 1, customers[active] - seated)
        weight = pull[active]
        opens = block * weight / (weight + seated - discount * tables[active])
        chance = (arrays.mix(key[active] + np.uint64(step)) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        tables[active] += np.floor(opens + chance)
        seated += max(1, seated // 16) if seated >= 64 else 1
        step += 1
        active = active[customers[active] > seated]
    return np.minimum(tables, customers)


@dataclass
class Root:
    """Totals of the restaurant over single words."""

    customers: float
    tables: float
    vocabulary: int

    def new(self) -> float:
        """Weight of a new table for any one word."""
        return (ROOT_STRENGTH + ROOT_DISCOUNT * self.tables) / (self.vocabulary + 1)

    def chance(self, customers: Column | float, tables: Column | float) -> Column | float:
        return (customers - ROOT_DISCOUNT * tables + self.new()) / (ROOT_STRENGTH + self.customers)


def _frequent_words(texts: DataFrame) -> np.ndarray:
    """The most frequent words of a sample; they only decide how pairs are dealt out."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    counted = texts.select("text").sample(0.01, 1).mapInArrow(emit, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.array([r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(1000).collect()], np.int64)


def _summed(context: np.ndarray, word: np.ndarray, n: np.ndarray, asked: np.ndarray) -> list[np.ndarray]:
    """Each pair once, by context, with the sums of ``n`` and ``asked``."""
    def new(order: np.ndarray) -> np.ndarray:
        return np.append(True, (word[order[1:]] != word[order[:-1]]) | (context[order[1:]] != context[order[:-1]]))[:len(order)]

    half = (context & np.int64(-1 << 32)) | (word >> np.int64(32) & np.int64((1 << 32) - 1))  # one key sorts much faster than two
    order = np.argsort(half)
    is_new = new(order)
    if np.any(is_new[1:] & (half[order[1:]] == half[order[:-1]])):
        order = np.lexsort((word, context))
        is_new = new(order)
    context, word, first = context[order], word[order], np.flatnonzero(is_new)
    return [context[first], word[first], *(np.add.reduceat(x[order], first) if len(first) else x for x in (n, asked))]


def count_pairs(texts: DataFrame, buckets: int) -> DataFrame:
    """``context, word, n, asked``: how often each word follows each other in texts that are not held out, and in those that are.

    Pairs travel in arrays by context, which take half the room of rows.  The
    pairs of a frequent context are dealt out by both words.
    """
    frequent = _frequent_words(texts)
    names = ["context", "word", "n", "asked"]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, bounds = tokens(batch.column("text"))
            unlearnt = np.repeat(batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(bounds)).astype(np.int64)
            for first, last in arrays.pieces(bounds, PARCEL_TOKENS):
                word, held_out = (x[bounds[first]:bounds[last]] for x in (flat, unlearnt))
                pairs = _summed(contexts_of(word).view(np.int64), word.view(np.int64), 1 - held_out, held_out)
                spread = np.where(np.isin(pairs[0], frequent), pairs[1], 0)
                bucket = arrays.mix((pairs[0] ^ spread).view(np.uint64)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
                used, cuts = np.unique(bucket[order], return_index=True)
                cuts = pa.array(np.append(cuts, len(order)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), *(pa.ListArray.from_arrays(cuts, pa.array(x[order])) for x in pairs)],
                                                 ["bucket", *names])

    def merge(table: pa.Table) -> pa.Table:
        pairs = _summed(*(table.column(c).combine_chunks().flatten().to_numpy() for c in names))
        return pa.table(dict(zip(names, pairs))).filter(pa.array(pairs[2] > 0))

    return texts.mapInArrow(emit, "bucket long, " + ", ".join(f"{c} array<long>" for c in names)) \
        .groupBy("bucket").applyInArrow(merge, ", ".join(f"{c} long" for c in names))


def _seat_pairs(sweep: int):
    def seat_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "word"))
            key = arrays.mix(pair_terms(context, word) + np.uint64(sweep << 20))
            tables = seat(batch.column("n").to_numpy(), batch.column("pull").to_numpy(), DISCOUNT, key)
            total = batch.column("total").to_numpy() + (tables if sweep >= SWEEPS - AVERAGED else 0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("context", "word", "n")), pa.array(tables), pa.array(total)],
                                             ["context", "word", "n", "tables", "total"])

    return seat_pairs


def _seat_root(sweep: int, new: float):
    def seat_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = arrays.mix(batch.column("word").to_numpy().view(np.uint64) + np.uint64(sweep << 20))
            customers = batch.column("customers").to_numpy()
            tables = seat(customers.astype(np.int64), np.full(len(key), new), ROOT_DISCOUNT, key)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)], [*batch.schema.names, "root_tables"])

    return seat_root


class Tables:
    """Tables of one run, in a new folder."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, f"{shared_dir(spark)}/shoplens/llm/language-model-{uuid.uuid4().hex}"

    def stored(self, table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(conf).delete(path, True)


@dataclass
class Model:
    """``words``: ``word, n, chance, leave``; ``pairs``: ``context, word, n, asked``; ``seated``: those seen more than once, with ``tables``."""

    words: DataFrame
    pairs: DataFrame
    seated: DataFrame
    n_tokens: int
    vocabulary: int
    unseen: float

    def base_total(self) -> float:
        return self.n_tokens + 0.5 * (self.vocabulary + 1)


def _model(texts: DataFrame, buckets: int, kept: Tables) -> Model:
    """Seat the customers of all texts that are not held out."""
    stored = kept.stored
    pairs = stored(count_pairs(texts, buckets), "pairs")
    once = F.sum((F.col("n") == 1).cast("double"))
    followers = pairs.groupBy(F.col("context").alias("word")).agg(F.count("n").cast("double").alias("tables"), once.alias("once_tables"))
    # Every word is followed by another or by the end, so both sides have the same words.
    counted = stored(pairs.groupBy("word").agg(F.sum("n").alias("n"), F.count("n").cast("double").alias("customers"), once.alias("once_customers"))
                     .join(followers, "word"), "words")
    words = counted.withColumn("root_tables", F.lit(1.0))
    seated = pairs.where("n > 1").withColumn("total", F.lit(0.0))
    averaged, unseen = [], []
    for sweep in range(SWEEPS):
        if sweep:
            of_word = words.select("word", root.chance(F.col("customers"), F.col("root_tables")).alias("parent"))
            of_context = words.select(F.col("word").alias("context"), (STRENGTH + DISCOUNT * F.col("tables")).alias("leave"))
            pulled = seated.select("context", "word", "n", "total").join(of_context, "context").join(of_word, "word") \
                .withColumn("pull", F.col("leave") * F.col("parent"))
            seated = stored(pulled.mapInArrow(_seat_pairs(sweep), "context long, word long, n long, tables double, total double"), f"pairs-{sweep}")
            here, there = (seated.groupBy(F.col(c).alias("word")).agg(F.sum("tables").alias(f"_{name}"))
                           for c, name in (("context", "tables"), ("word", "customers")))
            summed = counted.join(here, "word", "left").join(there, "word", "left").select(
                "word", "n", *[(F.col(f"once_{c}") + F.coalesce(f"_{c}", F.lit(0.0))).alias(c) for c in ("tables", "customers")])
            if sweep > 1:
                kept.drop(f"pairs-{sweep - 1}")
            words = stored(summed.mapInArrow(_seat_root(sweep, root.new()),
                                             "word long, n long, tables double, customers double, root_tables double"), f"words-{sweep}")
        customers, tables, vocabulary, n_tokens = words.agg(F.sum("customers"), F.sum("root_tables"), F.count("n"), F.sum("n")).first()
        root = Root(customers or 0.0, tables or 0.0, vocabulary)
        if sweep >= SWEEPS - AVERAGED:
            averaged.append(words.select("word", "n", root.chance(F.col("customers"), F.col("root_tables")).alias("chance"),
                                         ((STRENGTH + DISCOUNT * F.col("tables")) / (STRENGTH + F.col("n"))).alias("leave")))
            unseen.append(root.chance(0.0, 0.0))
    single = stored(reduce(DataFrame.union, averaged).groupBy("word")
                    .agg(F.first("n").alias("n"), F.avg("chance").alias("chance"), F.avg("leave").alias("leave")), "single")
    kept.drop("words", *[f"words-{sweep}" for sweep in range(1, SWEEPS)])
    seated = seated.select("context", "word", "n", (F.col("total") / AVERAGED).alias("tables"))
    return Model(single, pairs, seated, int(n_tokens or 0), vocabulary, float(np.mean(unseen)))


def _rounded(log: Column) -> Column:
    """As a float holds it, so that a text's score does not depend on which of its terms are looked up by a join."""
    return log.cast("float").cast("double")


def _terms(model: Model, known: Broadcast, in_head: Callable[[str], Column]) -> DataFrame:
    """``term, n, log, less`` of all terms that tasks cannot work out from the words they have.

    ``less`` is what a text that was learnt from already has of ``log``, as its pair was taken for one seen once.
    """
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_known = np.logical_and(*(find(known.value[0], batch.column(c).to_numpy())[1] for c in ("context", "word")))
            yield batch.filter(pa.array(~all_known | (batch.column("asked").to_numpy() > 0)))

    once = model.pairs.where("n = 1")
    once = once.where("asked > 0") if len(known.value[0]) == model.vocabulary else once.mapInArrow(wanted, once.schema)
    of_context = model.words.select(F.col("word").alias("context"), F.col("n").alias("n_context"), "leave")
    of_word = model.words.select("word", F.col("n").alias("n_word"), "chance")

    def log(n: Column, tables: Column) -> Column:
        return _rounded(F.log10(1 + (n - DISCOUNT * tables) / (STRENGTH + F.col("n_context")) / (F.col("leave") * F.col("chance"))))

    likelier = once.select("context", "word", "n", F.lit(1.0).alias("tables")).union(model.seated) \
        .join(of_context, "context").join(of_word, "word") \
        .withColumn("log", log(F.col("n"), F.col("tables"))) \
        .withColumn("less", F.when(in_head("n_context") & in_head("n_word"), log(F.lit(1), F.lit(1))).otherwise(0)) \
        .select(F.shiftleft("context", 1).bitwiseXOR(F.col("word")).bitwiseAND(F.lit(-2).cast("long")).alias("term"), "n", "log", "less")
    chance = _rounded(F.log10(F.col("chance") * F.col("leave")))
    rare = model.words.where(~in_head("n")).select(F.col("word").bitwiseOR(F.lit(1).cast("long")), "n", chance, F.lit(0.0))
    return likelier.union(rare).select("term", "n", *[F.col(c).cast("float") for c in ("log", "less")])


def _level(n: str) -> Column:
    return F.floor(F.log2(n) * 16).cast("int")


def _head_level(terms: DataFrame) -> int:
    """The lowest level of frequency from which on at most half of ``HEAD_TERMS`` rows are left."""
    room, lowest = HEAD_TERMS // 2, 1 << 30
    for r in sorted(terms.groupBy(_level("n").alias("level")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        lowest = r["level"]
    return lowest


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every row of ``docs``, by a model of the rows where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  ``base_score`` is that of single words with half a count added.
    A null text is empty and has one token, its end.  Repeated rows each count
    in training and each get their row.  Without any training text all words
    are unknown.
    """
    with short_lived_shuffles(docs.sparkSession):
        return _scored(docs.select("doc_id", held_out.alias("held_out"), or_empty("text").alias("text")), Tables(docs.sparkSession))


def _scored(texts: DataFrame, kept: Tables) -> DataFrame:
    """Learn from the texts that are not held out, then score all."""
    spark = texts.sparkSession
    buckets = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    model = _model(texts.select(F.coalesce("held_out", F.lit(True)).alias("held_out"), "text"), buckets, kept)

    def shared(table: DataFrame, *columns: str) -> Broadcast:
        """Columns of a table, sorted by the first, in every task."""
        head = table.select(*columns).toArrow().combine_chunks().sort_by(columns[0])
        return spark.sparkContext.broadcast(tuple(head.column(c).to_numpy() for c in columns))

    least_word = _head_level(model.words)
    known = shared(model.words.where(_level("n") >= least_word), "word", "n", "chance", "leave")
    terms = kept.stored(_terms(model, known, lambda n: _level(n) >= least_word), "terms")
    kept.drop("pairs", f"pairs-{SWEEPS - 1}", "single")
    single = F.col("term").bitwiseAND(F.lit(1).cast("long")) == 1
    least_pair = _head_level(terms.where(~single))
    in_head = ~single & (_level("n") >= least_pair)
    known_pairs = shared(terms.where(in_head), "term", "log")

    buckets = buckets // 2 + 1  # terms take less room than pairs with their words
    sums = "parcel long, text array<int>, n_known array<long>, base_score array<double>, score array<double>, " \
        f"doc_id array<{texts.schema['doc_id'].dataType.simpleString()}>, held_out array<boolean>, n_tokens array<long>"
    asked = texts.mapInArrow(_ask(known, known_pairs, model.base_total(), buckets), f"bucket long, term array<long>, {sums}")
    bucketed = terms.where(~in_head).mapInArrow(_pack(buckets), "bucket long, term array<long>, n array<long>, log array<float>, less array<float>")
    answered = asked.groupBy("bucket").cogroup(bucketed.groupBy("bucket")).applyInArrow(_answer(model.base_total(), model.unseen), sums)
    added = answered.groupBy("parcel").applyInArrow(_add_up, ", ".join(
        f"{c} {texts.schema[c].dataType.simpleString()}" for c in ("doc_id", "held_out")) + ", n_tokens long, n_known long, base_score double, score double")
    return kept.stored(added, "looked_up").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _by_bucket(term: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the terms by bucket, the buckets that have any, and their bounds in that order."""
    bucket = ((term.view(np.uint64) >> np.uint64(1)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    return order, used.astype(np.int64), np.append(first, len(order)).astype(np.int32)


def _pack(buckets: int):
    """Rows of terms as arrays, one row for each bucket of about ``PARCEL_TOKENS`` terms."""
    def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        order, used, cuts = _by_bucket(table.column("term").to_numpy(), buckets)
        return pa.RecordBatch.from_arrays([pa.array(used), *(pa.ListArray.from_arrays(cuts, c.to_numpy()[order]) for c in table.columns)],
                                          ["bucket", *table.column_names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        for batch in batches:
            parts.append(batch)
            if sum(len(part) for part in parts) >= PARCEL_TOKENS:
                yield packed(parts)
                parts = []
        if parts:
            yield packed(parts)

    return pack


def _ask(known: Broadcast, known_pairs: Broadcast, base_total: float, buckets: int):
    """Parcels of texts: a row with their sums over the terms that every task has, then a row of other terms for each bucket.

    Such a row has twice the number of the text beside each term, plus one if the text is held out.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, n, chance, leave), (pairs, logs) = known.value, known_pairs.value
        of_word, of_leaving = np.log10((n + 0.5) / base_total), np.log10(chance * leave).astype(np.float32)
        once = (1 - DISCOUNT) / (STRENGTH + n) / leave
        parcels = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            flat, all_bounds = tokens(batch.column("text"))
            unlearnt = batch.column("held_out").fill_null(True).to_numpy(zero_copy_only=False)
            for first, last in arrays.pieces(all_bounds, PARCEL_TOKENS):
                bounds, texts = all_bounds[first:last + 1] - all_bounds[first], last - first
                word = flat[all_bounds[first]:all_bounds[last]]
                row = np.repeat(np.arange(texts, dtype=np.int32), np.diff(bounds))
                held_out = unlearnt[first:last][row]
                place, hit = find(words, np.append(word, np.uint64(END)).view(np.int64))
                before, after_hit = np.roll(place, 1)[:-1], np.roll(hit, 1)[:-1]  # every text begins after an end
                place, hit = place[:-1], hit[:-1]
                pair = pair_terms(contexts_of(word), word).view(np.int64)
                pair_place, pair_hit = find(pairs, pair)
                single = np.flatnonzero(~pair_hit & hit & after_hit & ~held_out)
                score = np.zeros(len(word))
                score[hit] = of_leaving[place[hit]]
                score[pair_hit] += logs[pair_place[pair_hit]]
                score[single] += np.log10(1 + once[before[single]] / chance[place[single]]).astype(np.float32)

                term = np.concatenate([pair[~pair_hit], word[~hit].view(np.int64) | 1])
                asker = 2 * row + held_out
                asker = np.concatenate([asker[~pair_hit], asker[~hit]])
                order, used, cuts = _by_bucket(term, buckets)
                parcel = next(parcels)

                def in_first(values: np.ndarray | pa.Array) -> pa.ListArray:
                    return pa.ListArray.from_arrays(np.append(0, np.full(len(used) + 1, texts)).astype(np.int32), values)

                yield pa.RecordBatch.from_pydict({
                    "bucket": np.append(-1 - parcel, used),
                    "term": pa.ListArray.from_arrays(np.append(0, cuts).astype(np.int32), term[order]),
                    "parcel": np.full(len(used) + 1, parcel),
                    "text": _steps(np.concatenate([np.arange(texts), asker[order]]), np.append(0, texts + cuts)),
                    "n_known": in_first(np.bincount(row[hit], minlength=texts)),
                    "base_score": in_first(np.bincount(row[hit], of_word[place[hit]], minlength=texts)),
                    "score": in_first(np.bincount(row, score, minlength=texts)),
                    **{c: in_first(batch.column(c).slice(first, texts)) for c in ("doc_id", "held_out")},
                    "n_tokens": in_first(np.diff(bounds))})

    return ask


def _flat(table: pa.Table, column: str) -> pa.Array:
    return table.column(column).combine_chunks().flatten()


def _bounds(table: pa.Table, column: str) -> np.ndarray:
    return np.append(0, np.cumsum(table.column(column).combine_chunks().value_lengths().to_numpy()))


def _steps(numbers: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Lists of numbers, each as its distance from the one before, which compresses better."""
    steps, starts = np.diff(numbers, prepend=0), bounds[:-1][np.diff(bounds) > 0]
    steps[starts] = numbers[starts]
    return pa.ListArray.from_arrays(bounds.astype(np.int32), steps.astype(np.int32))


def _from_steps(table: pa.Table) -> np.ndarray:
    """The numbers of all lists in the column ``text``."""
    sums, bounds = np.append(0, np.cumsum(_flat(table, "text").to_numpy())), _bounds(table, "text")
    return sums[1:] - np.repeat(sums[bounds[:-1]], np.diff(bounds))


def _answer(base_total: float, unseen: float):
    """What the terms of one bucket add to the texts that ask for them."""
    def answer(asked: pa.Table, terms: pa.Table) -> pa.Table:
        sums = asked.drop_columns(["bucket", "term"])
        if not len(asked) or asked.column("bucket")[0].as_py() < 0:
            return sums
        term, asker = _flat(asked, "term").to_numpy(), _from_steps(asked)
        terms = pa.table({c: _flat(terms, c) for c in ("term", "n", "log", "less")}).sort_by("term")
        place, hit = find(terms.column("term").to_numpy(), term)
        place, single, held_out = place[hit], term & 1 == 1, asker & 1 == 1
        n, score = np.zeros(len(term)), np.where(single, np.log10(unseen), 0.0)
        n[hit] = terms.column("n").to_numpy()[place]
        log, less = (terms.column(c).to_numpy()[place].astype(np.float64) for c in ("log", "less"))
        score[hit] = log - np.where(held_out[hit], 0, less)
        told = np.flatnonzero(single | (score != 0))
        cuts = np.searchsorted(told, _bounds(asked, "term"))
        text, single, n = asker[told] >> 1, single[told], n[told]
        is_new = np.append(True, text[1:] != text[:-1])[:len(text)]
        is_new[cuts[:-1][np.diff(cuts) > 0]] = True
        first = np.flatnonzero(is_new)  # one sum for each run of terms of the same text
        found = {"n_known": (single & (n > 0)).astype(np.int64), "score": score[told],
                 "base_score": np.where(single, np.log10((n + 0.5) / base_total), 0.0)}
        found = {c: np.add.reduceat(x, first) if len(first) else x for c, x in found.items()}
        text, cuts = text[first], np.searchsorted(first, cuts).astype(np.int32)
        found = {c: pa.ListArray.from_arrays(cuts, x) for c, x in found.items()} | {"text": _steps(text, cuts)}
        return pa.table({c: found.get(c, sums.column(c)) for c in sums.column_names})

    return answer


def _add_up(parcel: pa.Table) -> pa.Table:
    """A row for each text of a parcel."""
    n_tokens, text = _flat(parcel, "n_tokens"), _from_steps(parcel)
    n_known, base_score, score = (np.bincount(text, _flat(parcel, c).to_numpy(), len(n_tokens)) for c in ("n_known", "base_score", "score"))
    return pa.table({"doc_id": _flat(parcel, "doc_id"), "held_out": _flat(parcel, "held_out"), "n_tokens": n_tokens,
                     "n_known": n_known.astype(np.int64), "base_score": base_score, "score": score})
