"""Remove passages that occur more than once, byte for byte, anywhere in a corpus.

1. Every window of ``LENGTH`` bytes has an anchor: the 64-byte string in it with
   the smallest hash, so equal windows have equal anchors.  Neighbouring windows
   with one anchor form a phrase.  Counting phrases collapses all copied text to
   a dictionary; a phrase that occurs twice is repeated as a whole.
2. Single phrases that share their anchor with others match in part.  Their texts
   are indexed in bundles: suffixes are sorted, the Burrows-Wheeler transform is
   cut into runs, and match lengths are sampled at the run ends only.  One pass
   over the text turns the samples into the longest match at every byte.
3. An anchor in more than ``INDEXED_PHRASES`` phrases is too large for one index.
   Its windows are counted by their hashes instead, which any number of tasks share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import arrays
from shoplens.llm.text import or_empty
from shoplens.session import shared_dir

LENGTH = 400
ANCHOR = 64
INDEXED_PHRASES = 4_000
BUNDLE_BYTES = 2_000_000
_BYTE = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _windows(value: np.ndarray, size: int, combine) -> np.ndarray:
    """``combine`` over every window of ``size`` values, by doubling."""
    width = 1
    while width * 2 <= size:
        value = combine(value[:-width], value[width:], width)
        width *= 2
    return combine(value[:len(value) - (size - width)], value[size - width:], size - width) if width < size else value


def substring_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _BASE, np.uint64)]))
    down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _INVERSE, np.uint64)]))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * up[:-1])])
    return arrays.mix((total[end] - total[start]) * down[start])


def phrases(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, anchor hash and text hash of every phrase."""
    anchor = min(ANCHOR, length // 2)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = arrays.mix(_windows(_BYTE[data], anchor, lambda a, b, width: a * np.uint64(_BASE + 2 * width) + b))
    placed = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    chosen = (_windows(placed, length - anchor + 1, lambda a, b, _: np.minimum(a, b)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(chosen)]
    inside = np.flatnonzero(np.arange(len(chosen)) + length <= bounds[row + 1])
    chosen, row = chosen[inside], row[inside]
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])])[:len(chosen)])
    count = np.diff(np.concatenate([first, [len(chosen)]]))
    start, row = inside[first], row[first]
    return row, start - bounds[row], count, grams[chosen[first]], substring_hashes(data, start, start + count + length - 1)


def match_lengths(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """At every byte, the length of the longest string that starts there and anywhere else; matches end with their row."""
    size = len(data)
    at = np.arange(size)
    left = np.repeat(bounds[1:], np.diff(bounds)) - at
    padded = np.concatenate([data.astype(np.int64) + 1, np.zeros(7, np.int64)])
    key, width, ranks = np.zeros(size, np.int64), 7, []
    for k in range(width):
        key = key * 257 + np.where(k < left, padded[k:k + size], 0)
    while True:
        _, rank = np.unique(key, return_inverse=True)
        ranks.append((width, rank.astype(np.int32)))
        if width >= left.max() or rank.max() == size - 1:
            break
        key = rank * (size + 1) + np.where(width < left, rank[np.minimum(at + width, size - 1)] + 1, 0)
        width *= 2
    order = np.argsort(rank, kind="stable")
    before = np.where(left[order - 1] == 1, -1, data[order - 1].astype(np.int16))  # -1: a row starts here
    ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == -1))
    a, b = order[ends], order[ends + 1]
    common = np.zeros(len(ends), np.int64)
    for width, rank in [*reversed(ranks), *[(1, data)] * 6]:
        x, y = np.minimum(a + common, size - 1), np.minimum(b + common, size - 1)
        fits = (common + width <= left[a]) & (common + width <= left[b])
        common += np.where(fits & (rank[x] == rank[y]), width, 0)
    sampled = np.zeros(size, np.int64)
    np.maximum.at(sampled, a, common)
    np.maximum.at(sampled, b, common)
    return np.maximum.accumulate(sampled + at) - at


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def repeated_spans(docs: DataFrame, length: int = LENGTH, indexed: int = INDEXED_PHRASES) -> DataFrame:
    """``text_id, start, end``: byte ranges of each distinct text that strings of ``length`` found elsewhere cover."""
    shared_dir(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = arrays.flat_bytes(batch.column("text"))
            for first, last in arrays.pieces(bounds, 400_000):
                own = bounds[first:last + 1]
                row, start, count, anchor, phrase = phrases(data[own[0]:own[-1]], own - own[0], length)
                yield pa.RecordBatch.from_arrays([
                    batch.column("text_id").slice(first, last - first).take(pa.array(row)), pa.array(start.astype(np.int32)),
                    pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(phrase.view(np.int64))],
                    ["text_id", "start", "n_windows", "anchor", "phrase"])

    texts = docs.select(F.xxhash64(or_empty("text")).alias("text_id"), or_empty("text").cast("binary").alias("text"))
    found = texts.mapInArrow(cut, "text_id long, start int, n_windows int, anchor long, phrase long").checkpoint()
    dictionary = found.groupBy("anchor", "phrase").agg(F.count(F.lit(1)).alias("n"), F.min(
        F.struct("text_id", "start", "n_windows")).alias("at")).checkpoint()
    whole = found.join(dictionary.where("n > 1").select("anchor", "phrase"), ["anchor", "phrase"]) \
        .select("text_id", "start", (F.col("start") + F.col("n_windows") + length - 1).alias("end"))
    shared = dictionary.groupBy("anchor").agg(F.count(F.lit(1)).alias("phrases"), F.min("n").alias("_least")) \
        .where("phrases > 1 and _least = 1").drop("_least")
    partial = dictionary.join(shared, "anchor").select("at.*", "n", "phrases", "anchor").checkpoint()
    wanted = partial.groupBy("text_id").agg(F.collect_list(F.struct("start", "n_windows", "n", "phrases", "anchor")).alias("_p"))
    loaded = texts.join(wanted, "text_id").dropDuplicates(["text_id"]).select("text_id", "text", F.explode("_p").alias("_p")) \
        .select("text_id", "_p.*", F.substring("text", F.col("_p.start") + 1, F.col("_p.n_windows") + length - 1).alias("text"))
    bundles = max(1, partial.agg(F.sum(F.col("n_windows") + length)).first()[0] or 0) // BUNDLE_BYTES + 1

    def index(table: pa.Table) -> pa.Table:
        data, bounds = arrays.flat_bytes(table.column("text").combine_chunks())
        start, end = _runs(match_lengths(data, bounds) >= length)
        row = np.searchsorted(bounds, start, "right") - 1
        begin = start - bounds[row] + table.column("start").to_numpy()[row]
        single = table.column("n").to_numpy()[row] == 1
        return pa.table({"text_id": table.column("text_id").to_numpy()[row][single], "start": begin[single].astype(np.int32),
                         "end": (begin + end - start + length - 1)[single].astype(np.int32)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = arrays.flat_bytes(batch.column("text"))
            at = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(bounds, bounds[1:])] or [np.zeros(0, np.int64)])
            row = np.searchsorted(bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column("text_id").take(pa.array(row)),
                pa.array((at - bounds[row] + batch.column("start").to_numpy()[row]).astype(np.int32)),
                batch.column("n").take(pa.array(row)), pa.array(substring_hashes(data, at, at + length).view(np.int64))],
                ["text_id", "start", "n", "window"])

    few = loaded.where(F.col("phrases") <= indexed)
    matched = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(bundles))).applyInArrow(index, "text_id long, start int, end int")
    many = loaded.where(F.col("phrases") > indexed).select("text_id", "start", "n", "text") \
        .mapInArrow(count, "text_id long, start int, n long, window long")
    if not partial.where(F.col("phrases") > indexed).isEmpty():
        twice = many.groupBy("window").agg(F.sum("n").alias("_n")).where("_n > 1")
        matched = matched.union(many.where("n = 1").join(twice, "window")
                                .select("text_id", "start", (F.col("start") + length).alias("end")))
    return whole.union(matched).distinct()


def without_repeats(docs: DataFrame, length: int = LENGTH, indexed: int = INDEXED_PHRASES) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, n_bytes, spans, kept``.

    ``kept`` holds the UTF-8 bytes left when each byte is removed that a string
    of ``length`` bytes covers which also starts somewhere else in the corpus,
    the same text included; ``spans`` are the removed (start, end) ranges.  All
    strings are judged on the input, so no copy survives.  A null text is empty;
    texts shorter than ``length`` stay whole.
    """
    spans = repeated_spans(docs, length, indexed).groupBy("text_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("found"))
    texts = docs.select("doc_id", F.xxhash64(or_empty("text")).alias("text_id"), or_empty("text").cast("binary").alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found")):
                text, at, rest, merged = text.as_py(), 0, [], []
                for span in found.as_py() or ():
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                for span in merged:
                    rest.append(text[at:span["start"]])
                    at = span["end"]
                kept.append(b"".join([*rest, text[at:]]))
                removed.append(merged)
                sizes.append(len(text))
            spans_type = batch.column("found").type
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(removed, spans_type), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.select("doc_id").dtypes[0][1]
    return texts.join(spans, "text_id", "left").select("doc_id", "text", "found").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
