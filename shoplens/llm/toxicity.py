"""Grade how severe a text is, by cumulative-link ordinal regression.

The chance that a text's grade is at most k is logistic(threshold k - score).
The score sums one weight per distinct word and one per distinct word beginning
(so that inflected forms share what they have in common), hashed into ``FEATURES`` cells; all grades share the weights, and
the thresholds are kept in order.  The model
is fitted on a bounded sample of labelled documents and applied to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import arrays
from shoplens.llm.text import bind, or_empty, words

FEATURES = 1 << 18
BEGINNINGS = (4, 6)  # characters of a word that make a feature besides the whole word
TRAINING_SAMPLE = 6_000
MIN_DOCUMENTS = 5  # a word in fewer training documents has no weight
FLAGGED_SEVERITY = 0.2
STEPS, RATE, PENALTY = 300, 0.05, 5e-5


def features(text: str) -> Column:
    """Hashes of all words and of their beginnings, in lower case."""
    return bind(words(F.lower(or_empty(text))), lambda w: F.concat(
        F.transform(w, lambda x: F.xxhash64(x)), *[F.transform(w, lambda x: F.xxhash64(F.substring(x, 1, n))) for n in BEGINNINGS]))


def distinct_cells(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and feature cell of every distinct feature of every row."""
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    both = np.unique(row * np.uint64(FEATURES) + hashes % np.uint64(FEATURES))
    return (both // np.uint64(FEATURES)).astype(np.int64), (both % np.uint64(FEATURES)).astype(np.int64)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def grade_chances(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of each grade, one row per score."""
    below = _logistic(thresholds[None, :] - scores[:, None])
    edges = np.concatenate([np.zeros((len(scores), 1)), below, np.ones((len(scores), 1))], axis=1)
    return np.diff(edges, axis=1)


def fit(row: np.ndarray, cell: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds, by gradient steps with momentum on the penalised likelihood."""
    top = int(grades.max(initial=0))
    common = np.bincount(cell, minlength=FEATURES) >= MIN_DOCUMENTS
    row, cell = row[common[cell]], cell[common[cell]]
    share = np.array([np.mean(grades <= k) for k in range(top)])
    start = np.log(share / (1 - share))
    # The first threshold and the logs of the gaps: any values give thresholds in order.
    free = np.concatenate([np.zeros(FEATURES), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, STEPS + 1 if top else 1):
        weights, gaps = free[:FEATURES], np.exp(free[FEATURES + 1:])
        thresholds = free[FEATURES] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(row, weights[cell], minlength=len(grades))
        below = _logistic(thresholds[None, :] - scores[:, None])
        slope = np.pad(below * (1 - below), ((0, 0), (1, 1)))
        chance = np.maximum(grade_chances(scores, thresholds)[np.arange(len(grades)), grades], 1e-12)
        upper, lower = (slope[np.arange(len(grades)), grades + k] / chance for k in (1, 0))
        by_threshold = np.array([np.sum(lower[grades == k + 1]) - np.sum(upper[grades == k]) for k in range(top)])
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(cell, (upper - lower)[row], minlength=FEATURES), later[:1], later[1:] * gaps])
        gradient = gradient / len(grades) + np.concatenate([PENALTY * weights, np.zeros(top)])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        free = free - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return free[:FEATURES], free[FEATURES] + np.concatenate([[0], np.cumsum(np.exp(free[FEATURES + 1:]))]) if top else np.zeros(0)


def severity(docs: DataFrame, graded: DataFrame, sample: int = TRAINING_SAMPLE) -> DataFrame:
    """``doc_id``, expected ``severity`` (double) and likeliest ``grade`` (int) of every row of ``docs``.

    ``graded`` has ``doc_id`` and ``grade`` (0, 1, 2, ...); at most ``sample`` of
    its documents, the same on every run, train the model.  Rows without id or
    grade are left out, of several grades the highest counts.  Null texts are
    empty and score as texts without known words.  Without any grades all are 0.
    """
    chosen = graded.where(F.col("doc_id").isNotNull() & F.col("grade").isNotNull()) \
        .groupBy("doc_id").agg(F.max("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = docs.join(F.broadcast(chosen), "doc_id").select("grade", F.array_distinct(F.transform(
        features("text"), lambda h: F.pmod(h, F.lit(FEATURES)).cast("int"))).alias("cells")).toArrow().combine_chunks()
    if len(known):
        cells = known.column("cells").combine_chunks()
        lengths = np.diff(cells.offsets.to_numpy())
        weights, thresholds = fit(np.repeat(np.arange(len(known)), lengths), cells.flatten().to_numpy().astype(np.int64),
                                  known.column("grade").to_numpy().astype(np.int64))
    else:
        weights, thresholds = np.zeros(FEATURES), np.zeros(0)
    weights = weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = arrays.flat(batch.column("words"))
            for first, last in arrays.pieces(bounds, 1_000_000):
                own = bounds[first:last + 1]
                row, cell = distinct_cells(words[own[0]:own[-1]], own - own[0])
                chances = grade_chances(np.bincount(row, weights[cell], minlength=last - first), thresholds)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first), pa.array(chances @ np.arange(chances.shape[1])),
                    pa.array(chances.argmax(axis=1).astype(np.int32))], ["doc_id", "severity", "grade"])

    schema = docs.select("doc_id").schema.add("severity", "double").add("grade", "integer")
    return docs.select("doc_id", features("text").alias("words")).mapInArrow(score, schema)
