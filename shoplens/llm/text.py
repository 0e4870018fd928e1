"""Words, word hashes and shingles of a text column, as Spark expressions.

A word is a maximal run of characters other than the space and U+0009 to
U+000D.  A null text counts as an empty one everywhere in this package.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A lambda that refers to a computed array would otherwise compute that
    array again for each of its elements.
    """
    return F.transform(F.array(value), use)[0]


def or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The text's words in order."""
    return F.array_remove(F.split(or_empty(text), WORD_GAP), "")


def word_hashes(text: str | Column) -> Column:
    """A 64-bit hash of each word, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def window_hashes(elements: Column, size: int) -> Column:
    """Hashes of all windows of ``size`` neighbouring elements; empty if there are fewer.

    ``elements`` must be a plain column or a bound value, as it is read for every window.
    """
    starts = F.slice(elements, 1, F.greatest(F.size(elements) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(elements, i + k) for k in range(1, size)]))


def exploded_windows(table: DataFrame, elements: str, size: int, place: str, name: str) -> DataFrame:
    """One row per window of ``size`` neighbours in the array column ``elements``, with its place and hash.

    Same hashes as ``window_hashes``, for tables that need a row per window
    anyway: rows are compiled code, several times as fast as array lambdas.
    """
    rows = table.select("*", F.posexplode(elements).alias(place, "_first"))
    return rows.where(F.col(place) + size <= F.size(elements)) \
        .withColumn(name, F.xxhash64("_first", *[F.get(elements, F.col(place) + k) for k in range(1, size)])).drop("_first")
