"""I-Match fingerprints: hashes of a document's mid-frequency words under several lexicons.

Very common words say nothing about a document and very rare ones are often
slips, so only words found in a certain share of all documents count (a band of
inverse document frequency).  A document's distinct words in that band are
sorted and hashed, once with the whole lexicon and once with each of several
random subsets of it.  An edit changes the hashes of those subsets only that
hold one of the changed words, so the share of equal hashes tells how much two
documents have in common.  The subsets have different sizes, as a long text
needs smaller ones than a short text.

The lexicon is a bitmap of hashed words with a fixed size, whatever the size of
the corpus; no step but the count of document frequencies shuffles anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import bind, word_hashes

# Words are told apart by hash cells when their documents are counted.
CELLS = 1 << 20
# Shares of all documents between which a word counts: idf from 1.4 to 7.6.
MIN_SHARE, MAX_SHARE = 1 / 2000, 1 / 4
# One word in 4, 16, 64 and 256 is in a subset; each size comes once per seed, a smaller one inside the next larger.
RATES, SEEDS = (4, 16, 64, 256), 8
_EMPTY = "0" * 8


def _cell(word_hash: Column) -> Column:
    return F.pmod(word_hash, F.lit(CELLS)).cast("int")


def lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> Column:
    """Bitmap of the word cells found in ``min_share`` to ``max_share`` of all documents, as a constant for ``codes``."""
    n = docs.count()
    cells = docs.select(F.explode(F.array_distinct(F.transform(word_hashes("text"), _cell))).alias("cell"))
    counts = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs").between(min_share * n, max_share * n))
    bits = counts.groupBy(F.shiftright("cell", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cell & 63)")).alias("bits")).collect()  # CELLS / 64 rows at most
    bitmap = [0] * (CELLS // 64)
    for row in bits:
        bitmap[row["at"]] = row["bits"]
    return F.from_json(F.lit(str(bitmap)), "array<bigint>")


def _code(terms: Column) -> Column:
    return F.when(F.size(terms) > 0, F.substring(F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), 1, 8)).otherwise(_EMPTY)


def _subset_codes(terms: Column, seed: int, rates: tuple[int, ...]) -> Column:
    """Codes of the nested subsets of one seed; eight bits of each word's hash place the word."""
    inside = F.filter(terms, lambda h: F.shiftright(h, 8 * seed).bitwiseAND(rates[0] - 1) == 0)

    def both(kept: Column) -> Column:
        own = F.array(_code(kept))
        return F.concat(own, _subset_codes(kept, seed, rates[1:])) if rates[1:] else own

    return bind(inside, both)


def codes(text: str | Column, words: Column) -> Column:
    """The text's hash under the whole lexicon ``words``, then under each subset; a null text is an empty one.

    A text without any word of the lexicon is hashed with all its words.
    """
    def known(h: Column) -> Column:
        cell = _cell(h)
        return F.getbit(F.get(words, F.shiftright(cell, 6)), cell.bitwiseAND(63)) == 1

    def hashed(terms: Column) -> Column:
        return F.concat(F.array(_code(terms)), *[_subset_codes(terms, seed, RATES) for seed in range(SEEDS)])

    def chosen(all_terms: Column) -> Column:
        return bind(F.filter(all_terms, known), lambda kept: F.sort_array(F.when(F.size(kept) > 0, kept).otherwise(all_terms)))

    return bind(bind(F.array_distinct(word_hashes(text)), chosen), hashed)


def fingerprint(text_codes: Column) -> Column:
    return F.array_join(text_codes, "")


def likeness(a: Column, b: Column) -> Column:
    """How much two texts have in common by their codes, from 0 to 1.

    1 if the whole lexicon gives equal hashes.  Otherwise the share of equal
    codes among subsets of one size in which either text has a word, for the
    size at which most are equal; sizes that leave most subsets empty are passed
    over.
    """
    def share(same: Column, size: int) -> Column:
        own = F.filter(same, lambda x, k: x.isNotNull() & (k % len(RATES) == size))
        return bind(own, lambda x: F.when(F.size(x) >= SEEDS // 2, F.size(F.filter(x, lambda equal: equal)) / F.size(x)))

    def best(same: Column) -> Column:
        return F.coalesce(F.greatest(*[share(same, size) for size in range(len(RATES))]), F.lit(0.0))

    subsets = len(RATES) * SEEDS
    same = F.zip_with(F.slice(a, 2, subsets), F.slice(b, 2, subsets),
                      lambda x, y: F.when((x != _EMPTY) | (y != _EMPTY), x == y))
    return F.when(F.get(a, F.lit(0)) == F.get(b, F.lit(0)), 1.0).otherwise(bind(same, best))


def with_codes(docs: DataFrame, words: Column, text: str = "text", name: str = "codes") -> DataFrame:
    """Add the codes of column ``text`` as column ``name`` (replaced if present); every row stays."""
    return docs.withColumn(name, codes(text, words))
