"""I-Match fingerprints against a plain Python version.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import fingerprints

WORDS = [f"{a}{b}{c}" for a in "bdfgkl" for b in "aeiou" for c in "mnrst"]


def text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ROWS = ([(i, text(i, 8)) for i in range(60)]
        + [(60, text(0, 8)), (61, " ".join(reversed(text(0, 8).split()))), (62, None), (63, ""), (64, " \n"), (65, "onlyhere andhere"),
           (66, text(66, 60_000)), (None, text(1, 8)), (67, text(0, 8)), (67, text(0, 8))])


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("codes", F.lit("a clashing name"))


def test_equal_fingerprints_mean_equal_words_of_the_lexicon(docs):
    low, high = 0.06, 0.5
    found = fingerprints.with_codes(docs, fingerprints.lexicon(docs, low, high)).collect()
    sets = [set((r.text or "").split()) for r in found]
    share = {w: sum(w in s for s in sets) / len(sets) for s in sets for w in s}
    terms = [frozenset(w for w in s if low <= share[w] <= high) or frozenset(s) for s in sets]
    assert 0 < sum(low <= x <= high for x in share.values()) < len(share)
    for i, a in enumerate(found):
        for j, b in enumerate(found):
            assert (a.codes == b.codes) == (terms[i] == terms[j])


def test_likeness_falls_with_the_share_of_changed_words(spark):
    rows = []
    for seed in range(40):
        words = text(seed, 200).split()
        rows += [(cut, " ".join(words), " ".join(words[:200 - cut] + [f"new{seed}x{i}" for i in range(cut)])) for cut in (0, 10, 60, 200)]
    docs = spark.createDataFrame(rows, "cut int, text string, other string")
    words = fingerprints.lexicon(docs.select(F.explode(F.array("text", "other")).alias("text")), 0, 1)
    near = fingerprints.likeness(fingerprints.codes("text", words), fingerprints.codes("other", words))
    mean = {r.cut: r.near for r in docs.groupBy("cut").agg(F.avg(near).alias("near")).collect()}
    assert mean[0] == 1 and 1 > mean[10] > mean[60] > 0.2 and mean[200] < 0.05


def test_an_empty_table_gives_an_empty_one(docs):
    none = docs.limit(0)
    assert fingerprints.with_codes(none, fingerprints.lexicon(none)).count() == 0
