"""Token links of two tokenizers against a plain Python version.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import alignment


@pytest.fixture(scope="module")
def tools():
    return alignment.Tokenizers()


ODD = [None, "", " ", "word", "word", "naïve café 東京 \U0001f600", "a▁b", "<s> </s> <|endoftext|> [INST]", "\n\n\t x  y   ",
       "ab" * 900, "\x00\x01", "é", "12345 6789", "don't we'll", "=" * 500 + " " * 300 + "end"]


def texts():
    rng = random.Random(5)
    words = [rng.choice(["tokenizer", "über", "alignment", "and", "xqzjk", "Größe", "2024", "it's"]) for _ in range(400)]
    return ODD + [" ".join(rng.choices(words, k=30)) for _ in range(40)] + [" ".join(rng.choices(words, k=20_000))]


def plain_groups(text, tools, byte_level):
    """Groups of ids from both sides, by walking along the bytes."""
    if not text:
        return []
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = tools.b.encode(text)
    pieces_a = [tools.a.decode_single_token_bytes(i) for i in a]
    pieces_b = [tools.b_bytes[i] for i in b]
    if not b"".join(pieces_a) == b"".join(pieces_b) == b" " + text.encode():
        return []
    groups, at_a, at_b, left, right = [], 0, 0, [], []
    while a or b:
        if at_a <= at_b:
            left.append(a.pop(0))
            at_a += len(pieces_a.pop(0))
        else:
            right.append(b.pop(0))
            at_b += len(pieces_b.pop(0))
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.mark.parametrize("block_docs", [4096, 7])
def test_links_equal_a_plain_walk(spark, scratch_dir, tools, monkeypatch, block_docs):
    monkeypatch.setattr(alignment, "BLOCK_DOCS", block_docs)
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("a clashing name"))
    index = alignment.index_documents(docs.repartition(3), tools, f"{scratch_dir}/index")

    found = {i: plain_groups(text, tools, byte_level) for i, text in rows}
    linked = {i: Counter((a, b) for left, right in groups for a in left for b in right) for i, groups in found.items()}
    n_docs = Counter(pair for pairs in linked.values() for pair in pairs)
    n_links = sum(linked.values(), Counter())
    assert {((r.a, r.b), r.n_docs, r.n_links) for r in alignment.pair_counts(index).collect()} == \
        {(pair, n_docs[pair], n_links[pair]) for pair in n_docs}

    most = {}
    for (a, _), n in n_docs.items():
        most[a] = max(n, most.get(a, 0))
    expected = set()
    for i, groups in found.items():
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected.add((i, sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups),
                      linked[i].total(), sum(n for pair, n in linked[i].items() if n_docs[pair] == most[pair[0]]),
                      sum(n * n_docs[pair] for pair, n in linked[i].items()),
                      hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    got = alignment.document_scores(index).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert {tuple(r) for r in got.collect()} == expected
    assert sum(not groups for groups in found.values()) < len(ODD)


def test_an_empty_table_gives_an_empty_one(spark, scratch_dir, tools):
    index = alignment.index_documents(spark.createDataFrame([], "doc_id long, text string"), tools, f"{scratch_dir}/index")
    assert alignment.document_scores(index).count() == 0
