"""The corpus preparation as a whole, on small tables that the test writes. All texts are made up."""

from __future__ import annotations

import os
import random
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

DOCS = "doc_id long, source string, text string, target string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeghilmnorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose(1, 40)
    rows = [(i, f"s{i % 3}", prose(100 + i, 90), f"kept {i}") for i in range(60)]
    rows += [(60, "s0", rows[0][2], "copy"), (61, "s1", rows[1][2] + " more", "near copy"), (62, "s1", None, None),
             (63, None, f"{prose(2, 30)} {item} {prose(3, 30)}", "leak"), (64, "s2", "too short", "short"),
             (65, "s2", prose(4, 60_000), "very long"), (None, "s2", prose(5, 80), "no id")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)] + [(64, 0)], "doc_id long, quality int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    corpus = corpus_pipeline.run(spark, folder)
    assert corpus.columns == ["doc_id", "source", "text", "target", "shard", "slot"]
    rows = corpus.collect()
    told = {r.target for r in rows}
    assert not told & {"leak", "short", None}
    assert len({r.text for r in rows if r.text.startswith(prose(101, 90))}) <= 1
    assert all(r.target == f"kept {r.doc_id}" for r in rows if r.doc_id is not None and 2 <= r.doc_id < 60)
    places = [(r.shard, r.slot) for r in rows]
    assert len(set(places)) == len(places)


def test_stages_keep_the_columns_and_whole_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = {r.text for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {r.text for r in kept.collect()} <= whole
    filtered = corpus_pipeline.near_duplicate_filter(spark, docs, folder)
    assert filtered.count() == docs.count() - 2
    assert corpus_pipeline.decontaminate(spark, docs, folder).where(F.col("target") == "leak").isEmpty()
