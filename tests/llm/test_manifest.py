"""Merkle proofs against a tree built step by step in plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplens.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over ``nodes`` and each node's (left, right) siblings by level."""
    proofs = [[] for _ in nodes]
    level = [(h, [i]) for i, h in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 3):
            run = level[start:start + 3]
            for at, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(([h for h, _ in run[:at]], [h for h, _ in run[at + 1:]]))
            above.append((sha(*[h for h, _ in run]), [i for _, below in run for i in below]))
        level = above
    return level[0][0], proofs


def expected(rows):
    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id, plain_leaf(doc_id, source, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    return sorted((leaf, trees[name][0], root, sha(*[h for left, right in proof + top for h in left + right]))
                  for name, top in zip(names, above)
                  for (*_, leaf), proof in zip(sorted(groups[name]), trees[name][1]))


def proven(spark, rows, folder):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.select("*", manifest.leaf(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"),
                         F.lit("a clashing name").alias("tree"), F.lit(1).alias("proof"))
    return manifest.with_proofs(leaves, "source", ["doc_id", "leaf"], folder)


ROWS = ([(i, "large", f"text {i}\n") for i in range(100)] + [(i, f"s{i % 4}", "é" * i) for i in range(100, 130)]
        + [(200, "alone", "x" * 300_000), (201, None, None), (202, None, ""), (202, "", ""), (None, "s1", "no id"),
           (203, "twice", "same"), (203, "twice", "same"), (204, "ü", "sorts last")])


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:3], ROWS[130:131] + ROWS[:4]])
@pytest.mark.parametrize("key_levels", [8, 1])
def test_proofs_equal_a_plain_tree(spark, scratch_dir, monkeypatch, rows, key_levels):
    monkeypatch.setattr(manifest, "KEY_LEVELS", key_levels)  # 1: every join key is shared by three rows at most
    table = proven(spark, rows, f"{scratch_dir}/tree")
    got = manifest.verified(table, F.col("leaf")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    assert all(r.verified for r in got)
    assert {r.tree for r in table.collect()} == {"a clashing name"}


def test_a_changed_row_does_not_verify(spark, scratch_dir):
    table = proven(spark, ROWS, f"{scratch_dir}/tree")
    found = manifest.leaf(F.col("doc_id"), F.col("source"), F.replace("text", F.lit("\n"), F.lit("")))
    got = manifest.verified(table, found).collect()
    assert {r.doc_id for r in got if not r.verified} == set(range(100))


def test_an_empty_table_has_no_proofs(spark, scratch_dir):
    assert proven(spark, [], f"{scratch_dir}/tree").count() == 0
