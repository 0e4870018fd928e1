"""Model-run evaluation on a small scored table, and the distributed ranking helpers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import evaluation as E
from shoplens.operators.ranking import count_changes, global_row_number, running_sum
from shoplens.schema import HOLDOUT_SCORES

# purchased, score, prediction (made-up scores)
SCORED = [(1, 0.9, 1.0), (1, 0.8, 1.0), (0, 0.7, 1.0), (1, 0.4, 0.0), (0, 0.4, 0.0), (1, 0.3, 0.0),
          (0, 0.2, 0.0), (0, 0.1, 0.0)]
WHEN = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def scored_frame(spark, rows, run="r1", start=0):
    data = [(start + i, run, 100 + i, WHEN, y, s, p) for i, (y, s, p) in enumerate(rows)]
    return spark.createDataFrame(data, HOLDOUT_SCORES)


def test_confusion_and_metrics(spark):
    df = scored_frame(spark, SCORED)
    c = E.confusion_matrix(df).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 1, 2, 3)
    m = E.classification_metrics(df).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == pytest.approx((5 / 8, 2 / 3, 1 / 2, 4 / 7))


def test_auc_counts_ties_as_half(spark):
    a = E.roc_auc(scored_frame(spark, SCORED)).first()
    assert (a.positives, a.negatives) == (4, 4)
    assert a.auc == pytest.approx(12.5 / 16)


def test_redeliveries_and_nulls_are_ignored(spark):
    df = scored_frame(spark, SCORED)
    dup = df.unionByName(df.limit(3))
    nulls = scored_frame(spark, [(None, 0.5, 1.0), (1, None, None)], start=100)
    a = E.roc_auc(dup.unionByName(nulls)).first()
    assert (a.positives, a.negatives, a.auc) == (4, 4, pytest.approx(0.78125))


def test_no_positive_predictions_and_one_class(spark):
    m = E.classification_metrics(scored_frame(spark, [(1, 0.2, 0.0), (0, 0.1, 0.0)])).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    a = E.roc_auc(scored_frame(spark, [(1, 0.2, 0.0), (1, 0.1, 0.0)])).first()
    assert a.auc is None and a.negatives == 0


def _brute_auc(rows):
    pos = [s for y, s, _ in rows if y == 1]
    neg = [s for y, s, _ in rows if y == 0]
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def test_auc_roc_curve_and_binned_auc_against_brute_force(spark):
    rng = random.Random(7)
    runs = {}
    frames = None
    for k, run in enumerate(("a", "b", "c")):
        rows = [(int(rng.random() < 0.4), round(rng.random(), 2), 0.0) for _ in range(300)]
        runs[run] = rows
        f = scored_frame(spark, rows, run, start=k * 1000)
        frames = f if frames is None else frames.unionByName(f)
    frames = frames.repartition(5)
    auc = {r.model_run: r.auc for r in E.roc_auc(frames).collect()}
    binned = {r.model_run: r.auc_est for r in E.roc_auc_binned(frames).collect()}
    for run, rows in runs.items():
        assert auc[run] == pytest.approx(_brute_auc(rows), abs=1e-12)
        assert binned[run] == pytest.approx(auc[run], abs=0.005)
    curve = E.roc_curve(frames).where(F.col("model_run") == "a").collect()
    rows = runs["a"]
    P = sum(y for y, _, _ in rows)
    N = len(rows) - P
    assert len(curve) == len({s for _, s, _ in rows})
    for pt in curve:
        assert pt.tpr == pytest.approx(sum(1 for y, s, _ in rows if y == 1 and s >= pt.threshold) / P)
        assert pt.fpr == pytest.approx(sum(1 for y, s, _ in rows if y == 0 and s >= pt.threshold) / N)


def test_global_row_number_matches_sorting(spark):
    rng = random.Random(3)
    # More rows than the range shuffle samples, so slice boundaries come from a sample.
    data = [(rng.randint(0, 2000), f"k{i:05d}") for i in range(30000)]
    df = spark.createDataFrame(data, "v int, k string").repartition(6)
    ranked = global_row_number(df, [F.desc("v"), F.asc("k")]).collect()
    expected = sorted(data, key=lambda r: (-r[0], r[1]))
    assert sorted((r.rank, r.v, r.k) for r in ranked) == [(i + 1, v, k) for i, (v, k) in enumerate(expected)]


def test_running_sum_restarts_per_group(spark):
    rng = random.Random(5)
    data = [(g, i, rng.randint(-5, 9)) for g in ("x", "y", "z") for i in range(120)]
    df = spark.createDataFrame(data, "g string, o int, v int").repartition(4)
    out = {(r.g, r.o): r.cum for r in running_sum(df, [F.col("o")], {"cum": "v"}, group=("g",)).collect()}
    for g in ("x", "y", "z"):
        total = 0
        for _, o, v in sorted(r for r in data if r[0] == g):
            total += v
            assert out[(g, o)] == total


def test_count_changes_with_a_hot_key(spark):
    rng = random.Random(9)
    # One key holds most rows and spans many parts.
    data = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 30)}", i, rng.choice([1.0, 1.0, 2.0, None]))
            for i in range(20000)]
    df = spark.createDataFrame(data, "k string, t int, v double").repartition(8)
    got = {r.k: r.changes for r in count_changes(df, "k", [F.col("t")], "v", part=F.floor(F.col("t") / 100)).collect()}
    expected = {}
    last = {}
    for k, _, v in sorted(data, key=lambda r: (r[0], r[1])):
        expected.setdefault(k, 0)
        if k in last and last[k] != v:
            expected[k] += 1
        last[k] = v
    assert got == expected


def test_binned_auc_is_null_exactly_when_exact_auc_is(spark):
    one_class = scored_frame(spark, [(1, 0.2, 0.0), (1, 0.7, 1.0)], run="one")
    both = scored_frame(spark, SCORED, run="both", start=100)
    df = one_class.unionByName(both)
    exact = {r.model_run: r.auc for r in E.roc_auc(df).collect()}
    binned = {r.model_run: r.auc_est for r in E.roc_auc_binned(df).collect()}
    assert exact["one"] is None and binned["one"] is None
    assert binned["both"] == pytest.approx(exact["both"], abs=0.005)


def test_calibration_puts_a_perfect_score_in_the_top_bin(spark):
    df = scored_frame(spark, [(1, 1.0, 1.0), (0, 0.0, 0.0), (1, 0.95, 1.0)])
    bins = {r.bin: (r.rows, r.purchase_rate) for r in E.score_calibration(df).collect()}
    assert bins == {9: (2, 1.0), 0: (1, 0.0)}
