"""Propensity forests: properties of fitting, tuning, scoring and importances."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplens.operators import evaluation as E
from shoplens.operators import propensity as PR
from shoplens.operators.features import FEATURE_COLUMNS, PROFILE_COLUMNS


def _profiles(spark, n=600, separable=True, one_class=False):
    """Made-up user profiles whose label follows view_count when ``separable``."""
    rng = random.Random(11)
    rows = []
    for uid in range(n):
        views = rng.randint(0, 40)
        label = 0 if one_class else (int(views > 20) if separable else rng.randint(0, 1))
        carts = rng.randint(0, 5)
        rows.append((uid, views + carts, rng.randint(1, 10), views, carts, rng.randint(0, 5),
                     rng.uniform(1, 100), rng.uniform(100, 200), label, views + 2 * carts, carts / (views + 1),
                     label))
    schema = ("user_id long, total_events long, unique_products long, view_count long, cart_count long, "
              "weekend_activity long, avg_price double, max_price double, purchase_count long, "
              "engagement_score long, cart_rate double, purchased int")
    df = spark.createDataFrame(rows, schema)
    assert df.columns[1:] == PROFILE_COLUMNS
    return df


def _auc(scored):
    runs = scored.select(F.lit("m").alias("model_run"), F.col("user_id").alias("score_id"), "user_id",
                         "purchased", "score", "prediction")
    return E.roc_auc(runs).first().auc


def test_forest_scores_separable_users_well(spark):
    scored = PR.fit_and_score(_profiles(spark))
    rows = scored.collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.prediction == (1.0 if r.score > 0.5 else 0.0) for r in rows)
    assert _auc(scored) > 0.95


def test_tuning_grid_and_importances(spark):
    tuned = PR.tune_forest(_profiles(spark, n=300), parallelism=2)
    grid = tuned.cv_results(spark).collect()
    assert sorted((r.num_trees, r.max_depth) for r in grid) == [(20, 6), (20, 8), (30, 6), (30, 8)]
    assert sum(r.is_best for r in grid) == 1
    assert all(0.0 <= r.mean_auc <= 1.0 for r in grid)
    best = max(grid, key=lambda r: (r.mean_auc, -r.num_trees, -r.max_depth))
    assert best.is_best == 1
    imp = tuned.importances(spark).collect()
    assert sorted(r.feature for r in imp) == sorted(FEATURE_COLUMNS)
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r.rank for r in imp) == list(range(1, 10))
    assert max(imp, key=lambda r: r.importance).feature in ("view_count", "engagement_score", "total_events")


def test_single_label_class_is_refused(spark):
    with pytest.raises(PR.SingleClassError):
        PR.fit_and_score(_profiles(spark, one_class=True))


def test_saved_model_scores_identically(spark, scratch_dir):
    profiles = _profiles(spark, n=200)
    train, _ = PR.split_profiles(profiles)
    model = PR.forest(num_trees=5, max_depth=3).fit(train)
    path = f"{scratch_dir}/model"
    PR.save_model(model, path)
    everyone = PR.assemble(profiles)
    first = sorted(PR.score(model, everyone).collect())
    again = sorted(PR.score(PR.load_model(path), everyone).collect())
    assert first == again


def test_rows_for_many_fits_lie_in_few_parts(spark):
    spread = spark.range(0, 1000, 1, numPartitions=200)
    stored = PR.for_many_fits(spread, 1000)
    assert stored.rdd.getNumPartitions() <= max(PR.FEW_PARTS, spark.sparkContext.defaultParallelism)
    assert sorted(r.id for r in stored.collect()) == list(range(1000))
    stored.unpersist()
