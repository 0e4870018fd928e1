"""Physical plans: filters reach the scan, no Python UDFs, no single-task global steps."""

from __future__ import annotations

import pytest

from shoplens.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [name for name in dir(Q) if not name.startswith("_") and name not in
                 ("raw_events", "cleaned", "enriched", "shop_events_in", "holdout_scores_in", "DataFrame",
                  "SparkSession", "annotations") and callable(getattr(Q, name))]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = _plan(getattr(Q, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan


def test_purchase_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(Q.brand_sales(spark, sf0001))
    assert "EqualTo(event_type,purchase)" in plan
    assert "user_session" not in plan and "category_id" not in plan


def test_top_products_limit_per_brand_before_the_shuffle(spark, sf0001):
    plan = _plan(Q.top_products_per_brand(spark, sf0001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["brand_ranking", "brand_revenue_pareto", "roc_auc", "roc_curve"])
def test_global_orders_do_not_use_one_partition(spark, sf0001, name):
    df = getattr(Q, name)(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Rows are ranked within range-sorted, checkpointed slices plus per-slice offsets.
    assert "_slice" in plan and "Scan ExistingRDD" in plan


def test_distinct_products_per_user_shuffle_on_user_and_product_first(spark, sf0001):
    # A hyperactive account is spread by (user, product) before the per-user merge.
    plan = _plan(Q.user_features(spark, sf0001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("user_id" in e and "product_id" in e for e in exchanges)


def test_hourly_grid_broadcasts_only_the_bounded_aggregate(spark, sf0001):
    plan = _plan(Q.hourly_conversion_grid(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_as_of_snapshots_bound_event_time_at_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # show the scan's whole filter list
    try:
        plan = _plan(Q.rfm_segments_as_of(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThan(event_time," in plan
