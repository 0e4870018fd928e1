"""The propensity-model job: features, split, tuning, refit, scoring, model card.

Outputs, all under one folder: ``propensity_scores`` (scored test users),
``cv_results`` (the grid), ``feature_importance``, ``model`` (the refitted
best forest, for later scoring of every user) and ``model_card`` (one row
of sizes and test metrics).  A rerun overwrites them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import evaluation as E
from shoplens.operators import features as FT
from shoplens.operators import propensity as PR
from shoplens.operators.prepare import prepared_events
from shoplens.session import job_dir
from shoplens.sources.tables import shop_events_in

OUTPUTS = ("propensity_scores", "cv_results", "feature_importance", "model_card")


def model_card(records: int, tuned: PR.TunedForest, scored: DataFrame) -> DataFrame:
    """One row: sizes of the run and test-set metrics of the refitted model."""
    spark = scored.sparkSession
    as_runs = scored.select(F.lit("refit").alias("model_run"), F.col("user_id").alias("score_id"), "user_id",
                            "purchased", "score", "prediction")
    cls = E.classification_metrics(as_runs)
    grid_points = len(tuned.grid)
    # Each metric is a scalar subquery over the (persisted) scored test users.
    return spark.range(1).select(
        F.lit(records).cast("long").alias("records"), F.lit(PR.FOLDS).alias("folds"),
        F.lit(grid_points).alias("grid_points"), F.lit(grid_points * PR.FOLDS + 1).alias("models_fitted"),
        F.lit(tuned.train_rows).cast("long").alias("train_users"),
        scored.select(F.count(F.lit(1))).scalar().alias("test_users"),
        E.roc_auc(as_runs).select("auc").scalar().alias("auc"),
        *[F.coalesce(cls.select(m).scalar(), F.lit(0.0)).alias(m) for m in ("accuracy", "precision", "recall", "f1")])


def run_model_job(events: DataFrame, out_dir: str, prepared: DataFrame | None = None) -> dict[str, str]:
    """Run the whole propensity job over a raw event log and write its outputs.

    ``prepared`` may pass the cleaned, enriched events when the caller has
    them already.  Returns the path of each written table.
    Fails (and reports nothing) if any step fails, including a training set
    with a single label class.
    """
    spark = events.sparkSession
    ev = prepared if prepared is not None else prepared_events(events)
    # One row per user; the event log itself is never kept.
    profiles = FT.user_features(ev).persist(StorageLevel.MEMORY_AND_DISK)
    scored = None
    try:
        records = profiles.agg(F.coalesce(F.sum("total_events"), F.lit(0))).first()[0]
        tuned = PR.tune_forest(profiles)
        scored = PR.score(tuned.model, tuned.test).persist(StorageLevel.MEMORY_AND_DISK)
        paths = {name: f"{out_dir}/{name}" for name in OUTPUTS}
        scored.write.mode("overwrite").parquet(paths["propensity_scores"])
        tuned.cv_results(spark).write.mode("overwrite").parquet(paths["cv_results"])
        tuned.importances(spark).write.mode("overwrite").parquet(paths["feature_importance"])
        PR.save_model(tuned.model, f"{out_dir}/model")
        model_card(records, tuned, scored).write.mode("overwrite").parquet(paths["model_card"])
    finally:
        if scored is not None:
            scored.unpersist()
        profiles.unpersist()
    paths["model"] = f"{out_dir}/model"
    return paths


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a finished Parquet table is at ``path`` (any Hadoop file system)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _ensure_job(spark: SparkSession, folder: str) -> str:
    """The folder of a finished model job over ``folder``'s event log, running the job if needed."""
    out = job_dir(spark, "propensity_model_job", folder, inputs=shop_events_in(spark, folder).inputFiles())
    if not table_exists(spark, f"{out}/model_card"):
        run_model_job(shop_events_in(spark, folder), out)
    return out


def propensity_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run (or reuse the finished run of) the model job for ``folder``; returns the model card."""
    return spark.read.parquet(f"{_ensure_job(spark, folder)}/model_card")


def cv_results(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated AUC of each grid setting, with the best marked."""
    return spark.read.parquet(f"{_ensure_job(spark, folder)}/cv_results")


def propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Test users scored by the refitted best forest."""
    return spark.read.parquet(f"{_ensure_job(spark, folder)}/propensity_scores")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each model input in the refitted best forest, ranked."""
    return spark.read.parquet(f"{_ensure_job(spark, folder)}/feature_importance")


def score_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Score every user with the saved best model and write the scores table."""
    out = _ensure_job(spark, folder)
    model = PR.load_model(f"{out}/model")
    profiles = FT.user_features(prepared_events(shop_events_in(spark, folder)))
    scored = PR.score(model, PR.assemble(profiles), keep=("user_id",))
    scored.write.mode("overwrite").parquet(f"{out}/all_user_scores")
    return spark.read.parquet(f"{out}/all_user_scores")


def propensity_forest(spark: SparkSession, folder: str) -> DataFrame:
    """One forest (20 trees, depth 5) fitted on training users, scoring test users."""
    profiles = FT.user_features(prepared_events(shop_events_in(spark, folder)))
    return PR.fit_and_score(profiles, score_col="probability")


def propensity_user_day(spark: SparkSession, folder: str) -> DataFrame:
    """A forest over daily user profiles, which carry both label classes."""
    profiles = FT.user_day_features(prepared_events(shop_events_in(spark, folder)))
    return PR.fit_and_score(profiles, keep=("user_id", "event_date", PR.LABEL))


def propensity_no_leak(spark: SparkSession, folder: str) -> DataFrame:
    """A forest whose inputs exclude purchase rows, so the label cannot leak."""
    profiles = FT.no_leak_features(prepared_events(shop_events_in(spark, folder)))
    return PR.fit_and_score(profiles)


def reference_parity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Random-split modelling run (random 80/20 users, random CV folds) and its test metrics, as one row.

    Kept next to the stable-split job so both ways of drawing the split can
    be compared on the same log.
    """
    profiles = FT.user_features(prepared_events(shop_events_in(spark, folder)))
    return PR.parity_run(profiles)
