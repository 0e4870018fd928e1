"""Purchase-propensity random forests: fitting, tuning, scoring, importances.

Training data is one row per user (or user-day), split by the stable user
hash of ``features.with_split``; MLlib grows the trees in parallel across
executors from per-partition split statistics, so the feature table is
persisted while a model is fitted or tuned.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.features import FEATURE_COLUMNS, with_split
from shoplens.session import shared_dir

LABEL = "purchased"
SEED = 42
GRID_TREES = (20, 30)
GRID_DEPTHS = (6, 8)
FOLDS = 3
# Training rows that one task can take, and the number of parts that is never worth merging.
ROWS_PER_PART = 100_000
FEW_PARTS = 16


class SingleClassError(ValueError):
    """Raised when the training rows hold only one label class."""


def assemble(profiles: DataFrame, cols=FEATURE_COLUMNS) -> DataFrame:
    """Add the ``features`` vector column (no scaling) from ``cols`` in order."""
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(profiles)


def require_two_classes(train: DataFrame, label: str = LABEL) -> None:
    """Fail clearly when a fit would see a single label class."""
    counts = train.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        raise SingleClassError(
            f"training rows hold one label class only (positives={counts['pos']}, negatives={counts['neg']}); "
            "a classifier cannot be fitted")


def forest(num_trees: int = 20, max_depth: int = 5, seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=LABEL, featuresCol="features", numTrees=num_trees,
                                  maxDepth=max_depth, seed=seed)


def split_profiles(profiles: DataFrame, cols=FEATURE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Assembled training and test rows of a profile table, by the user split."""
    data = assemble(with_split(profiles), cols)
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test")


def score(model, rows: DataFrame, keep=("user_id", LABEL), score_col: str = "score") -> DataFrame:
    """Class-1 probability and predicted class (1.0 above 0.5) for each row."""
    scored = model.transform(rows)
    prob = vector_to_array("probability")[1]
    return scored.select(*keep, prob.alias(score_col), (prob > 0.5).cast("double").alias("prediction"))


def fit_and_score(profiles: DataFrame, keep=("user_id", LABEL), score_col: str = "score",
                  num_trees: int = 20, max_depth: int = 5, cols=FEATURE_COLUMNS) -> DataFrame:
    """Fit one forest on training rows and score the test rows."""
    train, test = split_profiles(profiles, cols)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    require_two_classes(train)
    model = forest(num_trees, max_depth).fit(train)
    train.unpersist()
    return score(model, test, keep, score_col)


def for_many_fits(train: DataFrame, rows: int) -> DataFrame:
    """The training rows, stored in as many parts as their number calls for, not as the shuffle that made them had.

    A fit runs two stages per tree level, and each of their tasks reports to
    the driver, along with the metrics of the whole plan behind its rows.  With
    a dozen fits that adds up, so parts are few and the plan ends here.
    """
    spark = train.sparkSession
    shared_dir(spark)  # makes sure a checkpoint folder is configured
    parts = max(FEW_PARTS, spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PART))
    if train.rdd.getNumPartitions() > parts:  # else they stay in order, which the fits' random draws depend on
        train = train.coalesce(parts)
    return train.checkpoint().persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class TunedForest:
    """Outcome of the grid search: the refitted best model and its grid table."""

    model: RandomForestClassificationModel
    grid: list[tuple[int, int, float]]  # (num_trees, max_depth, mean_auc) in grid order
    best_index: int
    train_rows: int
    test: DataFrame

    def cv_results(self, spark) -> DataFrame:
        schema = T.StructType([T.StructField("num_trees", T.IntegerType()), T.StructField("max_depth", T.IntegerType()),
                               T.StructField("mean_auc", T.DoubleType()), T.StructField("is_best", T.IntegerType())])
        rows = [(t, d, float(auc), int(i == self.best_index)) for i, (t, d, auc) in enumerate(self.grid)]
        return spark.createDataFrame(rows, schema)

    def importances(self, spark, cols=FEATURE_COLUMNS) -> DataFrame:
        values = self.model.featureImportances.toArray()
        order = sorted(range(len(cols)), key=lambda i: (-values[i], i))
        rank = {i: r + 1 for r, i in enumerate(order)}
        schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
                               T.StructField("rank", T.IntegerType())])
        return spark.createDataFrame([(cols[i], float(values[i]), rank[i]) for i in range(len(cols))], schema)


def tune_forest(profiles: DataFrame, trees=GRID_TREES, depths=GRID_DEPTHS, folds: int = FOLDS,
                parallelism: int = 12, cols=FEATURE_COLUMNS) -> TunedForest:
    """Grid search with cross-validation on the training users, then refit the best.

    Folds come from the stable user hash, so they do not move with data
    layout.  All (setting, fold) fits are submitted together from a small
    thread pool, so Spark schedules their tasks side by side; each fold's
    AUC is exact (no score binning).  Ties in mean AUC go to fewer trees,
    then smaller depth.
    """
    train, test = split_profiles(profiles, cols)
    profiled = train.select("fold", "features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    train_rows = profiled.count()
    require_two_classes(profiled)
    train = for_many_fits(profiled, train_rows)
    profiled.unpersist()
    evaluator = BinaryClassificationEvaluator(labelCol=LABEL, metricName="areaUnderROC", numBins=0)
    settings = [(t, d) for t in trees for d in depths]

    def fold_auc(job):
        (num_trees, max_depth), fold = job
        model = forest(num_trees, max_depth).fit(train.where(F.col("fold") != fold))
        return evaluator.evaluate(model.transform(train.where(F.col("fold") == fold)))

    jobs = [(setting, fold) for setting in settings for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        aucs = list(pool.map(fold_auc, jobs))
    table = [(t, d, sum(aucs[i * folds:(i + 1) * folds]) / folds) for i, (t, d) in enumerate(settings)]
    best = max(range(len(table)), key=lambda i: (table[i][2], -table[i][0], -table[i][1]))
    model = forest(table[best][0], table[best][1]).fit(train)
    train.unpersist()
    return TunedForest(model=model, grid=table, best_index=best, train_rows=train_rows, test=test)


def save_model(model: RandomForestClassificationModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def parity_run(profiles: DataFrame, cols=FEATURE_COLUMNS, seed: int = SEED, parallelism: int = 4) -> DataFrame:
    """Modelling with a random split, for comparison with the stable-split job.

    Random 80/20 split of users (``randomSplit`` with ``seed``), the 2 x 2
    grid with 3 random cross-validation folds, the evaluator's default
    1,000-bin AUC, refit of the best setting and class-1 metrics on the test
    users.  The input is persisted first, so the random split is drawn once.
    A random split depends on data layout; ``tune_forest`` is the stable
    alternative.  Returns one row.
    """
    spark = profiles.sparkSession
    data = assemble(profiles, cols).select("user_id", "features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    drawn = train.persist(StorageLevel.MEMORY_AND_DISK)
    train_rows = drawn.count()
    require_two_classes(drawn)
    train = for_many_fits(drawn, train_rows)
    drawn.unpersist()
    est = forest()
    grid = ParamGridBuilder().addGrid(est.numTrees, list(GRID_TREES)).addGrid(est.maxDepth, list(GRID_DEPTHS)).build()
    evaluator = BinaryClassificationEvaluator(labelCol=LABEL, metricName="areaUnderROC")
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=evaluator, numFolds=FOLDS, seed=seed,
                        parallelism=parallelism)
    fitted = cv.fit(train)
    predictions = fitted.transform(test)
    auc = evaluator.evaluate(predictions)
    best = fitted.bestModel
    importances = best.featureImportances.toArray()
    top = max(range(len(cols)), key=lambda i: (importances[i], -i))
    p, y = F.col("prediction") == 1.0, F.col(LABEL) == 1
    counts = predictions.agg(F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
                             F.count_if(~p & y).alias("fn"), F.count_if(~p & ~y).alias("tn"))

    def ratio(n, d):
        return F.coalesce(F.try_divide(n, d), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    card = counts.select(
        F.lit(train_rows).cast("long").alias("train_users"), (tp + fp + fn + tn).alias("test_users"),
        F.lit(len(grid) * FOLDS + 1).alias("models_fitted"), F.lit(float(auc)).alias("auc"),
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"), ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"), F.lit(int(best.getNumTrees)).alias("best_num_trees"),
        F.lit(int(best.getOrDefault("maxDepth"))).alias("best_max_depth"), F.lit(cols[top]).alias("top_feature"))
    card = card.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    card = card.select("train_users", "test_users", "models_fitted", "auc", "accuracy", "precision", "recall", "f1",
                       "best_num_trees", "best_max_depth", "top_feature")
    result = spark.createDataFrame(card.collect(), card.schema)  # a single row
    train.unpersist()
    data.unpersist()
    return result
