"""Quality of scored model runs: ROC AUC, confusion matrix, metrics, curves.

Input is a scored table with ``model_run``, ``score_id``, ``user_id``,
``purchased`` (observed label), ``score`` and ``prediction``.  Re-delivered
rows share a ``score_id`` and count once.  All metrics are aggregations per
run; nothing is collected to the driver, so a run of any size is evaluated
by the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import global_row_number, running_sum

RUN = "model_run"


def deduplicated(scores: DataFrame) -> DataFrame:
    """One row per score_id (re-deliveries are exact copies)."""
    return scores.dropDuplicates(["score_id"])


def usable_for_auc(scores: DataFrame) -> DataFrame:
    """Rows with both a label and a score, each score_id once."""
    return deduplicated(scores).where(F.col("purchased").isNotNull() & F.col("score").isNotNull())


def usable_for_class(scores: DataFrame) -> DataFrame:
    """Rows with both a label and a predicted class, each score_id once."""
    return deduplicated(scores).where(F.col("purchased").isNotNull() & F.col("prediction").isNotNull())


def _score_levels(rows: DataFrame) -> DataFrame:
    """Positives and negatives at each distinct score of each run."""
    return rows.groupBy(RUN, "score").agg(F.count_if(F.col("purchased") == 1).alias("pos"),
                                          F.count_if(F.col("purchased") == 0).alias("neg"))


def roc_auc(scores: DataFrame) -> DataFrame:
    """Exact ROC AUC per run: the share of (positive, negative) pairs ordered correctly.

    A tie counts one half.  Scores are reduced to distinct levels per run;
    each level's positives are credited with the negatives strictly below it
    plus half the negatives at it, found with a distributed running sum.
    Null when a run lacks positives or negatives.
    """
    levels = _score_levels(usable_for_auc(scores))
    cum = running_sum(levels, [F.col("score")], {"neg_upto": "neg"}, group=(RUN,))
    credit = F.col("pos") * (F.col("neg_upto") - F.col("neg") * 0.5)
    per_run = cum.groupBy(RUN).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                   F.sum(credit).alias("_credit"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_credit") / (F.col("positives") * F.col("negatives")))
    return per_run.select(RUN, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def roc_auc_binned(scores: DataFrame, bins: int = 1000) -> DataFrame:
    """Approximate ROC AUC per run with scores grouped into at most ``bins`` equal-width bins of [0, 1].

    Pairs in the same bin count as ties; with at most ``bins`` rows per run
    the running sum is a small per-run window.
    """
    rows = usable_for_auc(scores)
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1))
    levels = rows.groupBy(RUN, b.alias("bin")).agg(F.count_if(F.col("purchased") == 1).alias("pos"),
                                                   F.count_if(F.col("purchased") == 0).alias("neg"))
    w = Window.partitionBy(RUN).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    cum = levels.withColumn("neg_upto", F.sum("neg").over(w))
    credit = F.col("pos") * (F.col("neg_upto") - F.col("neg") * 0.5)
    per_run = cum.groupBy(RUN).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                   F.sum(credit).alias("_credit"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_credit") / (F.col("positives") * F.col("negatives")))
    return per_run.select(RUN, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                          auc.alias("auc_est"))


def roc_curve(scores: DataFrame) -> DataFrame:
    """One ROC point per run and distinct score threshold t (rates of score >= t)."""
    levels = _score_levels(usable_for_auc(scores))
    cum = running_sum(levels, [F.desc("score")], {"_tp": "pos", "_fp": "neg"}, group=(RUN,))
    totals = levels.groupBy(RUN).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    out = cum.join(totals, RUN)
    return out.select(RUN, F.col("score").alias("threshold"),
                      F.try_divide(F.col("_tp"), F.col("_P")).alias("tpr"),
                      F.try_divide(F.col("_fp"), F.col("_N")).alias("fpr"))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """True/false positives and negatives of the predicted class per run."""
    rows = usable_for_class(scores)
    p, y = F.col("prediction") == 1.0, F.col("purchased") == 1
    return rows.groupBy(RUN).agg(F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
                                 F.count_if(~p & y).alias("fn"), F.count_if(~p & ~y).alias("tn"))


def _ratio(n, d):
    return F.coalesce(F.try_divide(n, d), F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; zero denominators give 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    with_pr = counts.withColumns({
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
    })
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.withColumn("f1", f1)


def classification_metrics(scores: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 (class 1) per run."""
    return metrics_from_counts(confusion_matrix(scores)).select(RUN, "accuracy", "precision", "recall", "f1")


def score_calibration(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score against observed purchase rate in ``bins`` score bins per run."""
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return (usable_for_auc(scores).groupBy(RUN, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
                 F.avg("purchased").alias("purchase_rate")))


def model_run_comparison(scores: DataFrame) -> DataFrame:
    """All runs side by side: users, scored rows, AUC, accuracy and F1, ranked by AUC."""
    usable = F.col("score").isNotNull() & F.col("purchased").isNotNull()
    runs = scores.groupBy(RUN).agg(F.count_distinct("user_id").alias("users"),
                                   F.count_distinct(F.when(usable, F.col("score_id"))).alias("scored"))
    auc = roc_auc(scores).select(RUN, "auc")
    cls = classification_metrics(scores).select(RUN, "accuracy", "f1")
    table = runs.join(auc, RUN, "left").join(cls, RUN, "left")
    ranked = global_row_number(table, [F.desc_nulls_last("auc"), F.asc(RUN)], "rank")
    return ranked.select(RUN, "users", "scored", "auc", "accuracy", "f1", "rank")


# Reference SQL (DuckDB dialect).

_ONCE = "(SELECT * FROM holdout_scores QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY score_id) = 1)"
_AUC_ROWS = f"(SELECT * FROM {_ONCE} WHERE purchased IS NOT NULL AND score IS NOT NULL)"
_CLASS_ROWS = f"(SELECT * FROM {_ONCE} WHERE purchased IS NOT NULL AND prediction IS NOT NULL)"

ROC_AUC_SQL = f"""
WITH r AS {_AUC_ROWS},
pairs AS (
  SELECT p.model_run, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS credit
  FROM r p JOIN r n ON p.model_run = n.model_run AND p.purchased = 1 AND n.purchased = 0
  GROUP BY 1),
c AS (SELECT model_run, CAST(count_if(purchased = 1) AS BIGINT) AS positives,
             CAST(count_if(purchased = 0) AS BIGINT) AS negatives FROM r GROUP BY 1)
SELECT c.model_run, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(credit, 0) / (positives * negatives) END AS auc
FROM c LEFT JOIN pairs USING (model_run)
"""

CONFUSION_MATRIX_SQL = f"""
SELECT model_run,
       CAST(count_if(prediction = 1 AND purchased = 1) AS BIGINT) AS tp,
       CAST(count_if(prediction = 1 AND purchased <> 1) AS BIGINT) AS fp,
       CAST(count_if(prediction <> 1 AND purchased = 1) AS BIGINT) AS fn,
       CAST(count_if(prediction <> 1 AND purchased <> 1) AS BIGINT) AS tn
FROM {_CLASS_ROWS} GROUP BY 1
"""


def _div0(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) = 0 THEN 0.0 ELSE CAST({n} AS DOUBLE) / ({d}) END)"


CLASSIFICATION_METRICS_SQL = f"""
SELECT model_run, accuracy, precision, recall, {_div0('2 * precision * recall', 'precision + recall')} AS f1
FROM (SELECT model_run, {_div0('tp + tn', 'tp + fp + fn + tn')} AS accuracy, {_div0('tp', 'tp + fp')} AS precision,
             {_div0('tp', 'tp + fn')} AS recall
      FROM ({CONFUSION_MATRIX_SQL}))
"""

ROC_CURVE_SQL = f"""
WITH r AS {_AUC_ROWS},
t AS (SELECT DISTINCT model_run, score AS threshold FROM r),
n AS (SELECT model_run, count_if(purchased = 1) AS P, count_if(purchased = 0) AS N FROM r GROUP BY 1)
SELECT t.model_run, t.threshold,
       CASE WHEN n.P > 0 THEN CAST(count_if(r.purchased = 1) AS DOUBLE) / n.P END AS tpr,
       CASE WHEN n.N > 0 THEN CAST(count_if(r.purchased = 0) AS DOUBLE) / n.N END AS fpr
FROM t JOIN n USING (model_run) JOIN r ON r.model_run = t.model_run AND r.score >= t.threshold
GROUP BY t.model_run, t.threshold, n.P, n.N
"""

SCORE_CALIBRATION_SQL = f"""
SELECT model_run, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
       avg(score) AS mean_score, avg(purchased) AS purchase_rate
FROM {_AUC_ROWS} GROUP BY 1, 2
"""

MODEL_RUN_COMPARISON_SQL = f"""
WITH runs AS (
  SELECT model_run, count(DISTINCT user_id) AS users,
         count(DISTINCT CASE WHEN score IS NOT NULL AND purchased IS NOT NULL THEN score_id END) AS scored
  FROM holdout_scores GROUP BY 1),
t AS (SELECT runs.*, a.auc, m.accuracy, m.f1
      FROM runs LEFT JOIN ({ROC_AUC_SQL}) a USING (model_run)
      LEFT JOIN ({CLASSIFICATION_METRICS_SQL}) m USING (model_run))
SELECT model_run, users, scored, auc, accuracy, f1,
       CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model_run) AS INTEGER) AS rank
FROM t
"""
