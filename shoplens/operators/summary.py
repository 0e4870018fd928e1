"""The executive summary: headline figures as one long (section, metric, item, value) table.

Each part is a small aggregate (one row, or one row per segment) turned into
long rows and stacked with ``unionByName``; values are doubles so counts
and rates share one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import funnel as FN
from shoplens.operators import revenue as RV
from shoplens.operators import rfm as R


def _long(df: DataFrame, section: str, metrics: list[str], item: str | None = None) -> DataFrame:
    rows = [F.struct(F.lit(section).alias("section"), F.lit(m).alias("metric"),
                     (F.col(item) if item else F.lit("")).alias("item"), F.col(m).cast("double").alias("value"))
            for m in metrics]
    return df.select(F.inline(F.array(*rows)))


def executive_summary(ev: DataFrame, model_card: DataFrame | None = None,
                      importances: DataFrame | None = None, top_features: int = 5) -> DataFrame:
    """Records, funnel, top brand, segment sizes and event totals in one long table.

    Given the model job's card and feature importances, a 'model' section
    adds the test metrics and a 'features' section the top inputs by rank.
    """
    # Records, funnel counts and totals share one pass over the events.
    counts = ev.agg(F.count(F.lit(1)).alias("cleaned_events"), *FN.stage_counts(),
                    F.count_distinct("product_id").alias("unique_products"))
    headline = counts.select("*", F.col("cleaned_events").alias("total_events"),
                             F.col("purchases").alias("purchase_events"))
    fun = FN.funnel_rates(headline)
    top = RV.top_brand(ev)
    segments = R.rfm_segments(ev).groupBy("segment").agg(F.count(F.lit(1)).alias("buyers"))
    parts = [
        _long(fun, "records", ["cleaned_events"]),
        _long(fun, "funnel", ["views", "carts", "purchases", "conversion_rate", "cart_abandonment"]),
        _long(top, "top_brand", ["revenue"], item="brand"),
        _long(segments, "segments", ["buyers"], item="segment"),
        _long(fun, "totals", ["total_events", "purchase_events", "unique_products"]),
    ]
    if model_card is not None:
        parts.append(_long(model_card, "model", ["auc", "accuracy", "precision", "recall", "f1", "models_fitted"]))
    if importances is not None:
        top = importances.where(F.col("rank") <= top_features)
        parts.append(top.select(F.lit("features").alias("section"), F.lit("importance").alias("metric"),
                                F.col("feature").alias("item"), F.col("importance").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect).

EXECUTIVE_SUMMARY_SQL = f"""
WITH f AS ({FN.FUNNEL_SQL}), t AS ({FN.EVENT_TOTALS_SQL})
SELECT 'records' AS section, 'cleaned_events' AS metric, '' AS item,
       CAST((SELECT count(*) FROM ({FN.CLEAN_EVENTS_SQL})) AS DOUBLE) AS value
UNION ALL SELECT 'funnel', 'views', '', CAST(views AS DOUBLE) FROM f
UNION ALL SELECT 'funnel', 'carts', '', CAST(carts AS DOUBLE) FROM f
UNION ALL SELECT 'funnel', 'purchases', '', CAST(purchases AS DOUBLE) FROM f
UNION ALL SELECT 'funnel', 'conversion_rate', '', conversion_rate FROM f
UNION ALL SELECT 'funnel', 'cart_abandonment', '', cart_abandonment FROM f
UNION ALL SELECT 'top_brand', 'revenue', brand, revenue FROM ({RV.TOP_BRAND_SQL})
UNION ALL SELECT 'segments', 'buyers', segment, CAST(count(*) AS DOUBLE) FROM ({R.RFM_SEGMENTS_SQL}) GROUP BY segment
UNION ALL SELECT 'totals', 'total_events', '', CAST(total_events AS DOUBLE) FROM t
UNION ALL SELECT 'totals', 'purchase_events', '', CAST(purchase_events AS DOUBLE) FROM t
UNION ALL SELECT 'totals', 'unique_products', '', CAST(unique_products AS DOUBLE) FROM t
"""
