"""Groups of buyers found in the data, beside the segments set by rule."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["recency", "frequency", "monetary"]
CLUSTERS = 4
STARTS = 4
MAX_ITERATIONS = 200


def buyer_clusters(scores: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Buyers with a known recency, each with the ``cluster`` (0 to ``k`` - 1) of buyers most like it.

    k-means over the three measures, each brought to mean 0 and deviation 1.
    Buyers with equal measures are one weighted point, so they always share a
    cluster and a fit handles distinct measures only.  The best of several
    starts counts.  With fewer than ``k`` different buyers each has its own
    cluster.
    """
    buyers = scores.where(F.col("recency").isNotNull()).select("user_id", *MEASURES)
    spread = buyers.agg(*[f(F.col(m)).alias(f"{name}_{m}") for m in MEASURES
                          for name, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    points = buyers.groupBy(*MEASURES).agg(F.count(F.lit(1)).cast("double").alias("buyers")).withColumns({
        f"_{m}": (F.col(m) - spread[f"mean_{m}"]) / spread[f"dev_{m}"] if spread[f"dev_{m}"] else F.lit(0.0) for m in MEASURES})
    data = VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="features").transform(points) \
        .select(*MEASURES, "buyers", "features").persist(StorageLevel.MEMORY_AND_DISK)
    few = data.select(*MEASURES).limit(k + 1).collect()
    if len(few) <= k:
        data.unpersist()
        own = scores.sparkSession.createDataFrame([(*row, i) for i, row in enumerate(few)], buyers.select(*MEASURES).schema.add("cluster", "integer"))
        return buyers.join(own, MEASURES).select("user_id", *MEASURES, "cluster")
    fits = [KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-7, weightCol="buyers", predictionCol="cluster").fit(data)
            for seed in range(STARTS)]
    best = min(fits, key=lambda fit: (-sum(size > 0 for size in fit.summary.clusterSizes), fit.summary.trainingCost))
    found = best.transform(data).select(*MEASURES, "cluster")
    data.unpersist()
    return buyers.join(found, MEASURES).select("user_id", *MEASURES, "cluster")
