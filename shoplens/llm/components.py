"""Connected components of a graph that only executors hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import shared_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the same nodes: each ``a`` and all it links to lead to the smallest of them."""
    met = links.groupBy("a").agg(F.collect_set("b").alias("_met")).select(F.array_union(F.array("a"), "_met").alias("_met"))
    return met.select(F.array_min("_met").alias("b"), F.explode("_met").alias("a"), F.size("_met").alias("_size")) \
        .where("a != b or _size = 1").select("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node in ``links`` (long columns ``a`` and ``b``); the label is the smallest node reached.

    Links are first turned to the smallest node next to each ``a``.  Nodes of a
    large group mostly name the same few others, so about one link for each node
    is left.  The nodes that one ``a`` links to must fit in a row; a ``b`` may
    have any number of links.

    Each round takes the smallest label among the neighbours, then the label's
    own label, so distances shrink to less than half.  Labels are checkpointed
    after every round; a hot node repeats on the side of a join that adaptive
    execution can split.
    """
    shared_dir(links.sparkSession)
    turned = _to_smallest(links)
    both = turned.union(turned.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("label").alias("old"),
                                                                      F.least("label", "near").alias("new"))
        jump = lower.select(F.col("node").alias("_node"), F.col("new").alias("_new"))
        after = lower.join(jump, lower["new"] == jump["_node"]) \
            .select("node", "old", F.least("new", "_new").alias("label")).checkpoint()
        labels = after.select("node", "label")
        if after.where(F.col("old") != F.col("label")).isEmpty():
            return labels
