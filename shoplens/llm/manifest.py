"""Merkle manifest of a dataset: a proof per row that it belongs to the published root.

Every row is a leaf.  Each group of rows (a source, say) is a tree whose nodes
are the digests of up to three neighbours below them; the groups' roots are the
leaves of one more tree.  Who holds a row, its proof and the root can check the
row without the rest of the data.

Proofs come from pointer jumping.  A node starts with the siblings on the step
to its parent.  Each round joins the table with itself and appends an
ancestor's siblings to a node's own, which doubles the distance covered, so a
tree of 2^k levels takes k joins.  Nodes that no later round starts from or
arrives at are left out.

A digest is a SHA-256; it is stored as 32 bytes and hashed as lower-case hex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.ordering import group_key

RUN = 3
# Levels whose nodes share one join key at most: keys hold up to RUN ** KEY_LEVELS rows.
KEY_LEVELS = 8


def _nothing() -> Column:
    return F.lit(b"").cast("binary")


def _no_steps() -> Column:
    return F.array().cast("array<struct<left:binary,right:binary>>")


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def as_hex(value: Column) -> Column:
    """Lower-case hex text of one digest or of several in a row."""
    return F.lower(F.hex(value))


def leaf(*values: Column) -> Column:
    """Digest of a row's values in order: each as its UTF-8 length, a colon and itself, or ``-`` if it is null."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf_digest: Column, proof: Column) -> Column:
    """The root that ``leaf_digest`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf_digest, lambda h, step: digest(as_hex(F.concat(step["left"], h, step["right"]))))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof in a row, from the leaf's level up, left to right."""
    return F.aggregate(proof, _nothing(), lambda all_, step: F.concat(all_, step["left"], step["right"]))


def _placed(rows: DataFrame, order: str, folder: str) -> DataFrame:
    """Add ``place`` within ``tree`` (from 0, in ``order``) and ``size``, the tree's number of rows.

    Rows are cut into slices of the whole order, so a large tree is spread over
    many tasks; a table of slice sizes gives what lies before each slice.
    """
    spark = rows.sparkSession
    rows.orderBy("tree", order).withColumns({"_slice": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}) \
        .write.parquet(folder)
    sliced = spark.read.parquet(folder)
    sizes = sliced.groupBy("tree", "_slice").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    before = sizes.select("tree", "_slice", "_first", F.sum("_rows").over(tree).alias("size"),
                          (F.sum("_rows").over(tree.orderBy("_slice")) - F.col("_rows")).alias("_before"))
    # Dealt by both keys, or the join would deal the rows by tree alone, as the window does.
    return sliced.join(before.repartition("tree", "_slice"), ["tree", "_slice"]) \
        .withColumn("place", F.col("_before") + F.col("_at") - F.col("_first")).drop("_slice", "_at", "_first", "_before")


def _runs(leaves: DataFrame, folder: str) -> DataFrame | None:
    """Every parent node, by the ``level`` of its ``members``: ``tree, place, members, digest``; None if there is none.

    ``size`` is the number of nodes on the parents' level of the tree, ``rows`` that of its leaves.
    """
    spark, below, level = leaves.sparkSession, leaves.select("tree", "place", "size", "digest", F.col("size").alias("rows")), 0
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        members = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        runs = below.where(F.col("size") > 1).groupBy("tree", F.expr(f"place div {RUN}").alias("_up")) \
            .agg(F.expr(f"(first(size) + {RUN - 1}) div {RUN}").alias("size"), F.first("rows").alias("rows"),
                 members.alias("members"))
        together = F.concat(*[F.coalesce(F.get("members", F.lit(k)), _nothing()) for k in range(RUN)])
        runs.withColumnRenamed("_up", "place").withColumn("digest", digest(as_hex(together))) \
            .write.parquet(f"{folder}/level={level}")
        below = spark.read.parquet(f"{folder}/level={level}")
        most, level = -(-most // RUN), level + 1
    return spark.read.parquet(folder) if level else None


def _steps(runs: DataFrame, folder: str) -> DataFrame:
    """``tree, place, proof`` for every leaf of a tree with several leaves."""
    spark = runs.sparkSession
    levels = runs.agg(F.max("level")).first()[0] + 1

    def beside(keep) -> Column:
        return F.concat(*[F.when(keep(k), F.coalesce(F.get("members", F.lit(k)), _nothing())).otherwise(_nothing())
                          for k in range(RUN)])

    at = F.col("_at")
    steps = runs.select("tree", "level", "place", "members", F.posexplode("members").alias("_at", "_own")).select(
        "tree", "level", (F.col("place") * RUN + at).alias("place"),
        F.array(F.struct(beside(lambda k: at > k).alias("left"), beside(lambda k: at < k).alias("right"))).alias("proof"))
    distance = 1
    while distance < levels:
        # An ancestor is listed once per key of its descendants, so no key grows with the distance.
        width = RUN ** min(distance, KEY_LEVELS)
        keys = RUN ** distance // width
        key = F.explode(F.sequence(F.col("place") * keys, F.col("place") * keys + (keys - 1)))
        above = steps.where(F.col("level") % (2 * distance) == distance) \
            .select("tree", (F.col("level") - distance).alias("level"), key.alias("_key"), F.col("proof").alias("_more"))
        steps = steps.where(F.col("level") % (2 * distance) == 0).withColumn("_key", F.expr(f"place div {width}")) \
            .join(above, ["tree", "level", "_key"], "left") \
            .select("tree", "level", "place", F.concat("proof", F.coalesce("_more", _no_steps())).alias("proof"))
        distance *= 2
        if distance < levels:
            steps.write.parquet(f"{folder}/{distance}")
            steps = spark.read.parquet(f"{folder}/{distance}")
    return steps.where(F.col("level") == 0).drop("level")


def _proven(rows: DataFrame, order: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` (``tree``, ``digest`` and more) with ``place`` and ``proof``, and every tree's ``top`` and number of ``rows``."""
    leaves = _placed(rows, order, f"{folder}/leaves")
    tops = leaves.where(F.col("size") == 1).select("tree", F.col("digest").alias("top"), F.col("size").alias("rows"))
    runs = _runs(leaves, f"{folder}/runs")
    if runs is None:
        return leaves.withColumn("proof", _no_steps()), tops
    tops = tops.unionByName(runs.where(F.col("size") == 1).select("tree", F.col("digest").alias("top"), "rows"))
    return leaves.join(_steps(runs, f"{folder}/steps"), ["tree", "place"], "left") \
        .withColumn("proof", F.coalesce("proof", _no_steps())), tops


def with_proofs(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """Prove every row's ``leaf``: adds ``subroot`` (its group's root), ``root`` and ``proof``, for ``fold``.

    Groups are ordered by their name, null first; rows within one by ``order``.
    Rows equal in ``order`` may take each other's places, so ``order`` should
    end with ``leaf``.  Repeated rows get a proof each, an empty table gives an
    empty one.  ``folder`` takes the tree and must not exist yet.  Columns of
    ``rows`` named like the new ones are replaced; all other names are free.
    """
    kept = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    leaves = rows.select(group_key(group).alias("tree"), F.struct(*order).alias("order"), F.col("leaf").alias("digest"),
                         F.struct(*kept).alias("row"))
    below, groups = _proven(leaves, "order", f"{folder}/groups")
    above, roots = _proven(groups.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"),
                                         "rows"), "group", f"{folder}/top")
    # A group's row is listed once per slice of the group, so a large group is not one join key.
    width = RUN ** KEY_LEVELS
    above = above.select(F.col("group").alias("tree"), F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(rows - 1) div {width}"))).alias("_key"),
                         F.col("digest").alias("subroot"), F.col("proof").alias("_more"))
    return below.withColumn("_key", F.expr(f"place div {width}")).join(above, ["tree", "_key"]) \
        .select("row.*", "subroot", roots.select("top").scalar().alias("root"), F.concat("proof", "_more").alias("proof"))


def verified(proven: DataFrame, found: Column) -> DataFrame:
    """Check the leaf ``found`` now in place of each row's own against its proof; digests as hex text."""
    text = {name: as_hex(F.col(name)).alias(name) for name in ("leaf", "subroot", "root")}
    folded = as_hex(fold(found, F.col("proof")))
    return proven.select("doc_id", *text.values(), F.sha2(as_hex(siblings(F.col("proof"))), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
