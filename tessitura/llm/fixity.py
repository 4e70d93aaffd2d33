"""Locate damaged records between two replicas of web archives with Merkle trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.session import materialize

#: Bytes of an archive under one lowest inner node, and nodes under each node above it.
RANGE_BYTES = 1 << 18
FAN_OUT = 16


def hash_records(records: DataFrame) -> DataFrame:
    """``(archive, node, hash)`` of each record; ``node`` is its offset.

    ``records`` has ``archive``, ``offset`` and ``record`` (text or binary; null counts as
    empty).  Repeated rows count once; different records at one offset are hashed together.
    Rows without an offset stand at -1.
    """
    hashed = records.select(
        "archive",
        F.coalesce(F.col("offset").cast("bigint"), F.lit(-1)).alias("node"),
        F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("hash"),
    )
    return hashed.groupBy("archive", "node").agg(F.array_join(F.array_sort(F.collect_set("hash")), "+").alias("hash"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Hash the children of each range in the order of their offsets."""
    child = F.struct("node", "hash")
    return (
        nodes.groupBy("archive", F.floor(F.col("node") / width).alias("parent"))
        .agg(F.array_sort(F.collect_list(child)).alias("children"))
        .select(
            "archive",
            F.col("parent").alias("node"),
            F.sha2(F.array_join(F.transform("children", lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"])), ","), 256).alias("hash"),
        )
    )


def build_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of the hash tree of each archive, records first, one root for each archive last.

    A node covers a fixed range of offsets, so its group is bounded by ``RANGE_BYTES`` or
    ``FAN_OUT`` however large an archive is, and trees of different replicas line up.
    """
    tree = [materialize(hash_records(records))]
    for level in range(levels):
        tree.append(materialize(_parents(tree[-1], RANGE_BYTES if level == 0 else FAN_OUT)))
    return tree


def tree_levels(largest_offset: int) -> int:
    """Inner levels needed until one node covers offsets up to ``largest_offset``."""
    levels, width = 1, RANGE_BYTES
    while width <= largest_offset:
        levels, width = levels + 1, width * FAN_OUT
    # Rows without an offset fill a node of their own, which joins the others one level up.
    return levels + 1


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that only one replica has."""
    right = right.withColumnRenamed("hash", "other")
    return left.join(right, ["archive", "node"], "full").filter(~F.col("hash").eqNullSafe(F.col("other")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ: ``archive``, ``offset``, ``damage``, ``original_hash``, ``replica_hash``.

    ``damage`` is ``altered``, ``missing`` (from the replica) or ``extra`` (only there).  Roots
    are compared first, and only below differing nodes does the comparison go on.  Equal or
    empty replicas give no rows.  Rows without an archive name are left out.
    """
    original, replica = (r.filter("archive is not null") for r in (original, replica))
    ends = original.select("offset").union(replica.select("offset")).agg(F.max("offset").alias("largest")).first()
    levels = tree_levels(ends["largest"] or 0)
    left, right = build_tree(original, levels), build_tree(replica, levels)
    suspects = materialize(_differing(left[-1], right[-1]))
    for level in reversed(range(levels)):
        width = RANGE_BYTES if level == 0 else FAN_OUT
        above = suspects.select("archive", F.col("node").alias("parent"))

        def below(nodes: DataFrame) -> DataFrame:
            nodes = nodes.withColumn("parent", F.floor(F.col("node") / width))
            return nodes.join(above, ["archive", "parent"], "left_semi").drop("parent")

        suspects = materialize(_differing(below(left[level]), below(right[level])))
    damage = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("altered")
    return suspects.select(
        "archive",
        F.col("node").alias("offset"),
        damage.alias("damage"),
        F.col("hash").alias("original_hash"),
        F.col("other").alias("replica_hash"),
    )
