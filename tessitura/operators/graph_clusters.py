"""Clustering the nodes of a weighted graph around centres, by length of path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.session import materialize


def nearest_centres(nodes: DataFrame, edges: DataFrame, centres: list[str], last: DataFrame | None = None) -> DataFrame:
    """``(node, near)``: distance and cluster of each node's nearest centre, ties to the lower cluster.

    ``edges`` holds both directions as ``source``, ``node``, ``length``.  In each pass only
    nodes that came nearer in the last one offer their distance to their neighbours; offers
    are reduced to the best for each node before they are joined.  Unreached nodes have null.

    ``last`` is an earlier result whose clusters hold their new centres.  The way over the old
    centre then bounds every distance from above, and only shorter ways are searched for.
    """
    start = nodes.sparkSession.createDataFrame(list(enumerate(centres)), "cluster_id int, node string")
    # One row per centre.
    start = F.broadcast(start)
    near = F.when(F.col("cluster_id").isNotNull(), F.struct(F.lit(0).cast("bigint").alias("distance"), "cluster_id"))
    if last is None:
        state = nodes.join(start, "node", "left").select("node", near.alias("near"))
    else:
        detour = last.join(start, "node").select("cluster_id", F.col("near.distance").alias("detour"))
        over_old = last.select("node", "near", F.col("near.cluster_id").alias("cluster_id")).join(F.broadcast(detour), "cluster_id", "left")
        bound = F.when(F.col("cluster_id").isNotNull(), F.struct((F.col("near.distance") + F.col("detour")).alias("distance"), "cluster_id"))
        known = over_old.select("node", bound.alias("bound"))
        state = known.join(start, "node", "left").select("node", F.coalesce(near, "bound").alias("near"))
    state = materialize(state.withColumn("moved", F.col("near").isNotNull()))
    while not state.where("moved").isEmpty():
        offer = F.struct((F.col("near.distance") + F.col("length")).alias("distance"), F.col("near.cluster_id").alias("cluster_id"))
        offers = (
            edges.join(state.where("moved").select(F.col("node").alias("source"), "near"), "source")
            .groupBy("node")
            .agg(F.min(offer).alias("offer"))
        )
        better = F.col("offer").isNotNull() & (F.col("near").isNull() | (F.col("offer") < F.col("near")))
        state = materialize(
            state.join(offers, "node", "left").select("node", F.least("near", "offer").alias("near"), better.alias("moved"))
        )
    return state.select("node", "near")


def best_connected(members: DataFrame, edges: DataFrame) -> dict[int, str]:
    """Per cluster the member with the greatest total weight of edges to other members, ties to the least id."""
    cluster = members.where("near is not null").select("node", F.col("near.cluster_id").alias("cluster_id"))
    other = cluster.select(F.col("node").alias("source"), F.col("cluster_id").alias("other_id"))
    inner = edges.join(cluster, "node").join(other, "source").where("cluster_id = other_id")
    weight = inner.groupBy("node").agg(F.sum("weight").alias("weight"))
    ranked = cluster.join(weight, "node", "left").select(
        "cluster_id", F.struct((-F.coalesce("weight", F.lit(0))).alias("order"), "node").alias("rank")
    )
    best = ranked.groupBy("cluster_id").agg(F.min("rank").alias("rank"))
    return {r["cluster_id"]: r["rank"]["node"] for r in best.collect()}  # one row per centre


def cluster_graph(edges: DataFrame, centres: list[str], passes: int = 10) -> DataFrame:
    """``(node, cluster_id, center_id, distance)`` after ``passes`` assignments of nodes to centres.

    ``edges`` has ``a``, ``b`` and ``weight``, each pair once.  An edge is the shorter the
    heavier it is: 1 for the greatest weight, one more for each unit less.  Between
    assignments the centre of a cluster moves to its best connected member.  ``centres`` that
    have no edge are left out.  An empty graph gives an empty result.
    """
    edges = materialize(edges)
    greatest = edges.agg(F.max("weight")).first()[0] or 0
    length = (F.lit(1 + greatest) - F.col("weight")).cast("bigint").alias("length")
    edges = materialize(
        edges.select(F.col("a").alias("source"), F.col("b").alias("node"), "weight", length).unionByName(
            edges.select(F.col("b").alias("source"), F.col("a").alias("node"), "weight", length)
        )
    )
    nodes = materialize(edges.select("node").distinct())
    known = {r["node"] for r in nodes.where(F.col("node").isin(centres)).collect()}
    centres = [c for c in centres if c in known]
    near = nearest_centres(nodes, edges, centres)
    for _ in range(passes - 1):
        best = best_connected(near, edges)
        moved = [best[i] for i in range(len(centres))]
        if moved == centres:
            # A fixed point: every later assignment repeats this one.
            break
        centres = moved
        near = nearest_centres(nodes, edges, centres, near)
    names = F.array(*[F.lit(c) for c in centres]).cast("array<string>")
    cluster = F.col("near.cluster_id")
    return near.select("node", cluster.alias("cluster_id"), F.get(names, cluster).alias("center_id"), F.col("near.distance").alias("distance"))
