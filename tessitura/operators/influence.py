"""Influence of the nodes of a directed graph, by who names them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.operators.numbering import numbered_edges, numbered_nodes
from tessitura.session import materialize

#: Share of influence that is passed on to the nodes named; the rest goes to all alike.
PASSED_ON = 0.85
#: Largest relative change of any influence at which the passes end.
SETTLED = 1e-5


def influence(edges: DataFrame, source: str, target: str) -> DataFrame:
    """``(node, n_named_by, influence)`` for every id in either column of ``edges``.

    A node shares what it passes on equally among the other nodes that it names.  What nodes
    without such names would pass on goes to all nodes alike, so influences sum to 1.
    Repeated edges count once and self-loops only make a node known.  Each pass sends one number
    over every edge and adds up before the shuffle, so a node that most others name costs
    no single task more.  Passes know the nodes by number, whatever their ids.  No edges give no rows.
    """
    nodes = numbered_nodes(edges, source, target)
    pairs = numbered_edges(edges, source, target, nodes)
    named = pairs.select(F.col("source_number").alias("source"), F.col("target_number").alias("number")).where("source <> number")
    names = named.groupBy(F.col("source").alias("number")).agg(F.count("*").alias("n_names"))
    named_by = named.groupBy("number").agg(F.count("*").alias("n_named_by"))
    total = nodes.count()
    state = nodes.select("number").join(names, "number", "left").na.fill(0, ["n_names"])
    state = materialize(state.withColumns({"influence": F.lit(1.0 / max(total, 1)), "change": F.lit(1.0)}))
    while True:
        idle = F.sum(F.when(F.col("n_names") == 0, F.col("influence")).otherwise(0.0))
        last = state.agg(F.max("change").alias("change"), idle.alias("idle")).first()
        if last["change"] is None or last["change"] <= SETTLED:
            scored = nodes.join(state, "number").join(named_by, "number", "left").na.fill(0, ["n_named_by"])
            return scored.select("node", "n_named_by", "influence")
        shares = state.where("n_names > 0").select(F.col("number").alias("source"), (F.col("influence") / F.col("n_names")).alias("share"))
        received = named.join(shares, "source").groupBy("number").agg(F.sum("share").alias("received"))
        everyone = (1 - PASSED_ON + PASSED_ON * last["idle"]) / total
        new = F.lit(everyone) + PASSED_ON * F.coalesce("received", F.lit(0.0))
        state = materialize(
            state.join(received, "number", "left").select(
                "number", "n_names", new.alias("influence"), F.abs(1 - F.col("influence") / new).alias("change")
            )
        )
