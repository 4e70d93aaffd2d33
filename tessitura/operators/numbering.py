"""Numbers in place of the ids of a graph, so that steps along its edges move little."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.session import materialize


def numbered_nodes(edges: DataFrame, source: str, target: str) -> DataFrame:
    """``(node, number)`` for every id in either column of ``edges``, stored so that numbers stay."""
    nodes = edges.select(F.explode(F.array(source, target)).alias("node")).distinct()
    return materialize(nodes.withColumn("number", F.monotonically_increasing_id()))


def numbered_edges(edges: DataFrame, source: str, target: str, nodes: DataFrame) -> DataFrame:
    """The distinct ``edges``, stored, with the columns of ``nodes`` in place of the id at each end.

    The names of these columns start with ``source_`` and ``target_``.
    """
    found = edges.select(F.col(source).alias("source_node"), F.col(target).alias("target_node"))
    for end in ("source", "target"):
        found = found.join(nodes.select(*(F.col(c).alias(f"{end}_{c}") for c in nodes.columns)), f"{end}_node").drop(f"{end}_node")
    return materialize(found.distinct())
