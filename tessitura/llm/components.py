"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the least id around that node."""
    both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the least of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; a component is named by its least node.

    ``edges`` has two integer columns; direction, repeats, self-loops and null ends
    don't matter.  Alternating star contractions halve the depth of the graph, so
    long chains need few passes.  The minimum of a node is pre-aggregated before it
    is shuffled, and joins on popular nodes can be split by adaptive execution.
    Each pass is checkpointed in the shared folder.
    """
    a, b = edges.columns
    edges = (
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )
    edges, state = materialize(edges), None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if new == state or new[0] == 0:
            break
        state = new
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
