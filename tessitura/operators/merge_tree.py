"""The complete single-linkage merge tree of one measure."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessitura.operators.linkage import RUN, X, with_previous
from tessitura.session import materialize

#: About the most gaps that close in one pass over the clusters that partitions leave, and so in one task.
BAND_GAPS = 200_000
MERGES = "merged boolean, bucket bigint, number bigint, gap double, left_id string, right_id string, size bigint"


def number_rows(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with ``number``, each row's place from 1 in the order of ``keys``, without a single-task sort."""
    parts = materialize(df.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition.
    offsets = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*keys)) + F.col("offset")
    return parts.join(F.broadcast(offsets), "part").withColumn("number", place).drop("part", "offset")


def between_wide_gaps(clusters: DataFrame, limit: float) -> DataFrame:
    """``clusters`` with ``bucket`` counting the gaps wider than ``limit`` up to each, so that it names the stretch between two."""
    parts = materialize(clusters.repartitionByRange("number").withColumn("part", F.spark_partition_id()))
    wide = F.sum((F.col("gap") > limit).cast("bigint"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition.
    counts = parts.groupBy("part").agg(wide.alias("wide"))
    offsets = counts.select("part", F.coalesce(F.sum("wide").over(before), F.lit(0)).alias("offset"))
    bucket = wide.over(Window.partitionBy("part").orderBy("number")) + F.col("offset")
    return parts.join(F.broadcast(offsets), "part").withColumn("bucket", bucket).drop("part", "offset")


def _merge_neighbours(whole: bool):
    """Merge what a stretch of neighbouring clusters decides by itself; ``whole`` stretches merge fully.

    A gap closes once both gaps around it are wider.  Clusters that wait for a neighbour outside
    the stretch are returned for the next pass.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        out: list[tuple] = []
        open_: list[tuple] = []  # clusters as (bucket, number, gap before it, least id, size), gaps narrowing

        def merge() -> None:
            _, number, gap, right, n = open_.pop()
            bucket, first, before, left, m = open_.pop()
            out.append((True, bucket, number, gap, left, right, m + n))
            open_.append((bucket, first, before, min(left, right), m + n))

        for cluster in rows[["bucket", "number", "gap", "left_id", "size"]].itertuples(index=False, name=None):
            while len(open_) > 1 and open_[-1][2] <= cluster[2]:
                merge()
            if open_ and open_[-1][2] <= cluster[2]:
                bucket, number, gap, name, n = open_.pop()
                out.append((False, bucket, number, gap, name, None, n))
            open_.append(cluster)
        while whole and len(open_) > 1:
            merge()
        out += [(False, bucket, number, gap, name, None, n) for bucket, number, gap, name, n in open_]
        return pd.DataFrame(out, columns=["merged", "bucket", "number", "gap", "left_id", "right_id", "size"])

    return run


def merge_tree(points: DataFrame, id_col: str, x_col: str) -> DataFrame:
    """All n - 1 merges of single linkage: ``(step, distance, left_id, right_id, size)``.

    Gaps between neighbours in (x, id) order close from the narrowest on, ties from the lowest.
    Clusters are named by their least id.  Copies of one value merge first and need only
    their place in the order.  Distinct values merge inside range partitions first.  The clusters
    that wait for wider surroundings, few unless values lie ever wider apart, then merge in bands
    of gaps, narrow ones first: what lies between two gaps wider than the band merges by itself,
    so no task holds more gaps than a band.  Fewer than two points give no rows.
    """
    ordered = materialize(
        number_rows(points.select(F.col(x_col).cast("double").alias(X), F.col(id_col).cast("string").alias("id")), X, "id")
    )
    values = materialize(
        ordered.groupBy(X).agg(
            F.min("number").alias("first"), F.count("*").alias("size"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
        )
    )
    copies = (
        ordered.join(values.where("size > 1").select(X, "first", "min_id"), X)
        .where("number > first")
        .select("number", F.lit(0.0).alias("gap"), F.col("min_id").alias("left_id"), F.col("id").alias("right_id"), (F.col("number") - F.col("first") + 1).alias("size"))
    )
    gap = F.coalesce(F.col(X) - F.col("previous.x"), F.lit(float("inf")))
    clusters = materialize(
        with_previous(values.withColumn(RUN, F.lit(""))).select(
            F.col("bucket").cast("bigint").alias("bucket"), F.col("first").alias("number"), gap.alias("gap"), F.col("min_id").alias("left_id"), "size"
        )
    )
    done = materialize(clusters.groupBy("bucket").applyInPandas(_merge_neighbours(False), MERGES))
    merges = copies.unionByName(done.where("merged").select(*copies.columns))
    clusters = done.where("not merged").select(*clusters.columns)
    while (count := clusters.count()) > 1:
        if count > BAND_GAPS:
            share = BAND_GAPS / count
            (limit,) = clusters.approxQuantile("gap", [share], share / 4)
            stretches = between_wide_gaps(clusters, limit)
        else:
            stretches = clusters.withColumn("bucket", F.lit(0).cast("bigint"))
        done = materialize(stretches.groupBy("bucket").applyInPandas(_merge_neighbours(True), MERGES))
        merges = merges.unionByName(done.where("merged").select(*copies.columns))
        clusters = done.where("not merged").select(*clusters.columns)
    return number_rows(merges.withColumnRenamed("number", "place"), "gap", "place").select(
        F.col("number").cast("bigint").alias("step"), F.col("gap").alias("distance"), "left_id", "right_id", "size"
    )
