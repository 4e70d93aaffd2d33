"""Single-linkage analyses of the song measures.

One point per distinct track; a measure's value is a double with null and NaN
read as 0.  Clusters are named by their least member track id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.operators import linkage as lk
from tessitura.operators import linkage_2d
from tessitura.operators.merge_tree import merge_tree
from tessitura.operators.points import TIER_MEASURES, song_points
from tessitura.plans.song_tiers import LOUDNESS, fit_tier_models
from tessitura.session import scratch_path
from tessitura.sources import tables
from tessitura.sources.text_files import write_cluster_members

PAIR_DISTANCE = 0.001  # seconds of duration within which two songs pair up
MERGES = 100
K = 3


def _points(spark: SparkSession, base_dir: str, measure: str) -> DataFrame:
    return song_points(tables.songs(spark, base_dir), [measure]).select("track_id", F.col(measure).alias("x"))


def pairwise_distances(spark: SparkSession, base_dir: str, max_distance: float = PAIR_DISTANCE) -> DataFrame:
    """Ordered pairs of distinct songs whose durations differ by at most ``max_distance``."""
    return lk.pairwise_distances(_points(spark, base_dir, "duration"), "track_id", "x", max_distance)


def closest_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two distinct songs with the closest durations."""
    return lk.closest_pair(_points(spark, base_dir, "duration"), "track_id", "x")


def linkage_merge_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between neighbouring songs by duration after the two closest have merged."""
    return lk.linkage_merge_step(_points(spark, base_dir, "duration"), "track_id", "x")


def single_linkage_merges(spark: SparkSession, base_dir: str, merges: int = MERGES) -> DataFrame:
    """Single linkage of songs by loudness after 100 merges."""
    return lk.single_linkage_merges(_points(spark, base_dir, "loudness"), "track_id", "x", merges)


def linkage_dendrogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """The complete merge tree of songs by loudness, from which any number of clusters can be read."""
    return merge_tree(_points(spark, base_dir, "loudness"), "track_id", "x")


def single_linkage_k(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """Single linkage of songs by duration into three clusters."""
    return lk.single_linkage_k(_points(spark, base_dir, "duration"), "track_id", "x", k)


def single_linkage_2d(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """Single linkage of songs by song hotness and artist hotness into three clusters."""
    points = song_points(tables.songs(spark, base_dir), ["song_hotness", "artist_hotness"])
    named = points.select("track_id", F.col("song_hotness").alias("x"), F.col("artist_hotness").alias("y"))
    return linkage_2d.single_linkage_2d(named, "track_id", "x", "y", k)


def cluster_members(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members of each three-way duration cluster, also written as '-'-joined lines.

    A cluster's member list is its whole membership by definition; the long
    ``(track_id, cluster_id)`` labels from ``single_linkage_k`` are the
    scalable form for further work.
    """
    labelled = lk.single_linkage_k(_points(spark, base_dir, "duration"), "track_id", "x", K)
    members = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("track_id")).alias("members"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    )
    write_cluster_members(members, out_dir or scratch_path(spark, "cluster-members"))
    return members


def widest_gaps(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten widest gaps between neighbouring distinct values of each measure."""
    points = song_points(tables.songs(spark, base_dir), TIER_MEASURES)
    long = points.select(
        "track_id",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in TIER_MEASURES])),
    )
    gaps = lk.neighbour_gaps(lk.distinct_values(long, "track_id", "x", run_col="measure"))
    return lk.widest_gaps(gaps, n).select(
        F.col(lk.RUN).alias("measure"), F.col("rank").cast("int"), "lower", "upper", "width"
    )


def linkage_k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster sizes and ranges of single linkage on duration for k = 2..10."""
    labelled = lk.single_linkage_k_sweep(_points(spark, base_dir, "duration"), "track_id", "x", range(2, 11))
    return labelled.groupBy(F.col("k").cast("int").alias("k"), "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min_x"), F.max("x").alias("max_x")
    )


def linkage_vs_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs per (loudness tier, three-way single-linkage loudness cluster)."""
    points = song_points(tables.songs(spark, base_dir), [LOUDNESS.measure])
    model = fit_tier_models(points, [LOUDNESS])
    tiers = model.label(points, LOUDNESS).select("track_id", LOUDNESS.measure, "tier")
    labelled = lk.single_linkage_k(tiers, "track_id", LOUDNESS.measure, K)
    return labelled.groupBy("tier", F.col("cluster_id").alias("linkage_cluster")).agg(F.count(F.lit(1)).alias("n"))

