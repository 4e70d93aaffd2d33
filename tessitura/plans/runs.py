"""The two whole jobs, runnable from the command line.

``song`` loads the songs, runs the four 1-D tier clusterings and the 2-D
hotness clustering, then single linkage on loudness, and writes every result
as headerless text.  ``artist`` ranks artists, seeds tag centroids from the
top 30 and clusters all tagged artists, writing the initial and final
centroid files.

Input folders hold either the Parquet tables (``song_info.parquet`` ...) or
the raw ';'-separated text files (``song_info.csv.gz`` ...).

    python -m tessitura.plans.runs song   <input folder> <output folder>
    python -m tessitura.plans.runs artist <input folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.operators import kmeans as km
from tessitura.operators import linkage as lk
from tessitura.operators.points import song_points
from tessitura.plans import artist_clusters
from tessitura.plans.song_tiers import COMBINED_NAMES, HOTNESS, RANDOM_SEED, TIER_JOBS, fit_tier_models
from tessitura.operators.tiers import tier_names
from tessitura.session import scratch_path
from tessitura.sources import tables
from tessitura.sources.text_files import scan_delimited, write_assignments, write_cluster_members
from tessitura.sources.versioned import _fs


TEXT_COLUMNS = {
    "song_info": tables.SONG_COLUMNS,
    "artist_terms": tables.ARTIST_TERM_COLUMNS,
    "similar_artists": tables.SIMILAR_ARTIST_COLUMNS,
}


def parquet_tables(spark: SparkSession, in_dir: str, names: list[str]) -> str:
    """A folder with the named tables as Parquet.

    That is ``in_dir`` itself, unless it holds raw text (``<name>.csv.gz``): then all named
    tables are parsed once into a fresh folder.
    """
    texts = {name: f"{in_dir.rstrip('/')}/{name}.csv.gz" for name in names}
    found = {name for name, text in texts.items() for _, path, fs in [_fs(spark, text)] if fs.exists(path)}
    if not found:
        return in_dir
    staged = scratch_path(spark, "text-tables")
    for name in names:
        table = (
            scan_delimited(spark, texts[name], TEXT_COLUMNS[name])
            if name in found
            else tables.read_table(spark, in_dir, name)
        )
        table.write.parquet(tables.table_path(staged, name))
    return staged


def song_job(spark: SparkSession, in_dir: str, out_dir: str, merges: int = 100) -> DataFrame:
    """Run the song job; returns the size of every written cluster (job, cluster_id, n)."""
    songs = tables.songs(spark, parquet_tables(spark, in_dir, ["song_info"]))
    points = song_points(songs, [j.measure for j in TIER_JOBS] + ["artist_hotness"]).persist()
    try:
        model = fit_tier_models(points, TIER_JOBS)
        folder = {"loudness": "kmeans-loudness", "length": "kmeans-length", "tempo": "kmeans-tempo", "hotness": "kmeans-hotness"}
        for job in TIER_JOBS:
            write_assignments(model.label(points, job), ["cluster_id", job.measure], f"{out_dir}/{folder[job.name]}")
        seeds = km.random_point_seeds_2d(points, "track_id", HOTNESS.measure, "artist_hotness", 3, RANDOM_SEED)
        combined, res = km.kmeans_2d(points, HOTNESS.measure, "artist_hotness", seeds)
        write_assignments(combined, ["cluster_id", HOTNESS.measure, "artist_hotness"], f"{out_dir}/combined-hotness")
        linkage = lk.single_linkage_merges(points.select("track_id", "loudness"), "track_id", "loudness", merges)
        members = linkage.groupBy("cluster_id").agg(F.sort_array(F.collect_list("track_id")).alias("members"))
        write_cluster_members(members, f"{out_dir}/agglomerative")
        # Summary: rows per written cluster; the linkage line gives its number of clusters.
        labelled = model.labelled_histogram()
        tiers = labelled.groupBy(F.col(km.RUN).alias("job"), F.col(km.CLUSTER).cast("int").alias(km.CLUSTER), "tier").agg(
            F.sum(km.N).cast("long").alias("n")
        )
        names = tier_names(res.member_means["xy"], COMBINED_NAMES)
        combined_sizes = spark.createDataFrame(
            [("combined_hotness", j, names[j], n) for j, n in enumerate(res.sizes["xy"]) if n],
            "job string, cluster_id int, tier string, n long",
        )
        # One line was written for each linkage cluster.
        n_clusters = spark.createDataFrame(
            [("single_linkage_loudness", None, None, spark.read.text(f"{out_dir}/agglomerative").count())],
            combined_sizes.schema,
        )
        return tiers.unionByName(combined_sizes).unionByName(n_clusters)
    finally:
        points.unpersist()


def song_clustering_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole song job over ``base_dir``; output files go under a fresh folder."""
    return song_job(spark, base_dir, out_dir or scratch_path(spark, "song-run"))


def artist_job(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Run the artist job on the three catalogue tables of ``in_dir``."""
    return artist_clusters.artist_clustering_run(spark, parquet_tables(spark, in_dir, list(TEXT_COLUMNS)), out_dir)


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in {"song", "artist"}:
        print(__doc__)
        return 2
    kind, in_dir, out_dir = argv
    spark = SparkSession.builder.appName(f"tessitura-{kind}").getOrCreate()
    result = song_job(spark, in_dir, out_dir) if kind == "song" else artist_job(spark, in_dir, out_dir)
    result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
