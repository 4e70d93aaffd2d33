"""Bringing results up to date after new deliveries: merge the files, then run the whole jobs again.

Both jobs write the merged tables first and work on what they wrote, so a run that is
repeated after a failure, or a file that is delivered twice, gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.operators import catalogue as cat
from tessitura.operators.points import song_points
from tessitura.plans import artist_clusters
from tessitura.plans.runs import TEXT_COLUMNS, parquet_tables
from tessitura.plans.song_tiers import TIER_JOBS, all_tiers
from tessitura.session import materialize, scratch_path
from tessitura.sources import tables
from tessitura.sources.text_files import write_assignments, write_term_centroids

MEASURES = {job.name: [job.measure] for job in TIER_JOBS} | {"combined": ["song_hotness", "artist_hotness"]}


def song_refresh_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Songs per tier before and after the deliveries, for each of the five song clusterings.

    Writes the current catalogue and one folder of assignments per clustering.  Tracks that
    only the deliveries hold count as ``New`` before.
    """
    out = out_dir or scratch_path(spark, "song-refresh")
    stored = tables.songs(spark, base_dir)
    cat.upsert_songs(stored, tables.song_deliveries(spark, base_dir)).write.parquet(tables.table_path(out, "song_info"))
    measures = [job.measure for job in TIER_JOBS] + ["artist_hotness"]
    before, after = (
        materialize(all_tiers(materialize(song_points(songs, measures)))) for songs in (stored, tables.songs(spark, out))
    )
    for job, columns in MEASURES.items():
        write_assignments(after, [f"{job}_cluster_id", *columns], f"{out}/{job}")
    old = before.select("track_id", *[F.col(f"{job}_tier").alias(f"{job}_before") for job in MEASURES])
    moves = F.array(
        *[
            F.struct(
                F.lit(job).alias("job"),
                F.coalesce(f"{job}_before", F.lit("New")).alias("tier_before"),
                F.col(f"{job}_tier").alias("tier_after"),
            )
            for job in MEASURES
        ]
    )
    return (
        after.join(old, "track_id", "left")
        .select(F.inline(moves))
        .groupBy("job", "tier_before", "tier_after")
        .agg(F.count("*").alias("n"))
    )


def artist_refresh_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag clusters of all artists, with the delivered songs, similarity edges and tags merged in.

    The stored tables may be Parquet or gzip text.  Writes the merged tables, and the
    centroids before the first and after the last pass as text.
    """
    out = out_dir or scratch_path(spark, "artist-refresh")
    stored = parquet_tables(spark, base_dir, list(TEXT_COLUMNS))
    deliveries = tables.song_deliveries(spark, base_dir)
    edges = cat.merge_similar_artists(tables.similar_artists(spark, stored), deliveries)
    merged = {
        "song_info": cat.upsert_songs(tables.songs(spark, stored), deliveries),
        "artist_terms": cat.merge_artist_terms(tables.artist_terms(spark, stored), deliveries),
        # Repeated edges count when artists are ranked.
        "similar_artists": edges.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_edges"))).drop("copy", "n_edges"),
    }
    for name, table in merged.items():
        table.write.parquet(tables.table_path(out, name))
    clusters = artist_clusters.cluster_artists(spark, out)
    write_term_centroids(clusters.initial_centroids(), f"{out}/initcentroids")
    write_term_centroids(clusters.final_centroids(), f"{out}/endcentroids")
    seeds = spark.createDataFrame(list(enumerate(clusters.seed_artists)), "cluster_id int, artist_id string")
    final = clusters.final_centroids().withColumn("terms", F.array_sort("terms"))
    return seeds.join(final, "cluster_id").select("cluster_id", "artist_id", "terms", "n_members")
