"""Ingesting delivered files into the catalogue, and reports on the deliveries.

The loaders parse delivered lines into typed tables and write them; the merge
jobs rewrite the current catalogue, tag and edge tables from the stored tables
plus the deliveries; the audits describe each delivered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.operators import catalogue as cat
from tessitura.operators.points import song_points
from tessitura.plans.song_tiers import TIER_JOBS, fit_tier_models
from tessitura.session import materialize, scratch_path
from tessitura.sources import deliveries as dl
from tessitura.sources import tables
from tessitura.sources.versioned import read_latest, write_version


def _write_and_read(df: DataFrame, spark: SparkSession, name: str, out_dir: str | None) -> DataFrame:
    path = out_dir or scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_songs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered song lines into the typed song table and write it."""
    rows = dl.load_songs(tables.song_deliveries(spark, base_dir))
    return _write_and_read(rows, spark, "delivered-songs", out_dir)


def load_artist_terms(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered tag lines into typed (artist, tag, frequency, weight) rows and write them."""
    rows = dl.load_artist_terms(tables.song_deliveries(spark, base_dir))
    return _write_and_read(rows, spark, "delivered-terms", out_dir)


def load_similar_artists(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered similarity lines into directed edges and write them."""
    rows = dl.load_similar_artists(tables.song_deliveries(spark, base_dir))
    return _write_and_read(rows, spark, "delivered-edges", out_dir)


def irregular_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine every delivered line whose shape or ids break its file kind's format."""
    rows = dl.irregular_lines(tables.song_deliveries(spark, base_dir))
    return _write_and_read(rows, spark, "quarantine", out_dir)


def clean_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The song table with one row per track and every missing number 0."""
    return cat.clean_songs(tables.songs(spark, base_dir))


def upsert_song_deliveries(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge delivered song lines into the catalogue and commit it as a new table version."""
    root = table_root or scratch_path(spark, "catalogue")
    current = cat.upsert_songs(tables.songs(spark, base_dir), tables.song_deliveries(spark, base_dir))
    write_version(current, root)
    return read_latest(spark, root, current.schema)


def song_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of every track with its time of validity, to read the catalogue as of any time."""
    rows = cat.song_history(tables.songs(spark, base_dir), tables.song_deliveries(spark, base_dir))
    return _write_and_read(rows, spark, "song-history", out_dir)


def song_dedup_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find songs that the current catalogue holds as several tracks and write it with one track of each."""
    current = upsert_song_deliveries(spark, base_dir)
    groups = materialize(cat.same_songs(current))
    kept = current.join(groups.where("kept"), "track_id", "left_semi")
    kept.write.parquet(tables.table_path(out_dir or scratch_path(spark, "distinct-songs"), "song_info"))
    return groups


def merge_artist_terms(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Current distinct (artist, tag) pairs with the newest delivered frequency and weight."""
    root = table_root or scratch_path(spark, "artist-terms")
    merged = cat.merge_artist_terms(tables.artist_terms(spark, base_dir), tables.song_deliveries(spark, base_dir))
    write_version(merged, root)
    return read_latest(spark, root, merged.schema)


def merge_similar_artists(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Stored plus delivered similarity edges with multiplicity, skipping re-sent files."""
    root = table_root or scratch_path(spark, "similar-artists")
    merged = cat.merge_similar_artists(tables.similar_artists(spark, base_dir), tables.song_deliveries(spark, base_dir))
    write_version(merged, root)
    return read_latest(spark, root, merged.schema)


def delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: lines, irregular lines, lateness and repeat deliveries."""
    return cat.delivery_audit(tables.song_deliveries(spark, base_dir))


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file kind and month: files, late files (over 24 hours) and the greatest lag."""
    return cat.late_file_report(tables.song_deliveries(spark, base_dir))


def tier_model_columns(model, df: DataFrame) -> DataFrame:
    """Tier of each tier job for rows carrying the song measures."""
    out = df
    names = {"loudness": "loudness_tier", "length": "length_tier", "tempo": "tempo_tier", "hotness": "hotness_tier"}
    for job in model.jobs:
        out = model.label(out, job, prefix=f"{job.name}_").withColumnRenamed(f"{job.name}_tier", names[job.name])
    return out.select("track_id", *[names[j.name] for j in model.jobs])


def new_delivered_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest delivered version of each track that song_info does not hold."""
    songs = tables.songs(spark, base_dir)
    newest = cat.newest_delivered_songs(tables.song_deliveries(spark, base_dir))
    return newest.join(songs.select("track_id"), "track_id", "left_anti")


def score_new_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place delivered tracks absent from song_info into the tiers learned on song_info."""
    points = song_points(tables.songs(spark, base_dir), [j.measure for j in TIER_JOBS])
    model = fit_tier_models(points)
    fresh = song_points(new_delivered_tracks(spark, base_dir), [j.measure for j in TIER_JOBS])
    return tier_model_columns(model, fresh)
