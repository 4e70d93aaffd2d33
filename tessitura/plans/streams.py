"""Streaming jobs over ``song_deliveries``: the catalogue and the state derived from it.

Each job reads the delivered lines as a stream, runs it to the end of the
available input (``availableNow``) with a checkpoint, and returns the
maintained table.  Restarting with the same state folder resumes where the
checkpoint left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.operators.points import song_points
from tessitura.plans.song_tiers import TIER_JOBS, fit_tier_models
from tessitura.session import scratch_path
from tessitura.sources import tables
from tessitura.sources.versioned import _fs
from tessitura.streaming.catalogue import CatalogueStream, delivery_stream, run_stream


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a pattern."""
    _, p, fs = _fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def run_catalogue_stream(
    spark: SparkSession,
    base_dir: str,
    root: str | None = None,
    score_new: bool = False,
    max_files_per_trigger: int | None = None,
) -> CatalogueStream:
    """Consume every available delivered line into the streaming catalogue under ``root``."""
    root = root or scratch_path(spark, "catalogue-stream")
    songs = tables.songs(spark, base_dir)
    model = None
    if score_new:
        # Centroids are learned once, before the stream starts.
        model = fit_tier_models(song_points(songs, [j.measure for j in TIER_JOBS]))
    state = CatalogueStream(spark, songs, f"{root}/state", model)
    source = stream_source(spark, tables.table_path(base_dir, "song_deliveries"))
    run_stream(delivery_stream(spark, source, max_files_per_trigger), state.process_batch, f"{root}/checkpoint")
    return state


def stream_song_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue kept upserted from the delivery stream (equals the batch upsert)."""
    return run_catalogue_stream(spark, base_dir).catalogue()


def stream_artist_song_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-artist track counts and mean familiarity maintained as deliveries stream in."""
    return run_catalogue_stream(spark, base_dir).artist_song_counts()


def stream_score_new_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """New tracks scored into tiers as their lines stream in, centroids fixed beforehand."""
    scored = run_catalogue_stream(spark, base_dir, score_new=True).scored_new_tracks()
    return scored.select("track_id", "loudness_tier", "length_tier", "tempo_tier", "hotness_tier").where(
        F.col("track_id").isNotNull()
    )
