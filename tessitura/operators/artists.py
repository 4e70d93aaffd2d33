"""Per-artist statistics and popularity ranking.

Every statistic aggregates before any join: the hot artist that holds a large
share of all tracks is reduced by map-side partial aggregation, so joins only
ever see one row per artist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessitura.functions.cleaning import null_nan_to_zero


def distinct_track_artists(songs: DataFrame) -> DataFrame:
    """One row per distinct track: track_id, artist_id, familiarity (null/NaN -> 0)."""
    return songs.select(
        "track_id", "artist_id", null_nan_to_zero("artist_familiarity").alias("familiarity")
    ).dropDuplicates(["track_id"])


def artist_track_stats(songs: DataFrame) -> DataFrame:
    """Per artist: distinct tracks and mean familiarity over them, in one aggregation."""
    return distinct_track_artists(songs).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg("familiarity").alias("mean_familiarity"),
        F.sum("familiarity").alias("sum_familiarity"),
    )


def songs_per_artist(songs: DataFrame) -> DataFrame:
    return artist_track_stats(songs).select("artist_id", "n_tracks")


def mean_familiarity(songs: DataFrame) -> DataFrame:
    return artist_track_stats(songs).select("artist_id", "mean_familiarity")


def similar_per_artist(similar: DataFrame) -> DataFrame:
    """Out-degree; repeated edges and self-loops count."""
    return similar.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_similar"))


def artist_popularity(songs: DataFrame, similar: DataFrame) -> DataFrame:
    """songs x out-degree x mean familiarity, for artists with both a track and an edge."""
    stats = artist_track_stats(songs)
    degree = similar_per_artist(similar)
    return stats.join(degree, "artist_id", "inner").select(
        "artist_id",
        "n_tracks",
        "n_similar",
        "mean_familiarity",
        (F.col("n_tracks").cast("double") * F.col("n_similar").cast("double") * F.col("mean_familiarity")).alias(
            "popularity"
        ),
    )


def trendsetters(popularity: DataFrame, n: int = 30) -> DataFrame:
    """The n most popular artists, ties by artist_id; rank 1 is the most popular.

    ``orderBy().limit()`` plans as a distributed top-n (no full sort); the
    numbering window then sees at most n rows.
    """
    top = popularity.orderBy(F.desc("popularity"), F.asc("artist_id")).limit(n)
    w = Window.orderBy(F.desc("popularity"), F.asc("artist_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artist_id", "popularity")
