"""Songs most like each song, for playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.functions.cleaning import finite_or_zero
from tessitura.operators.neighbours import nearest_neighbours
from tessitura.session import materialize
from tessitura.sources import tables

#: Measures that make songs alike; durations differ most, so they lead.
MEASURES = ["duration", "loudness", "tempo"]
NEIGHBOURS = 10


def standardized(points: DataFrame, columns: list[str]) -> DataFrame:
    """``points`` with each column minus its mean, in standard deviations; all 0 where nothing varies."""
    stats = points.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.mean, F.stddev_samp))).first()

    def scaled(column: str):
        mean, deviation = stats[f"mean_{column}"], stats[f"stddev_samp_{column}"]
        return ((F.col(column) - mean) / deviation if deviation else F.lit(0.0)).alias(column)

    return points.select(*(scaled(c) if c in columns else c for c in points.columns))


def similar_songs(spark: SparkSession, base_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """The ten songs nearest to each song in duration, loudness and tempo, all weighing alike."""
    songs = tables.songs(spark, base_dir)
    points = songs.select("track_id", *(finite_or_zero(F.col(m).cast("double"), T.DoubleType()).alias(m) for m in MEASURES))
    points = materialize(points.dropDuplicates(["track_id"]))
    return nearest_neighbours(standardized(points, MEASURES), "track_id", MEASURES, k)
