"""Filling in what the catalogue doesn't know about its songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.functions.cleaning import finite_or_zero
from tessitura.operators.regression import fit_linear
from tessitura.plans.song_tiers import HOTNESS, fit_tier_models
from tessitura.session import materialize
from tessitura.sources import tables

PREDICTORS = ["loudness", "duration", "tempo", "artist_hotness", "artist_familiarity"]


def hotness_imputation_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotness tiers of all songs, with missing hotness predicted from sound and artist.

    Songs of unknown hotness otherwise count as 0 and pass for cool ones.  The prediction is
    linear, fitted on all songs whose hotness is known, and isn't cut to any range.
    """
    x = F.col(HOTNESS.measure).cast("double")
    known = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    songs = tables.songs(spark, base_dir).select(
        "track_id",
        F.when(known, x).alias("known"),
        *(finite_or_zero(F.col(p).cast("double"), T.DoubleType()).alias(p) for p in PREDICTORS),
    )
    songs = materialize(songs.dropDuplicates(["track_id"]))
    predicted = fit_linear(songs.where("known is not null"), "known", PREDICTORS)
    points = songs.select("track_id", F.coalesce("known", predicted).alias(HOTNESS.measure), F.col("known").isNull().alias("predicted"))
    model = fit_tier_models(points, [HOTNESS])
    return model.label(points, HOTNESS).select("track_id", F.col(HOTNESS.measure).alias("hotness"), "predicted", "cluster_id", "tier")
