"""Approximate profiles against exact ones, within their error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessitura.operators.points import TIER_MEASURES, song_points
from tessitura.plans import song_tiers
from tessitura.sources import tables

JOBS = {"loudness": "loudness", "length": "duration", "tempo": "tempo", "hotness": "song_hotness"}


def near_rank(values: np.ndarray, value: float, q: float) -> bool:
    """Whether ``value`` is one of ``values`` and stands near share ``q`` of them in order."""
    low, high = np.searchsorted(values, [value, value], side="left")[0], np.searchsorted(values, value, side="right")
    slack = 0.01 * len(values) + 1
    return low < high and low - slack <= q * len(values) <= high + slack


def test_measure_quantiles(spark, small_dir):
    points = song_points(tables.songs(spark, small_dir), TIER_MEASURES).toPandas()
    found = song_tiers.approx_measure_quantiles(spark, small_dir).collect()
    assert sorted((r["measure"], round(r["q"], 1)) for r in found) == sorted((m, i / 10) for m in TIER_MEASURES for i in range(1, 10))
    assert all(near_rank(np.sort(points[r["measure"]]), r["value"], r["q"]) for r in found)


def test_tier_quantiles_and_artists(spark, small_dir):
    points = song_points(tables.songs(spark, small_dir), TIER_MEASURES, extra=["artist_id"])
    model = song_tiers.fit_tier_models(points, song_tiers.TIER_JOBS)
    labelled = {job.name: model.label(points, job).toPandas() for job in song_tiers.TIER_JOBS}
    quantiles = song_tiers.approx_tier_quantiles(spark, small_dir).collect()
    for r in quantiles:
        songs = labelled[r["job"]]
        assert near_rank(np.sort(songs[songs.tier == r["tier"]][JOBS[r["job"]]]), r["value"], r["q"])
    artists = song_tiers.approx_artists_per_tier(spark, small_dir).collect()
    assert len(quantiles) == 3 * len(artists)
    for r in artists:
        songs = labelled[r["job"]]
        exact = songs[songs.tier == r["tier"]].artist_id.nunique()
        assert abs(r["n_artists_approx"] - exact) <= 0.05 * exact + 1


def test_seed_sensitivity_counts_every_song(spark, small_dir):
    found = song_tiers.seed_sensitivity(spark, small_dir)
    assert found.agg(F.sum("n")).first()[0] == tables.songs(spark, small_dir).select("track_id").distinct().count()
