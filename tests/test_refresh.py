"""Refresh runs: totals, what is written, and that nothing changes without deliveries."""

from __future__ import annotations

from collections import Counter

import pytest

from tessitura.plans import artist_clusters, ingest, refresh, song_tiers
from tessitura.sources import tables, text_files


@pytest.fixture()
def quiet_dir(spark, small_dir, scratch):
    """The stored tables with an empty delivery table."""
    for name in ("song_info", "artist_terms", "similar_artists", "song_deliveries"):
        table = tables.read_table(spark, small_dir, name)
        (table.limit(0) if name == "song_deliveries" else table).write.parquet(tables.table_path(f"{scratch}/in", name))
    return f"{scratch}/in"


def test_song_refresh_counts_every_current_track(spark, small_dir, scratch):
    rows = refresh.song_refresh_run(spark, small_dir, f"{scratch}/out").collect()
    stored = tables.songs(spark, small_dir).select("track_id").distinct().count()
    current = ingest.upsert_song_deliveries(spark, small_dir).count()
    assert tables.songs(spark, f"{scratch}/out").count() == current > stored
    for job, columns in refresh.MEASURES.items():
        mine = [r for r in rows if r["job"] == job]
        assert sum(r["n"] for r in mine) == current
        assert sum(r["n"] for r in mine if r["tier_before"] != "New") == stored
        assert text_files.read_assignments(spark, f"{scratch}/out/{job}", columns).count() == current
    before = Counter()
    for r in rows:
        if r["job"] == "tempo" and r["tier_before"] != "New":
            before[r["tier_before"]] += r["n"]
    assert before == Counter(r["tier"] for r in song_tiers.tempo_tiers(spark, small_dir).collect())


def test_no_song_moves_without_deliveries(spark, quiet_dir):
    assert all(r["tier_before"] == r["tier_after"] for r in refresh.song_refresh_run(spark, quiet_dir).collect())


def test_artist_refresh_without_deliveries_is_the_artist_job(spark, quiet_dir):
    rows = refresh.artist_refresh_run(spark, quiet_dir).collect()
    want = artist_clusters.term_kmeans(spark, quiet_dir).collect()
    assert sorted((r["cluster_id"], sorted(r["terms"]), r["n_members"]) for r in rows) == sorted(
        (r["cluster_id"], sorted(r["terms"]), r["n_members"]) for r in want
    )


def test_artist_refresh_places_every_tagged_artist(spark, small_dir, scratch):
    rows = refresh.artist_refresh_run(spark, small_dir, f"{scratch}/out").collect()
    tagged = ingest.merge_artist_terms(spark, small_dir).select("artist_id").distinct().count()
    assert sum(r["n_members"] for r in rows) == tagged
    written = {r["cluster_id"]: sorted(r["terms"]) for r in text_files.read_term_centroids(spark, f"{scratch}/out/endcentroids").collect()}
    assert written == {r["cluster_id"]: r["terms"] for r in rows}
