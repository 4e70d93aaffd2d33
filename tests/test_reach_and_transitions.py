"""Two-hop similarity against plain sets, and the laws of tier transitions and of unseeded tiers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tessitura.plans import artist_clusters, song_tiers
from tessitura.sources import tables


def test_reach_equals_following_edges(spark, small_dir):
    edges = defaultdict(set)
    for a, b in tables.similar_artists(spark, small_dir).collect():
        edges[a].add(b)
    cluster = {r["artist_id"]: r["cluster_id"] for r in artist_clusters.artist_cluster_membership(spark, small_dir).collect()}
    want = {}
    for a in list(edges):
        reached = (edges[a] | {c for b in edges[a] for c in edges.get(b, ())}) - {a}
        want[a] = (len(reached), sum(a in cluster and cluster.get(r) == cluster[a] for r in reached))
    got = artist_clusters.artist_similarity_reach(spark, small_dir).collect()
    assert {r["artist_id"]: (r["n_reached"], r["n_same_cluster"]) for r in got} == want


def test_hops_move_no_ids(spark, scratch, shuffled):
    # Forty artists that all name each other, with ids of 300 characters.
    ids = [f"{i:0300d}" for i in range(40)]
    named = [(a, b) for a in ids for b in ids if a != b]
    for name, rows, columns in (
        ("similar_artists", named, "artist_id string, similar_artist_id string"),
        ("artist_terms", [(a, "rock") for a in ids], "artist_id string, term string"),
        ("song_info", [(f"t{a}", a, 0.5) for a in ids], "track_id string, artist_id string, artist_familiarity float"),
    ):
        spark.createDataFrame(rows, columns).write.parquet(tables.table_path(scratch, name))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        reach = artist_clusters.artist_similarity_reach(spark, scratch)
        assert {tuple(r) for r in reach.collect()} == {(a, 39, 39) for a in ids}
        assert 0 < shuffled(reach, "dataSize") < 40**3 * 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_transitions_end_in_the_tiers_of_each_job(spark, small_dir):
    sizes = Counter()
    for r in song_tiers.tier_transitions(spark, small_dir).collect():
        sizes[r["job"], r["tier_10"]] += r["n"]
    want = Counter({(r["job"], r["tier"]): r["n"] for r in song_tiers.tier_profiles(spark, small_dir).collect()})
    for r in song_tiers.combined_hotness_fixed_seeds(spark, small_dir).collect():
        want["combined", r["tier"]] += 1
    assert sizes == want


@pytest.mark.parametrize("query", [song_tiers.hotness_tiers_random, song_tiers.combined_hotness_tiers])
def test_randomly_seeded_tiers_rise_with_hotness(spark, small_dir, query):
    rows = query(spark, small_dir).collect()
    tracks = tables.songs(spark, small_dir).select("track_id").distinct().count()
    assert len({r["track_id"] for r in rows}) == len(rows) == tracks
    groups = defaultdict(list)
    for r in rows:
        # Tiers in the plane rise with the sum of both means.
        groups[r["tier"]].append(r["x"] + (r["y"] if "y" in r else 0))
    means = [sum(groups[t]) / len(groups[t]) for t in ("Cool", "Mild", "Hot") if t in groups]
    assert len(groups) > 1 and means == sorted(means)


def test_clusters_never_disperse_more_than_all_songs(spark, small_dir):
    for r in song_tiers.kmeans_k_sweep(spark, small_dir).collect():
        assert 0 <= r["within_ss"] <= r["total_ss"] * (1 + 1e-9), r
