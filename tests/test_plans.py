"""Physical plans of the main analyses: no cartesian products, no Python UDFs, pruned scans."""

from __future__ import annotations

import pytest

from tessitura.plans import artist_clusters, ingest, linkage, song_tiers

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        song_tiers.loudness_tiers,
        song_tiers.tier_profiles,
        linkage.single_linkage_k,
        linkage.pairwise_distances,
        artist_clusters.artist_popularity,
        artist_clusters.assign_by_overlap,
        artist_clusters.commonality_edges,
        ingest.upsert_song_deliveries,
        ingest.delivery_audit,
    ],
)
def test_no_cartesian_or_python(spark, small_dir, fn):
    plan = physical(fn(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_tier_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical(song_tiers.loudness_tiers(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("artist_name" not in s and "title" not in s for s in schemas)
