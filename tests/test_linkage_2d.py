"""Single linkage in the plane against linking all pairs."""

from __future__ import annotations

import math
import random

import pytest

from tessitura.operators.linkage_2d import single_linkage_2d


def slow(points, k):
    """Clusters after linking every pair within the least sufficient distance."""
    label = list(range(len(points)))
    pairs = sorted((math.dist(p, q), i, j) for i, p in enumerate(points) for j, q in enumerate(points[:i]))
    last = 0.0
    for d, i, j in pairs:
        if d > last and len(set(label)) <= k:
            break
        last = d
        a, b = label[i], label[j]
        if a != b:
            label = [min(a, b) if c in (a, b) else c for c in label]
    return label


@pytest.mark.parametrize("seed", range(8))
def test_equals_linking_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr("tessitura.operators.linkage_2d.TILE", 512 if seed % 3 else 16)  # several tiles
    rng = random.Random(seed)
    centres = [(rng.random(), rng.random() * 1.15) for _ in range(rng.randrange(1, 6))]
    points = []
    for _ in range(rng.choice([4, 30, 150])):
        x, y = rng.choice(centres)
        points.append((x + rng.gauss(0, 0.03), y + rng.gauss(0, 0.03)) if seed % 2 else (round(rng.random(), 1), 0.0))
    points += points[:5]  # copies
    rows = [(f"{i:04d}", *p) for i, p in enumerate(points)]
    out = single_linkage_2d(spark.createDataFrame(rows, "id string, x double, y double"), "id", "x", "y", k := 1 + seed % 4).collect()
    assert {int(r["id"]): int(r["cluster_id"]) for r in out} == dict(enumerate(slow(points, k)))
    assert len(out) == len(points)


def test_one_cluster_of_distant_points(spark):
    df = spark.createDataFrame([("b", 0.0, 0.0), ("a", 5.0, 5.0)], "id string, x double, y double")
    assert {r["cluster_id"] for r in single_linkage_2d(df, "id", "x", "y", 1).collect()} == {"a"}


def test_few_places(spark):
    df = spark.createDataFrame([("b", 0.0, 0.0), ("a", 0.0, 0.0), ("c", 1.0, 0.0)], "id string, x double, y double")
    assert sorted((r["id"], r["cluster_id"]) for r in single_linkage_2d(df, "id", "x", "y").collect()) == [
        ("a", "a"), ("b", "a"), ("c", "c"),
    ]
    assert single_linkage_2d(df.limit(0), "id", "x", "y").count() == 0
