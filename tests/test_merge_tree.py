"""The merge tree against merging one gap at a time."""

from __future__ import annotations

import random

import pytest

from tessitura.operators import merge_tree as mt


def by_hand(points):
    order = sorted((x, i) for i, x in points)
    clusters = [[i] for _, i in order]
    at = list(range(len(order)))  # cluster of each point in order
    gaps = sorted((order[j + 1][0] - order[j][0], j) for j in range(len(order) - 1))
    out = []
    for step, (width, j) in enumerate(gaps, 1):
        left, right = at[j], at[j + 1]
        merged = clusters[left] + clusters[right]
        out.append((step, width, min(clusters[left]), min(clusters[right]), len(merged)))
        clusters[left] = merged
        at = [left if c == right else c for c in at]
    return out


@pytest.mark.parametrize(
    "values",
    [
        [],
        [3.0],
        [2.0] * 40,
        [float(i * i) for i in range(60)],
        [float(-i * i) for i in range(60)],
        [float(i) for i in range(60)],
        [random.Random(1).choice([0.0, 0.0, 1.5, random.Random(i).random() * 50]) for i in range(90)],
        [round(random.Random(i).gauss(0, 9), 1) for i in range(150)],
    ],
)
def test_equals_merging_by_hand(spark, monkeypatch, values):
    monkeypatch.setattr(mt, "BAND_GAPS", 20)
    ids = random.Random(7).sample(range(1000), len(values))
    points = [(f"t{i}", x) for i, x in zip(ids, values)]
    got = mt.merge_tree(spark.createDataFrame(points, "id string, x double"), "id", "x").collect()
    assert sorted(map(tuple, got)) == by_hand(points)
