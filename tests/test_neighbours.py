"""Nearest neighbours over space partitions against comparing all points."""

from __future__ import annotations

import math
import random

import pytest

from tessitura.operators.neighbours import nearest_neighbours
from tessitura.session import materialize


@pytest.mark.parametrize("seed", range(3))
def test_equals_comparing_all_points(spark, monkeypatch, seed):
    monkeypatch.setattr("tessitura.operators.neighbours.LEAF", 9)
    rng = random.Random(seed)
    # Ties on a coarse grid, a far group, and one place that holds a third of all points.
    points = [(rng.randrange(6) / 2, rng.randrange(5) / 2, 0.0) for _ in range(150)]
    points += [(rng.gauss(0, 1), rng.gauss(0, 9), rng.choice([-40.0, 0.0, 2.5])) for _ in range(180)]
    points += [(0.5, 0.5, 0.0)] * 170
    rng.shuffle(points)
    rows = [(f"t{i:03d}", *p) for i, p in enumerate(points)]
    found = nearest_neighbours(spark.createDataFrame(rows, "name string, a double, b double, c double"), "name", ["a", "b", "c"], 6)
    got = {(r["name"], r["rank"]): (r["neighbour_id"], r["distance"]) for r in found.collect()}
    want = {}
    for name, *p in rows:
        near = sorted((math.sqrt(sum((x - y) ** 2 for x, y in zip(p, q))), other) for other, *q in rows if other != name)
        want |= {(name, rank): (other, distance) for rank, (distance, other) in enumerate(near[:6], 1)}
    assert {key: other for key, (other, _) in got.items()} == {key: other for key, (other, _) in want.items()}
    assert all(got[key][1] == pytest.approx(want[key][1]) for key in want)


def test_few_points(spark):
    points = spark.createDataFrame([(1, 0.0), (2, 3.0), (3, 1.0)], "id long, x double")
    found = {tuple(r) for r in nearest_neighbours(points, "id", ["x"]).collect()}
    assert found == {(1, 1, 3, 1.0), (1, 2, 2, 3.0), (2, 1, 3, 2.0), (2, 2, 1, 3.0), (3, 1, 1, 1.0), (3, 2, 2, 2.0)}
    assert nearest_neighbours(points.limit(1), "id", ["x"]).count() == 0
    assert nearest_neighbours(points.limit(0), "id", ["x"]).count() == 0


def test_lists_of_neighbours_stay_in_place(spark, shuffled):
    rng = random.Random(5)
    rows = [(i, rng.random(), rng.random(), rng.random()) for i in range(4000)]
    found = nearest_neighbours(spark.createDataFrame(rows, "id long, a double, b double, c double"), "id", ["a", "b", "c"])
    # The places nearest to a point take over 600 bytes as a list.
    assert shuffled(found, "dataSize") < len(rows) * 600


def test_one_place_holds_all_points(spark):
    points = spark.createDataFrame([(i, 0.0, -1.5) for i in range(40)], "id long, x double, y double")
    found = {(r["id"], r["rank"]): (r["neighbour_id"], r["distance"]) for r in nearest_neighbours(points, "id", ["x", "y"], 3).collect()}
    assert found == {(i, rank): (n, 0.0) for i in range(40) for rank, n in enumerate([n for n in range(5) if n != i][:3], 1)}


def test_points_are_sent_to_a_block_once(spark, monkeypatch, shuffled):
    moved = []

    def counted(df):
        moved.append(shuffled(df))
        return materialize(df)

    monkeypatch.setattr("tessitura.operators.neighbours.materialize", counted)
    rows = [(i, i * 0.37 % 11) for i in range(3000)]
    moved.append(shuffled(nearest_neighbours(spark.createDataFrame(rows, "id long, x double"), "id", ["x"])))
    # Besides the points themselves, only those near the rim of a block move.
    assert sum(moved) < 1.5 * len(rows)


@pytest.mark.parametrize("crowded", [3, 100])
def test_points_left_out_of_a_crowded_place(spark, monkeypatch, crowded):
    monkeypatch.setattr("tessitura.operators.neighbours.CROWDED", crowded)
    places = [(0.0, 1.0)] * 30 + [(-0.0, 1.0)] * 10 + [(2.0, 1.0)] * 5 + [(3.0, 7.0)]
    rows = [(f"t{i * 17 % 46:02d}", *p) for i, p in enumerate(places)]
    found = nearest_neighbours(spark.createDataFrame(rows, "id string, x double, y double"), "id", ["x", "y"], 4).collect()
    got = {(r["id"], r["rank"]): (r["neighbour_id"], r["distance"]) for r in found}
    want = {}
    for name, *p in rows:
        near = sorted((math.dist(p, q), other) for other, *q in rows if other != name)[:4]
        want |= {(name, rank): (other, pytest.approx(distance)) for rank, (distance, other) in enumerate(near, 1)}
    assert len(found) == len(want) and got == want
