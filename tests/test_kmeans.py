"""k-means semantics on hand-sized inputs: seeds, ties, empty clusters, passes, tiers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessitura.operators import kmeans as km
from tessitura.operators.tiers import tier_names


def points(spark, values):
    return spark.createDataFrame([(f"t{i}", float(v)) for i, v in enumerate(values)], "track_id string, x double")


def labels(df):
    return [r["cluster_id"] for r in df.orderBy("track_id").collect()]


@pytest.mark.parametrize(
    "values, seeds, expect_labels, expect_centroids",
    [
        ([1, 2, 3, 10, 11, 12, 19, 20, 21], [21, 1, 11], [1, 1, 1, 2, 2, 2, 0, 0, 0], [20, 2, 11]),
        ([0, 2, 4, 6, 8], [8, 0, 4], [1, 1, 2, 0, 0], [7, 1, 4]),  # ties go to the lower id
        ([1, 1, 10, 10], [10, 1, 5.5], [1, 1, 0, 0], [10, 1, 0]),  # an empty cluster moves to 0
        ([5, 5, 5], [5, 5, 5], [0, 0, 0], [5, 0, 0]),
    ],
)
def test_lloyd_1d_hand_cases(spark, values, seeds, expect_labels, expect_centroids):
    df = points(spark, values)
    assigned, res = km.kmeans_1d(df, "x", max_iter=10, seeds=seeds)
    by_id = sorted(assigned.collect(), key=lambda r: int(r["track_id"][1:]))
    assert [r["cluster_id"] for r in by_id] == expect_labels
    assert res.next_centroids["v"] == pytest.approx(expect_centroids)


def test_seeds_are_max_min_mean(spark):
    df = points(spark, [1, 2, 3, 10])
    assert km.seed_max_min_mean(df, "x") == pytest.approx([10, 1, 4])


def test_output_is_tenth_assignment_after_nine_updates(spark):
    # A slowly drifting input: each pass moves the boundary, so the pass count matters.
    values = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 100]
    df = points(spark, values)
    _, res = km.kmeans_1d(df, "x", max_iter=10)
    cs = [float(max(values)), float(min(values)), sum(values) / len(values)]
    for _ in range(9):
        lab = [min(range(3), key=lambda j: (abs(v - cs[j]), j)) for v in values]
        cs = [
            sum(v for v, c in zip(values, lab) if c == j) / max(1, sum(1 for c in lab if c == j))
            if any(c == j for c in lab)
            else 0.0
            for j in range(3)
        ]
    assert res.centroids["v"] == pytest.approx(cs)
    assert res.passes["v"] == 10


def test_stop_when_stable_counts_assignments(spark):
    df = points(spark, [1, 2, 3, 10, 11, 12, 19, 20, 21])
    hist = km.value_histogram(df, ["x"], ["v"]).cache()
    res = km.lloyd_1d(hist, {"v": [21, 1, 11]}, max_iter=100, stop_when_stable=True)
    # Assignment 1 and 2 are equal, so the loop stops after the second assignment.
    assert res.passes["v"] == 2
    assert res.sizes["v"] == [3, 3, 3]


def test_several_runs_share_passes(spark):
    df = spark.createDataFrame([(float(v), float(-v)) for v in [1, 2, 3, 10, 11, 12, 19, 20, 21]], "a double, b double")
    hist = km.value_histogram(df, ["a", "b"]).cache()
    res = km.lloyd_1d(hist, km.max_min_mean_seeds(hist), 10)
    assert sorted(res.next_centroids["a"]) == pytest.approx([2, 11, 20])
    assert sorted(res.next_centroids["b"]) == pytest.approx([-20, -11, -2])


def test_two_dimensional_given_seeds(spark):
    rows = [(0, 0), (0, 2), (10, 10), (10, 12), (20, 0), (22, 0)]
    df = spark.createDataFrame([(f"t{i}", float(x), float(y)) for i, (x, y) in enumerate(rows)], "track_id string, x double, y double")
    assigned, res = km.kmeans_2d(df, "x", "y", [(0, 0), (10, 10), (20, 0)])
    assert labels(assigned) == [0, 0, 1, 1, 2, 2]
    assert [tuple(c) for c in res.next_centroids["xy"]] == [(0, 1), (10, 11), (21, 0)]


def test_tier_names_order_by_mean_with_empty_last():
    assert tier_names([5.0, -3.0, 1.0], ["Low", "Mid", "High"]) == ["High", "Low", "Mid"]
    assert tier_names([5.0, None, 1.0], ["Low", "Mid", "High"]) == ["Mid", "High", "Low"]
    assert tier_names([(0.1, 0.1), (0.5, 0.0), (0.0, 0.0)], ["Cool", "Mild", "Hot"]) == ["Mild", "Hot", "Cool"]


def test_random_seeds_are_reproducible_distinct_values(spark):
    df = points(spark, [0, 0, 0, 0, 1, 2, 3, 4])
    hist = km.value_histogram(df, ["x"], ["v"])
    a = km.random_value_seeds(hist, "v", 3, seed=7)
    b = km.random_value_seeds(hist, "v", 3, seed=7)
    assert a == b and len(set(a)) == 3


def test_assignment_plan_has_no_python_udf(spark):
    df = points(spark, [1, 2, 3])
    assigned, _ = km.kmeans_1d(df, "x", max_iter=2)
    plan = assigned._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert assigned.where(F.col("cluster_id").isNull()).count() == 0
