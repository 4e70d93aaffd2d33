"""Single linkage on hand-sized inputs, and against naive merging on random inputs."""

from __future__ import annotations

import random

import pytest

from tessitura.operators import linkage as lk

VALUES = [0, 1, 3, 10, 14, 30]


def frame(spark, values):
    return spark.createDataFrame([(str(i), float(v)) for i, v in enumerate(values)], "id string, x double")


def clusters(df):
    groups: dict[str, set] = {}
    for r in df.collect():
        groups.setdefault(r["cluster_id"], set()).add(int(r["id"]))
    return sorted(sorted(g) for g in groups.values())


@pytest.mark.parametrize(
    "merges, expect",
    [
        (1, [[0, 1], [2], [3], [4], [5]]),
        (2, [[0, 1, 2], [3], [4], [5]]),
        (3, [[0, 1, 2], [3, 4], [5]]),
        (100, [[0, 1, 2, 3, 4, 5]]),  # capped at n - 1 merges
    ],
)
def test_merges(spark, merges, expect):
    assert clusters(lk.single_linkage_merges(frame(spark, VALUES), "id", "x", merges)) == expect


def test_k_clusters_and_names(spark):
    out = lk.single_linkage_k(frame(spark, VALUES), "id", "x", 3)
    assert clusters(out) == [[0, 1, 2], [3, 4], [5]]
    names = {int(r["id"]): r["cluster_id"] for r in out.collect()}
    assert names[2] == "0" and names[4] == "3" and names[5] == "5"


def test_tied_values_merge_lowest_first(spark):
    out = lk.single_linkage_merges(frame(spark, [5, 5, 5, 6]), "id", "x", 1)
    assert clusters(out) == [[0, 1], [2], [3]]


def test_fewer_points_than_k(spark):
    assert clusters(lk.single_linkage_k(frame(spark, [1, 2]), "id", "x", 3)) == [[0], [1]]


def test_k_with_fewer_distinct_values_than_k(spark):
    # Two distinct values, k = 3: the remaining cut falls between equal values.
    out = clusters(lk.single_linkage_k(frame(spark, [1, 1, 1, 9]), "id", "x", 3))
    assert len(out) == 3 and [3] in out


def test_pairwise_and_closest(spark):
    df = frame(spark, VALUES)
    assert lk.pairwise_distances(df, "id", "x", 1000.0).count() == 30
    near = lk.pairwise_distances(df, "id", "x", 2.0).collect()
    assert sorted((r["left_id"], r["right_id"]) for r in near) == [("0", "1"), ("1", "0"), ("1", "2"), ("2", "1")]
    best = lk.closest_pair(df, "id", "x").collect()[0]
    assert (best["left_id"], best["right_id"], best["distance"]) == ("0", "1", 1.0)
    dup = lk.closest_pair(frame(spark, [4, 7, 4, 9, 7]), "id", "x").collect()[0]
    assert (dup["left_id"], dup["right_id"], dup["distance"]) == ("0", "2", 0.0)


@pytest.mark.parametrize("seed", range(4))
def test_merge_step_equals_a_full_matrix(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([0, 0, 1, 2, 2.5, 7, 900, 5e6]) + rng.randrange(2) * seed for _ in range(20)]
    order = sorted(range(20), key=lambda i: (values[i], str(i)))
    _, at = min((values[order[i + 1]] - values[order[i]], i) for i in range(19))
    groups = [[i] for i in order]
    groups[at : at + 2] = [groups[at] + groups[at + 1]]
    # The whole matrix of least distances between clusters; its neighbours are what the step returns.
    matrix = [[min(abs(values[a] - values[b]) for a in g for b in h) for h in groups] for g in groups]
    names = ["-".join(map(str, g)) for g in groups]
    got = {(r["left_id"], r["right_id"]): r["distance"] for r in lk.linkage_merge_step(frame(spark, values), "id", "x").collect()}
    assert got == {(names[i], names[i + 1]): matrix[i][i + 1] for i in range(18)}
    # Neighbour distances give back every other cell's order: no cluster is nearer than a neighbour.
    assert all(min(d for j, d in enumerate(row) if j != i) in got.values() for i, row in enumerate(matrix))


def test_merge_step_of_few_points(spark):
    assert lk.linkage_merge_step(frame(spark, []), "id", "x").count() == 0
    assert lk.linkage_merge_step(frame(spark, [1, 5]), "id", "x").count() == 0


def naive(values, k=None, merges=None):
    """Merge the closest clusters one at a time (tie order: gap width, left x, left id)."""
    order = sorted(range(len(values)), key=lambda i: (values[i], str(i)))
    gaps = [
        (values[order[j + 1]] - values[order[j]], values[order[j]], str(order[j]), j)
        for j in range(len(order) - 1)
    ]
    gaps.sort()
    m = merges if merges is not None else len(values) - k
    closed = {g[3] for g in gaps[: max(0, min(m, len(gaps)))]}
    groups, cur = [], [order[0]]
    for j in range(len(order) - 1):
        if j in closed:
            cur.append(order[j + 1])
        else:
            groups.append(cur)
            cur = [order[j + 1]]
    groups.append(cur)
    return sorted(sorted(g) for g in groups)


@pytest.mark.parametrize("at_once", [0, 10_000])
def test_matches_naive_on_random_inputs(spark, monkeypatch, at_once):
    monkeypatch.setattr(lk, "TAKEN_AT_ONCE", at_once)
    rng = random.Random(11)
    for trial in range(4):
        values = [float(rng.randint(0, 30)) for _ in range(25)]
        df = frame(spark, values)
        assert clusters(lk.single_linkage_k(df, "id", "x", 4)) == naive(values, k=4)
        for merges in (3 + trial, 12 + trial):
            assert clusters(lk.single_linkage_merges(df, "id", "x", merges)) == naive(values, merges=merges)


def test_sweep_equals_single_runs(spark):
    values = [1.0, 1.0, 1.0, 4.0, 4.0, 9.0]
    swept = lk.single_linkage_k_sweep(frame(spark, values), "id", "x", range(1, 6))
    for k in range(1, 6):
        assert clusters(swept.where(f"k = {k}")) == naive(values, k=k)


def test_pairs_of_a_value_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lk, "PAIR_BLOCK", 4)
    values = [5.0] * 15 + [5.5] * 6 + [5.9, 7.0, 7.0]
    found = [tuple(r) for r in lk.pairwise_distances(frame(spark, values), "id", "x", 0.5).collect()]
    near = {(str(i), str(j), abs(a - b)) for i, a in enumerate(values) for j, b in enumerate(values) if i != j and abs(a - b) <= 0.5}
    assert len(found) == len(near) and set(found) == near


def test_pairing_shuffles_points_and_not_pairs(spark, shuffled):
    n = 600
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = shuffled(lk.pairwise_distances(frame(spark, [i / n for i in range(n)]), "id", "x", 1.0))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert 0 < rows < 10 * n


def test_one_shuffle_serves_both_sides_of_a_pair(spark, shuffled):
    n = 2000
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = shuffled(lk.pairwise_distances(frame(spark, [i * 0.37 % 500 for i in range(n)]), "id", "x", 0.5))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert n <= rows < 2 * n


def test_pairs_of_odd_points(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", 1.0), ("a", 1.2), ("b", 1.1), (None, 1.1), ("c", None), ("d", nan), ("e", nan), ("f", inf), ("g", -0.1), ("h", 0.1), ("i", -0.0)]
    found = lk.pairwise_distances(spark.createDataFrame(rows, "id string, x double"), "id", "x", 0.25).collect()
    near = sorted((a, b, abs(x - y)) for a, x in rows for b, y in rows if a and b and a != b and None not in (x, y) and abs(x - y) <= 0.25)
    assert sorted(tuple(r) for r in found) == near
    assert lk.pairwise_distances(spark.createDataFrame([], "id string, x double"), "id", "x", 0.25).count() == 0


def test_gaps_across_buckets(spark):
    values = [float(v) for v in range(0, 200, 3)]
    gaps = lk.neighbour_gaps(lk.distinct_values(frame(spark, values), "id", "x")).collect()
    assert len(gaps) == len(values) - 1
    assert all(r["width"] == 3.0 for r in gaps)
