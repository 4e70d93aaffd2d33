"""Graph clusters against shortest paths and centre moves computed one node at a time."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from tessitura.operators.graph_clusters import cluster_graph


def by_hand(edges, centres, passes):
    greatest = max((w for *_, w in edges), default=0)
    around = defaultdict(dict)
    for a, b, w in edges:
        around[a][b] = around[b][a] = w
    centres = [c for c in centres if c in around]
    for i in range(passes):
        near, heap = {}, [(0, j, c) for j, c in enumerate(centres)]
        heapq.heapify(heap)
        while heap:
            distance, cluster, node = heapq.heappop(heap)
            if node not in near:
                near[node] = (cluster, centres[cluster], distance)
                for other, w in around[node].items():
                    heapq.heappush(heap, (distance + 1 + greatest - w, cluster, other))
        if i < passes - 1:
            def order(node):
                return -sum(w for o, w in around[node].items() if near[o][0] == near[node][0]), node
            centres = [min((n for n in near if near[n][0] == j), key=order) for j in range(len(centres))]
    return {n: near.get(n, (None, None, None)) for n in around}


@pytest.mark.parametrize("seed", range(3))
def test_equals_paths_found_by_hand(spark, seed):
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample(range(40), 2))) for _ in range(45)}
    edges = [(f"n{a}", f"n{b}", rng.choice([0, 0, 1, 3])) for a, b in sorted(pairs)]
    centres = ["n3", "absent", "n17", "n8"]
    got = cluster_graph(spark.createDataFrame(edges, "a string, b string, weight int"), centres, 4).collect()
    assert {r["node"]: (r["cluster_id"], r["center_id"], r["distance"]) for r in got} == by_hand(edges, centres, 4)


def test_no_edges(spark):
    assert cluster_graph(spark.createDataFrame([], "a string, b string, weight int"), ["x"]).collect() == []
