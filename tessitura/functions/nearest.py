"""Nearest-centroid selection as a single JVM expression.

The centroids are a handful of literals, so assignment is a narrow projection:
no join, no shuffle.  Each candidate is a struct (distance, cluster id) and
``array_min`` picks the least distance, the lower cluster id winning a tie.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pick(candidates: list[Column]) -> Column:
    return F.array_min(F.array(*candidates)).getField("id")


def nearest_1d(x: Column, centroids: Sequence[float]) -> Column:
    """Index of the centroid c with least |x - c|."""
    return _pick(
        [
            F.struct(F.abs(x - F.lit(float(c))).alias("d"), F.lit(j).alias("id"))
            for j, c in enumerate(centroids)
        ]
    )


def nearest_2d(x: Column, y: Column, centroids: Sequence[tuple[float, float]]) -> Column:
    """Index of the centroid of least Euclidean distance (features unscaled)."""
    return _pick(
        [
            F.struct(
                F.sqrt(F.pow(x - F.lit(float(cx)), 2) + F.pow(y - F.lit(float(cy)), 2)).alias("d"),
                F.lit(j).alias("id"),
            )
            for j, (cx, cy) in enumerate(centroids)
        ]
    )


def nearest_by_run(run: Column, x: Column, centroids: Mapping[str, Sequence[float]]) -> Column:
    """1-D nearest centroid where each run (e.g. a measure) has its own centroids."""
    items = list(centroids.items())
    if len(items) == 1:
        return nearest_1d(x, items[0][1])
    expr = None
    for name, cs in items:
        branch = nearest_1d(x, cs)
        expr = F.when(run == F.lit(name), branch) if expr is None else expr.when(run == F.lit(name), branch)
    return expr


def nearest_by_run_lookup(run: Column, x: Column, centroids: Mapping[str, Sequence[float]]) -> Column:
    """Like :func:`nearest_by_run`, with the centroids held as one map literal.

    Iterative loops change the centroids every pass.  Kept as a complex
    literal and read through ``transform``, they do not appear in generated
    code, so each pass reuses the compiled stage instead of compiling anew.
    """
    table = F.create_map(
        *[x for r, cs in centroids.items() for x in (F.lit(r), F.array(*[F.lit(float(c)) for c in cs]))]
    )
    pairs = F.transform(
        F.element_at(table, run), lambda c, i: F.struct(F.abs(x - c).alias("d"), i.alias("id"))
    )
    return F.array_min(pairs).getField("id")


def nearest_2d_lookup(x: Column, y: Column, centroids: Sequence[tuple[float, float]]) -> Column:
    """Like :func:`nearest_2d`, with the centroids as one array literal (see above)."""
    table = F.array(*[F.struct(F.lit(float(a)).alias("cx"), F.lit(float(b)).alias("cy")) for a, b in centroids])
    pairs = F.transform(
        table,
        lambda c, i: F.struct(
            F.sqrt(F.pow(x - c.getField("cx"), 2) + F.pow(y - c.getField("cy"), 2)).alias("d"), i.alias("id")
        ),
    )
    return F.array_min(pairs).getField("id")
