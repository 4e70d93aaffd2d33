"""Lloyd's k-means on one or two measures, run over value histograms.

A 1-D assignment depends only on the value, so every pass works on the
histogram of distinct values ``(run, x, n)`` instead of the points.  The
histogram is built with one aggregation (map-side partial counts absorb hot
values such as the many zero hotness scores) and is tiny next to the table.
Several independent runs (several measures, or several k) share one histogram
and one Spark job per pass; only k rows per run come back to Python per pass.
The points themselves are labelled once at the end by a narrow projection with
the final centroids as literals.

Semantics kept from the catalogue's tier jobs:

* seeds are (max, min, mean) for clusters 0, 1, 2;
* the output is the ``max_iter``-th assignment, made after ``max_iter - 1``
  updates; ``centroids`` are those used in that assignment;
* ties go to the lower cluster id; an empty cluster moves to 0 (or the origin).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessitura.session import materialize
from tessitura.functions.nearest import nearest_1d, nearest_2d, nearest_2d_lookup, nearest_by_run_lookup

RUN, X, Y, N, CLUSTER = "run", "x", "y", "n", "cluster_id"


@dataclass
class LloydResult:
    """Outcome of a k-means loop, per run.

    ``centroids[run]`` were used in the last assignment; ``sizes`` and
    ``member_means`` describe that assignment; ``next_centroids`` is the update
    that would follow it; ``passes`` counts assignments made.
    """

    centroids: dict[str, list]
    sizes: dict[str, list[int]]
    member_means: dict[str, list]
    next_centroids: dict[str, list]
    passes: dict[str, int]
    history: list[dict[str, list]] = field(default_factory=list)


def value_histogram(points: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Long histogram ``(run, x, n)``: how many points hold each value of each column."""
    names = list(names or columns)
    long = points.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias(RUN), F.col(c).cast("double").alias(X)) for n, c in zip(names, columns)])
        )
    )
    return long.groupBy(RUN, X).agg(F.count(F.lit(1)).alias(N))


def point_histogram_2d(points: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Histogram ``(x, y, n)`` of the distinct 2-D points."""
    return points.groupBy(F.col(x_col).cast("double").alias(X), F.col(y_col).cast("double").alias(Y)).agg(
        F.count(F.lit(1)).alias(N)
    )


def max_min_mean_seeds(hist: DataFrame) -> dict[str, list[float]]:
    """Seeds per run: cluster 0 = max, 1 = min, 2 = mean over all points."""
    rows = (
        hist.groupBy(RUN)
        .agg(
            F.max(X).alias("mx"),
            F.min(X).alias("mn"),
            (F.sum(F.col(X) * F.col(N)) / F.sum(N)).alias("mean"),
        )
        .collect()
    )
    if not rows:
        raise ValueError("k-means needs at least one point")
    return {r[RUN]: [float(r["mx"]), float(r["mn"]), float(r["mean"])] for r in rows}


def range_seeds(hist: DataFrame, k_values: Sequence[int]) -> dict[str, list[float]]:
    """k evenly spaced seeds over each run's range: min + (j + 1/2)(max - min)/k."""
    rows = hist.groupBy(RUN).agg(F.max(X).alias("mx"), F.min(X).alias("mn")).collect()
    seeds = {}
    for r in rows:
        for k in k_values:
            lo, hi = float(r["mn"]), float(r["mx"])
            seeds[f"{r[RUN]}|{k}"] = [lo + (j + 0.5) * (hi - lo) / k for j in range(k)]
    return seeds


def random_value_seeds(hist: DataFrame, run: str, k: int, seed: int) -> list[float]:
    """k distinct values of one run, drawn by a seeded hash order (reproducible)."""
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(run), F.col(X).cast("string")))
    rows = hist.where(F.col(RUN) == run).orderBy(key, X).limit(k).select(X).collect()
    return [float(r[X]) for r in rows]


def random_point_seeds_2d(
    points: DataFrame, id_col: str, x_col: str, y_col: str, k: int, seed: int, per_dimension: bool = True
) -> list[tuple[float, float]]:
    """k 2-D seeds drawn by a seeded hash order of the ids.

    ``per_dimension=True`` draws each coordinate from its own sample, so a seed
    need not be a data point; ``False`` draws whole points.
    """
    def draw(dim: str) -> list:
        key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(dim), F.col(id_col).cast("string")))
        return points.orderBy(key, id_col).limit(k).select(x_col, y_col).collect()

    if per_dimension:
        xs = [float(r[x_col]) for r in draw(x_col)]
        ys = [float(r[y_col]) for r in draw(y_col)]
        return list(zip(xs, ys))
    return [(float(r[x_col]), float(r[y_col])) for r in draw("point")]


def lloyd_1d(
    hist: DataFrame,
    seeds: Mapping[str, Sequence[float]],
    max_iter: int = 10,
    stop_when_stable: bool = False,
) -> LloydResult:
    """Lloyd's algorithm on a long histogram, each run with its own centroids.

    Each pass is one aggregation over the histogram grouped by (run, cluster).
    With ``stop_when_stable`` a run stops at the first assignment equal to the
    previous one.  ``hist`` should be materialized (checkpointed or cached):
    every pass reads it.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    centroids = {r: [float(c) for c in cs] for r, cs in seeds.items()}
    previous: dict[str, list[float]] | None = None
    active = set(centroids)
    result = LloydResult({}, {}, {}, {}, {})
    cached = hist.select(RUN, X, N)
    for p in range(1, max_iter + 1):
        runs = {r: centroids[r] for r in sorted(active)}
        part = cached if len(runs) == len(centroids) else cached.where(F.col(RUN).isin(list(runs)))
        cid = nearest_by_run_lookup(F.col(RUN), F.col(X), runs)
        aggs = [F.sum(N).alias("size"), F.sum(F.col(X) * F.col(N)).alias("total")]
        df = part.withColumn(CLUSTER, cid)
        if stop_when_stable and previous is not None:
            prev_cid = nearest_by_run_lookup(F.col(RUN), F.col(X), {r: previous[r] for r in runs})
            df = df.withColumn("changed", F.when(F.col(CLUSTER) != prev_cid, F.col(N)).otherwise(F.lit(0)))
            aggs.append(F.sum("changed").alias("changed"))
        rows = df.groupBy(RUN, CLUSTER).agg(*aggs).collect()
        stats: dict[str, dict[int, tuple[int, float, int]]] = {r: {} for r in runs}
        for row in rows:
            changed = row["changed"] if "changed" in row.asDict() else None
            stats[row[RUN]][row[CLUSTER]] = (int(row["size"]), float(row["total"]), changed)
        new_centroids = dict(centroids)
        for r, cs in runs.items():
            k = len(cs)
            sizes = [stats[r].get(j, (0, 0.0, 0))[0] for j in range(k)]
            means = [stats[r][j][1] / stats[r][j][0] if j in stats[r] else None for j in range(k)]
            result.centroids[r] = list(cs)
            result.sizes[r] = sizes
            result.member_means[r] = means
            result.next_centroids[r] = [m if m is not None else 0.0 for m in means]
            result.passes[r] = p
            stable = (
                stop_when_stable
                and previous is not None
                and sum((v[2] or 0) for v in stats[r].values()) == 0
            )
            if stable:
                active.discard(r)
            elif not stop_when_stable and result.next_centroids[r] == list(cs):
                # A fixed point: every later assignment equals this one.
                result.passes[r] = max_iter
                active.discard(r)
            else:
                new_centroids[r] = result.next_centroids[r]
        result.history.append({r: list(cs) for r, cs in runs.items()})
        if not active or p == max_iter:
            break
        previous, centroids = centroids, new_centroids
    return result


def lloyd_2d(hist2: DataFrame, seeds: Sequence[tuple[float, float]], max_iter: int = 10) -> LloydResult:
    """Lloyd's algorithm on a 2-D point histogram ``(x, y, n)``, Euclidean distance."""
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    centroids = [(float(a), float(b)) for a, b in seeds]
    result = LloydResult({}, {}, {}, {}, {})
    cached = hist2.select(X, Y, N)
    for p in range(1, max_iter + 1):
        rows = (
            cached.withColumn(CLUSTER, nearest_2d_lookup(F.col(X), F.col(Y), centroids))
            .groupBy(CLUSTER)
            .agg(
                F.sum(N).alias("size"),
                F.sum(F.col(X) * F.col(N)).alias("sx"),
                F.sum(F.col(Y) * F.col(N)).alias("sy"),
            )
            .collect()
        )
        stats = {r[CLUSTER]: (int(r["size"]), float(r["sx"]), float(r["sy"])) for r in rows}
        k = len(centroids)
        sizes = [stats.get(j, (0, 0.0, 0.0))[0] for j in range(k)]
        means = [(stats[j][1] / stats[j][0], stats[j][2] / stats[j][0]) if j in stats else None for j in range(k)]
        result.centroids["xy"] = list(centroids)
        result.sizes["xy"] = sizes
        result.member_means["xy"] = means
        result.next_centroids["xy"] = [m if m is not None else (0.0, 0.0) for m in means]
        result.passes["xy"] = p
        result.history.append({"xy": list(centroids)})
        if result.next_centroids["xy"] == [tuple(c) for c in centroids]:
            # A fixed point: every later assignment equals this one.
            result.passes["xy"] = max_iter
            break
        if p < max_iter:
            centroids = result.next_centroids["xy"]
    return result


def assign_nearest(df: DataFrame, col: str | Column, centroids: Sequence[float], out: str = CLUSTER) -> DataFrame:
    """Label each row with its nearest 1-D centroid (narrow, no shuffle)."""
    c = F.col(col) if isinstance(col, str) else col
    return df.withColumn(out, nearest_1d(c, centroids))


def assign_euclidean(
    df: DataFrame, x_col: str, y_col: str, centroids: Sequence[tuple[float, float]], out: str = CLUSTER
) -> DataFrame:
    """Label each row with its nearest 2-D centroid by Euclidean distance."""
    return df.withColumn(out, nearest_2d(F.col(x_col), F.col(y_col), centroids))


def seed_max_min_mean(df: DataFrame, col: str) -> list[float]:
    """Three seeds of one column in one scan: 0 = max, 1 = min, 2 = mean."""
    return max_min_mean_seeds(value_histogram(df, [col], ["v"]))["v"]


def kmeans_1d(df: DataFrame, col: str, max_iter: int = 10, seeds: Sequence[float] | None = None) -> tuple[DataFrame, LloydResult]:
    """1-D k-means of one column from (max, min, mean) seeds or given ones.

    Returns the rows labelled with their last assignment and the loop result.
    """
    hist = materialize(value_histogram(df, [col], ["v"]))
    start = {"v": list(seeds)} if seeds is not None else max_min_mean_seeds(hist)
    res = lloyd_1d(hist, start, max_iter)
    return assign_nearest(df, col, res.centroids["v"]), res


def kmeans_2d(
    df: DataFrame, x_col: str, y_col: str, seeds: Sequence[tuple[float, float]], max_iter: int = 10
) -> tuple[DataFrame, LloydResult]:
    """2-D k-means of two columns from given seeds."""
    res = lloyd_2d(materialize(point_histogram_2d(df, x_col, y_col)), seeds, max_iter)
    return assign_euclidean(df, x_col, y_col, res.centroids["xy"]), res
