"""Cluster profiles: sizes, means, spreads, ranges, dispersion and quantiles.

Profiles of 1-D tiers are computed from the labelled value histogram
``(run, x, n, cluster_id, tier)``, so they aggregate distinct values with
weights rather than rescanning the points.  Spreads use two passes (group mean
first, then squared deviations) to stay exact for constant clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.operators.kmeans import CLUSTER, N, RUN, X


def cluster_sizes(assigned: DataFrame, keys: Sequence[str] = (CLUSTER,)) -> DataFrame:
    """Rows per cluster."""
    return assigned.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def cluster_stats(assigned: DataFrame, cols: Sequence[str], keys: Sequence[str] = (CLUSTER,)) -> DataFrame:
    """Size, mean and sample standard deviation (null for one row) per cluster."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"sd_{c}")]
    return assigned.groupBy(*keys).agg(*aggs)


def weighted_profile(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, mean, sample sd, min and max of ``x`` per group of a weighted histogram."""
    first = labelled.groupBy(*keys).agg(
        F.sum(N).alias("n"),
        (F.sum(F.col(X) * F.col(N)) / F.sum(N)).alias("mean_x"),
        F.min(X).alias("min_x"),
        F.max(X).alias("max_x"),
    )
    # One row per group: a handful of rows, safe to broadcast.
    dev = (
        labelled.join(F.broadcast(first.select(*keys, "mean_x")), list(keys))
        .groupBy(*keys)
        .agg(F.sum(F.col(N) * F.pow(F.col(X) - F.col("mean_x"), 2)).alias("ss"))
    )
    return first.join(dev, list(keys)).select(
        *keys,
        "n",
        "mean_x",
        F.when(F.col("n") > 1, F.sqrt(F.col("ss") / (F.col("n") - 1))).alias("sd_x"),
        "min_x",
        "max_x",
        F.col("ss").alias("within_ss"),
    )


def dispersion(labelled: DataFrame, run_col: str = RUN) -> DataFrame:
    """Within-cluster and total sum of squares per run, and their ratio."""
    groups = weighted_profile(labelled, [run_col, CLUSTER])
    within = groups.groupBy(run_col).agg(F.sum("within_ss").alias("within_ss"))
    overall = labelled.groupBy(run_col).agg((F.sum(F.col(X) * F.col(N)) / F.sum(N)).alias("mu"))
    total = (
        labelled.join(F.broadcast(overall), run_col)
        .groupBy(run_col)
        .agg(F.sum(F.col(N) * F.pow(F.col(X) - F.col("mu"), 2)).alias("total_ss"))
    )
    return within.join(total, run_col).select(
        run_col,
        "within_ss",
        "total_ss",
        F.when(F.col("total_ss") != 0, F.col("within_ss") / F.col("total_ss")).alias("ratio"),
    )


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group, one row per (group, q).

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially on each partition and never gathers a group's rows.
    """
    qs = F.percentile_approx(col, list(probs), accuracy)
    return (
        df.groupBy(*keys)
        .agg(qs.alias("values"))
        .select(*keys, F.posexplode("values").alias("i", "value"))
        .select(*keys, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("q"), "value")
    )
