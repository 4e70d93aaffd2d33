"""Naming clusters as ordered tiers (e.g. Quiet < Medium < Loud)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def tier_names(member_means: Sequence, names: Sequence[str]) -> list[str | None]:
    """Tier name per cluster id: clusters ordered by member mean, ascending.

    Ties go to the lower cluster id.  Empty clusters (mean ``None``) sort last,
    so the non-empty ones take the lowest names.  A 2-D mean is ordered by the
    sum of its coordinates.
    """
    def key(j: int):
        m = member_means[j]
        if m is None:
            return (1, 0.0, j)
        s = sum(m) if isinstance(m, (tuple, list)) else m
        return (0, s, j)

    order = sorted(range(len(member_means)), key=key)
    out: list[str | None] = [None] * len(member_means)
    for rank, j in enumerate(order):
        out[j] = names[rank] if rank < len(names) else None
    return out


def tier_column(cluster: Column, tiers: Sequence[str | None]) -> Column:
    """The tier name of a cluster id, from a short literal lookup."""
    return F.element_at(F.array(*[F.lit(t).cast("string") for t in tiers]), cluster + F.lit(1))


def tier_column_by_run(run: Column, cluster: Column, tiers: Mapping[str, Sequence[str | None]]) -> Column:
    """Tier name where each run has its own cluster-to-tier lookup."""
    expr = None
    for name, ts in tiers.items():
        branch = tier_column(cluster, ts)
        expr = F.when(run == F.lit(name), branch) if expr is None else expr.when(run == F.lit(name), branch)
    return expr
