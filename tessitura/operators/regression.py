"""Least-squares prediction from sums over the whole table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(known: DataFrame, target: str, features: Sequence[str]) -> Column:
    """The constant plus weighted sum of ``features`` with the least squared error on ``target``.

    One pass gathers means and covariances; only these reach Python.  Where features depend on
    each other or never vary, the smallest weights are taken.  No rows give a prediction of 0.
    """
    columns = [*features, target]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    stats = known.agg(
        *(F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)),
        *(F.covar_pop(a, b).alias(f"pair_{i}") for i, (a, b) in enumerate(pairs)),
    ).first()
    if stats["mean_0"] is None:
        return F.lit(0.0)
    shared = np.zeros((len(columns), len(columns)))
    for i, (a, b) in enumerate(pairs):
        row, column = columns.index(a), columns.index(b)
        shared[row, column] = shared[column, row] = stats[f"pair_{i}"]
    # Features in units of their own spread, so that small ones aren't taken for constant.
    spread = np.sqrt(np.diag(shared)[:-1])
    spread[spread == 0] = 1
    inner = shared[:-1, :-1] / np.outer(spread, spread)
    weights = np.linalg.pinv(inner, rcond=1e-12, hermitian=True) @ (shared[:-1, -1] / spread) / spread
    means = np.array([stats[f"mean_{i}"] for i in range(len(columns))])
    predicted = F.lit(float(means[-1] - weights @ means[:-1]))
    for weight, feature in zip(weights, features):
        predicted = predicted + F.lit(float(weight)) * F.col(feature)
    return predicted
