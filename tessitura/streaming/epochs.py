"""Per-epoch output of ``foreachBatch`` jobs, written so replays are harmless.

Each micro-batch (epoch) writes its rows to a fresh attempt folder
``<root>/<name>/epoch=<id>/attempt=<uuid>``.  A batch replayed after a failure
computes the same rows from the same input, so readers take exactly one
committed attempt (one with Spark's ``_SUCCESS`` marker) per epoch and a replay
never adds to the result.  From time to time the epochs so far are merged into one
folder, so that reading doesn't slow down with the number of batches.  Nothing is ever
overwritten or deleted: a replay of an old epoch still finds the epochs before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessitura.sources.versioned import _fs


def epoch_path(root: str, name: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{name}/epoch={epoch:012d}"


def write_epoch(df: DataFrame, root: str, name: str, epoch: int, partition_by: Sequence[str] = ()) -> None:
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{epoch_path(root, name, epoch)}/attempt={uuid.uuid4().hex}")


def write_merged(df: DataFrame, root: str, name: str, before: int) -> None:
    """Store ``df`` as what all epochs below ``before`` amount to; readers take it in their place."""
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}/merged={before:012d}/attempt={uuid.uuid4().hex}")


def committed_paths(spark: SparkSession, root: str, name: str, before: int | None = None) -> list[str]:
    """Folders that together hold every committed epoch (below ``before``) once.

    The newest usable merged folder comes first, then one attempt for each later epoch.
    Folders of epochs that are merged aren't opened.
    """
    jvm, path, fs = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(path):
        return []

    def attempt(folder: str) -> str | None:
        done = sorted(
            a.getPath().toString()
            for a in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path, folder))
            if a.getPath().getName().startswith("attempt=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        return done[0] if done else None

    numbers: dict[str, list[int]] = {"merged": [], "epoch": []}
    for status in fs.listStatus(path):
        kind, _, number = status.getPath().getName().partition("=")
        if kind in numbers:
            numbers[kind].append(int(number))
    out, start = [], 0
    for m in sorted(numbers["merged"], reverse=True):
        merged = attempt(f"merged={m:012d}") if before is None or m <= before else None
        if merged:
            out, start = [merged], m
            break
    later = (e for e in sorted(numbers["epoch"]) if e >= start and (before is None or e < before))
    return out + [p for p in (attempt(f"epoch={e:012d}") for e in later) if p]


def read_epochs(spark: SparkSession, root: str, name: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All committed epochs (only those below ``before`` when given), each counted once."""
    paths = committed_paths(spark, root, name, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
