"""Atomic table rewrites as numbered versions under one root folder.

Each rewrite goes to a new folder ``<root>/v=<number>``.  Spark's job commit
writes ``_SUCCESS`` only after every file is in place, so readers take the
highest version that has it and never see a half-written table.  Versions are
only ever added; older ones stay for readers that still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PREFIX = "v="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len(PREFIX):]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{version:012d}"


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a complete new version, numbered after the newest one present."""
    jvm, base, fs = _fs(df.sparkSession, root)
    taken = [
        int(s.getPath().getName()[len(PREFIX):])
        for s in (fs.listStatus(base) if fs.exists(base) else [])
        if s.getPath().getName().startswith(PREFIX)
    ]
    path = version_path(root, max(taken) + 1 if taken else 0)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest committed version, or None when nothing is committed yet."""
    last = latest_version(spark, root)
    if last is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, last))
