"""Plain-text inputs and result files.

Inputs are ';'-separated text with one header line and no quoting.  Results
are headerless lines: ``cluster,value`` assignments, ``id,term<TAB>term...``
centroid lines and ``id-id-...`` member lines.  Every reader takes an explicit
schema; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.functions.parsing import parse_double, parse_float, parse_int


def scan_delimited(spark: SparkSession, path: str, columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Read ';'-separated text with a header, no quoting, fields bound by position.

    Every field is read as text and parsed by the catalogue's rules: a missing
    or unreadable number is 0, a missing text field is ''.  The first line of
    each file is its header, whatever it says.  Short lines are padded and
    extra fields ignored.  A gzip file is read by one task, so the rows are
    dealt out for the work that follows.
    """
    text = T.StructType([T.StructField(name, T.StringType()) for name, _ in columns])
    raw = spark.read.schema(text).csv(path, sep=";", header=True, quote="", emptyValue="")
    fields = F.array(*[F.col(name) for name, _ in columns])
    return raw.repartition(spark.sparkContext.defaultParallelism).select(typed_fields(fields, columns))


def typed_fields(parts, columns: Sequence[tuple[str, T.DataType]]):
    """Columns from a split line: position i becomes column i with its type."""
    out = []
    for i, (name, dtype) in enumerate(columns):
        text = F.coalesce(F.get(parts, i), F.lit(""))
        if isinstance(dtype, T.StringType):
            col = text
        elif isinstance(dtype, T.IntegerType):
            col = parse_int(text)
        elif isinstance(dtype, T.FloatType):
            col = parse_float(text)
        elif isinstance(dtype, T.DoubleType):
            col = parse_double(text)
        else:
            raise TypeError(f"unsupported field type {dtype}")
        out.append(col.cast(dtype).alias(name))
    return out


def write_assignments(df: DataFrame, cols: Sequence[str], path: str) -> None:
    """Headerless ``cluster,x`` (or ``cluster,x,y``) lines; doubles print so they read back exactly."""
    line = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_assignments(spark: SparkSession, path: str, value_cols: Sequence[str] = ("x",)) -> DataFrame:
    schema = T.StructType(
        [T.StructField("cluster_id", T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in value_cols]
    )
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)


def write_term_centroids(df: DataFrame, path: str, id_col: str = "cluster_id", terms_col: str = "terms") -> None:
    """One line per centroid: ``<id>,`` then its distinct terms joined by a tab, unquoted."""
    line = F.concat(F.col(id_col).cast("string"), F.lit(","), F.array_join(F.array_distinct(terms_col), "\t"))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_term_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Centroid lines back into (cluster_id, terms); empty pieces are dropped."""
    raw = spark.read.text(path)
    head = F.split(F.col("value"), ",", 2)
    return raw.select(
        head[0].cast("int").alias("cluster_id"),
        F.array_remove(F.split(F.coalesce(F.get(head, 1), F.lit("")), "\t"), "").alias("terms"),
    )


def write_cluster_members(df: DataFrame, path: str, members_col: str = "members") -> None:
    """One line per cluster: its member ids joined by '-'."""
    df.select(F.array_join(members_col, "-").alias("value")).write.mode("errorifexists").text(path)
