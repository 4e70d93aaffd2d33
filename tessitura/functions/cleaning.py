"""Replacing missing and non-finite numbers, the catalogue's imputation rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_nan_to_zero(col: Column | str) -> Column:
    """The value as a double, with null and NaN read as 0 (infinities kept)."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def finite_or_zero(col: Column | str, dtype: T.DataType) -> Column:
    """The value in ``dtype``, with null, NaN and +-infinity replaced by 0."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        return F.when(bad, F.lit(0).cast(dtype)).otherwise(c.cast(dtype))
    return F.coalesce(c.cast(dtype), F.lit(0).cast(dtype))


def text_or_empty(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def clean_number(name: str, dtype: T.DataType) -> Column:
    """A cleaned column keeping its name and type; text columns get '' for null."""
    if isinstance(dtype, T.StringType):
        return text_or_empty(name).alias(name)
    return finite_or_zero(name, dtype).alias(name)
