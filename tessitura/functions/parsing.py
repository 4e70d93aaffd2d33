"""Parsing delivered text fields the way the catalogue's loaders read them.

Numbers arrive as free text.  A float field is read when its trimmed text is a
plain decimal or scientific number (``12``, ``-3.5``, ``.5``, ``1.234e+02``) and
the value is finite; anything else (``NA``, empty, ``nan``, ``inf``,
``Infinity``, junk) becomes 0.  An integer field accepts only an optional sign
and digits, so ``4.0`` and ``1e3`` become 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text accepted as an integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _finite(value: Column, zero: Column) -> Column:
    ok = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value).otherwise(zero)


def parse_float(text: Column) -> Column:
    t = F.trim(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))
    return _finite(value, F.lit(0.0).cast("float"))


def parse_double(text: Column) -> Column:
    t = F.trim(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return _finite(value, F.lit(0.0))


def parse_int(text: Column) -> Column:
    t = F.trim(text)
    value = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
    return F.coalesce(value, F.lit(0))


def file_kind(file_name: Column) -> Column:
    """The kind of a delivered file: its name up to the first '-'."""
    return F.substring_index(file_name, "-", 1)
