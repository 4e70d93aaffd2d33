"""Delivered text lines: parsing them into typed tables and validating their shape.

A delivery is one text file sent in one batch; ``song_deliveries`` holds one
row per line with the batch id, file name, line number and timestamps.  The
file kind is the file name up to its first '-'.  Lines are ';'-separated with
no quoting; line 1 of each delivery is its header.  Parsing binds fields by
position, pads short lines with empty fields and ignores extra ones; numbers
follow the rules in :mod:`tessitura.functions.parsing`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.functions.parsing import file_kind
from tessitura.sources.tables import ARTIST_TERM_COLUMNS, SIMILAR_ARTIST_COLUMNS, SONG_COLUMNS
from tessitura.sources.text_files import typed_fields

SONG_KIND, TERM_KIND, EDGE_KIND = "song_info", "artist_terms", "similar_artists"

# Fields per line for each file kind.
EXPECTED_FIELDS = {SONG_KIND: 27, TERM_KIND: 4, EDGE_KIND: 2}

# Zero-based positions of the id fields that must not be blank, per kind.
ID_FIELDS = {SONG_KIND: (0, 16), TERM_KIND: (0,), EDGE_KIND: (0,)}

KIND_COLUMNS = {SONG_KIND: SONG_COLUMNS, TERM_KIND: ARTIST_TERM_COLUMNS, EDGE_KIND: SIMILAR_ARTIST_COLUMNS}


def fields(line: Column) -> Column:
    """The ';'-separated fields of a line, trailing empty fields kept."""
    return F.split(line, ";", -1)


def irregular_reason(kind: Column, line: Column) -> Column:
    """Why a (non-header) line breaks its kind's format, or null if it is regular.

    The first matching reason wins: 'empty', 'short', 'long', 'missing_id'.
    """
    parts = fields(line)
    n = F.size(parts)
    expected = F.element_at(
        F.create_map(*[x for k, v in EXPECTED_FIELDS.items() for x in (F.lit(k), F.lit(v))]), kind
    )
    missing = None
    for k, positions in ID_FIELDS.items():
        blank = None
        for p in positions:
            b = F.trim(F.coalesce(F.get(parts, p), F.lit(""))) == F.lit("")
            blank = b if blank is None else (blank | b)
        cond = (kind == F.lit(k)) & blank
        missing = cond if missing is None else (missing | cond)
    return (
        F.when(line == F.lit(""), F.lit("empty"))
        .when(n < expected, F.lit("short"))
        .when(n > expected, F.lit("long"))
        .when(missing, F.lit("missing_id"))
    )


def with_kind(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("kind", file_kind(F.col("file_name")))


def data_lines(deliveries: DataFrame, kind: str) -> DataFrame:
    """Non-header, non-empty lines of one file kind."""
    return deliveries.where(
        (file_kind(F.col("file_name")) == F.lit(kind)) & (F.col("line_no") != 1) & (F.col("line") != F.lit(""))
    )


def parse_lines(deliveries: DataFrame, kind: str, keep: Sequence[str] = ("batch_id", "line_no")) -> DataFrame:
    """Typed rows of one kind, with the delivery columns in ``keep`` in front."""
    lines = data_lines(deliveries, kind)
    return lines.select(*[F.col(c) for c in keep], *typed_fields(fields(F.col("line")), KIND_COLUMNS[kind]))


def load_songs(deliveries: DataFrame) -> DataFrame:
    """Every delivered song line as a typed 27-column song row (never null)."""
    return parse_lines(deliveries, SONG_KIND)


def load_artist_terms(deliveries: DataFrame) -> DataFrame:
    """Every delivered tag line as (artist_id, term, term_freq, term_weight)."""
    return parse_lines(deliveries, TERM_KIND)


def load_similar_artists(deliveries: DataFrame) -> DataFrame:
    """Every delivered similarity line as a directed edge."""
    return parse_lines(deliveries, EDGE_KIND)


def irregular_lines(deliveries: DataFrame) -> DataFrame:
    """Every non-header line that breaks its kind's format, with the reason."""
    kinded = with_kind(deliveries).where(F.col("line_no") != 1)
    reason = irregular_reason(F.col("kind"), F.col("line"))
    return (
        kinded.select(
            "batch_id",
            "line_no",
            "file_name",
            "kind",
            reason.alias("reason"),
            F.size(fields(F.col("line"))).cast("int").alias("n_fields"),
        )
        .where(F.col("reason").isNotNull())
    )


DELIVERY_ORDER = ("produced_at", "batch_id", "line_no")


def version_order(priority: int) -> Column:
    """Ordering key of a row version: delivered lines beat stored rows, then newest wins."""
    return F.struct(
        F.lit(priority).alias("priority"),
        *[F.col(c) for c in DELIVERY_ORDER],
    )


def stored_version_order() -> Column:
    return F.struct(
        F.lit(0).alias("priority"),
        F.lit(None).cast(T.TimestampType()).alias("produced_at"),
        F.lit(None).cast(T.LongType()).alias("batch_id"),
        F.lit(None).cast(T.IntegerType()).alias("line_no"),
    )
