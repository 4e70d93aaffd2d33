"""The catalogue tables as stored: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SONG_COLUMNS: list[tuple[str, T.DataType]] = [
    ("track_id", T.StringType()),
    ("audio_md5", T.StringType()),
    ("end_of_fade_in", T.FloatType()),
    ("start_of_fade_out", T.FloatType()),
    ("sample_rate", T.FloatType()),
    ("duration", T.FloatType()),
    ("loudness", T.DoubleType()),
    ("tempo", T.FloatType()),
    ("key", T.IntegerType()),
    ("key_confidence", T.FloatType()),
    ("mode", T.IntegerType()),
    ("mode_confidence", T.FloatType()),
    ("time_signature", T.IntegerType()),
    ("time_signature_confidence", T.FloatType()),
    ("danceability", T.FloatType()),
    ("energy", T.FloatType()),
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("artist_location", T.StringType()),
    ("artist_familiarity", T.FloatType()),
    ("artist_hotness", T.FloatType()),
    ("genre", T.StringType()),
    ("release", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("song_hotness", T.FloatType()),
    ("year", T.IntegerType()),
]
SONG_COLUMN_NAMES = [name for name, _ in SONG_COLUMNS]

ARTIST_TERM_COLUMNS: list[tuple[str, T.DataType]] = [
    ("artist_id", T.StringType()),
    ("term", T.StringType()),
    ("term_freq", T.FloatType()),
    ("term_weight", T.FloatType()),
]

SIMILAR_ARTIST_COLUMNS: list[tuple[str, T.DataType]] = [
    ("artist_id", T.StringType()),
    ("similar_artist_id", T.StringType()),
]

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("produced_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def schema_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


SONG_SCHEMA = schema_of(SONG_COLUMNS)
ARTIST_TERM_SCHEMA = schema_of(ARTIST_TERM_COLUMNS)
SIMILAR_ARTIST_SCHEMA = schema_of(SIMILAR_ARTIST_COLUMNS)

_SCHEMAS = {
    "song_info": SONG_SCHEMA,
    "artist_terms": ARTIST_TERM_SCHEMA,
    "similar_artists": SIMILAR_ARTIST_SCHEMA,
    "song_deliveries": DELIVERY_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one catalogue table with its declared schema (no inference)."""
    schema = _SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def songs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "song_info")


def artist_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "artist_terms")


def similar_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "similar_artists")


def song_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "song_deliveries")
