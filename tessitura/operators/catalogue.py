"""Keeping the catalogue current: cleaning, upserting deliveries, merging tags and edges.

Merges are expressed as one union followed by one aggregation per key: each
key keeps the version with the greatest ordering key (delivered lines beat
stored rows; among lines the greatest (produced_at, batch_id, line_no) wins).
A re-sent or late file therefore never overrides newer content, and applying
the same line twice changes nothing, which keeps replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessitura.functions.cleaning import clean_number
from tessitura.sources import deliveries as dl
from tessitura.sources.tables import SONG_COLUMN_NAMES, SONG_COLUMNS


def clean_songs(songs: DataFrame) -> DataFrame:
    """One row per track; null/NaN/infinite numbers become 0 and null text ''."""
    return clean_columns(songs.dropDuplicates(["track_id"]))


def clean_columns(songs: DataFrame) -> DataFrame:
    """Every row with null/NaN/infinite numbers as 0 and null text as ''."""
    return songs.select(*[clean_number(n, t) for n, t in SONG_COLUMNS])


def song_versions(songs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every candidate version of every track: the stored row and each delivered line."""
    # Copies of a track are equal rows, so picking the newest version also removes them.
    stored = clean_columns(songs).select(stored_order().alias("version"), *SONG_COLUMN_NAMES)
    delivered = (
        dl.parse_lines(deliveries, dl.SONG_KIND, keep=dl.DELIVERY_ORDER)
        .where(F.col("track_id") != F.lit(""))
        .select(dl.version_order(1).alias("version"), *SONG_COLUMN_NAMES)
    )
    return stored.unionByName(delivered)


def stored_order():
    return dl.stored_version_order()


def newest_versions(versions: DataFrame, keys: list[str], value_cols: list[str], tiebreak: bool = False) -> DataFrame:
    """Per key, the values of the version with the greatest ``version`` struct.

    With ``tiebreak`` equal versions are settled by the greatest values, so
    repeated stored rows that disagree still give one deterministic answer.
    """
    payload = F.struct(*[F.col(c) for c in value_cols])
    order = F.struct(F.col("version"), payload) if tiebreak else F.col("version")
    return versions.groupBy(*keys).agg(F.max_by(payload, order).alias("v")).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in value_cols]
    )


def upsert_songs(songs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The current catalogue: per track its newest version, delivered lines beating stored rows."""
    values = [c for c in SONG_COLUMN_NAMES if c != "track_id"]
    return newest_versions(song_versions(songs, deliveries), ["track_id"], values).select(*SONG_COLUMN_NAMES)


def song_history(songs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version of every track in order of time, with the time from which and until which it held.

    The stored row comes first and has no start.  Of lines produced at the same time the last
    delivered one counts, and a version that repeats the one before it is none.  A late file
    takes its place by the time it was produced.  One shuffle by track serves all steps.
    """
    payload = [c for c in SONG_COLUMN_NAMES if c != "track_id"]
    versions = song_versions(songs, deliveries).select("track_id", "version", F.struct(*payload).alias("song"))
    in_time = Window.partitionBy("track_id").orderBy("version")
    following = F.lead("version").over(in_time)
    replaced = following.isNotNull() & following["produced_at"].eqNullSafe(F.col("version.produced_at"))
    versions = versions.withColumn("replaced", replaced & (following["priority"] == F.col("version.priority"))).where("not replaced")
    versions = versions.withColumn("before", F.lag("song").over(in_time)).where("before is null or not song <=> before")
    return versions.select(
        "track_id",
        F.row_number().over(in_time).alias("version"),
        F.col("version.produced_at").alias("valid_from"),
        F.lead("version.produced_at").over(in_time).alias("valid_to"),
        "song.*",
    )


def same_songs(songs: DataFrame) -> DataFrame:
    """``(track_id, group_id, n_tracks, kept)``: tracks of one artist with one title are the same song.

    Titles are compared in lower case with single spaces; tracks without a title stand alone.
    The hottest track of a song is kept, ties to the least id.  ``songs`` has one cleaned row per track.
    """
    title = F.trim(F.regexp_replace(F.lower("title"), " +", " "))
    alone = F.when(title == "", F.col("track_id")).otherwise("")
    tracks = songs.select("track_id", "song_hotness", "artist_id", title.alias("name"), alone.alias("alone"))
    key = ["artist_id", "name", "alone"]
    groups = tracks.groupBy(*key).agg(
        F.min("track_id").alias("group_id"),
        F.count("*").alias("n_tracks"),
        F.min(F.struct(-F.col("song_hotness"), "track_id"))["track_id"].alias("best"),
    )
    return tracks.join(groups, key).select("track_id", "group_id", "n_tracks", (F.col("track_id") == F.col("best")).alias("kept"))


def merge_artist_terms(terms: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Current distinct (artist, tag) pairs with the newest frequency and weight."""
    stored = terms.where(F.col("term").isNotNull()).select(
        dl.stored_version_order().alias("version"),
        "artist_id",
        "term",
        F.coalesce(F.col("term_freq"), F.lit(0.0).cast("float")).alias("term_freq"),
        F.coalesce(F.col("term_weight"), F.lit(0.0).cast("float")).alias("term_weight"),
    )
    delivered = (
        dl.parse_lines(deliveries, dl.TERM_KIND, keep=dl.DELIVERY_ORDER)
        .where((F.col("artist_id") != "") & (F.col("term") != ""))
        .select(dl.version_order(1).alias("version"), "artist_id", "term", "term_freq", "term_weight")
    )
    return newest_versions(stored.unionByName(delivered), ["artist_id", "term"], ["term_freq", "term_weight"], tiebreak=True)


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """batch_id of the first delivery of each file name (by first arrival, then batch id)."""
    batches = deliveries.groupBy("batch_id", "file_name").agg(F.min("received_at").alias("first_received_at"))
    return batches.groupBy("file_name").agg(
        F.min_by("batch_id", F.struct("first_received_at", "batch_id")).alias("batch_id")
    )


def merge_similar_artists(similar: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Stored plus delivered edges with multiplicity; a re-sent file adds nothing again."""
    firsts = first_deliveries(deliveries).select("batch_id")
    delivered = (
        dl.parse_lines(deliveries.join(firsts, "batch_id", "left_semi"), dl.EDGE_KIND, keep=())
        .where((F.col("artist_id") != "") & (F.col("similar_artist_id") != ""))
    )
    edges = similar.select("artist_id", "similar_artist_id").unionByName(delivered)
    return edges.groupBy("artist_id", "similar_artist_id").agg(F.count(F.lit(1)).alias("n_edges"))


def _utc_month(ts_col: str):
    """'yyyy-MM' of an instant in UTC, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def batch_summary(deliveries: DataFrame) -> DataFrame:
    """One row per batch: file, kind, lines, irregular lines, produced and first received times."""
    kinded = dl.with_kind(deliveries)
    reason = F.when(F.col("line_no") != 1, dl.irregular_reason(F.col("kind"), F.col("line")))
    return kinded.groupBy("batch_id").agg(
        F.first("file_name").alias("file_name"),
        F.first("kind").alias("kind"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(reason).alias("n_irregular"),
        F.min("produced_at").alias("produced_at"),
        F.min("received_at").alias("first_received_at"),
    )


def delivery_audit(deliveries: DataFrame) -> DataFrame:
    """Per batch: lines, irregular lines, lateness and whether the file was delivered before."""
    batches = batch_summary(deliveries)
    lag = F.floor(
        (F.unix_micros("first_received_at") - F.unix_micros("produced_at")) / F.lit(1_000_000)
    ).cast("long")
    earlier = Window.partitionBy("file_name").orderBy("first_received_at", "batch_id")
    return batches.select(
        "batch_id",
        "file_name",
        "kind",
        "n_lines",
        "n_irregular",
        "produced_at",
        "first_received_at",
        lag.alias("lag_seconds"),
        (F.row_number().over(earlier) > 1).alias("repeat"),
    )


def late_file_report(deliveries: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per file kind and UTC month of production: files, late files and the greatest lag."""
    batches = batch_summary(deliveries)
    lag_hours = (F.unix_micros("first_received_at") - F.unix_micros("produced_at")) / F.lit(3_600_000_000.0)
    return (
        batches.select("kind", _utc_month("produced_at").alias("month"), lag_hours.alias("lag_hours"))
        .groupBy("kind", "month")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count(F.when(F.col("lag_hours") > late_after_hours, 1)).alias("n_late"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
    )


def newest_delivered_songs(deliveries: DataFrame) -> DataFrame:
    """Per delivered track id (non-empty), its newest delivered line's values."""
    versions = (
        dl.parse_lines(deliveries, dl.SONG_KIND, keep=dl.DELIVERY_ORDER)
        .where(F.col("track_id") != F.lit(""))
        .select(dl.version_order(1).alias("version"), *SONG_COLUMN_NAMES)
    )
    return newest_versions(versions, ["track_id"], [c for c in SONG_COLUMN_NAMES if c != "track_id"])
