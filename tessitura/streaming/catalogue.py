"""Keeping the catalogue current as delivered lines stream in.

``song_deliveries`` is read with Structured Streaming; every micro-batch
(``foreachBatch``) quarantines its irregular lines and records, per track, the
newest version it delivered.  The current catalogue is the stored table plus
every recorded version, each track keeping its greatest version key
(delivered beats stored, then produced_at, batch_id, line_no).  That merge is
order-free and idempotent, so any micro-batch sizes, late files, re-sent files
and replays after a restart give the same final table as the batch upsert.
The streaming checkpoint records which lines were consumed; per-epoch outputs
are read one committed attempt per epoch, so a replayed batch never counts twice.

Derived state is maintained the same way:

* per-artist track counts and familiarity sums change by (+new, -previous)
  for each track whose current version a batch replaces.  What the stored table
  says about a track is looked up in hash buckets of it, so that a batch reads
  only the buckets of its own tracks;
* new tracks (absent from the stored table) are scored into tiers with
  centroids learned once before the stream starts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.operators.catalogue import clean_columns, clean_songs, newest_versions
from tessitura.sources import deliveries as dl
from tessitura.sources.tables import DELIVERY_SCHEMA, SONG_COLUMN_NAMES
from tessitura.streaming.epochs import committed_paths, read_epochs, write_epoch, write_merged

VERSIONS, QUARANTINE, ARTIST_DELTAS, SCORES = "versions", "quarantine", "artist_deltas", "scores"
TRACKS = "stored_tracks"
SONG_VALUES = [c for c in SONG_COLUMN_NAMES if c != "track_id"]


def delivery_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines as a stream from a folder (or file pattern) of Parquet files."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_versions(batch: DataFrame) -> DataFrame:
    """Per track in a micro-batch, its newest delivered version with the version key."""
    lines = (
        dl.parse_lines(batch, dl.SONG_KIND, keep=dl.DELIVERY_ORDER)
        .where(F.col("track_id") != F.lit(""))
        .select(dl.version_order(1).alias("version"), *SONG_COLUMN_NAMES)
    )
    return newest_versions(lines.withColumn("_v", F.col("version")), ["track_id"], ["_v", *SONG_VALUES]).withColumnRenamed(
        "_v", "version"
    )


def stored_versions(songs: DataFrame) -> DataFrame:
    """Stored rows as versions; copies of a track stay until its newest version is picked."""
    return clean_columns(songs).select("track_id", dl.stored_version_order().alias("version"), *SONG_VALUES)


def exact_parts(value: Column) -> list[Column]:
    """A float as ``units * 2**scale`` with whole units, exactly.

    Sums of units are exact at any magnitude, so what a replaced version takes away is
    what it once added.
    """
    scale = F.when(value == 0, 0).otherwise(F.floor(F.log2(F.abs(value.cast("double")))) - 25).cast("int")
    return [scale.alias("scale"), (value.cast("double") * F.pow(F.lit(2.0), -scale)).cast("long").alias("d_units")]


def sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("artist_id", "scale").agg(F.sum("d_tracks").alias("d_tracks"), F.sum("d_units").alias("d_units"))


@dataclass
class CatalogueStream:
    """State of one streaming catalogue: the stored song table and a state folder."""

    spark: SparkSession
    songs: DataFrame
    state_root: str
    tier_model: object | None = None  # fitted tier model for scoring new tracks
    merge_every: int = 100  # batches after which recorded versions are merged into one folder
    buckets: int = 32  # of the stored tracks; more for larger tables or smaller batches

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("track_id"), F.lit(self.buckets)).cast("int").alias("bucket")

    def stored_tracks(self, batch: DataFrame) -> DataFrame:
        """``(track_id, artist_id, artist_familiarity)`` from the stored buckets that ``batch`` has tracks of.

        The buckets are written once for a state folder.
        """
        if not committed_paths(self.spark, self.state_root, TRACKS):
            tracks = clean_songs(self.songs).select("track_id", "artist_id", "artist_familiarity", self.bucket())
            write_epoch(tracks.repartition("bucket"), self.state_root, TRACKS, 0, partition_by=["bucket"])
        touched = [r["bucket"] for r in batch.select(self.bucket()).distinct().collect()]  # at most ``buckets`` rows
        path = committed_paths(self.spark, self.state_root, TRACKS)[0]
        schema = "track_id string, artist_id string, artist_familiarity float, bucket int"
        return self.spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(touched)).drop("bucket")

    def _version_schema(self) -> T.StructType:
        return batch_versions(self.spark.createDataFrame([], DELIVERY_SCHEMA)).schema

    def recorded_versions(self, before: int | None = None) -> DataFrame:
        return read_epochs(self.spark, self.state_root, VERSIONS, self._version_schema(), before)

    def current(self) -> DataFrame:
        """The catalogue with every committed batch applied, with version keys."""
        both = stored_versions(self.songs).unionByName(self.recorded_versions())
        return newest_versions(both.withColumn("_v", F.col("version")), ["track_id"], ["_v", *SONG_VALUES]).withColumnRenamed(
            "_v", "version"
        )

    def previous_versions(self, batch: DataFrame, stored: DataFrame, epoch: int) -> DataFrame:
        """``(track_id, p_version, p_artist, p_fam)`` before ``epoch`` of the tracks in ``batch``, picked before anything is aggregated."""
        artist = ["artist_id", "artist_familiarity"]
        known = stored.withColumn("version", dl.stored_version_order()).unionByName(
            self.recorded_versions(epoch).select("track_id", *artist, "version")
        )
        known = known.join(batch.select("track_id"), "track_id", "left_semi").withColumn("p_version", F.col("version"))
        return newest_versions(known, ["track_id"], ["p_version", *artist]).withColumnsRenamed(
            {"artist_id": "p_artist", "artist_familiarity": "p_fam"}
        )

    def catalogue(self) -> DataFrame:
        return self.current().select(*SONG_COLUMN_NAMES)

    def merge_versions(self, before: int) -> None:
        """Keep only the newest version per track of all batches below ``before``, in one folder."""
        recorded = self.recorded_versions(before).withColumn("_v", F.col("version"))
        newest = newest_versions(recorded, ["track_id"], ["_v", *SONG_VALUES]).withColumnRenamed("_v", "version")
        write_merged(newest, self.state_root, VERSIONS, before)

    # -- one micro-batch -------------------------------------------------
    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        if epoch and epoch % self.merge_every == 0:
            self.merge_versions(epoch)
        kinded = dl.with_kind(batch).where(F.col("line_no") != 1)
        bad = kinded.select(
            "batch_id",
            "line_no",
            "file_name",
            "kind",
            dl.irregular_reason(F.col("kind"), F.col("line")).alias("reason"),
        ).where(F.col("reason").isNotNull())
        write_epoch(bad, self.state_root, QUARANTINE, epoch)

        # Each output below reads the parsed batch again.
        fresh = batch_versions(batch).persist()
        stored = self.stored_tracks(fresh)
        previous = self.previous_versions(fresh, stored, epoch)
        changed = fresh.join(previous, "track_id", "left").where(
            F.col("p_version").isNull() | (F.col("version") > F.col("p_version"))
        )
        plus = changed.select("artist_id", F.lit(1).alias("d_tracks"), *exact_parts(F.col("artist_familiarity")))
        minus = changed.where(F.col("p_version").isNotNull()).select(
            F.col("p_artist").alias("artist_id"), F.lit(-1).alias("d_tracks"), *exact_parts(F.col("p_fam"))
        )
        deltas = sum_deltas(plus.unionByName(minus.withColumn("d_units", -F.col("d_units"))))
        write_epoch(deltas, self.state_root, ARTIST_DELTAS, epoch)

        if self.tier_model is not None:
            new_tracks = changed.join(stored.select("track_id"), "track_id", "left_anti").select(
                "track_id", "version", *[F.col(j.measure).cast("double").alias(j.measure) for j in self.tier_model.jobs]
            )
            write_epoch(score_columns(self.tier_model, new_tracks), self.state_root, SCORES, epoch)

        # Versions last: a batch counts as applied once its versions are committed.
        write_epoch(fresh, self.state_root, VERSIONS, epoch)
        fresh.unpersist()

    # -- derived tables --------------------------------------------------
    def artist_song_counts(self) -> DataFrame:
        base = clean_songs(self.songs).select("artist_id", F.lit(1).alias("d_tracks"), *exact_parts(F.col("artist_familiarity")))
        deltas = read_epochs(self.spark, self.state_root, ARTIST_DELTAS, sum_deltas(base).schema)
        # Sums of equal scale are exact; only the last step over the few scales of an artist rounds.
        total = sum_deltas(base.unionByName(deltas)).groupBy("artist_id").agg(
            F.sum("d_tracks").alias("n_tracks"), F.sum(F.col("d_units") * F.pow(F.lit(2.0), "scale")).alias("sum_fam")
        )
        return total.where(F.col("n_tracks") > 0).select(
            "artist_id", "n_tracks", (F.col("sum_fam") / F.col("n_tracks")).alias("mean_familiarity")
        )

    def scored_new_tracks(self) -> DataFrame:
        schema = score_columns(self.tier_model, self.spark.createDataFrame([], _score_input_schema(self.tier_model))).schema
        scored = read_epochs(self.spark, self.state_root, SCORES, schema)
        tiers = [c for c in scored.columns if c not in ("track_id", "version")]
        return newest_versions(scored, ["track_id"], tiers)


TIER_OUTPUT = {"loudness": "loudness_tier", "length": "length_tier", "tempo": "tempo_tier", "hotness": "hotness_tier"}


def _score_input_schema(model) -> T.StructType:
    fields = [
        T.StructField("track_id", T.StringType()),
        T.StructField(
            "version",
            T.StructType(
                [
                    T.StructField("priority", T.IntegerType(), False),
                    T.StructField("produced_at", T.TimestampType()),
                    T.StructField("batch_id", T.LongType()),
                    T.StructField("line_no", T.IntegerType()),
                ]
            ),
        ),
    ]
    fields += [T.StructField(j.measure, T.DoubleType()) for j in model.jobs]
    return T.StructType(fields)


def score_columns(model, df: DataFrame) -> DataFrame:
    out = df
    for job in model.jobs:
        out = model.label(out, job, prefix=f"{job.name}_").withColumnRenamed(f"{job.name}_tier", TIER_OUTPUT[job.name])
    return out.select("track_id", "version", *[TIER_OUTPUT[j.name] for j in model.jobs])


def run_stream(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
):
    """Start a ``foreachBatch`` query with a checkpoint; with ``available_now`` run to the end."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
