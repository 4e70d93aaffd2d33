"""The streaming catalogue equals the batch upsert under any micro-batching, restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessitura.operators import catalogue as cat
from tessitura.operators.points import song_points
from tessitura.plans.ingest import new_delivered_tracks, tier_model_columns
from tessitura.plans.song_tiers import TIER_JOBS, fit_tier_models
from tessitura.sources import tables
from tessitura.sources.tables import SONG_COLUMN_NAMES
from tessitura.streaming.catalogue import TRACKS, VERSIONS, CatalogueStream, delivery_stream, run_stream
from tessitura.streaming.epochs import committed_paths


def split_by_arrival(spark, base_dir, folder, parts):
    """Write the deliveries as several files in received_at order, to drive several micro-batches."""
    d = tables.song_deliveries(spark, base_dir).withColumn(
        "part", F.ntile(parts).over(Window.orderBy("received_at", "batch_id", "line_no"))
    )
    for p in range(1, parts + 1):
        d.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"part-{p:03d}"))
    return [os.path.join(folder, f"part-{p:03d}") for p in range(1, parts + 1)]


def same_rows(a, b, cols):
    ra = sorted(tuple(r) for r in a.select(*cols).collect())
    rb = sorted(tuple(r) for r in b.select(*cols).collect())
    return ra == rb


def test_stream_equals_batch_with_restart_and_replay(spark, small_dir, scratch):
    staged = split_by_arrival(spark, small_dir, os.path.join(scratch, "staged"), 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    songs = tables.songs(spark, small_dir)
    model = fit_tier_models(song_points(songs, [j.measure for j in TIER_JOBS]))
    state = CatalogueStream(spark, songs, os.path.join(scratch, "state"), model, merge_every=2)
    checkpoint = os.path.join(scratch, "checkpoint")

    def land(i):
        for f in os.listdir(staged[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged[i], f), os.path.join(landing, f"{i:03d}-{f}"))

    # First run: two files, one per micro-batch; then stop.
    land(0)
    land(1)
    run_stream(delivery_stream(spark, landing, max_files_per_trigger=1), state.process_batch, checkpoint)
    # A replay of an already applied batch must change nothing.
    state.process_batch(spark.read.parquet(staged[1]), 1)
    # Restart from the checkpoint with the remaining files; the first two batches are merged on the way.
    land(2)
    land(3)
    run_stream(delivery_stream(spark, landing, max_files_per_trigger=1), state.process_batch, checkpoint)

    assert [os.path.basename(os.path.dirname(p)) for p in committed_paths(spark, state.state_root, VERSIONS)] == [
        f"merged={2:012d}", f"epoch={2:012d}", f"epoch={3:012d}"
    ]
    # A batch replayed after the merge still sees only the batches before it.
    state.process_batch(spark.read.parquet(staged[1]), 1)

    batch = cat.upsert_songs(songs, tables.song_deliveries(spark, small_dir))
    assert same_rows(state.catalogue(), batch, SONG_COLUMN_NAMES)

    counts = batch.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_tracks"), F.avg(F.col("artist_familiarity").cast("double")).alias("m")
    )
    got = {r["artist_id"]: (r["n_tracks"], r["mean_familiarity"]) for r in state.artist_song_counts().collect()}
    want = {r["artist_id"]: (r["n_tracks"], r["m"]) for r in counts.collect()}
    assert got.keys() == want.keys()
    assert all(got[a][0] == want[a][0] and abs(got[a][1] - want[a][1]) < 1e-9 for a in want)

    fresh = song_points(new_delivered_tracks(spark, small_dir), [j.measure for j in TIER_JOBS])
    scored = tier_model_columns(model, fresh)
    cols = ["track_id", "loudness_tier", "length_tier", "tempo_tier", "hotness_tier"]
    assert same_rows(state.scored_new_tracks(), scored, cols)


def test_batches_read_only_the_buckets_of_their_tracks(spark, small_dir, scratch):
    songs = tables.songs(spark, small_dir)
    state = CatalogueStream(spark, songs, os.path.join(scratch, "state"), buckets=16)
    one = songs.select("track_id").limit(1)
    state.stored_tracks(one)
    bucket = one.select(state.bucket()).first()["bucket"]
    # Make every other bucket unreadable, on purpose: a batch must not open them.
    for folder, _, files in os.walk(committed_paths(spark, state.state_root, TRACKS)[0].removeprefix("file:")):
        for file in files:
            if "bucket=" in folder and not folder.endswith(f"bucket={bucket}") and file.endswith(".parquet"):
                with open(os.path.join(folder, file), "wb") as out:
                    out.write(b"not a table")
    assert state.stored_tracks(one).join(one, "track_id").count() == 1


def test_any_finite_familiarity_streams(spark, small_dir, scratch):
    """A line changed to hold an extreme number, made up for the test, is merged as in a batch."""
    lines = tables.song_deliveries(spark, small_dir).where("file_name like 'song_info%'")
    field = [n for n in SONG_COLUMN_NAMES].index("artist_familiarity")
    parts = F.split("line", ";", -1)
    changed = F.concat_ws(";", F.slice(parts, 1, field), F.lit("1e30"), F.slice(parts, field + 2, 100))
    extreme = lines.withColumn("line", F.when((F.size(parts) == 27) & (F.col("line_no") == 3), changed).otherwise(F.col("line")))
    songs = tables.songs(spark, small_dir)
    state = CatalogueStream(spark, songs, os.path.join(scratch, "state"))
    for epoch in range(3):
        state.process_batch(extreme.where(F.col("batch_id") % 3 == epoch), epoch)
    batch = cat.upsert_songs(songs, extreme)
    assert batch.agg(F.max("artist_familiarity")).first()[0] > 9e29
    assert same_rows(state.catalogue(), batch, SONG_COLUMN_NAMES)
    want = {r[0]: (r[1], r[2]) for r in batch.groupBy("artist_id").agg(F.count("*"), F.avg(F.col("artist_familiarity").cast("double"))).collect()}
    got = {r[0]: (r[1], r[2]) for r in state.artist_song_counts().collect()}
    assert got.keys() == want.keys()
    assert all(got[a][0] == want[a][0] and abs(got[a][1] - want[a][1]) <= 1e-9 * max(1, abs(want[a][1])) for a in want)
