"""Plans of the catalogue merges, before anything is written."""

from __future__ import annotations

import contextlib
import io

from tessitura.operators.catalogue import upsert_songs
from tessitura.sources import tables
from tessitura.streaming.catalogue import CatalogueStream


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("simple")
    return out.getvalue()


def test_upsert_shuffles_songs_once(spark, small_dir):
    merged = upsert_songs(tables.songs(spark, small_dir), tables.song_deliveries(spark, small_dir))
    assert plan(merged).count("Exchange hashpartitioning") == 1


def test_stream_batch_picks_its_tracks_before_aggregating(spark, small_dir, scratch):
    songs = tables.songs(spark, small_dir)
    stream = CatalogueStream(spark, songs, scratch)
    batch = songs.select("track_id").limit(3)
    lines = plan(stream.previous_versions(batch, stream.stored_tracks(batch), 0)).splitlines()
    semi = next(i for i, line in enumerate(lines) if "LeftSemi" in line)
    # Deeper operators are printed later: every aggregation of song values stands above the join.
    aggregations = [i for i, line in enumerate(lines) if "max_by" in line]
    assert aggregations and all(i < semi for i in aggregations)
