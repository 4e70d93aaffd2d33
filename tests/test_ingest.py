"""Catalogue merges: newest version wins, late and re-sent files, atomic versions."""

from __future__ import annotations

import datetime as dt

from tessitura.operators import catalogue as cat
from tessitura.sources.tables import DELIVERY_SCHEMA, SONG_SCHEMA
from tessitura.sources.versioned import committed_versions, read_latest, write_version

from tests.test_parsing import song_line

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def stored(spark, rows):
    full = []
    for track, artist, fam in rows:
        values = {n: None for n in SONG_SCHEMA.fieldNames()}
        values.update(track_id=track, artist_id=artist, artist_familiarity=fam, loudness=float("nan"))
        full.append(tuple(values[n] for n in SONG_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, SONG_SCHEMA)


def deliveries(spark, files):
    """files: (batch_id, file_name, produced hours, received hours, lines without header)."""
    rows = []
    for batch, name, produced, received, lines in files:
        p = T0 + dt.timedelta(hours=produced)
        r = T0 + dt.timedelta(hours=received)
        rows.append((batch, name, 1, p, r, "header"))
        rows += [(batch, name, i + 2, p, r + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def test_upsert_newest_produced_wins_even_when_late(spark):
    songs = stored(spark, [("TR1", "AR1", 0.1), ("TR9", "AR9", None)])
    d = deliveries(
        spark,
        [
            (1, "song_info-20260301-0001.csv.gz", 10, 11, [song_line("TR1", artist="AR2")]),
            # Written earlier but arriving later: must not override the newer version.
            (2, "song_info-20260301-0002.csv.gz", 5, 100, [song_line("TR1", artist="AR3"), song_line("TR5")]),
            (3, "song_info-20260301-0003.csv.gz", 20, 21, [song_line("", artist="AR4")]),
        ],
    )
    rows = {r["track_id"]: r for r in cat.upsert_songs(songs, d).collect()}
    assert set(rows) == {"TR1", "TR5", "TR9"}
    assert rows["TR1"]["artist_id"] == "AR2"
    assert rows["TR9"]["artist_familiarity"] == 0.0 and rows["TR9"]["loudness"] == 0.0 and rows["TR9"]["title"] == ""


def test_merge_edges_skips_resent_files(spark):
    similar = spark.createDataFrame([("A", "B"), ("A", "B")], "artist_id string, similar_artist_id string")
    name = "similar_artists-20260301-0001.csv.gz"
    d = deliveries(spark, [(1, name, 0, 1, ["A;B", "A;A", ";B"]), (2, name, 0, 30, ["A;B", "A;A"])])
    out = {(r["artist_id"], r["similar_artist_id"]): r["n_edges"] for r in cat.merge_similar_artists(similar, d).collect()}
    assert out == {("A", "B"): 3, ("A", "A"): 1}


def test_merge_terms_newest_numbers(spark):
    terms = spark.createDataFrame(
        [("A", "rock", None, 0.5), ("A", "pop", 0.2, 0.3), ("B", None, 0.1, 0.1)],
        "artist_id string, term string, term_freq float, term_weight float",
    )
    d = deliveries(spark, [(1, "artist_terms-20260301-0001.csv.gz", 1, 2, ["A;pop;0.9;NA", "A;Pop;0.5;0.5", ";x;1;1"])])
    out = {(r["artist_id"], r["term"]): (r["term_freq"], r["term_weight"]) for r in cat.merge_artist_terms(terms, d).collect()}
    assert out == {("A", "rock"): (0.0, 0.5), ("A", "pop"): (0.8999999761581421, 0.0), ("A", "Pop"): (0.5, 0.5)}


def test_audit_and_late_report(spark):
    name = "song_info-20260301-0001.csv.gz"
    d = deliveries(spark, [(1, name, 0, 0.5, [song_line(), "short;line"]), (2, name, 0, 50, [song_line()])])
    audit = {r["batch_id"]: r for r in cat.delivery_audit(d).collect()}
    assert audit[1]["n_lines"] == 3 and audit[1]["n_irregular"] == 1 and audit[1]["lag_seconds"] == 1800
    assert audit[1]["repeat"] is False and audit[2]["repeat"] is True
    late = cat.late_file_report(d).collect()[0]
    assert (late["kind"], late["month"], late["n_files"], late["n_late"]) == ("song_info", "2026-03", 2, 1)
    assert late["max_lag_hours"] == 50.0


def test_versioned_writes_add_versions(spark, scratch):
    root = f"{scratch}/table"
    a = spark.createDataFrame([(1,)], "v int")
    b = spark.createDataFrame([(2,)], "v int")
    write_version(a, root)
    write_version(b, root)
    assert committed_versions(spark, root) == [0, 1]
    assert [r["v"] for r in read_latest(spark, root).collect()] == [2]
