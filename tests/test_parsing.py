"""Parsing delivered lines and raw text files: dirty numbers, short, long and quoted lines."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tessitura.functions.parsing import parse_float, parse_int
from tessitura.sources import deliveries as dl
from tessitura.sources.tables import DELIVERY_SCHEMA, SONG_COLUMNS
from tessitura.sources.text_files import read_term_centroids, scan_delimited, write_term_centroids


@pytest.mark.parametrize(
    "text, as_float, as_int",
    [
        ("NA", 0.0, 0),
        ("", 0.0, 0),
        ("nan", 0.0, 0),
        ("NaN", 0.0, 0),
        ("inf", 0.0, 0),
        ("Infinity", 0.0, 0),
        (" 4 ", 4.0, 4),
        ("4.0", 4.0, 0),
        ("1e3", 1000.0, 0),
        ("1.234e+02", 123.4, 0),
        ("-7", -7.0, -7),
        ("junk", 0.0, 0),
    ],
)
def test_number_rules(spark, text, as_float, as_int):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_float(F.col("t")).alias("f"), parse_int(F.col("t")).alias("i")
    ).collect()[0]
    assert row["f"] == pytest.approx(as_float) and row["i"] == as_int


T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def delivery(spark, file_name, lines, batch_id=1, produced=T0):
    rows = [(batch_id, file_name, i + 1, produced, produced + dt.timedelta(minutes=5), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def song_line(track="TR1", artist="AR1", title="x", loudness="-5.5", extra=()):
    fields = [track, "md5", "0.1", "200", "22050", "210", loudness, "120", "5", "0.5", "1", "0.5", "4", "0.5", "0", "0",
              artist, "Name", "Loc", "0.5", "0.6", "", "Rel", "SO1", title, "0.7", "1999"]
    return ";".join(fields + list(extra))


def test_song_lines_short_long_and_quoted(spark):
    # Made-up delivery: one regular, one quoted title, one short, one long line, one empty line.
    lines = ["header", song_line(), song_line("TR2", title='"Quoted'), "TR3;md5;0.1", song_line("TR4", extra=("x", "y")), ""]
    df = delivery(spark, "song_info-20260301-0001.csv.gz", lines)
    rows = {r["track_id"]: r for r in dl.load_songs(df).collect()}
    assert set(rows) == {"TR1", "TR2", "TR3", "TR4"}
    assert rows["TR2"]["title"] == '"Quoted'
    assert rows["TR3"]["artist_id"] == "" and rows["TR3"]["year"] == 0 and rows["TR3"]["end_of_fade_in"] == pytest.approx(0.1)
    assert rows["TR4"]["year"] == 1999 and rows["TR1"]["loudness"] == -5.5
    bad = {(r["line_no"], r["reason"], r["n_fields"]) for r in dl.irregular_lines(df).collect()}
    assert bad == {(4, "short", 3), (5, "long", 29), (6, "empty", 1)}


def test_missing_ids_are_irregular(spark):
    df = delivery(spark, "song_info-20260301-0002.csv.gz", ["h", song_line(track=" "), song_line(artist="")])
    assert sorted(r["reason"] for r in dl.irregular_lines(df).collect()) == ["missing_id", "missing_id"]
    edges = delivery(spark, "similar_artists-20260301-0003.csv.gz", ["h", "A;B", ";B", "A"])
    assert sorted((r["line_no"], r["reason"]) for r in dl.irregular_lines(edges).collect()) == [(3, "missing_id"), (4, "short")]


def test_header_only_file_gives_no_rows(spark):
    df = delivery(spark, "artist_terms-20260301-0004.csv.gz", ["artist_id;term;term_freq;term_weight"])
    assert dl.load_artist_terms(df).count() == 0 and dl.irregular_lines(df).count() == 0


def test_scan_delimited_gzip(spark, scratch):
    path = os.path.join(scratch, "song_info.csv.gz")
    header = ";".join(n for n, _ in SONG_COLUMNS)
    with gzip.open(path, "wt") as f:
        f.write("\n".join([header, song_line(), song_line("TR2", loudness="NA")]) + "\n")
    rows = {r["track_id"]: r for r in scan_delimited(spark, path, SONG_COLUMNS).collect()}
    assert rows["TR2"]["loudness"] == 0.0 and rows["TR1"]["year"] == 1999


def test_term_centroid_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(0, ["hard & heavy", "rock'n'roll", "a/b", "x-y"]), (1, [])], "cluster_id int, terms array<string>"
    )
    path = os.path.join(scratch, "centroids")
    write_term_centroids(df, path)
    lines = sorted(r["value"] for r in spark.read.text(path).collect())
    assert lines == ["0,hard & heavy\trock'n'roll\ta/b\tx-y", "1,"]
    back = {r["cluster_id"]: r["terms"] for r in read_term_centroids(spark, path).collect()}
    assert back == {0: ["hard & heavy", "rock'n'roll", "a/b", "x-y"], 1: []}
