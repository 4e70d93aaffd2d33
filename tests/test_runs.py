"""Both whole jobs, started from raw text files."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tessitura.plans import runs
from tessitura.sources import tables, text_files


def write_text(df, path: str, header: str) -> None:
    lines = df.select(F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in df.columns])).collect()
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join([header, *(r[0] for r in lines)]) + "\n")


@pytest.fixture()
def text_dir(spark, small_dir, scratch):
    clean = tables.songs(spark, small_dir)
    for c in ("artist_name", "artist_location", "genre", "release", "title"):
        clean = clean.withColumn(c, F.regexp_replace(c, "[;\\s]", " "))
    write_text(clean, f"{scratch}/song_info.csv.gz", "id;" * 27)
    write_text(tables.artist_terms(spark, small_dir).dropna(subset=["term"]), f"{scratch}/artist_terms.csv.gz", "a;b;c;d")
    write_text(tables.similar_artists(spark, small_dir), f"{scratch}/similar_artists.csv.gz", "from;to")
    return scratch


def test_first_line_is_the_header_whatever_it_says(spark, scratch):
    with gzip.open(f"{scratch}/x.csv.gz", "wt") as f:
        f.write('from;to\nartist_id;"A\n\nB\nC;D;E\n')
    rows = text_files.scan_delimited(spark, f"{scratch}/x.csv.gz", tables.SIMILAR_ARTIST_COLUMNS).collect()
    assert sorted(map(tuple, rows)) == [("B", ""), ("C", "D"), ("artist_id", '"A')]


def test_song_job_from_text(spark, text_dir, small_dir, scratch):
    tracks = tables.songs(spark, small_dir).select("track_id").distinct().count()
    sizes = runs.song_job(spark, text_dir, f"{scratch}/out").collect()
    for folder in ("kmeans-loudness", "kmeans-length", "kmeans-tempo", "kmeans-hotness"):
        assert text_files.read_assignments(spark, f"{scratch}/out/{folder}").count() == tracks
    assert text_files.read_assignments(spark, f"{scratch}/out/combined-hotness", ("x", "y")).count() == tracks
    members = [r["value"].split("-") for r in spark.read.text(f"{scratch}/out/agglomerative").collect()]
    assert len({t for m in members for t in m}) == tracks
    assert [r["n"] for r in sizes if r["job"] == "single_linkage_loudness"] == [len(members)] == [tracks - 100]


def test_artist_job_from_text(spark, text_dir, small_dir, scratch):
    from_text = runs.artist_job(spark, text_dir, f"{scratch}/text").collect()
    assert sorted(from_text) == sorted(runs.artist_job(spark, small_dir, f"{scratch}/parquet").collect())
    assert os.listdir(f"{scratch}/text")
