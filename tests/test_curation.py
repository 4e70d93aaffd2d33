"""Song history, songs held twice, predicted hotness and artist influence against plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tessitura.operators.influence import influence
from tessitura.plans import artist_clusters, imputation, ingest, song_tiers
from tessitura.sources import tables
from tessitura.sources import deliveries as dl


def by_id(df, key="track_id"):
    return {r[key]: r for r in df.collect()}


def test_history_equals_versions_replayed_by_hand(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = defaultdict(list)
        for r in ingest.song_history(spark, folder).orderBy("track_id", "version").collect():
            got[r["track_id"]].append(r)
        lines = dl.parse_lines(tables.song_deliveries(spark, folder), dl.SONG_KIND, keep=dl.DELIVERY_ORDER).collect()
        want = {r["track_id"]: {None: tuple(r)} for r in ingest.clean_songs(spark, folder).collect()}
        for r in sorted(lines, key=lambda r: (r["batch_id"], r["line_no"])):
            if r["track_id"]:
                song = tuple(r[c] for c in tables.SONG_COLUMN_NAMES)
                want.setdefault(r["track_id"], {})[r["produced_at"]] = song
        assert set(got) == set(want)
        for track, versions in want.items():
            kept = []
            for at in sorted(versions, key=lambda t: (t is not None, t)):
                if not kept or kept[-1][1] != versions[at]:
                    kept.append((at, versions[at]))
            rows = got[track]
            assert [(r["valid_from"], tuple(r[c] for c in tables.SONG_COLUMN_NAMES)) for r in rows] == kept
            assert [r["version"] for r in rows] == list(range(1, len(kept) + 1))
            assert [r["valid_to"] for r in rows] == [at for at, _ in kept[1:]] + [None]
        current = {tuple(r) for r in ingest.upsert_song_deliveries(spark, folder).collect()}
        assert {tuple(r[c] for c in tables.SONG_COLUMN_NAMES) for rows in got.values() for r in rows[-1:]} == current


def test_one_track_of_each_song_is_kept(spark, odd_dir, scratch):
    got = by_id(ingest.song_dedup_run(spark, odd_dir, f"{scratch}/out"))
    groups = defaultdict(list)
    for r in ingest.upsert_song_deliveries(spark, odd_dir).collect():
        title = " ".join(part for part in r["title"].lower().split(" ") if part)
        groups[(r["artist_id"], title) if title else r["track_id"]].append((-r["song_hotness"], r["track_id"]))
    assert sum(map(len, groups.values())) == len(got)
    for tracks in groups.values():
        least, best = min(t for _, t in tracks), min(tracks)[1]
        assert all(tuple(got[t]) == (t, least, len(tracks), t == best) for _, t in tracks)
    written = tables.songs(spark, f"{scratch}/out")
    assert {r["track_id"] for r in written.collect()} == {t for t, r in got.items() if r["kept"]}


def test_missing_hotness_is_the_least_squares_prediction(spark, small_dir):
    got = by_id(imputation.hotness_imputation_run(spark, small_dir))
    songs = by_id(tables.songs(spark, small_dir))
    ids = sorted(songs)
    finite = lambda v: v is not None and np.isfinite(v)
    x = np.array([[1.0, *(songs[t][p] if finite(songs[t][p]) else 0.0 for p in imputation.PREDICTORS)] for t in ids])
    known = np.array([finite(songs[t]["song_hotness"]) for t in ids])
    y = np.array([songs[t]["song_hotness"] if k else 0.0 for t, k in zip(ids, known)])
    weights = np.linalg.lstsq(x[known], y[known], rcond=None)[0]
    assert [got[t]["predicted"] for t in ids] == (~known).tolist()
    assert np.allclose([got[t]["hotness"] for t in ids], np.where(known, y, x @ weights), atol=1e-9)
    ranges = defaultdict(list)
    for r in got.values():
        ranges[r["tier"]].append(r["hotness"])
    assert max(ranges["Cool"]) < min(ranges["Mild"]) and max(ranges["Mild"]) < min(ranges["Hot"])


def test_known_hotness_gives_the_hotness_tiers(spark, small_dir, scratch):
    songs = tables.songs(spark, small_dir).na.fill(0.0, ["song_hotness"]).replace(float("nan"), 0.0, ["song_hotness"])
    songs.write.parquet(tables.table_path(scratch + "/in", "song_info"))
    got = imputation.hotness_imputation_run(spark, scratch + "/in").where("not predicted").drop("predicted")
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in song_tiers.hotness_tiers(spark, small_dir).collect()}


def expected_influence(edges):
    nodes = sorted({n for e in edges for n in e})
    place = {n: i for i, n in enumerate(nodes)}
    passed = np.zeros((len(nodes), len(nodes)))
    for a, b in {e for e in edges if e[0] != e[1]}:
        passed[place[b], place[a]] = 1
    named_by, names = passed.sum(axis=1), passed.sum(axis=0)
    passed = np.where(names > 0, passed / np.maximum(names, 1), 1 / len(nodes))
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed, np.full(len(nodes), 0.15 / len(nodes)))
    return {n: (named_by[i], exact[i]) for n, i in place.items()}


def test_influence_solves_its_equations(spark, small_dir):
    ring = [("a", "b"), ("b", "a"), ("b", "a"), ("c", "c"), ("d", "a"), ("b", "e")]
    stored = [tuple(r) for r in tables.similar_artists(spark, small_dir).collect()]
    tests = [(ring, influence(spark.createDataFrame(ring, "s string, t string"), "s", "t"), "node")]
    tests.append((stored, artist_clusters.artist_influence(spark, small_dir), "artist_id"))
    for edges, scores, key in tests:
        got, want = by_id(scores, key), expected_influence(edges)
        assert set(got) == set(want)
        for node, (named_by, exact) in want.items():
            assert got[node]["n_named_by"] == named_by
            assert abs(got[node]["influence"] - exact) < 1e-4 * exact
    assert influence(spark.createDataFrame([], "s string, t string"), "s", "t").count() == 0


def test_influence_passes_move_no_ids(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("tessitura.operators.influence.materialize", lambda df: stored.append(df.checkpoint()) or stored[-1])
    ring = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")], "s string, t string")
    assert {r["node"] for r in influence(ring, "s", "t").collect()} == set("abcd")
    assert stored and not [df.dtypes for df in stored if "string" in dict(df.dtypes).values()]
