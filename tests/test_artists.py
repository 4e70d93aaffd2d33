"""Artist statistics, ranking and tag clustering on hand-sized inputs."""

from __future__ import annotations

import pytest

from tessitura.operators import artists as ar
from tessitura.operators import termsets as ts
from tessitura.sources.tables import SONG_SCHEMA


def song_rows(spark, rows):
    """rows: (track_id, artist_id, familiarity); every other column null."""
    full = []
    for track, artist, fam in rows:
        values = {n: None for n in SONG_SCHEMA.fieldNames()}
        values.update(track_id=track, artist_id=artist, artist_familiarity=fam)
        full.append(tuple(values[n] for n in SONG_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, SONG_SCHEMA)


def test_popularity_hand_case(spark):
    songs = song_rows(spark, [("t1", "A", 0.5), ("t2", "A", 1.0), ("t2", "A", 1.0), ("t3", "B", 0.5), ("t4", "C", 1.0)])
    edges = spark.createDataFrame([("A", "B"), ("A", "B"), ("A", "C"), ("B", "A")], "artist_id string, similar_artist_id string")
    pop = {r["artist_id"]: r for r in ar.artist_popularity(songs, edges).collect()}
    assert set(pop) == {"A", "B"}  # C has no outgoing edge
    assert pop["A"]["n_tracks"] == 2 and pop["A"]["n_similar"] == 3
    assert pop["A"]["popularity"] == pytest.approx(4.5)
    assert pop["B"]["popularity"] == pytest.approx(0.5)


def test_missing_familiarity_counts_as_zero(spark):
    songs = song_rows(spark, [("t1", "A", None), ("t2", "A", float("nan")), ("t3", "A", 0.9)])
    row = ar.mean_familiarity(songs).collect()[0]
    assert row["mean_familiarity"] == pytest.approx(0.3)


def test_trendsetters_break_ties_by_id(spark):
    pop = spark.createDataFrame([("B", 2.0), ("A", 2.0), ("C", 5.0), ("D", 1.0)], "artist_id string, popularity double")
    top = ar.trendsetters(pop, 3).collect()
    assert [(r["rank"], r["artist_id"]) for r in top] == [(1, "C"), (2, "A"), (3, "B")]


def term_frame(spark, sets):
    rows = [(a, t) for a, terms in sets.items() for t in terms]
    return spark.createDataFrame(rows, "artist_id string, term string")


SETS = {"A": ["jazz", "pop", "soul"], "B": ["doom", "metal"], "C": ["rock"], "D": ["folk"]}
SEEDS = [["pop", "rock", "soul"], ["metal", "punk", "rock"], ["opera"]]


def test_term_sets_are_distinct_sorted_and_exact(spark):
    # Repeats count once; case and trailing spaces make different tags; null tags are dropped.
    df = spark.createDataFrame(
        [("A", "rock"), ("A", "Rock"), ("A", "rock "), ("A", "rock"), ("A", None), ("B", None)],
        "artist_id string, term string",
    )
    rows = {r["artist_id"]: r for r in ts.artist_term_sets(df).collect()}
    assert list(rows) == ["A"]
    assert rows["A"]["terms"] == ["Rock", "rock", "rock "] and rows["A"]["n_terms"] == 3


def test_one_pass_first_member(spark):
    sets = ts.artist_term_sets(term_frame(spark, SETS))
    assigned = {r["artist_id"]: (r["cluster_id"], r["shared"]) for r in ts.assign_by_overlap(sets, SEEDS).collect()}
    assert assigned == {"A": (0, 2), "B": (1, 1), "C": (0, 1), "D": (0, 0)}
    new, sizes = ts.update_term_centroids(ts.assign_by_overlap(sets, SEEDS), SEEDS, "first_member")
    assert sizes == [3, 1, 0]
    assert new == [["pop", "soul"], ["doom", "metal"], ["opera"]]


def test_one_pass_intersect_all(spark):
    sets = ts.artist_term_sets(term_frame(spark, SETS))
    new, sizes = ts.update_term_centroids(ts.assign_by_overlap(sets, SEEDS), SEEDS, "intersect_all")
    assert new == [[], ["doom", "metal"], ["opera"]]


def test_term_overlap_counts_every_pair(spark):
    sets = ts.artist_term_sets(term_frame(spark, SETS))
    rows = {(r["artist_id"], r["cluster_id"]): r["shared"] for r in ts.term_overlap(sets, SEEDS).collect()}
    assert len(rows) == 12 and rows[("A", 0)] == 2 and rows[("C", 1)] == 1 and rows[("D", 2)] == 0


def test_term_kmeans_matches_a_python_loop(spark):
    import random

    rng = random.Random(5)
    vocab = [f"t{i}" for i in range(12)]
    sets = {f"a{i:02d}": rng.sample(vocab, rng.randint(1, 6)) for i in range(30)}
    seeds = [sorted(sets["a00"]), sorted(sets["a01"]), sorted(sets["a02"])]
    res = ts.term_kmeans(ts.artist_term_sets(term_frame(spark, sets)), seeds, max_iter=4)
    cents = [set(c) for c in seeds]
    for _ in range(4):
        members: dict[int, list[str]] = {j: [] for j in range(3)}
        for a in sorted(sets):
            best = max(range(3), key=lambda j: (len(set(sets[a]) & cents[j]), -j))
            members[best].append(a)
        new = []
        for j in range(3):
            if not members[j]:
                new.append(cents[j])
            elif len(members[j]) == 1:
                new.append(set(sets[members[j][0]]))
            else:
                new.append(cents[j] & set(sets[min(members[j])]))
        cents = new
    assert res.final == [sorted(c) for c in cents]


def test_commonality_edges(spark):
    sets = dict(SETS, E=["funk", "pop", "soul"])
    edges = spark.createDataFrame([("A", "B"), ("B", "A"), ("A", "A"), ("E", "A")], "artist_id string, similar_artist_id string")
    out = {(r["artist_a"], r["artist_b"]): r["weight"] for r in ts.commonality_edges(edges, term_frame(spark, sets)).collect()}
    assert out == {("A", "B"): 0, ("A", "E"): 2}


def test_word_counts_and_distinctive_words(spark):
    cents = spark.createDataFrame(
        [(0, ["Hard Rock", "rock", "pop"]), (1, ["Jazz", "soft rock", "ab"])], "cluster_id int, terms array<string>"
    )
    wc = {(r["cluster_id"], r["word"]): r["n"] for r in ts.centroid_word_counts(cents).collect()}
    assert wc == {(0, "hard"): 1, (0, "rock"): 2, (0, "pop"): 1, (1, "jazz"): 1, (1, "soft"): 1, (1, "rock"): 1}
    words = ts.distinctive_words(cents).collect()
    best = {r["word"]: (r["cluster_id"], r["excess"]) for r in words}
    assert best["rock"][0] == 0 and best["rock"][1] == pytest.approx(0.5 - (0.5 + 1 / 3) / 2)
    assert [r["excess"] for r in words] == sorted((r["excess"] for r in words), reverse=True)


def test_centroids_without_long_words_count_in_the_mean(spark):
    cents = spark.createDataFrame(
        [(0, ["rock"]), (1, ["jazz"]), (2, ["uk"]), (3, [])], "cluster_id int, terms array<string>"
    )
    assert [r["excess"] for r in ts.distinctive_words(cents).collect()] == pytest.approx([2 / 3, 2 / 3])


def test_edges_carry_tags_as_numbers(spark):
    terms = spark.createDataFrame([("a", "rock"), ("a", "pop"), ("a", "pop"), ("b", "pop"), ("b", None), ("c", None)], "artist_id string, term string")
    similar = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a"), ("b", "b")], "artist_id string, similar_artist_id string")
    sets = ts.numbered_term_sets(terms)
    assert sets.schema["terms"].dataType.elementType.simpleString() == "bigint"
    assert {r["artist_id"]: len(r["terms"]) for r in sets.collect()} == {"a": 2, "b": 1}
    assert {tuple(r) for r in ts.commonality_edges(similar, terms).collect()} == {("a", "b", 1), ("a", "c", 0)}
