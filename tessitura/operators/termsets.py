"""Clustering artists by their sets of tags.

Centroids are tag sets; an artist joins the centroid with which it shares the
most distinct tags (ties, including sharing none, to the lowest cluster id).
The number of centroids is small (the trendsetters), so each pass compares
every artist with the centroids held as literal arrays: a narrow projection, no
join.  Per pass only one row per cluster comes back to Python.

Update rules for a cluster after an assignment:

* ``first_member``: no member keeps the centroid; one member gives that
  member's set; more give the old centroid intersected with the set of the
  member with the least artist_id.
* ``intersect_all``: no member keeps it; otherwise the tags every member has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessitura.session import materialize

RULES = ("first_member", "intersect_all")


def artist_term_sets(terms: DataFrame) -> DataFrame:
    """Per artist with a non-null tag: its distinct tags sorted (byte order) and their count."""
    return (
        terms.where(F.col("term").isNotNull())
        .groupBy("artist_id")
        .agg(F.sort_array(F.collect_set("term")).alias("terms"))
        .withColumn("n_terms", F.size("terms"))
    )


def seed_term_centroids(top: DataFrame, term_sets: DataFrame) -> DataFrame:
    """Trendsetters with tags, numbered 0, 1, ... by popularity rank; centroid = their tag set.

    ``top`` holds at most n rows (the ranking limit), so broadcasting it is safe.
    """
    joined = term_sets.join(F.broadcast(top.select("rank", "artist_id")), "artist_id")
    w = Window.orderBy("rank")
    return joined.select(
        (F.row_number().over(w) - 1).cast("int").alias("cluster_id"), "artist_id", "terms"
    )


def centroid_literal(centroids: Sequence[Sequence[str]]) -> Column:
    """All centroids as one array-of-arrays literal.

    Read through ``transform``, the literal stays out of generated code, so a
    pass with new centroids reuses the compiled stage of the previous one.
    """
    return F.array(*[F.array(*[F.lit(t) for t in c]).cast("array<string>") for c in centroids])


def _scores(terms: Column, centroids: Sequence[Sequence[str]]) -> Column:
    return F.transform(
        centroid_literal(centroids),
        lambda c, i: F.struct(F.size(F.array_intersect(terms, c)).alias("shared"), i.alias("cluster_id")),
    )


def term_overlap(term_sets: DataFrame, centroids: Sequence[Sequence[str]]) -> DataFrame:
    """One row per (artist, centroid): the number of shared distinct tags."""
    return term_sets.select("artist_id", F.inline(_scores(F.col("terms"), centroids))).select(
        "artist_id", F.col("cluster_id").cast("int"), F.col("shared").cast("int")
    )


def best_overlap(terms: Column, centroids: Sequence[Sequence[str]]) -> Column:
    """Struct (shared, neg_id) of the best centroid: most shared, then lowest id."""
    ranked = F.transform(
        _scores(terms, centroids),
        lambda s: F.struct(s.getField("shared").alias("shared"), (-s.getField("cluster_id")).alias("neg_id")),
    )
    return F.array_max(ranked)


def assign_by_overlap(term_sets: DataFrame, centroids: Sequence[Sequence[str]]) -> DataFrame:
    """artist_id, cluster_id, shared and terms: each artist at its best centroid."""
    best = best_overlap(F.col("terms"), centroids)
    return term_sets.select("artist_id", "terms", best.alias("b")).select(
        "artist_id",
        (-F.col("b.neg_id")).cast("int").alias("cluster_id"),
        F.col("b.shared").cast("int").alias("shared"),
        "terms",
    )


def update_term_centroids(
    assigned: DataFrame, centroids: Sequence[Sequence[str]], rule: str = "first_member"
) -> tuple[list[list[str]], list[int]]:
    """New centroids and member counts after one assignment (k rows collected)."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    k = len(centroids)
    stats = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("terms", "artist_id").alias("first_terms")
    )
    rows = {r["cluster_id"]: r for r in stats.collect()}
    sizes = [int(rows[j]["n"]) if j in rows else 0 for j in range(k)]
    if rule == "first_member":
        new = []
        for j in range(k):
            if sizes[j] == 0:
                new.append(sorted(centroids[j]))
            elif sizes[j] == 1:
                new.append(sorted(rows[j]["first_terms"]))
            else:
                new.append(sorted(set(centroids[j]) & set(rows[j]["first_terms"])))
        return new, sizes
    # Tags held by every member: count members per (cluster, tag) and keep full counts.
    sized = stats.select("cluster_id", F.col("n").alias("size"))
    common = (
        assigned.select("cluster_id", F.explode("terms").alias("term"))
        .groupBy("cluster_id", "term")
        .agg(F.count(F.lit(1)).alias("c"))
        .join(F.broadcast(sized), "cluster_id")
        .where(F.col("c") == F.col("size"))
        .groupBy("cluster_id")
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
        .collect()
    )
    found = {r["cluster_id"]: list(r["terms"]) for r in common}
    new = [sorted(centroids[j]) if sizes[j] == 0 else sorted(found.get(j, [])) for j in range(k)]
    return new, sizes


@dataclass
class TermKMeansResult:
    initial: list[list[str]]
    used_last: list[list[str]]  # centroids of the last assignment
    final: list[list[str]]  # centroids after the last update
    sizes: list[int]  # members in the last assignment
    passes: int


def term_kmeans(
    term_sets: DataFrame, seeds: Sequence[Sequence[str]], max_iter: int = 10, rule: str = "first_member"
) -> TermKMeansResult:
    """Alternate assignment and update ``max_iter`` times over persisted tag sets."""
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    centroids = [sorted(c) for c in seeds]
    if not centroids:
        raise ValueError("term k-means needs at least one seed centroid")
    cached = term_sets.select("artist_id", "terms").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        used = centroids
        sizes: list[int] = []
        for _ in range(max_iter):
            used = centroids
            assigned = assign_by_overlap(cached, used)
            centroids, sizes = update_term_centroids(assigned, used, rule)
            if centroids == used:
                # A fixed point: every later pass repeats this one.
                break
    finally:
        cached.unpersist()
    return TermKMeansResult([sorted(c) for c in seeds], used, centroids, sizes, max_iter)


def numbered_term_sets(terms: DataFrame) -> DataFrame:
    """``(artist_id, terms)`` with each artist's distinct tags as numbers, 8 bytes each however long the tag."""
    pairs = terms.where(F.col("term").isNotNull()).select("artist_id", "term").distinct()
    # Stored, so that a lost executor can't number the tags anew.
    dictionary = materialize(pairs.select("term").distinct().withColumn("number", F.monotonically_increasing_id()))
    return pairs.join(dictionary, "term").groupBy("artist_id").agg(F.collect_list("number").alias("terms"))


def commonality_edges(similar: DataFrame, terms: DataFrame) -> DataFrame:
    """Undirected similar-artist pairs (no self-loops), weighted by shared distinct tags.

    Pairs are de-duplicated before the joins; an artist without tags counts as
    the empty set.  Tags travel as numbers.  Edges crowd onto popular targets, which
    adaptive execution splits when it detects the skewed join partitions.
    """
    pairs = (
        similar.where(F.col("artist_id") != F.col("similar_artist_id"))
        .select(
            F.least("artist_id", "similar_artist_id").alias("artist_a"),
            F.greatest("artist_id", "similar_artist_id").alias("artist_b"),
        )
        .distinct()
    )
    sets = numbered_term_sets(terms)
    a = sets.select(F.col("artist_id").alias("artist_a"), F.col("terms").alias("terms_a"))
    b = sets.select(F.col("artist_id").alias("artist_b"), F.col("terms").alias("terms_b"))
    shared = F.size(F.array_intersect("terms_a", "terms_b"))
    return (
        pairs.join(a, "artist_a", "left")
        .join(b, "artist_b", "left")
        .select("artist_a", "artist_b", F.when(F.col("terms_a").isNull() | F.col("terms_b").isNull(), 0).otherwise(shared).alias("weight"))
    )


def centroid_word_counts(centroids: DataFrame) -> DataFrame:
    """Words of each centroid's tags: lower-cased, split on white space, 3+ characters."""
    words = centroids.select("cluster_id", F.explode("terms").alias("term")).select(
        "cluster_id", F.explode(F.split(F.lower("term"), r"\s+")).alias("word")
    )
    return (
        words.where(F.length("word") >= 3)
        .groupBy("cluster_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinctive_words(centroids: DataFrame, limit: int = 1000) -> DataFrame:
    """Per word, the centroid where its rate most exceeds its mean rate over all centroids.

    rate = count / the centroid's total words; the mean runs over every
    centroid with tags (absent words count as rate 0).  Ties go to the lower
    cluster id; rows come by excess descending, then word, at most ``limit``.
    """
    word_counts = centroid_word_counts(centroids)
    per_centroid = Window.partitionBy("cluster_id")
    rates = word_counts.withColumn("rate", F.col("n") / F.sum("n").over(per_centroid))
    mean_rate = rates.groupBy("word").agg(F.sum("rate").alias("total_rate"))
    # Centroids with tags, also those whose words are all too short to count.
    k = centroids.where(F.size("terms") > 0).count() or 1
    scored = rates.join(mean_rate, "word").withColumn("excess", F.col("rate") - F.col("total_rate") / F.lit(k))
    best = scored.groupBy("word").agg(F.max(F.struct("excess", (-F.col("cluster_id")).alias("neg_id"))).alias("b"))
    return (
        best.select("word", (-F.col("b.neg_id")).cast("int").alias("cluster_id"), F.col("b.excess").alias("excess"))
        .orderBy(F.desc("excess"), "word")
        .limit(limit)
    )
