"""Artist analyses: popularity ranking, tag sets and clustering artists by shared tags.

The artist job ranks artists by songs x similar artists x mean familiarity,
seeds one centroid per trendsetter (the 30 most popular artists that have
tags) and runs ten passes of tag-overlap k-means over every tagged artist.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.operators import artists as ar
from tessitura.operators import termsets as ts
from tessitura.operators.graph_clusters import cluster_graph
from tessitura.operators.influence import influence
from tessitura.operators.numbering import numbered_edges, numbered_nodes
from tessitura.session import scratch_path
from tessitura.sources import tables
from tessitura.sources.text_files import read_term_centroids, write_term_centroids

N_TRENDSETTERS = 30
MAX_ITER = 10

CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("terms", T.ArrayType(T.StringType(), False), False),
        T.StructField("n_members", T.LongType(), False),
    ]
)


def songs_per_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tracks per artist."""
    return ar.songs_per_artist(tables.songs(spark, base_dir))


def similar_per_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-degree of each artist in the similarity list (repeats and self-loops count)."""
    return ar.similar_per_artist(tables.similar_artists(spark, base_dir))


def mean_familiarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean artist familiarity over each artist's distinct tracks, missing as 0."""
    return ar.mean_familiarity(tables.songs(spark, base_dir))


def artist_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Popularity = distinct tracks x out-degree x mean familiarity."""
    return ar.artist_popularity(tables.songs(spark, base_dir), tables.similar_artists(spark, base_dir))


def trendsetters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 most popular artists, rank 1 first."""
    return ar.trendsetters(artist_popularity(spark, base_dir), N_TRENDSETTERS)


def artist_term_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each artist's sorted set of distinct tags."""
    return ts.artist_term_sets(tables.artist_terms(spark, base_dir))


def seed_term_centroids(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Starting centroids: trendsetters' tag sets numbered by rank; also written as text lines."""
    seeds = ts.seed_term_centroids(trendsetters(spark, base_dir), artist_term_sets(spark, base_dir))
    write_term_centroids(seeds, out_dir or scratch_path(spark, "initial-centroids"))
    return seeds


@dataclass
class ArtistClustering:
    """Everything the artist job computes, for the reports built on it."""

    spark: SparkSession
    term_sets: DataFrame
    seeds: list[list[str]]
    seed_artists: list[str]
    result: ts.TermKMeansResult

    def final_centroids(self) -> DataFrame:
        rows = [(j, c, n) for j, (c, n) in enumerate(zip(self.result.final, self.result.sizes))]
        return self.spark.createDataFrame(rows, CENTROID_SCHEMA)

    def initial_centroids(self) -> DataFrame:
        rows = [(j, c, 0) for j, c in enumerate(self.seeds)]
        return self.spark.createDataFrame(rows, CENTROID_SCHEMA).drop("n_members")

    def membership(self) -> DataFrame:
        """Each tagged artist's cluster in the last assignment and tags shared with it."""
        return ts.assign_by_overlap(self.term_sets, self.result.used_last).drop("terms")


def cluster_artists(spark: SparkSession, base_dir: str, rule: str = "first_member", max_iter: int = MAX_ITER) -> ArtistClustering:
    term_sets = artist_term_sets(spark, base_dir)
    seeds_df = ts.seed_term_centroids(trendsetters(spark, base_dir), term_sets)
    seed_rows = seeds_df.orderBy("cluster_id").collect()  # at most N_TRENDSETTERS rows
    seeds = [list(r["terms"]) for r in seed_rows]
    result = ts.term_kmeans(term_sets, seeds, max_iter, rule)
    return ArtistClustering(spark, term_sets, seeds, [r["artist_id"] for r in seed_rows], result)


def _seed_table(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[list[str]]]:
    term_sets = artist_term_sets(spark, base_dir)
    seeds_df = ts.seed_term_centroids(trendsetters(spark, base_dir), term_sets)
    seeds = [list(r["terms"]) for r in seeds_df.orderBy("cluster_id").collect()]
    return term_sets, seeds


def term_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared tags between every tagged artist and every seed centroid."""
    term_sets, seeds = _seed_table(spark, base_dir)
    return ts.term_overlap(term_sets, seeds)


def assign_by_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tagged artist at the seed centroid sharing most tags (ties to the lowest id)."""
    term_sets, seeds = _seed_table(spark, base_dir)
    return ts.assign_by_overlap(term_sets, seeds).drop("terms")


def update_term_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids after the first update (first-member rule) with member counts."""
    term_sets, seeds = _seed_table(spark, base_dir)
    new, sizes = ts.update_term_centroids(ts.assign_by_overlap(term_sets, seeds), seeds)
    rows = [(j, c, n) for j, (c, n) in enumerate(zip(new, sizes))]
    return spark.createDataFrame(rows, CENTROID_SCHEMA).select("cluster_id", "n_members", "terms")


def _centroid_report(c: ArtistClustering) -> DataFrame:
    return c.final_centroids().select(
        "cluster_id", "terms", F.size("terms").cast("int").alias("n_terms"), "n_members"
    )


def term_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final tag centroids after ten passes (first-member rule)."""
    return _centroid_report(cluster_artists(spark, base_dir))


def term_kmeans_intersect_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final tag centroids after ten passes where a centroid becomes its members' common tags."""
    return _centroid_report(cluster_artists(spark, base_dir, rule="intersect_all"))


def artist_cluster_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tagged artist's final cluster and the tags it shares with that centroid."""
    return cluster_artists(spark, base_dir).membership()


def artist_similarity_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist with a similarity list: artists within two hops of it, and those in its tag cluster.

    Repeated edges are dropped before the second hop, so a popular artist adds at most its own
    list to each artist that names it.  Hops know the artists by number and whether both ends
    share a cluster, so that each artist reached is moved once, as two numbers and a mark.
    """
    similar = tables.similar_artists(spark, base_dir)
    numbers = numbered_nodes(similar, "artist_id", "similar_artist_id")
    cluster = artist_cluster_membership(spark, base_dir).select(F.col("artist_id").alias("node"), "cluster_id")
    edges = numbered_edges(similar, "artist_id", "similar_artist_id", numbers.join(cluster, "node", "left"))
    first = edges.select(
        F.col("source_number").alias("artist"), F.col("source_cluster_id").alias("own"), F.col("target_number").alias("reached"), F.col("target_cluster_id").alias("other")
    )
    onward = edges.select(F.col("source_number").alias("reached"), F.col("target_number").alias("next"), F.col("target_cluster_id").alias("other"))
    second = first.drop("other").join(onward, "reached").select("artist", "own", F.col("next").alias("reached"), "other")
    same = F.coalesce(F.col("own") == F.col("other"), F.lit(False)).alias("same")
    pairs = first.union(second).select("artist", "reached", same).repartition("artist").distinct()
    # An artist that names only itself reaches nobody but keeps its row.
    others = F.col("artist") != F.col("reached")
    counts = pairs.groupBy("artist").agg(F.count_if(others).alias("n_reached"), F.count_if(others & F.col("same")).alias("n_same_cluster"))
    return counts.join(numbers, F.col("artist") == F.col("number")).select(F.col("node").alias("artist_id"), "n_reached", "n_same_cluster")


def centroid_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the final centroids' tags."""
    return ts.centroid_word_counts(cluster_artists(spark, base_dir).final_centroids())


def distinctive_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word, the centroid where it is most over-represented."""
    return ts.distinctive_words(cluster_artists(spark, base_dir).final_centroids())


def export_term_centroids(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write final centroids as '<id>,<tags joined by tab>' lines and read them back."""
    path = out_dir or scratch_path(spark, "final-centroids")
    write_term_centroids(cluster_artists(spark, base_dir).final_centroids(), path)
    return read_term_centroids(spark, path)


def commonality_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undirected similar-artist graph weighted by shared tags."""
    return ts.commonality_edges(tables.similar_artists(spark, base_dir), tables.artist_terms(spark, base_dir))


def commonality_graph_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """All similar artists clustered by path length in the commonality graph, from the trendsetters on."""
    edges = commonality_edges(spark, base_dir).select(F.col("artist_a").alias("a"), F.col("artist_b").alias("b"), "weight")
    centres = [r["artist_id"] for r in trendsetters(spark, base_dir).orderBy("rank").collect()]  # N_TRENDSETTERS rows
    return cluster_graph(edges, centres, MAX_ITER).withColumnRenamed("node", "artist_id")


def artist_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists scored by who names them as similar, more so if those are influential themselves."""
    scores = influence(tables.similar_artists(spark, base_dir), "artist_id", "similar_artist_id")
    return scores.withColumnRenamed("node", "artist_id")


def artist_cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per final tag cluster: artists, their distinct tracks, mean familiarity and popularity."""
    songs = tables.songs(spark, base_dir)
    members = cluster_artists(spark, base_dir).membership().select("artist_id", "cluster_id")
    stats = ar.artist_track_stats(songs).select("artist_id", "n_tracks", "sum_familiarity")
    pop = ar.artist_popularity(songs, tables.similar_artists(spark, base_dir)).select("artist_id", "popularity")
    joined = members.join(stats, "artist_id", "left").join(pop, "artist_id", "left")
    agg = joined.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_artists"),
        F.coalesce(F.sum("n_tracks"), F.lit(0)).cast("long").alias("n_tracks"),
        F.sum("sum_familiarity").alias("sum_fam"),
        F.avg("popularity").alias("mean_popularity"),
    )
    return agg.select(
        "cluster_id",
        "n_artists",
        "n_tracks",
        F.when(F.col("n_tracks") > 0, F.col("sum_fam") / F.col("n_tracks")).alias("mean_familiarity"),
        "mean_popularity",
    )


def term_document_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists per tag and the tag's mean weight (null and NaN weights skipped)."""
    terms = tables.artist_terms(spark, base_dir).where(F.col("term").isNotNull())
    w = F.col("term_weight").cast("double")
    return terms.groupBy("term").agg(
        F.countDistinct("artist_id").alias("n_artists"),
        F.avg(F.when(~F.isnan(w), w)).alias("mean_weight"),
    )


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist references in tags and similarity edges that name no artist with a song.

    References are counted per id first, so the anti-join sees one row per id
    and popular targets cannot skew it.
    """
    known = tables.songs(spark, base_dir).select("artist_id").distinct()
    sources = [
        ("artist_terms", "artist_id", tables.artist_terms(spark, base_dir)),
        ("similar_artists", "artist_id", tables.similar_artists(spark, base_dir)),
        ("similar_artists", "similar_artist_id", tables.similar_artists(spark, base_dir)),
    ]
    out = None
    for source, column, df in sources:
        refs = df.groupBy(F.col(column).alias("artist_id")).agg(F.count(F.lit(1)).alias("c"))
        orphans = refs.join(known, "artist_id", "left_anti").agg(
            F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_ids")
        )
        part = orphans.select(F.lit(source).alias("source"), F.lit(column).alias("column"), "n_rows", "n_ids")
        out = part if out is None else out.unionByName(part)
    return out


def artist_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists whose tracks carry more than one distinct name, and whether case and spacing explain it."""
    names = (
        tables.songs(spark, base_dir)
        .select("artist_id", F.coalesce("artist_name", F.lit("")).alias("name"))
        .distinct()
    )
    folded = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    return (
        names.groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_names"),
            F.countDistinct(folded).cast("int").alias("n_folded"),
            F.sort_array(F.collect_list("name")).alias("names"),
        )
        .where(F.col("n_names") > 1)
    )


def artist_clustering_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole artist job: rank, seed, cluster and write initial and final centroid files."""
    root = out_dir or scratch_path(spark, "artist-run")
    c = cluster_artists(spark, base_dir)
    write_term_centroids(c.initial_centroids(), f"{root}/initcentroids")
    write_term_centroids(c.final_centroids(), f"{root}/endcentroids")
    return _centroid_report(c)
