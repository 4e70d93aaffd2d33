"""Song tier analyses: k-means tiers of the song measures and their profiles.

Each tier job clusters one measure into three tiers with 1-D k-means from
(max, min, mean) seeds for ten assignments, then names the tiers by ascending
member mean.  Jobs that need several measures fit them together: one value
histogram holds every measure, and every k-means pass is one Spark job for all
of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessitura.functions.nearest import nearest_1d, nearest_by_run_lookup
from tessitura.operators import kmeans as km
from tessitura.operators.points import TIER_MEASURES, song_points
from tessitura.operators.profile import approx_quantiles, cluster_stats, dispersion, weighted_profile
from tessitura.operators.tiers import tier_column, tier_column_by_run, tier_names
from tessitura.session import ensure_checkpoint_dir, materialize, scratch_path
from tessitura.sources import tables
from tessitura.sources.text_files import read_assignments, write_assignments


@dataclass(frozen=True)
class TierJob:
    name: str
    measure: str
    names: tuple[str, str, str]


# The four tier jobs: job name, clustered song column, tier names from low to high.
LOUDNESS = TierJob("loudness", "loudness", ("Quiet", "Medium", "Loud"))
LENGTH = TierJob("length", "duration", ("Short", "Medium", "Long"))
TEMPO = TierJob("tempo", "tempo", ("Slow", "Medium", "Fast"))
HOTNESS = TierJob("hotness", "song_hotness", ("Cool", "Mild", "Hot"))
TIER_JOBS = (LOUDNESS, LENGTH, TEMPO, HOTNESS)

# Seeds of the two-dimensional hotness clustering: clusters 0, 1, 2.
COMBINED_SEEDS = ((0.0, 0.0), (0.5, 0.5), (1.0, 1.0))
COMBINED_NAMES = ("Cool", "Mild", "Hot")
RANDOM_SEED = 42
MAX_ITER = 10


@dataclass
class TierModel:
    """Fitted tier jobs: centroids of the last assignment and tier names per job."""

    jobs: tuple[TierJob, ...]
    hist: DataFrame
    result: km.LloydResult

    @property
    def centroids(self) -> dict[str, list[float]]:
        return self.result.centroids

    @property
    def tiers(self) -> dict[str, list[str | None]]:
        return {j.name: tier_names(self.result.member_means[j.name], j.names) for j in self.jobs}

    def labelled_histogram(self) -> DataFrame:
        """The value histogram with the last assignment: run, x, n, cluster_id, tier."""
        cid = nearest_by_run_lookup(F.col(km.RUN), F.col(km.X), self.centroids)
        return self.hist.withColumn(km.CLUSTER, cid).withColumn(
            "tier", tier_column_by_run(F.col(km.RUN), F.col(km.CLUSTER), self.tiers)
        )

    def label(self, points: DataFrame, job: TierJob, prefix: str = "") -> DataFrame:
        """Add ``<prefix>cluster_id`` and ``<prefix>tier`` for one job (narrow projection)."""
        cid = nearest_1d(F.col(job.measure), self.centroids[job.name])
        return points.withColumn(f"{prefix}cluster_id", cid).withColumn(
            f"{prefix}tier", tier_column(F.col(f"{prefix}cluster_id"), self.tiers[job.name])
        )


def fit_tier_models(
    points: DataFrame,
    jobs: Sequence[TierJob] = TIER_JOBS,
    max_iter: int = MAX_ITER,
    seeds: dict[str, list[float]] | None = None,
) -> TierModel:
    """Fit several tier jobs at once on a shared, checkpointed value histogram."""
    ensure_checkpoint_dir(points.sparkSession)
    hist = km.value_histogram(points, [j.measure for j in jobs], [j.name for j in jobs]).checkpoint()
    start = seeds if seeds is not None else km.max_min_mean_seeds(hist)
    return TierModel(tuple(jobs), hist, km.lloyd_1d(hist, start, max_iter))


def _points(spark: SparkSession, base_dir: str, jobs: Sequence[TierJob], extra: Sequence[str] = ()) -> DataFrame:
    return song_points(tables.songs(spark, base_dir), [j.measure for j in jobs], extra)


def tier_assignments(spark: SparkSession, base_dir: str, job: TierJob) -> DataFrame:
    """One row per track: track_id, x, cluster_id, tier for one tier job."""
    points = _points(spark, base_dir, [job])
    model = fit_tier_models(points, [job])
    return model.label(points, job).select("track_id", F.col(job.measure).alias("x"), "cluster_id", "tier")


def loudness_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quiet, Medium and Loud songs by three-cluster k-means on loudness."""
    return tier_assignments(spark, base_dir, LOUDNESS)


def length_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short, Medium and Long songs by three-cluster k-means on duration."""
    return tier_assignments(spark, base_dir, LENGTH)


def tempo_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slow, Medium and Fast songs by three-cluster k-means on tempo."""
    return tier_assignments(spark, base_dir, TEMPO)


def hotness_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cool, Mild and Hot songs by three-cluster k-means on song hotness."""
    return tier_assignments(spark, base_dir, HOTNESS)


def _job_name_col() -> F.Column:
    return F.col(km.RUN).alias("job")


def tier_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, mean, spread and range of the clustered measure in every tier of the four jobs."""
    model = fit_tier_models(_points(spark, base_dir, TIER_JOBS))
    prof = weighted_profile(model.labelled_histogram(), [km.RUN, "tier", km.CLUSTER])
    return prof.select(
        _job_name_col(), "tier", "cluster_id", "n", "mean_x", "sd_x", "min_x", "max_x"
    )


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs per cluster id 0-2 of each tier job, empty clusters included with n = 0."""
    model = fit_tier_models(_points(spark, base_dir, TIER_JOBS))
    labelled = model.labelled_histogram()
    sizes = labelled.groupBy(km.RUN, km.CLUSTER).agg(F.sum(km.N).alias("n"))
    every = model.hist.select(km.RUN).distinct().select(km.RUN, F.explode(F.sequence(F.lit(0), F.lit(2))).alias(km.CLUSTER))
    return every.join(sizes, [km.RUN, km.CLUSTER], "left").select(
        _job_name_col(), F.col(km.CLUSTER).cast("int").alias("cluster_id"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def tier_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-tier and total sum of squares per tier job, as a fit measure."""
    model = fit_tier_models(_points(spark, base_dir, TIER_JOBS))
    return dispersion(model.labelled_histogram()).select(_job_name_col(), "within_ss", "total_ss", "ratio")


def measure_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The (max, min, mean) starting centroids of each song measure."""
    points = song_points(tables.songs(spark, base_dir), TIER_MEASURES)
    hist = km.value_histogram(points, TIER_MEASURES)
    stats = hist.groupBy(km.RUN).agg(
        F.max(km.X).alias("c0"), F.min(km.X).alias("c1"), (F.sum(F.col(km.X) * F.col(km.N)) / F.sum(km.N)).alias("c2")
    )
    return stats.select(
        F.col(km.RUN).alias("measure"),
        F.inline(F.array(*[F.struct(F.lit(j).alias("cluster_id"), F.col(f"c{j}").alias("centroid")) for j in range(3)])),
    )


def kmeans_one_pass(spark: SparkSession, base_dir: str) -> DataFrame:
    """One assign-and-update pass from the (max, min, mean) seeds, per measure."""
    ensure_checkpoint_dir(spark)
    points = song_points(tables.songs(spark, base_dir), TIER_MEASURES)
    hist = km.value_histogram(points, TIER_MEASURES).checkpoint()
    seeds = km.max_min_mean_seeds(hist)
    labelled = hist.withColumn(km.CLUSTER, nearest_by_run_lookup(F.col(km.RUN), F.col(km.X), seeds))
    sums = labelled.groupBy(km.RUN, km.CLUSTER).agg(F.sum(km.N).alias("n"), F.sum(F.col(km.X) * F.col(km.N)).alias("t"))
    every = hist.select(km.RUN).distinct().select(km.RUN, F.explode(F.sequence(F.lit(0), F.lit(2))).alias(km.CLUSTER))
    return every.join(sums, [km.RUN, km.CLUSTER], "left").select(
        F.col(km.RUN).alias("measure"),
        F.col(km.CLUSTER).cast("int").alias("cluster_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("t") / F.col("n"), F.lit(0.0)).alias("centroid"),
    )


def kmeans_until_stable(spark: SparkSession, base_dir: str, max_iter: int = 100) -> DataFrame:
    """Loudness k-means from (max, min, mean) seeds until no point changes cluster."""
    ensure_checkpoint_dir(spark)
    points = _points(spark, base_dir, [LOUDNESS])
    hist = km.value_histogram(points, [LOUDNESS.measure], [LOUDNESS.name]).checkpoint()
    res = km.lloyd_1d(hist, km.max_min_mean_seeds(hist), max_iter, stop_when_stable=True)
    cs = res.centroids[LOUDNESS.name]
    labelled = hist.withColumn(km.CLUSTER, nearest_1d(F.col(km.X), cs))
    sizes = labelled.groupBy(km.CLUSTER).agg(F.sum(km.N).alias("n"))
    every = hist.select(F.explode(F.sequence(F.lit(0), F.lit(len(cs) - 1))).alias(km.CLUSTER)).distinct()
    return every.join(sizes, km.CLUSTER, "left").select(
        F.col(km.CLUSTER).cast("int").alias("cluster_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.element_at(F.array(*[F.lit(float(c)) for c in cs]), F.col(km.CLUSTER) + 1).alias("centroid"),
        F.lit(res.passes[LOUDNESS.name]).cast("int").alias("passes"),
    )


def kmeans_k_sweep(spark: SparkSession, base_dir: str, k_values: Sequence[int] = tuple(range(2, 11))) -> DataFrame:
    """Within-cluster dispersion of 1-D k-means per measure for k = 2..10.

    Seeds are k evenly spaced points over each measure's range.  All 36 runs
    share one histogram, so each of the ten passes is a single Spark job.
    """
    ensure_checkpoint_dir(spark)
    points = song_points(tables.songs(spark, base_dir), TIER_MEASURES)
    base = km.value_histogram(points, TIER_MEASURES).checkpoint()
    seeds = km.range_seeds(base, k_values)
    hist = materialize(base.select(km.RUN, F.explode(F.array(*[F.lit(str(k)) for k in k_values])).alias("k"), km.X, km.N).select(
        F.concat_ws("|", km.RUN, "k").alias(km.RUN), km.X, km.N
    ))
    res = km.lloyd_1d(hist, seeds, MAX_ITER)
    labelled = materialize(hist.withColumn(km.CLUSTER, nearest_by_run_lookup(F.col(km.RUN), F.col(km.X), res.centroids)))
    disp = dispersion(labelled)
    nonempty = labelled.groupBy(km.RUN).agg(F.countDistinct(km.CLUSTER).alias("n_clusters"))
    return disp.join(nonempty, km.RUN).select(
        F.split(km.RUN, r"\|")[0].alias("measure"),
        F.split(km.RUN, r"\|")[1].cast("int").alias("k"),
        "n_clusters",
        "within_ss",
        "total_ss",
        "ratio",
    )


def tier_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs in each combination of loudness tier and tempo tier."""
    points = _points(spark, base_dir, [LOUDNESS, TEMPO])
    model = fit_tier_models(points, [LOUDNESS, TEMPO])
    labelled = model.label(model.label(points, LOUDNESS, "l_"), TEMPO, "t_")
    return labelled.groupBy(F.col("l_tier").alias("loudness_tier"), F.col("t_tier").alias("tempo_tier")).agg(
        F.count(F.lit(1)).alias("n")
    )


def artist_tier_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist, how its songs spread over the Cool, Mild and Hot hotness tiers."""
    points = _points(spark, base_dir, [HOTNESS], extra=["artist_id"])
    model = fit_tier_models(points, [HOTNESS])
    labelled = model.label(points, HOTNESS)
    cool, mild, hot = HOTNESS.names
    counts = labelled.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.count(F.when(F.col("tier") == cool, 1)).alias("n_cool"),
        F.count(F.when(F.col("tier") == mild, 1)).alias("n_mild"),
        F.count(F.when(F.col("tier") == hot, 1)).alias("n_hot"),
    )
    return counts.withColumn("hot_share", F.col("n_hot") / F.col("n_tracks"))


def year_loudness_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release year (0 = unknown), songs and share of songs in each loudness tier."""
    points = _points(spark, base_dir, [LOUDNESS], extra=["year"])
    model = fit_tier_models(points, [LOUDNESS])
    labelled = model.label(points, LOUDNESS).withColumn("year", F.coalesce(F.col("year"), F.lit(0)))
    counts = labelled.groupBy("year", "tier").agg(F.count(F.lit(1)).alias("n"))
    per_year = F.sum("n").over(Window.partitionBy("year"))
    return counts.select(F.col("year").cast("int"), "tier", "n", (F.col("n") / per_year).alias("share"))


def approx_measure_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of each song measure."""
    points = song_points(tables.songs(spark, base_dir), TIER_MEASURES)
    long = points.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in TIER_MEASURES]))
    )
    return approx_quantiles(long, ["measure"], "x", [i / 10 for i in range(1, 10)])


def _labelled_long(points: DataFrame, model: TierModel, extra: Sequence[str] = ()) -> DataFrame:
    parts = []
    for job in model.jobs:
        lab = model.label(points, job)
        parts.append(lab.select(F.lit(job.name).alias("job"), "tier", F.col(job.measure).alias("x"), *extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_tier_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and median of the measure within each tier of the four jobs."""
    points = _points(spark, base_dir, TIER_JOBS)
    model = fit_tier_models(points)
    return approx_quantiles(_labelled_long(points, model), ["job", "tier"], "x", [0.25, 0.5, 0.75])


def approx_artists_per_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct artists with songs in each tier of each job (HyperLogLog++)."""
    points = _points(spark, base_dir, TIER_JOBS, extra=["artist_id"])
    model = fit_tier_models(points)
    long = _labelled_long(points, model, extra=["artist_id"])
    return long.groupBy("job", "tier").agg(F.approx_count_distinct("artist_id", 0.01).alias("n_artists_approx"))


def export_assignments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each tier job's assignments as headerless 'cluster,value' text and read them back."""
    points = materialize(_points(spark, base_dir, TIER_JOBS))
    model = fit_tier_models(points)
    root = out_dir or scratch_path(spark, "assignments")
    back = None
    for job in TIER_JOBS:
        path = f"{root}/{job.name}"
        write_assignments(model.label(points, job), ["cluster_id", job.measure], path)
        part = read_assignments(spark, path, ["x"]).select(F.lit(job.name).alias("job"), "cluster_id", "x")
        back = part if back is None else back.unionByName(part)
    return back


def hotness_tiers_random(spark: SparkSession, base_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """Hotness tiers from three distinct hotness values drawn at random (seeded).

    Compared with the (max, min, mean) seeding it shows how much the tiers
    depend on where k-means starts.
    """
    points = _points(spark, base_dir, [HOTNESS])
    ensure_checkpoint_dir(spark)
    hist = km.value_histogram(points, [HOTNESS.measure], [HOTNESS.name]).checkpoint()
    seeds = {HOTNESS.name: km.random_value_seeds(hist, HOTNESS.name, 3, seed)}
    model = TierModel((HOTNESS,), hist, km.lloyd_1d(hist, seeds, MAX_ITER))
    return model.label(points, HOTNESS).select("track_id", F.col(HOTNESS.measure).alias("x"), "cluster_id", "tier")


def seed_sensitivity(spark: SparkSession, base_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """Songs per pair of hotness tiers under (max, min, mean) and random seeding."""
    points = _points(spark, base_dir, [HOTNESS])
    fixed = fit_tier_models(points, [HOTNESS])
    seeds = {HOTNESS.name: km.random_value_seeds(fixed.hist, HOTNESS.name, 3, seed)}
    rand = TierModel((HOTNESS,), fixed.hist, km.lloyd_1d(fixed.hist, seeds, MAX_ITER))
    both = rand.label(fixed.label(points, HOTNESS, "f_"), HOTNESS, "r_")
    return both.groupBy(F.col("f_tier").alias("tier_max_min_mean"), F.col("r_tier").alias("tier_random")).agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("changed", F.col("tier_max_min_mean") != F.col("tier_random"))


def _combined(points: DataFrame, seeds, max_iter: int = MAX_ITER) -> tuple[DataFrame, list[str | None]]:
    res = km.lloyd_2d(materialize(km.point_histogram_2d(points, "song_hotness", "artist_hotness")), seeds, max_iter)
    tiers = tier_names(res.member_means["xy"], COMBINED_NAMES)
    cs = res.centroids["xy"]
    lab = km.assign_euclidean(points, "song_hotness", "artist_hotness", cs)
    return lab.withColumn("tier", tier_column(F.col("cluster_id"), tiers)), tiers


def _combined_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return song_points(tables.songs(spark, base_dir), ["song_hotness", "artist_hotness"])


def all_tiers(points: DataFrame) -> DataFrame:
    """``points`` with ``<job>_cluster_id`` and ``<job>_tier`` of the four tier jobs and of ``combined``."""
    labelled, _ = _combined(points, COMBINED_SEEDS)
    labelled = labelled.withColumnsRenamed({"cluster_id": "combined_cluster_id", "tier": "combined_tier"})
    model = fit_tier_models(points)
    for job in TIER_JOBS:
        labelled = model.label(labelled, job, f"{job.name}_")
    return labelled


def combined_hotness_fixed_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """2-D k-means on (song hotness, artist hotness) from seeds (0,0), (0.5,0.5), (1,1)."""
    lab, _ = _combined(_combined_points(spark, base_dir), COMBINED_SEEDS)
    return lab.select("track_id", F.col("song_hotness").alias("x"), F.col("artist_hotness").alias("y"), "cluster_id", "tier")


def tier_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs per pair of tiers at the last two passes of each tier job: how settled the output is."""
    last = fit_tier_models(_points(spark, base_dir, TIER_JOBS))
    seeds = km.max_min_mean_seeds(last.hist)
    before = TierModel(last.jobs, last.hist, km.lloyd_1d(last.hist, seeds, MAX_ITER - 1))
    earlier = before.labelled_histogram().withColumnRenamed("tier", "tier_9").drop(km.CLUSTER)
    both = TierModel(last.jobs, earlier, last.result).labelled_histogram()
    single = both.groupBy(F.col(km.RUN).alias("job"), "tier_9", F.col("tier").alias("tier_10")).agg(
        F.sum(km.N).cast("long").alias("n")
    )
    points, _ = _combined(_combined_points(spark, base_dir), COMBINED_SEEDS, MAX_ITER - 1)
    points, _ = _combined(points.withColumnRenamed("tier", "tier_9").drop(km.CLUSTER), COMBINED_SEEDS)
    combined = points.groupBy(F.lit("combined").alias("job"), "tier_9", F.col("tier").alias("tier_10")).agg(
        F.count("*").alias("n")
    )
    return single.unionByName(combined)


def combined_hotness_tiers(spark: SparkSession, base_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """2-D hotness tiers from three seeds sampled per dimension (seeded)."""
    points = _combined_points(spark, base_dir)
    seeds = km.random_point_seeds_2d(points, "track_id", "song_hotness", "artist_hotness", 3, seed)
    lab, _ = _combined(points, seeds)
    return lab.select("track_id", F.col("song_hotness").alias("x"), F.col("artist_hotness").alias("y"), "cluster_id", "tier")


def combined_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, means and spreads of both dimensions in each 2-D hotness tier."""
    lab, _ = _combined(_combined_points(spark, base_dir), COMBINED_SEEDS)
    stats = cluster_stats(lab, ["song_hotness", "artist_hotness"], ["tier", "cluster_id"])
    return stats.select(
        "tier",
        "cluster_id",
        "n",
        F.col("mean_song_hotness").alias("mean_x"),
        F.col("sd_song_hotness").alias("sd_x"),
        F.col("mean_artist_hotness").alias("mean_y"),
        F.col("sd_artist_hotness").alias("sd_y"),
    )

