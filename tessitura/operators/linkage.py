"""Single-linkage clustering of one measure without a distance matrix.

Single linkage cuts the minimum spanning tree, and in one dimension that tree
is the chain of sorted neighbours.  So with points sorted by (x, id):

* k clusters come from opening the k - 1 widest neighbour gaps;
* m merges close the m narrowest gaps, ordered by (width, left x, left id).

Equal values are adjacent with gaps of width 0, so the work runs on the
distinct values ``(x, n, min_id, max_id)``: an aggregation whose map-side
partial counts absorb hot values.  The points themselves are read once more,
to be labelled.  Gaps between neighbouring distinct values
come from a window over range partitions of the values; each bucket's first
value takes its predecessor from a small table of bucket maxima.  Only bounded
results (the k - 1 cuts, the widest closed gap) return to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessitura.session import materialize

RUN, X = "run", "x"
#: Rows that a selection may take to one task; longer ones sort in range partitions.
TAKEN_AT_ONCE = 10_000
#: Points of a cell that are paired with others in one block, until a cell has the most blocks.
PAIR_BLOCK = 2_500
#: Blocks of a cell, and so the most copies of a point that pairing sends out for a cell.
MOST_BLOCKS = 32


def distinct_values(points: DataFrame, id_col: str, x_col: str, run_col: str | None = None) -> DataFrame:
    """(run, x, n, min_id, max_id) per distinct value (run is constant when not given)."""
    run = F.col(run_col) if run_col else F.lit("")
    return points.groupBy(run.alias(RUN), F.col(x_col).cast("double").alias(X)).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(id_col).cast("string").alias("min_id"),
        F.max(id_col).cast("string").alias("max_id"),
    )


def range_buckets(values: DataFrame) -> DataFrame:
    """``values`` stored in range partitions, numbered by ``bucket``.

    The buckets are balanced for any values, and the plan doesn't grow with them.
    """
    return materialize(values.repartitionByRange(RUN, X, "min_id").withColumn("bucket", F.spark_partition_id()))


def with_previous(values: DataFrame) -> DataFrame:
    """``values`` in range partitions (``bucket``), each with the ``previous`` (x, id) of its run."""
    bucketed = values if "bucket" in values.columns else range_buckets(values)
    last = F.struct(F.col(X).alias("x"), F.col("max_id").alias("id"))
    inner = bucketed.withColumn("inner", F.lag(last).over(Window.partitionBy(RUN, "bucket").orderBy(X, "min_id")))
    # The last value of each bucket, handed to the next non-empty bucket: one row per bucket.
    lasts = bucketed.groupBy(RUN, "bucket").agg(F.max(last).alias("last"))
    handoff = lasts.select(
        RUN, "bucket", F.lag("last").over(Window.partitionBy(RUN).orderBy("bucket")).alias("handed")
    )
    joined = inner.join(F.broadcast(handoff), [RUN, "bucket"], "left")
    return joined.withColumn("previous", F.coalesce("inner", "handed")).drop("inner", "handed")


def neighbour_gaps(values: DataFrame) -> DataFrame:
    """Gaps between consecutive values of each run.

    Returns run, lower, upper, width, left_id (greatest id at ``lower``) and
    right_id (least id at ``upper``); one row per value but the least.  Equal
    values, where there are any, follow one another by id.
    """
    return (
        with_previous(values)
        .where(F.col("previous").isNotNull())
        .select(
            RUN,
            F.col("previous.x").alias("lower"),
            F.col(X).alias("upper"),
            (F.col(X) - F.col("previous.x")).alias("width"),
            F.col("previous.id").alias("left_id"),
            F.col("min_id").alias("right_id"),
        )
    )


def widest_gaps(gaps: DataFrame, n: int = 10) -> DataFrame:
    """The n widest gaps per run, rank 1 widest, ties by lower left value."""
    w = Window.partitionBy(RUN).orderBy(F.desc("width"), F.asc("lower"))
    return gaps.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def _cuts_for_k(points: DataFrame, id_col: str, x_col: str, gaps: DataFrame, k: int) -> list[tuple[float, str, str | None]]:
    """Positions (x, id) after which single linkage into k clusters cuts.

    A cut between equal values also has the id that follows it.  Gap order is (width, left x, left id); the last k - 1 gaps stay open.
    When there are fewer than k - 1 positive gaps, the remaining cuts fall on
    zero-width gaps between equal values, the highest (x, id) positions first.
    """
    if k <= 1:
        return []
    widest = gaps.orderBy(F.desc("width"), F.desc("lower")).limit(k - 1).collect()
    cuts = [(float(r["lower"]), r["left_id"], None) for r in widest]
    need = k - 1 - len(cuts)
    if need > 0:
        # Fewer than k values.  Every point but the greatest id of its value starts a zero-width gap.
        point = F.struct(F.col(x_col).cast("double").alias("x"), F.col(id_col).cast("string").alias("id"))
        rows = points.select(point.alias("p")).orderBy(F.desc("p")).limit(need + len(cuts) + 1).collect()
        highest = [r["p"] for r in rows]
        cuts += [(p["x"], p["id"], after["id"]) for after, p in zip(highest, highest[1:]) if p["x"] == after["x"]][:need]
    return cuts


def segment_column(x: Column, pid: Column, cuts: Sequence[tuple[float, str, str | None]]) -> Column:
    """Number of cut positions that lie before the point (x, id)."""
    seg = F.lit(0)
    me = F.struct(x.alias("x"), pid.alias("id"))
    for cx, cid, _ in cuts:
        seg = seg + F.when(me > F.struct(F.lit(cx).alias("x"), F.lit(cid).alias("id")), 1).otherwise(0)
    return seg


def single_linkage_k_sweep(points: DataFrame, id_col: str, x_col: str, k_values: Sequence[int]) -> DataFrame:
    """Single linkage into k clusters for each k: one row per (k, point), with ``cluster_id`` = least member id.

    Clusters are named from the distinct values, so that the points are read once for all k.
    """
    values = range_buckets(distinct_values(points, id_col, x_col))
    cuts = _cuts_for_k(points, id_col, x_col, neighbour_gaps(values), max(k_values))

    def segments(x: Column, pid: Column) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(k).alias("k"), segment_column(x, pid, cuts[: k - 1]).alias("_seg")) for k in k_values]))

    # The first id of each value, and the first after each cut between equal values.
    inside = [(x, after) for x, _, after in cuts if after is not None]
    first_ids = values.select(X, "min_id").union(points.sparkSession.createDataFrame(inside, f"{X} double, min_id string"))
    names = first_ids.select("min_id", segments(F.col(X), F.col("min_id"))).groupBy("k", "_seg").agg(F.min("min_id").alias("cluster_id"))
    labelled = points.select("*", segments(F.col(x_col).cast("double"), F.col(id_col).cast("string")))
    # One row per k and segment, so at most k rows for each k.
    return labelled.join(F.broadcast(names), ["k", "_seg"]).select(*points.columns, "k", "cluster_id")


def single_linkage_k(points: DataFrame, id_col: str, x_col: str, k: int = 3) -> DataFrame:
    """Single linkage into k clusters: adds ``cluster_id`` = least member id."""
    return single_linkage_k_sweep(points, id_col, x_col, [k]).drop("k")


def _nth_least(df: DataFrame, key: str, n: int):
    """The ``n``-th least value of ``key`` (from 1), which has that many rows."""
    if n <= TAKEN_AT_ONCE:
        return df.select(key).orderBy(key).limit(n).agg(F.max(key)).first()[0]
    sorted_parts = materialize(df.select(key).repartitionByRange(key).withColumn("part", F.spark_partition_id()))
    for part in sorted_parts.groupBy("part").count().orderBy("part").collect():  # one row per partition
        if n <= part["count"]:
            break
        n -= part["count"]
    rank = F.row_number().over(Window.partitionBy("part").orderBy(key))
    return sorted_parts.where(F.col("part") == part["part"]).withColumn("rank", rank).where(F.col("rank") == n).first()[key]


def _merge_copies(each: DataFrame, values: DataFrame, copies: dict[int, int], merges: int) -> DataFrame:
    """Labels when ``merges`` only joins equal values: the lowest values first, and of each its least ids.

    ``copies`` counts the points of each bucket of ``values`` beyond the first of their value.
    """
    for bucket in sorted(copies):
        if merges <= copies[bucket]:
            break
        merges -= copies[bucket]
    joined = F.sum(F.col("n") - 1).over(Window.partitionBy("bucket").orderBy(X))
    reached = values.where(F.col("bucket") == bucket).withColumn("joined", joined).where(F.col("joined") >= merges)
    last = reached.orderBy(X).first()
    left_over = last["joined"] - merges
    # The value at which the merges run out joins only its least ids.
    last_id = last["max_id"]
    if left_over:
        last_id = _nth_least(each.where(F.col(X) == last[X]), "id", last["n"] - left_over)
    names = values.where((F.col("n") > 1) & (F.col(X) <= last[X])).select(X, "min_id")
    merged = F.col("min_id").isNotNull() & ((F.col(X) < last[X]) | (F.col("id") <= last_id))
    return each.join(names, X, "left").withColumn("cluster_id", F.when(merged, F.col("min_id")).otherwise(F.col("id")))


def _merge_values(each: DataFrame, values: DataFrame, merges: int) -> DataFrame:
    """Labels once all equal values and the ``merges`` narrowest gaps between values are joined.

    Clusters are the runs of values between open gaps, numbered by a running count in each
    bucket plus the counts of those before it.
    """
    width = (F.col(X) - F.col("previous.x")).alias("width")
    gap = F.when(F.col("previous").isNotNull(), F.struct(width, "previous.x"))
    chain = with_previous(values).select("bucket", X, "min_id", gap.alias("gap"))
    opens = F.col("gap").isNotNull()
    if merges > 0:
        last = _nth_least(chain.where("gap is not null"), "gap", merges)
        opens = opens & (F.col("gap") > F.struct(F.lit(last["width"]).alias("width"), F.lit(last["x"]).alias("x")))
    chain = chain.withColumn("opens", opens.cast("bigint"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition.
    offsets = chain.groupBy("bucket").agg(F.sum("opens").alias("n")).select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    running = F.sum("opens").over(Window.partitionBy("bucket").orderBy(X))
    runs = chain.withColumn("running", running).join(F.broadcast(offsets), "bucket")
    runs = runs.select("min_id", X, (F.col("running") + F.col("offset")).alias("cluster"))
    names = runs.groupBy("cluster").agg(F.min("min_id").alias("cluster_id"))
    return each.join(runs.join(names, "cluster").select(X, "cluster_id"), X)


def single_linkage_merges(points: DataFrame, id_col: str, x_col: str, merges: int = 100) -> DataFrame:
    """Single linkage after exactly ``min(merges, n - 1)`` merges: ``(id, x, cluster_id)``.

    The closed gaps are the first in (width, left x, left id) order: those between equal values,
    then the narrowest between different ones.  Which is the last is found from the counts of
    distinct values.
    """
    each = points.select(F.col(x_col).cast("double").alias(X), F.col(id_col).cast("string").alias("id"))
    values = range_buckets(distinct_values(points, id_col, x_col))
    # One row per range partition.
    counts = values.groupBy("bucket").agg(F.sum(F.col("n") - 1).alias("copies"), F.count("*").alias("values")).collect()
    copies = {r["bucket"]: r["copies"] for r in counts}
    beyond = merges - sum(copies.values())
    if merges <= 0:
        labelled = each.withColumn("cluster_id", F.col("id"))
    elif beyond < 0:
        labelled = _merge_copies(each, values, copies, merges)
    else:
        labelled = _merge_values(each, values, min(beyond, sum(r["values"] for r in counts) - 1))
    return labelled.select(F.col("id").alias(id_col), F.col(X).alias(x_col), "cluster_id")


def pairwise_distances(points: DataFrame, id_col: str, x_col: str, max_distance: float) -> DataFrame:
    """Ordered pairs of distinct points whose values differ by at most ``max_distance``.

    Every point lives in one grid cell and visits the next one if its distance reaches there.  Two
    points meet in the cell of the upper one only.  Only points are shuffled, never pairs, and one
    shuffle serves both sides.  Points of a crowded cell are divided into blocks, and every two
    blocks meet apart, spread over many tasks.
    """
    if max_distance <= 0:
        raise ValueError("max_distance must be positive")
    width, reach = 4 * max_distance, 1.01 * max_distance  # a little further, against rounding
    x = F.col("x")
    # Points without an id are in no pair.
    base = points.select(F.col(id_col).alias("id"), F.col(x_col).cast("double").alias("x")).where("id is not null")
    cells = F.sequence(F.floor(x / width), F.floor((x + reach) / width))
    visits = base.select("id", "x", F.explode(cells).alias("cell"))

    # The number of blocks only spreads the work, so an estimate from a share of the ids will do.
    one_in = max(1, PAIR_BLOCK // 100)
    counted = visits.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).groupBy("cell").agg((one_in * F.count("*")).alias("n"))
    blocks = F.least(F.lit(MOST_BLOCKS), F.ceil(F.col("n") / PAIR_BLOCK)).cast("int")
    # Each row stands for over a million pairs in the result, so there are few.
    crowded = F.broadcast(counted.where(F.col("n") > PAIR_BLOCK).select("cell", blocks.alias("blocks")))

    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block")
    members = visits.join(crowded, "cell", "left").select("cell", "id", "x", own, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))

    def side(name: str) -> DataFrame:
        meeting = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
        return members.select("cell", *meeting, *(F.col(c).alias(f"{name}_{c}") for c in ("id", "x", "block")))

    met = side("l").join(side("r"), ["cell", "low", "high"])
    distance = F.abs(F.col("l_x") - F.col("r_x"))
    lives_here = (F.floor(F.col("l_x") / width) == F.col("cell")) | (F.floor(F.col("r_x") / width) == F.col("cell"))
    # Two points of the same block meet where it is alone.
    once = (F.col("low") == F.col("high")) | (F.col("l_block") != F.col("r_block"))
    pairs = met.where((distance <= max_distance) & (F.col("l_id") != F.col("r_id")) & lives_here & once)
    return pairs.select(F.col("l_id").alias("left_id"), F.col("r_id").alias("right_id"), distance.alias("distance"))


def closest_pair(points: DataFrame, id_col: str, x_col: str) -> DataFrame:
    """The pair (left_id < right_id) with the least distance, ties by left id then right id."""
    values = distinct_values(points, id_col, x_col)
    dup = values.where(F.col("n") >= 2).orderBy("min_id").limit(1).collect()
    if dup:
        v, a = float(dup[0][X]), dup[0]["min_id"]
        pair = (
            points.where((F.col(x_col).cast("double") == F.lit(v)) & (F.col(id_col).cast("string") > F.lit(a)))
            .agg(F.min(F.col(id_col).cast("string")).alias("b"))
            .select(F.lit(a).alias("left_id"), F.col("b").alias("right_id"), F.lit(0.0).alias("distance"))
        )
        return pair
    gaps = neighbour_gaps(values)
    return (
        gaps.select(
            F.least("left_id", "right_id").alias("left_id"),
            F.greatest("left_id", "right_id").alias("right_id"),
            F.col("width").alias("distance"),
        )
        .orderBy("distance", "left_id", "right_id")
        .limit(1)
    )


def linkage_merge_step(points: DataFrame, id_col: str, x_col: str) -> DataFrame:
    """Distances between neighbouring clusters after the closest pair of points has merged.

    Points are sorted by (x, id).  In one dimension the least distance from a cluster to
    any other is the one to a neighbour, so the n - 2 rows ``(left_id, right_id, distance)``
    hold all that the next merge of a full distance matrix needs.  The merged cluster is
    named ``a-b``; ties go to the lowest pair.
    """
    pid = F.col(id_col).cast("string")
    chain = materialize(
        neighbour_gaps(
            points.select(F.lit("").alias(RUN), F.col(x_col).cast("double").alias(X), pid.alias("min_id"), pid.alias("max_id"))
        )
    )
    closest = chain.orderBy("width", "lower", "left_id").limit(1).collect()
    if not closest:
        return chain.select("left_id", "right_id", F.col("width").alias("distance"))
    a, b = closest[0]["left_id"], closest[0]["right_id"]

    def name(column: str) -> Column:
        return F.when(F.col(column).isin(a, b), f"{a}-{b}").otherwise(F.col(column)).alias(column)

    rest = chain.where((F.col("left_id") != a) | (F.col("right_id") != b))
    return rest.select(name("left_id"), name("right_id"), F.col("width").alias("distance"))
