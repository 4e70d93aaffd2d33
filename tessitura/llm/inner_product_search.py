"""Exact search for the vectors with the highest integer inner products, over impact-ordered postings.

Vectors are kept in shards.  Within a shard each component has its rows sorted by value, cut
into segments of nearly equal value.  The impact of a segment on a query is the size of the
products that it adds.  Segments are added up in bands of falling impact.  After each band,
a row can still gain at most the band's impact for every component not yet added; rows that
can't reach the best known scores are out.  Once few rows are left, these are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in one shard, about.
SHARD_ROWS = 65_536
#: Segments of one component in a shard.
SEGMENTS = 64
#: Each band of impacts reaches down to this share of the one before.
BAND = 0.6
#: Rows left of a shard when exact scores become cheaper than further bands.
FEW_ROWS = 0.2


def _integers(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of all vectors without null or non-finite components, and their positions.

    Shorter vectors are filled up with zeros, which add nothing to an inner product.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    flat = pc.fill_null(vectors.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), np.maximum(lengths, 0))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0), np.maximum(lengths, 0))
    matrix = np.zeros((len(lengths), max(0, lengths.max(initial=0))))
    matrix[row, place] = flat
    good = (lengths >= 0) & np.isfinite(matrix).all(axis=1)
    return np.floor(matrix[good] * scale).astype(np.int64), np.flatnonzero(good)


class Shard:
    """Rows of one shard with their postings by component and value."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        n = len(ids)
        self.order = np.argsort(rows, axis=0, kind="stable").T
        cuts = np.unique(np.linspace(0, n, SEGMENTS + 1).astype(np.int64))
        self.starts, self.ends = cuts[:-1], cuts[1:]
        ranked = np.take_along_axis(rows.T, self.order, axis=1)
        self.low, self.high = ranked[:, self.starts], ranked[:, self.ends - 1]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, scores)`` of the ``k`` best rows other than the query's own."""
        n, width = len(self.ids), len(query)
        # The most that a posting of each segment can add, and how far from zero it can be.
        ends = np.stack([query[:, None] * self.low, query[:, None] * self.high]).astype(np.float64)
        gain, impact = ends.max(axis=0), np.abs(ends).max(axis=0)
        other = self.ids != query_id
        top, added = np.zeros(n), np.zeros(n)
        done = np.zeros(gain.shape, dtype=bool)
        possible = np.flatnonzero(other)
        limit = impact.max(initial=0.0)
        while len(possible) > max(k, FEW_ROWS * n) and not done.all():
            limit = limit * BAND if limit >= 1 else -1.0
            band = (impact > limit) & ~done
            done |= band
            at = np.nonzero(band)
            if not len(at[0]):
                continue
            sizes = self.ends[at[1]] - self.starts[at[1]]
            rows = np.concatenate([self.order[c, self.starts[s] : self.ends[s]] for c, s in zip(*at)])
            top += np.bincount(rows, weights=np.repeat(gain[at], sizes), minlength=n)
            added += np.bincount(rows, minlength=n)
            # What is left of each row adds at most the limit for each component.
            most = top + (width - added) * max(limit, 0.0)
            likely = possible[np.argpartition(-most[possible], k - 1)[:k]]
            least = np.min(self.rows[likely] @ query)
            # A bound as high as the least score may belong to a tie; the margin covers rounding.
            possible = possible[most[possible] + 1e-12 * np.abs(most[possible]) + 1 >= least]
        scores = self.rows[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[best]], scores[best]


def _search(k: int, scale: int):
    """Search each shard of a partition, whose rows come before the queries sent to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, shard = None, [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy(zero_copy_only=False)
            asked = batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asked.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                if shards[start] != number:
                    number, held, shard = shards[start], [], None
                if not asked[start]:
                    held.append(part)
                    continue
                if shard is None:
                    shard = _build(held, scale)
                    held = []
                if shard is not None:
                    yield _answers(shard, part, k, scale)

    return run


def _build(parts: list[pa.RecordBatch], scale: int) -> Shard | None:
    if not parts:
        return None
    table = pa.Table.from_batches(parts)
    rows, good = _integers(table.column("vector").combine_chunks(), scale)
    ids = table.column("id").to_numpy()[good]
    # Rows come sorted, so the first of those that share an id is its least vector.
    ids, first = np.unique(ids, return_index=True)
    return Shard(ids, rows[first]) if len(ids) else None


def _answers(shard: Shard, queries: pa.RecordBatch, k: int, scale: int) -> pa.RecordBatch:
    points, good = _integers(queries.column("vector"), scale)
    width = shard.rows.shape[1]
    points = np.pad(points, ((0, 0), (0, max(0, width - points.shape[1]))))[:, :width]
    ids = queries.column("id").to_numpy(zero_copy_only=False)[good]
    found = [shard.search(i, point, k) for i, point in zip(ids, points)]
    nothing = np.zeros(0, dtype=np.int64)
    return pa.record_batch(
        {
            "query_id": np.repeat(ids, [len(f[0]) for f in found]),
            "id": np.concatenate([nothing, *(f[0] for f in found)]),
            "score": np.concatenate([nothing, *(f[1] for f in found)]),
        }
    )


def highest_inner_products(
    vectors: DataFrame, is_query, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query row, the ``k`` other rows with the highest scores.

    Components count as ``floor(scale * x)``, and the score is their exact inner product; scores
    must fit in 64 bits.  ``is_query`` is a condition on ``vectors``.  Equal scores rank by id.
    Every shard of rows gets all queries, a batch at a time.

    Rows without id and vectors that are null or hold null or non-finite components take no
    part.  Shorter vectors count as filled up with zeros.  Of rows that share an id the least
    vector counts.  An empty table gives an empty result.
    """
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(slots, -(-rows.count() // SHARD_ROWS))
    stored = rows.select(F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "id", "vector")
    queries = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    sent = queries.select(F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "id", "vector")
    placed = stored.union(sent).repartitionById(n_shards, "shard").sortWithinPartitions("shard", "is_query", "id", "vector")
    found = placed.mapInArrow(_search(k, scale), "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
