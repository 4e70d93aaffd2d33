"""Nearest neighbours over randomly rotated one-bit codes with error bounds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the error bound in standard deviations of the estimate.
SIGMAS = 2.0
#: Rows for each neighbour wanted that are compared exactly first, to bound how far a neighbour can be.
FIRST_LOOK = 16
#: Most rows that one task holds.
SHARD_ROWS = 50_000
#: Bits to which each component of a rotated query is rounded.
QUERY_BITS = 6


def to_matrix(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold ``size`` finite numbers, not all zero, in double precision, and their positions."""
    fits = np.flatnonzero(pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False) == size)
    flat = vectors.take(pa.array(fits)).flatten().cast(pa.float64())
    matrix = pc.fill_null(flat, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, size)
    good = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    return matrix[good], fits[good]


@dataclass
class Rotation:
    """A random rotation around the centre of the data."""

    centre: np.ndarray
    matrix: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int = 0) -> Rotation:
        size = len(centre)
        return cls(centre, np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0])

    def turn(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.matrix


def pack(bits: np.ndarray) -> np.ndarray:
    """Each row of booleans as 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Codes:
    """Vectors with one bit for each rotated component, and what corrects estimates from these bits.

    ``norm`` is a vector's distance from the centre, ``fit`` the inner product of its direction
    with that of its own code, and ``set_bits`` the number of ones in the code.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: Rotation):
        self.ids, self.vectors, self.rotation = ids, vectors, rotation
        turned = rotation.turn(vectors)
        size = turned.shape[1]
        self.codes = pack(turned > 0)
        self.set_bits = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        self.norm = np.linalg.norm(turned, axis=1)
        fit = np.abs(turned).sum(axis=1) / np.maximum(self.norm, 1e-300) / np.sqrt(size)
        fit = np.where(self.norm > 0, fit, 1.0)
        self.scale = self.norm / fit / np.sqrt(size)
        self.spread = self.norm * np.sqrt(np.maximum(0, 1 - fit**2)) / fit / np.sqrt(max(1, size - 1))

    def bounds(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated squared distance of every row from a rotated query, and how far it can be off."""
        low, far = turned.min(), np.linalg.norm(turned)
        step = (turned.max() - low) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.int64)
        planes = pack((levels >> np.arange(QUERY_BITS)[:, None]) & 1 == 1)
        above = sum(np.bitwise_count(self.codes & plane).sum(axis=1, dtype=np.int64) << b for b, plane in enumerate(planes))
        # Components count positively where the code has a one and negatively elsewhere.
        product = 2 * (low * self.set_bits + step * above) - (low * len(turned) + step * levels.sum())
        middle = self.norm**2 + far**2 - 2 * self.scale * product
        rounding = self.scale * step * np.sqrt(len(turned) / 12)
        return middle, 2 * SIGMAS * np.hypot(self.spread * far, rounding) + 1e-9 * (self.norm + far) ** 2

    def nearest(self, query_id: int, query: np.ndarray, turned: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and distances of the ``k`` nearest other rows, and how many vectors were compared exactly."""
        middle, slack = self.bounds(turned)
        middle[self.ids == query_id] = np.inf
        first = FIRST_LOOK * k
        likely = np.argpartition(middle, first)[:first] if len(middle) > first else np.arange(len(middle))
        known = ((self.vectors[likely] - query) ** 2).sum(axis=1)
        limit = np.partition(known, k - 1)[k - 1] if len(known) > k else np.inf
        near = np.union1d(np.flatnonzero(middle - slack <= limit), likely)
        near = near[self.ids[near] != query_id]
        distance = np.sqrt(((self.vectors[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[near], distance))[:k]
        return self.ids[near[best]], distance[best], len(near)


def _sums(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(size), 0
        for batch in batches:
            matrix, _ = to_matrix(batch.column(0), size)
            total, count = total + matrix.sum(axis=0), count + len(matrix)
        yield pa.record_batch({"n": pa.array([count]), "total": pa.array([total.tolist()], pa.list_(pa.float64()))})

    return run


def fit_rotation(vectors: DataFrame) -> Rotation:
    """A rotation around the mean of the one column of ``vectors``, for the length that most of them have."""
    (column,) = vectors.columns
    sizes = vectors.groupBy(F.size(column).alias("size")).count().filter("size > 0")
    common = sizes.orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    count, total = 0, np.zeros(size)
    # One row per partition.
    for part in vectors.mapInArrow(_sums(size), "n bigint, total array<double>").toLocalIterator():
        count, total = count + part["n"], total + np.array(part["total"])
    return Rotation.around(total / max(1, count))


def _search(rotation: Rotation, k: int):
    """Answer the queries of a partition from its rows, which come first."""
    size = len(rotation.centre)

    def build(parts: list[pa.RecordBatch]) -> Codes | None:
        if not parts:
            return None
        table = pa.Table.from_batches(parts)
        vectors, good = to_matrix(table.column("vector").combine_chunks(), size)
        # Rows come sorted, so the first of those that share an id is its least vector.
        ids, first = np.unique(table.column("id").to_numpy()[good], return_index=True)
        return Codes(ids, vectors[first], rotation) if len(ids) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] | None = []
        codes = None
        for batch in batches:
            n_rows = batch.num_rows - (pc.sum(batch.column("is_query")).as_py() or 0)
            if n_rows:
                held.append(batch.slice(0, n_rows))
            if n_rows == batch.num_rows:
                continue
            if held is not None:
                codes, held = build(held), None
            if codes is None:
                continue
            asked = batch.slice(n_rows)
            points, good = to_matrix(asked.column("vector"), size)
            ids = asked.column("id").to_numpy(zero_copy_only=False)[good]
            found = [codes.nearest(i, p, t, k) for i, p, t in zip(ids, points, rotation.turn(points))]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(ids, [len(f[0]) for f in found]),
                    "id": np.concatenate([ids[:0], *(f[0] for f in found)]),
                    "score": np.concatenate([np.zeros(0), *(f[1] for f in found)]),
                }
            )

    return run


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest other rows of every query row.

    ``is_query`` is a condition on ``vectors``.  ``score`` is the exact Euclidean distance; ties
    go to the smaller id.  Rows are spread over shards, and every shard gets all queries, a batch
    at a time.  There every row is compared by its code; the error bound of the estimate decides
    which vectors are compared exactly.  A neighbour is missed only if its estimate is off by
    more than ``SIGMAS`` standard deviations.

    Rows without id, and vectors that are null, all zero, hold nulls or non-finite numbers,
    or differ in length from most others, take no part.  Of rows that share an id the least
    vector counts.  An empty table gives an empty result.
    """
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rotation = fit_rotation(rows.select("vector"))
    n_shards = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int").alias("shard")
    stored = rows.select(shard, F.lit(False).alias("is_query"), "id", "vector")
    queries = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    sent = queries.select(F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "id", "vector")
    # Partition i holds shard i and nothing else.
    placed = stored.union(sent).repartitionById(n_shards, "shard").sortWithinPartitions("is_query", "id", "vector")
    found = placed.mapInArrow(_search(rotation, k), "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
