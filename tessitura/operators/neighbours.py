"""Exact nearest neighbours of every point, searched in blocks of space.

Points are dealt over blocks that halve space along its widest side, so that near points mostly
share one.  Every point is first compared within its own block.  The distance of its last
neighbour there bounds how far the true ones can be, so only points near the rim of a block ask
others, and only blocks whose bounding box reaches into that distance.  These answer with the
points that may be nearer.  With them at hand a block finishes the search for all of its points,
and no list of neighbours is ever moved.

Points at the same place share a block and are searched once.  Only the first ids of a place can
be neighbours, so of a place that would crowd its block no others are sent there: the points left
out have all their neighbours among these.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessitura.session import materialize

#: Points compared with one another at a time.
LEAF = 96
#: Sampled points a block, to decide where space is cut; every point is dealt to a block.
SAMPLED = 200
#: Sampled points at one place from which it counts as crowded: about half a block.
CROWDED = SAMPLED // 2
#: Distances this much above a bound still count as within it, against rounding.
MARGIN = 1 + 1e-12


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers in groups of at most LEAF near points, by halving along the widest side."""
    leaves, rest = [], [np.arange(len(points))]
    while rest:
        rows = rest.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        part = points[rows]
        middle = len(rows) // 2
        order = np.argpartition(part[:, np.argmax(np.ptp(part, axis=0))], middle)
        rest += [rows[order[:middle]], rows[order[middle:]]]
    return leaves


def _box_distance(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """Least distance between points of two boxes."""
    return np.sqrt((np.maximum(0, np.maximum(low - other_high, other_low - high)) ** 2).sum(axis=-1))


def nearest(points: np.ndarray, order: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and distances of the ``k`` points nearest to each query, ties by ``order``.

    Points further than ``reach`` may be missing; rows are -1 and distances infinite there.
    """
    found = np.full((len(queries), k), -1)
    distance = np.full((len(queries), k), np.inf)
    if not len(points) or not len(queries):
        return found, distance
    leaves = _leaves(points)
    low, high = (np.array([side(points[rows], axis=0) for rows in leaves]) for side in (np.min, np.max))
    order = np.append(order, len(order))  # the rank of row -1
    for asked in _leaves(queries):
        at = queries[asked]
        gap = _box_distance(low, high, at.min(axis=0), at.max(axis=0))
        rows, far, limit = found[asked], distance[asked], reach[asked].max()
        for leaf in np.argsort(gap):
            if gap[leaf] > limit * MARGIN:
                break
            new = leaves[leaf]
            squares = sum((at[:, [c]] - points[new, c]) ** 2 for c in range(points.shape[1]))
            all_rows = np.hstack([rows, np.broadcast_to(new, squares.shape)])
            all_far = np.hstack([far, np.sqrt(squares)])
            first = np.lexsort((order[all_rows], all_far), axis=1)[:, :k]
            rows, far = np.take_along_axis(all_rows, first, axis=1), np.take_along_axis(all_far, first, axis=1)
            limit = min(limit, far[:, -1].max())
        found[asked], distance[asked] = rows, far
    return found, distance


def _matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table.column(c).to_numpy() for c in columns]).astype(np.float64)


def _by_first_id(table: pa.Table) -> np.ndarray:
    """Rank of each place by the least id there."""
    order = pc.sort_indices(pc.list_element(table.column("ids").combine_chunks(), 0)).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return rank


def _ids(table: pa.Table) -> pa.Array:
    """Ids of each place, in the declared type, which allows nulls."""
    ids = table.column("ids").combine_chunks()
    return ids.cast(pa.list_(ids.type.value_type))


def _places(table: pa.Table, columns: Sequence[str], most: int) -> pa.Table:
    """Coordinates and first ids of each place."""
    first = pc.list_slice(_ids(table), 0, most, return_fixed_size_list=False)
    return table.select(columns).append_column("ids", first)


def _cuts(sample: np.ndarray, depth: int) -> tuple[list[int], list[float]]:
    """Column and value of each cut that halves ``sample``, then its halves, ``depth`` times.

    The halves of cut ``i`` are cut by ``2i + 1``, which has the values up to its own, and ``2i + 2``.
    """
    columns, values, parts = [], [], [sample]
    for i in range(2**depth - 1):
        part = parts[i]
        column = int(np.argmax(part.std(axis=0))) if len(part) else 0
        at = part[:, column]
        value = np.median(at) if len(part) else 0.0
        if not (at > value).any():  # half of them or more share the highest value
            value = at[at < value].max(initial=-np.inf)
        columns.append(column)
        values.append(float(value))
        parts += [part[at <= value], part[at > value]]
    return columns, values


def _block(columns: Sequence[str], cuts: tuple[list[int], list[float]], depth: int):
    """Number of the block that holds a point."""
    at, (column, value) = F.array(*columns), (F.lit(side) for side in cuts)
    below = F.aggregate(
        F.array_repeat(F.lit(0), depth), F.lit(0), lambda i, _: 2 * i + F.when(F.get(at, F.get(column, i)) > F.get(value, i), 2).otherwise(1)
    )
    return below - (2**depth - 1)


def _ask(columns: Sequence[str], boxes: np.ndarray, k: int):
    """Search a block for its own places, and list those that other blocks may hold nearer ones for."""

    def run(table: pa.Table) -> pa.Table:
        points, own = _matrix(table, columns), table.column("part")[0].as_py()
        reach = nearest(points, _by_first_id(table), points, np.full(len(points), np.inf), k)[1][:, -1]
        asked = [
            (np.flatnonzero(_box_distance(points, points, *box) <= reach * MARGIN), part)
            for part, box in enumerate(boxes)
            if part != own
        ]
        who = np.concatenate([np.zeros(0, dtype=np.int64), *(who for who, _ in asked)])
        parts = np.repeat(np.array([part for _, part in asked], dtype=np.int32), [len(who) for who, _ in asked])
        places = {c: points[who, i] for i, c in enumerate(columns)}
        return pa.table(places | {"reach": reach[who], "home": np.full(len(who), own, dtype=np.int32), "part": parts})

    return run


def _answer(columns: Sequence[str], k: int):
    """The places of a block that may be among the nearest of places in others, once for each other block."""

    def run(table: pa.Table, asking: pa.Table) -> pa.Table:
        reach, home = asking.column("reach").to_numpy(), asking.column("home").to_numpy()
        rows, distance = nearest(_matrix(table, columns), _by_first_id(table), _matrix(asking, columns), reach, k)
        hit = (rows >= 0) & (distance <= reach[:, None] * MARGIN)
        homes, rows = np.unique([np.broadcast_to(home[:, None], rows.shape)[hit], rows[hit]], axis=1)
        return _places(table, columns, k).take(pa.array(rows)).append_column("part", pa.array(homes, pa.int32()))

    return run


def _finish(columns: Sequence[str], k: int):
    """The nearest places of each place of a block, given those that other blocks answered with."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        own, members = _matrix(table, columns), _ids(table)
        table = pa.concat_tables([_places(table, columns, k), _places(answers, columns, k)])
        rows, distance = nearest(_matrix(table, columns), _by_first_id(table), own, np.full(len(own), np.inf), k)
        ids = table.column("ids").combine_chunks()
        hit = rows >= 0
        places = pa.StructArray.from_arrays([pa.array(distance[hit]), ids.take(pa.array(rows[hit]))], ["distance", "ids"])
        offsets = pa.array(np.append(0, np.cumsum(hit.sum(axis=1))), pa.int32())
        return pa.table({"ids": members, "found": pa.ListArray.from_arrays(offsets, places)})

    return run


def _first_ids(points: DataFrame, columns: Sequence[str], places: np.ndarray, most: int) -> DataFrame:
    """The ``most`` first ids at each of ``places``."""
    listed = points.sparkSession.createDataFrame(places.tolist(), ", ".join(f"`{c}` double" for c in columns))
    rank = F.row_number().over(Window.partitionBy(*columns).orderBy("id"))
    first = points.join(F.broadcast(listed), columns, "left_semi").withColumn("n", rank).filter(F.col("n") <= most)
    return first.groupBy(*columns).agg(F.sort_array(F.collect_list("id")).alias("first"))


def nearest_neighbours(points: DataFrame, id_col: str, columns: Sequence[str], k: int = 10) -> DataFrame:
    """``(id, rank, neighbour_id, distance)``: the ``k`` other points nearest to each point.

    Distance is Euclidean over ``columns``, which must be finite doubles; equal distances rank
    by id.  Ids must be unique.  ``points`` is read several times.  Points have fewer neighbours
    only where there are no more.
    """
    columns = list(columns)
    most = k + 1  # a point is among the first ids of its own place
    points = points.select(F.col(id_col).alias("id"), *columns)
    # With the cube root of the number of points, blocks stay wider than the usual search.
    n_points = points.count()
    depth = math.ceil(math.log2(max(2, points.sparkSession.sparkContext.defaultParallelism, n_points ** (1 / 3))))
    n_parts = 2**depth
    sample = points.select(*columns).sample(min(1.0, SAMPLED * n_parts / max(1, n_points)), seed=1).collect()
    places, times = np.unique(np.array(sample, dtype=np.float64).reshape(-1, len(columns)), axis=0, return_counts=True)
    crowded = times >= CROWDED
    cuts = _cuts(np.repeat(places, np.where(crowded, 1, times), axis=0), depth)

    left_out = None
    if crowded.any():
        # At most two places for each block.
        first = F.broadcast(materialize(_first_ids(points, columns, places[crowded], most)))
        beyond = F.col("id") > F.get("first", F.lit(k))
        left_out = points.join(first, columns).filter(beyond).select("id", F.slice("first", 1, k).alias("first"))
        points = points.join(first, columns, "left").filter(~F.coalesce(beyond, F.lit(False))).select("id", *columns)
    placed = points.withColumn("part", _block(columns, cuts, depth))

    sides = [side(c) for side in (F.min, F.max) for c in columns]
    boxes = np.full((n_parts, 2, len(columns)), np.inf)  # an empty block is infinitely far
    for row in placed.groupBy("part").agg(*sides).collect():
        boxes[row[0]] = np.array(row[1:]).reshape(2, -1)

    place = ", ".join(f"`{c}` double" for c in columns)
    ids = f"ids array<{points.schema['id'].dataType.simpleString()}>"
    # A fixed number of partitions: these are small in bytes, but not in work.  Places lie whole in
    # a block, so points are grouped where they arrive.
    dealt = placed.repartition(n_parts, "part")
    blocks = dealt.groupBy("part", *columns).agg(F.sort_array(F.collect_list("id")).alias("ids")).groupBy("part")
    asking = blocks.applyInArrow(_ask(columns, boxes, most), f"{place}, reach double, home int, part int")
    asking = asking.repartition(n_parts, "part").groupBy("part")
    answers = blocks.cogroup(asking).applyInArrow(_answer(columns, most), f"{place}, {ids}, part int")
    answers = answers.repartition(n_parts, "part").groupBy("part")
    found = blocks.cogroup(answers).applyInArrow(_finish(columns, most), f"{ids}, found array<struct<distance: double, {ids}>>")

    each = F.transform("found", lambda f: F.transform(f["ids"], lambda i: F.struct(f["distance"].alias("distance"), i.alias("id"))))
    near = found.select("ids", F.slice(F.array_sort(F.flatten(each)), 1, most).alias("near"))
    near = near.select(F.explode("ids").alias("id"), "near")
    near = near.select("id", F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k).alias("near"))
    if left_out is not None:
        # Points that were left out are at distance 0 from the first ids of their place.
        same_place = F.transform("first", lambda i: F.struct(F.lit(0.0).alias("distance"), i.alias("id")))
        near = near.union(left_out.select("id", same_place.alias("near")))
    ranked = near.select("id", F.posexplode("near").alias("rank", "near"))
    return ranked.select(
        F.col("id").alias(id_col), (F.col("rank") + 1).alias("rank"), F.col("near.id").alias("neighbour_id"), "near.distance"
    )
