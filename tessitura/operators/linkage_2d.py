"""Euclidean single linkage of points in the plane into k clusters, over grid cells.

Single linkage leaves at most k groups once every two points within some least
distance ``t`` are linked.  The cell grid brackets ``t`` without comparing points:

* points in one cell or in cells sharing a side lie within sqrt(5) sides of each other,
  so linking such cells never links more than ``t`` does while that distance is below ``t``;
* cells further apart than that distance can't hold linked points, so more than k groups
  of nearer cells prove that ``t`` is larger.

Grids are refined, several at a time, until the second test succeeds.  Exact distances are then
needed only between a few cells at the edges of different groups, and the shortest of these
distances join the groups until k are left.

Occupied cells stay in tables.  They are linked within square tiles, each of which also sees the
rim of its neighbours; what cells on the rims belong to in two tiles links the groups of both.
Python receives counts alone.  One task joins the groups of all tiles, which are far fewer than
the cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessitura.session import materialize

REACH = math.sqrt(5)
#: Cells along the side of a tile, more than any distance in cells that is searched.
TILE = 128
#: Grids tried at a time, each with half the side of the one before.
GRIDS = 8
#: The last grid, whose cells are too small to tell points apart.
FINEST = 29
#: A cell's number is its column times this, plus its row.
COLUMN = 1 << 31


def link(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least node that each of ``n`` nodes is connected with."""
    label = np.arange(n)
    while len(left):
        # Groups are named by their least node; each joins the least of those that it touches.
        ends = np.sort([label[left], label[right]], axis=0)
        apart = ends[0] != ends[1]
        left, right = left[apart], right[apart]
        np.minimum.at(label, ends[1, apart], ends[0, apart])
        while not np.array_equal(label, further := label[label]):
            label = further
    return label


class Cells:
    """Occupied cells of one tile and its rim; distances are in cell sides."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = numbers = np.sort(numbers)
        at = np.column_stack([numbers // COLUMN, numbers % COLUMN])
        self.at = at - at.min(axis=0)

    def pairs(self, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Cell pairs that may hold points within ``reach`` of each other."""
        steps = int(reach) + 1
        left, right = [], []
        for dx in range(steps + 1):
            for dy in range(-steps if dx else 1, steps + 1):
                if math.hypot(max(0, dx - 1), max(0, abs(dy) - 1)) > reach * (1 + 1e-9):
                    continue
                wanted = self.numbers + dx * COLUMN + dy
                found = np.minimum(np.searchsorted(self.numbers, wanted), len(self.numbers) - 1)
                hit = np.flatnonzero((self.numbers[found] == wanted) & (self.numbers % COLUMN + dy >= 0))
                left.append(hit)
                right.append(found[hit])
        return np.concatenate(left), np.concatenate(right)

    def sure_groups(self) -> np.ndarray:
        """Groups of cells that share sides: all their points link within REACH sides."""
        left, right = self.pairs(0.5)
        beside = np.abs(self.at[left] - self.at[right]).sum(axis=1) == 1
        return link(len(self.at), left[beside], right[beside])

    def possible_groups(self) -> np.ndarray:
        return link(len(self.at), *self.pairs(REACH))


def _tiles(cells: DataFrame, rim: int) -> DataFrame:
    """``cells`` once for each tile that holds them or has them on its rim, with that ``tile``."""

    def tile(dx: int, dy: int) -> Column:
        column, row = F.expr(f"cell div {COLUMN} + {dx}"), F.expr(f"cell % {COLUMN} + {dy}")
        return F.floor(column / TILE) * COLUMN + F.floor(row / TILE)

    seen = F.array_distinct(F.array(*(tile(dx, dy) for dx in (-rim, 0, rim) for dy in (-rim, 0, rim))))
    cells = cells.withColumn("tiles", seen).withColumn("own", tile(0, 0))
    return cells.select("*", (F.size("tiles") > 1).alias("shared"), F.explode("tiles").alias("tile")).drop("tiles")


def _link_tile(table: pa.Table) -> pa.Table:
    """Both kinds of groups within a tile, named by their least cell."""
    cells = Cells(table.column("cell").to_numpy())
    table = table.sort_by("cell")
    groups = {kind: cells.numbers[found] for kind, found in (("sure", cells.sure_groups()), ("possible", cells.possible_groups()))}
    return pa.table({c: table.column(c) for c in ("grid", "cell", "shared")} | groups)


def _join_names(table: pa.Table) -> pa.Table:
    """The least group that each group of one grid and kind is connected with."""
    names, ends = np.unique([table.column("a").to_numpy(), table.column("b").to_numpy()], return_inverse=True)
    left, right = ends.reshape(2, -1)
    first = table.slice(0, 1)
    return pa.table(
        {"grid": np.repeat(first.column("grid").to_numpy(), len(names)), "kind": first.column("kind").take([0] * len(names))}
        | {"name": names, "group": names[link(len(names), left, right)]}
    )


def _groups(cells: DataFrame) -> DataFrame:
    """``(grid, kind, cell, group)``: the groups of cells in every grid, once for each kind."""
    schema = "grid int, cell long, shared boolean, sure long, possible long"
    # A fixed number of partitions: tiles are small in bytes, but not in work.
    tasks = 2 * cells.sparkSession.sparkContext.defaultParallelism
    tiles = _tiles(cells, int(REACH) + 1).repartition(tasks, "grid", "tile")
    linked = materialize(tiles.groupBy("grid", "tile").applyInArrow(_link_tile, schema))
    kinds = F.inline(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in ("sure", "possible"))))
    named = linked.select("grid", "cell", "shared", kinds)
    least = named.groupBy("grid", "kind", "cell").agg(F.min("name").alias("name"))
    rims = named.where("shared").withColumnRenamed("name", "b").join(
        least.withColumnRenamed("name", "a"), ["grid", "kind", "cell"]
    )
    links = rims.where("a <> b").select("grid", "kind", "a", "b").distinct()
    joined = links.groupBy("grid", "kind").applyInArrow(_join_names, "grid int, kind string, name long, group long")
    return least.join(joined, ["grid", "kind", "name"], "left").select("grid", "kind", "cell", F.coalesce("group", "name").alias("group"))


def _close_cells(reach: float) -> Callable[[pa.Table], pa.Table]:
    """Cell pairs of different groups within ``reach``, with the least and the greatest distance of their points."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cells = Cells(table.column("cell").to_numpy())
        group, own = table.column("group").to_numpy(), table.column("own").to_numpy() == table.column("tile").to_numpy()
        left, right = cells.pairs(reach)
        apart = (group[left] != group[right]) & own[left]  # another tile has the rest
        left, right = left[apart], right[apart]
        steps = np.abs(cells.at[left] - cells.at[right])
        least, most = np.hypot(*np.maximum(steps - 1, 0).T), np.hypot(*(steps + 1).T)
        ends = np.sort(np.column_stack([group[left], group[right]]), axis=1)
        return pa.table(
            {"a": cells.numbers[left], "b": cells.numbers[right], "ga": ends[:, 0], "gb": ends[:, 1], "least": least, "most": most}
        )

    return run


def _join_groups(n_groups: int, k: int) -> Callable[[pa.Table], pa.Table]:
    """Link groups in order of distance, ties together, until at most ``k`` of all ``n_groups`` are left."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("distance")
        distance = table.column("distance").to_numpy()
        names, ends = np.unique([table.column("ga").to_numpy(), table.column("gb").to_numpy()], return_inverse=True)
        ends = ends.reshape(2, -1)
        low, high = 0, len(distance)
        while low < high:  # fewest links that leave at most k groups
            middle = (low + high) // 2
            left_over = len(np.unique(link(len(names), *ends[:, :middle]))) + n_groups - len(names)
            low, high = (low, middle) if left_over <= k else (middle + 1, high)
        if low:
            low = int(np.searchsorted(distance, distance[low - 1], side="right"))
        return pa.table({"group": names, "cluster": names[link(len(names), *ends[:, :low])]})

    return run


def single_linkage_2d(points: DataFrame, id_col: str, x_col: str, y_col: str, k: int = 3) -> DataFrame:
    """``points`` with ``cluster_id``, the least id of the point's cluster.

    There are ``k`` clusters, or fewer where distances tie or are below a billionth of the
    extent.  With at most ``k`` distinct places
    each place is a cluster.  Coordinates must be finite.
    """
    places = materialize(points.select(F.col(x_col).alias("x"), F.col(y_col).alias("y")).distinct())
    n, x0, x1, y0, y1 = places.agg(F.count("*"), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if n <= k:
        least = points.groupBy(x_col, y_col).agg(F.min(id_col).alias("cluster_id"))
        return points.join(least, [x_col, y_col]).select(*points.columns, "cluster_id")
    extent = max(x1 - x0, y1 - y0)

    def cell(x: str, y: str, side: Column) -> Column:
        return (F.floor((F.col(x) - x0) / side) * COLUMN + F.floor((F.col(y) - y0) / side)).alias("cell")

    enough = math.hypot(x1 - x0, y1 - y0)  # a distance known to leave at most k groups
    first, finest = 0, None
    while finest is None:
        grids = [
            places.select(F.lit(grid).alias("grid"), cell("x", "y", F.lit(extent / 2**grid))).distinct()
            for grid in range(first, first + GRIDS)
        ]
        groups = materialize(_groups(reduce(DataFrame.union, grids)))
        counts = {(r["grid"], r["kind"]): r["n"] for r in groups.groupBy("grid", "kind").agg(F.count_distinct("group").alias("n")).collect()}
        for grid in range(first, first + GRIDS):
            if counts[grid, "sure"] <= k:
                enough = min(enough, REACH * extent / 2**grid)
            if counts[grid, "possible"] > k or grid == FINEST:
                finest = grid
                break
            # Points of linked cells are no further apart than this.
            enough = min(enough, (REACH + 2 * math.sqrt(2)) * extent / 2**grid)
        first += GRIDS

    side = extent / 2**finest
    groups = groups.where((F.col("grid") == finest) & (F.col("kind") == "sure")).select("cell", "group")
    reach = enough / side
    near = _tiles(groups, int(reach) + 1).groupBy("tile").applyInArrow(
        _close_cells(reach), "a long, b long, ga long, gb long, least double, most double"
    )
    near = materialize(near)
    limits = near.groupBy("ga", "gb").agg(F.min("most").alias("limit"))
    pairs = near.join(limits, ["ga", "gb"]).where(F.col("least") <= F.col("limit") * (1 + 1e-9)).select("a", "b", "ga", "gb")
    placed = places.select("x", "y", cell("x", "y", F.lit(side)))
    distance = F.sqrt((F.col("ax") - F.col("x")) ** 2 + (F.col("ay") - F.col("y")) ** 2)
    links = (
        pairs.join(placed.select(F.col("cell").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay")), "a")
        .join(placed.withColumnRenamed("cell", "b"), "b")
        .groupBy("ga", "gb")
        .agg(F.min(distance).alias("distance"))
    )
    joined = links.groupBy().applyInArrow(_join_groups(counts[finest, "sure"], k), "group long, cluster long")
    clusters = materialize(groups.join(joined, "group", "left").select("cell", F.coalesce("cluster", "group").alias("cluster")))
    labelled = points.withColumn("cell", cell(x_col, y_col, F.lit(side))).join(clusters, "cell")
    names = labelled.groupBy("cluster").agg(F.min(id_col).alias("cluster_id"))
    # One row per cluster.
    return labelled.join(F.broadcast(names), "cluster").select(*points.columns, "cluster_id")
