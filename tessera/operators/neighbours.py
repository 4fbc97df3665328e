"""Exact nearest-neighbour join: for every query row, the closest points of its group.

Points belong to the nearest of a few pivots. Each query first visits one cell, the nearest pivot's, to
learn how far its k-th neighbour can be at most. Then it searches the cells whose radius lets them come
that close, and only points within that bound are passed on. Both sides of a cell are dealt into parts,
so neither a large group nor a crowded cell ends up in one task.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.session import workspace

ship_by_value(__name__)

#: Pivots of all groups together, and groups that have any; smaller groups are one cell each.
PIVOTS, GROUPS = 20_000, 2_000
#: Points and queries of one cell compared in one task.
POINTS, QUERIES = 4_000, 20_000
#: Distances are compared after rounding to so many decimals.
DECIMALS = 9
_PAIRS = 2_000_000  # distances held at once
_SLACK = 10.0 ** (1 - DECIMALS)  # what rounding may add to a bound
_COLUMNS = "id string, `group` long, at array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        total += (x[:, None] - y[None]) ** 2
    return np.sqrt(total)


def _chunks(group: np.ndarray, pivots: dict):
    """(rows, group) of a batch whose distances to all pivots of their group fit into memory."""
    for g in np.unique(group):
        rows = np.flatnonzero(group == g)
        step = max(1, _PAIRS // len(pivots[g][0])) if g in pivots else len(rows)
        for at in range(0, len(rows), step):
            yield rows[at:at + step], g


def _to_cells(pivots: dict):
    """Each point's cell and its distance from the pivot."""
    def assign(batches):
        for batch in batches:
            cell, away = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            group, at = batch.column("group").to_numpy(zero_copy_only=False), _matrix(batch.column("at"))
            for rows, g in _chunks(group, pivots):
                if g in pivots:
                    found = _distances(at[rows], pivots[g][0])
                    cell[rows] = found.argmin(1)
                    away[rows] = found.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], [*batch.schema.names, "cell", "away"])
    return assign


def _to_home(cells: dict, k: int):
    """Each query's nearest cell and a first bound on the distance of its k-th neighbour.

    The nearest cells that hold k + 1 ids surely hold k besides the query's own.
    """
    def home(batches):
        for batch in batches:
            cell, bound = np.zeros(batch.num_rows, np.int64), np.full(batch.num_rows, np.inf)
            group, at = batch.column("group").to_numpy(zero_copy_only=False), _matrix(batch.column("at"))
            for rows, g in _chunks(group, cells):
                if g in cells:
                    pivots, radius, ids = cells[g]
                    away = _distances(at[rows], pivots)
                    reach = away + radius
                    order = reach.argsort(1)
                    enough = np.cumsum(ids[order], 1) > k
                    each = np.arange(len(rows))
                    cell[rows] = away.argmin(1)
                    bound[rows] = np.where(enough[:, -1], reach[each, order[each, enough.argmax(1)]], np.inf) + _SLACK
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(bound)], [*batch.schema.names, "cell", "away"])
    return home


def _tighten(k: int):
    """The queries that visit a part of a cell, bounded by their k-th nearest id there. Its points have an id once."""
    def tighten(table: pa.Table) -> pa.Table:
        asks, every = table.column("asks").to_numpy(), _matrix(table.column("at"))
        queries, at, there = table.filter(pa.array(asks)), every[asks], every[~asks]
        bound = queries.column("away").to_numpy().copy()
        number = np.unique(table.column("id").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)[1]
        step = max(1, _PAIRS // max(len(there), 1))
        for begin in range(0, len(at) if len(there) >= k else 0, step):
            mine = slice(begin, begin + step)
            gap = _distances(at[mine], there)
            gap[number[asks][mine][:, None] == number[~asks]] = np.inf
            bound[mine] = np.minimum(bound[mine], np.partition(gap, k - 1, 1)[:, k - 1] + _SLACK)
        return queries.select(["id", "group", "at"]).append_column("away", pa.array(bound))
    return tighten


def _to_search(cells: dict):
    """One row per query and cell that has points within the query's bound."""
    def reach(batches):
        for batch in batches:
            group, at = batch.column("group").to_numpy(zero_copy_only=False), _matrix(batch.column("at"))
            bound = batch.column("away").to_numpy()
            for rows, g in _chunks(group, cells):
                query, cell = np.arange(len(rows)), np.zeros(len(rows), np.int64)
                if g in cells:
                    pivots, radius, _ = cells[g]
                    query, cell = np.nonzero(_distances(at[rows], pivots) - radius <= bound[rows][:, None])
                found = batch.take(pa.array(rows[query]))
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(cell)], [*found.schema.names, "cell"])
    return reach


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], 0)
    return new


def _search(k: int):
    """The k nearest other ids of each query among the points of one part of a cell."""
    def search(table: pa.Table) -> pa.Table:
        asks, at, bound = table.column("asks").to_numpy(), _matrix(table.column("at")), table.column("away").to_numpy()
        ids, number = np.unique(table.column("id").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)  # in code-point order
        query, point, found = np.flatnonzero(asks), np.flatnonzero(~asks), []
        step = max(1, _PAIRS // max(len(point), 1))
        for begin in range(0, len(query), step):
            mine = query[begin:begin + step]
            gap = np.round(_distances(at[mine], at[point]), DECIMALS)
            i, j = np.nonzero((gap <= bound[mine][:, None]) & (number[mine][:, None] != number[point]))
            gap, i, j = gap[i, j], number[mine[i]], number[point[j]]
            order = np.lexsort((gap, j, i))  # of two ids, their closest rows count
            order = order[_heads(i[order], j[order])]
            order = order[np.lexsort((j[order], gap[order], i[order]))]
            first = np.flatnonzero(_heads(i[order]))
            place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
            order = order[place < k]
            found.append((i[order], j[order], gap[order]))
        i, j, gap = map(np.concatenate, zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"id": pa.array(ids[i], pa.string()), "other": pa.array(ids[j], pa.string()), "distance": gap})
    return search


def nearest_join(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """(id, other, distance, place): the ``k`` points closest to each query, 1 the closest, ties by id.

    Both sides have an ``id`` text, a whole number ``group`` and a position ``at`` (array of doubles, the
    same length everywhere). A query only finds points of its own group with another id. Ids may have
    several rows; the closest two count. Distances are Euclidean, rounded to nine decimals. Fewer than
    ``k`` rows mean that the group has no more ids.
    """
    workspace(points.sparkSession)
    queries, points = (side.select("id", F.col("group").cast("long"), "at") for side in (queries, points))
    points = points.withColumn("new", F.row_number().over(Window.partitionBy("group", "id").orderBy("at")) == 1).checkpoint()

    # Pivots are some of the points: about a quarter of the square root of a group's size, so that cells and
    # the list of cells grow alike, and a cell holds enough points for a close bound.
    sizes = {r.group: r["count"] for r in points.groupBy("group").count().orderBy(F.desc("count"), "group").limit(GROUPS).collect()}
    total = sum(n ** 0.5 for n in sizes.values())
    share = points.sparkSession.createDataFrame([(g, min(0.25, PIVOTS / total) / n ** 0.5) for g, n in sizes.items()], "g long, share double")
    lot = F.pmod(F.xxhash64("id", "at"), F.lit(1_000_003)) / 1_000_003
    some = points.join(F.broadcast(share), F.col("group") == F.col("g")).where(lot < F.col("share")).select("group", "at").limit(2 * PIVOTS).collect()
    pivots = defaultdict(list)
    for r in some:
        pivots[r.group].append(r.at)
    pivots = {g: (np.unique(np.array(at), axis=0),) for g, at in pivots.items()}

    placed = points.mapInArrow(_to_cells(pivots), f"{_COLUMNS}, new boolean, cell long, away double")
    held = placed.groupBy("group", "cell").agg(F.max("away").alias("radius"), F.sum(F.col("new").cast("int")).alias("ids"),
                                               F.ceil(F.count("*") / POINTS).alias("point_parts")).checkpoint()
    known = defaultdict(dict)
    for r in held.where(F.col("group").isin(list(pivots))).collect():  # a row per pivot at most
        known[r.group][r.cell] = (r.radius, r.ids)
    cells = {}
    for g, (at,) in pivots.items():  # every pivot is a point itself, so no cell is empty
        cells[g] = (at, *np.array([known[g][c] for c in range(len(at))]).T)

    def meet(asked: DataFrame, there: DataFrame, visit: bool) -> DataFrame:
        """Queries and points by part of a cell: a query meets all points of its cell, or those of one part if it only visits."""
        parts = held.select("group", "cell", "point_parts").join(
            asked.groupBy("group", "cell").agg(F.ceil(F.count("*") / QUERIES).alias("query_parts")), ["group", "cell"])
        # Only crowded cells are listed, which are few, so the list is sent to every task and no row has to move for it.
        crowded = F.broadcast(parts.where("point_parts > 1 or query_parts > 1").toDF("g", "c", "point_parts", "query_parts"))
        own = lambda n: F.pmod(F.xxhash64("id", "at"), n)
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

        def dealt(side: DataFrame, asks: bool) -> DataFrame:
            side = side.join(crowded, (F.col("group") == F.col("g")) & (F.col("cell") == F.col("c")), "left").fillna(1, ["point_parts", "query_parts"])
            return (side.withColumn("p", every(F.col("point_parts")) if asks and not visit else own(F.col("point_parts")))
                    .withColumn("q", own(F.col("query_parts")) if asks else every(F.col("query_parts")))
                    .select("group", "cell", "p", "q", "id", "at", "away", F.lit(asks).alias("asks")))
        return dealt(asked, True).union(dealt(there, False))

    by = ["group", "cell", "p", "q"]
    home = queries.mapInArrow(_to_home(cells, k), f"{_COLUMNS}, cell long, away double")
    bounded = meet(home, placed.where("new"), True).groupBy(*by).applyInArrow(_tighten(k), f"{_COLUMNS}, away double").checkpoint()
    asked = bounded.mapInArrow(_to_search(cells), f"{_COLUMNS}, away double, cell long")
    found = (meet(asked, placed, False).groupBy(*by).applyInArrow(_search(k), "id string, other string, distance double")
             .repartition("id").groupBy("id", "other").agg(F.min("distance").alias("distance")))
    place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return found.withColumn("place", place).where(F.col("place") <= k)
