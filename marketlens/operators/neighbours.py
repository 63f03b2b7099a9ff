"""Exact search for the nearest labelled rows, spread over cells of the feature space.

Medians of a bounded sample cut space into cells of up to about ``CELL_ROWS`` labelled rows. The rows
in the cell of a query bound the distance of its k-th neighbour; the query then visits only the cells
that reach into that distance. So a query meets a few cells, however many labelled rows there are,
and a task holds one cell at a time. Within a cell, queries that lie together are compared only with
the rows around them.

Queries at one place are searched once. Of labelled rows at one place, only the k with the smallest
keys can be neighbours, so the others are left behind before the search.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize, shuffle_partitions

NEIGHBOUR_SCHEMA = "qid long, qfold int, qlabel int, j int, nid long, nlabel int, dist double"
NEAR = pa.struct([("dist", pa.float64()), ("nid", pa.int64()), ("nlabel", pa.int32())])
# Labelled rows of a cell: large ones spare visits, small ones keep all tasks busy where rows are few.
CELL_ROWS, LEAST_CELL_ROWS = 32768, 2048
# How many rows of a sample each cell is cut by.
SAMPLE_ROWS = 64
# At most 2 ** MAX_DEPTH cells, so that their outlines stay small; beyond, cells grow.
MAX_DEPTH = 13
# Rows of a cell that are kept or left together, and queries that are searched together, at most.
BLOCK_ROWS, BLOCK_QUERIES = 32, 64
# Distances from queries to cells that a task computes at once (8 bytes each).
BLOCK_CELLS = 1 << 17


def training_rows(train: DataFrame, key: str = "sample_id", *, max_rows: int) -> DataFrame:
    """All labelled rows, or about ``max_rows`` of them, picked by a hash of their key."""
    rows = train.count()
    if rows <= max_rows:
        return train
    return train.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * max_rows / rows))


def cut_space(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and value of the cuts of a complete binary tree; each halves its points where they spread most."""
    axes, values = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1)
    parts = [points]
    for node in range(len(axes)):
        part, parts[node] = parts[node], None
        if len(part):
            axes[node] = np.argmax(np.ptp(part, axis=0))
            column = part[:, axes[node]]
            values[node] = np.median(column)
            above = column[column > values[node]]
            if len(above) and values[node] == column.min():
                # Most points share the smallest value: they are one side.
                values[node] = above.min()
        low = part[:, axes[node]] < values[node]
        parts += [part[low], part[~low]]
    return axes, values


def cell_of(points: np.ndarray, axes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The cell that each point falls into."""
    node = np.zeros(len(points), np.int64)
    while len(node) and node[0] < len(axes):
        node = 2 * node + 1 + (points[np.arange(len(node)), axes[node]] >= values[node])
    return node - len(axes)


def _length(gaps) -> np.ndarray:
    """Euclidean length; summed in one order, so that bounds are never rounded past distances.

    The gaps are overwritten: new arrays would take longer than the sums.
    """
    squares = None
    for gap in gaps:
        gap *= gap
        squares = gap if squares is None else np.add(squares, gap, out=squares)
    return np.sqrt(squares, out=squares)


def _numbers(table: pa.Table, names: list[str]) -> np.ndarray:
    return np.column_stack([table.column(name).to_numpy() for name in names])


def _gaps(low: np.ndarray, high: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Distance of each box from low to high to the box from first to last."""
    return _length(np.maximum(np.maximum(low[:, axis] - last[axis], first[axis] - high[:, axis]), 0)
                   for axis in range(low.shape[1]))


def _blocks(points: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """An order in which points that lie together follow each other, and where each block of them starts."""
    depth = max(0, int(np.ceil(np.log2(max(len(points), 1) / size))))
    block = cell_of(points, *cut_space(points, depth))
    order = np.argsort(block, kind="stable")
    starts = np.flatnonzero(np.diff(block[order], prepend=-1))
    return order, np.union1d(starts, np.arange(0, len(points), size))


def _close_rows(at: np.ndarray, folds: np.ndarray, radius: np.ndarray, points: np.ndarray,
                point_folds: np.ndarray, k: int, exclude_fold: bool):
    """For groups of queries: their positions, those of the rows around them, all distances, and the limit of each query.

    The limit is the distance of its k-th row, or its radius if that is smaller. Distances are
    infinite within a query's own fold.
    """
    if not len(at) or not len(points):
        return
    order, starts = _blocks(points, BLOCK_ROWS)
    points, point_folds = points[order], point_folds[order]
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    sizes = np.diff(starts, append=len(points))
    asked, asked_starts = _blocks(at, BLOCK_QUERIES)

    def distances(group: np.ndarray, rows: np.ndarray) -> np.ndarray:
        near = _length(at[group, axis][:, None] - points[rows, axis] for axis in range(at.shape[1]))
        if exclude_fold:
            near[folds[group][:, None] == point_folds[rows]] = np.inf
        return near

    def limits(group: np.ndarray, near: np.ndarray) -> np.ndarray:
        if near.shape[1] < k:
            return radius[group]
        return np.minimum(radius[group], np.partition(near, k - 1, axis=1)[:, k - 1])

    for group in np.split(asked, asked_starts[1:]):
        first, last = at[group].min(axis=0), at[group].max(axis=0)
        gaps, limit = _gaps(low, high, first, last), radius[group]
        wanted = max(4 * k, sizes[gaps == 0].sum())
        closest = None if np.isfinite(limit).all() else np.argsort(gaps)
        while not np.isfinite(limit).all() and wanted < 4 * len(points):
            # The blocks among the queries and next to them bound the distance of the k-th row.
            blocks = closest[:np.searchsorted(np.cumsum(sizes[closest]), wanted) + 1]
            some = np.zeros(len(sizes), bool)
            some[blocks] = True
            limit, wanted = limits(group, distances(group, np.flatnonzero(np.repeat(some, sizes)))), 4 * wanted
        rows = np.flatnonzero(np.repeat(gaps <= limit.max(), sizes))
        rows = rows[_gaps(points[rows], points[rows], first, last) <= limit.max()]
        near = distances(group, rows)
        yield group, order[rows], near, limits(group, near)


class Cells:
    """Outlines of the cells: the box around the labelled rows of each, and how many a fold has there."""

    def __init__(self, outlines, zcols: list[str], exclude_fold: bool):
        boxes = outlines.groupby("cell")
        self.low = boxes[[f"low_{name}" for name in zcols]].min().to_numpy()
        self.high = boxes[[f"high_{name}" for name in zcols]].max().to_numpy()
        counts = outlines.pivot_table(index="cell", columns="fold", values="rows", aggfunc="sum", fill_value=0)
        self.ids, self.folds, self.exclude_fold = counts.index.to_numpy(), counts.columns.to_numpy(), exclude_fold
        self.in_fold, self.rows = counts.to_numpy().T, counts.to_numpy().sum(axis=1)

    def usable(self, folds: np.ndarray) -> np.ndarray:
        """Labelled rows of each cell that a query may have as neighbours."""
        if not self.exclude_fold:
            return np.broadcast_to(self.rows, (len(folds), len(self.rows)))
        return self.rows - (folds[:, None] == self.folds).astype(np.int64) @ self.in_fold

    def reach(self, at: np.ndarray, folds: np.ndarray, k: int) -> np.ndarray:
        """A distance within which whole cells hold k usable rows; infinite if there are fewer in all."""
        far = _length(np.maximum(np.abs(at[:, [axis]] - self.low[:, axis]), np.abs(at[:, [axis]] - self.high[:, axis]))
                      for axis in range(at.shape[1]))
        order = np.argsort(far, axis=1)
        enough = np.cumsum(np.take_along_axis(self.usable(folds), order, 1), axis=1) >= k
        last = np.take_along_axis(far, np.take_along_axis(order, enough.argmax(axis=1)[:, None], 1), 1)[:, 0]
        return np.where(enough.any(axis=1), last, np.inf)

    def within(self, at: np.ndarray, folds: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a cell that has usable rows and reaches into the query's radius."""
        close = np.flatnonzero(_gaps(self.low, self.high, at.min(axis=0), at.max(axis=0)) <= radius.max())
        gaps = _length(np.maximum(np.maximum(self.low[close, axis] - at[:, [axis]],
                                             at[:, [axis]] - self.high[close, axis]), 0) for axis in range(at.shape[1]))
        query, cell = np.nonzero((gaps <= radius[:, None]) & (self.usable(folds)[:, close] > 0))
        return query, self.ids[close[cell]]


def _planner(zcols: list[str], cells, k: int, exclude_fold: bool, exact: bool):
    """For the queries and labelled rows of one cell: the cells each query visits, and its radius."""

    def plan(queries: pa.Table, known: pa.Table) -> pa.Table:
        outlines, all_at, all_folds = cells.value, _numbers(queries, zcols), queries.column("qfold").to_numpy()
        points, point_folds = _numbers(known, zcols), known.column("qfold").to_numpy()
        radius = np.full(len(all_at), np.inf)
        if len(points) >= k:
            for group, _, _, limit in _close_rows(all_at, all_folds, radius.copy(), points, point_folds, k, exclude_fold):
                radius[group] = limit
        settled = np.isfinite(radius) & (not exact)
        home = queries.column("cell").to_numpy()
        found = [(np.flatnonzero(settled), home[settled])]
        step = max(1, BLOCK_CELLS // len(outlines.ids))
        short = np.flatnonzero(np.isinf(radius))
        for at in range(0, len(short), step):
            part = short[at:at + step]
            radius[part] = outlines.reach(all_at[part], all_folds[part], k)
        # Queries of like radius are close to the same cells.
        rest = np.flatnonzero(~settled)
        rest = rest[np.argsort(radius[rest])]
        for at in range(0, len(rest), max(step, 128)):
            part = rest[at:at + max(step, 128)]
            query, cell = outlines.within(all_at[part], all_folds[part], radius[part])
            found.append((part[query], cell))
        query, cell = (np.concatenate(column) for column in zip(*found))
        return pa.table({**{name: all_at[query, axis] for axis, name in enumerate(zcols)},
                         "qfold": all_folds[query], "radius": radius[query], "cell": cell.astype(np.int64)})

    return plan


def _searcher(zcols: list[str], k: int, exclude_fold: bool):
    """For the visitors and labelled rows of one cell: up to k rows within each visitor's radius."""

    def search(visits: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by([("nid", "ascending"), ("nlabel", "ascending")])
        all_at, all_folds = _numbers(visits, zcols), visits.column("qfold").to_numpy()
        radius = visits.column("radius").to_numpy()
        points, point_folds = _numbers(known, zcols), known.column("qfold").to_numpy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for group, rows, distances, limit in _close_rows(all_at, all_folds, radius, points, point_folds, k, exclude_fold):
            i, near = np.nonzero((distances <= limit[:, None]) & np.isfinite(distances))
            found.append((group[i], rows[near], distances[i, near]))
        query, near, distances = (np.concatenate(column) for column in zip(*found))
        # Labelled rows stand in key order, which settles ties.
        order = np.lexsort((near, distances, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
        query, near, distances = query[order], near[order], distances[order]
        ends = np.concatenate([[0], np.cumsum(np.bincount(query, minlength=len(all_at)))]).astype(np.int32)
        rows = known.select(["nid", "nlabel"]).take(pa.array(near)).combine_chunks()
        columns = [pa.array(distances), *(pa.concat_arrays(rows.column(name).chunks) if rows.num_rows else
                                          pa.array([], NEAR.field(name).type) for name in ("nid", "nlabel"))]
        near = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=list(NEAR)))
        return visits.select([*zcols, "qfold"]).append_column("near", near)

    return search


def nearest_neighbours(queries: DataFrame, train: DataFrame, zcols: list[str], label: str,
                       k: int, key: str = "sample_id", exclude_fold: bool = False,
                       max_training_rows: int | None = None, exact: bool = True) -> DataFrame:
    """The k nearest training rows of every query row (Euclidean, ties by smaller key).

    With ``exclude_fold`` a query's neighbours come from the other folds only. Without ``exact``
    a query is answered from its own cell if that holds k rows: quicker, and nearly the same.
    ``max_training_rows`` bounds the rows learnt from; by default all count. Rows that lack a
    feature have no neighbours and are none; nor are rows without a label.
    """
    spark, place = queries.sparkSession, [*zcols, "qfold"]
    tasks = shuffle_partitions(spark)
    if max_training_rows is not None:
        train = training_rows(train, key, max_rows=max_training_rows)
    fold = (F.col("fold") if exclude_fold else F.lit(0)).cast("long").alias("qfold")
    at = [F.col(name).cast("double").alias(name) for name in zcols]
    complete = reduce(and_, [F.col(name).isNotNull() & ~F.isnan(name) for name in zcols])

    known = train.where(complete & F.col(label).isNotNull()).select(
        *at, fold, F.col(key).cast("long").alias("nid"), F.col(label).cast("int").alias("nlabel"))
    copies = Window.partitionBy(*place).orderBy("nid", "nlabel")
    known = materialize(known.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k).drop("copy"))
    rows = max(known.count(), 1)
    cells = max(rows / CELL_ROWS, min(rows / LEAST_CELL_ROWS, 8 * spark.sparkContext.defaultParallelism))
    depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(cells)))))
    share = int(1_000_000 * SAMPLE_ROWS * 2 ** depth / rows) + 1
    sample = known.where(F.pmod(F.xxhash64("nid", *zcols), F.lit(1_000_000)) < share).select(*zcols).toPandas()
    cuts = spark.sparkContext.broadcast(cut_space(sample.to_numpy(np.float64), depth))

    @F.pandas_udf("long")
    def cell(features: pd.DataFrame) -> pd.Series:
        return pd.Series(cell_of(features.to_numpy(np.float64), *cuts.value))

    known = materialize(known.withColumn("cell", cell(F.struct(*zcols))).repartition(tasks, "cell"))
    outlines = known.groupBy("cell", F.col("qfold").alias("fold")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.min(name).alias(f"low_{name}") for name in zcols],
        *[F.max(name).alias(f"high_{name}") for name in zcols]).toPandas()
    if outlines.empty:
        return spark.createDataFrame([], NEIGHBOUR_SCHEMA)
    cells = spark.sparkContext.broadcast(Cells(outlines, zcols, exclude_fold))

    asked = queries.where(complete).select(*at, fold, F.col(key).cast("long").alias("qid"),
                                           F.col(label).cast("int").alias("qlabel"))
    places = asked.select(*place).distinct().withColumn("cell", cell(F.struct(*zcols))).repartition(tasks, "cell")
    columns = ", ".join(f"`{name}` double" for name in zcols) + ", qfold long"
    by_cell = known.groupBy("cell")
    visits = places.groupBy("cell").cogroup(by_cell).applyInArrow(
        _planner(zcols, cells, k, exclude_fold, exact), f"{columns}, radius double, cell long")
    near = visits.repartition(tasks, "cell").groupBy("cell").cogroup(by_cell).applyInArrow(
        _searcher(zcols, k, exclude_fold), f"{columns}, near array<struct<dist: double, nid: long, nlabel: int>>")
    nearest = near.where(F.size("near") > 0).groupBy(*place).agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    return asked.join(nearest, place).select(
        "qid", F.col("qfold").cast("int").alias("qfold"), "qlabel", F.posexplode("near").alias("j", "near")).select(
        "qid", "qfold", "qlabel", (F.col("j") + 1).alias("j"), "near.nid", "near.nlabel", "near.dist")
