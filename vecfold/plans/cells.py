"""A cell index for exact neighbour search in large training tables.

The training rows are cut into cells by a tree of splits at the median of their
widest feature, fitted to a small sample.  Every row is filed under its cell, and
each cell knows the bounds of its rows.

A search first looks into each query's own cell, which bounds the distance of its
k-th neighbour.  No row of a cell is nearer than the cell's bounds, so of all other
cells only those within that distance are searched.  Equal distances are kept and the
distance to the bounds is shrunk by a relative 1e-9 to absorb rounding: the result
equals that of comparing all pairs, ties included.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.distance import sample_key
from ..operators.neighbors import NEIGHBOR_SCHEMA, block_topk, flat_columns, merge_topk, rows_and_width
from ..session import default_parallelism, materialize

# The kernels run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_ROWS, LEAST_CELL_ROWS = 100_000, 2_000     # rows of a cell in large and in small tables
MOST_CELLS = 10_000                             # larger tables get larger cells
SAMPLE = 32                                     # sampled rows for each cell


@dataclass(frozen=True)
class Splits:
    """A tree of splits; node 0 is the root.

    A node with an ``axis`` sends vectors below ``value`` there to ``left`` and others to
    ``left + 1``; one without (-1) is the cell of its own number.  ``low`` and ``high``
    bound the rows under each node.
    """

    axis: np.ndarray
    value: np.ndarray
    left: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @staticmethod
    def fit(x: np.ndarray, cells: int) -> Splits:
        """Splits into about ``cells`` cells with as many of the vectors ``x`` each."""
        axis, value, left, waiting = [-1], [0.0], [0], [(0, x, cells)]
        while waiting:
            node, rows, parts = waiting.pop()
            if parts < 2 or len(rows) < 2:
                continue
            # outliers do not count unless there is nothing else to split by
            side = np.subtract(*np.percentile(rows, [90, 10], axis=0))
            side = side if side.any() else np.ptp(rows, axis=0)
            if not side.any():
                continue
            j = int(side.argmax())
            at = np.sort(rows[:, j])[len(rows) * (parts // 2) // parts]
            below = rows[:, j] < at
            if not below.any():
                at = rows[rows[:, j] > at, j].min()
                below = rows[:, j] < at
            share = min(max(round(parts * below.mean()), 1), parts - 1)
            axis[node], value[node], left[node] = j, at, len(axis)
            waiting += [(len(axis), rows[below], share), (len(axis) + 1, rows[~below], parts - share)]
            axis, value, left = axis + [-1, -1], value + [0.0, 0.0], left + [0, 0]
        return Splits(np.array(axis), np.array(value), np.array(left))

    def cell(self, x: np.ndarray) -> np.ndarray:
        """The cell of every vector."""
        node = np.zeros(len(x), np.int64)
        while len(on := np.flatnonzero(self.axis[node] >= 0)):
            at = node[on]
            node[on] = self.left[at] + ~(x[on, self.axis[at]] < self.value[at])
        return node

    def bounded(self, cells: dict[int, tuple[list, list]], dim: int) -> Splits:
        """These splits with the bounds of the rows in each of the ``cells``."""
        low, high = np.full((len(self.axis), dim), np.inf), np.full((len(self.axis), dim), -np.inf)
        for node in range(len(self.axis) - 1, -1, -1):        # children have higher numbers
            if self.axis[node] >= 0:
                at = self.left[node]
                low[node], high[node] = np.fmin(low[at], low[at + 1]), np.fmax(high[at], high[at + 1])
            elif node in cells:
                low[node], high[node] = cells[node]
        return Splits(self.axis, self.value, self.left, low, high)

    def within(self, x: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector and a cell that may hold a row within its ``limit``, a squared distance."""
        query, node, found = np.arange(len(x)), np.zeros(len(x), np.int64), []
        while len(query):
            gap = np.fmax(np.fmax(self.low[node] - x[query], x[query] - self.high[node]), 0)
            near = ((gap * gap).sum(axis=1) * (1 - 1e-9) <= limit[query]) & (self.low[node, 0] <= self.high[node, 0])
            query, node = query[near], node[near]
            cell = self.axis[node] < 0
            found.append((query[cell], node[cell]))
            query, node = np.tile(query[~cell], 2), self.left[node[~cell]]
            node = np.concatenate([node, node + 1])
        return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (query, node)


def _vectors(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    return batch.column(batch.schema.get_field_index("features")).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _with_cell(df: DataFrame, splits: Splits, dim: int) -> DataFrame:
    """``df`` with the ``cell`` of each row."""
    def run(batches):
        for batch in batches:
            cells = pa.array(splits.cell(_vectors(batch, dim)))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cell"])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField("cell", T.LongType())]))


def _topk_in_cells(queries: DataFrame, rows: DataFrame, k: int, rule: str, dim: int, exclude_self: bool = False,
                   query_block_rows: int = 20_000, train_block_rows: int = CELL_ROWS) -> DataFrame:
    """Queries and rows of one cell meet in pairs of blocks of bounded size, so a hot cell spreads over many tasks."""
    count = lambda df, name: df.groupBy("cell").agg(F.count(F.lit(1)).alias(name))
    # cells that are a little larger than a block stay whole
    blocks = materialize(count(queries, "nq").join(count(rows, "nt"), "cell").select(
        "cell", F.ceil(F.col("nq") / query_block_rows).alias("bq"), F.ceil(F.col("nt") / (2 * train_block_rows)).alias("bt")))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    role = lambda i: F.lit(i).cast("byte").alias("_role")
    more = ["day"] if "day" in rows.columns else []
    q = queries.join(blocks, "cell").select("cell", *flat_columns(dim, False), *more, "limit", role(0), own("bq").alias("_qb"), every("bt").alias("_tb"))
    t = rows.join(blocks, "cell").select("cell", *flat_columns(dim, True), *more, F.lit(0.0).alias("limit"), role(1), every("bq").alias("_qb"),
                                         own("bt").alias("_tb"))
    # a few bytes of rows are long work: a fixed number of partitions keeps them from being merged into few tasks
    pairs = blocks.agg(F.sum(F.col("bq") * F.col("bt"))).first()[0] or 1
    return (q.unionByName(t).repartition(pairs, "cell", "_qb", "_tb").groupBy("cell", "_qb", "_tb")
            .applyInPandas(block_topk(k, rule, exclude_self, dim), NEIGHBOR_SCHEMA))


@dataclass(frozen=True)
class CellIndex:
    """Training rows filed by cell.

    ``rows``    ``id, features, label, cell``, and ``day`` if the table has one
    ``cells``   ``id`` and ``n``, the number of rows
    ``splits``  the tree of cells with their bounds
    """

    rows: DataFrame
    cells: DataFrame
    splits: Splits
    dim: int

    def reachable_cells(self, queries: DataFrame) -> DataFrame:
        """All cells that may hold a row within ``limit``, a squared distance, of a query: ``queries`` with ``cell``."""
        splits, dim = self.splits, self.dim

        def run(batches):
            for batch in batches:
                limit = batch.column(batch.schema.get_field_index("limit")).to_numpy(zero_copy_only=False)
                x = _vectors(batch, dim)
                for a in range(0, len(x), 1000):
                    row, cell = splits.within(x[a:a + 1000], limit[a:a + 1000])
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row + a)).columns, pa.array(cell)], names=[*batch.schema.names, "cell"])

        return queries.mapInArrow(run, T.StructType([*queries.schema.fields, T.StructField("cell", T.LongType())]))

    def search(self, queries: DataFrame, k: int, rule: str = "keep", exclude_self: bool = False,
               only_nearest: bool = False, **blocks) -> DataFrame:
        """Candidates that hold every query's top k by ``rule``, for :func:`merge_topk`.

        ``only_nearest`` stops after each query's own cell, which makes the search
        approximate.  If the index has a ``day``, so must the queries, and they find
        only rows of earlier days.
        """
        queries = queries.select("id", F.col("features").cast("array<double>").alias("features"), *[c for c in self.rows.columns if c == "day"])
        own = _with_cell(queries.withColumn("limit", F.lit(math.inf)), self.splits, self.dim)
        first = _topk_in_cells(own, self.rows, k, rule, self.dim, exclude_self, **blocks)
        if only_nearest:
            return first
        first = materialize(first)
        # k distinct distances reach at least as far as k rows
        kept = merge_topk(first, k, "keep" if rule == "keep" else "distinct").groupBy(F.col("query_id").alias("id"))
        limits = kept.agg(F.when(F.count(F.lit(1)) >= k, F.max("dist2")).alias("limit"))
        bounded = _with_cell(queries.join(limits, "id", "left").fillna(math.inf, ["limit"]), self.splits, self.dim)
        rest = self.reachable_cells(bounded.withColumnRenamed("cell", "own")).where("cell != own").drop("own")
        rest = materialize(rest)
        # far queries compare more rows and crowd in few cells: smaller blocks spread them, but each block
        # costs a copy of its cell, so there are no more than keep all task slots at work
        share = rest.count() // (8 * default_parallelism(rest.sparkSession))
        blocks = {"query_block_rows": min(max(share, 2_000), 20_000)} | blocks
        return first.unionByName(_topk_in_cells(rest, self.rows, k, rule, self.dim, exclude_self, **blocks))


def build_cell_index(train: DataFrame, cells: int | None = None, seed: int = 13) -> CellIndex | None:
    """File ``train`` (``id, features, label`` and perhaps ``day``) under about ``cells`` cells.

    By default a cell has up to ``CELL_ROWS`` rows, and there are enough cells to keep all
    task slots at work.  The splits are fitted to ``SAMPLE`` rows for each cell, drawn by a
    seeded hash; only these and the bounds of the cells reach the driver.  An empty table
    has no index.
    """
    n, dim = rows_and_width(train)
    if not n:
        return None
    if cells is None:
        rows = min(max(n / (4 * default_parallelism(train.sparkSession)), LEAST_CELL_ROWS), CELL_ROWS)
        cells = min(math.ceil(n / rows), MOST_CELLS)
    finite = F.forall("features", lambda v: F.abs(v) < math.inf)
    sample = train.where(finite).select("id", F.col("features").cast("array<double>").alias("features"))
    drawn = sample.orderBy(sample_key(seed, 0, "id"), "id").limit(SAMPLE * cells).select("features").toArrow() if cells > 1 else None
    x = drawn["features"].combine_chunks().flatten().to_numpy().reshape(-1, dim) if drawn else np.zeros((0, dim))
    splits = Splits.fit(x, cells)
    columns = [c for c in ("id", "label", "day") if c in train.columns]
    filed = materialize(_with_cell(train.select(*columns, F.col("features").cast("array<double>").alias("features")), splits, dim))
    bound = lambda least: F.array(*[least(F.col("features")[j]) for j in range(dim)])
    table = materialize(filed.groupBy(F.col("cell").alias("id")).agg(F.count(F.lit(1)).alias("n"), bound(F.min).alias("low"), bound(F.max).alias("high")))
    splits = splits.bounded({r["id"]: (r["low"], r["high"]) for r in table.collect()}, dim)
    return CellIndex(filed, table.select("id", "n"), splits, dim)
