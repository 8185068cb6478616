"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions in several random ways, shifted, and
ordered along a Hilbert curve, which keeps near points near.  Each ordering is cut
into blocks of about equal size.  A query meets the vectors in the blocks around
its own on every curve; the nearest ones of all windows are merged and ranked by
the exact cosine.

How far a window must reach depends on the data.  It is set from a sample of
queries whose true neighbours are found by brute force: the smallest reach that
covers the wanted share of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

NEIGHBOURS = 5
CURVES = 4
DIMENSIONS, BITS = 6, 8          # of the projected points
BLOCK_ROWS = 2_000
SAMPLE = 20_000                  # vectors that place the block borders and the value range
TRIALS = 200                     # queries that set the windows' reach
RECALL = 0.96                    # share of the trials' true neighbours the windows must cover
SEED = 11


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (integers of ``bits`` bits) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):                 # undo the turns of each finer square
        low = (1 << bit) - 1
        for i in range(dims):
            turned = (x[i] >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= parity
    out = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            out = out << 1 | (x[i] >> bit) & 1
    return out


class Curves:
    """Projections, shifts and block borders of all curves."""

    def __init__(self, sample: np.ndarray, ids: np.ndarray, rows: int):
        random = np.random.default_rng(SEED)
        self.maps = [np.linalg.qr(random.normal(size=(sample.shape[1], min(DIMENSIONS, sample.shape[1]))))[0] for _ in range(CURVES)]
        self.shifts = random.random((CURVES, 1, self.maps[0].shape[1])) * 0.5
        self.reach = np.quantile(np.abs(sample @ self.maps[0]), 0.99) or 1.0
        self.blocks = max(1, min(rows // BLOCK_ROWS, len(sample) // 4))
        cuts = (np.arange(1, self.blocks) * len(sample)) // self.blocks
        self.borders = [np.sort(k)[cuts] for k in self._keys(sample, ids)]

    def _keys(self, unit: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
        out = []
        for project, shift in zip(self.maps, self.shifts, strict=True):
            place = ((unit @ project) / self.reach + 1) / 3 + shift * 2 / 3
            grid = np.clip(place * (1 << BITS), 0, (1 << BITS) - 1)
            # equal places are told apart by the id, so that copies do not fill one block
            out.append(hilbert_keys(grid) << 15 | (ids * 0x9E3779B1 >> 7) & 0x7FFF)
        return out

    def places(self, unit: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Block of each vector on each curve."""
        return np.stack([np.searchsorted(b, k, side="right") for b, k in zip(self.borders, self._keys(unit, ids), strict=True)], axis=1)


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _nearest(queries, query_ids, vectors, ids, k=NEIGHBOURS):
    """The k nearest of ``vectors`` to each query as ``query, id, score``; both sides have unit length."""
    if not len(queries) or not len(vectors):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    score = np.round(queries @ vectors.T, 12)          # equal vectors must tie whatever their place in the product
    score[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(score, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -2.0)
    q, v = np.nonzero((score >= least[:, None]) & (score >= -2))
    order = np.lexsort((ids[v], -score[q, v], q))
    q, v = q[order], v[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    q, v = q[rank < k], v[rank < k]
    return query_ids[q], ids[v], score[q, v]


_FOUND = "query_id long, vec_id long, score double"


def _found(parts) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.Table.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and unit-length ``unit`` of all vectors with a direction: none that is null,
    zero, of another length than most, or holds a null or non-finite component."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), value.alias("v")).where(finite)
    most = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    return (rows.where(F.size("v") == (most["n"] if most else 0)).withColumn("size", size).where("size > 0")
            .select("id", F.transform("v", lambda x: x / F.col("size")).alias("unit")))


def nearest_neighbours(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors by cosine for the rows where ``is_query`` (a condition on ``id``) holds.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the
    smaller id.  Repeated ids are one vector each, but never their own neighbour.
    """
    spark = vectors.sparkSession
    rows = materialize(usable_vectors(vectors, id_col, vector_col))
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    draw = lambda df, n: df.orderBy(F.xxhash64("id")).limit(n).toArrow()
    sample = draw(rows, SAMPLE)
    curves = Curves(_matrix(sample["unit"]), sample["id"].to_numpy(), total)
    trials = draw(rows.where(is_query), TRIALS)
    trial_ids, trial_units = trials["id"].to_numpy(), _matrix(trials["unit"]) if trials.num_rows else np.zeros((0, 1))

    def brute(batches):
        for batch in batches:
            ids, units = batch.column(0).to_numpy(), _matrix(batch.column(1))
            query, vec, score = _nearest(trial_units, trial_ids, units, ids, k)
            place = dict(zip(ids.tolist(), curves.places(units, ids), strict=True))
            own = dict(zip(trial_ids.tolist(), curves.places(trial_units, trial_ids), strict=True)) if len(query) else {}
            gap = [int(np.abs(place[v] - own[q]).min()) for q, v in zip(query.tolist(), vec.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(vec), pa.array(score), pa.array(gap, pa.int64())],
                                             names=["query_id", "vec_id", "score", "gap"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    gaps = (rows.mapInArrow(brute, _FOUND + ", gap long").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("gap").toPandas()["gap"].to_numpy())       # at most TRIALS * k numbers
    reach = int(np.quantile(gaps, recall, method="higher")) if len(gaps) else 0

    def place(batches):
        for batch in batches:
            blocks = curves.places(_matrix(batch.column(1)), batch.column(0).to_numpy()) + np.arange(CURVES) * curves.blocks
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(np.arange(len(blocks) + 1, dtype=np.int32) * CURVES),
                                                          pa.array(blocks.astype(np.int64).ravel()))], names=["id", "unit", "blocks"])

    placed = rows.mapInArrow(place, "id long, unit array<double>, blocks array<long>")
    filed = placed.select("id", "unit", F.explode("blocks").alias("block"))
    curve = F.floor(F.col("block") / curves.blocks) * curves.blocks
    window = F.sequence(F.greatest(F.col("block") - reach, curve), F.least(F.col("block") + reach, curve + curves.blocks - 1))
    asked = filed.where(is_query).select("id", "unit", F.explode(window).alias("block"))

    def search(left, right):
        if not left.num_rows or not right.num_rows:
            return _found([])
        ids, units, asks, queries = left["id"].to_numpy(), _matrix(left["unit"]), right["id"].to_numpy(), _matrix(right["unit"])
        return _found([_nearest(queries[a:a + 500], asks[a:a + 500], units, ids, k) for a in range(0, len(asks), 500)])

    found = filed.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(search, _FOUND)
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
