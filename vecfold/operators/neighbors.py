"""Exact k-nearest-neighbour search as a blocked nested-loop join.

Exact kNN must compare every query with every training row.  Doing that as a
Spark cross join would emit |Q| x |T| rows and sort them; instead both sides are
cut into hash blocks of bounded size, each query block is paired with each
training block through an equi-join key (the query block id times the number
of training blocks plus the training block id), and one pandas task per block
pair keeps only the partial top-k of every query, leaving out rows that lie
beyond what the query has found.  Spark then merges at most ``k`` partial rows per query and
training block with a window top-k.

* Shuffle volume is ``|Q| * Bt + |T| * Bq`` rows, chosen through the block
  sizes; no side is broadcast, so neither may outgrow executor memory.
* Blocks come from a hash of unique ids, so they are balanced whatever the data
  (duplicate vectors or a hot class do not create a hot block).
* Each group holds at most one query block and one training block, so the
  memory of one task is bounded by the block sizes, never by the data size.

Two neighbour rules are supported:

``keep``      the k rows of smallest ``(dist2, neighbor_id)``; equidistant rows
              each take a slot and the lower id wins the boundary.
``distinct``  the k smallest distinct distances; at each, the training row with
              the highest id stands for the distance.

Both are exact after the merge: a row in the global top-k is also in the top-k
of its own block, and so is the highest-id row of any globally kept distance.
The blocks' candidates under ``both`` hold those of either rule, each row once.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.distance import squared_distance, squared_distance_to
from ..session import default_parallelism

# The block kernels run in Python workers; ship them by value so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEIGHBOR_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("dist2", T.DoubleType()),
])

# Rows of a run of near vectors inside one task, and training runs met at once:
# at most 4 million distances (8 bytes each).
_TRAIN_RUN, _LEAST_QUERY_RUN, _QUERY_RUN, _MOST_RUNS = 128, 4, 64, 488


def vector_width(df: DataFrame, col: str = "features") -> int:
    """Common length of a vector column; raises on ragged or empty input.

    Mixed widths would make distances silently wrong (missing elements), so the
    check runs one small aggregate before any distance is computed.
    """
    row = df.agg(F.min(F.size(col)).alias("lo"), F.max(F.size(col)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0
    if row["lo"] != row["hi"]:
        raise ValueError(f"vectors of unequal length in {col}: {row['lo']} to {row['hi']}")
    return int(row["lo"])


def rows_and_width(df: DataFrame, col: str = "features") -> tuple[int, int | None]:
    """Row count and common vector length from one aggregate pass; raises on
    ragged vectors (``None`` width for an empty input)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(F.size(col)).alias("lo"), F.max(F.size(col)).alias("hi")).first()
    if row["lo"] is not None and row["lo"] != row["hi"]:
        raise ValueError(f"vectors of unequal length in {col}: {row['lo']} to {row['hi']}")
    return int(row["n"]), (None if row["lo"] is None else int(row["lo"]))


def flat_columns(dim: int, label: bool) -> list:
    """``id``, ``label`` (null without one) and each vector element as a column of its own."""
    cols = [F.col("id").cast("long").alias("id")]
    cols.append(F.col("label").cast("int").alias("label") if label else F.lit(None).cast("int").alias("label"))
    cols += [F.col("features").getItem(i).cast("double").alias(f"x{i}") for i in range(dim)]
    return cols


def plan_blocks(n_queries: int, n_train: int, parallelism: int,
                query_block_rows: int = 2_000, train_block_rows: int = 20_000) -> tuple[int, int]:
    """Numbers of query and training blocks.

    Blocks are at most the given sizes; if that leaves fewer block pairs than
    twice the task slots, blocks are split further (down to 64 query rows or
    1,000 training rows) so every slot has work.
    """
    bq = max(1, math.ceil(n_queries / query_block_rows))
    bt = max(1, math.ceil(n_train / train_block_rows))
    while bq * bt < 2 * parallelism:
        if n_train / (bt * 2) >= 1_000:
            bt *= 2
        elif n_queries / (bq * 2) >= 64:
            bq *= 2
        else:
            break
    return bq, bt


def near_runs(x: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors that puts near ones together, and where its runs of at most ``size`` begin.

    Runs are halved along their longest side until they are short enough.
    """
    order, starts = np.arange(len(x)), np.array([0, len(x)])
    while np.diff(starts).max() > size:
        run = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        here = x[order]
        sides = np.maximum.reduceat(here, starts[:-1]) - np.minimum.reduceat(here, starts[:-1])
        order = order[np.lexsort((here[np.arange(len(x)), sides.argmax(axis=1)[run]], run))]
        middle = (starts[:-1] + starts[1:] + 1) // 2
        starts = np.unique(np.concatenate([starts, middle]))
    return order, starts


def _without_idle_copies(x: np.ndarray, day: np.ndarray, k: int, rule: str) -> np.ndarray:
    """Rows, in order of id, that can be a neighbour: of equal vectors only the first ``k`` and the last.

    One more of each stays, as a query may have to leave itself out.
    """
    order = np.lexsort((day, *x.T))
    here, days = x[order], day[order]
    first = np.append(True, (here[1:] != here[:-1]).any(axis=1) | (days[1:] != days[:-1]))
    starts = np.flatnonzero(first)
    sizes = np.diff(np.append(starts, len(x)))
    place = np.arange(len(x)) - np.repeat(starts, sizes)
    keep = np.zeros(len(x), bool)
    if rule != "distinct":
        keep |= place <= k
    if rule != "keep":
        keep |= place >= np.repeat(sizes, sizes) - 2
    return np.sort(order[keep])


def _least(d: np.ndarray, k: int, rule: str, apart) -> np.ndarray:
    """The ``k`` smallest values of every row, or ``k`` of its smallest that are surely distinct: more than ``apart``."""
    if rule == "keep":
        return np.partition(d, k - 1, axis=1)[:, :k]
    out = [d.min(axis=1)]
    while len(out) < k:
        out.append(np.where(d > (out[-1] + apart(out[-1]))[:, None], d, np.inf).min(axis=1))
    return np.stack(out, axis=1)


def _rounded_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances from rows ``-2q, |q|^2, 1`` and ``t, 1, |t|^2``."""
    return left @ right.T


def _rounding(norm: np.ndarray, dist: np.ndarray) -> np.ndarray:
    """More than what a distance up to ``dist`` from a vector of squared length ``norm`` can be off in a matrix product.

    Infinite well before a squared length is, so that no row is passed over for an overflow.
    """
    return (norm + dist) * 1e9 * 1e-19


def _ranked(query: np.ndarray, dist: np.ndarray, ids: np.ndarray, k: int, rule: str) -> np.ndarray:
    """Places of the candidates that ``rule`` keeps."""
    order = np.lexsort((ids, dist, query))
    q, d = query[order], dist[order]
    new_query = np.append(True, q[1:] != q[:-1])[:len(q)]
    new_dist = new_query | np.append(True, d[1:] != d[:-1])[:len(q)]
    start = np.flatnonzero(new_query)[np.cumsum(new_query) - 1]
    keep = np.zeros(len(q), bool)
    if rule != "distinct":
        keep |= np.arange(len(q)) - start < k
    if rule != "keep":
        level = np.cumsum(new_dist)
        keep |= np.append(new_dist[1:], True)[:len(q)] & (level - level[start] < k)
    return order[keep]


def block_topk(k: int, rule: str, exclude_self: bool, dim: int):
    """Task that finds each query's best rows of one block of training rows.

    Both sides are put in short runs of near vectors.  A run of queries meets the
    training runs by the distance of their bounding boxes, and stops at the first that
    is farther than what its queries have found.  A column ``limit`` gives squared
    distances beyond which a query needs nothing; with a column ``day``, queries only
    find rows of earlier days.
    """
    xcols = [f"x{i}" for i in range(dim)]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[np.isfinite(pdf[xcols].to_numpy(dtype=np.float64)).all(axis=1)]
        q = pdf[pdf["_role"] == 0]
        t = pdf[pdf["_role"] == 1].sort_values("id", kind="stable")
        if len(q) == 0 or len(t) == 0:
            return pd.DataFrame({"query_id": pd.Series([], dtype="int64"),
                                 "neighbor_id": pd.Series([], dtype="int64"),
                                 "label": pd.Series([], dtype="Int32"),
                                 "dist2": pd.Series([], dtype="float64")})
        days = "day" in pdf.columns
        t = t.iloc[_without_idle_copies(t[xcols].to_numpy(dtype=np.float64), t["day" if days else "_role"].to_numpy(), k, rule)]
        order, starts = near_runs(t[xcols].to_numpy(dtype=np.float64), _TRAIN_RUN)
        t = t.iloc[order]
        # few queries lie far apart: shorter runs keep their bounds narrow
        run_rows = min(max(_TRAIN_RUN * len(q) // len(t), _LEAST_QUERY_RUN), _QUERY_RUN)
        order, cuts = near_runs(q[xcols].to_numpy(dtype=np.float64), run_rows)
        q = q.iloc[order]
        qx, tx = (np.ascontiguousarray(s[xcols].to_numpy(dtype=np.float64)) for s in (q, t))
        qid, tid = (s["id"].to_numpy(dtype=np.int64) for s in (q, t))
        qday, tday = (s["day"].to_numpy() if days else None for s in (q, t))
        limit = q["limit"].to_numpy(dtype=np.float64).copy() if "limit" in q else np.full(len(q), np.inf)
        low, high = np.minimum.reduceat(tx, starts[:-1]), np.maximum.reduceat(tx, starts[:-1])
        # one matrix product gives all distances, but rounds: rows it finds near are measured exactly
        middle = np.median(tx, axis=0)
        qc, tc = qx - middle, tx - middle
        norm = (qc * qc).sum(axis=1)
        left = np.column_stack([-2 * qc, norm, np.ones(len(qc))])
        right = np.column_stack([tc, np.ones(len(tc)), (tc * tc).sum(axis=1)])
        most = k + exclude_self                                  # one of them may be the query itself
        found = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            gap = np.maximum(np.maximum(low - qx[a:b].max(axis=0), qx[a:b].min(axis=0) - high), 0)
            bound = (gap * gap).sum(axis=1) * (1 - 1e-9)         # less than any rounded distance
            near = np.argsort(bound, kind="stable")
            best = np.full((b - a, most), np.inf)
            live, at, take, here = np.arange(a, b), 0, 4, []
            while at < len(near):
                live = live[bound[near[at]] <= limit[live]]
                if not len(live):
                    break
                runs = near[at:at + take]
                runs = runs[bound[runs] <= limit[live].max()]
                cols = np.concatenate([np.arange(starts[r], starts[r + 1]) for r in runs])
                at, take = at + take, min(2 * take, _MOST_RUNS)
                d = _rounded_distances(left[live], right[cols])
                if days:
                    d[qday[live, None] <= tday[None, cols]] = np.inf
                hit = ~(d.min(axis=1) > limit[live] + _rounding(norm[live], limit[live]))
                if not hit.any():
                    continue
                now, d = (live, d) if hit.all() else (live[hit], d[hit])
                best[now - a] = _least(np.concatenate([best[now - a], d], axis=1), most, rule, lambda x, n=norm[now]: 2 * _rounding(n, x))
                reach = np.maximum(best[now - a].max(axis=1), 0)
                limit[now] = np.fmin(limit[now], reach + _rounding(norm[now], reach))
                row, col = np.nonzero(~(d > (limit[now] + _rounding(norm[now], limit[now]))[:, None]))
                row, col = now[row], cols[col]
                dist = np.zeros(len(row))
                for j in range(dim):  # left-to-right sum, as the SQL expressions do
                    diff = qx[row, j] - tx[col, j]
                    dist += diff * diff
                fits = (dist <= limit[row]) & (dist < np.inf)
                if exclude_self:
                    fits &= qid[row] != tid[col]
                if days:
                    fits &= qday[row] > tday[col]
                here.append((row[fits], col[fits], dist[fits]))
            if here:
                row, col, dist = (np.concatenate(c) for c in zip(*here, strict=True))
                some = np.flatnonzero(dist <= limit[row])
                some = some[_ranked(row[some], dist[some], tid[col[some]], k, rule)]
                found.append((row[some], col[some], dist[some]))
        row, col, dist = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3
        return pd.DataFrame({"query_id": qid[row], "neighbor_id": tid[col],
                             "label": pd.array(t["label"].to_numpy()[col], dtype="Int32"), "dist2": dist.astype(float)})

    return run


def partial_topk(queries: DataFrame, train: DataFrame, k: int, rule: str = "keep",
                 exclude_self: bool = False, dim: int | None = None,
                 query_block_rows: int = 2_000, train_block_rows: int = 20_000, sizes=None) -> DataFrame:
    """Per query and training block, the block-local top-k (``NEIGHBOR_SCHEMA``).

    ``queries`` has ``id, features``; ``train`` has ``id, features, label``.
    Ids must be unique on each side.  With ``exclude_self`` a training row never
    neighbours the query of the same id (leave-one-out).  ``sizes`` passes the
    ``(rows, width)`` of both sides when the caller has already counted them.
    """
    if rule not in ("keep", "distinct", "both"):
        raise ValueError("rule must be 'keep', 'distinct' or 'both'")
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    (nq, wq), (nt, wt) = sizes or (rows_and_width(queries), rows_and_width(train))
    if wq is not None and wt is not None and wq != wt:
        raise ValueError(f"query vectors have {wq} elements, training vectors {wt}")
    if dim is None:
        dim = wq if wq is not None else (wt or 0)
    bq, bt = plan_blocks(nq, nt, default_parallelism(spark), query_block_rows, train_block_rows)
    groups = bq * bt
    q = (queries.select(*flat_columns(dim, False),
                        F.explode(F.sequence(F.lit(0), F.lit(bt - 1)).cast("array<long>")).alias("_tb"))
         .withColumn("_role", F.lit(0).cast("byte"))
         .withColumn("_g", F.pmod(F.xxhash64("id", F.lit(17)), F.lit(bq)) * bt + F.col("_tb"))
         .drop("_tb"))
    t = (train.select(*flat_columns(dim, True),
                      F.explode(F.sequence(F.lit(0), F.lit(bq - 1)).cast("array<long>")).alias("_qb"))
         .withColumn("_role", F.lit(1).cast("byte"))
         .withColumn("_g", F.col("_qb") * bt + F.pmod(F.xxhash64("id", F.lit(29)), F.lit(bt)))
         .drop("_qb"))
    both = q.unionByName(t).repartitionByRange(groups, "_g")
    return both.groupBy("_g").applyInPandas(block_topk(k, rule, exclude_self, dim), NEIGHBOR_SCHEMA)


def merge_topk(partial: DataFrame, k: int, rule: str = "keep") -> DataFrame:
    """Global top-k per query from block-local candidates (adds 1-based ``rank``)."""
    if rule == "distinct":
        partial = (partial.groupBy("query_id", "dist2")
                   .agg(F.max(F.struct("neighbor_id", "label")).alias("_best"))
                   .select("query_id", F.col("_best.neighbor_id").alias("neighbor_id"),
                           F.col("_best.label").alias("label"), "dist2"))
    w = Window.partitionBy("query_id").orderBy("dist2", "neighbor_id")
    return (partial.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "label", "dist2"))


def knn_join(queries: DataFrame, train: DataFrame, k: int = 3, exclude_self: bool = False,
             **block_opts) -> DataFrame:
    """The k nearest training rows of every query; equidistant rows each take a
    slot and the lower ``neighbor_id`` wins a tie at the boundary."""
    return merge_topk(partial_topk(queries, train, k, "keep", exclude_self, **block_opts), k, "keep")


def knn_join_distinct(queries: DataFrame, train: DataFrame, k: int = 3, **block_opts) -> DataFrame:
    """The k smallest distinct distances of every query, each represented by the
    training row with the highest id at that distance."""
    return merge_topk(partial_topk(queries, train, k, "distinct", **block_opts), k, "distinct")


def pairwise_distances(queries: DataFrame, train: DataFrame, dim: int | None = None,
                       query_block_rows: int = 2_000, train_block_rows: int = 20_000) -> DataFrame:
    """Squared distance of every (query, training row) pair: the full product.

    The product is produced by an equi-join on replicated block keys, so its
    parallelism is the number of block pairs and every join task buffers one
    training block at most; the distance is a compiled column expression.
    """
    nq, wq = rows_and_width(queries)
    nt, wt = rows_and_width(train)
    if wq is not None and wt is not None and wq != wt:
        raise ValueError(f"query vectors have {wq} elements, training vectors {wt}")
    if dim is None:
        dim = wq if wq is not None else (wt or 0)
    bq, bt = plan_blocks(nq, nt, default_parallelism(queries.sparkSession), query_block_rows, train_block_rows)
    q = queries.select(F.col("id").alias("query_id"), F.col("features").alias("_qf"),
                       F.pmod(F.xxhash64("id"), F.lit(bq)).alias("_qb"),
                       F.explode(F.sequence(F.lit(0), F.lit(bt - 1)).cast("array<long>")).alias("_tb"))
    t = train.select(F.col("id").alias("neighbor_id"), "label", F.col("features").alias("_tf"),
                     F.explode(F.sequence(F.lit(0), F.lit(bq - 1)).cast("array<long>")).alias("_qb"),
                     F.pmod(F.xxhash64("id"), F.lit(bt)).alias("_tb"))
    joined = q.join(t, ["_qb", "_tb"])
    return joined.select("query_id", "neighbor_id", "label", squared_distance("_qf", "_tf", dim).alias("dist2"))


def nearest_neighbors(train: DataFrame, vector, k: int = 3) -> DataFrame:
    """The k training rows nearest one probe vector (all rows when fewer).

    A distributed top-k: each partition keeps its own k best rows and a single
    merge picks the global k, so nothing is sorted in full.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    scored = train.select(F.col("id").alias("neighbor_id"), "label",
                          squared_distance_to("features", vector).alias("dist2"))
    top = scored.orderBy("dist2", "neighbor_id").limit(k)
    w = Window.orderBy("dist2", "neighbor_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "neighbor_id", "label", "dist2")
