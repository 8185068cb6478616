"""Per-cluster statistics of a nearest-centre assignment, computed in batches.

One Lloyd step needs, for every cluster, the number of points assigned, the
sum of their coordinates and of their squared distances.  Evaluating a
distance per (point, centre, dimension) as Spark expressions either compiles a
very large method (beyond the JVM's 64 KB limit for many centres) or runs the
array lambdas interpreted.  Here the points stream through ``mapInPandas`` as
Arrow batches; NumPy computes the distance matrix of a batch to all centres,
takes the arg-min (the first, so the lowest id wins ties) and reduces the batch
to one row per (centre set, cluster).  Spark then adds the partial rows, so only
``k`` rows per batch leave each task, however hot a cluster is.

Distances are summed over dimensions in index order, the same order as the SQL
expressions, so assignments agree bit for bit with them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kernels run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _schema(dim: int, means: bool, extent: bool) -> T.StructType:
    fields = [T.StructField("set_name", T.StringType()), T.StructField("cluster_id", T.IntegerType()),
              T.StructField("n", T.LongType()), T.StructField("sse", T.DoubleType())]
    fields += [T.StructField(f"s{j}", T.DoubleType()) for j in range(dim)]
    if means:
        fields.append(T.StructField("sse_mean", T.DoubleType()))
    if extent:
        fields += [T.StructField(f"lo{j}", T.DoubleType()) for j in range(dim)]
        fields += [T.StructField(f"hi{j}", T.DoubleType()) for j in range(dim)]
    return T.StructType(fields)


def _kernel(center_sets: dict, dim: int, about_mean: bool, extent: bool, metric: str, within=None):
    names = sorted(center_sets)
    if within is not None:
        parent_ids = np.array([c for c, _ in within[0]], dtype=np.int64)
        parents = np.array([v for _, v in within[0]], dtype=np.float64)
        keep_id = int(within[1])
    ids = {n: np.array([c for c, _ in center_sets[n]], dtype=np.int64) for n in names}
    cs = {n: np.array([v for _, v in center_sets[n]], dtype=np.float64) for n in names}
    xcols = [f"x{j}" for j in range(dim)]

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = pdf[xcols].to_numpy(dtype=np.float64)
            if within is not None:
                pd2 = np.zeros((len(X), len(parents)), dtype=np.float64)
                for j in range(dim):
                    diff = X[:, j, None] - parents[None, :, j]
                    pd2 += diff * diff
                X = X[parent_ids[np.argmin(pd2, axis=1)] == keep_id]
                if len(X) == 0:
                    continue
            for name in names:
                C = cs[name]
                d = np.zeros((len(X), len(C)), dtype=np.float64)
                for j in range(dim):
                    diff = X[:, j, None] - C[None, :, j]
                    d += diff * diff
                a = np.argmin(np.sqrt(d) if metric == "euclidean" else d, axis=1)
                k = len(C)
                n = np.bincount(a, minlength=k)
                out = {"set_name": name, "cluster_id": ids[name].astype(np.int32), "n": n.astype(np.int64),
                       "sse": np.bincount(a, weights=d[np.arange(len(X)), a], minlength=k)}
                for j in range(dim):
                    out[f"s{j}"] = np.bincount(a, weights=X[:, j], minlength=k)
                if about_mean:
                    e = np.zeros(len(X))
                    for j in range(dim):
                        diff = X[:, j] - (out[f"s{j}"] / np.maximum(n, 1))[a]
                        e += diff * diff
                    out["sse_mean"] = np.bincount(a, weights=e, minlength=k)
                if extent:
                    for j in range(dim):
                        lo = np.full(k, np.inf)
                        hi = np.full(k, -np.inf)
                        np.minimum.at(lo, a, X[:, j])
                        np.maximum.at(hi, a, X[:, j])
                        out[f"lo{j}"] = lo
                        out[f"hi{j}"] = hi
                frame = pd.DataFrame(out)
                yield frame[frame["n"] > 0]

    return run


def _combined(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial rows added up to one per set and cluster.

    Errors about the partial means become errors about the common mean by what
    the means lie apart, so nothing is lost to cancellation however far the
    points are from zero.
    """
    keys = ["set_name", "cluster_id"]
    how = {c: "min" if c.startswith("lo") else "max" if c.startswith("hi") else "sum" for c in rows.columns if c not in keys}
    total = rows.groupby(keys, as_index=False).agg(how)
    if "sse_mean" in rows:
        both = rows.merge(total, on=keys, suffixes=("", "_all"))
        sums = [c for c in rows.columns if c[0] == "s" and c[1:].isdigit()]
        both["apart"] = both["n"] * sum((both[c] / both["n"] - both[c + "_all"] / both["n_all"]) ** 2 for c in sums)
        total["sse_mean"] += both.groupby(keys)["apart"].sum().to_numpy()
    return total[rows.columns]


def _per_task(kernel):
    """Add up the partial rows of all batches of a task, so that each task sends
    at most one row per centre, however many batches it read."""
    def run(batches):
        total = None
        for frame in kernel(batches):
            total = frame if total is None else _combined(pd.concat([total, frame]))
        if total is not None:
            yield total

    return run


def flat(points: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """``x0 .. x{dim-1}`` columns of a vector column, for Arrow transfer."""
    return points.select(*[F.col(features).getItem(j).cast("double").alias(f"x{j}") for j in range(dim)])


def assignment_stats(points: DataFrame, center_sets: dict, dim: int, about_mean: bool = False,
                     extent: bool = False, metric: str = "squared", within=None) -> dict:
    """Per (set, cluster) with points: ``n``, ``sse`` (about the assigned
    centre), ``center`` (mean of the points) and optionally ``sse_mean`` (about
    that mean) and ``lo``/``hi`` (per-dimension range), all from one pass.

    ``within=(parent_centers, cluster_id)`` restricts the points to those whose
    nearest parent centre is ``cluster_id`` (lowest id on ties), so one
    cluster's members are refined without materialising them.

    Returns ``{set_name: {cluster_id: stats}}``; only these few rows reach the
    driver.
    """
    schema = _schema(dim, about_mean, extent)
    part = flat(points, dim).mapInPandas(_per_task(_kernel(center_sets, dim, about_mean, extent, metric, within)), schema)
    aggs = [F.sum("n").alias("n"), F.sum("sse").alias("sse")] + [F.sum(f"s{j}").alias(f"s{j}") for j in range(dim)]
    if extent:
        aggs += [F.min(f"lo{j}").alias(f"lo{j}") for j in range(dim)]
        aggs += [F.max(f"hi{j}").alias(f"hi{j}") for j in range(dim)]
    out: dict = {}
    clusters = part.groupBy("set_name", "cluster_id")
    # a cluster has at most one partial row from each task
    for r in (clusters.applyInPandas(_combined, schema) if about_mean else clusters.agg(*aggs)).collect():
        n = int(r["n"])
        st = {"n": n, "sse": float(r["sse"]), "center": [float(r[f"s{j}"]) / n for j in range(dim)]}
        if about_mean:
            st["sse_mean"] = float(r["sse_mean"])
        if extent:
            st["lo"] = [float(r[f"lo{j}"]) for j in range(dim)]
            st["hi"] = [float(r[f"hi{j}"]) for j in range(dim)]
        out.setdefault(r["set_name"], {})[int(r["cluster_id"])] = st
    return out


def _rows_kernel(center_sets: dict, dim: int, keep_features: bool, metric: str):
    names = sorted(center_sets)
    ids = {n: np.array([c for c, _ in center_sets[n]], dtype=np.int32) for n in names}
    cs = {n: np.array([v for _, v in center_sets[n]], dtype=np.float64) for n in names}
    xcols = [f"x{j}" for j in range(dim)]

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = pdf[xcols].to_numpy(dtype=np.float64)
            pid = pdf["id"].to_numpy(dtype=np.int64)
            for name in names:
                C = cs[name]
                d = np.zeros((len(X), len(C)), dtype=np.float64)
                for j in range(dim):
                    diff = X[:, j, None] - C[None, :, j]
                    d += diff * diff
                a = np.argmin(np.sqrt(d) if metric == "euclidean" else d, axis=1)
                out = pd.DataFrame({"set_name": name, "id": pid, "cluster_id": ids[name][a],
                                    "dist2": d[np.arange(len(X)), a]})
                if keep_features:
                    out["features"] = list(X)
                yield out

    return run


def assign_rows(points: DataFrame, center_sets: dict, dim: int, keep_features: bool = False,
                metric: str = "squared") -> DataFrame:
    """``set_name, id, cluster_id, dist2[, features]``: every point's nearest
    centre under every centre set, from one batched pass over the points."""
    schema = "set_name string, id bigint, cluster_id int, dist2 double" + (
        ", features array<double>" if keep_features else "")
    flat_pts = points.select(F.col("id").cast("long").alias("id"),
                             *[F.col("features").getItem(j).cast("double").alias(f"x{j}") for j in range(dim)])
    return flat_pts.mapInPandas(_rows_kernel(center_sets, dim, keep_features, metric), schema)


def stats_frame(spark, stats: dict, about_mean: bool = False) -> DataFrame:
    """The result of :func:`assignment_stats` as ``set_name, cluster_id, n,
    center, sse[, sse_mean]`` rows."""
    rows = []
    for name, per in stats.items():
        for cid, st in per.items():
            row = [name, int(cid), int(st["n"]), st["center"], float(st["sse"])]
            if about_mean:
                row.append(float(st["sse_mean"]))
            rows.append(tuple(row))
    schema = "set_name string, cluster_id int, n bigint, center array<double>, sse double"
    return spark.createDataFrame(rows, schema + (", sse_mean double" if about_mean else ""))
