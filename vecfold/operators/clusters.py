"""Cluster assignment and per-cluster statistics.

Centres are a handful of vectors (``k`` per set), so they travel inside the
plan as array literals: the nearest-centre assignment is one projection over
the points, an arg-min over per-centre distance expressions, with no join and
no shuffle of the points.  Per-cluster statistics are hash aggregates with a
map-side partial step, so each task sends at most one row per cluster no matter
how many points a hot cluster holds.

Centre sets are passed as ``{set_name: [(cluster_id, [coords...]), ...]}`` or,
for a single set, as ``[(cluster_id, [coords...]), ...]``.  Use
:func:`collect_centers` to turn a small centre table into that form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A centre table above this many coordinates is not a parameter any more.
MAX_CENTER_VALUES = 5_000_000


def collect_centers(centers: DataFrame, set_col: str | None = "set_name") -> dict:
    """Centre sets of a small table as ``{set_name: [(cluster_id, coords), ...]}``.

    The table's size is checked first: centres are model parameters bounded by
    ``k``, never data-sized, and anything larger is refused.
    """
    stats = centers.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("center")).alias("v")).first()
    if stats["v"] is not None and stats["v"] > MAX_CENTER_VALUES:
        raise ValueError(f"centre table too large to use as parameters: {stats['v']} values")
    cols = ([set_col] if set_col else []) + ["cluster_id", "center"]
    out: dict = {}
    for r in centers.select(*cols).collect():
        name = r[set_col] if set_col else None
        out.setdefault(name, []).append((int(r["cluster_id"]), [float(x) for x in r["center"]]))
    for name in out:
        out[name].sort(key=lambda c: c[0])
    return out


def squared_distance_to_array(features: str, center) -> "F.Column":
    """Squared distance to one centre held as an array literal.

    The centre stays a single literal value in the plan, so successive Lloyd
    steps produce the same small plan shape (only the literal changes), which
    keeps planning cheap and lets compiled stage code be reused.
    """
    arr = F.lit([float(x) for x in center])
    sq = F.zip_with(F.col(features), arr, lambda x, y: (x - y) * (x - y))
    return F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v)


def nearest_center(features: str, centers, metric: str = "squared") -> "F.Column":
    """Struct ``(d, cluster_id, dist2)`` of the nearest centre; lowest id wins ties.

    ``array_min`` over ``struct(d, cluster_id, ...)`` orders by the compared
    distance ``d``, then id, so equal centres never hand a point to the higher
    id.  ``metric="euclidean"`` compares square roots (which can tie where the
    squares differ in the last bit); ``dist2`` is always the squared distance.
    """
    def item(cid, c):
        sq = squared_distance_to_array(features, c)
        d = F.sqrt(sq) if metric == "euclidean" else sq
        return F.struct(d.alias("d"), F.lit(int(cid)).alias("cluster_id"), sq.alias("dist2"))

    if metric not in ("squared", "euclidean"):
        raise ValueError("metric must be 'squared' or 'euclidean'")
    items = [item(cid, c) for cid, c in centers]
    if len(items) == 1:
        return items[0]
    return F.array_min(F.array(*items))


def assign(points: DataFrame, centers, features: str = "features", metric: str = "squared") -> DataFrame:
    """Points plus ``cluster_id`` and ``dist2`` to the nearest of one centre set."""
    if isinstance(centers, dict):
        raise TypeError("assign takes one centre set; use assign_sets for several")
    if not centers:
        raise ValueError("no centres")
    best = nearest_center(features, centers, metric)
    return points.withColumn("_best", best).select(
        *points.columns, F.col("_best.cluster_id").alias("cluster_id"), F.col("_best.dist2").alias("dist2"))


def assign_sets(points: DataFrame, center_sets: dict, features: str = "features") -> DataFrame:
    """Points assigned separately under every centre set, one row per (set, point).

    All sets are evaluated in the same pass over the points; the per-set
    results are then exploded into rows.
    """
    per_set = [F.struct(F.lit(name).alias("set_name"), nearest_center(features, cs).alias("_b"))
               for name, cs in sorted(center_sets.items())]
    exploded = points.select(*points.columns, F.explode(F.array(*per_set)).alias("_s"))
    return exploded.select(F.col("_s.set_name").alias("set_name"), *points.columns,
                           F.col("_s._b.cluster_id").alias("cluster_id"), F.col("_s._b.dist2").alias("dist2"))


def _mean_array(prefix: str, dim: int):
    return F.array(*[F.col(f"{prefix}{i}") for i in range(dim)])


def cluster_stats(assigned: DataFrame, dim: int, keys=("cluster_id",), features: str = "features",
                  about_mean: bool = False) -> DataFrame:
    """Per cluster: ``n``, ``center`` (element-wise mean), ``sse`` about the
    assigned centre (sum of ``dist2``) and, with ``about_mean``, ``sse_mean``
    about the cluster's own mean.

    ``sse_mean`` is ``n * sum_i var_pop(x_i)`` from Spark's numerically stable
    moment aggregates, computed in the same pass as the mean.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("dist2").alias("sse")]
    aggs += [F.avg(F.col(features).getItem(i)).alias(f"_m{i}") for i in range(dim)]
    if about_mean:
        aggs += [F.var_pop(F.col(features).getItem(i)).alias(f"_v{i}") for i in range(dim)]
    g = assigned.groupBy(*keys).agg(*aggs)
    cols = [*keys, "n", _mean_array("_m", dim).alias("center"), "sse"]
    if about_mean:
        var_sum = reduce(lambda a, b: a + b, [F.col(f"_v{i}") for i in range(dim)])
        cols.append((var_sum * F.col("n")).alias("sse_mean"))
    return g.select(*cols)


def cluster_members(assigned: DataFrame, cluster_id: int) -> DataFrame:
    """The points of one cluster."""
    return assigned.where(F.col("cluster_id") == F.lit(int(cluster_id)))


def worst_cluster(stats: DataFrame, sse_col: str = "sse", keys=()) -> DataFrame:
    """Cluster of largest error (lowest id on ties), per group of ``keys``."""
    best = F.max(F.struct(F.col(sse_col).alias("sse"), (-F.col("cluster_id")).alias("nid")))
    g = stats.groupBy(*keys).agg(best.alias("_w"))
    return g.select(*keys, (-F.col("_w.nid")).cast("int").alias("cluster_id"), F.col("_w.sse").alias("sse"))


def center_shift(old: dict | list, new: list) -> float:
    """Summed squared movement between two centre lists (ids present in both)."""
    o = dict(old) if not isinstance(old, dict) else old
    total = 0.0
    for cid, c in new:
        if cid in o:
            total += sum((a - b) * (a - b) for a, b in zip(o[cid], c))
    return total


def replace_center(centers: list, cluster_id: int, children: list, placement: str = "append") -> list:
    """Replace one centre by two.

    ``append``: drop the parent, shift later ids down by one, append both
    children.  ``in_place``: the first child takes the parent's id and the
    second is appended.
    """
    ordered = sorted(centers, key=lambda c: c[0])
    if placement == "append":
        kept = [c for cid, c in ordered if cid != cluster_id]
        out = kept + [list(children[0]), list(children[1])]
    elif placement == "in_place":
        out = [list(children[0]) if cid == cluster_id else c for cid, c in ordered]
        out.append(list(children[1]))
    else:
        raise ValueError("placement must be 'append' or 'in_place'")
    return [(i, c) for i, c in enumerate(out)]


def centers_frame(spark, centers: list, set_name: str | None = None) -> DataFrame:
    """A centre list as a DataFrame ``[set_name,] cluster_id, center``."""
    if set_name is None:
        return spark.createDataFrame([(int(i), [float(x) for x in c]) for i, c in centers],
                                     "cluster_id int, center array<double>")
    return spark.createDataFrame([(set_name, int(i), [float(x) for x in c]) for i, c in centers],
                                 "set_name string, cluster_id int, center array<double>")
