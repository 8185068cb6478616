"""Lloyd k-means refinement and the two bisecting k-means variants.

The control loops run on the driver, but only centres (``k`` rows) and
per-cluster statistics cross to it; every pass over the points is a Spark job
over one persisted copy of the points, and each job's plan is the points plus
literal centres, so plans do not grow with the iterations.

Local variant (:func:`bisecting_local`): start from one sampled point; while
there are fewer than k centres, assign all points to all centres, pick the
cluster of largest error that has two or more distinct vectors, split it by a
seeded 2-means over its own members only, drop the parent and append the two
children.

Global variant (:func:`bisecting_global`): start from one sampled point; at
every cluster count run a fixed number of Lloyd steps over all points, then
replace the cluster of largest error about its mean by one random point and
append another.  Every step's clusters form the job's history, which is saved
so a stopped job can resume from its last complete iteration.

Sampling keys are MD5 hashes of ``'seed:draw:id'`` (see
:func:`vecfold.functions.distance.sample_key`): the first centre uses draw 0,
local split ``s`` draw ``s`` and global split ``s`` draws ``2s-1`` and ``2s``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.distance import sample_key
from ..operators.clusters import assign, center_shift, nearest_center, replace_center
from ..operators.lloyd import assignment_stats
from ..operators.neighbors import vector_width


def _persisted(points: DataFrame) -> tuple[DataFrame, bool]:
    """The points to iterate over, persisted; reuses the caller's cache when
    the input is already persisted.  The flag says whether to release it."""
    level = points.storageLevel
    if level.useMemory or level.useDisk:
        return points, False
    return points.select("id", "features").persist(StorageLevel.MEMORY_AND_DISK), True


def smallest_key_points(points: DataFrame, seed: int, draws) -> dict:
    """For each draw number, the point of smallest sampling key (ties to lower id).

    All draws come from one aggregate pass: each is a ``min`` over
    ``struct(key, id, features)``, partially aggregated on every partition.
    """
    draws = list(draws)
    aggs = [F.min(F.struct(sample_key(seed, d, "id").alias("k"), F.col("id"), F.col("features"))).alias(f"d{i}")
            for i, d in enumerate(draws)]
    row = points.agg(*aggs).first()
    out = {}
    for i, d in enumerate(draws):
        v = row[f"d{i}"]
        out[d] = None if v is None else (int(v["id"]), [float(x) for x in v["features"]])
    return out


def lloyd_step(points: DataFrame, centers: list, dim: int, metric: str = "squared", about_mean: bool = False,
               within=None):
    """One Lloyd step: assign, then move every non-empty centre to its mean.

    Returns ``(new_centers, stats)`` where ``stats`` maps cluster id to a dict
    with ``n``, ``center`` (the new mean), ``sse`` (about the old centre) and,
    with ``about_mean``, ``sse_mean`` (about the new mean).  Empty clusters keep their centre.
    """
    stats = assignment_stats(points, {"c": centers}, dim, about_mean, metric=metric, within=within).get("c", {})
    new = [(cid, stats[cid]["center"] if cid in stats else c) for cid, c in centers]
    return new, stats


def refine_centers(points: DataFrame, centers: list, iterations: int = 3, tol: float | None = None,
                   metric: str = "squared", within=None):
    """Lloyd's k-means from given centres.

    Runs ``iterations`` steps, or stops after the first step whose summed
    squared centre movement is at most ``tol``.  Returns
    ``(centers, sizes, steps)`` with the sizes of the last step's assignment.
    """
    dim = len(centers[0][1])
    sizes = {cid: 0 for cid, _ in centers}
    steps = 0
    for _ in range(iterations):
        new, stats = lloyd_step(points, centers, dim, metric, within=within)
        steps += 1
        sizes = {cid: int(stats[cid]["n"]) if cid in stats else 0 for cid, _ in centers}
        shift = center_shift(centers, new)
        centers = new
        if tol is not None and shift <= tol:
            break
    return centers, sizes, steps


def refine_center_sets(points: DataFrame, center_sets: dict, iterations: int = 3, tol: float | None = None):
    """Lloyd's k-means for several centre sets at once.

    One pass over the points per step serves every set still running.
    Returns ``{set_name: (centers, sizes, steps)}``.
    """
    dim = len(next(iter(center_sets.values()))[0][1])
    state = {name: (list(cs), {cid: 0 for cid, _ in cs}, 0) for name, cs in center_sets.items()}
    active = set(center_sets)
    for _ in range(iterations):
        if not active:
            break
        by_set = assignment_stats(points, {n: state[n][0] for n in active}, dim)
        for name in list(active):
            centers, _, steps = state[name]
            st = by_set.get(name, {})
            new = [(cid, st[cid]["center"] if cid in st else c) for cid, c in centers]
            sizes = {cid: int(st[cid]["n"]) if cid in st else 0 for cid, _ in centers}
            shift = center_shift(centers, new)
            state[name] = (new, sizes, steps + 1)
            if tol is not None and shift <= tol:
                active.discard(name)
    return state


def bisect_cluster(members: DataFrame, iterations: int = 3, tol: float = 0.1, seed: int = 1, draw: int = 1,
                   count: bool = True, within=None):
    """Split one cluster in two by a seeded 2-means over its own members.

    Seeds are the two members of smallest sampling key (child 0 has the smaller
    key).  With ``within=(centers, cluster_id)``, ``members`` may be all points
    and the cluster's members are those nearest to ``cluster_id``.  Returns ``(children, sizes)``: the two centres and how many members
    are nearest to each at the end (``None`` unless ``count``).
    """
    pool = members
    if within is not None:
        pool = assign(members, within[0]).where(F.col("cluster_id") == int(within[1])).select("id", "features")
    seeds = (pool.withColumn("_k", sample_key(seed, draw, "id"))
             .orderBy("_k", "id").limit(2).select("features").collect())
    if len(seeds) < 2:
        raise ValueError("a cluster needs two members to be split")
    centers = [(0, [float(x) for x in seeds[0]["features"]]), (1, [float(x) for x in seeds[1]["features"]])]
    centers, _, _ = refine_centers(members, centers, iterations, tol, within=within)
    if not count:
        return [c for _, c in centers], None
    final = assignment_stats(members, {"c": centers}, len(centers[0][1]), within=within).get("c", {})
    return [c for _, c in centers], [final[i]["n"] if i in final else 0 for i in (0, 1)]


def _split_candidates(points: DataFrame, centers: list) -> list:
    """Per cluster: error about the assigned centre and whether it holds two or
    more distinct vectors (some dimension's smallest and largest value differ)."""
    st = assignment_stats(points, {"c": centers}, len(centers[0][1]), extent=True).get("c", {})
    return [(cid, v["sse"], v["lo"] != v["hi"]) for cid, v in sorted(st.items())]


def bisecting_local(points: DataFrame, k: int = 5, iterations: int = 3, tol: float = 0.1, seed: int = 1,
                    record=None) -> list:
    """Local bisecting k-means; returns the centres as ``[(cluster_id, coords)]``.

    Stops early, with fewer than ``k`` centres, when no cluster has two distinct
    vectors left.  ``record``, if given, is called with the centre list after
    the start and after every split.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    pts, own = _persisted(points)
    try:
        first = smallest_key_points(pts, seed, [0])[0]
        if first is None:
            raise ValueError("no points to cluster")
        centers = [(0, first[1])]
        if record:
            record(list(centers))
        split = 0
        while len(centers) < k:
            cand = [c for c in _split_candidates(pts, centers) if c[2]]
            if not cand:
                break
            worst = min(cand, key=lambda c: (-c[1], c[0]))[0]
            split += 1
            # The worst cluster's members are selected inside each pass over
            # the persisted points rather than copied.
            children, _ = bisect_cluster(pts, iterations, tol, seed, split, count=False, within=(centers, worst))
            centers = replace_center(centers, worst, children, "append")
            if record:
                record(list(centers))
        return centers
    finally:
        if own:
            pts.unpersist()


def bisecting_local_by_k(points: DataFrame, ks=range(1, 9), iterations: int = 3, tol: float = 0.1,
                         seed: int = 1) -> dict:
    """Local bisecting centres for several k from one run at the largest k.

    Splits do not depend on the target k, so the centres after ``k - 1`` splits
    of the largest run are the answer for ``k``.
    """
    ks = sorted(set(int(k) for k in ks))
    snaps: list = []
    bisecting_local(points, max(ks), iterations, tol, seed, record=snaps.append)
    return {k: snaps[min(k, len(snaps)) - 1] for k in ks}


def bisecting_global(points: DataFrame, k: int = 5, iterations: int = 3, seed: int = 4123,
                     split: str = "max_sse", state=None, max_steps: int | None = None):
    """Global bisecting k-means.

    Returns ``(centers, history, sse)`` where ``history`` is a list of rows
    ``(num_clusters, iteration, cluster_id, n, center)`` for every non-empty
    cluster after every Lloyd step and ``sse`` maps each cluster id to its error
    about its mean in the last step (0 when empty).  ``split="max_sse"`` replaces the cluster of
    largest error about its mean (empty clusters count 0, lowest id on ties);
    ``split="first"`` always replaces cluster 0.

    ``state`` (a :class:`GlobalState`) persists each step so an interrupted run
    resumes where it stopped; ``max_steps`` stops after that many Lloyd steps
    in this call (the job can then be resumed).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if split not in ("max_sse", "first"):
        raise ValueError("split must be 'max_sse' or 'first'")
    pts, own = _persisted(points)
    try:
        dim = vector_width(pts)
        draws = smallest_key_points(pts, seed, range(0, 2 * (k - 1) + 1))
        if draws[0] is None:
            raise ValueError("no points to cluster")
        history: list = []
        resume = state.last() if state is not None else None
        if resume is None:
            centers = [(0, draws[0][1])]
            c, it, sse = 1, 0, {}
        else:
            c, last_it, centers, sse = resume
            it = last_it + 1
            history = state.history_rows()
        steps = 0
        while True:
            while it < iterations:
                if max_steps is not None and steps >= max_steps:
                    return None, history, sse
                last = it == iterations - 1
                new, stats = lloyd_step(pts, centers, dim, metric="euclidean", about_mean=last)
                sse = {cid: float(stats[cid]["sse_mean"]) if cid in stats and last else 0.0 for cid, _ in centers}
                rows = [(c, it, cid, int(stats[cid]["n"]), [float(x) for x in stats[cid]["center"]])
                        for cid, _ in centers if cid in stats]
                history.extend(rows)
                if state is not None:
                    state.save(c, it, new, {cid: int(stats[cid]["n"]) if cid in stats else 0 for cid, _ in new},
                               sse)
                centers = new
                it += 1
                steps += 1
            if c >= k:
                return centers, history, sse
            if split == "first":
                worst = 0
            else:
                worst = min(((-sse.get(cid, 0.0), cid) for cid, _ in centers))[1]
            s = c
            children = [draws[2 * s - 1][1], draws[2 * s][1]]
            centers = replace_center(centers, worst, children, "in_place")
            c += 1
            it = 0
    finally:
        if own:
            pts.unpersist()


def assignment_summary(points: DataFrame, centers: list) -> DataFrame:
    """Per centre: points assigned, their summed squared distance (0 when empty)
    and their share of all points."""
    spark = points.sparkSession
    st = assignment_stats(points, {"c": centers}, len(centers[0][1])).get("c", {})
    total = sum(v["n"] for v in st.values())
    rows = [(int(cid), st[cid]["n"] if cid in st else 0, st[cid]["sse"] if cid in st else 0.0,
             (st[cid]["n"] if cid in st else 0) / total if total else None) for cid, _ in centers]
    return spark.createDataFrame(rows, "cluster_id int, n bigint, sse double, share double")


def total_sse_by_sets(points: DataFrame, center_sets: dict) -> dict:
    """Sum over all points of the squared distance to the nearest centre, for
    every centre set, from one pass."""
    dim = len(next(iter(center_sets.values()))[0][1])
    st = assignment_stats(points, center_sets, dim)
    return {name: sum(v["sse"] for v in st.get(name, {}).values()) for name in center_sets}


__all__ = ["smallest_key_points", "lloyd_step", "refine_centers", "refine_center_sets", "bisect_cluster",
           "bisecting_local", "bisecting_local_by_k", "bisecting_global", "assignment_summary",
           "total_sse_by_sets", "nearest_center"]
