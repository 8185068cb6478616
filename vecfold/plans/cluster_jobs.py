"""Whole clustering jobs and cluster reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.distance import squared_distance_to
from ..functions.report import cluster_report
from ..operators import clusters as C
from ..operators import lloyd as LL
from ..sources import history as H
from ..sources import lines_sql as S
from ..sources.files import run_folder
from ..sources.ingest import bad_rows
from . import kmeans as KM
from ..session import cached
from .tables import Tables

PROFILE_SET = "k5_profiles"
DIM = 13      # coordinates of the given centres, for the SQL statements below


def _points(spark: SparkSession, root: str) -> tuple[Tables, DataFrame]:
    """The table access and the parsed points; single-pass queries read them
    directly, iterative ones wrap them in :func:`cached`."""
    t = Tables(spark, root)
    return t, t.points()


def assign_all_sets(spark: SparkSession, root: str) -> DataFrame:
    """Nearest centre of every point under every given centre set."""
    t, pts = _points(spark, root)
    a = LL.assign_rows(pts, t.center_sets(), t.point_width)
    return a.select("set_name", F.col("id").alias("line_id"), "cluster_id", "dist2")


def profile_distances(spark: SparkSession, root: str, set_name: str = PROFILE_SET) -> DataFrame:
    """Squared and plain distance from every point to every profile centre."""
    t, pts = _points(spark, root)
    cs = t.centers(set_name)
    per = F.array(*[F.struct(F.lit(cid).alias("cluster_id"), squared_distance_to("features", c).alias("dist2"))
                    for cid, c in cs])
    out = pts.select(F.col("id").alias("line_id"), F.explode(per).alias("_c"))
    return out.select("line_id", F.col("_c.cluster_id").alias("cluster_id"), F.col("_c.dist2").alias("dist2"),
                      F.sqrt(F.col("_c.dist2")).alias("dist"))


def members_of(spark: SparkSession, root: str, set_name: str = PROFILE_SET, cluster_id: int = 2) -> DataFrame:
    """Points of one cluster of a centre set."""
    t, pts = _points(spark, root)
    a = C.cluster_members(LL.assign_rows(pts, {set_name: t.centers(set_name)}, t.point_width, keep_features=True), cluster_id)
    return a.select(F.col("id").alias("line_id"), "features", "dist2")


def _set_stats(spark: SparkSession, root: str, about_mean: bool = False) -> DataFrame:
    """Per-set cluster statistics from one batched pass."""
    t, pts = _points(spark, root)
    sets = t.center_sets()
    stats = LL.assignment_stats(pts, sets, t.point_width, about_mean=about_mean)
    return LL.stats_frame(spark, stats, about_mean)


def centroids_all_sets(spark: SparkSession, root: str) -> DataFrame:
    """Size and mean of every non-empty cluster of every centre set."""
    return _set_stats(spark, root).select("set_name", "cluster_id", "n", "center")


def sse_all_sets(spark: SparkSession, root: str) -> DataFrame:
    """Error of every non-empty cluster about its given centre."""
    return _set_stats(spark, root).select("set_name", "cluster_id", "n", "sse")


def sse_about_mean_all_sets(spark: SparkSession, root: str) -> DataFrame:
    """Error of every non-empty cluster about its own mean."""
    return _set_stats(spark, root, about_mean=True).select("set_name", "cluster_id", "n",
                                                           F.col("sse_mean").alias("sse"))


def worst_per_set(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of largest error about its given centre, per set."""
    return C.worst_cluster(_set_stats(spark, root), keys=("set_name",))


def shift_per_set(spark: SparkSession, root: str) -> DataFrame:
    """How far one Lloyd step moves each centre set."""
    t = Tables(spark, root)
    sets = t.center_sets()
    stats = _set_stats(spark, root).select("set_name", "cluster_id", "center")
    given = spark.createDataFrame([(name, int(cid), [float(x) for x in c]) for name, cs in sets.items()
                                   for cid, c in cs], "set_name string, cluster_id int, given array<double>")
    j = stats.join(F.broadcast(given), ["set_name", "cluster_id"])
    from ..functions.distance import squared_distance
    moved = j.groupBy("set_name").agg(F.sum(squared_distance("given", "center", t.point_width)).alias("shift"),
                                      F.count(F.lit(1)).cast("int").alias("moved"))
    names = spark.createDataFrame([(n,) for n in sets], "set_name string")
    return names.join(moved, "set_name", "left").select(
        "set_name", F.coalesce("shift", F.lit(0.0)).alias("shift"), F.coalesce("moved", F.lit(0)).alias("moved"))


def profile_report(spark: SparkSession, root: str, set_name: str = PROFILE_SET) -> DataFrame:
    """Two-line text report of every non-empty profile cluster."""
    t, pts = _points(spark, root)
    st = LL.stats_frame(spark, LL.assignment_stats(pts, {set_name: t.centers(set_name)}, t.point_width))
    return st.select("cluster_id", cluster_report("n", "center").alias("report"))


def refine_all_sets(spark: SparkSession, root: str, iterations: int = 3) -> DataFrame:
    """Three Lloyd steps from every given centre set."""
    t, pts = _points(spark, root)
    with cached(pts) as p:
        state = KM.refine_center_sets(p, t.center_sets(), iterations)
    rows = [(name, int(cid), c, int(sizes[cid])) for name, (cs, sizes, _) in state.items() for cid, c in cs]
    return spark.createDataFrame(rows, "set_name string, cluster_id int, center array<double>, n bigint")


def converge_all_sets(spark: SparkSession, root: str, tol: float = 0.1, max_steps: int = 100) -> DataFrame:
    """Lloyd steps from every centre set until the centres move at most ``tol``."""
    t, pts = _points(spark, root)
    with cached(pts) as p:
        state = KM.refine_center_sets(p, t.center_sets(), max_steps, tol)
    rows = [(name, int(cid), c, int(steps)) for name, (cs, _, steps) in state.items() for cid, c in cs]
    return spark.createDataFrame(rows, "set_name string, cluster_id int, center array<double>, steps int")


def bisect_profile_cluster(spark: SparkSession, root: str, set_name: str = PROFILE_SET, cluster_id: int = 0,
                           iterations: int = 3, tol: float = 0.1, seed: int = 1, draw: int = 1) -> DataFrame:
    """Split one profile cluster in two by seeded 2-means on its members."""
    t, pts = _points(spark, root)
    with cached(pts) as p:
        children, sizes = KM.bisect_cluster(p, iterations, tol, seed, draw, within=(t.centers(set_name), cluster_id))
    return spark.createDataFrame([(0, children[0], sizes[0]), (1, children[1], sizes[1])],
                                 "child int, center array<double>, n bigint")


def local_job(spark: SparkSession, root: str, k: int = 5, iterations: int = 3, tol: float = 0.1,
              seed: int = 1, out_dir: str | None = None) -> DataFrame:
    """Local bisecting k-means over the valid points; writes the final centres
    in cluster order to ``out_dir/centers`` and invalid lines to
    ``out_dir/quarantine``; returns the centres."""
    out_dir = out_dir or run_folder(spark, "bisecting-local")
    t = Tables(spark, root)
    bad_rows(t.lines("point_lines"), t.point_format()).write.mode("overwrite").parquet(out_dir + "/quarantine")
    centers = KM.bisecting_local(t.points(), k, iterations, tol, seed)
    df = C.centers_frame(spark, centers)
    H.write_centers(df, out_dir + "/centers", keys=("cluster_id",))
    return spark.read.parquet(out_dir + "/centers")


def global_job(spark: SparkSession, root: str, k: int = 5, iterations: int = 3, seed: int = 4123,
               split: str = "max_sse", out_dir: str | None = None, max_steps: int | None = None) -> DataFrame:
    """Global bisecting k-means; saves every step's clusters (partitioned by
    ``num_clusters`` and ``iteration``), their report text and the resumable
    state under ``out_dir``, quarantines invalid lines, and returns the history.

    Calling again with the same ``out_dir`` resumes after the last complete
    step; ``max_steps`` stops a call after that many steps.
    """
    out_dir = out_dir or run_folder(spark, "bisecting-global")
    t = Tables(spark, root)
    bad_rows(t.lines("point_lines"), t.point_format()).write.mode("overwrite").parquet(out_dir + "/quarantine")
    state = H.GlobalState(spark, out_dir)
    try:
        KM.bisecting_global(t.points(), k, iterations, seed, split, state=state, max_steps=max_steps)
    finally:
        state.publish()
    return state.history()


def global_job_first_split(spark: SparkSession, root: str) -> DataFrame:
    """Global bisecting k-means as first written: always reseed cluster 0."""
    return global_job(spark, root, split="first")


def global_job_restarted(spark: SparkSession, root: str, stop_after: int = 7) -> DataFrame:
    """Run the global job, stop it after ``stop_after`` steps, then resume it
    from its saved state; the result equals an unbroken run."""
    out_dir = run_folder(spark, "bisecting-global-restart")
    global_job(spark, root, out_dir=out_dir, max_steps=stop_after)
    return global_job(spark, root, out_dir=out_dir)


def history_table(spark: SparkSession, root: str) -> DataFrame:
    """The global job's history, written partitioned and read back whole."""
    return global_job(spark, root)


def snapshot(spark: SparkSession, root: str, num_clusters: int = 5, iteration: int = 2) -> DataFrame:
    """One saved step of the global job's history, read from its partition."""
    out_dir = run_folder(spark, "bisecting-global")
    global_job(spark, root, out_dir=out_dir)
    return H.read_snapshot(spark, out_dir + "/history", num_clusters, iteration)


def last_report(spark: SparkSession, root: str, num_clusters: int = 5, iteration: int = 2) -> DataFrame:
    """Report text of the last saved step of the global job."""
    snap = snapshot(spark, root, num_clusters, iteration)
    return snap.select("cluster_id", cluster_report("n", "center").alias("report"))


def history_shift(spark: SparkSession, root: str) -> DataFrame:
    """Summed squared centre movement between consecutive steps of the global job."""
    from ..functions.distance import squared_distance
    h = global_job(spark, root)
    prev = h.select("num_clusters", (F.col("iteration") + 1).alias("iteration"), "cluster_id",
                    F.col("center").alias("prev"))
    j = h.join(prev, ["num_clusters", "iteration", "cluster_id"])
    return j.groupBy("num_clusters", "iteration").agg(
        F.count(F.lit(1)).cast("int").alias("clusters"),
        F.sum(squared_distance("prev", "center")).alias("shift"))


def copy_centers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the given centre sets ordered by set and cluster, read them back."""
    out_dir = out_dir or run_folder(spark, "centers")
    H.write_centers(Tables(spark, root).raw("start_centers").select("set_name", "cluster_id", "center"),
                    out_dir + "/centers")
    return spark.read.parquet(out_dir + "/centers")


def sse_for_ks(spark: SparkSession, root: str, ks=range(1, 9)) -> DataFrame:
    """Total error of local bisecting k-means for several k."""
    t, pts = _points(spark, root)
    with cached(pts) as p:
        by_k = KM.bisecting_local_by_k(p, ks)
        totals = KM.total_sse_by_sets(p, {str(k): cs for k, cs in by_k.items()})
    return spark.createDataFrame([(int(k), len(cs), totals[str(k)]) for k, cs in by_k.items()],
                                 "k int, centers int, sse double")


def final_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, error and share of each final centre of the local job."""
    t, pts = _points(spark, root)
    with cached(pts) as p:
        centers = KM.bisecting_local(p, 5, 3, 0.1, 1)
        return KM.assignment_summary(p, centers)


def fit_five(spark: SparkSession, root: str, k: int = 5, extra_steps: int = 20) -> DataFrame:
    """Five centres of low total error: the local job's centres refined by
    further Lloyd steps, which never raise the error of the assignment."""
    t, pts = _points(spark, root)
    with cached(pts) as p:
        centers = KM.bisecting_local(p, k, 3, 0.1, 1)
        refined, _, _ = KM.refine_centers(p, centers, extra_steps, tol=1e-9)
    return C.centers_frame(spark, refined)


def ten_draws(spark: SparkSession, root: str, seed: int = 4123, draws=range(10)) -> DataFrame:
    """Independent seeded draws of one point each, with replacement."""
    t, pts = _points(spark, root)
    got = KM.smallest_key_points(pts, seed, draws)
    return spark.createDataFrame([(int(d), v[0], v[1]) for d, v in got.items() if v is not None],
                                 "draw int, line_id bigint, features array<double>")


def sample_thousand(spark: SparkSession, root: str, n: int = 1000, seed: int = 1, draw: int = 0) -> DataFrame:
    """Reproducible sample of points without replacement."""
    from .knn import sample_rows
    t, pts = _points(spark, root)
    return sample_rows(pts, n, seed, draw).select(F.col("id").alias("line_id"), "features")


def _replace(spark: SparkSession, root: str, placement: str) -> DataFrame:
    t, pts = _points(spark, root)
    got = KM.smallest_key_points(pts, 4123, [1, 2])
    out = C.replace_center(t.centers(PROFILE_SET), 1, [got[1][1], got[2][1]], placement)
    return C.centers_frame(spark, out)


def replace_append(spark: SparkSession, root: str) -> DataFrame:
    """Profile centre 1 replaced by two drawn points, later ids shifted down."""
    return _replace(spark, root, "append")


def replace_in_place(spark: SparkSession, root: str) -> DataFrame:
    """Profile centre 1 replaced by a drawn point, a second one appended."""
    return _replace(spark, root, "in_place")


def outliers(spark: SparkSession, root: str, n: int = 100, set_name: str = PROFILE_SET) -> DataFrame:
    """The points farthest from their nearest profile centre (a top-n report)."""
    t, pts = _points(spark, root)
    a = LL.assign_rows(pts, {set_name: t.centers(set_name)}, t.point_width)
    top = a.orderBy(F.desc("dist2"), "id").limit(n)
    w = Window.orderBy(F.desc("dist2"), "id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("id").alias("line_id"),
                      "cluster_id", "dist2")


def embeddings_local(spark: SparkSession, root: str) -> DataFrame:
    """Local bisecting k-means on the shared embeddings with a final assignment."""
    with cached(Tables(spark, root).embeddings(labelled=False).select("id", "features")) as e:
        centers = KM.bisecting_local(e, 5, 3, 0.1, 1)
        summary = KM.assignment_summary(e, centers).select("cluster_id", "n", "sse")
    return C.centers_frame(spark, centers).join(summary, "cluster_id").select("cluster_id", "center", "n", "sse")


def embeddings_global(spark: SparkSession, root: str) -> DataFrame:
    """Global bisecting k-means on the shared embeddings: last step's clusters
    with their error about their mean."""
    with cached(Tables(spark, root).embeddings(labelled=False).select("id", "features")) as e:
        centers, history, last_sse = KM.bisecting_global(e, 5, 3, 4123)
    last_c = max(r[0] for r in history)
    last_it = max(r[1] for r in history if r[0] == last_c)
    rows = [(r[2], r[3], r[4], last_sse.get(r[2], 0.0)) for r in history if r[0] == last_c and r[1] == last_it]
    return spark.createDataFrame(rows, "cluster_id int, n bigint, center array<double>, sse double")


# Reference statements (DuckDB, tables registered as views under their names)
# stating what the single-pass cluster queries return.
_P = f"WITH p AS ({S.points()}), a AS ({S.nearest()})"
_PROFILE = f"WITH p AS ({S.points()}), cs AS (SELECT * FROM start_centers WHERE set_name = 'k5_profiles')"

ASSIGN_SQL = f"{_P} SELECT set_name, id AS line_id, cluster_id, dist2 FROM a"

CENTROIDS_SQL = f"""{_P}
SELECT set_name, cluster_id, count(*) AS n, {S.mean_list('features', DIM)} AS center
FROM a GROUP BY set_name, cluster_id"""

SSE_SQL = f"{_P} SELECT set_name, cluster_id, count(*) AS n, sum(dist2) AS sse FROM a GROUP BY set_name, cluster_id"

SSE_ABOUT_MEAN_SQL = f"""{_P}, m AS (
  SELECT set_name, cluster_id, count(*) AS n, {S.mean_list('features', DIM)} AS mean FROM a GROUP BY ALL)
SELECT a.set_name, a.cluster_id, any_value(m.n) AS n, sum({S.dist2('a.features', 'm.mean')}) AS sse
FROM a JOIN m USING (set_name, cluster_id) GROUP BY a.set_name, a.cluster_id"""

WORST_SQL = f"""WITH s AS ({SSE_SQL})
SELECT set_name, first(cluster_id ORDER BY sse DESC, cluster_id) AS cluster_id, max(sse) AS sse
FROM s GROUP BY set_name"""

SHIFT_SQL = f"""WITH m AS ({CENTROIDS_SQL}), sets AS (SELECT DISTINCT set_name FROM start_centers),
j AS (SELECT m.set_name, {S.dist2('m.center', 'c.center')} AS d
      FROM m JOIN start_centers c USING (set_name, cluster_id))
SELECT sets.set_name, coalesce(sum(d), 0.0) AS shift, count(d)::INTEGER AS moved
FROM sets LEFT JOIN j USING (set_name) GROUP BY sets.set_name"""

PROFILE_DISTANCES_SQL = f"""{_PROFILE}
SELECT p.id AS line_id, cs.cluster_id, {S.dist2('p.features', 'cs.center')} AS dist2,
       sqrt({S.dist2('p.features', 'cs.center')}) AS dist
FROM p, cs"""

MEMBERS_SQL = f"""{_PROFILE}, a AS ({S.nearest('p', 'cs', by_set=False)})
SELECT id AS line_id, features, dist2 FROM a WHERE cluster_id = 2"""

OUTLIERS_SQL = f"""{_PROFILE}, a AS ({S.nearest('p', 'cs', by_set=False)})
SELECT row_number() OVER (ORDER BY dist2 DESC, id)::INTEGER AS rank, id AS line_id, cluster_id, dist2
FROM a QUALIFY rank <= 100"""

PROFILE_REPORT_SQL = f"""{_PROFILE}, a AS ({S.nearest('p', 'cs', by_set=False)}),
m AS (SELECT cluster_id, count(*) AS n, {S.mean_list('features', DIM)} AS center FROM a GROUP BY cluster_id)
SELECT cluster_id, 'Count: ' || n || chr(10) || '['
       || array_to_string(list_transform(center, lambda x: printf('%.6f ', x)), '') || ']' || chr(10) AS report
FROM m"""

SAMPLE_SQL = f"""WITH p AS ({S.points()})
SELECT id AS line_id, features FROM p ORDER BY md5('1:0:' || id::VARCHAR), id LIMIT 1000"""

DRAWS_SQL = f"""WITH p AS ({S.points()}), d AS (SELECT range::INTEGER AS draw FROM range(10))
SELECT draw, first(id ORDER BY md5('4123:' || draw || ':' || id::VARCHAR), id) AS line_id,
       first(features ORDER BY md5('4123:' || draw || ':' || id::VARCHAR), id) AS features
FROM d, p GROUP BY draw"""

COPY_CENTERS_SQL = "SELECT set_name, cluster_id, center FROM start_centers"


def profile_share_by_day(spark: SparkSession, root: str, set_name: str = PROFILE_SET) -> DataFrame:
    """Share of each UTC load day's valid points per profile cluster, to watch
    for drift in what the units report."""
    from ..sources.ingest import clean_rows, utc_day

    t = Tables(spark, root)
    pts = clean_rows(t.lines("point_lines"), t.point_format()).select(
        F.col("line_id").alias("id"), "features", utc_day("loaded_at").alias("day"))
    a = C.assign(pts, t.centers(set_name))
    counts = a.groupBy("day", "cluster_id").agg(F.count(F.lit(1)).alias("points"))
    share = F.col("points") / F.sum("points").over(Window.partitionBy("day"))
    return counts.select("day", "cluster_id", "points", share.alias("share"))


PROFILE_SHARE_BY_DAY_SQL = f"""WITH p AS (
  SELECT v.id, v.features, l.day FROM ({S.points()}) v
  JOIN (SELECT DISTINCT line_id, (loaded_at AT TIME ZONE 'UTC')::DATE AS day FROM point_lines) l ON l.line_id = v.id),
cs AS (SELECT * FROM start_centers WHERE set_name = 'k5_profiles'),
a AS (SELECT p.id, any_value(p.day) AS day, first(c.cluster_id ORDER BY {S.dist2('p.features', 'c.center')}, c.cluster_id)
             AS cluster_id FROM p, cs c GROUP BY p.id)
SELECT day, cluster_id, count(*) AS points, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM a GROUP BY day, cluster_id"""
