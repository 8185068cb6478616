"""The operator set as one flat, DataFrame-in / DataFrame-out API.

Canonical tables:

* ``Points``: ``id BIGINT, features ARRAY<DOUBLE>`` (+ ``label INT`` when labelled)
* ``Neighbors``: ``query_id, rank, neighbor_id, label, dist2``
* ``Votes``: ``query_id, label, votes``; ``Predictions``: ``query_id, prediction[, true_label]``
* ``Centers``: ``cluster_id INT, center ARRAY<DOUBLE>``
* ``Assigned``: ``Points`` + ``cluster_id, dist2``
* ``History``: ``num_clusters, iteration, cluster_id, n, center``

Centre tables are model parameters of ``k`` rows; functions that iterate over
them collect them after a size check and keep all point work on Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import distance as _d
from .functions import report as _r
from .operators import clusters as _c
from .operators import labels as _lab
from .operators import neighbors as _n
from .operators import positions as _p
from .operators import votes as _v
from .plans import kmeans as _km
from .plans import knn as _knn
from .sources import history as _h
from .sources import lines as _l

# ---------------------------------------------------------------- sources


def _lines_from(spark: SparkSession, path: str, source: str) -> DataFrame:
    if source == "table":
        return spark.read.parquet(path)
    if source == "text":
        return _p.read_text_files(spark, path)
    raise ValueError("source must be 'table' (raw line table) or 'text' (delimited text files)")


def read_vectors(spark: SparkSession, path: str, dtype: str = "double", width: int = 13,
                 source: str = "table") -> DataFrame:
    """Tab-separated point lines as ``Points``; invalid lines are left out.

    ``dtype="int"`` accepts whole numbers only.  ``source="text"`` reads a
    folder of text files and numbers the lines 0..n-1 in file order.
    """
    fmt = _l.point_integer(width) if dtype == "int" else _l.point_decimal(width)
    return _l.point_vectors(_lines_from(spark, path, source), fmt)


def read_labeled_vectors(spark: SparkSession, path: str, sep: str | None = None, n_features: int = 9,
                         source: str = "table") -> DataFrame:
    """Labelled lines (features, then the class) as ``Points`` with ``label``.

    ``sep=None`` splits on runs of spaces or tabs; ``sep=" "`` is the strict
    single-space reader that accepts decimals and truncates the class.
    """
    fmt = _l.whitespace_labeled(n_features) if sep is None else _l.strict_labeled(n_features)
    return _l.labeled_vectors(_lines_from(spark, path, source), fmt)


def write_predictions(predictions: DataFrame, path: str, names: DataFrame | None = None) -> None:
    """One line per prediction in ``query_id`` order: the class name (or the
    code's digits when unnamed, or an empty line when there is none)."""
    df = predictions
    if names is not None:
        df = df.join(F.broadcast(names.select(F.col("class_code").alias("prediction"), "class_name")),
                     "prediction", "left")
    else:
        df = df.withColumn("class_name", F.lit(None).cast("string"))
    _h.write_lines_in_order(df, _lab.name_or_code(), ["query_id"], path)


write_centers = _h.write_centers
write_history = _h.write_history
read_snapshot = _h.read_snapshot

# ---------------------------------------------------------------- projections and filters

with_line_ids = _p.with_line_ids
take_until_sentinel = _p.take_until_sentinel


def split_label(vectors: DataFrame, col: str = "fields", label_index: int = -1) -> DataFrame:
    """Separate an array of all fields into ``features`` and an integer
    ``label`` (truncated toward zero) taken at ``label_index``."""
    arr = F.col(col)
    n = F.size(arr)
    pos = F.lit(label_index) if label_index >= 0 else n + F.lit(label_index)
    label = F.element_at(arr, pos + 1).cast("double").cast("int")
    feats = F.filter(arr, lambda x, i: i != pos)
    return vectors.withColumn("label", label).withColumn("features", feats).drop(col)


cluster_members = _c.cluster_members

# ---------------------------------------------------------------- functions

squared_distance = _d.squared_distance
euclidean_distance = _d.euclidean_distance


def format_cluster_report(centroids: DataFrame) -> DataFrame:
    """``cluster_id, report``: ``'Count: n\\n[c0 c1 ... ]\\n'`` per cluster."""
    return centroids.select("cluster_id", _r.cluster_report("n", "center").alias("report"))

# ---------------------------------------------------------------- joins

pairwise_distances = _n.pairwise_distances


def assign_clusters(points: DataFrame, centers: DataFrame, metric: str = "squared") -> DataFrame:
    """Nearest centre of every point (lowest id on ties): ``Assigned``."""
    cs = _c.collect_centers(centers, None)[None]
    return _c.assign(points, cs, metric=metric)


def decode_labels(df: DataFrame, names: DataFrame, col: str = "label") -> DataFrame:
    """Rows with a class name; rows whose code has none are dropped (see
    :func:`vecfold.operators.labels.decode_labels` for both parts)."""
    return _lab.decode_labels(df, names, col)[0]


def resolve_point_ids(vectors: DataFrame, points: DataFrame) -> DataFrame:
    """``vectors`` plus ``point_id``: the highest id of an equal point vector,
    null when none matches."""
    g = points.groupBy("features").agg(F.max("id").alias("point_id"))
    return vectors.join(g, "features", "left")

# ---------------------------------------------------------------- aggregations

vote_counts = _v.vote_counts
majority_vote = _v.majority_vote
accuracy = _v.accuracy


def _dim(df: DataFrame) -> int:
    return _n.vector_width(df)


def cluster_centroids(assigned: DataFrame) -> DataFrame:
    """``cluster_id, n, center`` of every non-empty cluster."""
    return _c.cluster_stats(assigned, _dim(assigned)).select("cluster_id", "n", "center")


def cluster_sse(assigned: DataFrame) -> DataFrame:
    """``cluster_id, n, sse`` about the centre each point was assigned to."""
    return _c.cluster_stats(assigned, _dim(assigned)).select("cluster_id", "n", "sse")


def cluster_sse_about_mean(assigned: DataFrame) -> DataFrame:
    """``cluster_id, n, sse`` about each cluster's own mean."""
    st = _c.cluster_stats(assigned, _dim(assigned), about_mean=True)
    return st.select("cluster_id", "n", F.col("sse_mean").alias("sse"))


def centroid_shift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Summed squared movement of the clusters present in both centre tables."""
    j = old.select("cluster_id", F.col("center").alias("_old")).join(new.select("cluster_id", "center"), "cluster_id")
    return j.agg(F.coalesce(F.sum(_d.squared_distance("_old", "center")), F.lit(0.0)).alias("shift"))

# ---------------------------------------------------------------- top-k, ranking and sampling

nearest_neighbors = _n.nearest_neighbors
knn_join = _n.knn_join
knn_join_distinct = _n.knn_join_distinct
worst_cluster = _c.worst_cluster


def sample_points(points: DataFrame, n: int, seed: int = 1, draw: int = 0) -> DataFrame:
    """``min(n, rows)`` points of smallest MD5 key of ``'seed:draw:id'``."""
    return _knn.sample_rows(points, n, seed, draw)


def draw_points(points: DataFrame, draws, seed: int = 4123) -> DataFrame:
    """One point per draw number, with replacement: ``draw, id, features``."""
    got = _km.smallest_key_points(points, seed, draws)
    return points.sparkSession.createDataFrame([(int(d), v[0], v[1]) for d, v in got.items() if v is not None],
                                               "draw int, id bigint, features array<double>")

# ---------------------------------------------------------------- set operations


def replace_center(centers: DataFrame, cluster_id: int, children: list, placement: str = "append") -> DataFrame:
    """Replace one centre by two children (``append`` or ``in_place``)."""
    cs = _c.collect_centers(centers, None)[None]
    return _c.centers_frame(centers.sparkSession, _c.replace_center(cs, cluster_id, children, placement))

# ---------------------------------------------------------------- end-to-end and iterative

knn_classify = _knn.knn_classify
knn_evaluate = _knn.knn_evaluate


def refine_centers(points: DataFrame, centers: DataFrame, iterations: int = 3, tol: float | None = None) -> DataFrame:
    """Lloyd's k-means from given centres; empty clusters keep their centre."""
    cs = _c.collect_centers(centers, None)[None]
    out, _, _ = _km.refine_centers(points, cs, iterations, tol)
    return _c.centers_frame(points.sparkSession, out)


def bisect_cluster(members: DataFrame, iterations: int = 3, tol: float = 0.1, seed: int = 1, draw: int = 1) -> DataFrame:
    """Split one cluster's members by seeded 2-means: ``child, center, n``."""
    kids, sizes = _km.bisect_cluster(members, iterations, tol, seed, draw)
    return members.sparkSession.createDataFrame([(0, kids[0], sizes[0]), (1, kids[1], sizes[1])],
                                                "child int, center array<double>, n bigint")


def bisecting_kmeans(points: DataFrame, k: int = 5, iterations: int = 3, tol: float = 0.1, seed: int = 1) -> DataFrame:
    """Local bisecting k-means: ``Centers``."""
    return _c.centers_frame(points.sparkSession, _km.bisecting_local(points, k, iterations, tol, seed))


def bisecting_kmeans_global(points: DataFrame, k: int = 5, iterations: int = 3, seed: int = 4123,
                            split: str = "max_sse") -> DataFrame:
    """Global bisecting k-means: ``Centers``."""
    centers, _, _ = _km.bisecting_global(points, k, iterations, seed, split)
    return _c.centers_frame(points.sparkSession, centers)


def clustering_history(points: DataFrame, k: int = 5, iterations: int = 3, seed: int = 4123,
                       split: str = "max_sse") -> DataFrame:
    """The global variant's clusters after every step: ``History``."""
    _, hist, _ = _km.bisecting_global(points, k, iterations, seed, split)
    return points.sparkSession.createDataFrame(hist, _h.HISTORY_SCHEMA)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("annotations", "Column", "DataFrame",
                                                                     "SparkSession", "F")]
