"""Readers, ingest jobs and data-quality reports over the raw line tables."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import positions as P
from ..operators.clusters import assign
from ..operators.labels import decode_labels
from ..sources import ingest as I
from ..sources import lines as L
from ..sources import lines_sql as S
from ..sources.files import run_folder
from .tables import Tables

DIM = 13


def read_points_integer(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Point lines read as strict integer vectors; the count of rejected lines
    is written to ``out_dir/invalid_count``."""
    out_dir = out_dir or run_folder(spark, "read-vectors")
    t = Tables(spark, root)
    lines = t.lines("point_lines")
    fmt = L.point_integer()
    bad = L.drop_repeated(lines.select("line_id", "line")).where(~L.valid_condition(fmt))
    bad.agg(F.count(F.lit(1)).alias("invalid_lines")).write.mode("overwrite").parquet(out_dir + "/invalid_count")
    return L.point_vectors(lines, fmt)


def read_test_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Test lines read with the whitespace-tolerant rule: ``id, features, label``."""
    return Tables(spark, root).test()


def read_train_strict(spark: SparkSession, root: str) -> DataFrame:
    """Training lines read with the strict single-space rule."""
    return Tables(spark, root).train(strict=True)


def ingest_training(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the training lines, write the clean table and the quarantine."""
    out_dir = out_dir or run_folder(spark, "ingest-labeled")
    return I.ingest_table(spark, Tables(spark, root).path("train_lines"), out_dir, L.whitespace_labeled())


def ingest_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the point lines, write the clean table and the quarantine."""
    out_dir = out_dir or run_folder(spark, "ingest-points")
    return I.ingest_table(spark, Tables(spark, root).path("point_lines"), out_dir, L.point_decimal())


def merge_training_days(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the training lines day by day into one table; one day is merged
    twice to show that a repeated merge changes nothing."""
    out_dir = out_dir or run_folder(spark, "merge-labeled")
    lines = Tables(spark, root).lines("train_lines")
    first = lines.select(I.utc_day("loaded_at").alias("d")).agg(F.min("d")).first()[0]
    return I.merge_daily_loads(spark, lines, out_dir, L.whitespace_labeled(),
                               remerge_day=str(first) if first else None)


def merge_point_days(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the point lines day by day into one table (one day twice)."""
    out_dir = out_dir or run_folder(spark, "merge-points")
    lines = Tables(spark, root).lines("point_lines")
    first = lines.select(I.utc_day("loaded_at").alias("d")).agg(F.min("d")).first()[0]
    return I.merge_daily_loads(spark, lines, out_dir, L.point_decimal(), remerge_day=str(first) if first else None)


def cut_test_files(spark: SparkSession, root: str) -> DataFrame:
    """Test lines up to each file's first blank or space-led line."""
    out = P.take_until_sentinel(Tables(spark, root).lines("test_lines"))
    return out.select("line_id", "file_name", "line_no", "line")


def decode_test_labels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Class names of the valid test lines; lines with an unnamed class code
    are written to ``out_dir/quarantine``."""
    out_dir = out_dir or run_folder(spark, "decode-labels")
    t = Tables(spark, root)
    v = L.labeled_vectors(t.lines("test_lines"), L.whitespace_labeled()).select(F.col("id").alias("line_id"), "label")
    decoded, unknown = decode_labels(v, t.class_names())
    unknown.withColumn("reason", F.lit("unknown_class")).write.mode("overwrite").parquet(out_dir + "/quarantine")
    return decoded.select("line_id", "label", "class_name")


def number_point_lines(spark: SparkSession, root: str) -> DataFrame:
    """Dense positional ids of all point lines in file order."""
    return P.with_line_ids(Tables(spark, root).lines("point_lines"))


def shared_point_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every point with the highest line id carrying the same vector."""
    pts = Tables(spark, root).points()
    return resolve_point_ids(pts)


def resolve_point_ids(points: DataFrame) -> DataFrame:
    """``line_id, point_id, copies``: identical vectors share the highest id.

    Vectors are grouped with a partial aggregate (a vector held by a third of
    the rows costs one row per task before the shuffle) and joined back; the
    join of a hot vector is split by adaptive skew handling.
    """
    g = points.groupBy("features").agg(F.max("id").alias("point_id"), F.count(F.lit(1)).alias("copies"))
    return points.join(g, "features").select(F.col("id").alias("line_id"), "point_id", "copies")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Vectors held by two or more points, with their spread over files."""
    t = Tables(spark, root)
    fmt = L.point_decimal()
    lines = t.lines("point_lines")
    valid = L.drop_repeated(lines.select("line_id", "file_name", "line").where(L.valid_condition(fmt)))
    pts = valid.select("line_id", "file_name", *L.parse_columns(fmt))
    per_file = pts.groupBy("features", "file_name").agg(F.count(F.lit(1)).alias("r"), F.min("line_id").alias("lo"),
                                                         F.max("line_id").alias("hi"))
    g = per_file.groupBy("features").agg(F.sum("r").alias("rows"), F.count(F.lit(1)).alias("files"),
                                         F.min("lo").alias("min_line_id"), F.max("hi").alias("max_line_id"))
    return g.where(F.col("rows") >= 2).select("features", F.col("rows").cast("long"), F.col("files").cast("long"),
                                               "min_line_id", "max_line_id")


def feature_profile(spark: SparkSession, root: str, dim: int = DIM) -> DataFrame:
    """Per dimension: count, range, mean, population variance and share of the
    total variance, from one aggregate pass."""
    pts = Tables(spark, root).points()
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(dim):
        x = F.col("features").getItem(i)
        aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.avg(x).alias(f"av{i}"),
                 F.var_pop(x).alias(f"vp{i}")]
    row = pts.agg(*aggs)
    per = F.array(*[F.struct(F.lit(i).alias("dim"), F.col(f"mn{i}").alias("min"), F.col(f"mx{i}").alias("max"),
                             F.col(f"av{i}").alias("mean"), F.col(f"vp{i}").alias("var_pop")) for i in range(dim)])
    total = reduce(lambda a, b: a + b, [F.col(f"vp{i}") for i in range(dim)])
    out = row.select("n", total.alias("_tot"), F.explode(per).alias("_d"))
    return out.select(F.col("_d.dim").cast("int").alias("dim"), F.col("n").cast("long"), "_d.min", "_d.max",
                      "_d.mean", "_d.var_pop",
                      F.when(F.col("_tot") != 0, F.col("_d.var_pop") / F.col("_tot")).alias("variance_share"))


def bad_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Invalid lines per table, file and reason."""
    t = Tables(spark, root)
    parts = []
    for name, fmt in (("point_lines", L.point_decimal()), ("train_lines", L.whitespace_labeled()),
                      ("test_lines", L.whitespace_labeled())):
        lines = t.lines(name).select("line_id", "file_name", "line")
        bad = L.quarantine(lines, fmt).distinct()
        parts.append(bad.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
                     .withColumn("table_name", F.lit(name)))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("table_name", "file_name", "reason", F.col("lines").cast("long"))


def approx_distinct_vectors(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of the number of distinct point vectors.

    ``rsd`` is the relative standard deviation of the sketch; it is applied to
    a 64-bit hash of the vector, so the sketch state stays a few kilobytes per
    task however many points there are.
    """
    pts = Tables(spark, root).points()
    row = pts.agg(F.approx_count_distinct(F.xxhash64("features"), rsd).alias("est"), F.count(F.lit(1)).alias("n"))
    return row.select(F.col("est").cast("double").alias("distinct_vectors_est"), F.col("n").cast("long").alias("points"))


def approx_quantiles(spark: SparkSession, root: str, dim: int = DIM, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and median of every feature from one pass of
    bounded-memory quantile sketches (rank error about ``1 / accuracy``)."""
    pts = Tables(spark, root).points()
    aggs = [F.percentile_approx(F.col("features").getItem(i), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")
            for i in range(dim)]
    row = pts.agg(*aggs)
    per = F.array(*[F.struct(F.lit(i).alias("dim"), F.col(f"q{i}").alias("q")) for i in range(dim)])
    out = row.select(F.explode(per).alias("_d"))
    return out.select(F.col("_d.dim").cast("int").alias("dim"), F.col("_d.q").getItem(0).alias("q25"),
                      F.col("_d.q").getItem(1).alias("q50"), F.col("_d.q").getItem(2).alias("q75"))


def approx_profile_sse(spark: SparkSession, root: str) -> DataFrame:
    """Total error of the profile centres over all points.

    The distances are so heavy-tailed that a sample small enough to save time
    could miss the allowed error, and one pass over all points costs no more than
    counting and sampling them."""
    t = Tables(spark, root)
    return assign(t.points(), t.centers("k5_profiles")).agg(F.coalesce(F.sum("dist2"), F.lit(0.0)).alias("sse_est"))


def persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# Reference statements (DuckDB, tables registered as views under their names)
# stating what the reader and data-quality queries return.
READ_POINTS_INTEGER_SQL = f"SELECT id, features FROM ({S.points(integer=True)})"

READ_TEST_WHITESPACE_SQL = f"SELECT id, features, label FROM ({S.ws_labeled('test_lines')})"

READ_TRAIN_STRICT_SQL = f"SELECT id, features, label FROM ({S.strict_labeled('train_lines')})"

CUT_TEST_FILES_SQL = """WITH l AS (SELECT DISTINCT line_id, file_name, line_no, line FROM test_lines),
s AS (SELECT file_name, min(line_no) AS stop FROM l
      WHERE regexp_replace(line, '\\r$', '') = '' OR starts_with(line, ' ') GROUP BY file_name)
SELECT line_id, file_name, line_no, line FROM l LEFT JOIN s USING (file_name)
WHERE s.stop IS NULL OR line_no < s.stop"""

DECODE_TEST_LABELS_SQL = f"""WITH t AS ({S.ws_labeled('test_lines')})
SELECT id AS line_id, label, class_name FROM t JOIN class_names ON class_code = label"""

NUMBER_POINT_LINES_SQL = """SELECT line_id, file_name, line_no,
       (row_number() OVER (ORDER BY file_name, line_no, line_id) - 1)::BIGINT AS id
FROM (SELECT DISTINCT line_id, file_name, line_no FROM point_lines)"""

SHARED_POINT_IDS_SQL = f"""WITH p AS ({S.points()})
SELECT id AS line_id, max(id) OVER (PARTITION BY features) AS point_id,
       count(*) OVER (PARTITION BY features) AS copies FROM p"""

DUPLICATE_GROUPS_SQL = f"""WITH p AS ({S.points()}),
f AS (SELECT DISTINCT line_id, file_name FROM point_lines)
SELECT features, count(*) AS rows, count(DISTINCT file_name) AS files, min(id) AS min_line_id,
       max(id) AS max_line_id
FROM p JOIN f ON f.line_id = p.id GROUP BY features HAVING count(*) >= 2"""

FEATURE_PROFILE_SQL = f"""WITH p AS ({S.points()}),
u AS (SELECT (i - 1)::INTEGER AS dim, features[i] AS x FROM p, range(1, {DIM} + 1) r(i)),
d AS (SELECT dim, count(*) AS n, min(x) AS min, max(x) AS max, avg(x) AS mean, var_pop(x) AS var_pop
      FROM u GROUP BY dim)
SELECT dim, n, min, max, mean, var_pop,
       CASE WHEN sum(var_pop) OVER () <> 0 THEN var_pop / sum(var_pop) OVER () END AS variance_share FROM d"""

_REASON_POINT = """CASE WHEN regexp_full_match(line, '[ \\t\\r]*') THEN 'blank'
       WHEN starts_with(line, '#') THEN 'comment'
       WHEN len(regexp_split_to_array(regexp_replace(line, '\\r$', ''), '\\t')) <> 13 THEN 'width'
       ELSE 'field' END"""
_REASON_LABELED = """CASE WHEN regexp_full_match(line, '[ \\t\\r]*') THEN 'blank'
       WHEN regexp_matches(line, '^[ \\t]') THEN 'leading_space'
       WHEN starts_with(line, '#') THEN 'comment'
       WHEN len(regexp_split_to_array(regexp_replace(line, '[ \\t\\r]+$', ''), '[ \\t]+')) <> 10 THEN 'width'
       ELSE 'field' END"""

BAD_LINE_REPORT_SQL = f"""WITH
pl AS (SELECT DISTINCT line_id, file_name, line FROM point_lines),
tr AS (SELECT DISTINCT line_id, file_name, line FROM train_lines),
te AS (SELECT DISTINCT line_id, file_name, line FROM test_lines),
bad AS (
  SELECT 'point_lines' AS table_name, file_name, {_REASON_POINT} AS reason FROM pl
  WHERE line_id NOT IN (SELECT id FROM ({S.points()}))
  UNION ALL
  SELECT 'train_lines', file_name, {_REASON_LABELED} FROM tr
  WHERE line_id NOT IN (SELECT id FROM ({S.ws_labeled('train_lines')}))
  UNION ALL
  SELECT 'test_lines', file_name, {_REASON_LABELED} FROM te
  WHERE line_id NOT IN (SELECT id FROM ({S.ws_labeled('test_lines')})))
SELECT table_name, file_name, reason, count(*) AS lines FROM bad GROUP BY ALL"""

INGEST_TRAINING_SQL = f"""WITH v AS ({S.ws_labeled('train_lines')}),
l AS (SELECT DISTINCT line_id, file_name, line_no, loaded_at FROM train_lines)
SELECT v.id AS line_id, l.file_name, l.line_no, v.features, v.label, l.loaded_at
FROM v JOIN l ON l.line_id = v.id"""

INGEST_POINTS_SQL = f"""WITH v AS ({S.points()}),
l AS (SELECT DISTINCT line_id, file_name, line_no, loaded_at FROM point_lines)
SELECT v.id AS line_id, l.file_name, l.line_no, v.features, l.loaded_at
FROM v JOIN l ON l.line_id = v.id"""
