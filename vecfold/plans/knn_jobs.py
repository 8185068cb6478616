"""Whole kNN jobs over a folder of raw tables.

Each function takes a Spark session and the folder holding the input tables
and returns a DataFrame; jobs that write files take an output folder too (by
default a fresh folder under the cluster's shared checkpoint folder).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import neighbors as N
from ..operators.labels import name_or_code
from ..operators.positions import read_text_lines, take_until_sentinel
from ..operators.votes import accuracy, vote_counts
from ..session import broadcast_if_small
from ..sources import lines as L
from ..sources import lines_sql as S
from ..sources.files import run_folder
from ..sources.history import write_lines_in_order
from . import knn as K
from .tables import Tables

# Probe vector used by the single-probe neighbour lookup.
DEFAULT_PROBE = [50, 0, 80, 0, 40, 0, 35, 45, 10]


def _pair(spark: SparkSession, root: str, strict: bool = False):
    t = Tables(spark, root)
    test = t.test(strict).persist(StorageLevel.MEMORY_AND_DISK)
    train = t.train(strict).persist(StorageLevel.MEMORY_AND_DISK)
    return t, test, train


def classify_holdout(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Keep-ties k-NN prediction of every valid test line."""
    _, test, train = _pair(spark, root)
    return K.knn_classify(test, train, k, "keep")


def classify_holdout_distinct(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Distinct-distance k-NN prediction of every valid test line."""
    _, test, train = _pair(spark, root)
    return K.knn_classify(test, train, k, "distinct")


def evaluate_distinct(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Hold-out accuracy under the distinct-distance rule."""
    _, test, train = _pair(spark, root)
    return K.knn_evaluate(test, train, k, "distinct")


def accuracy_job(spark: SparkSession, root: str, k: int = 3, out_dir: str | None = None,
                 test_name: str = "test_lines", train_name: str = "train_lines", n_features: int = 9) -> DataFrame:
    """Whole hold-out job with the strict single-space reader.

    Invalid lines of both tables go to ``out_dir/quarantine`` with their reason;
    the accuracy report is written to ``out_dir/report`` and returned.
    """
    out_dir = out_dir or run_folder(spark, "knn-accuracy")
    t = Tables(spark, root)
    fmt = L.strict_labeled(n_features)
    test_lines, train_lines = t.lines(test_name), t.lines(train_name)
    _quarantine_both(test_lines, train_lines, fmt, out_dir)
    test = L.labeled_vectors(test_lines, fmt).persist(StorageLevel.MEMORY_AND_DISK)
    train = L.labeled_vectors(train_lines, fmt).persist(StorageLevel.MEMORY_AND_DISK)
    report = K.knn_evaluate(test, train, k, "keep")
    report.write.mode("overwrite").parquet(out_dir + "/report")
    test.unpersist()
    train.unpersist()
    return spark.read.parquet(out_dir + "/report")


def _quarantine_both(test_lines: DataFrame, train_lines: DataFrame, fmt, out_dir: str) -> None:
    cols = ["line_id", "file_name", "line_no", "line"]
    bad = (L.quarantine(test_lines.select(*cols), fmt).withColumn("table_name", F.lit("test"))
           .unionByName(L.quarantine(train_lines.select(*cols), fmt).withColumn("table_name", F.lit("train"))))
    bad.distinct().write.mode("overwrite").parquet(out_dir + "/quarantine")


def sampled_accuracy_job(spark: SparkSession, root: str, k: int = 3, sample: int = 100, seed: int = 5) -> DataFrame:
    """Hold-out accuracy on a seeded sample of valid test lines (strict reader)."""
    _, test, train = _pair(spark, root, strict=True)
    return K.knn_evaluate(test, train, k, "keep", sample=sample, seed=seed)


def label_file_job(spark: SparkSession, root: str, k: int = 3, out_dir: str | None = None,
                   n_features: int = 9) -> DataFrame:
    """Whitespace-tolerant job writing one predicted class name per test line.

    Test files are cut at their first blank or space-led line; lines whose class
    has no name are quarantined with the other invalid lines.  Writes the names
    in test order to ``out_dir/labels`` (text) and the accuracy to
    ``out_dir/report``; returns the per-line predictions.
    """
    out_dir = out_dir or run_folder(spark, "knn-labels")
    t = Tables(spark, root)
    fmt = L.whitespace_labeled(n_features)
    names = t.class_names()
    small_names = broadcast_if_small(names, 100_000)
    kept = take_until_sentinel(t.lines("test_lines"))
    tr_lines = t.lines("train_lines")
    train = _named_only(L.labeled_vectors(tr_lines, fmt), small_names).persist(StorageLevel.MEMORY_AND_DISK)
    parsed = L.parse_valid(kept, fmt, keep=["line_id", "file_name", "line_no"])
    test = (parsed.join(small_names.select(F.col("class_code").alias("label")), "label", "left_semi")
            .withColumnRenamed("line_id", "id").persist(StorageLevel.MEMORY_AND_DISK))

    def rejected(lines: DataFrame) -> DataFrame:
        lines = lines.select("line_id", "file_name", "line_no", "line")
        nameless = (L.parse_valid(lines, fmt, keep=lines.columns)
                    .join(small_names.select(F.col("class_code").alias("label")), "label", "left_anti")
                    .select(*lines.columns, F.lit("unknown_class").alias("reason")))
        return L.quarantine(lines, fmt).unionByName(nameless)

    (rejected(kept).unionByName(rejected(tr_lines)).write.mode("overwrite").parquet(out_dir + "/quarantine"))
    pred = K.knn_classify(test.select("id", "features", "label"), train, k, "distinct")
    out = (pred.join(test.select(F.col("id").alias("query_id"), "file_name", "line_no"), "query_id")
           .join(small_names.select(F.col("class_code").alias("prediction"), "class_name"), "prediction", "left")
           .select("query_id", "file_name", "line_no", "prediction", "class_name", "true_label"))
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    write_lines_in_order(out, name_or_code(), ["file_name", "line_no", "query_id"], out_dir + "/labels")
    accuracy(out).write.mode("overwrite").parquet(out_dir + "/report")
    test.unpersist()
    train.unpersist()
    return out


def _named_only(df: DataFrame, names: DataFrame) -> DataFrame:
    return df.join(names.select(F.col("class_code").alias("label")), "label", "left_semi").select(
        "id", "features", "label")


def confusion(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Counts of predictions by true and predicted class."""
    return K.confusion_matrix(classify_holdout(spark, root, k))


def recall_by_class(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per-class recall and precision with class names."""
    t = Tables(spark, root)
    return K.class_recall(classify_holdout(spark, root, k), t.class_names())


def accuracy_for_ks(spark: SparkSession, root: str, ks=(1, 3, 5, 7, 9)) -> DataFrame:
    """Hold-out accuracy for each k in ``ks``."""
    _, test, train = _pair(spark, root)
    return K.accuracy_by_k(test, train, ks)


def leave_one_out_accuracy(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Leave-one-out accuracy of the training lines."""
    train = Tables(spark, root).train().persist(StorageLevel.MEMORY_AND_DISK)
    return K.leave_one_out(train, k)


def tie_report(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Which test lines' answers hang on a distance or vote tie."""
    _, test, train = _pair(spark, root)
    return K.tie_audit(test, train, k)


def rule_differences(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Test lines predicted differently by the two neighbour rules."""
    _, test, train = _pair(spark, root)
    return K.rule_disagreements(test, train, k)


def all_pair_distances(spark: SparkSession, root: str) -> DataFrame:
    """Squared distance of every (test line, training line) pair."""
    _, test, train = _pair(spark, root)
    return N.pairwise_distances(test, train)


def holdout_neighbors(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Ranked keep-ties neighbours of every test line."""
    _, test, train = _pair(spark, root)
    return K.neighbors(test.select("id", "features"), train, k, "keep")


def holdout_neighbors_distinct(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Ranked distinct-distance neighbours of every test line."""
    _, test, train = _pair(spark, root)
    return K.neighbors(test.select("id", "features"), train, k, "distinct")


def probe_neighbors(spark: SparkSession, root: str, vector=None, k: int = 3) -> DataFrame:
    """The k training lines nearest one probe vector."""
    train = Tables(spark, root).train()
    return N.nearest_neighbors(train, vector or DEFAULT_PROBE, k)


def holdout_votes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Class votes among every test line's neighbours."""
    return vote_counts(holdout_neighbors(spark, root, k))


def holdout_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Test lines whose vector also occurs in training."""
    _, test, train = _pair(spark, root)
    return K.train_test_overlap(test, train)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of each class code in training and hold-out data."""
    t = Tables(spark, root)
    names = broadcast_if_small(t.class_names(), 100_000)
    parts = []
    for name in ("train_lines", "test_lines"):
        v = t.labeled(name)
        counts = v.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.withColumn("table_name", F.lit(name)))
    allc = parts[0].unionByName(parts[1])
    from pyspark.sql import Window
    total = F.sum("rows").over(Window.partitionBy("table_name"))
    out = allc.join(names.withColumnRenamed("class_code", "label"), "label", "left")
    return out.select("table_name", F.col("label").cast("int"), "class_name", F.col("rows").cast("long"),
                      (F.col("rows") / total).alias("share"))


def write_prediction_file(spark: SparkSession, root: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """Write the predicted class name of every test line, in test order, as a
    text folder and return it read back as ``position, text``.

    Codes without a name are written as their digits and missing predictions
    as empty lines.
    """
    out_dir = out_dir or run_folder(spark, "predictions")
    t = Tables(spark, root)
    test_lines = t.lines("test_lines")
    test = L.parse_valid(L.drop_repeated(test_lines.select("line_id", "file_name", "line_no", "line")
                                         .where(L.valid_condition(L.whitespace_labeled()))),
                         L.whitespace_labeled()).withColumnRenamed("line_id", "id")
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    train = t.train().persist(StorageLevel.MEMORY_AND_DISK)
    pred = K.knn_classify(test.select("id", "features", "label"), train, k, "keep")
    names = broadcast_if_small(t.class_names(), 100_000)
    lines = (pred.join(test.select(F.col("id").alias("query_id"), "file_name", "line_no"), "query_id")
             .join(names.withColumnRenamed("class_code", "prediction"), "prediction", "left"))
    write_lines_in_order(lines, name_or_code(), ["file_name", "line_no", "query_id"], out_dir + "/predictions")
    return read_text_lines(spark, out_dir + "/predictions")


def approx_accuracy(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Estimated hold-out accuracy from a seeded sample of test lines."""
    _, test, train = _pair(spark, root)
    return K.approximate_accuracy(test, train, k)


def approx_classify_holdout(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Approximate k-NN prediction of every valid test line (inverted-file search)."""
    _, test, train = _pair(spark, root)
    return K.approximate_classify(test, train, k)


def embeddings_accuracy(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Hold-out accuracy on the shared embeddings, ids divisible by five as queries."""
    e = Tables(spark, root).embeddings().persist(StorageLevel.MEMORY_AND_DISK)
    test = e.where(F.col("id") % 5 == 0)
    train = e.where(F.col("id") % 5 != 0)
    return K.knn_evaluate(test, train, k, "keep")


def part_ties(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Both neighbour rules on integer part vectors, which tie often."""
    p = Tables(spark, root).part_vectors().persist(StorageLevel.MEMORY_AND_DISK)
    test = p.where(F.col("id") % 5 == 0)
    train = p.where(F.col("id") % 5 != 0)
    return K.both_rules(test, train, k)


# Reference statements (DuckDB, tables registered as views under their names)
# stating what the kNN queries return, by brute force over all pairs.

_PAIR_CTES = f"WITH test AS ({S.ws_labeled('test_lines')}), train AS ({S.ws_labeled('train_lines')})"

HOLDOUT_NEIGHBORS_SQL = f"""{_PAIR_CTES}
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY dist2, neighbor_id)::INTEGER AS rank,
       neighbor_id, label, dist2
FROM ({S.keep_neighbors(3)})"""

HOLDOUT_NEIGHBORS_DISTINCT_SQL = f"""{_PAIR_CTES}
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY dist2)::INTEGER AS rank,
       neighbor_id, label, dist2
FROM ({S.distinct_neighbors(3)})"""

HOLDOUT_VOTES_SQL = f"""{_PAIR_CTES}, nb AS ({S.keep_neighbors(3)})
SELECT query_id, label, count(*) AS votes FROM nb GROUP BY query_id, label"""

HOLDOUT_PREDICTIONS_SQL = f"""{_PAIR_CTES}, nb AS ({S.keep_neighbors(3)}), pred AS ({S.majority('nb')})
SELECT test.id AS query_id, pred.prediction, test.label AS true_label
FROM test LEFT JOIN pred ON pred.query_id = test.id"""

HOLDOUT_PREDICTIONS_DISTINCT_SQL = f"""{_PAIR_CTES}, nb AS ({S.distinct_neighbors(3)}), pred AS ({S.majority('nb')})
SELECT test.id AS query_id, pred.prediction, test.label AS true_label
FROM test LEFT JOIN pred ON pred.query_id = test.id"""

_ACCURACY_TAIL = """
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = true_label) AS n_correct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE prediction = true_label) / count(*) END
         AS accuracy_pct
FROM preds"""

EVALUATE_DISTINCT_SQL = f"WITH preds AS ({HOLDOUT_PREDICTIONS_DISTINCT_SQL}) {_ACCURACY_TAIL}"

ACCURACY_JOB_SQL = f"""WITH test AS ({S.strict_labeled('test_lines')}), train AS ({S.strict_labeled('train_lines')}),
nb AS ({S.keep_neighbors(3)}), pred AS ({S.majority('nb')}),
preds AS (SELECT test.id AS query_id, pred.prediction, test.label AS true_label
          FROM test LEFT JOIN pred ON pred.query_id = test.id)
{_ACCURACY_TAIL}"""

SAMPLED_ACCURACY_JOB_SQL = f"""WITH alltest AS ({S.strict_labeled('test_lines')}),
test AS (SELECT * FROM alltest ORDER BY md5('5:0:' || id::VARCHAR), id LIMIT 100),
train AS ({S.strict_labeled('train_lines')}),
nb AS ({S.keep_neighbors(3)}), pred AS ({S.majority('nb')}),
preds AS (SELECT test.id AS query_id, pred.prediction, test.label AS true_label
          FROM test LEFT JOIN pred ON pred.query_id = test.id)
{_ACCURACY_TAIL}"""

CONFUSION_SQL = f"""WITH preds AS ({HOLDOUT_PREDICTIONS_SQL})
SELECT true_label, prediction, count(*) AS rows FROM preds GROUP BY true_label, prediction"""

PAIR_DISTANCES_SQL = f"""{_PAIR_CTES}
SELECT q.id AS query_id, t.id AS neighbor_id, t.label, {S.dist2('q.features', 't.features')} AS dist2
FROM test q, train t"""

PROBE_NEIGHBORS_SQL = f"""WITH train AS ({S.ws_labeled('train_lines')}),
d AS (SELECT id AS neighbor_id, label,
             {S.dist2('features', '[50, 0, 80, 0, 40, 0, 35, 45, 10]::DOUBLE[]')} AS dist2 FROM train)
SELECT row_number() OVER (ORDER BY dist2, neighbor_id)::INTEGER AS rank, neighbor_id, label, dist2
FROM d QUALIFY rank <= 3"""

OVERLAP_SQL = f"""{_PAIR_CTES}
SELECT q.id AS query_id, count(*) AS train_rows, count(*) FILTER (WHERE t.label = q.label) AS same_label_rows
FROM test q JOIN train t ON q.features = t.features GROUP BY q.id"""

CLASS_BALANCE_SQL = f"""WITH tr AS ({S.ws_labeled('train_lines')}), te AS ({S.ws_labeled('test_lines')}),
c AS (SELECT 'train_lines' AS table_name, label, count(*) AS rows FROM tr GROUP BY label
      UNION ALL SELECT 'test_lines', label, count(*) FROM te GROUP BY label)
SELECT table_name, label, class_name, rows, rows / sum(rows) OVER (PARTITION BY table_name) AS share
FROM c LEFT JOIN class_names ON class_code = label"""

TIE_AUDIT_SQL = f"""{_PAIR_CTES}, nb AS ({S.keep_neighbors(4)}),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY dist2, neighbor_id) AS rank FROM nb),
b AS (SELECT query_id, coalesce(max(dist2) FILTER (WHERE rank = 3) = max(dist2) FILTER (WHERE rank = 4), false)
             AS boundary_tie FROM r GROUP BY query_id),
v AS (SELECT query_id, label, count(*) AS votes FROM r WHERE rank <= 3 GROUP BY query_id, label),
vt AS (SELECT query_id, count(*) FILTER (WHERE votes = top) >= 2 AS vote_tie
       FROM (SELECT *, max(votes) OVER (PARTITION BY query_id) AS top FROM v) GROUP BY query_id)
SELECT test.id AS query_id, coalesce(b.boundary_tie, false) AS boundary_tie, coalesce(vt.vote_tie, false) AS vote_tie
FROM test LEFT JOIN b ON b.query_id = test.id LEFT JOIN vt ON vt.query_id = test.id"""

EMBEDDINGS_ACCURACY_SQL = f"""WITH e AS (
  SELECT vec_id AS id, embedding::DOUBLE[] AS features, label FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64 AND label IS NOT NULL
    AND list_bool_and(list_transform(embedding::DOUBLE[], lambda x: x IS NOT NULL AND isfinite(x)))),
test AS (SELECT * FROM e WHERE id % 5 = 0), train AS (SELECT * FROM e WHERE id % 5 <> 0),
nb AS ({S.keep_neighbors(3)}), pred AS ({S.majority('nb')}),
preds AS (SELECT test.id AS query_id, pred.prediction, test.label AS true_label
          FROM test LEFT JOIN pred ON pred.query_id = test.id)
{_ACCURACY_TAIL}"""

PART_TIES_SQL = f"""WITH p AS (
  SELECT p_partkey AS id, [p_size::DOUBLE, floor(p_retailprice)::DOUBLE] AS features, (p_partkey % 7 + 1)::INTEGER AS label
  FROM part WHERE p_partkey IS NOT NULL AND p_size IS NOT NULL AND p_retailprice IS NOT NULL),
test AS (SELECT * FROM p WHERE id % 5 = 0), train AS (SELECT * FROM p WHERE id % 5 <> 0),
nk AS ({S.keep_neighbors(3)}), pk AS ({S.majority('nk')}),
nd AS ({S.distinct_neighbors(3)}), pd AS ({S.majority('nd')})
SELECT test.id AS query_id, pk.prediction AS prediction_keep, pd.prediction AS prediction_distinct,
       test.label AS true_label
FROM test LEFT JOIN pk ON pk.query_id = test.id LEFT JOIN pd ON pd.query_id = test.id"""


def accuracy_by_file(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Hold-out k-NN accuracy per test file, to find senders whose lines
    classify badly."""
    t = Tables(spark, root)
    fmt = L.whitespace_labeled()
    lines = t.lines("test_lines").select("line_id", "file_name", "line")
    test = L.parse_valid(L.drop_repeated(lines.where(L.valid_condition(fmt))), fmt).withColumnRenamed(
        "line_id", "id").persist(StorageLevel.MEMORY_AND_DISK)
    train = t.train().persist(StorageLevel.MEMORY_AND_DISK)
    pred = K.knn_classify(test.select("id", "features", "label"), train, k, "keep")
    per = pred.join(test.select(F.col("id").alias("query_id"), "file_name"), "query_id")
    correct = F.coalesce(F.col("prediction") == F.col("true_label"), F.lit(False)).cast("long")
    out = per.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.sum(correct).alias("n_correct"))
    return out.select("file_name", "n", "n_correct", (F.col("n_correct") * 100.0 / F.col("n")).alias("accuracy_pct"))


def probe_delays(spark: SparkSession, root: str, late_after_s: int = 3600, accuracy: int = 10_000) -> DataFrame:
    """Per sending unit: probes, deliveries, re-deliveries, probes whose first
    delivery came more than ``late_after_s`` seconds after sending, and the
    approximate median and exact maximum delay of first deliveries.

    The median comes from a bounded-memory quantile sketch, so a unit sending a
    large share of all probes is never collected into one group.
    """
    p = Tables(spark, root).raw("probe_lines")
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    first = (p.groupBy("device", "probe_id")
             .agg(F.count(F.lit(1)).alias("deliveries"), F.min(delay).alias("delay_s")))
    late = (F.col("delay_s") > late_after_s).cast("long")
    return first.groupBy("device").agg(
        F.count(F.lit(1)).alias("probes"), F.sum("deliveries").alias("deliveries"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("redeliveries"), F.sum(late).alias("late_probes"),
        F.percentile_approx("delay_s", 0.5, accuracy).alias("median_delay_s"), F.max("delay_s").alias("max_delay_s"))


ACCURACY_BY_FILE_SQL = f"""WITH l AS (SELECT DISTINCT line_id, file_name FROM test_lines),
preds AS ({HOLDOUT_PREDICTIONS_SQL})
SELECT file_name, count(*) AS n, count(*) FILTER (WHERE prediction = true_label) AS n_correct,
       100.0 * count(*) FILTER (WHERE prediction = true_label) / count(*) AS accuracy_pct
FROM preds JOIN l ON l.line_id = preds.query_id GROUP BY file_name"""
