"""How far the classifier can be trusted: jobs that test its predictions.

* :func:`near_copy_accuracy` scores hold-out lines with a near copy in the training
  data apart from the others, as such copies flatter the accuracy.
* :func:`daily_backtest` classifies each load day's hold-out lines with the training
  lines of earlier days only, as the service would have done on that day.
* :func:`probe_novelty` flags probes that lie farther from the training data than
  almost all hold-out lines do.
* :func:`unit_timeline` turns each unit's classified probes into its states over time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.neighbors import NEIGHBOR_SCHEMA, merge_topk
from ..operators.votes import attach_predictions, majority_vote, vote_counts
from ..session import broadcast_if_small, materialize
from ..sources import lines as L
from ..sources import lines_sql as S
from ..sources.files import run_folder
from . import knn as K
from .cells import build_cell_index
from .tables import Tables


def _scores(predictions: DataFrame, *by: str) -> DataFrame:
    correct = F.count_if(F.col("prediction") == F.col("true_label"))
    return (predictions.groupBy(*by).agg(F.count("*").alias("n"), correct.alias("n_correct"))
            .withColumn("accuracy_pct", F.col("n_correct") * 100.0 / F.col("n")))


def near_copy_accuracy(spark: SparkSession, root: str, k: int = 3, within: float = 100.0) -> DataFrame:
    """k-NN accuracy per class, apart for test lines with and without a training line
    at a squared distance of at most ``within``."""
    t = Tables(spark, root)
    test, train = materialize(t.test()), materialize(t.train())
    found = materialize(K.neighbors(test.select("id", "features"), train, k))
    close = found.where((F.col("rank") == 1) & (F.col("dist2") <= within)).select("query_id", F.lit(True).alias("close"))
    predictions = attach_predictions(test, majority_vote(vote_counts(found))).join(close, "query_id", "left")
    return _scores(predictions.withColumn("near_copy", F.coalesce("close", F.lit(False))), "true_label", "near_copy")


def _dated(lines: DataFrame) -> DataFrame:
    """``id, features, label, load_day`` of labelled lines; days are UTC days."""
    fmt = L.whitespace_labeled()
    rows = L.drop_repeated(lines.select("line_id", "loaded_at", "line").where(L.valid_condition(fmt)))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    return (L.parse_valid(rows, fmt, keep=["line_id", "loaded_at"])
            .select(F.col("line_id").alias("id"), "features", "label", day.alias("load_day")))


def earlier_neighbors(queries: DataFrame, train: DataFrame, k: int = 3, day_col: str = "load_day") -> DataFrame:
    """The ``k`` nearest training rows of earlier days for every query.

    One index of all training rows serves every day: a search passes over rows that
    are not older than its query.
    """
    first = train.agg(F.min(day_col)).first()[0]
    if first is None:
        return merge_topk(queries.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA), k, "keep")
    day = F.datediff(F.col(day_col), F.lit(first)).alias("day")
    index = build_cell_index(train.select("id", "features", "label", day))
    return merge_topk(index.search(queries.select("id", "features", day).where("day > 0"), k), k, "keep")


def daily_backtest(spark: SparkSession, root: str, k: int = 3, test_name: str = "test_lines",
                   train_name: str = "train_lines") -> DataFrame:
    """Accuracy of each load day's test lines, classified by the training lines of earlier days.

    A line without any earlier training line counts as wrong.  Lines loaded later
    change no earlier day's row.
    """
    t = Tables(spark, root)
    test, train = materialize(_dated(t.lines(test_name))), materialize(_dated(t.lines(train_name)))
    votes = vote_counts(earlier_neighbors(test, train, k))
    predictions = (attach_predictions(test, majority_vote(votes))
                   .join(test.select(F.col("id").alias("query_id"), "load_day"), "query_id"))
    # one row per day and table
    loads = train.groupBy("load_day").agg(F.count("*").alias("rows")).unionByName(
        test.select("load_day").distinct().withColumn("rows", F.lit(0).cast("long")))
    before = F.sum("rows").over(Window.orderBy("load_day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    sizes = (loads.groupBy("load_day").agg(F.sum("rows").alias("rows"))
             .select("load_day", (before - F.col("rows")).alias("n_train")))
    return (_scores(predictions, "load_day").join(F.broadcast(sizes), "load_day")
            .select("load_day", "n_train", "n", "n_correct", "accuracy_pct"))


def first_probes(probes: DataFrame) -> DataFrame:
    """``id, device, sent_at, features`` of every probe's first valid delivery."""
    fmt = L.whitespace_unlabeled()
    first = (probes.where(L.valid_condition(fmt)).groupBy("probe_id")
             .agg(F.min(F.struct("received_at", "device", "sent_at", "line")).alias("p")))
    return (first.select(F.col("probe_id").alias("id"), "p.device", "p.sent_at", "p.line")
            .select("id", "device", "sent_at", *L.parse_columns(fmt)))


def value_at_share(df: DataFrame, col: str, percent: int) -> float | None:
    """The smallest value of a non-negative column that at least ``percent`` of its rows do not exceed.

    The rows are counted in narrow ranges of values first, so that only the distinct
    values of one range are put in order.
    """
    values = df.where(F.col(col).isNotNull())
    part = F.floor(F.log2(F.col(col) + 1) * 64).alias("part")
    counts = sorted(values.groupBy(part).count().collect())
    wanted = math.ceil(sum(n for _, n in counts) * percent / 100)
    for at, n in counts:
        if n >= wanted:
            upto = F.sum("count").over(Window.orderBy(col))
            within = values.where(part == at).groupBy(col).count().withColumn("upto", upto)
            return within.where(F.col("upto") >= wanted).agg(F.min(col)).first()[0]
        wanted -= n
    return None


def probe_novelty(spark: SparkSession, root: str, k: int = 3, percent: int = 99, out_dir: str | None = None) -> DataFrame:
    """Every probe's distance to the training data and whether it is too far to trust its class.

    The score is the squared distance to the k-th nearest training line.  A probe is
    novel if its score is above that of ``percent`` of the test lines.  Novel probes
    are written to ``out_dir/review``.
    """
    out_dir = out_dir or run_folder(spark, "probe-novelty")
    t = Tables(spark, root)
    train, probes = materialize(t.train()), materialize(first_probes(t.raw("probe_lines")))

    def scored(rows: DataFrame) -> DataFrame:
        return K.neighbors(rows.select("id", "features"), train, k).groupBy("query_id").agg(F.max("dist2").alias("score"))

    limit = F.lit(value_at_share(materialize(scored(t.test())), "score", percent)).cast("double")
    out = (probes.join(scored(probes), F.col("id") == F.col("query_id"), "left")
           .select(F.col("id").alias("probe_id"), "device", "sent_at", "score", limit.alias("score_limit"),
                   (F.col("score") > limit).alias("novel")))
    out = materialize(out)
    out.where("novel").write.parquet(f"{out_dir}/review")
    return out


def state_runs(rows: DataFrame) -> DataFrame:
    """Longest runs of equal ``prediction`` of each ``device``, in order of ``sent_at, id``.

    Rows are put in order within an hour; only one row per unit and hour is needed to
    join the hours, so a unit that sends a large share of all rows is no single group.
    """
    rows = materialize(rows.withColumn("hour", F.date_trunc("hour", "sent_at")))
    within = Window.partitionBy("device", "hour").orderBy("sent_at", "id")
    before = F.lag(F.struct("prediction")).over(within)
    turn = (before.isNotNull() & ~before["prediction"].eqNullSafe(F.col("prediction"))).cast("long")
    rows = rows.withColumn("turn", turn)
    place, state = F.struct("sent_at", "id"), F.struct("prediction")
    hours = rows.groupBy("device", "hour").agg(F.min_by(state, place).alias("opening"), F.max_by(state, place).alias("closing"),
                                               F.sum("turn").alias("turns"))
    by_hour = Window.partitionBy("device").orderBy("hour")
    last = F.lag("closing").over(by_hour)
    hours = hours.withColumn("new", (last.isNull() | ~last["prediction"].eqNullSafe(F.col("opening.prediction"))).cast("long"))
    hours = hours.select("device", "hour", (F.sum(F.col("new") + F.col("turns")).over(by_hour) - F.col("turns") - 1).alias("base"))
    return (rows.withColumn("turned", F.sum("turn").over(within)).join(hours, ["device", "hour"])
            .groupBy("device", (F.col("base") + F.col("turned")).alias("state_no"), "prediction")
            .agg(F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"), F.count("*").alias("probes")))


def unit_timeline(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """States of every sending unit over time, from the predicted classes of its probes."""
    t = Tables(spark, root)
    probes = materialize(first_probes(t.raw("probe_lines")))
    predicted = K.knn_classify(probes, materialize(t.train()), k, label_col=None)
    runs = state_runs(probes.drop("features").join(predicted, F.col("id") == F.col("query_id")))
    names = broadcast_if_small(t.class_names().withColumnRenamed("class_code", "prediction"), 100_000)
    return (runs.join(names, "prediction", "left")
            .select("device", "state_no", "prediction", "class_name", "first_sent_at", "last_sent_at", "probes"))


# Reference statements (DuckDB, tables registered as views under their names).

_TRAIN = f"train AS ({S.ws_labeled('train_lines')})"
_TEST = f"test AS ({S.ws_labeled('test_lines')})"
_PROBES = """probes AS (
  SELECT probe_id AS id, device, sent_at, list_transform(regexp_split_to_array(s, '[ \\t]+'), lambda x: x::DOUBLE) AS features
  FROM (SELECT *, regexp_replace(line, '[ \\t\\r]+$', '') AS s FROM probe_lines)
  WHERE regexp_full_match(s, '[+-]?[0-9]+([ \\t]+[+-]?[0-9]+){8}')
  QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY received_at) = 1)"""
_COUNTS = """count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
       100.0 * count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy_pct"""

NEAR_COPY_ACCURACY_SQL = f"""WITH {_TEST}, {_TRAIN}, nb AS ({S.keep_neighbors(3)}), pred AS ({S.majority('nb')}),
near AS (SELECT query_id, min(dist2) <= 100 AS near_copy FROM nb GROUP BY query_id)
SELECT label AS true_label, coalesce(near_copy, false) AS near_copy, {_COUNTS}
FROM test LEFT JOIN pred ON pred.query_id = id LEFT JOIN near ON near.query_id = id GROUP BY ALL"""

DAILY_BACKTEST_SQL = f"""WITH {_TEST}, {_TRAIN},
te AS (SELECT test.*, d FROM test JOIN (SELECT DISTINCT line_id, loaded_at::DATE AS d FROM test_lines) ON line_id = id),
tr AS (SELECT train.*, d FROM train JOIN (SELECT DISTINCT line_id, loaded_at::DATE AS d FROM train_lines) ON line_id = id),
nb AS (SELECT q.id AS query_id, t.label FROM te q JOIN tr t ON t.d < q.d
       QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY {S.dist2('q.features', 't.features')}, t.id) <= 3),
pred AS ({S.majority('nb')})
SELECT te.d AS load_day, (SELECT count(*) FROM tr WHERE tr.d < te.d) AS n_train, {_COUNTS}
FROM te LEFT JOIN pred ON query_id = id GROUP BY te.d"""

PROBE_NOVELTY_SQL = f"""WITH {_TEST}, {_TRAIN}, {_PROBES},
far AS (SELECT query_id, max(dist2) AS score FROM ({S.keep_neighbors(3)}) GROUP BY query_id),
top AS (SELECT min(score) AS score_limit FROM (
  SELECT score, count(*) OVER (ORDER BY score) * 100 >= 99 * count(*) OVER () AS enough FROM far) WHERE enough),
own AS (SELECT query_id, max(dist2) AS score FROM ({S.keep_neighbors(3, 'probes')}) GROUP BY query_id)
SELECT id AS probe_id, device, sent_at, score, score_limit, score > score_limit AS novel
FROM probes LEFT JOIN own ON query_id = id, top"""

UNIT_TIMELINE_SQL = f"""WITH {_TRAIN}, {_PROBES}, nb AS ({S.keep_neighbors(3, 'probes')}), pred AS ({S.majority('nb')}),
p AS (SELECT probes.*, prediction, row_number() OVER w AS r,
             lag(id) OVER w IS NULL OR lag(prediction) OVER w IS DISTINCT FROM prediction AS new
      FROM probes LEFT JOIN pred ON query_id = id WINDOW w AS (PARTITION BY device ORDER BY sent_at, id)),
s AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY device ORDER BY r) - 1 AS state_no FROM p)
SELECT device, state_no, prediction, class_name, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS probes
FROM s LEFT JOIN class_names ON class_code = prediction GROUP BY device, state_no, prediction, class_name"""
