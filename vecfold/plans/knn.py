"""kNN classification jobs: predictions, evaluation and their reports.

All jobs are one lazy plan on top of the blocked exact search in
:mod:`vecfold.operators.neighbors`: neighbours, then votes, then the majority
class, then scores.  Prepared inputs are persisted once per job because the
search reads each side twice (a count for block sizing, then the data).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distance import sample_key
from ..operators.neighbors import merge_topk, partial_topk, rows_and_width
from ..operators.votes import accuracy, attach_predictions, majority_vote, vote_counts
from .cells import build_cell_index

# Samples of up to this many rows are merged in one task.
SORTED_SAMPLE = 100_000


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# Above this many (query, training row) pairs the cell-pruned search is used
# by default: below it, searching all blocks is cheaper than building an index
# and running two passes.
PRUNE_ABOVE_PAIRS = 1_000_000_000


def neighbors(queries: DataFrame, train: DataFrame, k: int = 3, ties: str = "keep", strategy: str = "auto",
              exclude_self: bool = False, cells: int | None = None, index=None, **opts) -> DataFrame:
    """Neighbours by rule: ``ties="keep"`` (equidistant rows each take a slot,
    lower id first) or ``ties="distinct"`` (one row, the highest id, per distance).

    ``strategy="blocked"`` compares every query with every training row;
    ``strategy="pruned"`` skips training cells that provably hold no neighbour
    (:mod:`vecfold.plans.cells`); ``"auto"`` picks the pruned search when the
    pair count exceeds :data:`PRUNE_ABOVE_PAIRS`.  All are exact.  ``index`` gives
    the pruned search its index (or a function of the training table that
    returns one), so repeated searches of one training table build it once;
    otherwise it is built with ``cells`` cells.
    """
    if ties not in ("keep", "distinct"):
        raise ValueError("ties must be 'keep' or 'distinct'")
    return merge_topk(_candidates(queries, train, k, ties, strategy, exclude_self, cells, index, **opts), k, ties)


def _candidates(queries: DataFrame, train: DataFrame, k: int, rule: str, strategy: str = "auto",
                exclude_self: bool = False, cells: int | None = None, index=None, **opts) -> DataFrame:
    """The search of :func:`neighbors` before its last ranking."""
    if strategy not in ("auto", "blocked", "pruned"):
        raise ValueError("strategy must be 'auto', 'blocked' or 'pruned'")
    sizes = None
    if strategy == "auto":
        sizes = (rows_and_width(queries), rows_and_width(train))
        strategy = "pruned" if sizes[0][0] * sizes[1][0] > PRUNE_ABOVE_PAIRS else "blocked"
    if strategy == "pruned":
        if index is None:
            index = build_cell_index(train, cells)
        elif callable(index):
            index = index(train)
        if index:
            return index.search(queries, k, rule, exclude_self, **opts)
    return partial_topk(queries, train, k, rule, exclude_self=exclude_self, sizes=sizes, **opts)


def knn_classify(queries: DataFrame, train: DataFrame, k: int = 3, ties: str = "keep",
                 label_col: str | None = "label", **opts) -> DataFrame:
    """``query_id, prediction[, true_label]`` for every query row.

    ``queries`` has ``id, features`` (and ``label`` when scored); ``train`` has
    ``id, features, label``.  Votes tie to the lowest class; a query without any
    training row gets a null prediction.
    """
    if label_col is not None and label_col not in queries.columns:
        label_col = None
    nb = neighbors(queries.select("id", "features"), train, k, ties, **opts)
    pred = majority_vote(vote_counts(nb))
    return attach_predictions(queries, pred, label_col)


def knn_evaluate(test: DataFrame, train: DataFrame, k: int = 3, ties: str = "keep",
                 sample: int | None = None, seed: int = 5, **opts) -> DataFrame:
    """Hold-out accuracy ``n, n_correct, accuracy_pct`` on all test rows, or on
    the seeded sample of ``sample`` rows (see :func:`sample_rows`)."""
    if sample is not None:
        test = sample_rows(test, sample, seed=seed)
    return accuracy(knn_classify(test, train, k, ties, **opts))


def sample_rows(df: DataFrame, n: int, seed: int = 1, draw: int = 0, id_col: str = "id", top_n: int = SORTED_SAMPLE) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by the smallest
    MD5 key of ``'seed:draw:id'`` (ties to the lower id): reproducible and
    independent of partitioning.

    Up to ``top_n`` rows are a distributed top-n, merged in one task.  More are
    cut off at the n-th key, found from the number of rows with each key prefix,
    so that no task ever holds the sample.
    """
    keyed = df.withColumn("_key", sample_key(seed, draw, id_col))
    if n <= top_n:
        return keyed.orderBy("_key", id_col).limit(n).drop("_key")
    prefix = F.substring("_key", 1, 4)           # 65,536 values, whatever the number of rows
    left = n
    for row in sorted(keyed.groupBy(prefix.alias("prefix")).count().collect()):
        if row["count"] >= left:
            break
        left -= row["count"]
    else:
        return df
    last = (keyed.where(prefix == row["prefix"]).select("_key", F.col(id_col).alias("_id")).orderBy("_key", "_id").limit(left)
            .agg(F.max(F.struct("_key", "_id")).alias("last")).first()["last"])
    before = (F.col("_key") < last["_key"]) | ((F.col("_key") == last["_key"]) & (F.col(id_col) <= last["_id"]))
    return keyed.where(before).drop("_key")


def accuracy_by_k(test: DataFrame, train: DataFrame, ks=(1, 3, 5, 7, 9), ties: str = "keep", **opts) -> DataFrame:
    """Hold-out accuracy for several k from one neighbour search at the largest k.

    The keep-ties top-k of a smaller k is the prefix of the larger one, so one
    search ranked up to ``max(ks)`` serves every k.
    """
    if ties != "keep":
        raise ValueError("accuracy_by_k reuses one ranked search and supports ties='keep'")
    kmax = max(ks)
    nb = _persist(neighbors(test.select("id", "features"), train, kmax, "keep", **opts))
    karr = F.array(*[F.lit(int(k)) for k in ks])
    scoped = nb.withColumn("k", F.explode(F.filter(karr, lambda x: x >= F.col("rank"))))
    votes = scoped.groupBy("k", "query_id", "label").agg(F.count(F.lit(1)).alias("votes"))
    pred = votes.groupBy("k", "query_id").agg(
        F.min(F.struct((-F.col("votes")).alias("nv"), F.col("label").alias("label"))).getField("label").alias("prediction"))
    tests = test.select(F.col("id").alias("query_id"), F.col("label").alias("true_label"), F.explode(karr).alias("k"))
    joined = tests.join(pred, ["k", "query_id"], "left")
    correct = F.coalesce(F.col("prediction") == F.col("true_label"), F.lit(False))
    counted = joined.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum(correct.cast("long")).alias("n_correct"))
    wanted = test.sparkSession.createDataFrame([(int(k),) for k in ks], "k int")
    out = wanted.join(counted, "k", "left").fillna(0, ["n", "n_correct"])
    return out.select("k", "n", "n_correct",
                      F.when(F.col("n") > 0, F.col("n_correct") * 100.0 / F.col("n")).alias("accuracy_pct"))


def leave_one_out(train: DataFrame, k: int = 3, **opts) -> DataFrame:
    """Accuracy when each training row is classified by all other rows (only its
    own id is left out; copies of its vector stay)."""
    pred = knn_classify(train, train, k, "keep", exclude_self=True, **opts)
    return accuracy(pred)


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Rows per (true_label, prediction) pair."""
    return predictions.groupBy("true_label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def class_recall(predictions: DataFrame, names: DataFrame) -> DataFrame:
    """Per class: support, predicted, correct, recall and precision, with names."""
    # each cell of the confusion matrix counts for its true and for its predicted class,
    # so the predictions are made once
    hit = F.when(F.col("true_label") == F.col("prediction"), F.col("rows")).otherwise(0)
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("true_label").cast("int").alias("class_code"), F.col("rows").alias("support"),
                 none.alias("predicted"), hit.alias("correct")),
        F.struct(F.col("prediction").cast("int").alias("class_code"), none.alias("support"),
                 F.col("rows").alias("predicted"), none.alias("correct")))
    both = (confusion_matrix(predictions).select(F.inline(sides)).where(F.col("class_code").isNotNull())
            .groupBy("class_code").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "correct")]))
    nm = names.select(F.col("class_code").cast("int").alias("class_code"), "class_name")
    out = both.join(F.broadcast(nm), "class_code", "left")
    support, predicted, correct = F.col("support"), F.col("predicted"), F.col("correct")
    return out.select("class_code", "class_name", "support", "predicted", "correct",
                      F.when(support > 0, correct / support).alias("recall"),
                      F.when(predicted > 0, correct / predicted).alias("precision"))


def tie_audit(test: DataFrame, train: DataFrame, k: int = 3, **opts) -> DataFrame:
    """Per query: ``boundary_tie`` (the k-th and (k+1)-th distances are equal)
    and ``vote_tie`` (two or more classes share the top vote among the k)."""
    nb = _persist(neighbors(test.select("id", "features"), train, k + 1, "keep", **opts))
    kth = F.max(F.when(F.col("rank") == k, F.col("dist2")))
    nxt = F.max(F.when(F.col("rank") == k + 1, F.col("dist2")))
    bound = nb.groupBy("query_id").agg((F.coalesce(kth == nxt, F.lit(False))).alias("boundary_tie"))
    votes = vote_counts(nb.where(F.col("rank") <= k))
    w = Window.partitionBy("query_id")
    vt = (votes.withColumn("_top", F.max("votes").over(w))
          .groupBy("query_id").agg((F.sum((F.col("votes") == F.col("_top")).cast("int")) >= 2).alias("vote_tie")))
    q = test.select(F.col("id").alias("query_id"))
    return (q.join(bound, "query_id", "left").join(vt, "query_id", "left")
            .select("query_id", F.coalesce("boundary_tie", F.lit(False)).alias("boundary_tie"),
                    F.coalesce("vote_tie", F.lit(False)).alias("vote_tie")))


def both_rules(test: DataFrame, train: DataFrame, k: int = 3, **opts) -> DataFrame:
    """Every query with its keep-ties and distinct-distance predictions, from one search."""
    found = _candidates(test.select("id", "features"), train, k, "both", **opts)
    rows = Window.partitionBy("query_id").orderBy("dist2", "neighbor_id")
    distances = Window.partitionBy("query_id").orderBy("dist2")
    last = ~F.lead("dist2").over(rows).eqNullSafe(F.col("dist2"))       # highest id at its distance
    ranked = found.select("query_id", "label", (F.row_number().over(rows) <= k).alias("keep"),
                          (last & (F.dense_rank().over(distances) <= k)).alias("distinct"))
    rules = ("keep", "distinct")
    votes = ranked.groupBy("query_id", "label").agg(*[F.count_if(F.col(r)).alias(r) for r in rules])
    best = [F.min(F.when(F.col(r) > 0, F.struct((-F.col(r)).alias("nv"), F.col("label").alias("label"))))
            .getField("label").alias(f"prediction_{r}") for r in rules]
    return (test.select(F.col("id").alias("query_id"), F.col("label").alias("true_label"))
            .join(votes.groupBy("query_id").agg(*best), "query_id", "left")
            .select("query_id", "prediction_keep", "prediction_distinct", "true_label"))


def rule_disagreements(test: DataFrame, train: DataFrame, k: int = 3, **opts) -> DataFrame:
    """Queries whose keep-ties and distinct-distance predictions differ."""
    return both_rules(test, train, k, **opts).where(
        ~F.col("prediction_keep").eqNullSafe(F.col("prediction_distinct")))


def train_test_overlap(test: DataFrame, train: DataFrame) -> DataFrame:
    """Test rows whose vector also occurs in training: how often, and how often
    with the test row's class.  Training is first reduced to one row per
    (vector, class), so a vector repeated many times costs one join row."""
    tr = train.groupBy("features", "label").agg(F.count(F.lit(1)).alias("c"))
    tr = tr.groupBy("features").agg(F.sum("c").alias("train_rows"),
                                    F.map_from_entries(F.collect_list(F.struct("label", "c"))).alias("_by"))
    j = test.select(F.col("id").alias("query_id"), "features", F.col("label").alias("_lab")).join(tr, "features")
    return j.select("query_id", F.col("train_rows").cast("long"),
                    F.coalesce(F.element_at("_by", F.col("_lab")), F.lit(0)).cast("long").alias("same_label_rows"))


def approximate_accuracy(test: DataFrame, train: DataFrame, k: int = 3, seed: int = 11,
                         error: float = 0.02, deviations: float = 3.0, **opts) -> DataFrame:
    """Estimate hold-out accuracy from a seeded sample of test rows.

    The sample is as large as it takes for ``deviations`` standard errors to stay
    within the relative ``error`` at an accuracy of one half or better.  That is
    a fixed number of rows for a large test set and nearly all rows of a small one.
    """
    import math
    n = test.count()
    wanted = (deviations / error) ** 2
    sampled = sample_rows(test, math.ceil(wanted / (1 + wanted / n)) if n else 0, seed=seed)
    acc = accuracy(knn_classify(sampled, train, k, "keep", **opts))
    return acc.select(F.col("accuracy_pct").alias("accuracy_pct_est"), F.col("n").alias("n_used"))


def approximate_classify(queries: DataFrame, train: DataFrame, k: int = 3, cells: int | None = None,
                         seed: int = 13, **opts) -> DataFrame:
    """Approximate k-NN classification by an inverted-file search.

    Every query searches only its own cell of the training table's index
    (:mod:`vecfold.plans.cells`), exactly; votes then follow the keep-ties rule.
    Work per query drops from all training rows to those of one cell.
    """
    label = "label" if "label" in queries.columns else None
    index = build_cell_index(train, cells, seed)
    if index is None:
        return attach_predictions(queries, queries.sparkSession.createDataFrame([], "query_id bigint, prediction int"), label)
    found = index.search(queries, k, only_nearest=True, **opts)
    return attach_predictions(queries, majority_vote(vote_counts(merge_topk(found, k))), label)


__all__ = ["neighbors", "knn_classify", "knn_evaluate", "sample_rows", "accuracy_by_k", "leave_one_out",
           "confusion_matrix", "class_recall", "tie_audit", "rule_disagreements", "both_rules",
           "train_test_overlap", "approximate_accuracy", "approximate_classify", "merge_topk", "partial_topk"]
