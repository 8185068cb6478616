"""Voting and scoring: from neighbours to predictions to accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vote_counts(neighbors: DataFrame) -> DataFrame:
    """How many of each query's neighbours carry each class (unweighted)."""
    return neighbors.groupBy("query_id", "label").agg(F.count(F.lit(1)).alias("votes"))


def majority_vote(votes: DataFrame) -> DataFrame:
    """The class with the most votes per query; the lowest class wins a tie.

    ``min(struct(-votes, label))`` orders by votes descending, then label, in a
    single partial-then-final aggregate.
    """
    best = F.min(F.struct((-F.col("votes")).alias("nv"), F.col("label").alias("label")))
    return votes.groupBy("query_id").agg(best.getField("label").alias("prediction"))


def attach_predictions(queries: DataFrame, predictions: DataFrame, label_col: str | None = "label") -> DataFrame:
    """Every query with its prediction (null without neighbours) and true label."""
    cols = [F.col("id").alias("query_id")]
    if label_col is not None:
        cols.append(F.col(label_col).alias("true_label"))
    left = queries.select(*cols)
    out = left.join(predictions, "query_id", "left")
    keep = ["query_id", "prediction"] + (["true_label"] if label_col is not None else [])
    return out.select(*keep)


def accuracy(predictions: DataFrame) -> DataFrame:
    """``n, n_correct, accuracy_pct``: percent of rows predicted as their own class.

    A null prediction counts as wrong; with no rows the percentage is null.
    """
    correct = F.coalesce(F.col("prediction") == F.col("true_label"), F.lit(False))
    agg = predictions.agg(F.count(F.lit(1)).alias("n"),
                          F.coalesce(F.sum(correct.cast("long")), F.lit(0)).cast("long").alias("n_correct"))
    return agg.select("n", "n_correct",
                      F.when(F.col("n") > 0, F.col("n_correct") * 100.0 / F.col("n")).alias("accuracy_pct"))
