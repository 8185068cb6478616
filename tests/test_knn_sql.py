"""The kNN queries agree with brute-force SQL over all (test, training) pairs."""

import pytest

from tests.oracle import assert_same
from vecfold.plans import knn_jobs as kj

CASES = [
    (kj.holdout_neighbors, kj.HOLDOUT_NEIGHBORS_SQL, [0, 1]),
    (kj.holdout_neighbors_distinct, kj.HOLDOUT_NEIGHBORS_DISTINCT_SQL, [0, 1]),
    (kj.holdout_votes, kj.HOLDOUT_VOTES_SQL, [0, 1]),
    (kj.classify_holdout, kj.HOLDOUT_PREDICTIONS_SQL, [0]),
    (kj.classify_holdout_distinct, kj.HOLDOUT_PREDICTIONS_DISTINCT_SQL, [0]),
    (kj.evaluate_distinct, kj.EVALUATE_DISTINCT_SQL, None),
    (kj.accuracy_job, kj.ACCURACY_JOB_SQL, None),
    (kj.sampled_accuracy_job, kj.SAMPLED_ACCURACY_JOB_SQL, None),
    (kj.confusion, kj.CONFUSION_SQL, [0, 1]),
    (kj.probe_neighbors, kj.PROBE_NEIGHBORS_SQL, [0]),
    (kj.holdout_overlap, kj.OVERLAP_SQL, [0]),
    (kj.class_balance, kj.CLASS_BALANCE_SQL, [0, 1]),
    (kj.tie_report, kj.TIE_AUDIT_SQL, [0]),
    (kj.embeddings_accuracy, kj.EMBEDDINGS_ACCURACY_SQL, None),
    (kj.part_ties, kj.PART_TIES_SQL, [0]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql, key):
    assert_same(fn(spark, sf001), sql, sf001, key=key)


def test_pairwise_distances_small(spark, sf0001):
    assert_same(kj.all_pair_distances(spark, sf0001), kj.PAIR_DISTANCES_SQL, sf0001, key=[0, 1])
