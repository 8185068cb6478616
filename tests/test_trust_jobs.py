"""Jobs that test the classifier agree with brute-force SQL and hand-checked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from vecfold.plans import trust_jobs as tj

CASES = [
    (tj.near_copy_accuracy, tj.NEAR_COPY_ACCURACY_SQL, [0, 1]),
    (tj.daily_backtest, tj.DAILY_BACKTEST_SQL, [0]),
    (tj.probe_novelty, tj.PROBE_NOVELTY_SQL, [0]),
    (tj.unit_timeline, tj.UNIT_TIMELINE_SQL, [0, 1]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql, key):
    assert_same(fn(spark, sf001), sql, sf001, key=key)


def test_neighbours_come_from_earlier_days_only(spark):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(days=n)
    train = spark.createDataFrame([(i, [float(i)], 1, day(i)) for i in range(21)], "id long, features array<double>, label int, load_day date")
    found = {}
    for r in tj.earlier_neighbors(train, train, 50).collect():
        found.setdefault(r["query_id"], []).append(r["neighbor_id"])
    assert {q: sorted(ids) for q, ids in found.items()} == {q: list(range(q)) for q in range(1, 21)}
    assert tj.earlier_neighbors(train, train.limit(0)).count() == 0


def test_value_at_share(spark):
    values = spark.range(1000).select((F.col("id") % 250).cast("double").alias("v"))
    assert [tj.value_at_share(values, "v", p) for p in (1, 50, 99, 100)] == [2, 124, 247, 249]
    assert tj.value_at_share(values.limit(0), "v", 99) is None


def test_states_reach_over_hours(spark):
    at = lambda minutes: dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minutes)
    sent = [(0, 1), (10, 1), (70, 1), (80, 2), (80, 2), (200, 2), (400, None), (401, None), (600, 1)]
    rows = spark.createDataFrame([(i, "a", at(m), p) for i, (m, p) in enumerate(sent)], "id long, device string, sent_at timestamp, prediction int")
    runs = sorted((r["state_no"], r["prediction"], r["probes"], r["last_sent_at"]) for r in tj.state_runs(rows).collect())
    assert [r[:3] for r in runs] == [(0, 1, 3), (1, 2, 3), (2, None, 2), (3, 1, 1)]
    assert [r[3] - runs[0][3] for r in runs] == [dt.timedelta(minutes=m) for m in (0, 130, 331, 530)]
