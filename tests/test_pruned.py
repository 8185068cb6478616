"""The cell-pruned search returns exactly what the all-pairs search returns."""

import random

import pytest
from pyspark.sql import functions as F

from vecfold.plans import knn as K
from vecfold.plans.cells import build_cell_index
from vecfold.plans.tables import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("ties", ["keep", "distinct"])
def test_pruned_equals_blocked_on_holdout(spark, sf001, ties):
    t = Tables(spark, sf001)
    test, train = t.test().persist(), t.train().persist()
    q = test.select("id", "features")
    a = K.neighbors(q, train, 3, ties, strategy="blocked")
    b = K.neighbors(q, train, 3, ties, strategy="pruned")
    assert rows(a) == rows(b)


@pytest.mark.parametrize("ties", ["keep", "distinct"])
def test_pruned_equals_blocked_with_many_ties(spark, ties):
    rnd = random.Random(7)
    # small integer grid: duplicates and equal distances everywhere
    train = spark.createDataFrame([(i, [float(rnd.randint(0, 6)), float(rnd.randint(0, 6))], rnd.randint(1, 4))
                                   for i in range(3000)], "id bigint, features array<double>, label int").persist()
    q = spark.createDataFrame([(10_000 + i, [float(rnd.randint(-2, 8)), float(rnd.randint(-2, 8))])
                               for i in range(200)], "id bigint, features array<double>")
    for k in (1, 3, 8):
        a = K.neighbors(q, train, k, ties, strategy="blocked")
        b = K.neighbors(q, train, k, ties, strategy="pruned", cells=12)
        assert rows(a) == rows(b)


def grid(spark, rows, seed=11):
    rnd = random.Random(seed)
    return spark.createDataFrame([(i, [float(rnd.randint(0, 99)), float(rnd.randint(0, 99))], 1 + i % 2) for i in range(rows)],
                                 "id bigint, features array<double>, label int").persist()


def test_an_index_serves_many_searches(spark):
    train, calls = grid(spark, 500), []

    def build(tr):
        calls.append(1)
        return build_cell_index(tr, 9)

    q = train.where("id % 9 = 0").select("id", "features")
    a = K.neighbors(q, train, 3, "keep", strategy="pruned", index=build, exclude_self=True)
    b = K.neighbors(q, train, 3, "keep", strategy="blocked", exclude_self=True)
    assert rows(a) == rows(b) and calls == [1]


def test_more_cells_mean_fewer_comparisons(spark):
    train = grid(spark, 4000)
    queries = train.where("id % 40 = 0").select("id", "features")
    # with each query's true distance to its third neighbour as the limit
    far = K.neighbors(queries, train, 3, strategy="blocked").groupBy("query_id").agg(F.max("dist2").alias("limit"))
    bounded = queries.join(far.withColumnRenamed("query_id", "id"), "id")
    compared = []
    for cells in (1, 16, 256, 1500):
        index = build_cell_index(train, cells)
        assert index.rows.count() == 4000 and index.cells.agg(F.sum("n")).first()[0] == 4000
        reached = index.reachable_cells(bounded).withColumnRenamed("id", "query").withColumnRenamed("cell", "id")
        compared.append(reached.join(index.cells.select("id", "n"), "id").agg(F.sum("n")).first()[0] / 100)
    assert compared[0] == 4000
    assert compared == sorted(compared, reverse=True) and compared[-1] < 40


def test_fewer_rows_than_neighbours_and_an_empty_table(spark):
    train = grid(spark, 4)
    q = spark.createDataFrame([(9, [1.0, 2.0]), (10, [1e9, -1e9])], "id bigint, features array<double>")
    for t in (train, train.limit(0)):
        a, b = (K.neighbors(q, t, 5, strategy=s) for s in ("pruned", "blocked"))
        assert rows(a) == rows(b)


def test_small_cells_are_searched_in_tasks_of_their_own(spark):
    train = spark.range(4000).select("id", F.array(F.rand(1), F.rand(2)).alias("features"), F.lit(1).alias("label")).persist()
    index = build_cell_index(train, 16)
    found = index.search(train.select("id", "features"), 3, only_nearest=True)
    assert found.select(F.spark_partition_id()).distinct().count() > 4
