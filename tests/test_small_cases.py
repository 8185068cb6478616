"""Hand-checkable cases: ties, empty clusters, duplicates, sentinels and odd lines."""

import math

import pytest
from pyspark.sql import functions as F

from vecfold.functions.distance import euclidean_distance, squared_distance
from vecfold.functions.report import cluster_report
from vecfold.operators import clusters as C
from vecfold.operators.neighbors import knn_join, knn_join_distinct, nearest_neighbors
from vecfold.operators.positions import dense_index, take_until_sentinel
from vecfold.operators.votes import accuracy
from vecfold.plans import kmeans as KM
from vecfold.plans.knn import class_recall, knn_classify
from vecfold.plans.line_jobs import resolve_point_ids
from vecfold.sources import lines as L


def vecs(spark, rows, label=True):
    if label:
        return spark.createDataFrame([(i, [float(x) for x in f], lab) for i, f, lab in rows],
                                     "id bigint, features array<double>, label int")
    return spark.createDataFrame([(i, [float(x) for x in f]) for i, f in rows], "id bigint, features array<double>")


@pytest.fixture()
def tie_train(spark):
    return vecs(spark, [(0, [1], 2), (1, [-1], 2), (2, [2], 1), (3, [3], 1)])


@pytest.fixture()
def tie_query(spark):
    return vecs(spark, [(100, [0], 1)])


def neighbor_ids(df):
    return [r["neighbor_id"] for r in df.orderBy("rank").collect()]


def predict(q, t, k, ties):
    return knn_classify(q, t, k, ties).collect()[0]["prediction"]


def test_lowest_id_wins_distance_tie(tie_query, tie_train):
    assert neighbor_ids(knn_join(tie_query.select("id", "features"), tie_train, 1)) == [0]
    assert predict(tie_query, tie_train, 1, "keep") == 2


def test_equidistant_rows_each_take_a_slot(tie_query, tie_train):
    assert neighbor_ids(knn_join(tie_query.select("id", "features"), tie_train, 3)) == [0, 1, 2]
    assert predict(tie_query, tie_train, 3, "keep") == 2


def test_distinct_distances_keep_the_last_row(tie_query, tie_train):
    assert neighbor_ids(knn_join_distinct(tie_query.select("id", "features"), tie_train, 3)) == [1, 2, 3]
    assert predict(tie_query, tie_train, 3, "distinct") == 1


def test_k_above_row_count_and_vote_tie_to_lowest_label(tie_query, tie_train):
    assert neighbor_ids(knn_join(tie_query.select("id", "features"), tie_train, 10)) == [0, 1, 2, 3]
    assert predict(tie_query, tie_train, 10, "keep") == 1


def test_no_training_rows_gives_null_prediction(spark, tie_query, tie_train):
    empty = tie_train.where(F.lit(False))
    row = knn_classify(tie_query, empty, 3).collect()[0]
    assert row["prediction"] is None
    assert accuracy(knn_classify(tie_query, empty, 3)).collect()[0]["n_correct"] == 0


def test_single_probe_matches_join(spark, tie_train):
    top = nearest_neighbors(tie_train, [0.0], 3).orderBy("rank").collect()
    assert [r["neighbor_id"] for r in top] == [0, 1, 2]


def test_blocked_search_is_exact_on_many_blocks(spark):
    # many tiny blocks: results must not depend on how rows are split up
    import random
    rnd = random.Random(3)
    train = vecs(spark, [(i, [rnd.randint(0, 5), rnd.randint(0, 5)], rnd.randint(1, 3)) for i in range(400)])
    queries = vecs(spark, [(1000 + i, [rnd.randint(0, 5), rnd.randint(0, 5)]) for i in range(90)], label=False)
    small = knn_join(queries, train, 4, query_block_rows=7, train_block_rows=13).collect()
    big = knn_join(queries, train, 4).collect()
    brute = {}
    tr = [(r["id"], r["features"], r["label"]) for r in train.collect()]
    for q in queries.collect():
        ds = sorted(((sum((a - b) ** 2 for a, b in zip(q["features"], f)), i) for i, f, _ in tr))[:4]
        brute[q["id"]] = [i for _, i in ds]
    for res in (small, big):
        got = {}
        for r in sorted(res, key=lambda r: (r["query_id"], r["rank"])):
            got.setdefault(r["query_id"], []).append(r["neighbor_id"])
        assert got == brute
    dsmall = knn_join_distinct(queries, train, 3, query_block_rows=7, train_block_rows=13).collect()
    dbig = knn_join_distinct(queries, train, 3).collect()
    assert sorted(map(tuple, dsmall)) == sorted(map(tuple, dbig))


def test_leave_one_out_skips_only_own_id(spark):
    train = vecs(spark, [(0, [0], 1), (1, [0], 2), (2, [5], 2)])
    nb = knn_join(train.select("id", "features"), train, 1, exclude_self=True).collect()
    got = {r["query_id"]: r["neighbor_id"] for r in nb}
    assert got == {0: 1, 1: 0, 2: 0}


# One-dimensional points where the smaller cluster has the larger error.
POINTS_1D = [0, 1, 2, 3, 4, 5, 100, 140]


@pytest.fixture()
def line_points(spark):
    return vecs(spark, [(i, [v]) for i, v in enumerate(POINTS_1D)], label=False)


def test_local_bisecting_splits_by_error_not_size(line_points):
    two = KM.bisecting_local(line_points, k=2, iterations=10, tol=0.0)
    assert sorted(c[0] for _, c in two) == [2.5, 120.0]
    three = KM.bisecting_local(line_points, k=3, iterations=10, tol=0.0)
    assert sorted(c[0] for _, c in three) == [2.5, 100.0, 140.0]


def test_lloyd_steps(line_points):
    one, _, _ = KM.refine_centers(line_points, [(0, [0.0]), (1, [1.0])], iterations=1)
    assert one[0][1] == [0.0] and math.isclose(one[1][1][0], 255 / 7)
    assert math.isclose(C.center_shift([(0, [0.0]), (1, [1.0])], one), (248 / 7) ** 2)
    two, _, _ = KM.refine_centers(line_points, [(0, [0.0]), (1, [1.0])], iterations=2)
    assert [c[0] for _, c in two] == [2.5, 120.0]


def test_empty_cluster_keeps_its_centre(line_points):
    out, sizes, _ = KM.refine_centers(line_points, [(0, [2.0]), (1, [120.0]), (2, [1000.0])], iterations=3)
    assert [c[0] for _, c in out] == [2.5, 120.0, 1000.0]
    assert sizes == {0: 6, 1: 2, 2: 0}


def test_assignment_ties_to_lower_id_and_errors(line_points):
    a = C.assign(line_points, [(0, [0.0]), (1, [2.0])]).where("id = 1").collect()[0]
    assert a["cluster_id"] == 0
    st = {r["cluster_id"]: r for r in
          C.cluster_stats(C.assign(line_points, [(0, [2.0]), (1, [120.0])]), 1, about_mean=True).collect()}
    assert st[0]["sse"] == 19.0 and st[1]["sse"] == 800.0
    assert st[0]["sse_mean"] == pytest.approx(17.5) and st[1]["sse_mean"] == pytest.approx(800.0)


def test_equal_centres_never_pick_higher_id(line_points):
    a = C.assign(line_points, [(0, [3.0]), (1, [3.0])])
    assert {r["cluster_id"] for r in a.collect()} == {0}


def test_copies_stop_local_bisecting(spark):
    pts = vecs(spark, [(i, [7]) for i in range(4)], label=False)
    assert len(KM.bisecting_local(pts, k=3)) == 1


def test_global_bisecting_k1_is_the_mean(line_points):
    centers, history, _ = KM.bisecting_global(line_points, k=1, iterations=3)
    assert centers[0][1] == [sum(POINTS_1D) / len(POINTS_1D)]
    assert [(r[0], r[1], r[3]) for r in history] == [(1, 0, 8), (1, 1, 8), (1, 2, 8)]


def test_distances(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    r = df.select(squared_distance("a", "b").alias("s"), euclidean_distance("a", "b", 2).alias("e")).collect()[0]
    assert (r["s"], r["e"]) == (25.0, 5.0)


def test_replace_center():
    cs = [(0, ["A"]), (1, ["B"]), (2, ["C"])]
    assert [c for _, c in C.replace_center(cs, 1, [["X"], ["Y"]], "append")] == [["A"], ["C"], ["X"], ["Y"]]
    assert [c for _, c in C.replace_center(cs, 1, [["X"], ["Y"]], "in_place")] == [["A"], ["X"], ["C"], ["Y"]]


def test_resolve_point_ids_takes_the_last_copy(spark):
    pts = vecs(spark, [(0, [1]), (1, [2]), (2, [1])], label=False)
    got = {r["line_id"]: (r["point_id"], r["copies"]) for r in resolve_point_ids(pts).collect()}
    assert got == {0: (2, 2), 1: (1, 1), 2: (2, 2)}


def raw(spark, lines, file_name="f.txt"):
    # made-up raw lines for the test, one file
    return spark.createDataFrame([(i, file_name, i, s, None) for i, s in enumerate(lines)],
                                 "line_id bigint, file_name string, line_no bigint, line string, loaded_at timestamp")


def test_sentinel_cuts_the_file(spark):
    for mid in ["", " 9 9 9"]:
        out = take_until_sentinel(raw(spark, ["1 2 1", mid, "3 4 2"])).collect()
        assert [r["line"] for r in out] == ["1 2 1"]


def test_whitespace_reader_tolerates_runs_and_trailing_space(spark):
    df = L.labeled_vectors(raw(spark, ["1  2\t3 ", " 1 2 3", "1 2", "1 2 x", "1 2 3\r", "1 ２ 3"]),
                           L.whitespace_labeled(2))
    got = {r["id"]: (r["features"], r["label"]) for r in df.collect()}
    assert got == {0: ([1.0, 2.0], 3), 4: ([1.0, 2.0], 3)}


def test_strict_reader(spark):
    df = L.labeled_vectors(raw(spark, ["1 2 7.9", "1  2 3", "1 2 3 ", "-1.5 2 -0.5\r", "1 2 3\r\r"]),
                           L.strict_labeled(2))
    got = {r["id"]: (r["features"], r["label"]) for r in df.collect()}
    assert got == {0: ([1.0, 2.0], 7), 3: ([-1.5, 2.0], 0)}


def test_point_readers(spark):
    lines = ["1\t 2 \t3", "1\tx\t3", "1\t2.5\t3", "1\t2", "1\t2\t3\t", "#1\t2\t3", "\t\t", "1\t2\t3\r"]
    dec = {r["id"]: r["features"] for r in L.point_vectors(raw(spark, lines), L.point_decimal(3)).collect()}
    assert dec == {0: [1.0, 2.0, 3.0], 2: [1.0, 2.5, 3.0], 7: [1.0, 2.0, 3.0]}
    ints = {r["id"] for r in L.point_vectors(raw(spark, lines), L.point_integer(3)).collect()}
    assert ints == {0, 7}
    reasons = {r["line_id"]: r["reason"] for r in L.quarantine(raw(spark, lines), L.point_decimal(3)).collect()}
    assert reasons == {1: "field", 3: "width", 4: "width", 5: "comment", 6: "blank"}


def test_accuracy_percent_and_empty(spark):
    p = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 1, 2)],
                              "query_id bigint, prediction int, true_label int")
    assert accuracy(p).collect()[0]["accuracy_pct"] == 75.0
    assert accuracy(p.where("false")).collect()[0]["accuracy_pct"] is None


def test_report_text(spark):
    df = spark.createDataFrame([(2, [1.0, 2.5])], "n bigint, center array<double>")
    assert df.select(cluster_report("n", "center")).collect()[0][0] == "Count: 2\n[1.000000 2.500000 ]\n"


def test_dense_index_survives_repartitioning(spark):
    df = spark.createDataFrame([(f"f{i % 7}", i // 7, i) for i in range(500)], "f string, n bigint, id bigint")
    a = {r["id"]: r["pos"] for r in dense_index(df.repartition(13), ["f", "n", "id"], "pos", 5).collect()}
    b = {r["id"]: r["pos"] for r in dense_index(df.coalesce(1), ["f", "n", "id"], "pos", 3).collect()}
    expect = {row[2]: i for i, row in enumerate(sorted(((f"f{i % 7}", i // 7, i) for i in range(500))))}
    assert a == expect and b == expect


def test_class_recall_from_one_confusion_matrix(spark):
    pred = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 2, 2), (4, 2, None), (5, 9, 3), (6, None, 1)],
                                 "query_id long, true_label int, prediction int")
    names = spark.createDataFrame([(1, "Idle"), (2, "Busy"), (3, "Full")], "class_code int, class_name string")
    got = sorted(tuple(r) for r in class_recall(pred, names).collect())
    assert got == [(1, "Idle", 2, 2, 1, 0.5, 0.5), (2, "Busy", 2, 2, 1, 0.5, 0.5), (3, "Full", 0, 1, 0, None, 0.0),
                   (9, None, 1, 0, 0, 0.0, None)]
