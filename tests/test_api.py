"""The flat operator API on small tables the tests build, including raw text files."""

import os
import tempfile


from vecfold import api


def test_text_reader_numbers_lines_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="vecfold-text-")
    # made-up labelled lines for the test, with odd rows mixed in
    rows = ["1 2 1", "3  4\t2 ", "", "# note", "5 6 x", "7 8 3"]
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write("\n".join(rows) + "\n")
    df = api.read_labeled_vectors(spark, folder, n_features=2, source="text")
    got = {r["id"]: (r["features"], r["label"]) for r in df.collect()}
    assert got == {0: ([1.0, 2.0], 1), 1: ([3.0, 4.0], 2), 5: ([7.0, 8.0], 3)}


def test_split_label_and_centre_ops(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0, 3.9])], "id bigint, fields array<double>")
    r = api.split_label(df).collect()[0]
    assert r["features"] == [1.0, 2.0] and r["label"] == 3
    pts = spark.createDataFrame([(i, [float(v)]) for i, v in enumerate([0, 1, 2, 3, 4, 5, 100, 140])],
                                "id bigint, features array<double>")
    centers = spark.createDataFrame([(0, [2.0]), (1, [120.0])], "cluster_id int, center array<double>")
    a = api.assign_clusters(pts, centers)
    assert {r["cluster_id"]: r["sse"] for r in api.cluster_sse(a).collect()} == {0: 19.0, 1: 800.0}
    about = {r["cluster_id"]: r["sse"] for r in api.cluster_sse_about_mean(a).collect()}
    assert abs(about[0] - 17.5) < 1e-9 and abs(about[1] - 800.0) < 1e-9
    refined = {r["cluster_id"]: r["center"] for r in api.refine_centers(pts, centers, 2).collect()}
    assert refined == {0: [2.5], 1: [120.0]}
    shift = api.centroid_shift(centers, api.cluster_centroids(a)).collect()[0]["shift"]
    assert abs(shift - (0.25 + 0.0)) < 1e-9
    rep = api.format_cluster_report(api.cluster_centroids(a)).where("cluster_id = 1").collect()[0]["report"]
    assert rep == "Count: 2\n[120.000000 ]\n"
    placed = api.replace_center(centers, 0, [[-1.0], [9.0]], "in_place").orderBy("cluster_id").collect()
    assert [r["center"] for r in placed] == [[-1.0], [120.0], [9.0]]


def test_write_predictions_in_query_order(spark):
    folder = tempfile.mkdtemp(prefix="vecfold-pred-")
    preds = spark.createDataFrame([(3, 2), (1, 1), (2, None), (4, 9)], "query_id bigint, prediction int")
    names = spark.createDataFrame([(1, "Idle"), (2, "Full Load")], "class_code int, class_name string")
    api.write_predictions(preds.repartition(3), folder + "/out", names)
    lines = [r["text"] for r in api._p.read_text_lines(spark, folder + "/out").orderBy("position").collect()]
    assert lines == ["Idle", "", "Full Load", "9"]


def test_resolve_point_ids_null_on_miss(spark):
    pts = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [1.0])], "id bigint, features array<double>")
    q = spark.createDataFrame([(10, [1.0]), (11, [5.0])], "qid bigint, features array<double>")
    got = {r["qid"]: r["point_id"] for r in api.resolve_point_ids(q, pts).collect()}
    assert got == {10: 2, 11: None}
    assert api.draw_points(pts, [0, 1]).count() == 2
    assert api.sample_points(pts, 2).count() == 2
