"""Clustering jobs as users run them, against NumPy on the valid points of a table folder."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tests.test_kmeans_brute import dist2, global_history, lloyd, local, smallest
from vecfold.plans import cluster_jobs as J
from vecfold.plans.kmeans import lloyd_step
from vecfold.plans.knn import sample_rows
from vecfold.plans.tables import Tables
from vecfold.sources import lines_sql as S


def centers(rows, key="cluster_id"):
    return np.array([r["center"] for r in sorted(rows, key=lambda r: r[key])])


@pytest.fixture(scope="module")
def points(data_root):
    rows = duck(f"{data_root}/sf0.001").execute(f"SELECT id, features FROM ({S.points()}) ORDER BY id").fetchall()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)


@pytest.fixture(scope="module")
def given(spark, data_root):
    return {name: np.array([c for _, c in cs]) for name, cs in Tables(spark, f"{data_root}/sf0.001").center_sets().items()}


@pytest.mark.parametrize("job, steps, tol", [(J.refine_all_sets, 3, None), (J.converge_all_sets, 100, 0.1)])
def test_refined_sets(spark, sf0001, points, given, job, steps, tol):
    rows = job(spark, sf0001).collect()
    assert {r["set_name"] for r in rows} == set(given)
    for name, start in given.items():
        got = centers([r for r in rows if r["set_name"] == name])
        assert np.allclose(got, lloyd(points[1], start, steps, tol))


def test_split_of_a_given_cluster(spark, sf0001, points, given):
    ids, X = points
    member = np.argmin(dist2(X, given["k5_profiles"]), axis=1) == 0
    seeds = [X[i] for i in smallest(ids, 1, 1, member)[:2]]
    kids = lloyd(X[member], seeds, 3, 0.1)
    rows = J.bisect_profile_cluster(spark, sf0001).collect()
    assert np.allclose(centers(rows, "child"), kids)
    sizes = np.bincount(np.argmin(dist2(X[member], kids), axis=1), minlength=2)
    assert [r["n"] for r in sorted(rows)] == sizes.tolist()


def test_history_reports(spark, sf0001, points):
    history = {(c, it, j): (n, center) for c, it, j, n, center in global_history(*points)}
    last = {j: v for (c, it, j), v in history.items() if (c, it) == (5, 2)}
    saved = J.snapshot(spark, sf0001).collect()
    assert {r["cluster_id"]: r["n"] for r in saved} == {j: n for j, (n, _) in last.items()}
    assert all(np.allclose(r["center"], last[r["cluster_id"]][1]) for r in saved)
    report = {r["cluster_id"]: r["report"] for r in J.last_report(spark, sf0001).collect()}
    assert set(report) == set(last) and all(report[j].startswith(f"Count: {n}\n[") for j, (n, _) in last.items())
    shifts = {}
    for (c, it, j), (_, center) in history.items():
        if (c, it - 1, j) in history:
            shifts.setdefault((c, it), []).append(((center - history[c, it - 1, j][1]) ** 2).sum())
    got = {(r["num_clusters"], r["iteration"]): (r["clusters"], r["shift"]) for r in J.history_shift(spark, sf0001).collect()}
    assert set(got) == set(shifts)
    assert all(got[k] == (len(v), pytest.approx(sum(v))) for k, v in shifts.items())


def test_always_splitting_the_first_cluster(spark, sf0001, points):
    want = {(c, it, j): n for c, it, j, n, _ in global_history(*points, first=True)}
    rows = J.global_job_first_split(spark, sf0001).collect()
    assert {(r["num_clusters"], r["iteration"], r["cluster_id"]): r["n"] for r in rows} == want


def test_errors_of_the_local_job(spark, sf0001, points):
    ids, X = points
    error = lambda C: dist2(X, C).min(axis=1).sum()
    for r in J.sse_for_ks(spark, sf0001, ks=[1, 3, 5]).collect():
        assert r["sse"] == pytest.approx(error(local(ids, X, r["k"])))
    final = local(ids, X)
    sizes = np.bincount(np.argmin(dist2(X, final), axis=1), minlength=5)
    rows = sorted(J.final_summary(spark, sf0001).collect())
    assert [r["n"] for r in rows] == sizes.tolist() and sum(r["share"] for r in rows) == pytest.approx(1)
    assert error(centers(J.fit_five(spark, sf0001).collect())) <= error(final)


def test_replaced_centres(spark, sf0001, points, given):
    ids, X = points
    a, b = (X[smallest(ids, 4123, d)[0]] for d in (1, 2))
    old = list(given["k5_profiles"])
    assert np.allclose(centers(J.replace_append(spark, sf0001).collect()), [old[0], *old[2:], a, b])
    assert np.allclose(centers(J.replace_in_place(spark, sf0001).collect()), [old[0], a, *old[2:], b])


def test_text_files_of_any_width(spark, tmp_path):
    # lines of three counters, made up for the test
    folder = tmp_path / "in" / "point_lines"
    folder.mkdir(parents=True)
    (folder / "a.tsv").write_text("0\t0\t1\n0\t1\t0\nbroken\n9\t9\t9\n")
    (folder / "b.tsv").write_text("9\t8\t9\n1\t2\n")
    rows = J.local_job(spark, str(tmp_path / "in"), k=2, out_dir=str(tmp_path / "out")).collect()
    assert sorted(tuple(r["center"]) for r in rows) == [(0.0, 0.5, 0.5), (9.0, 8.5, 9.0)]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert {r["line"] for r in bad.collect()} == {"broken", "1\t2"}


def test_large_samples_equal_a_sorted_top_n(spark):
    rows = spark.range(5000).withColumn("x", F.col("id") % 7)
    for n in (1, 700, 4999, 5000, 9000):
        want = {r["id"] for r in sample_rows(rows, n).collect()}
        found = [r["id"] for r in sample_rows(rows, n, top_n=0).collect()]
        assert len(found) == min(n, 5000) and set(found) == want


def test_error_about_the_mean_over_many_tasks(spark):
    values = np.random.default_rng(5).integers(0, 50, (4000, 2)) + 1e9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "id long, features array<double>").repartition(7)
    _, stats = lloyd_step(table, [(0, [0.0, 0.0])], 2, about_mean=True)
    assert stats[0]["sse_mean"] == pytest.approx(((values - 1e9 - (values - 1e9).mean(axis=0)) ** 2).sum(), rel=1e-9)
