"""Whole nearest-neighbour jobs against brute force in NumPy."""

import os
from collections import Counter

import numpy as np
import pytest

from vecfold.plans import knn as K
from vecfold.plans import knn_jobs as J
from vecfold.plans.tables import Tables


def arrays(df):
    rows = sorted((r["id"], r["label"], r["features"]) for r in df.select("id", "label", "features").collect())
    return [np.array(c) for c in zip(*rows, strict=True)]


def vote(labels):
    count = Counter(labels.tolist())
    return min(count, key=lambda c: (-count[c], c))


def predictions(test, train, k, distinct=False, without_self=False):
    """Predicted class of each test row; ``test`` and ``train`` are ids, labels and vectors, ids rising."""
    out = []
    for own, vector in zip(test[0], test[2], strict=True):
        d = np.zeros(len(train[0]))
        for j in range(len(vector)):
            d += (vector[j] - train[2][:, j]) ** 2
        near = np.argsort(d, kind="stable")
        if without_self:
            near = near[train[0][near] != own]
        if distinct:
            near = np.array([np.flatnonzero(d == x)[-1] for x in np.unique(d)[:k]])
        out.append(vote(train[1][near[:k]]))
    return np.array(out)


@pytest.fixture(scope="module")
def holdout(spark, sf0001):
    t = Tables(spark, sf0001)
    return arrays(t.test()), arrays(t.train())


def test_accuracy_for_each_k(spark, sf0001, holdout):
    test, train = holdout
    for r in J.accuracy_for_ks(spark, sf0001, (1, 3, 7)).collect():
        right = int((predictions(test, train, r["k"]) == test[1]).sum())
        assert (r["n"], r["n_correct"]) == (len(test[0]), right)
        assert r["accuracy_pct"] == pytest.approx(100 * right / len(test[0]))


def test_recall_and_precision_by_class(spark, sf0001, holdout):
    test, train = holdout
    found = predictions(test, train, 3)
    rows = {r["class_code"]: r for r in J.recall_by_class(spark, sf0001).collect()}
    assert set(rows) == set(test[1].tolist()) | set(found.tolist())
    for c, r in rows.items():
        correct = int(((found == c) & (test[1] == c)).sum())
        assert (r["support"], r["predicted"], r["correct"]) == ((test[1] == c).sum(), (found == c).sum(), correct)


def test_rule_differences(spark, sf0001, holdout):
    test, train = holdout
    keep, distinct = predictions(test, train, 3), predictions(test, train, 3, distinct=True)
    expected = {(int(i), int(a), int(b), int(c)) for i, a, b, c in zip(test[0], keep, distinct, test[1], strict=True) if a != b}
    assert {tuple(r) for r in J.rule_differences(spark, sf0001).collect()} == expected


def test_leave_one_out(spark, sf0001, holdout):
    train = holdout[1]
    right = int((predictions(train, train, 3, without_self=True) == train[1]).sum())
    row = J.leave_one_out_accuracy(spark, sf0001).first()
    assert (row["n"], row["n_correct"]) == (len(train[0]), right)
    pruned = K.leave_one_out(Tables(spark, sf0001).train().persist(), 3, strategy="pruned").first()
    assert pruned == row


def test_both_rules_from_one_pruned_search(spark):
    rnd = np.random.default_rng(3)
    make = lambda first, n: spark.createDataFrame(
        [(first + i, [float(x) for x in rnd.integers(0, 7, 2)], int(rnd.integers(1, 5))) for i in range(n)],
        "id bigint, features array<double>, label int").persist()
    train, test = make(0, 1500), make(10_000, 150)
    a, b = arrays(test), arrays(train)
    expected = list(zip(a[0], predictions(a, b, 3), predictions(a, b, 3, distinct=True), a[1], strict=True))
    for strategy in ("blocked", "pruned"):
        assert sorted(tuple(r) for r in K.both_rules(test, train, 3, strategy=strategy).collect()) == expected


def test_label_file_job_on_text_files(spark, tmp_path):
    # lines of two features and a class, made up for the test
    files = {"train_lines/a.txt": "0 0 1\n0 1 1\n9 9 2\nbroken\n", "train_lines/b.txt": "9 8 2\n5 5 7\n",
             "test_lines/a.txt": "1 1 1\n8 8 2\n\n0 0 1\n", "test_lines/b.txt": "8 9 1\n"}
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    names = spark.createDataFrame([(1, "low"), (2, "high")], "class_code int, class_name string")
    names.write.parquet(str(tmp_path / "in" / "class_names.parquet"))
    out = str(tmp_path / "out")
    rows = J.label_file_job(spark, str(tmp_path / "in"), k=1, out_dir=out, n_features=2).collect()
    assert sorted((r["file_name"], r["line_no"], r["class_name"]) for r in rows) == [
        ("a.txt", 1, "low"), ("a.txt", 2, "high"), ("b.txt", 1, "high")]
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted((r["file_name"], r["line_no"], r["line"]) for r in bad) == [("a.txt", 4, "broken"), ("b.txt", 2, "5 5 7")]
