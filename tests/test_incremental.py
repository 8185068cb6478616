"""Daily merges and streams: repeated work changes nothing, restarts lose nothing."""

import datetime
import os
import tempfile

from vecfold.sources import ingest as I
from vecfold.sources import lines as L
from vecfold.streaming import jobs as S
from vecfold.streaming.sinks import VersionedTable

SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, loaded_at timestamp"


def day(d, h=0):
    return datetime.datetime(2026, 3, d, h, 0, 0)


# made-up labelled lines for the tests: a repeated copy, a bad line, a late day
ROWS = [
    (1, "a.txt", 0, "1 2 1", day(2)),
    (2, "a.txt", 1, "3 4 2", day(2)),
    (2, "a.txt", 1, "3 4 2", day(2)),
    (3, "a.txt", 2, "x 4 2", day(2)),
    (4, "b.txt", 0, "5 6 1", day(3, 5)),
    (5, "b.txt", 1, " 5 6 1", day(3, 5)),
    (6, "c.txt", 0, "7 8 3\r", day(5, 23)),
]


def clean_ids(df):
    return sorted(r["line_id"] for r in df.collect())


def test_daily_merge_is_idempotent(spark):
    fmt = L.whitespace_labeled(2)
    lines = spark.createDataFrame(ROWS, SCHEMA)
    out = tempfile.mkdtemp(prefix="merge-")
    merged = I.merge_daily_loads(spark, lines, out, fmt, remerge_day="2026-03-02")
    assert clean_ids(merged) == [1, 2, 4, 6]
    I.merge_batch(spark, lines, out, fmt)
    assert clean_ids(spark.read.parquet(out + "/clean")) == [1, 2, 4, 6]
    bad = sorted((r["line_id"], r["reason"]) for r in spark.read.parquet(out + "/quarantine").collect())
    assert bad == [(3, "field"), (5, "leading_space")]
    assert clean_ids(I.clean_rows(lines, fmt)) == [1, 2, 4, 6]


def _stage(spark, folder, rows, name, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def test_stream_ingest_survives_restart(spark):
    fmt = L.whitespace_labeled(2)
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    _stage(spark, src, ROWS[:4], "d1", 1_000_000)
    first = S.ingest_lines_stream(spark, src + "/*", out, fmt)
    assert clean_ids(first) == [1, 2]
    _stage(spark, src, ROWS[2:], "d2", 2_000_000)
    again = S.ingest_lines_stream(spark, src + "/*", out, fmt)
    assert clean_ids(again) == [1, 2, 4, 6]
    third = S.ingest_lines_stream(spark, src + "/*", out, fmt)
    assert clean_ids(third) == [1, 2, 4, 6]


def test_running_cluster_stats(spark):
    fmt = L.point_decimal(1)
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    rows = [(i, "p.tsv", i, str(v), day(2)) for i, v in enumerate([0, 1, 2, 100])]
    _stage(spark, src, rows[:2], "d1", 1_000_000)
    S.running_cluster_stats(spark, src + "/*", out, [(0, [0.0]), (1, [50.0])], fmt)
    _stage(spark, src, rows[1:], "d2", 2_000_000)
    got = {r["cluster_id"]: (r["n"], r["mean"], r["sse"]) for r in
           S.running_cluster_stats(spark, src + "/*", out, [(0, [0.0]), (1, [50.0])], fmt).collect()}
    assert got == {0: (3, [1.0], 5.0), 1: (1, [100.0], 2500.0)}


def test_versioned_table_replay(spark):
    root = tempfile.mkdtemp(prefix="ver-")
    t = VersionedTable(spark, root, ["k"])
    t.upsert(spark.createDataFrame([(1, 10), (2, 20)], "k int, v int"), 0)
    t.upsert(spark.createDataFrame([(2, 21)], "k int, v int"), 1)
    t.upsert(spark.createDataFrame([(2, 21)], "k int, v int"), 1)
    assert sorted(map(tuple, t.latest("k int, v int").collect())) == [(1, 10), (2, 21)]


def test_error_about_a_far_mean_is_exact(spark):
    from vecfold.plans.kmeans import lloyd_step

    points = spark.createDataFrame([(i, [1e9 + v]) for i, v in enumerate([0.0, 3.0, 6.0, 9.0])], "id long, features array<double>")
    _, stats = lloyd_step(points, [(0, [0.0])], 1, about_mean=True)
    assert stats[0]["sse_mean"] == 45.0


def test_accuracy_by_k_of_no_rows(spark):
    from vecfold.plans.knn import accuracy_by_k

    train = spark.createDataFrame([(1, [0.0], 1), (2, [1.0], 2)], "id long, features array<double>, label int")
    rows = accuracy_by_k(train.limit(0), train, [1, 3]).orderBy("k").collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, None), (3, 0, 0, None)]
