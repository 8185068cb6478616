"""The iterative clustering jobs agree with a direct NumPy evaluation of the same
rules on the valid points of a table folder."""

import hashlib

import numpy as np
import pytest

from tests.oracle import duck
from vecfold.plans import cluster_jobs as cj
from vecfold.sources import lines_sql as S


def key(seed, draw, i):
    return hashlib.md5(f"{seed}:{draw}:{i}".encode()).hexdigest()


def smallest(ids, seed, draw, mask=None):
    idx = range(len(ids)) if mask is None else np.flatnonzero(mask)
    return sorted(idx, key=lambda j: (key(seed, draw, int(ids[j])), int(ids[j])))


def dist2(X, C):
    d = np.zeros((len(X), len(C)))
    for j in range(X.shape[1]):
        diff = X[:, j, None] - C[None, :, j]
        d += diff * diff
    return d


def lloyd(X, C, iterations, tol):
    C = np.array(C, dtype=float)
    for _ in range(iterations):
        a = np.argmin(dist2(X, C), axis=1)
        new = C.copy()
        for c in range(len(C)):
            if (a == c).any():
                new[c] = X[a == c].mean(axis=0)
        shift = ((new - C) ** 2).sum()
        C = new
        if tol is not None and shift <= tol:
            break
    return C


def local(ids, X, k=5, iterations=3, tol=0.1, seed=1):
    centers = [X[smallest(ids, seed, 0)[0]]]
    split = 0
    while len(centers) < k:
        d = dist2(X, np.array(centers))
        a = np.argmin(d, axis=1)
        best = None
        for c in range(len(centers)):
            m = a == c
            if not m.any() or len(np.unique(X[m], axis=0)) < 2:
                continue
            sse = d[m, c].sum()
            if best is None or sse > best[0]:
                best = (sse, c)
        if best is None:
            break
        split += 1
        worst = best[1]
        m = a == worst
        order = smallest(ids, seed, split, m)
        kids = lloyd(X[m], [X[order[0]], X[order[1]]], iterations, tol)
        centers = [c for j, c in enumerate(centers) if j != worst] + [kids[0], kids[1]]
    return np.array(centers)


def global_history(ids, X, k=5, iterations=3, seed=4123, first=False):
    centers = np.array([X[smallest(ids, seed, 0)[0]]])
    rows = []
    c = 1
    while True:
        for it in range(iterations):
            a = np.argmin(np.sqrt(dist2(X, centers)), axis=1)
            new = centers.copy()
            sse = np.zeros(len(centers))
            for j in range(len(centers)):
                m = a == j
                if m.any():
                    new[j] = X[m].mean(axis=0)
                    sse[j] = ((X[m] - new[j]) ** 2).sum()
                    rows.append((c, it, j, int(m.sum()), new[j]))
            centers = new
        if c >= k:
            return rows
        worst = 0 if first else int(np.argmax(sse))
        centers = centers.copy()
        centers[worst] = X[smallest(ids, seed, 2 * c - 1)[0]]
        centers = np.vstack([centers, X[smallest(ids, seed, 2 * c)[0]]])
        c += 1


@pytest.fixture(scope="module")
def points(data_root):
    root = f"{data_root}/sf0.001"
    rows = duck(root).execute(f"SELECT id, features FROM ({S.points()}) ORDER BY id").fetchall()
    ids = np.array([r[0] for r in rows])
    X = np.array([r[1] for r in rows], dtype=float)
    return root, ids, X


def test_local_job_matches_numpy(spark, points):
    root, ids, X = points
    got = {r["cluster_id"]: r["center"] for r in cj.local_job(spark, root).collect()}
    want = local(ids, X)
    assert len(got) == len(want)
    for i, c in enumerate(want):
        np.testing.assert_allclose(got[i], c, rtol=1e-9)


def test_global_job_matches_numpy(spark, points):
    root, ids, X = points
    got = sorted(tuple(r) for r in cj.global_job(spark, root).collect())
    want = sorted(global_history(ids, X), key=lambda r: r[:3])
    assert [g[:4] for g in got] == [w[:4] for w in want]
    for g, w in zip(got, want):
        np.testing.assert_allclose(g[4], w[4], rtol=1e-9)


def test_restart_equals_unbroken_run(spark, points):
    root, _, _ = points
    whole = sorted(tuple(r) for r in cj.global_job(spark, root).collect())
    again = sorted(tuple(r) for r in cj.global_job_restarted(spark, root, stop_after=4).collect())
    assert [r[:4] for r in whole] == [r[:4] for r in again]
    np.testing.assert_allclose([r[4] for r in whole], [r[4] for r in again], rtol=1e-9)
