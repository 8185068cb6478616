"""The search within one block of rows equals comparing all pairs, but skips most of them."""

import numpy as np
import pandas as pd
import pytest

from vecfold.operators import neighbors as N


def block(queries, rows, ids):
    pdf = pd.DataFrame(np.vstack([queries, rows]), columns=[f"x{i}" for i in range(rows.shape[1])])
    pdf["id"] = np.concatenate([ids[:len(queries)], ids[:len(rows)]])
    pdf["label"] = pd.array(np.ones(len(pdf), int), dtype="Int32")
    pdf["_role"] = np.repeat([0, 1], [len(queries), len(rows)])
    return pdf


@pytest.mark.parametrize("rule", ["keep", "distinct", "both"])
@pytest.mark.parametrize("exclude_self", [False, True])
def test_equals_all_pairs(rule, exclude_self):
    rng = np.random.default_rng(5)
    rows, ids = rng.integers(0, 9, (1500, 3)).astype(float), rng.permutation(5000)[:1500]      # many copies and ties
    pdf = N.block_topk(3, rule, exclude_self, 3)(block(rows[:150], rows, ids))
    wanted = set()
    for i in range(150):
        near = sorted(zip(((rows - rows[i]) ** 2).sum(axis=1), ids, strict=True))
        near = [(d, t) for d, t in near if not (exclude_self and t == ids[i])]
        if rule != "distinct":
            wanted |= {(ids[i], t, d) for d, t in near[:3]}
        if rule != "keep":
            wanted |= {(ids[i], t, d) for d, t in sorted(dict(near).items())[:3]}
    assert sorted(zip(pdf["query_id"], pdf["neighbor_id"], pdf["dist2"], strict=True)) == sorted(wanted)


def test_most_pairs_are_skipped(monkeypatch):
    compared, least = [], N._least
    monkeypatch.setattr(N, "_least", lambda d, *rest: compared.append(d.size) or least(d, *rest))
    rows = np.random.default_rng(6).random((20_000, 3))
    found = N.block_topk(3, "keep", True, 3)(block(rows[:2000], rows, np.arange(20_000)))
    assert len(found) == 6000 and sum(compared) < 2000 * 20_000 / 4


def test_all_measured_pairs_are_few(monkeypatch):
    measured, product = [], N._rounded_distances
    monkeypatch.setattr(N, "_rounded_distances", lambda left, right: measured.append(len(left) * len(right)) or product(left, right))
    rows = np.random.default_rng(6).random((20_000, 3))
    found = N.block_topk(3, "keep", True, 3)(block(rows[:2000], rows, np.arange(20_000)))
    assert len(found) == 6000 and 0 < sum(measured) < 2000 * 20_000 / 4


@pytest.mark.parametrize("rule", ["keep", "distinct"])
@pytest.mark.parametrize("scale, far", [(1.0, 1e9), (1e-3, 1e6), (1e152, 0.0), (1e154, 0.0)])
def test_rounding_loses_no_neighbour(rule, scale, far):
    rng = np.random.default_rng(8)
    rows = rng.integers(0, 5, (900, 3)) * scale + far * rng.integers(0, 2, (900, 1))
    with np.errstate(over="ignore"):
        pdf = N.block_topk(3, rule, True, 3)(block(rows[:90], rows, np.arange(900)))
        wanted = set()
        for i in range(90):
            d = np.zeros(900)
            for j in range(3):
                d += (rows[i, j] - rows[:, j]) ** 2
            near = sorted((x, t) for t, x in enumerate(d) if t != i and x < np.inf)
            near = near[:3] if rule == "keep" else sorted(dict(near).items())[:3]
            wanted |= {(i, t, x) for x, t in near}
    assert sorted(zip(pdf["query_id"], pdf["neighbor_id"], pdf["dist2"], strict=True)) == sorted(wanted)
