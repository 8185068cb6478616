"""Single-pass cluster queries agree with SQL over all (point, centre) pairs."""

import pytest

from tests.oracle import assert_same
from vecfold.plans import cluster_jobs as cj

CASES = [
    (cj.assign_all_sets, cj.ASSIGN_SQL, [0, 1]),
    (cj.centroids_all_sets, cj.CENTROIDS_SQL, [0, 1]),
    (cj.sse_all_sets, cj.SSE_SQL, [0, 1]),
    (cj.sse_about_mean_all_sets, cj.SSE_ABOUT_MEAN_SQL, [0, 1]),
    (cj.worst_per_set, cj.WORST_SQL, [0]),
    (cj.shift_per_set, cj.SHIFT_SQL, [0]),
    (cj.profile_distances, cj.PROFILE_DISTANCES_SQL, [0, 1]),
    (cj.members_of, cj.MEMBERS_SQL, [0]),
    (cj.outliers, cj.OUTLIERS_SQL, [0]),
    (cj.profile_report, cj.PROFILE_REPORT_SQL, [0]),
    (cj.sample_thousand, cj.SAMPLE_SQL, [0]),
    (cj.ten_draws, cj.DRAWS_SQL, [0]),
    (cj.copy_centers, cj.COPY_CENTERS_SQL, [0, 1]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql, key):
    assert_same(fn(spark, sf001), sql, sf001, rel=1e-7, key=key)
