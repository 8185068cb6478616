"""Readers, ingest and data-quality queries agree with SQL over the raw lines."""

import pytest

from tests.oracle import assert_same
from vecfold.plans import line_jobs as lj

CASES = [
    (lj.read_points_integer, lj.READ_POINTS_INTEGER_SQL, [0]),
    (lj.read_test_whitespace, lj.READ_TEST_WHITESPACE_SQL, [0]),
    (lj.read_train_strict, lj.READ_TRAIN_STRICT_SQL, [0]),
    (lj.cut_test_files, lj.CUT_TEST_FILES_SQL, [0]),
    (lj.decode_test_labels, lj.DECODE_TEST_LABELS_SQL, [0]),
    (lj.number_point_lines, lj.NUMBER_POINT_LINES_SQL, [0]),
    (lj.shared_point_ids, lj.SHARED_POINT_IDS_SQL, [0]),
    (lj.duplicate_groups, lj.DUPLICATE_GROUPS_SQL, [0]),
    (lj.feature_profile, lj.FEATURE_PROFILE_SQL, [0]),
    (lj.bad_line_report, lj.BAD_LINE_REPORT_SQL, [0, 1, 2]),
    (lj.ingest_training, lj.INGEST_TRAINING_SQL, [0]),
    (lj.ingest_points, lj.INGEST_POINTS_SQL, [0]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, fn, sql, key):
    root = f"{data_root}/{scale}"
    assert_same(fn(spark, root), sql, root, rel=1e-9, key=key)
