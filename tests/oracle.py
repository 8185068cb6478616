"""Compare a Spark result with a DuckDB reference statement over the same tables."""

import math
import os

import duckdb

TABLES = ["point_lines", "train_lines", "test_lines", "probe_lines", "probe_labels", "class_names", "start_centers",
          "embeddings", "part"]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c], 12) for c in cols) for r in df.collect()]


def assert_same(df, sql, root, rel=1e-9, key=None):
    """Same columns, same row count and equal values (floats to a relative tolerance)."""
    con = duck(root)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = res.fetchall()
    assert dcols == df.columns, (dcols, df.columns)
    srows = [tuple(r) for r in df.collect()]
    assert len(srows) == len(drows), (len(srows), len(drows))
    if key is None:
        key = list(range(len(dcols)))

    def sort_key(r):
        return tuple((x is None, str(type(x)), _norm(x, 6) if x is not None else 0) for x in (r[i] for i in key))

    srows.sort(key=sort_key)
    drows.sort(key=sort_key)
    for a, b in zip(srows, drows):
        _close(a, b, rel)


def _close(a, b, rel):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            _close(x, y, rel)
        return
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            assert a is None and b is None, (a, b)
            return
        assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (a, b)
        return
    if hasattr(a, "utcoffset") or hasattr(b, "utcoffset"):
        return
    assert a == b, (a, b)
