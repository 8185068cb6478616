"""Distance column builders.

Distances are summed left to right over the dimensions, so every engine that
adds in index order (Spark, NumPy, SQL list sums) produces the same bits; with
integer-valued features every partial sum is exact.  When the dimension is
known the sum is unrolled into plain arithmetic, which Spark compiles into the
surrounding stage; otherwise it falls back to ``aggregate(zip_with(...))``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _square(x: Column) -> Column:
    return x * x


def squared_distance(a, b, dim: int | None = None) -> Column:
    """Sum of squared element differences of two array columns (no square root)."""
    a, b = _col(a), _col(b)
    if dim is None:
        return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)
    terms = [_square(a.getItem(i) - b.getItem(i)) for i in range(dim)]
    return reduce(lambda acc, t: acc + t, terms)


def euclidean_distance(a, b, dim: int | None = None) -> Column:
    """Square root of :func:`squared_distance`."""
    return F.sqrt(squared_distance(a, b, dim))


def squared_distance_to(a, vector) -> Column:
    """Squared distance from an array column to one fixed vector."""
    a = _col(a)
    terms = [_square(a.getItem(i) - F.lit(float(v))) for i, v in enumerate(vector)]
    return reduce(lambda acc, t: acc + t, terms)


def squared_distance_flat(prefix: str, vector) -> Column:
    """Squared distance from flat columns ``{prefix}0 .. {prefix}{d-1}`` to a vector."""
    terms = [_square(F.col(f"{prefix}{i}") - F.lit(float(v))) for i, v in enumerate(vector)]
    return reduce(lambda acc, t: acc + t, terms)


def sample_key(seed: int, draw: int, id_col="id") -> Column:
    """Reproducible sampling key: lowercase hex MD5 of ``'seed:draw:' + id``.

    The key depends only on the row's id, so samples taken by ordering on it do
    not change with partitioning, file layout or executor count.
    """
    return F.md5(F.concat(F.lit(f"{int(seed)}:{int(draw)}:"), _col(id_col).cast("string")))
