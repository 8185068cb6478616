"""Text rendering of cluster statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_coordinate(x: Column) -> Column:
    """One coordinate with exactly six decimals, rounded half away from zero.

    Java's ``%.6f`` rounds the shortest decimal form of the double half up,
    so a mean printed as ``2.0000005`` becomes ``2.000001``.
    """
    return F.format_string("%.6f", x)


def cluster_report(n, center) -> Column:
    """``'Count: n\\n[c0 c1 ... ]\\n'``: every coordinate is followed by a space."""
    n = F.col(n) if isinstance(n, str) else n
    center = F.col(center) if isinstance(center, str) else center
    coords = F.array_join(F.transform(center, lambda x: F.concat(format_coordinate(x), F.lit(" "))), "")
    return F.concat(F.lit("Count: "), n.cast("string"), F.lit("\n["), coords, F.lit("]\n"))
