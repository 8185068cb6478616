"""Class dictionary lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small


def decode_labels(df: DataFrame, names: DataFrame, col: str = "label") -> tuple[DataFrame, DataFrame]:
    """Attach ``class_name`` to every row whose ``col`` code is in the class
    dictionary ``names`` (``class_code, class_name``).

    Returns ``(decoded, unknown)``: rows with a name, and rows whose code has
    none (for a quarantine).  The dictionary is broadcast after a size check.
    """
    nm = broadcast_if_small(names.select(F.col("class_code").cast("int").alias(col), "class_name"), 100_000)
    return df.join(nm, col, "inner"), df.join(nm.select(col), col, "left_anti")


def name_or_code(prediction: str = "prediction", name: str = "class_name"):
    """Text for a predicted class: its name, else its digits, else empty."""
    return F.coalesce(F.col(name), F.col(prediction).cast("string"), F.lit(""))
