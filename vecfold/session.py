"""Session settings and small runtime helpers shared by the jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (partition
# coalescing and skew-join splitting) and Arrow transfer for the pandas stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster configured, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` so later stages see one fixed result.

    Uses a reliable checkpoint in the cluster's shared checkpoint folder when one
    is configured (it survives executor loss); otherwise persists to memory and
    disk, which Spark recomputes from lineage if an executor is lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def default_parallelism(spark: SparkSession) -> int:
    """Number of task slots to aim for when sizing blocks of work."""
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "8"))


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that it has at most
    ``max_rows`` rows; larger inputs are left to a shuffled join, where
    adaptive execution splits skewed partitions."""
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@contextmanager
def cached(df: DataFrame):
    """Persist ``df`` for the passes inside the ``with`` block, then release it."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
