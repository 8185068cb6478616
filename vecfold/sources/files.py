"""File-system helpers that go through Hadoop's FileSystem API, so they work on
any storage Spark can write to (local disk, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def run_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, empty output folder for one run of a job.

    Without ``base`` it lies in the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), which every executor can reach, or else in the
    session's warehouse folder (``spark.sql.warehouse.dir``).
    """
    if base is None:
        base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
        if base is None:
            raise ValueError("no output folder given and neither spark.checkpoint.dir nor a warehouse is set")
    return f"{base.rstrip('/')}/vecfold-{name}-{uuid.uuid4().hex[:12]}"
