"""Idempotent micro-batch sinks.

Structured Streaming replays a micro-batch with the same batch id and the same
input after a failure.  Writing each batch's output to its own folder keyed by
that id, in overwrite mode, therefore makes ``foreachBatch`` output
exactly-once: a replay replaces what the failed attempt wrote.

:class:`VersionedTable` keeps a small keyed table (such as windowed counts)
that micro-batches update: batch ``b`` writes version ``b`` as the previous
version merged with the batch's updated rows, so replays are idempotent and
readers take the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.files import exists


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<id>`` (replaces a replay)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All micro-batch outputs under ``root`` as one table (without the batch id)."""
    if not exists(spark, root):
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop("batch_id")


class VersionedTable:
    """A keyed table rewritten as a new version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, keys):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _versions(self) -> list[int]:
        if not exists(self.spark, self.root):
            return []
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``: the newest older version with ``updates``
        replacing rows of the same keys."""
        older = [v for v in self._versions() if v < batch_id]
        if older:
            prev = self.spark.read.parquet(f"{self.root}/v={older[-1]}")
            merged = prev.join(updates.select(*self.keys), self.keys, "left_anti").unionByName(updates)
        else:
            merged = updates
        merged.write.mode("overwrite").parquet(f"{self.root}/v={int(batch_id)}")

    def latest(self, schema: str) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/v={versions[-1]}")


def run_available(query_builder, checkpoint: str, spark: SparkSession | None = None,
                  state_partitions: int | None = None):
    """Start a streaming write that processes everything available, then stops.

    A new checkpoint fixes the number of state partitions for the life of the
    query; ``state_partitions`` (default: the task slots) is used for that
    first start instead of the session's shuffle-partition setting, which is
    restored afterwards.  A restart keeps the checkpoint's number.
    """
    old = None
    if spark is not None:
        slots = state_partitions or max(1, int(spark.sparkContext.defaultParallelism))
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(slots))
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
    finally:
        if old is not None:
            spark.conf.set("spark.sql.shuffle.partitions", old)
    return q


__all__ = ["write_batch", "read_batches", "VersionedTable", "run_available"]
