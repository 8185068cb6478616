"""Positional operators: dense ids in a global order and per-file cut-offs.

:func:`dense_index` numbers rows ``0 .. n-1`` in a total order without a
single-partition window: a range-partitioned sort spreads the rows (a hot file
is split by line number like any other range), per-partition row counts give
each partition its starting offset, and each row adds its position inside the
partition.  Only one number per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, materialize


def dense_index(df: DataFrame, order_cols, name: str = "id", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the 0-based rank of each row in ``order_cols`` order.

    ``order_cols`` must order the rows totally (include a unique column last).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(partitions, *order_cols).sortWithinPartitions(*order_cols)
    tagged = materialize(ordered.withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mono", F.monotonically_increasing_id()))
    counts = {int(r["_pid"]): int(r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, run = [], 0
    for pid in range(max(counts.keys(), default=-1) + 1):
        offsets.append(run)
        run += counts.get(pid, 0)
    if not offsets:
        return tagged.drop("_pid", "_mono").withColumn(name, F.lit(None).cast("long"))
    start = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.withColumn(name, start + local).drop("_pid", "_mono")


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Number every loaded line (valid or not) ``0 .. n-1`` by file name, then
    line number; repeated rows of one ``line_id`` count once."""
    base = lines.select("line_id", "file_name", "line_no").distinct()
    return dense_index(base, ["file_name", "line_no", "line_id"]).select("line_id", "file_name", "line_no", "id")


def sentinel_condition(line_col: str = "line"):
    """A line that is empty once one trailing CR is dropped, or starts with a space."""
    line = F.col(line_col)
    return (F.regexp_replace(line, r"\r\z", "") == "") | line.startswith(" ")


def take_until_sentinel(lines: DataFrame) -> DataFrame:
    """Keep each file's lines before its first sentinel line (all lines of a
    file without one).  The first sentinel per file is a small aggregate that is
    joined back by file name."""
    base = lines.select("line_id", "file_name", "line_no", "line").distinct()
    stops = base.where(sentinel_condition()).groupBy("file_name").agg(F.min("line_no").alias("_stop"))
    joined = base.join(broadcast_if_small(stops), "file_name", "left")
    return joined.where(F.col("_stop").isNull() | (F.col("line_no") < F.col("_stop"))).drop("_stop")


def read_text_files(spark, path: str) -> DataFrame:
    """Text files of a folder as a raw line table: ``line_id, file_name, line_no, line, loaded_at``.

    Files are taken in path order and ``line_id`` numbers all their lines from 0;
    ``line_no`` starts at 1 in each file and ``loaded_at`` is when the file was last
    changed.  Lines keep their order because each
    scan split is read sequentially and tagged before any shuffle.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_seq"), F.col("_metadata.file_modification_time").alias("loaded_at"))
    out = dense_index(materialize(raw), ["_path", "_blk", "_seq"], name="line_id")
    starts = out.groupBy("_path").agg(F.min("line_id").alias("_first"))
    return out.join(broadcast_if_small(starts), "_path").select(
        "line_id", "file_name", (F.col("line_id") - F.col("_first") + 1).alias("line_no"), "line", "loaded_at")


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of a text folder with their 0-based position in file order."""
    return read_text_files(spark, path).select(F.col("line_id").alias("position"), F.col("line").alias("text"))
