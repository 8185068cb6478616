"""Batch ingest of raw line tables into clean vector tables.

An ingest validates every line, writes valid lines once per ``line_id`` as a
clean table and writes invalid lines with their reason to a quarantine table.
Both outputs are overwritten as a whole, so running an ingest twice on the same
input gives the same tables.

Daily loads are merged with :func:`merge_batch`: rows whose ``line_id`` is
already in the target are skipped and new ones appended, so merging a batch
again (for example after a failure part-way through) changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import exists
from .lines import (LINE_COLUMNS, LineFormat, drop_repeated, parse_columns, quarantine, require_columns,
                    valid_condition)


def clean_rows(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Valid lines, one per ``line_id``: ``line_id, file_name, line_no,
    features[, label], loaded_at``.  Validity is decided before the
    de-duplication shuffle, so junk lines are never shuffled."""
    require_columns(lines, LINE_COLUMNS)
    valid = drop_repeated(lines.where(valid_condition(fmt)))
    cols = ["line_id", "file_name", "line_no", *parse_columns(fmt)]
    out = valid.select(*cols, "loaded_at")
    order = ["line_id", "file_name", "line_no", "features"] + (["label"] if fmt.labelled else []) + ["loaded_at"]
    return out.select(*order)


def bad_rows(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Invalid lines, one per ``line_id``, with ``reason``."""
    require_columns(lines, LINE_COLUMNS)
    bad = quarantine(lines, fmt, keep=list(LINE_COLUMNS))
    return drop_repeated(bad)


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str, fmt: LineFormat) -> DataFrame:
    """Validate ``lines`` and write ``out_dir/clean`` and ``out_dir/quarantine``.

    Returns the clean table as written.
    """
    clean_path, bad_path = out_dir.rstrip("/") + "/clean", out_dir.rstrip("/") + "/quarantine"
    clean_rows(lines, fmt).write.mode("overwrite").parquet(clean_path)
    bad_rows(lines, fmt).write.mode("overwrite").parquet(bad_path)
    return spark.read.parquet(clean_path)


def ingest_table(spark: SparkSession, input_path: str, out_dir: str, fmt: LineFormat) -> DataFrame:
    """:func:`ingest_lines` over a raw line table stored at ``input_path``."""
    lines = spark.read.parquet(input_path)
    require_columns(lines, LINE_COLUMNS)
    return ingest_lines(spark, lines, out_dir, fmt)


def utc_day(col: str):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


def _new_only(rows: DataFrame, target: str, spark: SparkSession) -> DataFrame:
    if not exists(spark, target):
        return rows
    # a first merge that failed may have left a folder without any file
    have = spark.read.schema("line_id bigint").parquet(target)
    return rows.join(have, "line_id", "left_anti")


def merge_batch(spark: SparkSession, batch: DataFrame, out_dir: str, fmt: LineFormat) -> None:
    """Upsert one load into ``out_dir/clean`` (and ``out_dir/quarantine``) by
    ``line_id``: ids already present are left as they are, new ids are appended.

    Only the ``line_id`` column of the target is read for the anti-join, so the
    merge cost grows with the batch and the key column, not the whole table.
    """
    clean_path, bad_path = out_dir.rstrip("/") + "/clean", out_dir.rstrip("/") + "/quarantine"
    _new_only(clean_rows(batch, fmt), clean_path, spark).write.mode("append").parquet(clean_path)
    _new_only(bad_rows(batch, fmt), bad_path, spark).write.mode("append").parquet(bad_path)


def merge_daily_loads(spark: SparkSession, lines: DataFrame, out_dir: str, fmt: LineFormat,
                      remerge_day: str | None = None) -> DataFrame:
    """Merge a raw table as one batch per UTC calendar day of ``loaded_at``, in
    day order, and return the merged clean table.

    The table is first written once, partitioned by load day, under
    ``out_dir/loads``; each day's merge then reads only its own partition, so
    the whole backfill reads the raw table once instead of once per day.
    ``remerge_day`` merges that day's batch a second time at the end, as a
    recovery would; the result must not change.
    """
    require_columns(lines, LINE_COLUMNS)
    loads = out_dir.rstrip("/") + "/loads"
    (lines.select(*LINE_COLUMNS, utc_day("loaded_at").alias("load_day"))
     .hint("rebalance", "load_day").write.mode("overwrite").partitionBy("load_day").parquet(loads))
    staged = spark.read.parquet(loads)
    days = [r["load_day"] for r in staged.select("load_day").distinct().orderBy("load_day").collect()]
    for d in days:
        merge_batch(spark, staged.where(F.col("load_day") == F.lit(d)).drop("load_day"), out_dir, fmt)
    if remerge_day is not None:
        merge_batch(spark, staged.where(F.col("load_day") == F.lit(remerge_day).cast("date")).drop("load_day"),
                    out_dir, fmt)
    return spark.read.schema(clean_rows(lines, fmt).schema).parquet(out_dir.rstrip("/") + "/clean")
