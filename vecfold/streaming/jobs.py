"""Streaming jobs over arriving raw lines.

Every job reads a folder of arriving Parquet files with the raw-table schema
(one micro-batch per file, oldest first), keeps its progress in a checkpoint
folder and writes through idempotent sinks (:mod:`vecfold.streaming.sinks`),
so it can be stopped and started again at any point without losing or
repeating rows.

* :func:`ingest_lines_stream` validates and de-duplicates lines and appends the
  clean rows and the quarantine.
* :func:`classify_probe_stream` classifies probes by exact k-NN against a
  static training table inside each micro-batch.
* :func:`hourly_prediction_counts` counts the classified probes per hour of
  sending time, however late they arrive.
* :func:`running_cluster_stats` keeps each fixed cluster's running size, mean
  and error in streaming aggregation state.

Rows are de-duplicated by id without a watermark: a line or probe that arrives
late, by days or after another sender's fast clock, still counts, and counts
once.  The price is a state of one id per row; keep it in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) when it outgrows memory.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clusters import nearest_center
from ..plans.cells import CellIndex, build_cell_index
from ..plans.knn import knn_classify
from ..sources import lines as L
from ..sources.ingest import bad_rows, clean_rows
from .sinks import VersionedTable, read_batches, run_available, write_batch

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, loaded_at timestamp"
PROBE_SCHEMA = "probe_id bigint, device string, sent_at timestamp, received_at timestamp, line string"
PREDICTION_SCHEMA = "probe_id bigint, device string, sent_at timestamp, prediction int, class_name string"


def _source(spark: SparkSession, folder: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Arriving Parquet files, oldest first; ``max_files`` caps the files per
    micro-batch (default: everything that has arrived).  Results do not depend
    on the batch size."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def ingest_lines_stream(spark: SparkSession, source: str, out_dir: str, fmt: L.LineFormat) -> DataFrame:
    """Stream raw line files into ``out_dir/clean`` and ``out_dir/quarantine``.

    Returns the clean rows written so far (all runs together).
    """
    out = out_dir.rstrip("/")
    lines = _source(spark, source, LINE_SCHEMA)
    once = lines.dropDuplicates(["line_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(clean_rows(batch, fmt), out + "/clean", batch_id)
            write_batch(bad_rows(batch, fmt), out + "/quarantine", batch_id)
        finally:
            batch.unpersist()

    run_available(once.writeStream.foreachBatch(sink), out + "/_checkpoint", spark)
    schema = ("line_id bigint, file_name string, line_no bigint, features array<double>, "
              + ("label int, " if fmt.labelled else "") + "loaded_at timestamp")
    return read_batches(spark, out + "/clean", schema)


def classify_probe_stream(spark: SparkSession, source: str, out_dir: str, train: DataFrame,
                          names: DataFrame, k: int = 3) -> DataFrame:
    """Classify arriving probes and write each probe's prediction once.

    ``train`` is ``id, features, label`` (persisted by the caller); ``names`` is
    the class dictionary.  Probe ids delivered again are dropped before
    classification.  Returns all
    predictions written so far.
    """
    out = out_dir.rstrip("/")
    fmt = L.whitespace_unlabeled()
    probes = _source(spark, source, PROBE_SCHEMA)
    once = probes.dropDuplicates(["probe_id"])
    names = names.select(F.col("class_code").cast("int").alias("prediction"), "class_name")
    built: list[CellIndex | None] = []

    def index_once(tr: DataFrame) -> CellIndex | None:
        # The pruned search's index is built once per stream run.
        if not built:
            built.append(build_cell_index(tr))
        return built[0]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = batch.where(L.valid_condition(fmt)).select(
                F.col("probe_id").alias("id"), "device", "sent_at", *L.parse_columns(fmt))
            valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
            pred = knn_classify(valid.select("id", "features"), train, k, "keep", label_col=None,
                                index=index_once)
            rows = (valid.select(F.col("id").alias("probe_id"), "device", "sent_at")
                    .join(pred.withColumnRenamed("query_id", "probe_id"), "probe_id", "left")
                    .join(F.broadcast(names), "prediction", "left")
                    .select("probe_id", "device", "sent_at", "prediction", "class_name"))
            write_batch(rows, out + "/predictions", batch_id)
            bad = batch.where(~L.valid_condition(fmt)).select(*batch.columns, L.invalid_reason(fmt).alias("reason"))
            write_batch(bad, out + "/quarantine", batch_id)
            valid.unpersist()
        finally:
            batch.unpersist()

    run_available(once.writeStream.foreachBatch(sink), out + "/_checkpoint", spark)
    return read_batches(spark, out + "/predictions", PREDICTION_SCHEMA)


def hourly_prediction_counts(spark: SparkSession, predictions: str, out_dir: str) -> DataFrame:
    """Count classified probes per one-hour window of ``sent_at`` and class.

    Reads the prediction folder written by :func:`classify_probe_stream` as a
    stream.  A probe counts once, even if its prediction was written again after a
    failure, and late probes still update their hour.  Updated windows are merged
    into a versioned table; returns its newest version.
    """
    out = out_dir.rstrip("/")
    stream = _source(spark, predictions, PREDICTION_SCHEMA + ", batch_id int")
    counts = (stream.dropDuplicates(["probe_id"])
              .groupBy(F.window("sent_at", "1 hour"), "prediction")
              .agg(F.count(F.lit(1)).alias("probes"))
              .select(F.col("window.start").alias("window_start"), "prediction", "probes"))
    table = VersionedTable(spark, out + "/counts", ["window_start", "prediction"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), out + "/_checkpoint", spark)
    return table.latest("window_start timestamp, prediction int, probes bigint")


def running_cluster_stats(spark: SparkSession, source: str, out_dir: str, centers: list,
                          fmt: L.LineFormat | None = None) -> DataFrame:
    """Assign arriving point lines to fixed centres and keep per-cluster running
    ``n``, ``mean`` and ``sse`` (about the given centre) in aggregation state.

    The state holds one row per cluster; each micro-batch writes the full,
    updated table as a new version.  Returns the newest version.
    """
    out = out_dir.rstrip("/")
    fmt = fmt or L.point_decimal()
    dim = len(centers[0][1])
    lines = _source(spark, source, LINE_SCHEMA)
    once = lines.dropDuplicates(["line_id"])
    pts = once.where(L.valid_condition(fmt)).select(*L.parse_columns(fmt))
    best = pts.withColumn("_b", nearest_center("features", centers))
    agg = best.groupBy(F.col("_b.cluster_id").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_b.dist2").alias("sse"),
        *[F.sum(F.col("features").getItem(i)).alias(f"s{i}") for i in range(dim)])
    table = VersionedTable(spark, out + "/stats", ["cluster_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        mean = F.array(*[F.col(f"s{i}") / F.col("n") for i in range(dim)])
        table.upsert(batch.select(F.col("cluster_id").cast("int"), F.col("n").cast("long"), mean.alias("mean"),
                                  "sse"), batch_id)

    run_available(agg.writeStream.outputMode("update").foreachBatch(sink), out + "/_checkpoint", spark)
    return table.latest("cluster_id int, n bigint, mean array<double>, sse double")


__all__ = ["ingest_lines_stream", "classify_probe_stream", "hourly_prediction_counts", "running_cluster_stats"]
