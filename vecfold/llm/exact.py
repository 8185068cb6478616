"""Exact duplicate removal with an extendible-hash index on shared files.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space.  The index maps the 64-bit hash of that normalised text to
the smallest id carrying it and the number of its copies.  It starts as one bucket.
A batch of texts is merged into the buckets that its keys fall in; a bucket left with
more keys than its capacity is split on the next bits of the key until it fits, so
the directory doubles only where keys are dense.  The buckets lie in a shared folder,
each written by the task that owns its keys.

Texts of a batch are compared byte by byte.  The index keeps their SHA-256 instead of
the texts, so that it stays small: keys that several texts share form a chain there,
told apart by those 32 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from ..sources.files import exists, run_folder

BUCKET_KEYS = 50_000     # keys a bucket holds before it is split
MAX_DEPTH = 20           # bits the directory may use: at most 2**20 entries
ENTRY = "key long, digest binary, keep_id long, copies long"


def normalized(text):
    """``text`` with runs of ASCII white space as one space; null becomes empty."""
    # plain byte replacement is far cheaper than a pattern, which only double spaces need
    out = F.coalesce(text, F.lit(""))
    for blank in "\t\n\v\f\r":
        out = F.replace(out, F.lit(blank), F.lit(" "))
    return F.when(F.contains(out, F.lit("  ")), F.regexp_replace(out, " {2,}", " ")).otherwise(out)


def _digest(body):
    """SHA-256 of ``body`` in 32 bytes, never null."""
    return F.coalesce(F.unhex(F.sha2(body, 256)), F.lit(b""))


def _prefix(key, depth):
    """The first ``depth`` bits of a 64-bit key as a non-negative number."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - depth) if depth else F.lit(0).cast("long")


def _bucket():
    """Name of a bucket's files."""
    return F.concat_ws("-", "bits", "prefix").alias("bucket")


class CopyIndex:
    """Extendible-hash index of texts in ``folder``, which may hold one already.

    An entry has ``key, digest, keep_id, copies``.  Every batch writes new files for
    the buckets that it changes and a new directory that names the valid files of all
    buckets, so a batch that fails leaves the index as it was.
    """

    def __init__(self, spark: SparkSession, folder: str, capacity: int = BUCKET_KEYS):
        self.spark, self.folder, self.capacity = spark, folder, capacity
        self.version = 0
        while exists(spark, f"{folder}/directory/{self.version + 1}/_SUCCESS"):
            self.version += 1

    def directory(self) -> DataFrame:
        """One row per bucket: its prefix of ``bits`` bits, its ``keys`` and the ``version`` of its files."""
        if self.version:
            return self.spark.read.parquet(f"{self.folder}/directory/{self.version}")
        return self.spark.range(1).select(F.lit(0).alias("bits"), F.lit(0).cast("long").alias("prefix"),
                                          F.lit(0).cast("long").alias("keys"), F.lit(0).alias("version"))

    def entries(self, buckets: DataFrame | None = None) -> DataFrame:
        """Entries of all buckets, or of those in ``buckets`` (rows of the directory)."""
        if not self.version:
            return self.spark.createDataFrame([], ENTRY)
        files = self.spark.read.schema(f"{ENTRY}, version int, bucket string").parquet(f"{self.folder}/buckets")
        wanted = (self.directory() if buckets is None else buckets).select("version", _bucket())
        # the directory has at most 2**MAX_DEPTH short rows, so it may be broadcast
        return files.join(F.broadcast(wanted), ["version", "bucket"], "left_semi").drop("version", "bucket")

    def add(self, batch: DataFrame) -> None:
        """Merge a batch of entries into the index."""
        batch, old = materialize(batch), self.directory()
        depth, keys = old.agg(F.max("bits"), F.sum("keys")).first()
        keys += batch.count()
        while depth < MAX_DEPTH and (self.capacity << depth) < 4 * keys:
            depth += 1
        cell = _prefix(F.col("key"), depth).alias("cell")
        reach = F.expr(f"sequence(shiftleft(prefix, {depth} - bits), shiftleft(prefix + 1, {depth} - bits) - 1)")
        cells = old.withColumn("cell", F.explode(reach))
        changed = materialize(cells.join(batch.select(cell).distinct(), "cell").select(*old.columns).distinct())
        merged = (self.entries(changed).unionByName(batch).groupBy("key", "digest")
                  .agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("copies")))
        # each cell of a changed bucket at every prefix from the bucket's own on; the first that fits names the new one
        held = merged.groupBy(cell).agg(F.count("*").alias("n"))
        tried = (changed.select("bits", F.explode(reach).alias("cell")).join(held, "cell", "left").fillna(0, ["n"])
                 .withColumn("bits", F.explode(F.sequence("bits", F.lit(depth))))
                 .withColumn("prefix", F.expr(f"shiftright(cell, {depth} - bits)"))
                 .withColumn("keys", F.sum("n").over(Window.partitionBy("bits", "prefix"))))
        fits = (F.col("keys") <= self.capacity) | (F.col("bits") == depth)
        dealt = materialize(tried.where(fits).groupBy("cell").agg(F.min(F.struct("bits", "prefix", "keys")).alias("to")).select("cell", "to.*"))
        version = self.version + 1
        (merged.withColumn("cell", cell).join(F.broadcast(dealt.select("cell", _bucket())), "cell").drop("cell")
         .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/buckets/version={version}"))
        (old.join(F.broadcast(changed), ["bits", "prefix"], "left_anti")
         .unionByName(dealt.drop("cell").distinct().withColumn("version", F.lit(version)))
         .coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/directory/{version}"))
        self.version = version


def text_entries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index entries of the distinct texts of a table.

    Copies are counted before anything is shuffled, so one text held by a third of
    all rows is one row per task.
    """
    body = normalized(F.col(text_col))
    return (docs.select(F.col(id_col).alias("id"), body.alias("body")).withColumn("key", F.xxhash64("body"))
            # grouping by the text itself compares its bytes wherever keys are equal
            .groupBy("key", "body").agg(F.min("id").alias("keep_id"), F.count("*").alias("copies"))
            .select("key", _digest("body").alias("digest"), "keep_id", "copies"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 index: CopyIndex | None = None) -> DataFrame:
    """Group equal texts; one row per document.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``.  The row with
    the smallest id of a group stays, one without an id only if none has one, and
    of rows with the same id a single one.  Null texts count as empty; empty texts form a group like
    any other; other columns are ignored; an empty table gives an empty result.

    With an ``index`` of earlier batches, groups reach over them too, and the index
    takes in this one.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-copies")
    index = index or CopyIndex(spark, f"{folder}/index")
    index.add(text_entries(docs, id_col, text_col))
    body = normalized(F.col(text_col))
    # the written number tells rows apart whose ids are missing or repeated
    (docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), body.alias("body"))
     .select("id", "row", F.xxhash64("body").alias("key"), _digest("body").alias("digest")).write.parquet(f"{folder}/members"))
    members = spark.read.parquet(f"{folder}/members")
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    groups = index.entries().join(members.groupBy("key", "digest").agg(first), ["key", "digest"])
    kept = (F.col("first.row") == F.col("row")) & F.col("id").eqNullSafe(F.col("keep_id"))
    return (members.join(groups, ["key", "digest"])
            .select(F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"), kept.alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
