"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often as
its target needs.  A document's virtual finish time is the number of words its
queue has sent once the document is through, divided by the source's target, so
all queues reach time 1 together.  Taking documents in order of that time and
stopping at the total budget gives the mix.

Running sums never pass through one task: a queue is cut into slots of bounded
size by its shuffling key, and the global order into ranges of finish time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import broadcast_if_small, materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SLOT_ROWS = 20_000       # documents of one queue that are summed in one sorted group
RANGES = 1_000           # ranges of finish time whose totals are compared at once


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(weights: tuple = WEIGHTS) -> Column:
    """Weights dealt to sources in code-point order, from the first again after the last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))


def source_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS, budget: int | None = None) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size, weight``.

    The targets share ``budget`` words, by default all there are, by weight.  None exceeds ``most_repeats``
    times its source's size; what that leaves over is shared again by weight.
    """
    # in this order the sources that reach their limit come first
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) if budget is None else F.lit(budget)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest)
    levels = (sources.withColumn("limit", F.col("source_size") * most_repeats).withColumn("level", level)
              .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))))
    shared = F.max("level").over(Window.partitionBy())
    return (levels.withColumn("target", F.least(F.coalesce(shared * F.col("weight"), F.col("limit")), F.col("limit")))
            .drop("limit", "level"))


def _last_time(copies: DataFrame, budget: int) -> float:
    """The latest ``finish`` up to which the sizes of ``copies`` add up to at most ``budget``."""
    low, width, last = 0.0, copies.agg(F.max("finish")).first()[0] or 1.0, 0.0
    for _ in range(2):
        width /= RANGES
        place = F.least(F.floor((F.col("finish") - low) / width), F.lit(RANGES - 1))
        # RANGES totals reach the driver at most, whatever the number of documents
        totals = copies.groupBy(place.alias("place")).agg(F.sum("size").alias("size"), F.max("finish").alias("last"))
        for row in sorted(totals.collect()):
            if row["size"] > budget:
                break
            budget, last = budget - row["size"], row["last"]
        else:
            return last
        copies, low = copies.where(place == row["place"]), low + row["place"] * width
    running = copies.withColumn("total", F.sum("size").over(Window.orderBy("finish")))
    return running.where(F.col("total") <= budget).agg(F.max("finish")).first()[0] or last


def mix_sources(docs: DataFrame, weight: Column | None = None, budget: int | None = None, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", most_repeats: int = MOST_REPEATS, seed: int = 1) -> DataFrame:
    """Schedule a mix of ``docs`` in which every source has the share of its weight.

    ``weight`` is an expression on ``source`` (by default 5, 2 and 1 in turn, in
    code-point order); ``budget`` is the number of words to take, by default
    that of all documents.  Returns one row per document: ``id_col, source, size,
    source_size, target, turns``, where ``turns`` holds the virtual finish time
    of each copy that the mix takes; a document left out has none.

    Null and empty texts have size 0 and are never taken; rows without a source
    are a source of their own, the last; repeated ids and rows are queued one by
    one; an empty table gives an empty result; other columns are ignored.  The
    same rows and seed give the same mix, however they are partitioned.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key")))
    sources = (rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
               .withColumn("weight", cyclic_weights() if weight is None else weight))
    targets = (source_targets(sources, most_repeats, budget)
               .withColumn("queue", F.row_number().over(Window.orderBy("source")))
               .withColumn("slots", F.ceil(F.col("documents") / SLOT_ROWS)))
    targets = materialize(targets.select(F.col("source").alias("name"), "queue", "slots", "source_size", "target"))
    # the key as a fraction of its range, cut into the queue's slots
    fraction = F.shiftrightunsigned("key", 11) * F.lit(2.0 ** -53)
    queued = (rows.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("name")))
              .withColumn("slot", F.floor(fraction * F.col("slots"))))
    slots = queued.groupBy("queue", "slot").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("queue").orderBy("slot")) - F.col("n")
    within = Window.partitionBy("queue", "slot").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = F.col("before") + F.sum("size").over(within)
    timed = materialize(queued.join(slots.select("queue", "slot", before.alias("before")), ["queue", "slot"])
                        .select("id", "source", "size", "source_size", "target", sent.alias("sent")))
    passes = F.array(*[F.lit(i) for i in range(most_repeats)])
    times = F.when((F.col("size") > 0) & (F.col("target") > 0),
                   F.transform(passes, lambda i: (i * F.col("source_size") + F.col("sent")) / F.col("target")))
    if budget is None:
        budget = timed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    last = _last_time(timed.select("size", F.explode(times).alias("finish")), budget)
    turns = F.coalesce(F.filter(times, lambda t: t <= last), F.array().cast("array<double>"))
    return timed.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", turns.alias("turns"))


def in_mixed_order(schedule: DataFrame) -> DataFrame:
    """The copies of a schedule as a training run reads them: sorted by ``finish`` over all partitions."""
    copies = schedule.withColumn("finish", F.explode("turns")).drop("turns")
    return copies.orderBy("finish", *[c for c in copies.columns if c != "finish"])
