"""Vector best-fit packing of tokenized documents into fixed-length sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed longest first, each into the open
sequence that it fits under every capacity and that it leaves with the smallest
weighted residual norm.

All pieces of one length are alike, so the plan is made from the number of pieces
of each length, a table that never exceeds the sequence length, and places whole
runs of pieces into runs of alike sequences.  Spark then numbers the pieces of
each length and looks up their places.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from .bpe import default_tokenizer, with_encoder

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
WEIGHTS = (1.0, 0.01, 0.01)      # of residual tokens, documents and attention cost
GROUP_ROWS = 20_000              # pieces numbered together in one sorted group


def plan_sequences(counts: dict[int, int], tokens: int, documents: int | None = None,
                   cost: int | None = None) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length.

    Returns runs ``(length, first, last, sequence, per_sequence, offset)``: of the
    pieces of that length, numbers first to last go to the sequences from
    ``sequence`` on, ``per_sequence`` to each, the first of them at ``offset``.
    """
    capacity = np.array([tokens, documents or tokens, cost or tokens * tokens], np.int64)
    weights = np.array(WEIGHTS) / capacity
    free = np.zeros((0, 3), np.int64)        # residual capacities of each run of alike sequences
    first, size = np.zeros(0, np.int64), np.zeros(0, np.int64)
    opened, runs = 0, []
    for length in sorted(counts, reverse=True):
        item = np.array([length, 1, length * length], np.int64)
        if (item > capacity).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        placed, count = 0, counts[length]
        while placed < count:
            fits = np.flatnonzero((free >= item).all(axis=1))
            if len(fits):
                norm = (((free[fits] - item) * weights) ** 2).sum(axis=1)
                at = int(fits[np.argmin(norm)])
                each = int((free[at] // item).min())
                used = min(int(size[at]), -(-(count - placed) // each))
            else:
                at, each = len(first), int((capacity // item).min())
                used = -(-(count - placed) // each)
                free, first, size = np.vstack([free, capacity]), np.append(first, opened), np.append(size, used)
                opened += used
            taken = min(count - placed, used * each)
            runs.append((length, placed, placed + taken - 1, int(first[at]), each, int(tokens - free[at][0])))
            placed += taken
            # the run splits into sequences that took all they could, one that took fewer, and the untouched
            whole, rest = divmod(taken, each)
            parts = [(free[at] - each * item, first[at], whole), (free[at] - rest * item, first[at] + whole, int(rest > 0)),
                     (free[at], first[at] + used, size[at] - used)]
            parts = [p for p in parts if p[2] > 0]
            free = np.vstack([np.delete(free, at, axis=0), *[p[0] for p in parts]])
            first = np.append(np.delete(first, at), [p[1] for p in parts])
            size = np.append(np.delete(size, at), [p[2] for p in parts])
        full = free[:, 0] > 0
        free, first, size = free[full], first[full], size[full]
    return runs


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokens: int = SEQUENCE_TOKENS,
                 tokenizer: str | None = None, end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than ``tokens``.

    Returns ``id, piece, start, length, ids_crc32``.  All pieces but the first
    have full length.
    """
    path = tokenizer or default_tokenizer()

    def run(enc, batches):
        for batch in batches:
            number, columns, row = batch.column(0).to_pylist(), ([], [], [], [], []), 0
            for ids, ends in enc.encode(batch.column(1)):
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                ends = ends + np.arange(len(ends))
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    cuts = [a, *range(a + ((b - a - 1) % tokens) + 1, b + 1, tokens)]
                    for i in range(len(cuts) - 1):
                        values = (number[row], i, cuts[i] - a, cuts[i + 1] - cuts[i], zlib.crc32(ids[cuts[i]:cuts[i + 1]]))
                        for column, value in zip(columns, values, strict=True):
                            column.append(value)
                    row += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(with_encoder(docs.sparkSession, path, run), "id long, piece long, start long, length long, ids_crc32 long")


def place_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
                 cost: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with an ``id``, a ``piece`` number and a ``length``."""
    spark = pieces.sparkSession
    sizes = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    groups = max(1, sum(sizes.values()) // GROUP_ROWS)
    # number the pieces of each length: within small groups, then after the groups before
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    before = (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before")
    starts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", before)
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")) - 1
    numbered = (pieces.withColumn("within", within).join(starts, ["length", "part"])
                .withColumn("number", F.col("before") + F.col("within")))
    runs = spark.createDataFrame(plan_sequences(sizes, tokens, documents, cost) or [(0,) * 6],
                                 "length long, first long, last long, sequence long, per_sequence long, at long")
    # the plan has a few rows for each possible length, whatever the number of pieces
    placed = numbered.join(F.broadcast(runs), (numbered["length"] == runs["length"])
                           & F.col("number").between(F.col("first"), F.col("last"))).drop(runs["length"])
    turn = F.col("number") - F.col("first")
    return (placed.withColumn("sequence_id", F.col("sequence") + F.floor(turn / F.col("per_sequence")))
            .withColumn("offset", F.col("at") + turn % F.col("per_sequence") * F.col("length"))
            .drop("part", "within", "before", "number", *[c for c in runs.columns if c != "length"]))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokens: int = SEQUENCE_TOKENS,
                   documents: int | None = None, cost: int | None = None, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``tokens`` tokens.

    Returns one row per piece: ``id_col, piece, start, length, ids_crc32,
    sequence_id, offset``.  Null and empty texts consist of their end token;
    repeated ids are packed one by one; an empty table gives no rows.
    ``documents`` and ``cost`` bound the pieces and the attention cost of a
    sequence; by default only the tokens bind.
    """
    pieces = materialize(token_pieces(docs, id_col, text_col, tokens, tokenizer))
    return (place_pieces(pieces, tokens, documents, cost).withColumnRenamed("id", id_col)
            .select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
