"""Merkle manifest of a dataset, with an inclusion proof for every row.

Each row is a leaf.  The leaves of one group (say, a language) form a tree, and
the roots of all groups form another above them, so one digest stands for the
whole dataset and one short proof for each row.

A tree is cut into superblocks of ``2**BLOCK_BITS`` neighbouring nodes.  One pass
reduces each superblock to a node; the few nodes above are treated the same way
until one is left.  Then the leaves meet the nodes outside their superblock that
their proofs need: both are cogrouped by superblock, and one function rebuilds
the local part of the tree, joins the proofs and folds them.  No task ever holds
more than one superblock, however large a group is.

A proof is a text with one part for each level, from the leaf upwards: ``<`` and
a digest to the left, ``>`` and a digest to the right, or ``=`` for a node without
a neighbour, which is hashed alone.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.positions import dense_index
from ..session import broadcast_if_small, materialize

BLOCK_BITS = 8
_PARTS = re.compile("([<>=])([0-9a-f]*)")
NODES = "tree string, place long, n long, node string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in lowercase hex.

    Each value is written as its length in bytes, a colon and itself, null as a
    single ``-``, so different rows never give the same text.
    """
    def field(column):
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def parent(nodes: str) -> str:
    """Digest of one or two digests written one after another."""
    return hashlib.sha256(nodes.encode()).hexdigest()


def fold(leaf: str, proof: str) -> str:
    """The root that ``leaf`` leads to by ``proof``."""
    for side, other in _PARTS.findall(proof):
        leaf = parent(other + leaf if side == "<" else leaf + other)
    return leaf


def _local_levels(nodes: list[str], total: int) -> list[list[str]]:
    """All levels inside a superblock, from its nodes to its top; ``total`` nodes lie side by side in the whole tree."""
    height = BLOCK_BITS if total > 1 << BLOCK_BITS else max(total - 1, 0).bit_length()
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([parent("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _local_proofs(levels: list[list[str]]) -> list[str]:
    """The part of every node's proof that lies inside its superblock."""
    proofs = [""] * len(levels[-1])
    for level in reversed(levels[:-1]):
        last = len(level) - 1
        proofs = [("<" + level[i - 1] if i % 2 else ">" + level[i + 1] if i < last else "=") + proofs[i // 2]
                  for i in range(len(level))]
    return proofs


def _block_tops(nodes: DataFrame) -> DataFrame:
    """One node for each superblock of ``nodes``."""
    def top(key, rows):
        rows = rows.sort_values("place")
        tree, block, total = key
        levels = _local_levels(rows["node"].tolist(), int(total))
        return pd.DataFrame({"tree": [tree], "place": [block], "n": [((total - 1) >> BLOCK_BITS) + 1], "node": levels[-1]})

    return nodes.groupBy("tree", F.shiftright("place", BLOCK_BITS).alias("block"), "n").applyInPandas(top, NODES)


def _paths(nodes: DataFrame) -> DataFrame:
    """The proof of every node up to the top of its tree: ``tree, place, top, proof``."""
    if (nodes.agg(F.max("n")).first()[0] or 1) == 1:
        return nodes.select("tree", "place", F.col("node").alias("top"), F.lit("").alias("proof"))

    def extend(rows, above):
        rows = rows.sort_values("place")
        inside = _local_proofs(_local_levels(rows["node"].tolist(), int(rows["n"].iloc[0])))
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "top": above["top"].iloc[0],
                             "proof": [p + above["proof"].iloc[0] for p in inside]})

    above = _paths(materialize(_block_tops(nodes)))
    return materialize(nodes.groupBy("tree", F.shiftright("place", BLOCK_BITS)).cogroup(above.groupBy("tree", "place"))
                       .applyInPandas(extend, "tree string, place long, top string, proof string"))


def dataset_manifest(docs: DataFrame, leaf: Column, received: Column | None = None, id_col: str = "doc_id",
                     group_col: str = "lang") -> DataFrame:
    """Build the manifest of ``docs`` and check the rows that were received against it.

    ``leaf`` is the digest of a row as it was published and ``received`` that of
    the row as it arrived, by default the same.  Leaves are ordered by ``id_col``
    within their group, and groups by their name, rows without a group first.

    Returns ``id_col, leaf, subroot, root, proof, folded_root, verified``, one row
    per document.  Null ids come first; rows with one id are ordered by digest,
    so repeated rows give the same manifest in any order.  An empty table gives
    an empty result; other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), tree.alias("tree"), leaf.alias("node"),
                       (leaf if received is None else received).alias("received"))
    # written once, so that finding the ranges to sort by does not read the texts again
    rows = dense_index(materialize(rows), ["tree", "id", "node", "received"], "at")
    trees = materialize(rows.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("n")))
    leaves = rows.join(broadcast_if_small(trees), "tree").withColumn("place", F.col("at") - F.col("first"))

    above = _paths(materialize(_block_tops(leaves.select("tree", "place", "n", "node"))))
    tops = dense_index(above.where("place = 0").select("tree", "top"), ["tree"], "place")
    tops = tops.select(F.lit("").alias("tree"), "place", F.lit(trees.count()).cast("long").alias("n"), F.col("top").alias("node"),
                       F.col("tree").alias("group"))
    roots = _paths(tops).select("place", F.col("top").alias("root"), F.col("proof").alias("rest"))
    roots = tops.select("place", F.col("group").alias("tree")).join(roots, "place").drop("place")
    outer = above.join(broadcast_if_small(roots), "tree")

    def finish(rows, outer):
        rows = rows.sort_values("place")
        inside = _local_proofs(_local_levels(rows["node"].tolist(), int(rows["n"].iloc[0])))
        rest = outer["proof"].iloc[0] + outer["rest"].iloc[0]
        proofs = [p + rest for p in inside]
        folded = [fold(leaf, proof) for leaf, proof in zip(rows["received"], proofs, strict=True)]
        root = outer["root"].iloc[0]
        return pd.DataFrame({"id": rows["id"], "leaf": rows["node"], "subroot": outer["top"].iloc[0], "root": root, "proof": proofs,
                             "folded_root": folded, "verified": [f == root for f in folded]})

    kind = docs.schema[id_col].dataType.simpleString()
    done = (leaves.groupBy("tree", F.shiftright("place", BLOCK_BITS)).cogroup(outer.groupBy("tree", "place"))
            .applyInPandas(finish, f"id {kind}, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"))
    return done.withColumnRenamed("id", id_col)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of the digests in a proof, written one after another."""
    return F.sha2(F.translate(proof, "<>=", ""), 256)
