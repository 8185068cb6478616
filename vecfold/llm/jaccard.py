"""Near-duplicate join on word shingles with Bayesian candidate pruning.

Every text becomes the set of its runs of five words.  Texts with equal sets are one
class.  MinHash values in bands file similar classes together; comparing each class
with its neighbours in a band joins the similar ones to families.  Within a family
all pairs are compared a few MinHash values at a time, and a pair is dropped as soon
as the posterior probability that its Jaccard similarity reaches the threshold falls
below a tolerance.  The remaining pairs are verified on the sets themselves.

Families of any size are compared in blocks, which give counts and one link per
class instead of all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import default_parallelism, materialize
from .arrays import mix, prefix_sums, ragged, row_chunks, span_hashes, text_bytes, tidy
from .bpe import LETTER, NUMBER, byte_classes

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 4          # two texts at the threshold share no band once in 40,000 pairs
STEP = 16                    # MinHash values compared before each decision
TOLERANCE = 1e-8
FAMILY_SIMILARITY = 0.6      # what keeps two neighbours in one family
BLOCK = 256                  # classes of a family compared with as many others at a time
LINKS_PER_TASK = 500_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``WORDS`` words and the number of each text's.

    Words are runs of letters and digits.  A text with fewer words is one run; one
    without words has none.
    """
    kinds = byte_classes(data)
    inside = np.concatenate([[False], (kinds == LETTER) | (kinds == NUMBER), [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    word = span_hashes(prefix_sums(data), starts, ends)
    words = np.diff(np.searchsorted(starts, offsets))
    runs = np.where(words > 0, np.maximum(words - WORDS + 1, 1), 0)
    first = ragged(np.cumsum(words) - words, runs)
    out = np.zeros(len(first), np.uint64)
    last = np.repeat(np.cumsum(words), runs)
    for i in range(WORDS):
        at = first + i
        value = np.where(at < last, word[np.minimum(at, len(word) - 1)] if len(word) else 0, np.uint64(7))
        out = mix(out * np.uint64(3) + value)
    return out, runs


def fewest_matches(threshold: float, tolerance: float, values: int = BANDS * ROWS) -> np.ndarray:
    """For each number of compared values, the matches below which a pair is dropped.

    The prior of the similarity is uniform; values are compared by one byte, so
    different ones match once in 256 times.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    match = grid + (1 - grid) / 256
    out = np.zeros(values + 1, np.int64)
    for n in range(1, values + 1):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(match) + (n - m) * np.log1p(-match)
        chance = np.exp(log - log.max(axis=1, keepdims=True))
        enough = chance[:, grid >= threshold].sum(axis=1) / chance.sum(axis=1) >= tolerance
        out[n] = int(np.argmax(enough))
    return out


def _sets(rows: DataFrame) -> DataFrame:
    """Every row of ``row, id, text`` with ``whole`` (hash of its set), ``bands``, ``signature`` and ``shingles``.

    A text without words has no bands, and a hash that no other row shares.
    """
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(pc.utf8_lower(batch.column(2)))
            rows = batch.column(0).to_numpy()
            for a, b in row_chunks(offsets):
                hashes, sizes = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                some = np.flatnonzero(sizes)
                whole = mix(rows[a:b].astype(np.uint64))
                band = np.zeros((len(some), BANDS), np.uint64)
                signatures, shingles = np.full(b - a, b"", object), np.full(b - a, b"", object)
                if len(some):
                    text = np.repeat(np.arange(len(some), dtype=np.uint64), sizes[some])
                    distinct = np.unique(text << np.uint64(32) | hashes >> np.uint64(32))
                    text, short = (distinct >> np.uint64(32)).astype(np.int64), distinct.astype(np.uint32)
                    ends = np.searchsorted(text, np.arange(len(some) + 1))
                    value = mix(short)
                    least = np.stack([np.minimum.reduceat(value * f, ends[:-1]) for f in factors], axis=1)
                    for i in range(ROWS):
                        band = mix(band * np.uint64(3) + least[:, i::ROWS])
                    band = mix(band + np.arange(BANDS, dtype=np.uint64))
                    whole[some] = np.add.reduceat(mix(value), ends[:-1]) + np.diff(ends).astype(np.uint64)
                    signature = (least >> np.uint64(40)).astype(np.uint8)
                    for i, at in enumerate(some):
                        signatures[at], shingles[at] = signature[i].tobytes(), short[ends[i]:ends[i + 1]].tobytes()
                cuts = np.append(0, np.cumsum(sizes > 0) * BANDS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(whole.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(band.view(np.int64).ravel())),
                    pa.array(signatures, pa.binary()), pa.array(shingles, pa.binary()),
                ], names=["row", "id", "whole", "bands", "signature", "shingles"])

    return rows.mapInArrow(tidy(run), "row long, id long, whole long, bands array<long>, signature binary, shingles binary")


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for all nodes of the links ``a, b``; connected nodes have the same label, one of theirs.

    Each round moves every node to the first of its neighbours, or leaves it where it
    is if it comes before them, and keeps only the links between different places.
    The first round goes by number, which ends groups around one small node at once.
    Later ones go by an order drawn anew each time: that about halves even a long
    chain, so the rounds grow with the logarithm of its length.

    Links are short rows and never grow in number, so a task takes many of them: Spark
    keeps a record of every task on the driver, and each round has several stages.  For
    the same reason no table of nodes is broadcast, and the rounds end as soon as one task
    can take all links that are left.
    """
    edges = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    left = edges.count()
    tasks = max(default_parallelism(links.sparkSession), left // LINKS_PER_TASK)
    edges = edges.coalesce(tasks)
    found, turn = None, 0

    def onward(moves: DataFrame) -> DataFrame:
        """Where all nodes are after these ``moves`` of their places."""
        if found is None:
            return moves
        moves = moves.select(F.col("node").alias("via"), F.col("label").alias("next")).hint("merge")
        return found.join(moves, F.col("label") == F.col("via"), "left").select("node", F.coalesce("next", "label").alias("label"))

    while left > LINKS_PER_TASK:
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        if turn:
            drawn = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("draw"), F.col(c).alias("at"))
            first = F.least(drawn("node"), F.min(drawn("near")))["at"]
        else:
            first = F.least("node", F.min("near"))
        moves = materialize(ends.groupBy("node").agg(first.alias("label")).coalesce(tasks))
        found = onward(moves)
        edges = (edges.join(moves.toDF("a", "to_a").hint("merge"), "a").join(moves.toDF("b", "to_b").hint("merge"), "b").where("to_a != to_b")
                 .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        edges = materialize(edges.coalesce(tasks))
        left, turn = edges.count(), turn + 1
    return materialize(onward(edges.coalesce(1).mapInArrow(_join_rest, "node long, label long")).coalesce(tasks))


def _join_rest(batches):
    """``node, label`` for the links ``a, b`` of one task."""
    links = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
    if links:
        nodes, labels = _connected(*(np.concatenate(side) for side in zip(*links, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(labels)], names=["node", "label"])


def _connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links and the smallest node that each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while (label[left] != label[right]).any():
        low = np.minimum(label[left], label[right])
        for side in (left, right):
            np.minimum.at(label, label[side], low)      # a whole group moves with its first node
        while (label[label] != label).any():
            label = label[label]
    return nodes, nodes[label]


def _similar_neighbours(classes: DataFrame) -> DataFrame:
    """Links between classes that follow each other in a band and may be similar."""
    order = Window.partitionBy("band").orderBy("id")
    pairs = (classes.select("id", F.explode("bands").alias("band"))
             .select("id", F.lag("id").over(order).alias("before"), F.first("id").over(order).alias("first"))
             .where("before is not null").select(F.col("id").alias("b"), F.explode(F.array("before", "first")).alias("a")).distinct())
    marks = classes.select("id", "signature")
    pairs = (pairs.join(marks.toDF("a", "left"), "a").join(marks.toDF("b", "right"), "b").select("a", "b", "left", "right"))
    limits = fewest_matches(FAMILY_SIMILARITY, TOLERANCE)

    def prune(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for i in (2, 3))
            keep = np.arange(len(left))
            for n in range(STEP, BANDS * ROWS + 1, STEP):
                keep = keep[(left[keep, :n] == right[keep, :n]).sum(axis=1) >= limits[n]]
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(keep)) for i in (0, 1)], names=["a", "b"])

    return pairs.mapInArrow(prune, "a long, b long")


def _verified(rows_a, rows_b, limits, similarity):
    """Matrix of the pairs whose similarity reaches the threshold."""
    signature_a, signature_b = (np.stack([np.frombuffer(r[1], np.uint8) for r in rows]) for rows in (rows_a, rows_b))
    matches = np.zeros((len(rows_a), len(rows_b)), np.int16)
    keep = np.ones_like(matches, bool)
    for n in range(0, BANDS * ROWS, STEP):
        for i in range(n, n + STEP):
            matches += signature_a[:, i, None] == signature_b[None, :, i]
        keep &= matches >= limits[n + STEP]
        if not keep.any():
            return keep
    sets = [np.frombuffer(r[2], np.uint32) for r in (*rows_a, *rows_b)]
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # only values held on both sides count
    sides = [np.bincount(column[part], minlength=len(values)) > 0 for part in (row < len(rows_a), row >= len(rows_a))]
    shared = np.flatnonzero(sides[0] & sides[1])
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    common = np.zeros(matches.shape, np.float32)
    for at in range(0, len(shared), 8192):
        here = (column >= at) & (column < at + 8192)
        dense = np.zeros((len(sets), min(8192, len(shared) - at)), np.float32)
        dense[row[here], column[here] - at] = 1
        common += dense[:len(rows_a)] @ dense[len(rows_a):].T
    total = sizes[:len(rows_a), None] + sizes[None, len(rows_a):]
    return keep & (common * (1 + similarity) >= similarity * total - 1e-3)


def _family_links(families: DataFrame, similarity: float) -> DataFrame:
    """Verified links in families ``id, family, copies, signature, shingles``.

    Returns ``id, linked`` (rows in similar classes) and ``to``, the smallest
    similar class, once for each block that the class was compared with.
    """
    sizes = families.groupBy("family").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = (families.join(sizes, "family").withColumn("blocks", blocks).withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    slots = max(64, int(families.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # small families share a task; each pair of blocks of a large one has its own place
    low, high = F.least("own", "other"), F.greatest("own", "other")
    members = members.select(F.pmod(F.xxhash64("family", low, high), F.lit(slots * 16)).alias("slot"), "family",
                             low.alias("low"), high.alias("high"), "own", "id", "copies", "signature", "shingles")
    limits = fewest_matches(similarity, TOLERANCE)

    def compare(table):
        table = table.sort_by([("family", "ascending"), ("low", "ascending"), ("high", "ascending"), ("own", "ascending")])
        keys = np.stack([table[c].to_numpy() for c in ("family", "low", "high")], axis=1)
        cuts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        out = []
        for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True):
            part = table.slice(a, b - a)
            own = part["own"].to_numpy()
            rows = list(zip(part["id"].to_pylist(), part["signature"].to_pylist(), part["shingles"].to_pylist(), strict=True))
            ids, copies = part["id"].to_numpy(), part["copies"].to_numpy()
            split = len(rows) if keys[a][1] == keys[a][2] else int(np.searchsorted(own, keys[a][2]))
            sides = [np.arange(split), np.arange(split)] if split == len(rows) else [np.arange(split), np.arange(split, len(rows))]
            if keys[a][1] != keys[a][2] and (not len(sides[0]) or split == len(rows)):
                continue
            linked = _verified([rows[i] for i in sides[0]], [rows[i] for i in sides[1]], limits, similarity)
            if split == len(rows):
                np.fill_diagonal(linked, False)
            for x, y, link in ((sides[0], sides[1], linked), *([(sides[1], sides[0], linked.T)] if split < len(rows) else [])):
                some = np.flatnonzero(link.any(axis=1))
                # a link to the first similar class is not enough to join all of them: add each one's own first
                first = np.where(link, ids[y][None, :], np.iinfo(np.int64).max).min(axis=1)
                out.append((ids[x][some], (link @ copies[y])[some], first[some]))
            out.append(_forest(ids[sides[0]], ids[sides[1]], linked))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.Table.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["id", "linked", "to"])

    return members.groupBy("slot").applyInArrow(compare, "id long, linked long, to long")


def _forest(a: np.ndarray, b: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links, with no rows to count, that join each class to the smallest one it is connected with."""
    i, j = np.nonzero(linked)
    nodes, labels = _connected(a[i], b[j])
    return nodes, np.zeros(len(nodes), np.int64), labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Join all texts whose sets of five-word runs have a Jaccard similarity of ``similarity`` or more.

    Returns one row per document: ``id_col``, ``class_id`` (smallest id among all
    documents it is linked with, directly or through others) and ``n_links``
    (documents it is linked with directly).  Case and punctuation do not count.
    Null texts and texts without words are linked with none.  Rows that repeat an id
    are documents of their own; a class has no id only if none of its rows has one.
    Other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sets = materialize(_sets(rows))
    copies = materialize(sets.groupBy("whole").agg(F.min("row").alias("first"), F.count("*").alias("copies"), F.min("id").alias("least")))
    # the sets themselves are large: only the members of families fetch theirs
    classes = (sets.where(F.size("bands") > 0).select(F.col("row").alias("id"), "bands", "signature")
               .join(copies.select(F.col("first").alias("id")), "id", "left_semi"))
    families = components(_similar_neighbours(classes)).join(copies, F.col("node") == F.col("first"))
    families = materialize(families.select(F.col("node").alias("id"), F.col("label").alias("family"), "copies"))
    links = materialize(_family_links(sets.select(F.col("row").alias("id"), "signature", "shingles").join(families, "id"), similarity))
    joined = components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    found = (copies.join(joined, F.col("first") == F.col("node"), "left").join(counts, F.col("first") == F.col("id"), "left")
             .select("whole", "least", F.coalesce("label", "first").alias("label"),
                     (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    names = found.groupBy("label").agg(F.min("least").alias("class_id"))
    return (sets.select("id", "whole").join(found.join(names, "label"), "whole")
            .select(F.col("id").alias(id_col), "class_id", "n_links"))
