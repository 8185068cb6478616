"""Removal of passages that repeat across documents, with a family of suffix arrays.

A byte goes if it lies in a string of ``WIDTH`` bytes that also starts in a
document with a smaller id.  Comparing every such string would move many times the
corpus, so the suffix arrays are sparse: each window of ``WIDTH`` bytes is filed
under the suffix whose first ``KEY`` bytes have the smallest hash in it.  Equal
windows choose the same suffix wherever they stand, and neighbouring windows
mostly share one, so a whole stretch of windows is compared at once.  Stretches
that match only in part are compared window by window in a second round.

Suffixes are ordered by the hash of their content.  A task owns a range of that
order.  It takes documents in batches of rising id, sorts each batch into an array
of its own, scans it against the arrays it has and then merges arrays of equal
size, so there are never more than a few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import CHUNK_BYTES, mix, prefix_sums, ragged, row_chunks, span_hashes, text_bytes

WIDTH = 50
KEY = 24
BLOCK_BYTES = 8_000_000      # text of one block of documents, and of one range of suffixes
NO_ID = (1 << 63) - 1        # stands for a missing id, after all others
BATCH = 1 << 18              # suffixes sorted into one new array
_PLACE = np.uint64((1 << 24) - 1)


class SuffixLevels:
    """Sorted arrays of suffix keys and the documents holding them, merged geometrically."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Insert a batch, no id of which is below an earlier batch's; returns each key's first holder."""
        order = np.lexsort((docs, keys))
        keys, first, index = np.unique(keys[order], return_index=True, return_inverse=True)
        holder = docs[order][first]
        new = np.ones(len(keys), bool)
        for level, held in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            known = level[at] == keys
            holder[known] = held[at[known]]
            new &= ~known
        out = np.empty(len(order), np.int64)
        out[order] = holder[index]
        keys, holder = keys[new], holder[new]
        while self.levels and len(keys) and len(self.levels[-1][0]) <= 2 * len(keys):
            level, held = self.levels.pop()
            keys, holder = np.concatenate([level, keys]), np.concatenate([held, holder])
            order = np.argsort(keys, kind="stable")
            keys, holder = keys[order], holder[order]
        if len(keys):
            self.levels.append((keys, holder))
        return out


def seen_before(keys: np.ndarray, docs: np.ndarray, batch: int = BATCH) -> np.ndarray:
    """True for each key that a document with a smaller id has as well."""
    order = np.argsort(docs, kind="stable")
    levels, out = SuffixLevels(), np.zeros(len(keys), bool)
    for at in range(0, len(order), batch):
        part = order[at:at + batch]
        out[part] = docs[part] > levels.add(keys[part], docs[part])
    return out


def _segments(offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of text of bounded size; parts of one long text overlap by a window less a byte."""
    for a, b in row_chunks(offsets):
        start, stop = int(offsets[a]), int(offsets[b])
        if stop - start <= 4 * CHUNK_BYTES:
            yield start, offsets[a:b + 1] - start
        else:
            for at in range(start, stop - WIDTH + 1, CHUNK_BYTES):
                yield at, np.array([0, min(CHUNK_BYTES + WIDTH - 1, stop - at)])


def window_runs(data: np.ndarray, offsets: np.ndarray):
    """Stretches of neighbouring windows filed under one suffix.

    Returns the hash of the suffix's first bytes, that of the whole stretch, and
    its first and last window, for all texts in ``data``.
    """
    out = []
    for start, cuts in _segments(offsets):
        text = data[start:start + cuts[-1]]
        if len(text) < WIDTH:
            continue
        sums = prefix_sums(text)
        at = np.arange(len(text) - KEY + 1)
        low = span_hashes(sums, at, at + KEY) & ~_PLACE | at.astype(np.uint64)
        size, spans = 1, WIDTH - KEY + 1
        while 2 * size <= spans:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        if size < spans:
            low = np.minimum(low[:size - spans], low[spans - size:])
        anchor = (low & _PLACE).astype(np.int64)
        inside = np.zeros(len(anchor) + 1, np.int32)          # windows within one text
        whole = np.diff(cuts) >= WIDTH
        np.add.at(inside, cuts[:-1][whole], 1)
        np.add.at(inside, cuts[1:][whole] - WIDTH + 1, -1)
        inside = np.cumsum(inside[:-1]) > 0
        new = np.ones(len(anchor) + 1, bool)
        new[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        text_start = cuts[:-1][whole]
        new[text_start] = True
        edges = np.flatnonzero(new)
        first, last = edges[:-1], edges[1:] - 1
        first, last = first[inside[first]], last[inside[first]]
        place = anchor[first]
        out.append((span_hashes(sums, place, place + KEY),
                    mix(span_hashes(sums, first, last + WIDTH) ^ (place - first).astype(np.uint64)), first + start, last + start))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _stretch(key: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """One number for a suffix and the stretch around it, ordered by the suffix."""
    return key << np.uint64(32) | whole >> np.uint64(32)


def _packed(owner: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """One row per owner with the columns' values as bytes."""
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    cuts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else []
    ends = np.append(cuts[1:], len(owner)) if len(owner) else []
    columns = [c[order] for c in columns]
    return [(int(owner[a]), *[c[a:b].tobytes() for c in columns]) for a, b in zip(cuts, ends, strict=True)]


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64()] + [pa.binary()] * (len(names) - 1)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _of_doc(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """One key for a document and something in it."""
    return mix(keys ^ mix(docs.astype(np.uint64)))


def _is_in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Cut every repeated passage but its first occurrence from whole texts.

    Texts are taken as UTF-8 bytes, null as none, and matches never cross
    documents; they are judged on the input, not on what is left.  Rows with one id
    do not count as earlier than each other; rows without an id come after all
    others.  Returns ``id_col, n_bytes, n_removed, n_spans,
    kept_sha256``, with ``with_text`` also the bytes ``kept``.  Texts shorter than
    a window stay whole.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, int(total // BLOCK_BYTES)) | 1
    texts = rows.withColumn("block", F.pmod("id", F.lit(blocks)))

    def file_runs(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            key, whole, first, _ = window_runs(data, offsets)
            ids = batch.column(0).to_numpy()[np.searchsorted(offsets, first, side="right") - 1]
            owner = (key >> np.uint64(32)) % np.uint64(blocks)
            yield _table(_packed(owner, _stretch(key, whole), ids), ["owner", "runs", "ids"])

    def compare_runs(part):
        whole, ids = _joined(part["runs"], np.uint64), _joined(part["ids"], np.int64)
        key = whole >> np.uint64(32)
        covered = seen_before(whole, ids)
        # the first holders of different stretches around the same suffix may match in part
        left = np.flatnonzero(~covered)
        order = left[np.argsort(whole[left], kind="stable")]
        new = np.append(True, whole[order][1:] != whole[order][:-1])
        group = np.cumsum(np.append(True, key[order][1:] != key[order][:-1])) - 1
        several = np.bincount(group, new)[group] > 1 if len(order) else np.zeros(0, bool)
        chosen = np.concatenate([np.flatnonzero(covered), order[several]])
        kind = np.arange(len(chosen)) >= covered.sum()
        marks = _of_doc(whole[chosen], ids[chosen])
        out = [(b, m, np.zeros(0, np.uint64).tobytes()) for b, m in _packed(ids[chosen][~kind] % blocks, marks[~kind])]
        out += [(b, np.zeros(0, np.uint64).tobytes(), m) for b, m in _packed(ids[chosen][kind] % blocks, marks[kind])]
        return pa.Table.from_batches([_table(out, ["block", "covered", "partial"])])

    runs = (rows.mapInArrow(file_runs, "owner long, runs binary, ids binary")
            .groupBy("owner").applyInArrow(compare_runs, "block long, covered binary, partial binary"))
    runs = materialize(runs)

    def file_windows(left, right):
        partial = _joined(right["partial"], np.uint64)
        out = []
        if len(partial) and left.num_rows:
            data, offsets = text_bytes(left["text"].combine_chunks())
            ids = left["id"].to_numpy()
            key, whole, first, last = window_runs(data, offsets)
            whole = _stretch(key, whole)
            doc = ids[np.searchsorted(offsets, first, side="right") - 1]
            chosen = _is_in(_of_doc(whole, doc), partial)
            sizes = (last - first + 1)[chosen]
            keys = _window_keys(data, offsets, ragged(first[chosen], sizes))
            out = _packed((keys >> np.uint64(32)) % np.uint64(blocks), keys, np.repeat(doc[chosen], sizes))
        return pa.Table.from_batches([_table(out, ["owner", "keys", "ids"])])

    def compare_windows(part):
        keys, ids = _joined(part["keys"], np.uint64), _joined(part["ids"], np.int64)
        covered = seen_before(keys, ids)
        out = _packed(ids[covered] % blocks, _of_doc(keys[covered], ids[covered]))
        return pa.Table.from_batches([_table([(b, m) for b, m in out], ["block", "windows"])])

    by_block = texts.groupBy("block")
    windows = (by_block.cogroup(runs.select("block", "partial").groupBy("block"))
               .applyInArrow(file_windows, "owner long, keys binary, ids binary")
               .groupBy("owner").applyInArrow(compare_windows, "block long, windows binary"))
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else "")

    def cut(left, right):
        covered, partial, single = (_joined(right[c], np.uint64) for c in ("covered", "partial", "windows"))
        data, offsets = text_bytes(left["text"].combine_chunks()) if left.num_rows else text_bytes(pa.array([], pa.string()))
        ids = left["id"].to_numpy()
        change = np.zeros(len(data) + 1, np.int32)
        if len(covered) or len(single):
            key, whole, first, last = window_runs(data, offsets)
            whole = _stretch(key, whole)
            doc = ids[np.searchsorted(offsets, first, side="right") - 1]
            marks = _of_doc(whole, doc)
            gone = _is_in(marks, covered)
            np.add.at(change, first[gone], 1)
            np.add.at(change, last[gone] + WIDTH, -1)
            some = _is_in(marks, partial)
            sizes = (last - first + 1)[some]
            at = ragged(first[some], sizes)
            at = at[_is_in(_of_doc(_window_keys(data, offsets, at), np.repeat(doc[some], sizes)), single)]
            np.add.at(change, at, 1)
            np.add.at(change, at + WIDTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        starts[inner] = gone[inner]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, starts))
        kept = data[~gone]
        ends = offsets - np.concatenate([[0], np.cumsum(gone)])[offsets]
        parts = [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        columns = [pa.array(ids), pa.array(np.diff(offsets)), pa.array(removed.astype(np.int64)), pa.array(spans.astype(np.int64)),
                   pa.array([hashlib.sha256(p).hexdigest() for p in parts], pa.string())]
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        if with_text:
            columns, names = [*columns, pa.array(parts, pa.binary())], [*names, "kept"]
        return pa.Table.from_arrays(columns, names=names)

    none = F.lit(b"")
    answers = (runs.withColumn("windows", none)
               .unionByName(windows.select("block", none.alias("covered"), none.alias("partial"), "windows")))
    out = by_block.cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
    return out.withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_col)


def _window_keys(data: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of the windows at ``places``, which rise."""
    out = np.zeros(len(places), np.uint64)
    for a in range(0, len(data), CHUNK_BYTES):
        i, j = np.searchsorted(places, [a, a + CHUNK_BYTES])
        if i < j:
            sums = prefix_sums(data[a:a + CHUNK_BYTES + WIDTH])
            out[i:j] = span_hashes(sums, places[i:j] - a, places[i:j] - a + WIDTH)
    return out
