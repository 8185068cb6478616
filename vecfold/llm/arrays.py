"""NumPy helpers for work on whole batches of text inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row offsets in them; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def row_chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows into runs of about ``most`` bytes; a longer row is a run of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = 1 << (n - 1).bit_length()
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def tidy(task: Callable) -> Callable:
    """Make a task over Arrow batches give back its memory when it ends.

    Python workers outlive their tasks.  What the C library keeps of freed arrays
    would otherwise add up over the stages of a job, next to the executor's heap.
    """
    @wraps(task)
    def run(batches):
        try:
            yield from task(batches)
        finally:
            _powers.clear()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # absent outside glibc
            if trim:
                trim(0)
    return run


def prefix_sums(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Running polynomial sums of ``data``, from which :func:`span_hashes` hashes any span."""
    up, _ = _power_tables(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``starts:ends``; equal spans have equal hashes."""
    _, down = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class HashTable:
    """Open-addressing table from 64-bit keys to row numbers, for whole arrays of keys."""

    def __init__(self, slots: int = 1 << 16):
        self.keys = np.zeros(slots, np.uint64)
        self.rows = np.full(slots, -1, np.int64)
        self.size = 0

    def _home(self, keys):
        return (mix(keys) & np.uint64(len(self.keys) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        slot = self._home(keys)
        out = self.rows[slot]
        left = np.flatnonzero((out >= 0) & (self.keys[slot] != keys))
        while len(left):
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
            out[left] = self.rows[slot[left]]
            left = left[(out[left] >= 0) & (self.keys[slot[left]] != keys[left])]
        return out

    def add(self, keys: np.ndarray, rows: np.ndarray) -> None:
        """Insert distinct keys that are not in the table yet."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            old = self.rows >= 0
            keys, rows = np.concatenate([self.keys[old], keys]), np.concatenate([self.rows[old], rows])
            slots = len(self.keys)
            while 2 * len(keys) > slots:
                slots *= 2
            self.__init__(slots)
        self.size += len(keys)
        slot = self._home(keys)
        left = np.arange(len(keys))
        while len(left):
            free = left[self.rows[slot[left]] < 0]
            self.rows[slot[free]] = rows[free]          # of several keys for one slot, the last stays
            self.keys[slot[free]] = keys[free]
            left = left[(self.rows[slot[left]] != rows[left]) | (self.keys[slot[left]] != keys[left])]
            slot[left] = (slot[left] + 1) & (len(self.keys) - 1)
