"""Byte-pair encoding with a tokenization automaton.

The automaton reads tokens and accepts exactly the token sequences that
byte-pair encoding produces.  It starts with one state per byte, each followed by
any byte.  Every merge (u, v) -> c, taken in order, adds one gadget: the arc from
u to v goes, c gets the arcs that lead into u and those that leave v.  Only the
gadgets are stored (the arc removed and the two tokens inherited from), so the
table has a few entries per merge; an arc exists if no gadget on its line of
inheritance removed it before the next one was built.

For a word, each of its prefixes has exactly one accepted sequence.  Encoding
goes through the word once, looks up the tokens starting at each place and
follows the arcs that exist.  Decoding emits the bytes that label the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrays import HashTable, prefix_sums, ragged, row_chunks, span_hashes, text_bytes, tidy

LETTER, NUMBER, SPACE, OTHER = range(4)
NEVER = 1 << 40
CACHED_WORDS = 1_500_000     # words whose tokens a task remembers before it starts afresh
ENCODED_BYTES = 500_000      # text encoded at once; the arrays for new words are many times as large
LONG_WORD = 256              # bytes from which a word is encoded on its own


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Automaton:
    """Arcs between tokens, compiled from a vocabulary and its ordered merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        symbols = byte_symbols()
        self.special = special
        words = {i: bytes(symbols[ch] for ch in word) for word, i in vocabulary.items() if word not in special}
        words |= {i: word.encode() for word, i in special.items()}
        n = max(words) + 1
        self.lengths = np.array([len(words.get(i, b"")) for i in range(n)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.labels = np.frombuffer(b"".join(words.get(i, b"") for i in range(n)), np.uint8)
        # one gadget per merge: when it was built, and the tokens it inherits arcs from
        self.built = np.full(n, -1, np.int64)
        self.enters = np.arange(n)
        self.leaves = np.arange(n)
        removed = {}
        for rank, (u, v) in enumerate(merges):
            u, v, c = vocabulary[u], vocabulary[v], vocabulary[u + v]
            removed.setdefault((u, v), rank)
            if self.built[c] < 0:
                self.built[c], self.enters[c], self.leaves[c] = rank, u, v
        pairs = np.array(list(removed), np.uint64).reshape(-1, 2)
        self.removed = HashTable(1 << 18)
        self.removed.add(pairs[:, 0] << np.uint64(32) | pairs[:, 1], np.array(list(removed.values()), np.int64))
        self._spell({words[i]: i for i in words if i not in special.values()})

    def _spell(self, tokens: dict[bytes, int]) -> None:
        """Letter tree over the tokens' bytes: finds all tokens starting at a place.

        A step is a node times 256 plus a byte.  One bit marks each step that exists, and
        the number of those before it is where the node that it leads to stands.
        """
        inner = {word[:i] for word in tokens for i in range(len(word))}
        nodes = {word: i for i, word in enumerate([b"", *sorted(inner - {b""}), *sorted(tokens.keys() - inner)])}
        self.inner = len(inner)                              # the nodes that have steps to others
        steps = np.array([nodes[word[:-1]] * 256 + word[-1] for word in nodes if word], np.int64)
        order = np.argsort(steps)
        self.marks = np.zeros(self.inner * 4, np.uint64)
        np.bitwise_or.at(self.marks, steps >> 6, np.uint64(1) << (steps & 63).astype(np.uint64))
        marked = np.bitwise_count(self.marks)
        self.before = (np.cumsum(marked) - marked).astype(np.int32)
        self.reached = np.append(order + 1, -1).astype(np.int32)      # node 0 is reached by no step
        self.token_at = np.array([tokens.get(word, -1) for word in nodes], np.int32)

    def _step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The nodes that ``byte`` leads to from ``node``, or -1."""
        at = node * 4 + (byte >> 6)
        marks, bit = self.marks[at], np.uint64(1) << (byte & 63).astype(np.uint64)
        reached = self.reached[self.before[at] + np.bitwise_count(marks & (bit - np.uint64(1)))]
        return np.where(marks & bit, reached, np.int32(-1))

    def has_arc(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """True where token ``v`` may follow token ``u`` (-1: start of the word)."""
        out = np.ones(len(u), bool)
        left = np.flatnonzero(u >= 0)
        u, v = u[left], v[left]
        until = np.full(len(left), NEVER)       # the arc must not be removed before this merge
        while len(left):
            when = self.removed.find(u.astype(np.uint64) << np.uint64(32) | v.astype(np.uint64))
            gone = (when >= 0) & (when < until)
            out[left[gone]] = False
            built_u, built_v = self.built[u], self.built[v]
            more = ~gone & (np.maximum(built_u, built_v) >= 0)
            left, u, v, built_u, built_v = (a[more] for a in (left, u, v, built_u, built_v))
            # a merge takes the leftmost of overlapping pairs, so a right neighbour built by
            # the very merge that would remove the arc comes too late
            until = np.maximum(built_u, built_v) + (built_v > built_u)
            u, v = np.where(built_u >= built_v, self.leaves[u], u), np.where(built_v >= built_u, self.enters[v], v)
        return out

    def _single_arcs(self) -> Callable[[int, int], bool]:
        """:meth:`has_arc` for one pair of tokens at a time."""
        used = self.removed.rows >= 0
        removed = dict(zip(self.removed.keys[used].tolist(), self.removed.rows[used].tolist(), strict=True))
        built, enters, leaves = self.built.tolist(), self.enters.tolist(), self.leaves.tolist()

        def has_arc(u, v):
            until = NEVER
            while True:
                if removed.get(u << 32 | v, until) < until:
                    return False
                built_u, built_v = built[u], built[v]
                if built_u < 0 and built_v < 0:
                    return True
                until = max(built_u, built_v) + (built_v > built_u)
                u, v = leaves[u] if built_u >= built_v else u, enters[v] if built_v >= built_u else v
        return has_arc

    def encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words (``data`` cut at ``offsets``) and the number of each word's."""
        sizes = np.diff(offsets)
        long = np.flatnonzero(sizes >= LONG_WORD)
        if not len(long):
            return self._encode_short(data, offsets)
        # short words go side by side, one byte of each at a time; long ones one after another
        sizes[long] = 0
        ids, counts = self._encode_short(data[ragged(offsets[:-1], sizes)], np.concatenate([[0], np.cumsum(sizes)]))
        has_arc = self._single_arcs()
        alone = [self.encode_long(data[offsets[i]:offsets[i + 1]].tobytes(), has_arc) for i in long]
        places = np.repeat(np.cumsum(counts)[long], [len(x) for x in alone])
        counts[long] = [len(x) for x in alone]
        return np.insert(ids, places, np.concatenate(alone)), counts

    def encode_long(self, word: bytes, has_arc: Callable[[int, int], bool]) -> np.ndarray:
        """Tokens of one word, in time proportional to its length."""
        marks, before_mark, reached = self.marks.data, self.before.data, self.reached.data
        token_at, lengths, inner = self.token_at.data, self.lengths.data, self.inner
        state = [-1] * (len(word) + 1)          # last token of the accepted sequence that ends at each byte
        for at in range(len(word)):
            before, node, end = state[at], 0, at
            while 0 <= node < inner and end < len(word):
                step, bit = node * 4 + (word[end] >> 6), 1 << (word[end] & 63)
                some = marks[step]
                node = reached[before_mark[step] + (some & (bit - 1)).bit_count()] if some & bit else -1
                end += 1
                token = token_at[node] if node >= 0 else -1
                if token >= 0 and (before < 0 or has_arc(before, token)):
                    state[end] = token
        out, at = [], len(word)
        while at:
            if state[at] < 0:
                raise ValueError("the vocabulary cannot spell every byte")
            out.append(state[at])
            at -= lengths[state[at]]
        return np.array(out[::-1], np.int32)

    def _encode_short(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(offsets)
        n_words = len(sizes)
        word = np.repeat(np.arange(n_words, dtype=np.int32), sizes)
        word_end = np.repeat(offsets[1:].astype(np.int32), sizes)
        # all tokens that start anywhere
        place, node, found = np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.int32), []
        depth = 0
        while len(place):
            node = self._step(node, data[place + depth])
            depth += 1
            token = self.token_at[node]
            hit = np.flatnonzero((node >= 0) & (token >= 0))
            found.append((place[hit], np.full(len(hit), depth, np.int32), token[hit]))
            more = np.flatnonzero((node >= 0) & (node < self.inner) & (place + depth < word_end[place]))
            place, node = place[more], node[more]
        start, size, token = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.zeros(0, int)] * 3
        within = start - offsets[word[start]]
        order = np.argsort(within.astype(np.uint16) if within.max(initial=0) < 1 << 16 else within, kind="stable")
        start, size, token = start[order] + word[start[order]], size[order], token[order]
        bounds = np.searchsorted(within[order], np.arange(int(sizes.max(initial=0)) + 1))
        # state[i + word]: last token of the one accepted sequence that ends before byte i
        state = np.full(len(data) + n_words, -2, np.int64)
        state[offsets[:-1] + np.arange(n_words)] = -1
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            reached = state[start[a:b]]
            arcs = np.flatnonzero(reached > -2)
            arcs = arcs[self.has_arc(reached[arcs], token[a:b][arcs])]
            state[start[a:b][arcs] + size[a:b][arcs]] = token[a:b][arcs]
        # follow the sequences back from the words' ends
        counts = np.zeros(n_words, np.int64)
        at, live, back = offsets[1:] + np.arange(n_words), np.flatnonzero(sizes > 0), []
        at = at[live]
        while len(live):
            last = state[at]
            if len(last) and last.min() < 0:
                raise ValueError("the vocabulary cannot spell every byte")
            back.append((live, last))
            counts[live] += 1
            at = at - self.lengths[last]
            more = state[at] >= 0
            at, live = at[more], live[more]
        ids = np.zeros(int(counts.sum()), np.int32)
        ends = np.cumsum(counts)
        for i, (words, last) in enumerate(back):
            ids[ends[words] - 1 - i] = last
        return ids, counts

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that label the arcs of ``ids``."""
        return self.labels[ragged(self.starts[ids], self.lengths[ids])]


@lru_cache(maxsize=2)
def load_automaton(path: str) -> Automaton:
    """Compile the automaton of a tokenizer file in JSON form with byte-level merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return Automaton(spec["model"]["vocab"] | special, merges, special)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every Unicode character: letter, number, white space or other."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for c in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            kinds[c] = LETTER if kind == "L" else NUMBER
        elif kind == "Z" or c in (9, 10, 11, 12, 13, 0x85):
            kinds[c] = SPACE
    return kinds


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of each byte's character."""
    table = character_classes()
    kinds = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> size)
        for i in range(1, 4):
            has = size > i
            code[has] = code[has] << 6 | data[lead[has] + i] & 0x3F
        kind = table[code]
        kinds[lead] = kind
        for i in range(1, 4):
            has = size > i
            kinds[lead[has] + i] = kind[has]
    return kinds


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: runs of one class with the space before them, contractions apart."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kinds = byte_classes(data)
    cut = np.ones(n + 1, bool)
    cut[1:n] = kinds[1:] != kinds[:-1]
    text_start = np.zeros(n + 1, bool)
    text_start[offsets] = True
    cut |= text_start
    runs = np.flatnonzero(cut)
    starts, ends, kind = runs[:-1], runs[1:], kinds[runs[:-1]]
    inner = ~text_start[ends]                               # another run of the same text follows
    # the last character of a run of white space: a plain space joins the next word
    blank = (kind == SPACE) & inner
    tail = ends[blank] - 1
    for _ in range(3):
        tail = tail - ((data[tail] & 0xC0) == 0x80)
    cut[tail] = True
    cut[ends[blank]] = data[tail] != 32
    # an apostrophe standing alone starts a contraction
    quote = starts[(ends - starts == 1) & (kind == OTHER) & inner]
    quote = quote[(data[quote] == 39) & cut[quote]]
    quote = quote[kinds[quote + 1] == LETTER]
    if len(quote):
        one = data[quote + 1]
        two = data[np.minimum(quote + 2, n - 1)]
        same = (quote + 2 < n) & ~text_start[np.minimum(quote + 2, n)]
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = same & np.any([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
        cut[quote[single | double] + 1] = False
        cut[quote[single] + 2] = True
        cut[quote[double] + 3] = True
    return np.flatnonzero(cut[:n])


class Encoder:
    """Encodes batches of whole texts and remembers the tokens of words it has seen."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self._forget()

    def _forget(self) -> None:
        self.table, self.words = HashTable(1 << 20), 0
        # of each word known: its tokens and its bytes, one after another, and where they begin
        self.tokens, self.begin, self.count = np.zeros(1 << 20, np.int32), np.zeros(1 << 20, np.int64), np.zeros(1 << 20, np.int32)
        self.bytes, self.spelled, self.size = np.zeros(1 << 22, np.uint8), np.zeros(1 << 20, np.int64), np.zeros(1 << 20, np.int32)
        self.used = self.written = 0

    def _append(self, name: str, at: int, values: np.ndarray) -> None:
        """Write ``values`` into a growing array from place ``at`` on."""
        old = getattr(self, name)
        if at + len(values) > len(old):
            new = np.zeros(max(2 * len(old), at + len(values)), old.dtype)
            new[:at] = old[:at]
            setattr(self, name, new)
        getattr(self, name)[at:at + len(values)] = values

    def _learn(self, data, starts, ends) -> np.ndarray:
        """Encode words and remember them; returns their rows."""
        sizes = ends - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        spelled = data[ragged(starts, sizes)]
        ids, counts = self.automaton.encode_words(spelled, offsets)
        for name, at, values in (("tokens", self.used, ids), ("bytes", self.written, spelled), ("count", self.words, counts),
                                 ("size", self.words, sizes), ("begin", self.words, self.used + np.cumsum(counts) - counts),
                                 ("spelled", self.words, self.written + offsets[:-1])):
            self._append(name, at, values)
        rows = np.arange(self.words, self.words + len(sizes))
        self.words, self.used, self.written = self.words + len(sizes), self.used + len(ids), self.written + len(spelled)
        return rows

    def _plain(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(prefix_sums(data), starts, ends)
        if self.words > CACHED_WORDS:
            self._forget()
        rows = self.table.find(hashes)
        new = rows < 0
        if new.any():
            fresh, first = np.unique(hashes[new], return_index=True)
            self.table.add(fresh, self._learn(data, starts[new][first], ends[new][first]))
            rows[new] = self.table.find(hashes[new])
        # a hash only finds a word; its bytes decide whether it is the same one
        other = self.size[rows] != ends - starts
        same = np.flatnonzero(~other)
        sizes = (ends - starts)[same]
        differs = self.bytes[ragged(self.spelled[rows[same]], sizes)] != (data if len(same) == len(rows) else data[ragged(starts[same], sizes)])
        if differs.any():
            other[same[np.searchsorted(np.cumsum(sizes), np.flatnonzero(differs), side="right")]] = True
        if other.any():
            rows[other] = self._learn(data, starts[other], ends[other])
        counts = self.count[rows]
        ids = self.tokens[ragged(self.begin[rows], counts)]
        per_text = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return ids, per_text

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens of whole texts and their offsets, for successive runs of rows."""
        data, offsets = text_bytes(column)
        for a, b in row_chunks(offsets, ENCODED_BYTES):
            part, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            yield self._with_special(part, cuts)

    def _with_special(self, data, offsets):
        """Special tokens' names in a text are tokens of their own, as tokenizers have it."""
        raw = data.tobytes()
        marks = []
        for name, token in self.automaton.special.items():
            at = raw.find(name.encode())
            while at >= 0:
                text = np.searchsorted(offsets, at, side="right")
                if at + len(name.encode()) <= offsets[text]:
                    marks.append((at, len(name.encode()), token))
                at = raw.find(name.encode(), at + len(name.encode()))
        if not marks:
            return self._plain(data, offsets)
        marks.sort()
        keep = np.ones(len(data), bool)
        for at, size, _ in marks:
            keep[at:at + size] = False
        moved = np.concatenate([[0], np.cumsum(keep)])
        at = np.array([m[0] for m in marks])
        cuts = np.concatenate([offsets, at])
        order = np.argsort(cuts, kind="stable")
        ids, ends = self._plain(data[keep], moved[cuts[order]])
        token_at = np.empty(len(cuts), np.int64)
        token_at[order] = ends
        ids = np.insert(ids, token_at[len(offsets):], [m[2] for m in marks])
        return ids, token_at[:len(offsets)] + np.searchsorted(at, offsets)


def with_encoder(spark: SparkSession, path: str, task: Callable) -> Callable:
    """``task(encoder, batches)`` as a task over Arrow batches; the encoder's tables go when it ends.

    The automaton is compiled once and sent to the executors, as compiling takes
    several times the memory of the finished tables.
    """
    automaton = spark.sparkContext.broadcast(load_automaton(path))

    def run(batches):
        yield from task(Encoder(automaton.value), batches)
    return tidy(run)


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode it again and digest both.

    Returns ``id_col, n_tokens, ids_sha256, decoded_sha256``; with ``with_ids``
    also ``ids`` and the ``decoded`` text.  The digests are of the ids as
    little-endian unsigned 32-bit integers and of the decoded UTF-8 text.  Null
    and empty texts have no tokens; words of any length are encoded whole.  Ids and other columns are not interpreted.
    """
    path = tokenizer or default_tokenizer()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        schema += ", ids array<int>, decoded string"

    def run(enc, batches):
        for batch in batches:
            out = []
            for ids, ends in enc.encode(batch.column(1)):
                text = enc.automaton.decode(ids)
                edges = np.concatenate([[0], np.cumsum(enc.automaton.lengths[ids])])[ends]
                ids = ids.astype("<u4")
                for a, b, c, d in zip(ends[:-1], ends[1:], edges[:-1], edges[1:], strict=True):
                    out.append((b - a, hashlib.sha256(ids[a:b]).hexdigest(), hashlib.sha256(text[c:d]).hexdigest(),
                                *([ids[a:b].astype(np.int32), text[c:d].tobytes().decode()] if with_ids else [])))
            columns = [list(x) for x in zip(*out, strict=True)] or [[] for _ in schema.split(",")[1:]]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, k) for x, k in zip(columns, kinds, strict=False)]],
                names=[x.split()[0] for x in schema.split(", ")])

    return rows.mapInArrow(with_encoder(docs.sparkSession, path, run), schema).withColumnRenamed("id", id_col)
