"""Grouping the spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  A word much rarer than the most frequent of its near words is taken
for a variant of it, and variants of variants lead to a common root.

To find near words without comparing all pairs, every word is cut into quarters.
One edit touches one quarter only, so two near words agree on the other three:
words are grouped by what is left without each quarter in turn.  A group's words
are scanned in sorted order.  The rows of the edit matrix, one for each character
and only three cells wide, are kept as far as the next word shares its prefix
with the one before, and once a prefix is more than one edit away, all words that
start with it are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

PARTS = 4
LEAST_LENGTH, LEAST_COUNT = 7, 2
RARER = 10            # a variant's near word is at least so many times as frequent


def long_runs(text: Column, least_length: int = LEAST_LENGTH) -> Column:
    """All runs of Latin letters in ``text`` with at least ``least_length`` characters."""
    return F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """``word`` with A to Z in lower case and all other characters as they are."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, capitals, capitals.lower()))


def near_in_sorted(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs of ``words``, sorted and distinct, that are one edit apart."""
    shared = [0] + [len(commonprefix(pair)) for pair in zip(words, words[1:], strict=False)]
    for at, word in enumerate(words):
        size, end = len(word), at + 1
        # cells of a row: edits from a prefix to one character less of the word, as many, one more
        rows, kept = [(2, 0, 1)], 0
        while end < len(words):
            other = words[end]
            del rows[kept + 1:]
            for depth in range(kept, len(other)):
                less, same, more = rows[depth]
                letter = other[depth]
                a = min(less + (not 0 < depth <= size or letter != word[depth - 1]), same + 1)
                b = min(same + (depth >= size or letter != word[depth]), more + 1, a + 1)
                c = min(more + (depth + 1 >= size or letter != word[depth + 1]), b + 1)
                rows.append((a, b, c))
                if min(a, b, c) > 1:
                    break
            reached = len(rows) - 1
            if reached == len(other) and abs(size - reached) <= 1 and rows[-1][size - reached + 1] == 1:
                yield at, end
            # words that share all of a prefix too far away need no look
            dead, kept = min(rows[-1]) > 1, reached
            end += 1
            while end < len(words):
                kept = min(kept, shared[end])
                if not dead or kept < reached:
                    break
                end += 1


def _pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within each key of ``rows``, sorted by key and word; each pair in both directions."""
    keys, words, counts = rows["key"].to_numpy(), rows["word"].tolist(), rows["n"].to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    left, right = [], []
    for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
        size, part = int(rows["size"].iloc[start]), int(rows["part"].iloc[start])
        for a, b in near_in_sorted(words[start:end]):
            one, other = words[start + a], words[start + b]
            # a pair can agree outside several parts: it counts in that of its first difference
            first = len(commonprefix((one, other)))
            if min(len(one), len(other)) == size and part == max(p for p in range(PARTS) if p * size // PARTS <= first):
                left.append(start + a)
                right.append(start + b)
    a, b = np.array(left + right, int), np.array(right + left, int)
    names = np.array(words, object)
    return pd.DataFrame({"word": names[a], "n": counts[a], "near": names[b], "near_n": counts[b]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words one edit apart: ``word, n, near, near_n``, in both directions."""
    length = F.length("word")
    cuts = []
    for extra in (0, 1):         # as the shorter or equal word of a pair, and as the longer one
        size = length - extra
        for part in range(PARTS):
            start, end = (F.floor(size * p / PARTS) for p in (part, part + 1))
            rest = F.struct(size.alias("size"), F.lit(part).alias("part"), F.substring("word", F.lit(1), start.cast("int")).alias("head"),
                            F.substring("word", (end + extra + 1).cast("int"), length).alias("tail"))
            cuts.append(F.struct(size.alias("size"), F.lit(part).alias("part"), F.xxhash64(rest).alias("key")))
    keyed = vocabulary.select("word", "n", F.inline(F.array(*cuts)))

    def scan(batches):
        left = None
        for rows in batches:
            rows = rows if left is None else pd.concat([left, rows], ignore_index=True)
            if len(rows):
                open_key = rows["key"] == rows["key"].iloc[-1]      # its group may go on in the next batch
                left = rows[open_key]
                yield _pairs(rows[~open_key])
        if left is not None:
            yield _pairs(left)

    return (keyed.repartition("key").sortWithinPartitions("key", "size", "part", "word")
            .mapInPandas(scan, "word string, n long, near string, near_n long"))


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, rarer: float = RARER,
                      word_col: str = "word") -> DataFrame:
    """Group the words of a table that has one row for each occurrence.

    Words of at least ``least_length`` characters and ``least_count`` occurrences
    make the vocabulary.  Returns one row for each: ``word, form, root, n, n_near,
    form_n``.  ``form`` is the most frequent near word (of equally frequent ones
    the first in code-point order) if it occurs at least ``rarer`` times as often,
    else null; ``root`` is where following the forms ends, or the word itself.

    Null and empty words are ignored, as are other columns; an empty table gives
    an empty result.
    """
    if rarer <= 1:
        raise ValueError("rarer must exceed 1, or forms could lead in a circle")
    vocabulary = materialize(words.select(F.col(word_col).alias("word")).where(F.length("word") >= least_length)
                             .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near")))
    found = (near_words(vocabulary).unionByName(alone).groupBy("word")
             .agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best")))
    is_form = -F.col("best.order") >= rarer * F.col("n")
    found = materialize(found.select("word", "n", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                                     F.when(is_form, -F.col("best.order")).alias("form_n")))
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where following ``form`` from each ``word`` ends; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(ahead, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots
