"""Language identification with interpolated Kneser-Ney character models.

One model per language gives each letter of a word its probability after the
letters before it.  Counts of long contexts are discounted and the rest of the
probability comes from the next shorter context, weighted there by how many
different letters precede it.  Every order is stored as a sorted array of
64-bit context hashes beside its probabilities.  A text gets the language with the
lowest cross-entropy per letter; a text that even the best model finds far less
likely than the texts it was calibrated on is rejected.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import mix, prefix_sums, ragged, row_chunks, span_hashes, text_bytes, tidy

ORDER = 4                    # letters in the longest sequence counted
DISCOUNT = 0.75
UNKNOWN = "und"
TRAINING_TEXTS = 1_500       # about so many texts of each language fit its model, chosen by a hash of the id
CALIBRATION_TEXTS = 500      # and so many more set its rejection limit
SLACK = 1.0                  # nats per letter beyond the calibrated spread before a text is rejected
ALPHABET = 1_000              # letters that may turn up without having been counted
_EDGE = 32                   # stands for the letters before and after a word


def _letters(words: pa.Array) -> pa.Array:
    """Words in lower case without anything but letters."""
    return pc.utf8_lower(pc.replace_substring_regex(words, r"[^\p{L}]+", ""))


def _sequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running hash sums over all words, the places of all predicted letters and their words."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    code = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    begin = np.cumsum(sizes + ORDER) - (sizes + ORDER)
    out = np.full(int((sizes + ORDER).sum()), _EDGE, np.uint32)
    out[ragged(begin + ORDER - 1, sizes)] = code
    place = ragged(begin + ORDER - 1, sizes + 1)
    distinct, low = np.unique(out, return_inverse=True)
    return prefix_sums(low, mix(distinct + np.uint32(1))), place, np.repeat(np.arange(len(sizes)), sizes + 1)


def _at(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted table and whether they are there."""
    i = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return i, table[i] == keys


def fit_model(words: pa.Array, counts: np.ndarray) -> list[dict[str, np.ndarray]]:
    """One language's model from its distinct words: a table for each order from 1 up.

    ``gram`` is sorted, with the log-probability ``log`` of its last letter and the
    hashes of its ``context`` and ``suffix``; ``contexts`` is sorted, with the
    log-weight ``left`` given to the next shorter context.
    """
    sums, place, word = _sequences(words)
    weight = counts[word].astype(np.float64)
    levels, above = [], None
    for n in range(ORDER, 0, -1):
        gram, first, inverse = np.unique(span_hashes(sums, place + 1 - n, place + 1), return_index=True, return_inverse=True)
        at = place[first]
        if above is None:
            count = np.bincount(inverse, weight)
        else:                                     # in how many longer sequences it ends
            count = np.bincount(np.searchsorted(gram, above), minlength=len(gram)).astype(np.float64)
        above = span_hashes(sums, at + 2 - n, at + 1)
        levels.append({"gram": gram, "count": count, "context": span_hashes(sums, at + 1 - n, at), "suffix": above})
    levels.reverse()
    for n, level in enumerate(levels):
        level["contexts"], index = np.unique(level["context"], return_inverse=True)
        total = np.bincount(index, level["count"])
        left = DISCOUNT * np.bincount(index) / total
        shorter = levels[n - 1]
        below = (np.exp(shorter["log"][np.searchsorted(shorter["gram"], level["suffix"])]) if n
                 else 1.0 / (len(level["gram"]) + ALPHABET))
        level["log"] = np.log((level.pop("count") - DISCOUNT) / total[index] + left[index] * below)
        level["left"] = np.log(left)
    return levels


class LanguageModels:
    """All languages' models, their tables joined so that one search serves every language."""

    def __init__(self, names: list[str], models: list[list[dict[str, np.ndarray]]]):
        self.names = names
        self.typical = self.spread = None      # cross-entropy of the calibration texts and its deviation
        # a letter that no text of the sample had
        self.unseen = np.array([m[0]["left"][0] - np.log(len(m[0]["gram"]) + ALPHABET) for m in models])
        self.orders = []
        for n in range(ORDER if models else 0):
            levels = [m[n] for m in models]
            gram, first = np.unique(np.concatenate([x["gram"] for x in levels]), return_index=True)
            context, suffix = (np.concatenate([x[k] for x in levels])[first] for k in ("context", "suffix"))
            contexts = np.unique(np.concatenate([x["contexts"] for x in levels]))
            left = np.zeros((len(contexts), len(models)))
            for j, x in enumerate(levels):
                left[np.searchsorted(contexts, x["contexts"]), j] = x["left"]
            logs = self.unseen + np.zeros((len(gram), 1)) if n == 0 else (
                left[np.searchsorted(contexts, context)] + self.orders[-1][1][np.searchsorted(self.orders[-1][0], suffix)])
            for j, x in enumerate(levels):
                logs[np.searchsorted(gram, x["gram"]), j] = x["log"]
            self.orders.append((gram, logs, contexts, left))

    def _costs(self, sums: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Nats that each language's model needs for each letter."""
        out = np.zeros((len(place), len(self.names)))
        rest = np.arange(len(place))
        for n in range(ORDER, 0, -1):
            gram, logs, contexts, left = self.orders[n - 1]
            at = place[rest]
            i, hit = _at(gram, span_hashes(sums, at + 1 - n, at + 1))
            out[rest[hit]] -= logs[i[hit]]
            rest, at = rest[~hit], at[~hit]
            if n > 1 and len(rest):
                i, hit = _at(contexts, span_hashes(sums, at + 1 - n, at))
                out[rest[hit]] -= left[i[hit]]
        out[rest] -= self.unseen
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter for each text and language, and the texts' letters."""
        # a few MB of text at a time, as each word takes many times its own size
        parts = [self._score(texts.slice(a, b - a)) for a, b in row_chunks(text_bytes(texts)[1])]
        if not parts:
            return np.zeros((0, len(self.names))), np.zeros(0)
        entropy, letters = zip(*parts, strict=True)
        return np.concatenate(entropy), np.concatenate(letters)

    def _score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.utf8_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        clean = _letters(coded.dictionary)
        sums, place, word = _sequences(clean)
        letters = pc.utf8_length(clean).to_numpy(zero_copy_only=False).astype(np.float64)
        some = letters > 0
        codes = coded.indices.to_numpy()
        per_text = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(np.where(some, x, 0.0)[codes])])[ends])
        n = np.rint(per_text(letters + 1))            # the end of a word is predicted as well
        costs = self._costs(sums, place)
        costs = [per_text(np.bincount(word, costs[:, j], len(clean))) for j in range(len(self.names))]
        return np.stack(costs, axis=1) / np.maximum(n, 1)[:, None], n

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence and acceptance of each text."""
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        entropy, letters = self.score(texts)
        best = entropy.argmin(axis=1)
        gap = entropy - entropy.min(axis=1, keepdims=True)
        confidence = 1 / np.exp(-gap * np.sqrt(letters)[:, None]).sum(axis=1)
        known = letters > 0
        limit = self.typical[best] + SLACK + 6 * self.spread[best] / np.sqrt(np.maximum(letters, 1))
        names = np.where(known, np.array(self.names, object)[best], UNKNOWN)
        return names.tolist(), np.where(known, confidence, 0.0), known & (entropy.min(axis=1) <= limit)


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  texts: int = TRAINING_TEXTS, held: int = CALIBRATION_TEXTS) -> LanguageModels:
    """Fit and calibrate one model per language on a bounded sample.

    Rows without a language or a text are left out.  Spark counts the sample's
    words and fits the languages side by side; only the models come to the driver.
    Without any labelled text the models know no language and accept nothing.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModels([], [])
    draw = F.pmod(F.xxhash64(F.lit("draw"), id_col), F.lit(1_000_000)) / 1_000_000
    share = F.lit(None).cast("double")
    for name, n in sizes.items():
        share = F.when(F.col(lang_col) == name, F.lit((texts + held) / n)).otherwise(share)
    sample = rows.where(draw < share).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), (draw < share * texts / (texts + held)).alias("fits"))
    words = (sample.where("fits").select("lang", F.explode(F.split("text", r"\s+")).alias("word"))
             .groupBy("lang", "word").count())

    def fit(part):
        clean = _letters(part["word"].combine_chunks().cast(pa.string())).dictionary_encode()
        counts = np.bincount(clean.indices.to_numpy(), part["count"].to_numpy())
        some = pc.utf8_length(clean.dictionary).to_numpy(zero_copy_only=False) > 0
        models = [pickle.dumps(fit_model(clean.dictionary.filter(pa.array(some)), counts[some]))] if some.any() else []
        return pa.Table.from_arrays([part["lang"].slice(0, len(models)), pa.array(models, pa.binary())], names=["lang", "model"])

    # one task fits one language; a model takes a few MB
    models = sorted(words.groupBy("lang").applyInArrow(fit, "lang string, model binary").collect())
    names, fitted = [r["lang"] for r in models], [pickle.loads(r["model"]) for r in models]
    out = LanguageModels(names, fitted)
    if not names:
        return out

    def measure(batches):
        for batch in batches:
            entropy, letters = out.score(batch.column(1))
            fits = batch.column(2).to_numpy(zero_copy_only=False)
            index = np.array([out.names.index(x) if x in out.names else -1 for x in batch.column(0).to_pylist()])
            keep = np.flatnonzero((letters > 0) & (index >= 0))
            yield pa.RecordBatch.from_arrays([pa.array(index[keep]), pa.array(entropy[keep, index[keep]]),
                                              pa.array(letters[keep]), pa.array(fits[keep])],
                                             names=["lang", "entropy", "letters", "fits"])

    # a model finds its own texts too likely: they count only where a language has no others
    measured = sample.select("lang", "text", "fits").mapInArrow(tidy(measure), "lang long, entropy double, letters double, fits boolean")
    seen = {r["lang"]: r for r in measured.groupBy("lang", "fits").agg(F.median("entropy").alias("typical"),
                                 F.percentile_approx("entropy", 0.9).alias("high"),
                                 F.avg("letters").alias("letters")).orderBy(F.desc("fits")).collect()}
    out.typical = np.array([seen[i]["typical"] if i in seen else 10.0 for i in range(len(out.names))])
    out.spread = np.array([max(1.0, (seen[i]["high"] - seen[i]["typical"]) * seen[i]["letters"] ** 0.5) if i in seen else 1.0
                           for i in range(len(out.names))])
    return out


def predict_languages(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``id_col, lang_pred, score, accepted``.

    ``score`` is a confidence from 0 to 1.  Texts that are null or hold no letter
    are ``und`` with score 0 and are not accepted.  Nothing but the text is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)      # a few MB for each language

    def run(batches):
        for batch in batches:
            names, score, accepted = shared.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                names=["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(tidy(run), "id long, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id"):
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def keep_known_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text a model accepts, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(shared.value.predict(batch.column(at))[2], pa.bool_()))

    return docs.mapInArrow(tidy(run), docs.schema)
