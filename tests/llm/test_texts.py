"""Text operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import os
import pickle
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import ROW, distinct_contents, distinct_texts, without_personal_data
from vecfold.llm.bpe import default_tokenizer, load_automaton, round_trip
from vecfold.llm.exact import CopyIndex, exact_copies, text_entries
from vecfold.llm.jaccard import components, near_duplicates
from vecfold.llm.language import fit_languages, held_out, keep_known_languages, predict_languages
from vecfold.llm.packing import pack_documents, plan_sequences
from vecfold.llm.queries import document_personal_data
from vecfold.llm.repeats import remove_repeats
from vecfold.llm.sanitize import personal_data_report, sanitize

SCHEMA = "doc_id long, text string, id long, kind string"      # the last two clash with names used inside
ODD = [None, "", " ", "\n\t", "a", "a  b", "a b", "a\tb", "A b", "é" * 60, "x" * 5000, "<|endoftext|> it's  ok",
       "1.2.3.4 +1 (234) 555-0100 a.b@c.de_f@g.h 4111111111111111; 999.1.1.1", "'s ''s don't  \n", "日本語 テスト"]


def frame(spark, texts):
    return spark.createDataFrame([(i * 3 - 5, t, None, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdefgh é") for _ in range(rnd.randint(1, 9))) for _ in range(60)]
    base = [" ".join(rnd.choices(words, k=rnd.randint(1, 90))) for _ in range(25)]
    out = list(ODD)
    for _ in range(150):
        part = rnd.choice(base).split(" ")
        if rnd.random() < 0.5:
            part[rnd.randrange(len(part))] = rnd.choice(words)
        out.append(" ".join(part) + rnd.choice(["", "", " " + rnd.choice(base)]))
    return out


def by_id(df):
    return {r[0]: r.asDict() for r in df.collect()}


def test_exact_copies(spark, texts):
    got = by_id(exact_copies(frame(spark, texts)))
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[ \t-\r]+", " ", t or "")].append(i * 3 - 5)
    for body, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(ids), len(ids), i == min(ids))
            assert got[i]["text_sha256"] == hashlib.sha256(body.encode()).hexdigest()


def test_overfull_buckets_split(spark, tmp_path):
    keys = spark.range(5000).select(F.when(F.col("id") < 4000, F.col("id")).otherwise(F.xxhash64("id")).alias("key"))
    index = CopyIndex(spark, str(tmp_path / "index"), capacity=300)
    index.add(keys.select("key", F.lit(b"").alias("digest"), F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("copies")))
    assert index.entries().count() == 5000
    sizes = sorted(r["keys"] for r in index.directory().collect())
    assert sum(sizes) == 5000 and len(sizes) > 4
    assert sizes[-2] <= 300          # only the keys that share all directory bits stay together


def test_index_grows_by_batches(spark, texts, tmp_path):
    docs = frame(spark, texts)
    whole = CopyIndex(spark, str(tmp_path / "whole"), capacity=20)
    whole.add(text_entries(docs))
    for n in range(3):
        batch = docs.where(F.pmod("doc_id", F.lit(3 * 3)) == n * 3 + 1)      # opened anew for each batch
        last = by_id(exact_copies(batch, index=CopyIndex(spark, str(tmp_path / "grown"), capacity=20)))
    grown = CopyIndex(spark, str(tmp_path / "grown"), capacity=20)
    assert grown.version == 3 and sorted(grown.entries().collect()) == sorted(whole.entries().collect())
    assert all(r["keys"] <= 20 for r in grown.directory().collect())
    assert sum(0.5 ** r["bits"] for r in grown.directory().collect()) == 1      # every key has one bucket
    at_once = by_id(exact_copies(docs))
    assert last and all(row == at_once[i] for i, row in last.items())


def test_tokens_equal_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_tokenizer())
    got = by_id(round_trip(frame(spark, texts), with_ids=True))
    for i, t in enumerate(texts):
        row, ids = got[i * 3 - 5], library.encode(t or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == (t or "")
        assert row["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()


def test_tokenizer_tables_are_small_enough_for_every_task():
    assert len(pickle.dumps(load_automaton(default_tokenizer()))) < 20_000_000


def test_sequences_are_full_and_gapless(spark, texts):
    rows = pack_documents(frame(spark, texts), tokens=64).toPandas().sort_values(["sequence_id", "offset"])
    ends = (rows["offset"] + rows["length"]).groupby(rows["sequence_id"]).shift(fill_value=0)
    assert (rows["offset"] == ends).all() and (rows["offset"] + rows["length"]).max() <= 64
    assert rows["doc_id"].nunique() == len(texts)
    assert rows["sequence_id"].nunique() <= 1.1 * rows["length"].sum() / 64 + 1
    ends = rows.sort_values(["doc_id", "piece"]).groupby("doc_id")
    assert (ends["start"].first() == 0).all()


def test_every_capacity_binds():
    runs = plan_sequences({30: 10, 20: 10, 5: 40}, tokens=64, documents=3, cost=1500)
    held = defaultdict(list)
    for length, first, last, sequence, each, at in runs:
        for n in range(last - first + 1):
            held[sequence + n // each].append((at + n % each * length, length))
    assert sum(len(v) for v in held.values()) == 60
    for pieces in held.values():
        assert len(pieces) <= 3 and sum(n for _, n in pieces) <= 64 and sum(n * n for _, n in pieces) <= 1500


def test_repeated_passages(spark, texts):
    got, seen = by_id(remove_repeats(frame(spark, texts))), {}
    for i, t in enumerate(texts):
        data, doc = (t or "").encode(), i * 3 - 5
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if seen.setdefault(data[s:s + 50], doc) != doc:
                gone[s:s + 50] = b"\1" * 50
        row = got[doc]
        assert (row["n_bytes"], row["n_removed"]) == (len(data), sum(gone))
        assert row["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
        assert row["kept_sha256"] == hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()


def test_similar_texts(spark, texts):
    sets = {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\W_]+", (t or "").lower())
        if words:
            sets[i * 3 - 5] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))}
    got = by_id(near_duplicates(frame(spark, texts)))
    label = {i: i for i in got}
    for a, x in sets.items():
        links = [b for b, y in sets.items() if b != a and len(x & y) >= 0.8 * len(x | y)]
        assert got[a]["n_links"] == len(links)
        for b in links:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {k: new if v == old else v for k, v in label.items()}
    assert {i: r["class_id"] for i, r in got.items()} == label


def test_long_chains_take_few_rounds(spark):
    chain = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.range(5000, 5010).select(F.lit(4999).cast("long").alias("a"), F.col("id").alias("b"))
    labels = defaultdict(set)
    for r in components(chain.union(apart)).collect():
        labels[r["label"]].add(r["node"])
    assert sorted(map(len, labels.values())) == [11, 2001]


def test_revisions_of_a_page_are_one_class(spark):
    words = [f"word{i}" for i in range(460)]
    docs = frame(spark, [" ".join(words[i * 4:i * 4 + 60]) for i in range(100)])      # each shares most runs with the next
    rows = near_duplicates(docs).collect()
    assert {r["class_id"] for r in rows} == {-5}
    assert sorted(r["n_links"] for r in rows) == [1] * 2 + [2] * 98


def test_similar_rows_with_missing_and_repeated_ids(spark):
    # texts made up for the test
    long = " ".join(f"word{i}" for i in range(80))
    rows = [(7, long), (7, long), (3, long + " end"), (None, long), (None, "alone"), (None, "only"), (None, "Only!"), (9, None), (9, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    got = sorted(((r["doc_id"], r["class_id"], r["n_links"]) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(7, 3, 3), (7, 3, 3), (3, 3, 3), (None, 3, 3), (None, None, 0), (None, None, 1), (None, None, 1),
                          (9, 9, 0), (9, 9, 0)], key=str)


def test_personal_data_places(spark):
    text = ODD[12]
    row = personal_data_report(frame(spark, [text, None])).where("doc_id = -5").first()
    found = [s.split(":") for s in row["spans"].split(",")]
    assert [(k, text[int(a):int(b)]) for k, a, b in found] == [
        ("email", "a.b@c.de"), ("email", "_f@g.h"), ("ip", "1.2.3.4"), ("card", "4111111111111111"), ("phone", "+1 (234) 555-0100")]
    assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()


def test_words_that_give_a_person_away_are_hidden(spark):
    rnd = random.Random(2)
    filler = lambda: " ".join(rnd.choices(["river", "stone", "cloud", "seven", "green", "paper", "light"], k=30))
    texts = [f"{filler()} Zebulon writes from zeb@mail.example now {filler()}" for _ in range(12)] + [filler() for _ in range(200)]
    out = [r["text"] for r in sanitize(frame(spark, texts)).orderBy("doc_id").collect()]
    assert all("<email>" in t and "<name>" in t and "Zebulon" not in t for t in out[:12])
    assert out[12:] == texts[12:]


def test_two_contexts_can_give_a_person_away(spark):
    rnd = random.Random(3)
    filler = lambda: " ".join(rnd.choices(["river", "stone", "cloud", "seven", "green", "paper", "light"], k=30))
    texts = [f"{filler()} Zebulon writes from zeb@mail.example now {filler()}" for _ in range(2)]
    texts += [f"{filler()} Once writes from one@mail.example now {filler()}"] + [f"{filler()} writes from now" for _ in range(200)]
    out = [r["text"] for r in sanitize(frame(spark, texts)).orderBy("doc_id").collect()]
    assert all("<name> writes from <email> now" in t for t in out[:2])
    assert "Once writes from <email> now" in out[2] and out[3:] == texts[3:]


def test_names_beside_line_breaks_and_text_ends_are_hidden(spark):
    rnd = random.Random(4)
    filler = lambda: " ".join(rnd.choices(["river", "stone", "cloud", "seven", "green", "paper", "light"], k=30))
    near = ["{},\nZoe Quill\nzq@mail.example", "zoe@mail.example 'Zebulon'", "{} Ann-Mary,(am@mail.example)", "Xi: xi@mail.example {}"]
    want = ["{},\n<name> <name>\n<email>", "<email> '<name>'", "{} <name>,(<email>)", "<name>: <email> {}"]
    # the context of this one begins within its first word
    near.append("{} Wolframite" + " stone" * 9 + " w@mail.example")
    want.append("{} Wolframite" + " stone" * 9 + " <email>")
    rows = [(a.format(f), b.format(f)) for a, b in zip(near, want, strict=True) for f in (filler(), filler())]
    rows[2:4] = [("zoe@mail.example 'Zebulon'" + e, "<email> '<name>'" + e) for e in ("", "\n")]
    texts = [a for a, _ in rows] + [filler() for _ in range(400)]
    out = [r["text"] for r in sanitize(frame(spark, texts)).orderBy("doc_id").collect()]
    assert out == [b for _, b in rows] + texts[len(rows):]


def test_repeated_and_missing_ids_lose_only_copies(spark):
    long = " ".join(f"word{i}" for i in range(80))
    rows = [(1, "same text"), (1, "same text"), (2, "one text"), (2, "other text"), (0, "other  text"), (None, "one text"),
            (None, "write to a@b.example"), (None, None), (5, long), (None, long + " more"), (4, long + " end")]
    docs = spark.createDataFrame([(i, t, n * 7) for n, (i, t) in enumerate(rows)], f"doc_id long, text string, {ROW} long")
    texts = distinct_texts(spark, docs, "").checkpoint()
    assert sorted(r[ROW] // 7 for r in texts.collect()) == [0, 2, 4, 6, 7, 8, 9, 10]
    kept = without_personal_data(spark, distinct_contents(spark, texts, ""), "").collect()
    assert sorted(r[ROW] // 7 for r in kept) == [0, 2, 4, 6, 7, 10]
    assert [r["text"] for r in kept if r[ROW] == 42] == ["write to <email>"]
    packed = pack_documents(spark.createDataFrame(kept, docs.schema)).where("piece = 0").collect()
    assert sorted(str(r["doc_id"]) for r in packed) == ["0", "1", "2", "4", "None", "None"]


def test_languages_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    models = fit_languages(docs.where(~held_out()))
    rows = docs.where(held_out()).join(predict_languages(docs, models), "doc_id")
    known = rows.where("lang_pred != 'und'")
    assert known.where("lang = lang_pred").count() >= 0.98 * known.count()
    assert {zlib.crc32(str(r[0]).encode()) % 4 for r in rows.select("doc_id").collect()} == {2}
    odd = by_id(predict_languages(frame(spark, [None, "", "12 !?", "xqzj" * 50, "東京" * 40]), models))
    assert [odd[i]["lang_pred"] for i in (-5, -2, 1)] == ["und"] * 3 and not any(r["accepted"] for r in odd.values())
    assert keep_known_languages(docs, models).count() >= 0.99 * docs.where("text is not null").count()


def test_rejection_limit_comes_from_texts_the_model_has_not_seen(spark):
    rnd = random.Random(6)
    texts = [" ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20)) for _ in range(80)]
    docs = frame(spark, texts).withColumn("lang", F.lit("xx"))
    models = fit_languages(docs, texts=40, held=40)
    draw = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1_000_000))
    fresh = [r["text"] for r in docs.where(draw >= 500_000).collect()]
    assert 20 < len(fresh) < 60
    assert models.typical[0] == pytest.approx(np.median(models.score(pa.array(fresh))[0]))


@pytest.mark.parametrize("operator", [exact_copies, round_trip, pack_documents, remove_repeats, near_duplicates,
                                      personal_data_report, sanitize])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_are_told_apart_by_their_bytes(spark):
    tokenizers = pytest.importorskip("tokenizers")
    # these two words have the same polynomial hash modulo 2**64, whatever its base
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate({97: 98, 98: 97})
    rnd = random.Random(8)
    long = "".join(rnd.choices("abcdefghij", k=300_000))
    texts = [word, other, f"{word} {other}", long, f"{long} end {long[:400]}", "é" * 700]
    library = tokenizers.Tokenizer.from_file(default_tokenizer())
    rows = by_id(round_trip(frame(spark, texts).coalesce(1), with_ids=True))
    for i, text in enumerate(texts):
        row = rows[i * 3 - 5]
        assert row["decoded"] == text and row["ids"] == library.encode(text, add_special_tokens=False).ids


def test_no_labelled_text_means_no_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "", "en")], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        models = fit_languages(rows)
        assert {r["lang_pred"] for r in predict_languages(docs, models).collect()} == {"und"}
        assert keep_known_languages(docs, models).count() == 0


def test_rows_with_missing_and_repeated_ids(spark, tmp_path):
    # texts and addresses made up for the test
    passage = "the very same passage of more than fifty bytes stands here again"
    rows = [(None, passage), (None, passage), (4, passage), (4, passage), (4, "mail a@b.cd"), (4, "or e@f.gh"), (None, "x@y.zz"), (None, None)]
    docs = spark.createDataFrame([(*r, "p", "q") for r in rows], "doc_id long, text string, places string, row string")
    copies = exact_copies(docs).collect()
    assert len(copies) == len(rows) and sum(r["kept"] for r in copies) == 5
    assert {(r["keep_id"], r["group_size"]) for r in copies if r["group_size"] > 1} == {(4, 4)}
    cut = remove_repeats(docs).collect()
    assert len(cut) == len(rows) and sorted(r["n_removed"] for r in cut if r["doc_id"] is None) == [0, 0, len(passage), len(passage)]
    assert all(r["n_removed"] == 0 for r in cut if r["doc_id"] == 4)
    keyed = docs.select("doc_id", "text", "places", F.concat_ws(":", "doc_id", F.coalesce("text", F.lit(""))).alias("key")).distinct()
    found = [(r["doc_id"], r["n_email"], r["spans"]) for r in personal_data_report(keyed, row_col="key").collect()]
    assert sorted(found, key=str) == sorted([(None, 0, ""), (None, 0, ""), (4, 0, ""), (4, 1, "email:5:11"), (4, 1, "email:3:9"),
                                             (None, 1, "email:0:6")], key=str)
    assert sanitize(keyed, "key").where("text like '%<email>%'").count() == 3
    docs.drop("places", "row").write.parquet(str(tmp_path / "documents.parquet"))
    assert sum(r["n_email"] for r in document_personal_data(spark, str(tmp_path)).collect()) == 3
