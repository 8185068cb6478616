"""Manifests, source mixes and spelling variants against plain Python on rows made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vecfold.llm.merkle import dataset_manifest, fold, row_digest
from vecfold.llm.mixing import in_mixed_order, mix_sources
from vecfold.llm.spelling import long_runs, lower_ascii, near_in_sorted, spelling_variants

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()
# the last columns clash with names used inside
DOCS = "doc_id long, lang string, text string, source string, id long, place long, tree string, n long, size long, word string"


def docs_of(spark, rows):
    return spark.createDataFrame([(*r, None, None, None, None, None, None) for r in rows], DOCS)


def tree_root(nodes):
    while len(nodes) > 1:
        nodes = [H(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("size", [1, 2, 3, 256, 257, 700])
def test_manifest_equals_plain_trees(spark, size):
    langs = [None, "", "é", "z"]
    rows = [(i, "a", f"text {i}", "s") for i in range(size)]
    rows += [(None, langs[i % 4], None if i % 3 else "", None) for i in range(9)] + [(7, "z", "same", "s")] * 3
    docs = docs_of(spark, rows)
    digest = lambda text: row_digest(F.col("doc_id"), F.col("lang"), text)
    arrived = F.when(F.col("doc_id") == 0, "changed").otherwise(F.col("text"))
    got = dataset_manifest(docs, digest(F.col("text")), digest(arrived)).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, H(*map(field, r[:3]))))
    subroots = {g: tree_root([leaf for *_, leaf in sorted(leaves)]) for g, leaves in groups.items()}
    root = tree_root([subroots[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))])
    assert Counter(r["leaf"] for r in got) == Counter(leaf for leaves in groups.values() for *_, leaf in leaves)
    assert {r["root"] for r in got} == {root} and {r["subroot"] for r in got} == set(subroots.values())
    for r in got:
        assert fold(r["leaf"], r["proof"]) == root
        assert r["verified"] == (r["doc_id"] != 0) == (r["folded_root"] == root)


def test_manifest_of_an_empty_table(spark):
    assert dataset_manifest(docs_of(spark, []), row_digest(F.col("text"))).count() == 0


def test_sources_come_near_their_targets(spark):
    rnd = random.Random(2)
    sizes = {"big": 900, "mid": 200, "tiny": 12, None: 300}
    rows = [(i, "x", " ".join(["w"] * rnd.randint(1, 9)) + "\t\n", s) for s, n in sizes.items() for i in range(n)]
    rows += [(None, None, t, "mid") for t in (None, "", " \n", "one", "one")]
    docs = docs_of(spark, rows)
    mix = mix_sources(docs).cache()
    total = Counter()
    for r in rows:
        total[r[3]] += len((r[2] or "").split())
    # by hand: big, mid, tiny and the unnamed source weigh 5, 2, 1 and 5; none may exceed three times its size
    targets, left, weights = {}, sum(total.values()), {"big": 5, "mid": 2, "tiny": 1, None: 5}
    while weights:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > 3 * total[s]]
        for s in full or list(share):
            targets[s] = 3 * total[s] if full else share[s]
            weights.pop(s)
        left = sum(total.values()) - sum(targets.values())
    got = {r["source"]: r for r in mix.groupBy("source").agg(
        F.sum(F.col("size") * F.size("turns")).alias("taken"), F.first("target").alias("target"), F.max(F.size("turns")).alias("most")).collect()}
    for s in sizes:
        assert got[s]["target"] == pytest.approx(targets[s]) and abs(got[s]["taken"] - targets[s]) <= 10 and got[s]["most"] <= 3
    assert sum(r["taken"] for r in got.values()) <= sum(total.values())
    assert mix.where("size = 0 and size(turns) > 0").count() == 0 and mix.count() == len(rows)
    again = mix_sources(docs.repartition(5))
    assert again.exceptAll(mix).count() == 0
    times = [r["finish"] for r in in_mixed_order(mix).collect()]
    assert times == sorted(times) and len(times) == mix.agg(F.sum(F.size("turns"))).first()[0]


def test_a_small_budget_and_an_empty_table(spark):
    docs = docs_of(spark, [(i, "x", "a b c", "s") for i in range(40)])
    taken = mix_sources(docs, weight=F.lit(1.0), budget=31).where(F.size("turns") > 0)
    assert taken.count() == 10
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.withColumn("text", F.lit(None).cast("string"))).where(F.size("turns") > 0).count() == 0


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_scan_finds_all_words_one_edit_apart():
    rnd = random.Random(3)
    for length in (1, 3, 6):
        words = sorted({"".join(rnd.choices("abé", k=rnd.randint(1, length + 1))) for _ in range(120)})
        want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words[:]) if i < j and one_edit(a, b)}
        found = list(near_in_sorted(words))
        assert set(found) == want and len(found) == len(want)


def test_variants_equal_brute_force(spark):
    rnd = random.Random(4)
    stems = ["".join(rnd.choices("aabcdé", k=rnd.randint(7, 12))) for _ in range(30)]
    words = [None, "", "short", "once-only", "x" * 3000, "x" * 3000, "x" * 2999, "x" * 2999]
    for stem in stems:
        words += [stem] * rnd.choice([2, 20, 400])
        for _ in range(6):
            at = rnd.randrange(len(stem))
            words += [stem[:at] + rnd.choice(["", "a", stem[at] * 2]) + stem[at + 1:]] * rnd.choice([1, 2, 30])
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    table = spark.createDataFrame([(w, 1, "k") for w in words], "word string, n long, key string")
    got = {r["word"]: r for r in spelling_variants(table.repartition(3)).collect()}
    assert set(got) == set(counts) and form
    for w, r in got.items():
        root = w
        while root in form:
            root = form[root]
        assert (r["n"], r["n_near"], r["form"], r["root"]) == (counts[w], len(near[w]), form.get(w), root)
        assert r["form_n"] == (counts[form[w]] if w in form else None)
    assert spelling_variants(table.limit(0)).count() == 0


def test_runs_of_letters(spark):
    row = spark.createDataFrame([("ÉABCDEFg short Wörterbücher1xxxxxxx",)], "text string").select(
        F.transform(long_runs(F.col("text")), lower_ascii).alias("w")).first()
    assert row["w"] == ["Éabcdefg", "wörterbücher", "xxxxxxx"]
