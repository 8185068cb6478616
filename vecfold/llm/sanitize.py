"""Personal data: pattern matches, and the words around them that give them away.

Addresses and numbers are found by fixed patterns.  A word near such a match can
reveal it even when the match itself is hidden, so the corpus is asked how much
each neighbouring word tells about it.  For a protected value e and a word t,

    disclosure(e, t) = log(N * n(e,t) / (n(e) * n(t))) / log(N / n(e))

with N the words of the corpus, n(t) the occurrences of t, n(e) those of e and
n(e,t) the occurrences of t within the context of e.  It is 1 when t occurs
nowhere but beside e.  Words at or above the threshold are hidden too, if they stand
beside e in more different contexts than chance explains: names and numbers are
replaced by their kind, other words are removed.

Were the words of the corpus shuffled, t would be expected near e as often as its
share of all words says.  A pair counts when fewer than ``CHANCE`` pairs as close as
it are expected in the whole shuffled corpus.  Two contexts can be enough for a rare
word; a single one never is, as every word that occurs once has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

# A match may only start where a run of the leading characters starts, or where the
# match before it ended: this finds the same matches and keeps long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "phone": "+"}     # a text without it has no match
TERM = r"[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+"     # a word, in a context as in the corpus
CONTEXT_CHARS = 60
EDGE = 2                     # characters past a context's ends that tell whether a word goes on there
DISCLOSURE = 0.9
CHANCE = 0.05                # pairs that chance alone may bring into the whole corpus


def _luhn(digits: Column) -> Column:
    """True when the digit string passes the Luhn check."""
    d = F.transform(F.split(F.reverse(digits), ""), lambda x: x.cast("int"))
    doubled = F.transform(d, lambda x, i: F.when(i % 2 == 0, x).when(x > 4, 2 * x - 9).otherwise(2 * x))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    octet = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return (F.when(kind == "email", True)
            .when(kind == "ip", value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
            .when(kind == "card", F.when(n.between(16, 19), _luhn(digits)).otherwise(False))
            .otherwise(n.between(8, 15)))


def located(docs: DataFrame, patterns: dict[str, str], hints: dict[str, str], id_col: str, text_col: str) -> DataFrame:
    """One row per match of any pattern: ``id, kind, start, end, value, before, after``.

    Positions count code points, the end is exclusive; ``before`` and ``after``
    hold up to ``CONTEXT_CHARS + EDGE`` characters around the match.  A text without
    a pattern's hint is not searched for it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    reach = CONTEXT_CHARS + EDGE

    def found(kind):
        values = F.regexp_extract_all(text, F.lit(patterns[kind]), F.lit(0))
        return F.when(text.contains(hints[kind]), values) if kind in hints else values

    def parts(kind):
        # the text between the matches gives their positions; most texts have none
        hits = F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("values"),
                        F.split(F.col("text"), patterns[kind], -1).alias("gaps"))
        return F.when(F.size(kind) > 0, hits)

    hits = docs.select(F.col(id_col).alias("id"), text.alias("text"), *[found(k).alias(k) for k in patterns])
    kinds = hits.select("id", F.explode(F.array_compact(F.array(*[parts(k) for k in patterns]))).alias("h"))
    each = kinds.select("id", "h.kind", F.posexplode(F.arrays_zip(
        F.col("h.values").alias("value"), F.slice("h.gaps", F.lit(1), F.size("h.values")).alias("gap"),
        F.slice("h.gaps", F.lit(2), F.size("h.values")).alias("next"))).alias("i", "m"))
    each = each.select("id", "kind", "i", F.col("m.value").alias("value"), F.length("m.gap").alias("gap"),
                       F.substring("m.gap", -reach, reach).alias("before"),
                       F.substring("m.next", 1, reach).alias("after"))
    order = Window.partitionBy("id", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(order)
    return (each.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
            .select("id", "kind", "start", "end", "value", "before", "after"))


def pattern_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The valid matches of the fixed patterns, as :func:`located` gives them."""
    return located(docs, PATTERNS, HINTS, id_col, text_col).where(_valid(F.col("kind"), F.col("value")))


def _context_words(matches: DataFrame) -> DataFrame:
    """Words near each match with their places: ``id, entity, context, term, start, end``."""
    # each side with the match's own edge, so that words cut at either end show: they leave the context
    size = lambda c: F.length(c).cast("long")
    inner = F.substring("value", 1, EDGE), F.substring("value", -EDGE, EDGE)
    sides = F.array(
        F.struct((F.col("start") - size("before")).alias("at"), F.concat("before", inner[0]).alias("text"),
                 F.greatest(F.col("start") - CONTEXT_CHARS, F.lit(0)).alias("low"), F.col("start").alias("high")),
        F.struct((F.col("end") - size(inner[1])).alias("at"), F.concat(inner[1], "after").alias("text"),
                 F.col("end").alias("low"), (F.col("end") + CONTEXT_CHARS).alias("high")))
    side = matches.select("id", F.xxhash64("kind", "value").alias("entity"),
                          F.xxhash64("before", "after").alias("context"), F.explode(sides).alias("s"))
    side = side.select("id", "entity", "context", "s.*", F.regexp_extract_all("s.text", F.lit(TERM), F.lit(0)).alias("terms"),
                       F.split("s.text", TERM, -1).alias("gaps"))
    # a word starts after the gaps up to its own and the words before it
    total = lambda a, n: F.aggregate(F.slice(a, F.lit(1), n), F.lit(0), lambda x, y: x + F.length(y))
    words = F.transform("terms", lambda t, i: F.struct(
        t.alias("term"), (F.col("at") + total("gaps", i + 1) + total("terms", i)).alias("start")))
    return (side.select("id", "entity", "context", "low", "high", F.explode(words).alias("w"))
            .select("id", "entity", "context", "w.term", "w.start", (F.col("w.start") + F.length("w.term")).alias("end"), "low", "high")
            .where((F.col("start") >= F.col("low")) & (F.col("end") <= F.col("high"))).drop("low", "high"))


def _chance(seen: Column, expected: Column) -> Column:
    """Upper bound (Chernoff) for the probability of ``seen`` or more events where ``expected`` are usual."""
    return F.when(seen > expected, F.exp(seen - expected - seen * F.log(seen / expected))).otherwise(1.0)


def disclosing_words(docs: DataFrame, matches: DataFrame, text_col: str = "text",
                     threshold: float = DISCLOSURE, chance: float = CHANCE) -> DataFrame:
    """Places of words that reveal a nearby match: ``id, kind, start, end``.

    ``kind`` is what takes the word's place: ``name``, ``number`` or ``word``.
    The corpus counts cover every word of every text.
    """
    near = _context_words(matches)
    # a word between two matches of one value is near both, but occurs once
    places = near.groupBy("entity", "term", "id", "start").agg(F.min("context").alias("context"))
    pairs = (places.groupBy("entity", "term").agg(F.count("*").alias("n_both"), F.countDistinct("context").alias("contexts"))
             .where("contexts > 1"))
    # copies of a text repeat its contexts, which makes them no more telling
    around = near.groupBy("entity", "context").agg(F.countDistinct("term").alias("words"))
    around = around.groupBy("entity").agg(F.sum("words").alias("n_near"))
    entities = matches.groupBy(F.xxhash64("kind", "value").alias("entity")).agg(F.count("*").alias("n_entity"))
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(TERM), F.lit(0))).alias("term"))
    counts = words.groupBy("term").agg(F.count("*").alias("n_term"))
    # only what occurs twice can be in two contexts
    total = counts.agg(F.sum("n_term").alias("total"), F.count_if(F.col("n_term") > 1).alias("terms"))
    tried = entities.agg(F.count_if(F.col("n_entity") > 1).alias("values"))
    corpus = F.broadcast(total.join(tried))      # one row
    expected = F.col("n_near") * F.col("n_term") * F.col("contexts") / F.col("n_both") / F.col("total")
    scored = (pairs.join(entities, "entity").join(around, "entity").join(counts, "term").join(corpus)
              .where(_chance(F.col("contexts"), expected) * F.col("terms") * F.col("values") < chance)
              .withColumn("disclosure", F.log(F.col("total") * F.col("n_both") / (F.col("n_entity") * F.col("n_term")))
                          / F.log(F.col("total") / F.col("n_entity"))))
    telling = scored.where(F.col("disclosure") >= threshold).select("entity", "term")
    kind = (F.when(F.col("term").rlike(r"^[\p{N}'-]+$"), "number")
            .when(F.col("term").rlike(r"^\p{Lu}"), "name").otherwise("word"))
    return near.join(telling, ["entity", "term"]).select("id", kind.alias("kind"), "start", "end").distinct()


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = DISCLOSURE, chance: float = CHANCE) -> DataFrame:
    """All places to hide: ``id, kind, start, end, is_base``.

    Null texts count as empty.  Matches of different kinds may overlap; words inside
    a match are hidden with it and have no place of their own.
    """
    matches = materialize(pattern_matches(docs, id_col, text_col))
    words = disclosing_words(docs, matches, text_col, threshold, chance)
    places = (matches.select("id", "kind", "start", "end", F.lit(True).alias("is_base"))
              .unionByName(words.withColumn("is_base", F.lit(False))))
    order = Window.partitionBy("id").orderBy("start", F.desc("is_base"))
    hidden = F.coalesce(F.max(F.when(F.col("is_base"), F.col("end"))).over(order), F.lit(0))
    return places.withColumn("hidden", hidden).where(F.col("is_base") | (F.col("start") >= F.col("hidden"))).drop("hidden")


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Counts and places of personal data, one row per document.

    ``row_col`` tells rows apart where ids may be missing or repeated; by default
    the ids do.

    Returns ``id_col``, ``n_email, n_ip, n_card, n_phone``, the SHA-256 of the
    pattern matches' places and ``spans`` with all places as ``kind:start:end``.
    Documents without any have zero counts and an empty list.
    """
    kinds = list(PATTERNS)
    place = F.struct(F.coalesce(F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")), F.lit(0)).alias("k"),
                     "kind", "start", "end", "is_base")
    joined = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    row_col = row_col or id_col
    spans = (personal_data(docs, row_col, text_col).withColumn("place", place).groupBy("id")
             .agg(*[F.count_if(F.col("is_base") & (F.col("kind") == k)).alias(f"n_{k}") for k in kinds],
                  F.sort_array(F.collect_list("place")).alias("places")))
    # words come after the patterns' kinds
    base = F.filter("places", lambda s: s["is_base"])
    extra = F.filter("places", lambda s: ~s["is_base"])
    spans = spans.select("id", *[f"n_{k}" for k in kinds], joined(base).alias("base"),
                         joined(F.concat(base, extra)).alias("spans"))
    return (docs.select(F.col(id_col).alias("name"), F.col(row_col).alias("id")).join(spans, "id", "left")
            .select(F.col("name").alias(id_col), *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in kinds],
                    F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))


def sanitize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``<email>``, and
    revealing common words removed.  Columns and rows stay as they are; where
    matches overlap, the one that starts first is replaced and the rest of the
    other one is dropped."""
    key, found = "__span_id", "__span_places"
    spans = (personal_data(docs, id_col, text_col).groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias(found)))
    text = F.col(text_col)

    def step(state, s):
        cut = F.greatest(state["at"], s["start"])
        label = F.when((s["start"] < state["at"]) | (s["kind"] == "word"), "").otherwise(
            F.concat(F.lit("<"), s["kind"], F.lit(">")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["out"], F.substring(text, state["at"] + 1, cut - state["at"]), label).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(found, start, step,
                        lambda st: F.concat(st["out"], F.substring(text, st["at"] + 1, F.length(text))))
    return (docs.join(spans.withColumnRenamed("id", key), F.col(id_col) == F.col(key), "left")
            .withColumn(text_col, F.when(F.col(found).isNull(), text).otherwise(clean))
            .select(*docs.columns))
