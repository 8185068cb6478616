"""Secret scanning: broad candidates, then a random forest that removes false positives.

Any long run of letters and digits mixed may be a key, a token or a password, but
also part of an address, a path or an identifier.  So may anything in the form of a
known kind of key, and whatever is assigned to a credential's name.  A forest trained on labelled
findings tells them apart by the candidate's length, its changes between kinds of
characters, how much of it is made of the corpus's own words, what it is attached
to, and the words beside it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .sanitize import located

KNOWN = (r"(?<![A-Za-z0-9])(?:A(?:KI|SI)A[0-9A-Z]{16}(?![A-Za-z0-9])|gh[oprsu]_[A-Za-z0-9]{20,}+|github_pat_\w{20,}+"
         r"|glpat-[\w-]{20,}+|xox[a-z]-[\w-]{10,}+|sk[_-][\w-]{20,}+|AIza[\w-]{35}|eyJ[\w-]++\.[\w-]++\.[\w-]*+)"
         r"|-----BEGIN [A-Z ]*+PRIVATE KEY-----[^-]++-----END [A-Z ]*+PRIVATE KEY-----")
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+=*+"
NAME = r"(?i)(?:key|token|secret|passw|passphrase|pwd|auth|credential|bearer)[\w-]{0,40}+"
# up to the value, with its opening quote; a value in quotes may hold spaces
ASSIGNMENT = NAME + r"""["'\]]*+[ \t]*+(?:[:=]=|=>|[:=])[ \t]*+(?:(?:bearer|basic)[ \t]++)?+["'`]?+"""
ASSIGNED = (ASSIGNMENT + r"""(?:(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')"""
            r"""|(?<=`)[^`\n]++(?=`)|[^\s"'`]\S*+)""")
KEYWORDS = NAME + r"\W*$"
LABELLED = 20_000            # findings the forest is trained on at most
TREES, DEPTH, SEED = 40, 6, 7
DICTIONARY_COUNT = 5         # uses that make a word part of the corpus's dictionary
FEATURES = ["size", "digits", "changes", "variety", "coverage", "path_before", "path_after", "assigned", "keyword",
            "quoted", "upper"]


def possible_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place that may hold a secret: ``id, start, end, value, before, after``.

    A value may be longer than the run of letters and digits in it; both are given.
    """
    found = located(docs, {"form": f"{KNOWN}|{MIXED}", "assigned": ASSIGNED}, {}, id_col, text_col)
    name = F.when(F.col("kind") == "assigned", F.regexp_extract("value", f"^{ASSIGNMENT}", 0)).otherwise("")
    found = found.withColumn("name", name).select(
        "id", (F.col("start") + F.length("name")).alias("start"), "end", F.expr("substring(value, length(name) + 1)").alias("value"),
        F.concat("before", "name").alias("before"), "after")
    return found.groupBy("id", "start", "end", "value").agg(F.max("before").alias("before"), F.max("after").alias("after"))


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Possible secrets with their features: ``id, start, end, value`` and ``FEATURES``."""
    found = materialize(possible_secrets(docs, id_col, text_col))
    pieces = F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))
    words = (docs.select(F.explode(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}]+")).alias("word"))
             .groupBy("word").count().where(F.col("count") >= DICTIONARY_COUNT).select("word"))
    covered = (found.select("value").distinct().select("value", F.explode(pieces).alias("word")).join(words, "word")
               .groupBy("value").agg(F.sum(F.length("word")).alias("covered")))
    value, size = F.col("value"), F.length("value")
    runs = value
    for kind, sign in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        runs = F.regexp_replace(runs, kind, sign)
    share = lambda pattern: F.length(F.regexp_replace("value", pattern, "")) / size
    flag = lambda test: test.cast("double")
    return found.join(covered, "value", "left").select(
        "id", "start", "end", "value", size.cast("double").alias("size"), share("[^0-9]").alias("digits"),
        (F.length(runs) / size).alias("changes"), (F.size(F.array_distinct(F.split("value", ""))) / size).alias("variety"),
        (F.coalesce("covered", F.lit(0)) / size).alias("coverage"),
        flag(F.col("before").rlike(r"[./@:\\]$")).alias("path_before"), flag(F.col("after").rlike(r"^[./@:\\]\w")).alias("path_after"),
        flag(F.col("before").rlike(r"(?i)[=:]>?\s*(bearer\s+|basic\s+)?[\"'`]?$")).alias("assigned"), flag(F.col("before").rlike(KEYWORDS)).alias("keyword"),
        flag(F.col("before").rlike(r"[\"'`]$")).alias("quoted"), share("[^A-Z]").alias("upper"))


def find_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 most_labelled: int = LABELLED) -> DataFrame:
    """Score every candidate in every whole text.

    ``labelled`` holds reviewed findings: ``id, start, end, is_secret``.  At most
    ``most_labelled`` of them, chosen by a hash, train the forest.  Returns
    ``id_col, start, end, value, score, is_secret``; positions count code points.
    Null texts have no candidates.  Without findings of both kinds there is
    nothing to learn: every candidate is then kept with a null score.
    """
    found = materialize(candidates(docs, id_col, text_col))
    known = (found.join(labelled.select("id", "start", "end", F.col("is_secret").cast("double").alias("label")),
                        ["id", "start", "end"]).where("label is not null")
             .orderBy(F.xxhash64("id", "start")).limit(most_labelled))
    known = materialize(known)
    named = found.withColumnRenamed("id", id_col)
    if known.select("label").distinct().count() < 2:
        return named.select(id_col, "start", "end", "value", F.lit(None).cast("double").alias("score"), F.lit(True).alias("is_secret"))
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, labelCol="label").fit(gather.transform(known))
    score = vector_to_array("probability")[1]
    return (forest.transform(gather.transform(named)).withColumn("score", score)
            .select(id_col, "start", "end", "value", "score", (F.col("score") >= 0.5).alias("is_secret")))
