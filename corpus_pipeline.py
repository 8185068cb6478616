"""From raw documents to packed training sequences.

Every stage works on all documents that the one before it kept.  Between stages
the documents are written as Parquet in the shared folder, so a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecfold.llm.exact import exact_copies
from vecfold.llm.jaccard import near_duplicates
from vecfold.llm.language import fit_languages, held_out, keep_known_languages
from vecfold.llm.packing import pack_documents
from vecfold.llm.sanitize import sanitize
from vecfold.sources.files import run_folder


ROW = "row_key"      # names one row, as ids may be missing or repeated


def _first_of_each(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """``docs`` with only the row of the smallest id from each group; rows without an id come last."""
    ids = docs.select(ROW, F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW).alias("place"))
    members = groups.select(ROW, F.col(group).alias("group"))
    first = members.join(ids, ROW).groupBy("group").agg(F.min("place")[ROW].alias("first"))
    dropped = members.join(first, "group").where(F.col(ROW) != F.col("first")).select(ROW)
    return docs.join(dropped, ROW, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are text in no language the models know, and number the rest."""
    known = keep_known_languages(docs, fit_languages(docs.where(~held_out())))
    return known.withColumn(ROW, F.monotonically_increasing_id())


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return _first_of_each(docs, exact_copies(docs, ROW), "keep_id")


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    return _first_of_each(docs, near_duplicates(docs, ROW), "class_id")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the words that reveal it."""
    return sanitize(docs, ROW)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
