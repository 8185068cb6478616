"""The corpus operators applied to whole tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import round_trip
from .exact import exact_copies
from .hilbert import nearest_neighbours
from .jaccard import near_duplicates
from .language import fit_languages, held_out, predict_languages
from .mixing import mix_sources
from .packing import pack_documents
from .repeats import remove_repeats
from .sanitize import personal_data_report


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("id") % 50 == 0)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return round_trip(_documents(spark, tables))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _documents(spark, tables)
    models = fit_languages(docs.where(~held_out()))
    return (predict_languages(docs, models)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(_documents(spark, tables))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")      # names a row whatever its id
    return personal_data_report(_documents(spark, tables).select("doc_id", "text", place.alias("row")), row_col="row")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies(_documents(spark, tables))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates(_documents(spark, tables))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones."""
    return remove_repeats(_documents(spark, tables))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How often a mix of all sources by weight takes every document, in words."""
    taken = (F.col("size") * F.size("turns")).alias("taken")
    return mix_sources(_documents(spark, tables)).select("doc_id", "size", "source_size", "target", taken)
