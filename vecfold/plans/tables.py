"""Access to a folder of input tables, with the standard parsing applied.

A :class:`Tables` object points at a folder holding one Parquet table per name
(``point_lines``, ``train_lines``, ``test_lines``, ``probe_lines``,
``class_names``, ``start_centers`` and the shared ``embeddings`` and ``part``)
and returns them as canonical vector tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clusters import collect_centers
from ..operators.positions import read_text_files
from ..sources import lines as L
from ..sources.files import exists

WIDTH_LINES = 10_000


class Tables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def lines(self, name: str) -> DataFrame:
        """Raw lines of a Parquet table, or else of the text files in the folder ``name``."""
        if not exists(self.spark, self.path(name)):
            return read_text_files(self.spark, f"{self.root}/{name}")
        return L.read_line_table(self.spark, self.path(name))

    def labeled(self, name: str, strict: bool = False) -> DataFrame:
        """``id, features, label`` of a labelled line table (one row per line_id)."""
        fmt = L.strict_labeled() if strict else L.whitespace_labeled()
        return L.labeled_vectors(self.lines(name), fmt)

    def test(self, strict: bool = False) -> DataFrame:
        return self.labeled("test_lines", strict)

    def train(self, strict: bool = False) -> DataFrame:
        return self.labeled("train_lines", strict)

    @cached_property
    def point_width(self) -> int:
        """Fields of a point line: as many as the given centres have coordinates, or
        else as most of the first ``WIDTH_LINES`` lines have."""
        if exists(self.spark, self.path("start_centers")):
            given = self.raw("start_centers").select(F.size("center").alias("width")).first()
            if given:
                return given["width"]
        width = F.size(F.split("line", "\t")).alias("width")
        most = (self.lines("point_lines").where("line != ''").limit(WIDTH_LINES).groupBy(width).count()
                .orderBy(F.desc("count"), "width").first())
        return most["width"] if most else 1

    def point_format(self, integer: bool = False) -> L.LineFormat:
        return (L.point_integer if integer else L.point_decimal)(self.point_width)

    def points(self, integer: bool = False) -> DataFrame:
        """``id, features`` of the point lines (one row per line_id)."""
        return L.point_vectors(self.lines("point_lines"), self.point_format(integer))

    def class_names(self) -> DataFrame:
        return self.raw("class_names").select(F.col("class_code").cast("int"), "class_name")

    def center_sets(self) -> dict:
        return collect_centers(self.raw("start_centers"))

    def centers(self, set_name: str) -> list:
        sets = self.center_sets()
        if set_name not in sets:
            raise KeyError(f"no centre set {set_name!r}")
        return sets[set_name]

    def embeddings(self, dim: int = 64, labelled: bool = True) -> DataFrame:
        """Embedding rows with exactly ``dim`` non-null finite elements (and,
        when ``labelled``, a label) as ``id, features (DOUBLE), label``."""
        e = self.raw("embeddings")
        feats = F.col("embedding").cast("array<double>")
        ok = (F.col("embedding").isNotNull() & (F.size("embedding") == dim)
              & F.forall(feats, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
              & F.col("vec_id").isNotNull())
        if labelled:
            ok = ok & F.col("label").isNotNull()
        return e.where(ok).select(F.col("vec_id").cast("long").alias("id"), feats.alias("features"),
                                  F.col("label").cast("int").alias("label"))

    def part_vectors(self) -> DataFrame:
        """Integer vectors ``[p_size, floor(p_retailprice)]`` of the parts table,
        labelled ``p_partkey % 7 + 1``."""
        p = self.raw("part").where(F.col("p_partkey").isNotNull() & F.col("p_size").isNotNull()
                                   & F.col("p_retailprice").isNotNull())
        feats = F.array(F.col("p_size").cast("double"), F.floor("p_retailprice").cast("double"))
        return p.select(F.col("p_partkey").cast("long").alias("id"), feats.alias("features"),
                        (F.col("p_partkey") % 7 + 1).cast("int").alias("label"))
