"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its
result is written as Parquet and read back as the next stage's ``docs``. All
stages but the last return the columns they were given.

Every row is a document of its own, also where ids are null or repeated: a
stage names rows by their place in the files they come from and matches its
decisions by that name, so ``docs`` must be read from Parquet. Of documents
that are copies or near copies the one with the smallest id stays, null last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.exact_dedup import exact_duplicates
from shoreline.llm.mixing import mix_sources
from shoreline.llm.packing import pack_documents
from shoreline.llm.quality import quality_scorer
from shoreline.llm.shingle_join import near_duplicates
from shoreline.llm.storage import materialise
from shoreline.sources.tables import read_table


def row_name() -> Column:
    """A name for each row of a Parquet table that stays the same from read to read."""
    return F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index").alias("row")


def place() -> Column:
    """Sorts rows by id, null last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Those of ``docs`` whose names are in ``kept``."""
    return docs.select(row_name(), F.struct("*").alias("doc")).join(kept, "row", "left_semi").select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    scorer = quality_scorer(docs.select(F.coalesce("text", F.lit("")).alias("text")))
    return docs.where(scorer(F.col("text"))["kept"])


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = docs.select(row_name(), "doc_id", "text").select(place().alias("place"), "text")
    return only(docs, exact_duplicates(rows, id_column="place").where("kept").select("place.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by shared five-word shingles."""
    rows = docs.select(row_name(), "doc_id", "text")
    groups = near_duplicates(rows, words=5, percent=80, id_column="row").join(rows.select("row", "doc_id"), "row")
    return only(docs, groups.groupBy("component_id").agg(F.min(place()).alias("first")).select("first.row"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order."""
    rows = docs.select(row_name(), "doc_id", "text", "source")
    plan = mix_sources(rows, id_column="row", order_columns=("doc_id", "text")).select("row", F.explode("positions").alias("position"))
    return (docs.select(row_name(), F.struct("*").alias("doc")).join(plan, "row")
            .orderBy("position", "doc.doc_id", "row").select("doc.*"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents and the training sequences they go to, in the order of ``docs``."""
    return pack_documents(docs, order=F.struct("_metadata.file_name", "_metadata.row_index"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
