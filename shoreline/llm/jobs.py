"""Corpus jobs over a folder of tables (``documents``, ``pages``, ``embeddings``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.exact_dedup import exact_duplicates
from shoreline.llm.lexical_search import search
from shoreline.llm.line_dedup import line_duplicates
from shoreline.llm.main_text import extract_main_text
from shoreline.llm.mixing import mix_sources
from shoreline.llm.packing import pack_documents
from shoreline.llm.phrases import collocations
from shoreline.llm.quality import score_quality
from shoreline.llm.repeats import remove_repeats
from shoreline.llm.sequence_packing import pack_sequences
from shoreline.llm.shingle_join import near_duplicates
from shoreline.llm.url_filter import judge_urls
from shoreline.llm import vector_links
from shoreline.sources.tables import read_table

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled into the corpus, and by which rule."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group that is equal up to white space."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learnt quality score of each document and whether it is kept."""
    return score_quality(read_table(spark, data_dir, "documents"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return vector_links.vector_near_duplicates(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85)


def line_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines repeat an earlier line, give or take about a tenth of their characters."""
    return line_duplicates(read_table(spark, data_dir, "documents"), more_every=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document recurs elsewhere, and a digest of what is left."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence that each piece of each document goes to."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used in training, and when."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest fixed phrases of each language."""
    return collocations(read_table(spark, data_dir, "documents"))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1024-token training sequence that each piece of each document goes to.

    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_sequences(read_table(spark, data_dir, "documents"), vocabulary)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item, to look for leaked ones."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
