"""An inverted index from the words of event texts to the files that hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
WORD = r"[\p{L}\p{Nd}]+"


def word_landings(records: DataFrame, text_columns: tuple[str, ...] = ("message", "raw_blob")) -> DataFrame:
    """``(word, landing_id, n_rows)``: rows of each landing that hold each word.

    Words are runs of letters and decimal digits of any script, lower-cased
    after they are cut out. A row counts once per word, whichever texts hold
    it; null texts have no words.
    """
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD), F.lit(0)) for c in text_columns]
    words = F.array_distinct(F.transform(F.concat(*found), F.lower))
    return (records.select("landing_id", F.explode(words).alias("word"))
            .groupBy("word", "landing_id").agg(F.count(F.lit(1)).alias("n_rows")))


def _bucket(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(index: DataFrame, path: str) -> None:
    """Write the index so that one word is found without reading the rest.

    A word lies in one folder, picked by its hash; inside, files are sorted by
    word, so a reader skips all row groups but the word's own. A word of very
    many landings is spread over several files.
    """
    (index.withColumn("bucket", _bucket("word")).hint("rebalance", "bucket").sortWithinPartitions("bucket", "word", "landing_id")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("bucket")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``(landing_id, n_rows)`` of the landings that hold a word, in any case."""
    bucket, lowered = spark.range(1).select(_bucket(F.lower(F.lit(word))), F.lower(F.lit(word))).first()
    return spark.read.parquet(path).where((F.col("bucket") == bucket) & (F.col("word") == lowered)).select("landing_id", "n_rows")
