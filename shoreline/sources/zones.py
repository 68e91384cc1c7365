"""Date-partitioned Parquet zones (staging, curated).

A zone is a folder of Parquet files partitioned by ``dt``. Writing replaces
the whole zone (static overwrite, set on the writer so a session default
cannot turn it into a per-partition overwrite). Reading recovers ``dt`` from
the folder names as a date; rows with a NULL ``dt`` live in Spark's default
partition folder and read back as NULL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ZONE_CODEC = "zstd"  # zones are rewritten often, and smaller than with Spark's default


def _plain(path: str) -> str:
    return re.sub(r"\Afile:/*", "/", path).rstrip("/") + "/"


def _check_inputs(path: str, inputs: Sequence[str]) -> None:
    target = _plain(path)
    for source in map(_plain, inputs):
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"refusing to overwrite {path}: it is an input")


def write_zone(df: DataFrame, path: str, partition_column: str = "dt",
               replace: str = "all", inputs: Sequence[str] = ()) -> None:
    """Write ``df`` as a partitioned zone.

    ``replace="all"`` replaces the whole zone; ``replace="partitions"``
    replaces only the partitions present in ``df`` and keeps the others.
    Rows are rebalanced on the partition column first: adaptive execution
    then merges small partitions and splits a large one, so each date gets
    few files and one hot date does not fall to a single task. ``inputs`` names
    the folders that ``df`` is read from; overlapping ``path`` is an error.
    """
    _check_inputs(path, inputs)
    mode = "static" if replace == "all" else "dynamic"
    (df.hint("rebalance", partition_column)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", mode)
       .option("compression", ZONE_CODEC)
       .partitionBy(partition_column)
       .parquet(path))


def read_zone(spark: SparkSession, path: str, schema: StructType | None = None,
              partition_column: str = "dt") -> DataFrame:
    """Read a zone back, with the partition column typed as a date."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if partition_column in df.columns:
        df = df.withColumn(partition_column, F.col(partition_column).cast("date"))
    return df
