"""Inventories of a zone's data files, kept in a log with one entry per write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.plans.maintenance import TARGET_FILE_BYTES
from shoreline.sources.zones import read_zone


def file_inventory(spark: SparkSession, path: str, file_bytes: int = TARGET_FILE_BYTES,
                   partition_column: str = "dt") -> DataFrame:
    """Rows, data files and stored bytes of each partition, from the files' metadata.

    ``over_limit`` marks partitions with more files than their bytes need at
    ``file_bytes`` each. The scan reads no column, only row counts.
    """
    files = (read_zone(spark, path)
             .groupBy(partition_column, F.col("_metadata.file_path").alias("file"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("_metadata.file_size").alias("size")))
    return (files.groupBy(partition_column)
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("n_bytes"))
            .withColumn("over_limit", F.col("n_files") > F.ceil(F.col("n_bytes") / F.lit(file_bytes))))


def log_inventory(spark: SparkSession, path: str, log: str, write: str) -> None:
    """Add the zone's present inventory to the table at ``log``, under the name of the write."""
    (file_inventory(spark, path).select(F.lit(write).alias("write"), "*")
     .coalesce(1).write.mode("append").parquet(log))
