"""Zone maintenance: compaction, backfill of a date range, incremental refresh.

All three rewrite only what they must. Compaction writes a new version of
the zone beside the old one, so readers of the old version never see a
partly rewritten partition. Backfill and refresh replace only the date
partitions they touch, with Spark's dynamic partition overwrite.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoreline.operators.staging import stage
from shoreline.sources.jsonl import CORRUPT_COLUMN, read_jsonl
from shoreline.sources.landing import KEY_COLUMN
from shoreline.sources.zones import ZONE_CODEC, read_zone, write_zone

TARGET_FILE_BYTES = 128 * 1024 * 1024


def partition_bytes(spark: SparkSession, path: str, partition_column: str = "dt") -> DataFrame:
    """On-disk bytes per partition of a zone, from its files' sizes."""
    files = (read_zone(spark, path).select(
        partition_column, F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.file_size").alias("size")).distinct())
    return files.groupBy(partition_column).agg(F.sum("size").alias("bytes"))


def compact_zone(spark: SparkSession, path: str, target: str,
                 target_file_bytes: int = TARGET_FILE_BYTES,
                 partition_column: str = "dt") -> DataFrame:
    """Rewrite zone ``path`` into ``target`` with few large files per partition.

    A partition of B bytes gets at most ceil(B / target_file_bytes) files:
    rows are spread over that many buckets, and each (partition, bucket) is
    written by one task. The size table has one row per partition, so it is
    small enough to broadcast. Returns the compacted zone.
    """
    sizes = partition_bytes(spark, path, partition_column).select(
        F.col(partition_column).alias("_p"),
        F.greatest(F.ceil(F.col("bytes") / F.lit(target_file_bytes)), F.lit(1))
        .cast("int").alias("_files"))
    zone = read_zone(spark, path)
    bucketed = (zone.join(F.broadcast(sizes), zone[partition_column].eqNullSafe(sizes["_p"]))
                .withColumn("_bucket", F.pmod(F.xxhash64(*zone.columns), F.col("_files")))
                .drop("_p", "_files"))
    (bucketed.repartition(partition_column, "_bucket").drop("_bucket")
        .write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", ZONE_CODEC)
        .partitionBy(partition_column).parquet(target))
    return read_zone(spark, target)


def _staged_like(spark: SparkSession, raw_path: str, staging: DataFrame, schema: StructType | None) -> DataFrame:
    """The whole raw zone staged, with the columns the staging zone has."""
    staged = stage(read_jsonl(spark, raw_path, schema))
    return staged if CORRUPT_COLUMN in staging.columns else staged.drop(CORRUPT_COLUMN)


def restage_dates(spark: SparkSession, raw_path: str, staging_path: str,
                  start: _dt.date | str, end: _dt.date | str,
                  schema: StructType | None = None) -> DataFrame:
    """Rebuild the staging partitions from ``start`` to ``end`` (inclusive)
    from the whole raw zone; every other partition keeps its files. A date
    that the raw zone no longer holds ends up empty."""
    staging = read_zone(spark, staging_path)
    within = F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    before = {r.dt for r in staging.where(within).select("dt").distinct().collect()}
    write_zone(_staged_like(spark, raw_path, staging, schema).where(within), staging_path,
               replace="partitions", inputs=[raw_path])
    after = _staged_like(spark, raw_path, staging, schema).where(within).select("dt").distinct()
    for date in sorted(before - {r.dt for r in after.collect()}):  # at most one per day of the range
        staging.drop("dt").limit(0).write.mode("overwrite").parquet(f"{staging_path}/dt={date}")
    return read_zone(spark, staging_path)


def read_raw_objects(spark: SparkSession, raw_path: str, keys: DataFrame,
                     schema: StructType) -> DataFrame:
    """Records of the raw objects whose keys are listed in ``keys``.

    The raw zone is read with its key folders as a partition column, so when
    the key list is small Spark prunes the folders of every other object.
    """
    full = StructType(list(schema.fields)).add(KEY_COLUMN, "string")
    raw = spark.read.schema(full).option("basePath", raw_path).json(raw_path)
    return raw.join(keys.select(KEY_COLUMN).distinct(), KEY_COLUMN, "left_semi")


def refresh_partitions(spark: SparkSession, raw_path: str, staging_path: str,
                       new_keys: DataFrame, schema: StructType) -> DataFrame:
    """Restage exactly the dates that the objects in ``new_keys`` touch.

    Each touched date is rebuilt from the raw zone, old and new records alike,
    so repeating a refresh changes nothing; other dates keep their files.
    """
    new_rows = stage(read_raw_objects(spark, raw_path, new_keys, schema).drop(KEY_COLUMN))
    touched = new_rows.select(F.col("dt").alias("_d")).distinct()  # one row per date
    staged = _staged_like(spark, raw_path, read_zone(spark, staging_path), schema)
    # Sent to every task, so that only the rows of touched dates are shuffled.
    rebuilt = staged.join(F.broadcast(touched), staged["dt"].eqNullSafe(touched["_d"]), "left_semi")
    write_zone(rebuilt, staging_path, replace="partitions", inputs=[raw_path])
    return read_zone(spark, staging_path)
