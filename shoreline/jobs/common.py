"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoreline.operators.staging import stage
from shoreline.sources.landing import land_event_objects
from shoreline.sources.tables import read_table

STAGING_COLUMNS = ["event_id", "event_ts", "message", "payload", "raw_blob", "source", "dt"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def event_file_schema(records: DataFrame) -> StructType:
    """Schema of the event files: the records' columns without ``landing_id``."""
    return StructType([f for f in records.schema.fields if f.name != "landing_id"])


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records staged in place: ``timestamp`` as ``event_ts``, plus ``dt``.

    The same rows and values staging holds, with ``landing_id`` kept, read
    straight from the records table so only the columns a job uses are read.
    """
    return stage(table(spark, data_dir, "event_records"))


def arrival_waves(landings: DataFrame, n: int) -> DataFrame:
    """Landings with ``wave``, from 1 to ``n``: about equal parts in order of arrival."""
    at = F.unix_micros("landed_at").cast("double")
    cuts = landings.select(at.alias("at")).approxQuantile("at", [i / n for i in range(1, n)], 0.001)
    return landings.withColumn("wave", sum([(at > cut).cast("int") for cut in cuts], F.lit(1)))


def land_events(spark: SparkSession, data_dir: str, raw_root: str,
                landings: DataFrame | None = None) -> StructType:
    """Land every event landing's records in ``raw_root``; return the file schema."""
    records = table(spark, data_dir, "event_records")
    if landings is None:
        landings = table(spark, data_dir, "landings")
    land_event_objects(records, landings, raw_root)
    return event_file_schema(records)
