"""Input tables of the lake, stored as one Parquet dataset per name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rows_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Parquet rows under ``path``, or None while nothing was written there.

    The schema is given, so a folder without files, as a write that died
    leaves it, reads as no rows.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
