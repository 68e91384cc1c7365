"""Cutting lineage with tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoreline.session import new_run_folder


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Later steps then restart from files every executor can read, also after
    an executor is lost, and the rows are computed once.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
