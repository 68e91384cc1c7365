"""Serving: the catalog, SQL over registered zones, and the standard reports."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _identifier(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def since(df: DataFrame, date: _dt.date | str, column: str = "dt") -> DataFrame:
    """Rows with ``column >= date``; NULL dates never qualify.

    On a zone read by path or by table name the predicate becomes a
    partition filter, so older dates are not read at all.
    """
    return df.where(F.col(column) >= F.lit(date).cast("date"))


def daily_volumes(curated: DataFrame, start: _dt.date | str, limit: int = 100) -> DataFrame:
    """The ``limit`` groups with the latest dates and highest row counts.

    Ordered by ``dt`` descending, then ``row_count`` descending, then the
    remaining group keys ascending (NULL first) so the cut is deterministic.
    Spark plans order-then-limit as a single top-k, without a full sort.
    """
    keys = [c for c in ("source", "name", "fall") if c in curated.columns]
    cols = ["dt", *keys, "row_count"]
    order = [F.col("dt").desc(), F.col("row_count").desc(),
             *[F.col(k).asc_nulls_first() for k in keys]]
    return since(curated, start).select(*cols).orderBy(*order).limit(limit)


def preview(df: DataFrame, limit: int = 50) -> DataFrame:
    """Any ``limit`` rows with all columns; which rows is unspecified."""
    return df.limit(limit)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_identifier(database)} "
              f"LOCATION '{location}'")


def type_ddl(data_type: DataType) -> str:
    """A type in SQL, with the names of nested fields quoted."""
    if isinstance(data_type, StructType):
        return "STRUCT<" + ", ".join(f"`{f.name.replace('`', '``')}`: {type_ddl(f.dataType)}" for f in data_type) + ">"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{type_ddl(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"MAP<{type_ddl(data_type.keyType)}, {type_ddl(data_type.valueType)}>"
    return data_type.simpleString()


def register_zone(spark: SparkSession, database: str, name: str, path: str,
                  partition_column: str = "dt") -> None:
    """Make a partitioned Parquet zone queryable as ``database.name``.

    The table is dropped and recreated over the files, so a rebuilt zone
    shows its new columns; its partitions are then recovered from the
    folders, so new dates are visible and vanished ones are gone. The
    partition column is declared as a date even when every value is NULL.
    Registration is finished when the call returns.
    """
    zone = spark.read.parquet(path)
    fields = [f for f in zone.schema.fields if f.name != partition_column]
    columns = ", ".join(f"`{f.name}` {type_ddl(f.dataType)}" for f in fields)
    table = f"{_identifier(database)}.{_identifier(name)}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}, `{partition_column}` DATE) "
              f"USING parquet PARTITIONED BY (`{partition_column}`) LOCATION '{path}'")
    spark.catalog.recoverPartitions(f"{database}.{name}")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """The tables of ``database``, as ``SHOW TABLES`` lists them."""
    return spark.sql(f"SHOW TABLES IN {_identifier(database)}")


def table_profile(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of ``database``: partitions, rows and columns seen
    by reading the table by name."""
    names = [r.tableName for r in list_tables(spark, database).collect()]
    profiles = []
    for name in names:
        table = spark.table(f"{database}.{name}")
        n_columns = len(table.columns)
        agg = [F.lit(name).alias("table_name"),
               F.count(F.lit(1)).alias("n_rows"),
               F.lit(n_columns).cast("int").alias("n_columns")]
        if "dt" in table.columns:
            agg.insert(1, (F.count_distinct("dt")
                           + F.max(F.col("dt").isNull().cast("int"))).alias("n_partitions"))
        else:
            agg.insert(1, F.lit(0).cast("bigint").alias("n_partitions"))
        profiles.append(table.agg(*agg).select(
            "table_name", F.coalesce("n_partitions", F.lit(0)).cast("bigint").alias("n_partitions"),
            "n_rows", "n_columns"))
    if not profiles:
        return spark.createDataFrame([], "table_name string, n_partitions bigint, "
                                         "n_rows bigint, n_columns int")
    result = profiles[0]
    for p in profiles[1:]:
        result = result.unionByName(p)
    return result


def run_sql(spark: SparkSession, sql: str, args: dict | None = None,
            output: str | None = None, database: str | None = None) -> DataFrame:
    """Run ``sql`` (named parameters in ``args``) and optionally store the
    result as Parquet under ``output``, returning the stored result.

    Tables named without a database are those of ``database``, if given.
    """
    session_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database or session_database)
    try:
        result = spark.sql(sql, args=args) if args else spark.sql(sql)
        if output is None:
            return result
        result.write.mode("overwrite").parquet(output)
        return spark.read.parquet(output)
    finally:
        spark.catalog.setCurrentDatabase(session_database)
