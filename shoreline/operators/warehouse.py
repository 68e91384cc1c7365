"""Warehouse tables: a quality gate before publishing, and a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.time import iso_date_text, iso_instant
from shoreline.sources.zones import read_zone, write_zone

LOWEST_AMOUNT, HIGHEST_AMOUNT = 0.5, 500.0


def with_faults(records: DataFrame, sources: DataFrame, catalog: DataFrame) -> DataFrame:
    """Event records with ``faults``: the names of all rules each one breaks.

    ``no_id``, ``no_date``, ``unknown_source``, ``bad_amount``, ``unknown_sku``,
    in this order; a missing value breaks its rule. The two lists are joined
    once each by distinct values, so no record is repeated.
    """
    known = lambda df, column, flag: df.select(F.col(column).alias(flag)).where(F.col(flag).isNotNull()).distinct()
    rows = (records.join(known(sources, "source", "_source"), F.col("source") == F.col("_source"), "left")
            .join(known(catalog, "sku", "_sku"), F.col("payload.sku") == F.col("_sku"), "left"))
    rules = {
        "no_id": F.coalesce(F.col("event_id") != "", F.lit(False)),
        "no_date": iso_instant("timestamp").isNotNull(),
        "unknown_source": F.col("_source").isNotNull(),
        "bad_amount": F.coalesce(F.col("payload.amount").between(LOWEST_AMOUNT, HIGHEST_AMOUNT), F.lit(False)),
        "unknown_sku": F.col("_sku").isNotNull(),
    }
    faults = F.array_compact(F.array(*[F.when(~kept, F.lit(name)) for name, kept in rules.items()]))
    return rows.withColumn("faults", faults).drop("_source", "_sku")


def publish_checked(checked: DataFrame, path: str) -> tuple[str, str]:
    """Write good and faulty records in one pass; return the folders of staging and quarantine.

    Both are partitioned by ``dt``, the date of the event time.
    """
    place = F.when(F.size("faults") == 0, "staging").otherwise("quarantine")
    (checked.withColumns({"place": place, "dt": iso_date_text("timestamp")}).hint("rebalance", "place", "dt")
     .write.mode("overwrite").partitionBy("place", "dt").parquet(path))
    return f"{path}/place=staging", f"{path}/place=quarantine"


def write_dimension(values: DataFrame, described: DataFrame, name: str, path: str) -> DataFrame:
    """One row per distinct value of ``name``, null included, with a key and its description.

    ``described`` has at most one row per value. Keys are numbered within each
    task and can't collide; they are settled by writing the table, which is
    then read back.
    """
    key = f"{name}_key"
    members = values.select(name).union(described.select(name)).distinct()
    (members.join(described, name, "left").withColumn(key, F.monotonically_increasing_id())
     .write.mode("overwrite").parquet(path))
    return values.sparkSession.read.parquet(path)


def with_key(rows: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
    """``rows`` with the key of their ``name`` instead of its text; null finds its own member."""
    members = dimension.select(F.coalesce(name, F.lit("")).alias("_text"), F.col(name).isNull().alias("_none"), f"{name}_key")
    found = (F.coalesce(name, F.lit("")) == F.col("_text")) & (F.col(name).isNull() == F.col("_none"))
    return rows.join(members, found).drop(name, "_text", "_none")


def build_star_schema(spark: SparkSession, records: DataFrame, sources: DataFrame, catalog: DataFrame, path: str) -> None:
    """Write ``source`` and ``sku`` dimensions and the event facts that point to them under ``path``."""
    events = records.select("event_id", iso_date_text("timestamp").alias("dt"), "source",
                            F.col("payload.sku").alias("sku"), F.col("payload.amount").alias("amount"))
    source = write_dimension(events, sources.select("source", "owner"), "source", f"{path}/source")
    sku = write_dimension(events, catalog.select("sku", "category"), "sku", f"{path}/sku")
    write_zone(with_key(with_key(events, source, "source"), sku, "sku"), f"{path}/events")


def read_star_schema(spark: SparkSession, path: str) -> DataFrame:
    """The facts with the columns of their dimensions."""
    facts = read_zone(spark, f"{path}/events")
    return facts.join(spark.read.parquet(f"{path}/source"), "source_key").join(spark.read.parquet(f"{path}/sku"), "sku_key")
