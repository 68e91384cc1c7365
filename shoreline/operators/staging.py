"""Staging rules: turn raw records into rows with a partition date.

The time rule is chosen once per dataset from the columns it has, never per
row:

1. a ``timestamp`` column is renamed ``event_ts`` unless ``event_ts`` exists;
2. ``dt`` comes from ``event_ts`` if present (ISO-8601 text, or epoch seconds
   in a numeric column), else from ``year`` (read as text, 1 January of that
   year), else every row gets the run date.

Column names are matched exactly and case-sensitively. Every row is kept:
nothing is filtered, flattened or deduplicated, and a row whose time cannot
be read gets a NULL ``dt``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.functions.time import event_date, year_partition_date

TIME_COLUMN = "event_ts"
LEGACY_TIME_COLUMN = "timestamp"
YEAR_COLUMN = "year"
PARTITION_COLUMN = "dt"


def normalize_time_column(df: DataFrame, source: str = LEGACY_TIME_COLUMN,
                          target: str = TIME_COLUMN) -> DataFrame:
    """Rename ``source`` to ``target`` when the first exists and the second does not."""
    if source in df.columns and target not in df.columns:
        return df.withColumnRenamed(source, target)
    return df


def date_rule(df: DataFrame) -> str:
    """Which rule gives ``dt`` for this dataset: event_ts, year or run_date."""
    if TIME_COLUMN in df.columns:
        return TIME_COLUMN
    if YEAR_COLUMN in df.columns:
        return YEAR_COLUMN
    return "run_date"


def partition_date(df: DataFrame, run_date: _dt.date | str | None = None):
    """The ``dt`` expression for this dataset, following :func:`date_rule`."""
    rule = date_rule(df)
    if rule == TIME_COLUMN:
        return event_date(TIME_COLUMN, df.schema[TIME_COLUMN].dataType)
    if rule == YEAR_COLUMN:
        return year_partition_date(YEAR_COLUMN)
    if run_date is None:
        return F.current_date()
    return F.lit(run_date).cast("date")


def with_partition_date(df: DataFrame, run_date: _dt.date | str | None = None) -> DataFrame:
    """Add (or overwrite) ``dt`` following the dataset's time rule."""
    return df.withColumn(PARTITION_COLUMN, partition_date(df, run_date))


def stage(df: DataFrame, run_date: _dt.date | str | None = None) -> DataFrame:
    """Raw records to staging rows: time column normalised, ``dt`` added."""
    return with_partition_date(normalize_time_column(df), run_date)


def stage_events(records: DataFrame) -> DataFrame:
    """Stage event records that keep their other columns (``landing_id`` too).

    The same rule as :func:`stage` for event data read from a table instead
    of the raw zone.
    """
    return stage(records)
