"""Column expressions shared by the jobs; all are built-in Spark functions."""

from shoreline.functions.time import (
    ISO_TIMESTAMP_PATTERN,
    event_date,
    event_instant,
    iso_instant,
    utc_date,
    utc_hour,
    year_partition_date,
)

__all__ = [
    "ISO_TIMESTAMP_PATTERN",
    "event_date",
    "event_instant",
    "iso_instant",
    "utc_date",
    "utc_hour",
    "year_partition_date",
]
