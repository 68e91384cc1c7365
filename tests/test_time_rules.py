import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoreline.functions.time import iso_date_text, iso_instant, utc_hour, year_partition_date

D = dt.date

EVENT_CASES = [
    ("2025-03-01T10:00:00+00:00", D(2025, 3, 1)),
    ("2025-03-01 10:00:00", D(2025, 3, 1)),
    ("2025-03-01", D(2025, 3, 1)),
    ("2025-03-01T10:00:00.123456Z", D(2025, 3, 1)),
    ("2025-03-01T10:00:00", D(2025, 3, 1)),
    ("2025-03-01T23:30:00-05:00", D(2025, 3, 2)),
    ("2025-03-01T00:30:00+05:30", D(2025, 2, 28)),
    ("2025", None), ("1740823200", None), ("03/01/2025 10:00", None),
    ("2025-02-30", None), ("", None), (None, None), ("10:00:00", None),
    ("2025-03-01Z", None), ("2025-03-01T10:00", None),
]

YEAR_CASES = [
    ("1999", D(1999, 1, 1)), ("1880-01-01T00:00:00.000", D(1880, 1, 1)),
    ("1880-06-15T00:00:00.000", D(1880, 6, 15)), ("0860", D(860, 1, 1)),
    ("0860-01-01T00:00:00.000", D(860, 1, 1)),
    ("860", None), ("1999.0", None), ("1880-06-15", None), ("unknown", None), (None, None),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_event_dates_do_not_depend_on_session_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame(EVENT_CASES, "s string, want date")
        got = df.select("want", iso_date_text("s").alias("got")).collect()
        assert [r.got for r in got] == [r.want for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_year_dates(spark):
    df = spark.createDataFrame(YEAR_CASES, "y string, want date")
    got = df.select("want", year_partition_date("y").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_utc_hour_truncates_instant(spark):
    df = spark.createDataFrame([("2025-03-01T10:59:59.999+05:30",)], "s string")
    row = df.select(F.unix_seconds(utc_hour(iso_instant("s"))).alias("h")).first()
    assert row.h == int(dt.datetime(2025, 3, 1, 5, 0, tzinfo=dt.timezone.utc).timestamp())
