"""Union schema, drift, forecast and sku profiles against expected rows written by hand."""

import datetime as dt

from pyspark.sql import functions as F
from shoreline.operators.models import forecast_daily_volume, sku_profiles


def test_forecast_covers_null_source_and_weekdays(spark):
    # Ten rows on Mondays, two on other days, over twelve whole weeks from a Monday.
    days = [dt.date(2025, 1, 6) + dt.timedelta(i) for i in range(84)]
    rows = [(s, d.isoformat()) for s in (None, "api") for d in days for _ in range(10 if d.weekday() == 0 else 2)]
    staged = spark.createDataFrame(rows, "source string, dt string").withColumn("dt", F.col("dt").cast("date"))
    out = forecast_daily_volume(staged, 14).collect()
    assert len(out) == 28 and {r.source for r in out} == {None, "api"}
    for r in out:
        assert abs(r.forecast_rows - (10 if r.dt.weekday() == 0 else 2)) < 1.5
        assert r.held_out_error < 0.2


def test_region_shares_add_up(spark):
    staged = spark.sql("""SELECT named_struct('sku', 's', 'amount', 1.0D, 'region', r, 'tags', array('vip')) AS payload
                          FROM VALUES ('x'), ('x'), ('y'), (NULL) AS t(r)""")
    row = sku_profiles(staged, ["vip"], ["x", "y"]).first()
    assert (row.region_0, row.region_1, row.region_none, row.tag_0) == (0.5, 0.25, 0.25, 1.0)
