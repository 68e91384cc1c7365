"""Shareable extracts and file inventories on small made-up rows."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from shoreline.jobs import rebuilds, warehouse
from shoreline.operators.sharing import pseudonym, shareable_events
from shoreline.plans.inventory import file_inventory
from shoreline.session import new_run_folder

RECORD = ("landing_id long, event_id string, message string, payload struct<amount:double,nested:struct<note:string>,"
          "region:string,sku:string,tags:array<string>>, raw_blob string, source string, timestamp string")
SECRET = b"made up for this test"


def test_shareable_events(spark):
    full = (1.5, ("a",), "eu-west-1", "SKU-1", ["vip"])
    rows = [(1, "evt-1", "heartbeat", full, "free text", "api", "2025-03-01T23:30:00-05:00"),
            (2, "evt-1", "Heartbeat", None, None, None, "03/01/2025 10:00"),
            (3, "EVT-1", None, (None, None, None, None, None), None, "api", None),
            (4, "", "call Ms. X", full, None, "api", "2025-03-01"),
            (5, None, "heartbeat", full, None, "api", "2025-03-01")]
    shared = shareable_events(spark.createDataFrame(rows, RECORD), SECRET)
    name = lambda text: hmac.new(SECRET, text.encode(), hashlib.sha256).hexdigest()
    some, none = (1.5, "eu-west-1", "SKU-1", ["vip"]), (None, None, None, None)
    assert sorted(map(tuple, shared.collect()), key=str) == sorted([
        (name("evt-1"), dt.date(2025, 3, 2), "api", "heartbeat", *some), (name("evt-1"), None, None, "other", *none),
        (name("EVT-1"), None, "api", None, *none), (name(""), dt.date(2025, 3, 1), "api", "other", *some),
        (None, dt.date(2025, 3, 1), "api", "heartbeat", *some)], key=str)


def test_secret_stays_out_of_plans(spark):
    ids = spark.createDataFrame([("evt-1",)], "id string").select(pseudonym("id", SECRET))
    plan = ids._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()
    with pytest.raises(ValueError):
        pseudonym("id", b"")


def test_extracts_join_only_under_one_secret(spark, small_dir):
    ids = lambda secret: {r.pseudo_id for r in warehouse.shareable_event_extract(spark, small_dir, secret).select("pseudo_id").distinct().collect()}
    assert ids(SECRET) == ids(SECRET)
    assert ids(SECRET) & ids(b"another") <= {None}
    assert ids(None) & ids(None) <= {None}


def test_file_inventory_counts_files_and_rows(spark):
    path = new_run_folder(spark, "inventory")
    rows = spark.range(30).select("id", F.when(F.col("id") < 20, F.lit("2025-01-01").cast("date")).alias("dt"))
    for part in range(3):
        rows.where(F.col("id") % 3 == part).coalesce(1).write.mode("append").partitionBy("dt").parquet(path)
    got = {r.dt: r for r in file_inventory(spark, path).collect()}
    assert {d: (r.n_rows, r.n_files, r.over_limit) for d, r in got.items()} == {
        None: (10, 3, True), dt.date(2025, 1, 1): (20, 3, True)}
    assert not file_inventory(spark, path, file_bytes=1).where("over_limit").count()


def test_inventory_after_each_write(spark, small_dir):
    landed = spark.read.parquet(f"{small_dir}/landings.parquet").join(
        spark.read.parquet(f"{small_dir}/event_records.parquet"), "landing_id", "left_semi")
    last = landed.agg(F.date_format(F.max("landed_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")).first()[0]
    found = rebuilds.staging_file_inventory(spark, small_dir, last).collect()
    rows = lambda write: {r.dt: r.n_rows for r in found if r.write == write}
    assert rows("add") == rows("compact")
    assert 0 < sum(rows("build").values()) < sum(rows("add").values())
    assert sum(rows("add").values()) == spark.read.parquet(f"{small_dir}/event_records.parquet").count()
    assert not any(r.over_limit for r in found if r.write == "compact") and all(r.n_files > 0 for r in found)
