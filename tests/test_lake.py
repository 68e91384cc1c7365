"""Zone lifecycle behaviour: landing, staging, curation, registration."""

import datetime as dt
import itertools
import json
import os

import pytest
from pyspark.sql import functions as F

from shoreline.jobs import rebuilds
from shoreline.jobs.common import table
from shoreline.operators import serving
from shoreline.operators.staging import stage
from shoreline.plans.maintenance import compact_zone
from shoreline.session import new_run_folder
from shoreline.sources.landing import land_lines, land_records, read_landed_lines
from shoreline.sources.zones import read_zone, write_zone
from tests.helpers import multiset


def _write_lines(spark, folder, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)


def test_time_rule_is_chosen_once_per_dataset(spark):
    df = spark.createDataFrame(
        [("2025-03-01T10:00:00Z", None, None), (None, "2025-03-02T10:00:00Z", None),
         (None, None, "1999")], "timestamp string, event_ts string, year string")
    rows = stage(df).collect()
    # event_ts exists, so timestamp is not renamed and year is ignored
    assert "timestamp" in rows[0].asDict() and [r.dt for r in rows] == [None, dt.date(2025, 3, 2), None]


def test_case_sensitive_time_column_falls_back_to_run_date(spark):
    df = spark.createDataFrame([("2025-03-01",)], "Timestamp string")
    assert stage(df, "2026-06-30").first().dt == dt.date(2026, 6, 30)


def test_zone_overwrite_drops_missing_dates(spark):
    path = new_run_folder(spark, "overwrite") + "/zone"
    two = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02")], "x int, d string") \
        .select("x", F.col("d").cast("date").alias("dt"))
    write_zone(two, path)
    write_zone(two.where("x = 1"), path)
    assert [r.dt for r in read_zone(spark, path).collect()] == [dt.date(2025, 1, 1)]


def test_landing_same_key_replaces_new_key_adds(spark):
    raw = new_run_folder(spark, "land") + "/raw"
    lines = "object_key string, line_no long, line string"
    land_lines(spark.createDataFrame([("a", 0, "one"), ("a", 1, " ")], lines), raw)
    land_lines(spark.createDataFrame([("b", 0, "two")], lines), raw)
    land_lines(spark.createDataFrame([("a", 0, "three")], lines), raw)
    got = sorted((r.object_key, r.line_no, r.line) for r in read_landed_lines(spark, raw).collect())
    assert got == [("a", 0, "three"), ("b", 0, "two")]


def test_register_again_shows_new_columns_and_drops_old_dates(spark):
    root = new_run_folder(spark, "register")
    serving.ensure_database(spark, "reg_test", f"{root}/wh")
    first = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02")], "x int, d string") \
        .select("x", F.col("d").cast("date").alias("dt"))
    write_zone(first, f"{root}/zone")
    serving.register_zone(spark, "reg_test", "t", f"{root}/zone")
    assert spark.table("reg_test.t").count() == 2
    second = spark.createDataFrame([(1, "y", "2025-01-03")], "x int, y string, d string") \
        .select("x", "y", F.col("d").cast("date").alias("dt"))
    write_zone(second, f"{root}/zone")
    serving.register_zone(spark, "reg_test", "t", f"{root}/zone")
    t = spark.table("reg_test.t")
    assert "y" in t.columns and [r.dt for r in t.collect()] == [dt.date(2025, 1, 3)]


def test_upsert_merge_equals_dedup_on_keys(spark, small_dir):
    merged = rebuilds.staging_upsert_merge(spark, small_dir)
    dedup = rebuilds.staging_dedup_latest(spark, small_dir)
    assert merged.count() == dedup.count()
    key = ["event_id", "landing_id"]
    assert multiset(merged.select(*key).collect()) == multiset(dedup.select(*key).collect())


def files_under(root, ending):
    return [os.path.join(folder, name) for folder, _, names in os.walk(root.removeprefix("file:")) for name in names if name.endswith(ending)]


def test_landed_objects_are_gzipped_and_keep_their_records(spark):
    root = new_run_folder(spark, "gzipped")
    rows = spark.createDataFrame([("k1", "line\nbreak \u00e9", None, (1.5, None)), ("k1", None, None, None), ("k2", "x", 2, (None, ["a"]))],
                                 "object_key string, text string, n long, nested struct<amount: double, tags: array<string>>")
    land_records(rows, f"{root}/raw")
    assert len(files_under(f"{root}/raw", ".gz")) == 2
    landed = spark.read.schema(rows.schema).json(f"{root}/raw")
    assert multiset(landed.select(rows.columns).collect()) == multiset(rows.collect())


def test_rebuild_diff_lands_each_object_once(spark, small_dir, monkeypatch):
    root = new_run_folder(spark, "landed_once")
    monkeypatch.setattr(rebuilds, "new_run_folder", lambda *_: root)
    rebuilds.staging_rebuild_diff(spark, small_dir)
    landings = table(spark, small_dir, "landings").where("kind in ('events', 'events_replay')").join(table(spark, small_dir, "event_records"), "landing_id", "left_semi")
    assert len(files_under(root, ".json.gz") + files_under(root, ".txt.gz")) == landings.select("object_key").distinct().count()


def test_rebuild_diff_counts_repeats_and_tells_null_from_text(spark):
    schema = "a string, nested struct<x: long>, dt date"
    day = dt.date(2025, 1, 1)
    before = spark.createDataFrame([("r", (1,), day), ("r", (1,), day), (None, None, day), ("n", (None,), None)], schema)
    after = spark.createDataFrame([("r", (1,), day), ("null", None, day), ("n", None, None)], schema)
    got = {r.dt: (r.rows_before, r.rows_after, r.added, r.removed) for r in rebuilds.rebuild_diff(before, after).collect()}
    assert got == {day: (3, 2, 1, 2), None: (1, 1, 1, 1)}


def test_zones_are_written_with_zstd(spark):
    root = new_run_folder(spark, "codec")
    rows = spark.range(3).withColumn("dt", F.lit("2025-01-01").cast("date"))
    write_zone(rows, f"{root}/zone")
    compact_zone(spark, f"{root}/zone", f"{root}/compacted")
    for zone in ("zone", "compacted"):
        assert files_under(f"{root}/{zone}", ".zstd.parquet") and not files_under(f"{root}/{zone}", ".snappy.parquet")
