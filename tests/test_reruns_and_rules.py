"""Reruns, re-landed objects and validity rules, with expected rows by hand."""

import datetime as dt
import json

import pytest
from shoreline.operators import serving
from shoreline.operators.arrays import array_elements
from shoreline.operators.arrivals import heartbeat_gaps
from shoreline.plans.keyed import KeyedTable
from shoreline.session import new_run_folder
from shoreline.sources.landing import land_records
from shoreline.sources.zones import write_zone

EVENT = "event_id string, timestamp string"


def land(spark, raw, key, *rows):
    land_records(spark.createDataFrame([(*r, key) for r in rows], f"{EVENT}, object_key string"), raw)


def event_schema(spark):
    return spark.createDataFrame([], EVENT).schema


def test_keyed_merge_takes_each_landing_once(spark):
    rows = spark.createDataFrame([(f"k{i % 3}", i, i) for i in range(8)], "id string, landing_id long, landed_at long")
    table = KeyedTable(spark, new_run_folder(spark, "keyed"), "id", ["landed_at", "landing_id"], buckets=4)
    assert table.merge(rows.where("landing_id < 4"))
    assert {(r.id, r.landing_id) for r in table.read().collect()} == {("k0", 3), ("k1", 1), ("k2", 2)}
    assert table.merge(rows) and not table.merge(rows)
    newest = {("k0", 6), ("k1", 7), ("k2", 5)}
    assert {(r.id, r.landing_id) for r in table.read().collect()} == newest
    assert not table.merge(spark.createDataFrame([(None, 9, 9)], rows.schema))
    assert {(r.id, r.landing_id) for r in table.read().collect()} == newest


def test_zone_refuses_to_overwrite_its_input(spark):
    path = new_run_folder(spark, "guard") + "/zone"
    zone = spark.createDataFrame([(1, "a")], "x int, dt string")
    write_zone(zone, path)
    for source in (path, path.replace("file:/", "file:///"), path + "/dt=a"):
        with pytest.raises(ValueError, match="is an input"):
            write_zone(zone.limit(0), path, inputs=[source])
    assert spark.read.parquet(path).count() == 1


def test_array_elements_keep_their_json_form(spark):
    docs = spark.createDataFrame([(1, '["a\\"b", null, 1.5, {"k": [1]}, true]'), (2, '[1] junk'), (3, "[]")], "id int, body string")
    got = [(r.id, r.pos, json.loads(r.element)) for r in array_elements(docs).collect()]
    assert got == [(1, 0, 'a"b'), (1, 1, None), (1, 2, 1.5), (1, 3, {"k": [1]}), (1, 4, True)]


def test_register_zone_with_names_that_need_quoting(spark):
    root = new_run_folder(spark, "quoted")
    df = spark.sql("SELECT named_struct('user-id', 1, 'é x', array(named_struct('a.b', 'v'))) AS `my-field`, DATE '2025-01-01' AS dt")
    write_zone(df, f"{root}/zone")
    serving.ensure_database(spark, "quoted_names", f"{root}/wh")
    serving.register_zone(spark, "quoted_names", "t", f"{root}/zone")
    assert spark.sql("SELECT `my-field`.`user-id`, `my-field`.`é x`[0].`a.b` FROM quoted_names.t").first()[:] == (1, "v")


def test_heartbeat_gaps_across_days(spark):
    beats = ["2025-01-01T00:00:00Z", "2025-01-01T00:01:00Z", "2025-01-01T12:00:00Z", "2025-01-04T00:00:00Z"]
    records = spark.createDataFrame([("heartbeat", "a", t) for t in beats], "message string, source string, timestamp string")
    feeds = spark.createDataFrame([("a", 60)], "source string, expected_interval_s int")
    got = sorted(r.gap_seconds for r in heartbeat_gaps(records, feeds).collect())
    assert got == [11 * 3600 + 59 * 60, 2.5 * 86400]
