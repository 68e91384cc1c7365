"""Payment links, text index, star schema, quality gate and replaced files on small made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoreline.jobs import warehouse as jobs
from shoreline.jobs.common import table
from shoreline.operators import payments, text_index, warehouse
from shoreline.session import new_run_folder
from shoreline.sources.landing import land_versions, read_versions

RECORD = "landing_id long, event_id string, message string, payload struct<amount:double,sku:string>, raw_blob string, source string, timestamp string"


def event(spark, *rows):
    return spark.createDataFrame([(i, e, m, p, b, s, t) for i, (e, m, p, b, s, t) in enumerate(rows)], RECORD)


def test_failures_find_the_latest_order(spark):
    order = lambda e, sku, at: (e, "order_created", (1.0, sku), None, "x", at)
    failed = lambda e, sku, at: (e, "payment_failed", (1.0, sku), None, "x", at)
    rows = event(spark, order("b", "s", "2025-01-01T10:00:00Z"), order("a", "s", "2025-01-01T10:00:00+00:00"), order(None, "s", "2025-02-01"),
                 order("z", "S", "2025-03-01"), order("q", None, "2025-01-01"), failed("same", "s", "2025-01-01T10:00:00"),
                 failed("next", "s", "2025-01-01T10:00:01"), failed("far", "s", "2025-01-30"), failed("late", "s", "2025-04-01"),
                 failed("early", "s", "2025-01-01T09:59:59"), failed("none", "t", "2025-04-01"), failed("null", None, "2025-04-01"),
                 failed("undated", "s", "soon"), ("other", "Payment_failed", (1.0, "s"), None, "x", "2025-04-01"))
    got = {r.event_id: (r.ordered_at and r.ordered_at.date(), r.order_event_id) for r in payments.link_failures(rows).collect()}
    first = (dt.date(2025, 1, 1), "a")
    assert got == {"same": first, "next": first, "far": first, "late": (dt.date(2025, 2, 1), None), "early": (None, None), "none": (None, None)}


def test_one_word_is_found_in_one_folder(spark):
    rows = event(spark, ("e", "Timeout in frame:4821", None, "TIMEOUT timeout_2", "s", ""), ("e", None, None, "Überlauf überlauf ١٢", "s", ""),
                 ("e", None, None, None, "s", ""), ("e", "É e 007", None, "7", "s", ""))
    path = new_run_folder(spark, "index")
    text_index.write_index(text_index.word_landings(rows.union(rows.limit(1))), path)
    got = {(r.word, r.landing_id): r.n_rows for r in text_index.read_index(spark, path).collect()}
    assert got == {("timeout", 0): 2, ("in", 0): 2, ("frame", 0): 2, ("4821", 0): 2, ("2", 0): 2, ("überlauf", 1): 1, ("١٢", 1): 1,
                   ("é", 3): 1, ("e", 3): 1, ("007", 3): 1, ("7", 3): 1}
    found = text_index.find_word(spark, path, "ÜBERLAUF")
    assert [tuple(r) for r in found.collect()] == [(1, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,überlauf)" in plan


def test_star_schema_keys(spark, data_root):
    for scale in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, scale)
        rows = jobs.event_star_schema(spark, data_dir)
        assert rows.count() == table(spark, data_dir, "event_records").count()
        for name in ("source", "sku"):
            pairs = rows.select(f"{name}_key", name).distinct()
            assert pairs.where(f"{name}_key is null").isEmpty()
            assert pairs.count() == rows.select(name).distinct().count() == rows.select(f"{name}_key").distinct().count()
        wrong = rows.join(table(spark, data_dir, "sku_catalog").select("sku", F.col("category").alias("c")), "sku", "left").where("not (category <=> c)")
        assert wrong.isEmpty()


def test_gate_stages_what_it_does_not_quarantine(spark, small_dir):
    records = table(spark, small_dir, "event_records")
    checked = warehouse.with_faults(records, table(spark, small_dir, "feed_sources"), table(spark, small_dir, "sku_catalog"))
    staged, quarantine = (spark.read.parquet(p) for p in warehouse.publish_checked(checked, new_run_folder(spark, "gate")))
    assert "dt" in staged.columns and staged.where("size(faults) > 0 or dt is null").isEmpty()
    both = staged.select(records.columns).unionAll(quarantine.select(records.columns))
    assert both.exceptAll(records).isEmpty() and records.exceptAll(both).isEmpty()


def feed(spark, root, landings):
    """Land files given as (landing_id, key, lines) and notify the stream."""
    lines = [(i, n, text) for i, _, texts in landings for n, text in enumerate(texts)]
    if lines:
        land_versions(spark.createDataFrame(lines, "landing_id long, line_no long, line string"), f"{root}/raw")
    notices = [(i, key, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)) for i, key, _ in landings]
    spark.createDataFrame(notices, "landing_id long, object_key string, landed_at timestamp").write.mode("append").parquet(f"{root}/arrivals")


def test_versions_are_found_by_folders_of_neighbouring_landings(spark):
    raw = new_run_folder(spark, "versions") + "/raw"
    ids = [1, 999, 1000, 5_000_000_001]
    land_versions(spark.createDataFrame([(i, n, f"{i}-{n}") for i in ids for n in (1, 0)], "landing_id long, line_no long, line string"), raw)
    folders = sorted(int(x.split("=")[1]) for x in os.listdir(raw.removeprefix("file:")) if "=" in x)
    assert folders == [0, 1, 5_000_000]
    got = sorted((r.landing_id, r.line_no, r.line) for r in read_versions(spark, raw, [999, 1000, 1001]).collect())
    assert got == [(i, n, f"{i}-{n}") for i in (999, 1000) for n in (0, 1)]
    assert read_versions(spark, raw, [77_000]).isEmpty()
