"""Event-time streams against a brute-force replay; sketches and exact ranks."""

import datetime as dt
import math
import os
import random

import duckdb
from pyspark.sql import functions as F

from shoreline.jobs import arrivals
from shoreline.jobs.sql import EVENT_TIME
from shoreline.operators.arrays import array_elements, with_ingest_id, with_record


def _replayed_rows(data_dir):
    """(landing order, event_time, source, message, event_id) by plain Python."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"""
        SELECT l.landed_at, l.landing_id, {EVENT_TIME.replace('timestamp', 'e.timestamp')} AS t,
               e.source, e.message, e.event_id
        FROM '{data_dir}/event_records.parquet' e JOIN '{data_dir}/landings.parquet' l
          USING (landing_id) WHERE l.kind IN ('events', 'events_replay')
        ORDER BY l.landed_at, l.landing_id""").fetchall()
    kept, latest, current, batch_max = [], None, None, None
    for landed_at, lid, t, source, message, event_id in rows:
        if (landed_at, lid) != current:
            if batch_max is not None:
                latest = batch_max if latest is None else max(latest, batch_max)
            current, batch_max = (landed_at, lid), None
        if t is not None:
            batch_max = t if batch_max is None else max(batch_max, t)
        mark = None if latest is None else latest - dt.timedelta(hours=2)
        if t is not None and (mark is None or t >= mark):
            kept.append((t, source, message, event_id, lid))
    return kept


def test_late_rows_dropped_counts_match_replay(spark, small_dir):
    total_kept = len(_replayed_rows(small_dir))
    late = arrivals.late_rows_dropped(spark, small_dir).agg(F.sum("n_late")).first()[0] or 0
    con = duckdb.connect()
    timed = con.execute(f"""SELECT count(*) FROM '{small_dir}/event_records.parquet' e
        JOIN '{small_dir}/landings.parquet' l USING (landing_id)
        WHERE l.kind IN ('events','events_replay') AND {EVENT_TIME} IS NOT NULL""").fetchone()[0]
    assert total_kept + late == timed


def test_ingest_ids_keep_explicit_nulls_and_values(spark):
    # Made-up array document for the test.
    docs = spark.createDataFrame([(1, '[{}, {"_ingest_id": null}, {"_ingest_id": "keep", "a": 1}]'),
                                  (2, '{"not": "an array"}'), (3, '[{"cut": ')],
                                 "landing_id long, body string")
    out = with_record(with_ingest_id(array_elements(docs), "rec")).orderBy("landing_id", "pos").collect()
    assert [(r.landing_id, r.pos, r._ingest_id) for r in out] == [
        (1, 0, "rec-00000"), (1, 1, None), (1, 2, "keep")]
    assert out[0].record == '{"_ingest_id":"rec-00000"}'
