"""Jobs on arrivals: landings, lags, replays, watermarks and feed heartbeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoreline.jobs.common import table
from shoreline.jobs.sql import EVENT_TIME
from shoreline.operators import arrivals
from shoreline.sources.landing import landing_versions


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed more than 48 hours after their event time, by landing day and source."""
    return arrivals.late_arrivals(table(spark, data_dir, "event_records"),
                                  table(spark, data_dir, "landings"), 48.0)


LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT CAST(timezone('UTC', l.landed_at) AS DATE) AS landed_date, e.source,
             (epoch_us(l.landed_at) - epoch_us({EVENT_TIME.replace('timestamp', 'e.timestamp')}
              AT TIME ZONE 'UTC')) / 3600000000.0 AS lag
           FROM event_records e JOIN landings l USING (landing_id))
SELECT landed_date, source, count(*) AS n_late, max(lag) AS max_lag_hours
FROM r WHERE lag > 48 GROUP BY ALL
"""


def landing_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 95th and 99th percentile landing lag in hours per source."""
    return arrivals.landing_lag_percentiles(table(spark, data_dir, "event_records"),
                                            table(spark, data_dir, "landings"))


LANDING_LAG_PERCENTILES_SQL = f"""
WITH r AS (SELECT e.source,
             (epoch_us(l.landed_at) - epoch_us({EVENT_TIME.replace('timestamp', 'e.timestamp')}
              AT TIME ZONE 'UTC')) / 3600000000.0 AS lag
           FROM event_records e JOIN landings l USING (landing_id)),
k AS (SELECT source, lag, row_number() OVER (PARTITION BY source ORDER BY lag) AS rk,
             count(*) OVER (PARTITION BY source) AS n FROM r WHERE lag IS NOT NULL)
SELECT source, any_value(n) AS n_rows,
       min(lag) FILTER (WHERE rk >= greatest(ceil(0.5 * n), 1)) AS p50_hours,
       min(lag) FILTER (WHERE rk >= greatest(ceil(0.95 * n), 1)) AS p95_hours,
       min(lag) FILTER (WHERE rk >= greatest(ceil(0.99 * n), 1)) AS p99_hours
FROM k GROUP BY source
"""


def current_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landing backs each raw key, and which landing replaced each one."""
    return landing_versions(table(spark, data_dir, "landings"))


CURRENT_RAW_OBJECTS_SQL = """
SELECT landing_id, object_key,
       lead(landing_id) OVER w IS NULL AS is_current, lead(landing_id) OVER w AS replaced_by,
       count(*) OVER (PARTITION BY object_key) AS versions
FROM landings WINDOW w AS (PARTITION BY object_key ORDER BY landed_at, landing_id)
"""


def landing_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day and kind: objects landed, keys landed again, items brought."""
    items = {name: table(spark, data_dir, name)
             for name in ("event_records", "event_lines", "array_files", "year_records")}
    counts = arrivals.landing_item_counts(items)
    return arrivals.landing_summary_by_day(table(spark, data_dir, "landings"), counts)


def replay_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each replay landing, how many of its records were landed before."""
    return arrivals.replay_overlap(table(spark, data_dir, "event_records"),
                                   table(spark, data_dir, "landings")).select(
        "landing_id", "landed_at", "n_rows", "n_seen", "n_seen_id", "seen_share")


def late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing, the rows a two-hour event-time watermark would drop."""
    from pyspark.sql import functions as F
    landings = table(spark, data_dir, "landings").where(
        F.col("kind").isin("events", "events_replay"))
    return arrivals.late_rows_dropped(table(spark, data_dir, "event_records"), landings, 2.0)


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences between heartbeats longer than three expected intervals."""
    return arrivals.heartbeat_gaps(table(spark, data_dir, "event_records"),
                                   table(spark, data_dir, "feed_sources"), 3.0)


LATE_ROWS_DROPPED_SQL = f"""
WITH t AS (SELECT e.landing_id, l.landed_at, {EVENT_TIME.replace('timestamp', 'e.timestamp')} AS et
           FROM event_records e JOIN landings l USING (landing_id)
           WHERE l.kind IN ('events', 'events_replay')),
lm AS (SELECT landing_id, landed_at, max(et) AS m FROM t GROUP BY ALL),
wm AS (SELECT landing_id, max(m) OVER (ORDER BY landed_at, landing_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          - INTERVAL 2 HOUR AS watermark FROM lm)
SELECT t.landing_id, count(*) AS n_late, any_value(wm.watermark) AS watermark,
       min(t.et) AS oldest_event_ts
FROM t JOIN wm USING (landing_id) WHERE t.et < wm.watermark GROUP BY t.landing_id
"""


HEARTBEAT_GAPS_SQL = f"""
WITH b AS (SELECT DISTINCT e.source, f.expected_interval_s, {EVENT_TIME} AS t
           FROM event_records e JOIN feed_sources f ON e.source = f.source
           WHERE e.message = 'heartbeat' AND {EVENT_TIME} IS NOT NULL),
g AS (SELECT source, expected_interval_s, t AS gap_start,
             lead(t) OVER (PARTITION BY source ORDER BY t) AS gap_end FROM b)
SELECT source, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE gap_end IS NOT NULL
  AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 3 * expected_interval_s
"""

LANDING_SUMMARY_BY_DAY_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at, landing_id)
                       AS ver FROM landings),
items AS (SELECT landing_id, count(*) AS n FROM (
            SELECT landing_id FROM event_records UNION ALL SELECT landing_id FROM event_lines
            UNION ALL SELECT landing_id FROM array_files UNION ALL SELECT landing_id FROM year_records)
          GROUP BY 1)
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, kind, count(*) AS n_landings,
       count(*) FILTER (WHERE ver > 1) AS n_relanded, CAST(coalesce(sum(i.n), 0) AS BIGINT) AS n_items
FROM v LEFT JOIN items i USING (landing_id) GROUP BY ALL
"""
