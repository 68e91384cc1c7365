"""Analysis jobs over the event records, staged in place.

Each job stages ``event_records`` with the lake's rules (``timestamp`` as
``event_ts``, ``dt`` from it) and runs one report. The ``*_SQL`` constants
state the same results in DuckDB SQL over the input tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.jobs.common import staged_events, table
from shoreline.jobs.sql import EVENT_DT, EVENT_TIME
from shoreline.operators import payload, quality, sketches, volumes


def message_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and source, rows per message type and each type's share."""
    return volumes.message_mix(staged_events(spark, data_dir)).select(
        "dt", "source", "message", "n_rows", "share")


MESSAGE_MIX_BY_DAY_SQL = f"""
WITH s AS (SELECT {EVENT_DT} AS dt, source, message FROM event_records),
c AS (SELECT dt, source, message, count(*) AS n_rows FROM s GROUP BY ALL)
SELECT dt, source, message, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY dt, source) AS share FROM c
"""


def region_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows and amount per payload region, missing regions as NULL."""
    return payload_region(staged_events(spark, data_dir))


def payload_region(staged: DataFrame) -> DataFrame:
    return volumes.region_breakdown(staged).select("dt", "region", "n_rows", "total_amount")


REGION_BREAKDOWN_SQL = f"""
SELECT {EVENT_DT} AS dt, payload.region AS region, count(*) AS n_rows,
       sum(payload.amount) AS total_amount
FROM event_records GROUP BY ALL
"""


def sku_daily_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total and average amount per day and sku."""
    return volumes.sku_daily_amount(staged_events(spark, data_dir)).select(
        "dt", "sku", "n_rows", "total_amount", "avg_amount")


SKU_DAILY_AMOUNT_SQL = f"""
SELECT {EVENT_DT} AS dt, payload.sku AS sku, count(*) AS n_rows,
       sum(payload.amount) AS total_amount, avg(payload.amount) AS avg_amount
FROM event_records GROUP BY ALL
"""


def top_skus_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 skus with the largest total amount, ranked."""
    return volumes.top_skus_by_amount(staged_events(spark, data_dir), 20)


TOP_SKUS_BY_AMOUNT_SQL = """
WITH t AS (SELECT payload.sku AS sku, sum(payload.amount) AS total_amount, count(*) AS n_rows
           FROM event_records WHERE payload.sku IS NOT NULL GROUP BY 1
           HAVING sum(payload.amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, sku) AS INTEGER) AS rank,
       sku, total_amount, n_rows
FROM t ORDER BY total_amount DESC, sku LIMIT 20
"""


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount per calendar month and product category."""
    return payload.category_revenue_by_month(
        staged_events(spark, data_dir), table(spark, data_dir, "sku_catalog")).select(
        "month", "category", "n_rows", "total_amount")


CATEGORY_REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {EVENT_DT}) AS DATE) AS month, c.category,
       count(*) AS n_rows, sum(e.payload.amount) AS total_amount
FROM event_records e LEFT JOIN sku_catalog c ON e.payload.sku = c.sku GROUP BY ALL
"""


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying each tag, per source, and their share of the source's rows."""
    return payload.tag_frequencies(staged_events(spark, data_dir)).select(
        "source", "tag", "n_rows", "share")


TAG_FREQUENCIES_SQL = """
WITH t AS (SELECT source, unnest(list_distinct(payload.tags)) AS tag FROM event_records),
c AS (SELECT source, tag, count(*) AS n_rows FROM t GROUP BY ALL),
s AS (SELECT source, count(*) AS total FROM event_records GROUP BY ALL)
SELECT c.source, c.tag, c.n_rows, c.n_rows / s.total AS share
FROM c JOIN s ON c.source IS NOT DISTINCT FROM s.source
"""


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding each unordered pair of different tags."""
    return payload.tag_pairs(staged_events(spark, data_dir)).select("tag_a", "tag_b", "n_rows")


TAG_PAIRS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, list_distinct(payload.tags) AS tags
           FROM event_records),
t AS (SELECT rid, unnest(tags) AS tag FROM r)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_rows
FROM t a JOIN t b ON a.rid = b.rid AND a.tag < b.tag GROUP BY ALL
"""


def payment_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily failed payments against orders created plus failures, per source."""
    return payload.payment_failure_rate(staged_events(spark, data_dir)).select(
        "dt", "source", "n_orders", "n_failed", "failure_rate")


PAYMENT_FAILURE_RATE_SQL = f"""
WITH c AS (SELECT {EVENT_DT} AS dt, source,
                  count(*) FILTER (WHERE message = 'order_created') AS n_orders,
                  count(*) FILTER (WHERE message = 'payment_failed') AS n_failed
           FROM event_records WHERE message IN ('order_created', 'payment_failed') GROUP BY ALL)
SELECT dt, source, n_orders, n_failed, n_failed / (n_orders + n_failed) AS failure_rate FROM c
"""


def raw_blob_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw blob kinds per source, with tail numbers summed and the longest blob."""
    return payload.raw_blob_profile(staged_events(spark, data_dir)).select(
        "source", "kind", "n_rows", "sum_tail", "max_chars")


RAW_BLOB_PROFILE_SQL = """
WITH k AS (SELECT source, raw_blob,
             CASE WHEN raw_blob IS NULL THEN 'null'
                  WHEN regexp_full_match(raw_blob, 'unparsed tail [0-9]+') THEN 'tail'
                  WHEN starts_with(raw_blob, 'trace ') THEN 'trace'
                  WHEN starts_with(raw_blob, '{') THEN 'fragment' ELSE 'other' END AS kind
           FROM event_records)
SELECT source, kind, count(*) AS n_rows,
       CAST(sum(CASE WHEN kind = 'tail'
                     THEN CAST(regexp_extract(raw_blob, '([0-9]+)$', 1) AS HUGEINT) END) AS BIGINT)
         AS sum_tail,
       CAST(max(length(raw_blob)) AS INTEGER) AS max_chars
FROM k GROUP BY ALL
"""


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event records with the payload flattened into plain columns."""
    return payload.flatten_payload(staged_events(spark, data_dir))


FLATTEN_PAYLOAD_SQL = f"""
SELECT landing_id, event_id, timestamp AS event_ts, {EVENT_DT} AS dt, source, message,
       payload.amount AS amount, payload.region AS region, payload.sku AS sku,
       payload.nested.note AS note, array_to_string(payload.tags, ',') AS tags,
       CAST(len(payload.tags) AS INTEGER) AS n_tags, raw_blob
FROM event_records
"""


def hourly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct ids per UTC hour and source."""
    return volumes.hourly_volumes(staged_events(spark, data_dir)).select(
        "hour", "source", "n_rows", "n_distinct_ids")


HOURLY_VOLUMES_SQL = f"""
SELECT date_trunc('hour', {EVENT_TIME}) AS hour, source, count(*) AS n_rows,
       count(DISTINCT event_id) AS n_distinct_ids
FROM event_records WHERE {EVENT_TIME} IS NOT NULL GROUP BY ALL
"""

_DAILY_SQL = f"""daily AS (SELECT source, {EVENT_DT} AS dt, count(*) AS n_rows
                 FROM event_records WHERE {EVENT_DT} IS NOT NULL GROUP BY ALL)"""


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's daily rows against its previous calendar day."""
    return volumes.day_over_day(staged_events(spark, data_dir))


DAY_OVER_DAY_CHANGE_SQL = f"""
WITH {_DAILY_SQL}
SELECT d.source, d.dt, d.n_rows, coalesce(p.n_rows, 0) AS prev_rows,
       d.n_rows - coalesce(p.n_rows, 0) AS change,
       CASE WHEN coalesce(p.n_rows, 0) <> 0 THEN (d.n_rows - p.n_rows) / p.n_rows END AS pct_change
FROM daily d LEFT JOIN daily p
  ON d.source IS NOT DISTINCT FROM p.source AND p.dt = d.dt - INTERVAL 1 DAY
"""


def rolling_7day_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series per source with the trailing seven-day total."""
    return volumes.rolling_7day(staged_events(spark, data_dir)).select(
        "source", "dt", "n_rows", "rolling_7d")


_SERIES_SQL = f"""{_DAILY_SQL},
spans AS (SELECT source, min(dt) AS lo, max(dt) AS hi FROM daily GROUP BY ALL),
days AS (SELECT source, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS dt
         FROM spans),
series AS (SELECT d.source, d.dt, coalesce(c.n_rows, 0) AS n_rows FROM days d
           LEFT JOIN daily c ON d.source IS NOT DISTINCT FROM c.source AND d.dt = c.dt)"""

ROLLING_7DAY_VOLUMES_SQL = f"""
WITH {_SERIES_SQL}
SELECT source, dt, n_rows,
       CAST(sum(n_rows) OVER (PARTITION BY source ORDER BY dt
                              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM series
"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days departing from the trailing 28-day level by over three deviations."""
    return volumes.volume_anomalies(staged_events(spark, data_dir))


VOLUME_ANOMALIES_SQL = f"""
WITH {_SERIES_SQL},
scored AS (SELECT source, dt, n_rows,
             avg(n_rows) OVER w AS mean_28, stddev_pop(n_rows) OVER w AS std_28,
             dt - min(dt) OVER (PARTITION BY source) AS age
           FROM series
           WINDOW w AS (PARTITION BY source ORDER BY dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT source, dt, n_rows, mean_28, std_28, (n_rows - mean_28) / std_28 AS z
FROM scored WHERE n_rows > 0 AND age >= 28 AND std_28 > 0 AND abs(n_rows - mean_28) > 3 * std_28
"""


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per day and source, per day, and overall, in one result."""
    return volumes.volume_rollup(staged_events(spark, data_dir))


VOLUME_ROLLUP_SQL = f"""
WITH s AS (SELECT {EVENT_DT} AS dt, source FROM event_records)
SELECT 'day_source' AS level, dt, source, count(*) AS n_rows FROM s GROUP BY dt, source
UNION ALL SELECT 'day', dt, NULL, count(*) FROM s GROUP BY dt
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM s
"""


def per_day_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's three sources with the most rows, ranked."""
    return volumes.per_day_top_sources(staged_events(spark, data_dir), 3)


PER_DAY_TOP_SOURCES_SQL = f"""
WITH {_DAILY_SQL},
r AS (SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY n_rows DESC,
                                         source ASC NULLS FIRST) AS INTEGER) AS rank,
             source, n_rows FROM daily)
SELECT dt, rank, source, n_rows FROM r WHERE rank <= 3
"""


def region_pivot_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source with row counts per payload region."""
    return volumes.region_pivot(staged_events(spark, data_dir)).select(
        "source", "us_east_1", "eu_west_1", "ap_south_1", "no_region", "other_region", "total")


REGION_PIVOT_BY_SOURCE_SQL = """
SELECT source,
  count(*) FILTER (WHERE payload.region = 'us-east-1') AS us_east_1,
  count(*) FILTER (WHERE payload.region = 'eu-west-1') AS eu_west_1,
  count(*) FILTER (WHERE payload.region = 'ap-south-1') AS ap_south_1,
  count(*) FILTER (WHERE payload.region IS NULL) AS no_region,
  count(*) FILTER (WHERE payload.region NOT IN ('us-east-1', 'eu-west-1', 'ap-south-1'))
    AS other_region,
  count(*) AS total
FROM event_records GROUP BY ALL
"""


def sku_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sku: rows, first and last event time, and distinct days seen."""
    return volumes.sku_first_last_seen(staged_events(spark, data_dir)).select(
        "sku", "n_rows", "first_seen", "last_seen", "active_days")


SKU_FIRST_LAST_SEEN_SQL = f"""
SELECT payload.sku AS sku, count(*) AS n_rows, min({EVENT_TIME}) AS first_seen,
       max({EVENT_TIME}) AS last_seen, count(DISTINCT CAST({EVENT_TIME} AS DATE)) AS active_days
FROM event_records WHERE payload.sku IS NOT NULL GROUP BY ALL
"""


def staging_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging date: rows, distinct landings and the range of event times."""
    return volumes.partition_inventory(staged_events(spark, data_dir)).select(
        "dt", "n_rows", "n_landings", "min_event_ts", "max_event_ts")


STAGING_PARTITION_INVENTORY_SQL = f"""
SELECT {EVENT_DT} AS dt, count(*) AS n_rows, count(DISTINCT landing_id) AS n_landings,
       min({EVENT_TIME}) AS min_event_ts, max({EVENT_TIME}) AS max_event_ts
FROM event_records GROUP BY ALL
"""


def timestamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and timestamp form: rows and rows that get a partition date."""
    return quality.timestamp_format_audit(table(spark, data_dir, "event_records")).select(
        "source", "form", "n_rows", "n_dated")


def undated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undated rows per landing and reason, with an example."""
    return quality.undated_rows(table(spark, data_dir, "event_records"),
                                table(spark, data_dir, "landings"))


UNDATED_ROWS_REPORT_SQL = f"""
WITH u AS (SELECT landing_id, timestamp,
             CASE WHEN timestamp IS NULL THEN 'missing' WHEN length(timestamp) = 0 THEN 'empty'
                  WHEN regexp_full_match(timestamp, '[0-9]+') THEN 'epoch_digits'
                  ELSE 'other' END AS reason
           FROM event_records WHERE {EVENT_DT} IS NULL)
SELECT u.landing_id, l.object_key, u.reason, count(*) AS n_rows, min(u.timestamp) AS example
FROM u LEFT JOIN landings l USING (landing_id) GROUP BY ALL
"""


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids on more than one row, with rows, landings and distinct contents."""
    return quality.duplicate_ids(table(spark, data_dir, "event_records")).select(
        "event_id", "n_rows", "n_landings", "n_versions")


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*) AS n_rows, count(DISTINCT landing_id) AS n_landings,
       count(DISTINCT (event_id, message, payload, raw_blob, source, timestamp)) AS n_versions
FROM event_records WHERE event_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def feed_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event sources against the feed registry."""
    return quality.feed_registry_check(table(spark, data_dir, "event_records"),
                                       table(spark, data_dir, "feed_sources")).select(
        "source", "status", "matched_source", "n_rows")


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and field, how often the field is missing."""
    return quality.column_completeness(table(spark, data_dir, "event_records"))


def sku_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event skus checked against the product catalog."""
    return quality.sku_catalog_check(staged_events(spark, data_dir),
                                     table(spark, data_dir, "sku_catalog")).select(
        "status", "sku", "n_rows")


SKU_CATALOG_CHECK_SQL = f"""
WITH e AS (SELECT payload.sku AS sku, {EVENT_DT} AS dt FROM event_records),
s AS (SELECT e.sku, CASE
        WHEN e.sku IS NULL THEN 'missing'
        WHEN c.sku IS NULL AND u.sku IS NOT NULL THEN 'case'
        WHEN c.sku IS NULL THEN 'unknown'
        WHEN c.discontinued IS NOT NULL AND e.dt > c.discontinued THEN 'discontinued'
        ELSE 'ok' END AS status
      FROM e LEFT JOIN sku_catalog c ON e.sku = c.sku
      LEFT JOIN sku_catalog u ON upper(e.sku) = u.sku)
SELECT status, sku, count(*) AS n_rows FROM s GROUP BY ALL
"""


def amount_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing or out-of-range amount per day, source and problem."""
    return quality.amount_range_violations(staged_events(spark, data_dir)).select(
        "dt", "source", "problem", "n_rows")


AMOUNT_RANGE_VIOLATIONS_SQL = f"""
WITH p AS (SELECT {EVENT_DT} AS dt, source,
             CASE WHEN payload.amount IS NULL THEN 'missing'
                  WHEN payload.amount < 0.5 THEN 'below_range'
                  WHEN payload.amount > 500.0 THEN 'above_range' END AS problem
           FROM event_records)
SELECT dt, source, problem, count(*) AS n_rows FROM p WHERE problem IS NOT NULL GROUP BY ALL
"""


def approx_distinct_events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct event ids per day and source."""
    return sketches.approx_distinct_per_group(
        staged_events(spark, data_dir), ["dt", "source"], "event_id").select(
        "dt", "source", "row_count", "approx_distinct_ids")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per source."""
    staged = staged_events(spark, data_dir).withColumn("amount", F.col("payload.amount"))
    q = sketches.approx_quantiles(staged, ["source"], "amount", [0.5, 0.9, 0.99])
    return q.select("source", "n", F.col("p_0").alias("p50"), F.col("p_1").alias("p90"),
                    F.col("p_2").alias("p99"))


def heavy_hitter_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skus holding at least one percent of all event rows."""
    staged = staged_events(spark, data_dir).select(F.col("payload.sku").alias("sku"))
    return sketches.heavy_hitters(staged, "sku", 0.01)


STAGING_SAMPLE_SEED = 20250101


def staging_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of staged event rows."""
    records = table(spark, data_dir, "event_records")
    from shoreline.functions.time import iso_date_text
    return sketches.hash_sample(records, 0.01, STAGING_SAMPLE_SEED).withColumn(
        "dt", iso_date_text("timestamp"))


_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

TIMESTAMP_FORMAT_AUDIT_SQL = """
SELECT source,
  CASE WHEN timestamp IS NULL THEN 'null' WHEN length(timestamp) = 0 THEN 'empty'
       WHEN regexp_full_match(timestamp, '""" + _DAY + "T" + _CLOCK + """[+-][0-9]{2}:[0-9]{2}') THEN 'iso_offset'
       WHEN regexp_full_match(timestamp, '""" + _DAY + "T" + _CLOCK + """Z') THEN 'iso_z'
       WHEN regexp_full_match(timestamp, '""" + _DAY + " " + _CLOCK + """') THEN 'iso_space'
       WHEN regexp_full_match(timestamp, '""" + _DAY + """') THEN 'date_only'
       WHEN regexp_full_match(timestamp, '[0-9]+') THEN 'epoch_digits' ELSE 'other' END AS form,
  count(*) AS n_rows, count(""" + EVENT_DT + """) AS n_dated
FROM event_records GROUP BY ALL
"""

_COMPLETENESS_FIELDS = ("event_id", "timestamp", "message", "payload", "payload.amount",
                        "payload.region", "payload.sku", "payload.tags", "raw_blob")

COLUMN_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT source, '{f}' AS field, count(*) AS n_rows, count(*) FILTER (WHERE {f} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {f} IS NULL) / count(*) AS null_share FROM event_records GROUP BY source"
    for f in _COMPLETENESS_FIELDS)

FEED_REGISTRY_CHECK_SQL = """
WITH s AS (SELECT source, count(*) AS n FROM event_records GROUP BY ALL),
o AS (SELECT s.source,
        CASE WHEN f.source IS NOT NULL AND f.active THEN 'registered'
             WHEN f.source IS NOT NULL THEN 'inactive'
             WHEN nm.source IS NOT NULL THEN 'near_match' ELSE 'unknown' END AS status,
        coalesce(f.source, nm.source) AS matched_source, s.n AS n_rows
      FROM s LEFT JOIN feed_sources f ON s.source = f.source
      LEFT JOIN feed_sources nm ON f.source IS NULL
        AND replace(lower(trim(s.source)), '-', '_') = replace(lower(trim(nm.source)), '-', '_'))
SELECT * FROM o
UNION ALL
SELECT f.source, 'silent', f.source, 0 FROM feed_sources f
WHERE f.source NOT IN (SELECT source FROM s WHERE source IS NOT NULL)
"""
