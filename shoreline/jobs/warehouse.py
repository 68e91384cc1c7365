"""Jobs that prepare event records for lookup and for the warehouse."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from shoreline.jobs.common import table
from shoreline.jobs.sql import EVENT_TIME
from shoreline.operators import payments, text_index, warehouse
from shoreline.operators.sharing import shareable_events
from shoreline.session import new_run_folder


def failed_payment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed payment with the latest earlier order for the same product."""
    return payments.link_failures(table(spark, data_dir, "event_records"))


FAILED_PAYMENT_ORDERS_SQL = f"""
WITH e AS (SELECT landing_id, event_id, payload.sku AS sku, {EVENT_TIME} AS event_at, message FROM event_records),
orders AS (SELECT sku, event_at, min(event_id) AS event_id FROM e
           WHERE message = 'order_created' AND sku IS NOT NULL AND event_at IS NOT NULL GROUP BY ALL),
failures AS (SELECT * FROM e WHERE message = 'payment_failed' AND sku IS NOT NULL AND event_at IS NOT NULL)
SELECT f.landing_id, f.event_id, f.sku, f.event_at AS failed_at, o.event_at AS ordered_at, o.event_id AS order_event_id
FROM failures f ASOF LEFT JOIN orders o ON f.sku = o.sku AND f.event_at >= o.event_at
"""


def event_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landings hold each word of the event texts, from the written index."""
    path = new_run_folder(spark, "event_text_index")
    text_index.write_index(text_index.word_landings(table(spark, data_dir, "event_records")), path)
    return text_index.read_index(spark, path).select("word", "landing_id", "n_rows")


EVENT_TEXT_INDEX_SQL = r"""
WITH r AS (SELECT landing_id, list_distinct(list_transform(
               regexp_extract_all(concat_ws(' ', message, raw_blob), '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS words
           FROM event_records)
SELECT word, landing_id, count(*) AS n_rows FROM (SELECT unnest(words) AS word, landing_id FROM r) GROUP BY ALL
"""


def staging_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the faultless event records and return the others, with all their faults."""
    records = table(spark, data_dir, "event_records")
    checked = warehouse.with_faults(records, table(spark, data_dir, "feed_sources"), table(spark, data_dir, "sku_catalog"))
    _, quarantine = warehouse.publish_checked(checked, new_run_folder(spark, "staging_quality_gate"))
    return spark.read.schema(checked.schema).parquet(quarantine).select(checked.columns)


STAGING_QUALITY_GATE_SQL = f"""
WITH checked AS (SELECT *, list_filter([
    CASE WHEN coalesce(event_id, '') = '' THEN 'no_id' END,
    CASE WHEN {EVENT_TIME} IS NULL THEN 'no_date' END,
    CASE WHEN source IS NULL OR source NOT IN (SELECT source FROM feed_sources) THEN 'unknown_source' END,
    CASE WHEN NOT coalesce(payload.amount BETWEEN 0.5 AND 500.0, false) THEN 'bad_amount' END,
    CASE WHEN payload.sku IS NULL OR payload.sku NOT IN (SELECT sku FROM sku_catalog) THEN 'unknown_sku' END
    ], lambda x: x IS NOT NULL) AS faults FROM event_records)
SELECT * FROM checked WHERE len(faults) > 0
"""


def event_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event facts with the source and product dimensions they point to."""
    path = new_run_folder(spark, "event_star_schema")
    warehouse.build_star_schema(spark, *(table(spark, data_dir, t) for t in ("event_records", "feed_sources", "sku_catalog")), path)
    return warehouse.read_star_schema(spark, path).select(
        "event_id", "dt", "source_key", "source", "owner", "sku_key", "sku", "category", "amount")


def shareable_event_extract(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """The events without free text and with pseudonyms for ids.

    Extracts made with one ``secret`` can be joined by ``pseudo_id``. Without
    one, a random secret is used and forgotten, so this extract joins no other.
    """
    return shareable_events(table(spark, data_dir, "event_records"), secret or secrets.token_bytes(32))
