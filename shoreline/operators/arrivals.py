"""Arrival reports: how and when records reached the raw zone.

Landings are ordered by ``landed_at``, ties broken by ``landing_id``. The
watermark of a landing is the latest event time in all earlier landings
minus a delay; it is what an event-time stream that receives whole landings
in order would hold when the landing arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.functions.time import iso_instant, utc_date
from shoreline.operators.sketches import nearest_rank
from shoreline.operators.volumes import n_rows

_MICROS_PER_HOUR = 3_600_000_000.0


def with_landing(records: DataFrame, landings: DataFrame) -> DataFrame:
    """Records with their landing's ``landed_at`` and ``kind``."""
    return records.join(landings.select("landing_id", "landed_at", "kind"), "landing_id")


def with_event_time(records: DataFrame, column: str = "timestamp") -> DataFrame:
    return records.withColumn("event_time", iso_instant(column))


def lag_hours(landed_at, event_time) -> "F.Column":
    return (F.unix_micros(landed_at) - F.unix_micros(event_time)) / F.lit(_MICROS_PER_HOUR)


def late_arrivals(records: DataFrame, landings: DataFrame, hours: float = 48.0) -> DataFrame:
    """Rows landed more than ``hours`` after their event time, per
    (landing date, source), with the largest lag."""
    rows = with_event_time(with_landing(records, landings)).where(F.col("event_time").isNotNull())
    rows = rows.withColumn("lag", lag_hours("landed_at", "event_time")).where(F.col("lag") > hours)
    return rows.groupBy(utc_date("landed_at").alias("landed_date"), "source").agg(
        n_rows().alias("n_late"), F.max("lag").alias("max_lag_hours"))


def landing_lag_percentiles(records: DataFrame, landings: DataFrame,
                            ps=(0.5, 0.95, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of landing lag (hours) per source."""
    rows = with_event_time(with_landing(records, landings)).where(F.col("event_time").isNotNull())
    lags = rows.select("source", lag_hours("landed_at", "event_time").alias("lag"))
    ranks = nearest_rank(lags, ["source"], "lag", ps)
    names = {0.5: "p50_hours", 0.95: "p95_hours", 0.99: "p99_hours"}
    return ranks.select("source", "n", *[F.col(f"p_{i}").alias(names[p])
                                         for i, p in enumerate(ps)]).withColumnRenamed("n", "n_rows")


def _ordered_landings(landings: DataFrame) -> DataFrame:
    return landings.select("landing_id", "landed_at",
                           F.struct("landed_at", "landing_id").alias("_pos"))


def landing_watermarks(records: DataFrame, landings: DataFrame, delay_hours: float = 2.0) -> DataFrame:
    """Watermark per landing: latest event time of all earlier landings minus the delay.

    The running maximum is computed in two levels so no task holds every
    landing: within each landing day, and then over the (small) per-day maxima.
    """
    timed = with_event_time(records).groupBy("landing_id").agg(F.max("event_time").alias("_max"))
    lands = _ordered_landings(landings).join(timed, "landing_id", "left") \
        .withColumn("_day", utc_date("landed_at"))
    in_day = Window.partitionBy("_day").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    lands = lands.withColumn("_before_in_day", F.max("_max").over(in_day))
    days = lands.groupBy("_day").agg(F.max("_max").alias("_day_max"))
    prior_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before_day", F.max("_day_max").over(prior_days)).drop("_day_max")
    lands = lands.join(days, "_day")
    latest = F.greatest("_before_in_day", "_before_day")
    delay_micros = int(round(delay_hours * _MICROS_PER_HOUR))
    watermark = F.timestamp_micros(F.unix_micros(latest) - F.lit(delay_micros))
    return lands.select("landing_id", "landed_at", watermark.alias("watermark"))


def late_rows_dropped(records: DataFrame, landings: DataFrame, delay_hours: float = 2.0) -> DataFrame:
    """Per landing, rows whose event time is before the landing's watermark."""
    marks = landing_watermarks(records, landings, delay_hours)
    rows = with_event_time(records).join(marks, "landing_id")
    late = rows.where(F.col("event_time") < F.col("watermark"))
    return late.groupBy("landing_id").agg(n_rows().alias("n_late"), F.first("watermark").alias("watermark"),
                                          F.min("event_time").alias("oldest_event_ts"))


def landing_item_counts(items: dict[str, DataFrame]) -> DataFrame:
    """Rows per landing across the item tables given as {kind-group: table}."""
    parts = [t.groupBy("landing_id").agg(n_rows().alias("n_items")) for t in items.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("landing_id").agg(F.sum("n_items").alias("n_items"))


def landing_summary_by_day(landings: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Per (landing date, kind): landings, keys landed again and items brought."""
    by_key = Window.partitionBy("object_key").orderBy("landed_at", "landing_id")
    ranked = landings.withColumn("_version", F.row_number().over(by_key))
    joined = ranked.join(item_counts, "landing_id", "left")
    return joined.groupBy(utc_date("landed_at").alias("landed_date"), "kind").agg(
        n_rows().alias("n_landings"),
        F.sum((F.col("_version") > 1).cast("int")).cast("bigint").alias("n_relanded"),
        F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("n_items"))


CONTENT = ("event_id", "message", "payload", "raw_blob", "source", "timestamp")


def replay_overlap(records: DataFrame, landings: DataFrame) -> DataFrame:
    """Per replay landing: rows, rows whose content or id appeared in an earlier landing."""
    events = landings.where(F.col("kind").isin("events", "events_replay"))
    rows = records.join(events.select("landing_id", "landed_at", "kind"), "landing_id") \
        .withColumn("_pos", F.struct("landed_at", "landing_id")) \
        .withColumn("_content", F.struct(*CONTENT))
    first_content = rows.groupBy("_content").agg(F.min("_pos").alias("_first_c"))
    first_id = rows.where(F.col("event_id").isNotNull()).groupBy("event_id") \
        .agg(F.min("_pos").alias("_first_i"))
    replay = rows.where(F.col("kind") == "events_replay")
    joined = (replay.join(first_content, "_content", "left")
              .join(first_id, "event_id", "left"))
    return joined.groupBy("landing_id", "landed_at").agg(
        n_rows().alias("n_rows"),
        F.sum((F.col("_first_c") < F.col("_pos")).cast("int")).cast("bigint").alias("n_seen"),
        F.sum(F.coalesce((F.col("_first_i") < F.col("_pos")).cast("int"), F.lit(0)))
        .cast("bigint").alias("n_seen_id"),
    ).withColumn("seen_share", F.col("n_seen") / F.col("n_rows"))


def heartbeat_gaps(records: DataFrame, feeds: DataFrame, k: float = 3.0) -> DataFrame:
    """Gaps between consecutive heartbeats of a registered feed longer than
    ``k`` times its expected interval."""
    beats = (with_event_time(records.where(F.col("message") == "heartbeat"))
             .where(F.col("event_time").isNotNull())
             .join(feeds.select("source", "expected_interval_s"), "source")
             .select("source", "expected_interval_s", "event_time").distinct())
    # Each day is ordered on its own; its last beat looks to the next day with beats.
    beats = beats.withColumn("_day", utc_date("event_time"))
    starts = beats.groupBy("source", "_day").agg(F.min("event_time").alias("_start"))
    next_start = F.lead("_start").over(Window.partitionBy("source").orderBy("_day"))
    starts = starts.select("source", "_day", next_start.alias("_next"))
    later = F.lead("event_time").over(Window.partitionBy("source", "_day").orderBy("event_time"))
    gaps = (beats.withColumn("_later", later).join(starts, ["source", "_day"])
            .withColumn("gap_end", F.coalesce("_later", "_next")).where(F.col("gap_end").isNotNull()))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("event_time")) / F.lit(1e6)
    return (gaps.withColumn("gap_seconds", seconds)
            .where(F.col("gap_seconds") > k * F.col("expected_interval_s"))
            .select("source", F.col("event_time").alias("gap_start"), "gap_end", "gap_seconds"))
