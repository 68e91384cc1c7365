"""Jobs that rebuild, refresh, deduplicate or reconcile zones.

Several start from a lake built from the landings before a cutoff and then
let the remaining landings arrive, the way a running lake sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.functions.time import iso_date_text, iso_instant
from shoreline.jobs.sql import EVENT_DT, EVENT_KINDS_SQL, STAGING_SQL
from shoreline.jobs.common import STAGING_COLUMNS, arrival_waves, land_events, staged_events, table
from shoreline.operators.archive import latest_by_key
from shoreline.operators.curation import summarize
from shoreline.operators.staging import stage
from shoreline.operators.volumes import n_rows
from shoreline.plans import maintenance, zones
from shoreline.plans.inventory import log_inventory
from shoreline.plans.keyed import KeyedTable
from shoreline.session import new_run_folder
from shoreline.sources.landing import EVENT_KINDS, current_landings
from shoreline.sources.zones import read_zone, write_zone

RESTAGE_CUTOFF = "2026-01-01T00:00:00Z"
RESTAGE_START, RESTAGE_END = "2025-12-01", "2025-12-31"
REFRESH_CUTOFF = "2026-07-01T00:00:00Z"
REBUILD_CUTOFF = "2026-01-01T00:00:00Z"


def _split(landings: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    before = F.col("landed_at") < iso_instant(F.lit(cutoff))
    return landings.where(before), landings.where(~before)


def _event_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "landings").where(F.col("kind").isin(*EVENT_KINDS))


def restage_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill December 2025 from the raw zone after later landings arrived;
    every other date keeps the staging it had."""
    root = new_run_folder(spark, "restage_date_range")
    early, late = _split(_event_landings(spark, data_dir), RESTAGE_CUTOFF)
    schema = land_events(spark, data_dir, f"{root}/raw", early)
    zones.raw_to_staging(spark, f"{root}/raw", f"{root}/staging", schema, keep_malformed=False)
    land_events(spark, data_dir, f"{root}/raw", late)
    restaged = maintenance.restage_dates(spark, f"{root}/raw", f"{root}/staging",
                                         RESTAGE_START, RESTAGE_END, schema)
    return restaged.groupBy("dt").agg(n_rows().alias("n_rows"))


def incremental_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landings before July 2026, then restage only the dates the
    later landings touch; staging ends equal to a full rebuild."""
    root = new_run_folder(spark, "incremental_partition_refresh")
    early, late = _split(_event_landings(spark, data_dir), REFRESH_CUTOFF)
    schema = land_events(spark, data_dir, f"{root}/raw", early)
    zones.raw_to_staging(spark, f"{root}/raw", f"{root}/staging", schema, keep_malformed=False)
    land_events(spark, data_dir, f"{root}/raw", late)
    refreshed = maintenance.refresh_partitions(spark, f"{root}/raw", f"{root}/staging",
                                               current_landings(late), schema)
    return refreshed.select(*STAGING_COLUMNS)


def staging_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, staging rows added and removed by a rebuild over more landings."""
    root = new_run_folder(spark, "staging_rebuild_diff")
    landings = _event_landings(spark, data_dir)
    early, late = _split(landings, REBUILD_CUTOFF)
    schema = land_events(spark, data_dir, f"{root}/raw", early)
    before = zones.raw_to_staging(spark, f"{root}/raw", f"{root}/staging_before", schema, keep_malformed=False)
    land_events(spark, data_dir, f"{root}/raw", late)
    after = zones.raw_to_staging(spark, f"{root}/raw", f"{root}/staging_after", schema, keep_malformed=False)
    return rebuild_diff(before, after)


def rebuild_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Multiset difference of two stagings per ``dt``.

    Both sides are counted per distinct row in one aggregation over their
    union, so matching rows never need a join. A row's SHA-256 stands for it,
    which keeps the shuffle small.
    """
    def digests(rows: DataFrame, b: int, a: int) -> DataFrame:
        text = F.to_json(F.struct(*before.columns), {"ignoreNullFields": "false"})
        return rows.select("dt", F.unhex(F.sha2(text, 256)).alias("row"), F.lit(b).alias("_b"), F.lit(a).alias("_a"))

    per_row = digests(before, 1, 0).unionAll(digests(after, 0, 1)).groupBy("dt", "row").agg(F.sum("_b").alias("b"), F.sum("_a").alias("a"))
    return per_row.groupBy("dt").agg(
        F.sum("b").cast("bigint").alias("rows_before"), F.sum("a").cast("bigint").alias("rows_after"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).cast("bigint").alias("removed"))


def zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, record counts in raw, staging and curated after a full rebuild."""
    root = new_run_folder(spark, "zone_reconciliation")
    schema = land_events(spark, data_dir, f"{root}/raw")
    staging = zones.raw_to_staging(spark, f"{root}/raw", f"{root}/staging", schema, keep_malformed=False)
    curated = zones.staging_to_curated(spark, f"{root}/staging", f"{root}/curated")
    raw = (table(spark, data_dir, "event_records").groupBy(iso_date_text("timestamp").alias("dt"))
           .agg(n_rows().alias("raw_rows")))
    return reconcile(raw, staging, curated)


def reconcile(raw_counts: DataFrame, staging: DataFrame, curated: DataFrame) -> DataFrame:
    """Join per-date counts of the three zones and flag dates that differ."""
    st = staging.groupBy("dt").agg(n_rows().alias("staging_rows"))
    cu = curated.groupBy("dt").agg(F.sum("row_count").cast("bigint").alias("curated_rows"),
                                   n_rows().alias("curated_groups"))
    dates = (raw_counts.select("dt").unionByName(st.select("dt")).unionByName(cu.select("dt"))
             .distinct())
    out = dates
    for part in (raw_counts, st, cu):
        renamed = part.withColumnRenamed("dt", "_d")
        out = out.join(renamed, out["dt"].eqNullSafe(renamed["_d"]), "left").drop("_d")
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("raw_rows", "staging_rows", "curated_rows", "curated_groups")]
    out = out.select("dt", *filled)
    return out.withColumn("matched", (F.col("raw_rows") == F.col("staging_rows"))
                          & (F.col("staging_rows") == F.col("curated_rows")))


def _landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    records = table(spark, data_dir, "event_records")
    landings = _event_landings(spark, data_dir).select("landing_id", "landed_at")
    return stage(records.join(landings, "landing_id"))


DEDUP_COLUMNS = [*STAGING_COLUMNS, "landing_id", "landed_at"]


def staging_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staging row per event id: the copy from the latest landing."""
    rows = _landed_events(spark, data_dir).where(F.col("event_id") != "")
    kept = latest_by_key(rows, "event_id", ["landed_at", "landing_id"])
    path = f"{new_run_folder(spark, 'staging_dedup_latest')}/staging"
    write_zone(kept, path)
    return read_zone(spark, path).select(*DEDUP_COLUMNS)


MERGE_WAVES = 4


def staging_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge event landings, in arrival order, into a table keyed by event id."""
    rows = _landed_events(spark, data_dir).where(F.col("event_id") != "").select(*DEDUP_COLUMNS)
    keyed = KeyedTable(spark, f"{new_run_folder(spark, 'staging_upsert_merge')}/table",
                       "event_id", ["landed_at", "landing_id"])
    return merge_in_waves(keyed, rows, _event_landings(spark, data_dir), DEDUP_COLUMNS)


def merge_in_waves(keyed: KeyedTable, rows: DataFrame, landings: DataFrame,
                   columns: list[str]) -> DataFrame:
    """Merge the landings' rows in order of arrival; landings merged before
    are skipped, so reruns resume and later landings are added."""
    tagged = rows.join(arrival_waves(landings, MERGE_WAVES).select("landing_id", "wave"), "landing_id")
    for wave in range(1, MERGE_WAVES + 1):
        keyed.merge(tagged.where(F.col("wave") == wave).select(*columns))
    return keyed.read().select(*columns)


ARCHIVE_COLUMNS = ["id", "landing_id", "landed_at", "_ingest_id", "category", "fall", "mass_g",
                   "name", "site", "year"]


def archive_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archive landings, in arrival order, into a table keyed by id."""
    landings = table(spark, data_dir, "landings").select("landing_id", "landed_at")
    rows = table(spark, data_dir, "year_records").join(landings, "landing_id").select(*ARCHIVE_COLUMNS)
    ids = rows.select("landing_id").distinct()
    keyed = KeyedTable(spark, f"{new_run_folder(spark, 'archive_upsert_by_id')}/table",
                       "id", ["landed_at", "landing_id"])
    return merge_in_waves(keyed, rows, landings.join(ids, "landing_id"), ARCHIVE_COLUMNS)


_TAGGED_SQL = f"""r AS (
  SELECT {EVENT_DT.replace('timestamp', 'e.timestamp')} AS dt,
         l.landed_at < TIMESTAMPTZ '@cutoff' AS early
  FROM event_records e JOIN landings l USING (landing_id) WHERE l.kind IN {EVENT_KINDS_SQL})"""

RESTAGE_DATE_RANGE_SQL = f"""
WITH {_TAGGED_SQL.replace('@cutoff', '2026-01-01 00:00:00+00')}
SELECT dt, count(*) FILTER (WHERE early OR dt BETWEEN DATE '{RESTAGE_START}' AND DATE '{RESTAGE_END}')
         AS n_rows
FROM r GROUP BY dt
HAVING count(*) FILTER (WHERE early OR dt BETWEEN DATE '{RESTAGE_START}' AND DATE '{RESTAGE_END}') > 0
"""

INCREMENTAL_PARTITION_REFRESH_SQL = STAGING_SQL

ZONE_RECONCILIATION_SQL = f"""
WITH c AS (SELECT {EVENT_DT} AS dt, source, count(*) AS n FROM event_records GROUP BY ALL)
SELECT dt, CAST(sum(n) AS BIGINT) AS raw_rows, CAST(sum(n) AS BIGINT) AS staging_rows,
       CAST(sum(n) AS BIGINT) AS curated_rows, count(*) AS curated_groups, true AS matched
FROM c GROUP BY dt
"""


def staging_file_inventory(spark: SparkSession, data_dir: str, added_from: str = "2026-07-01T00:00:00Z") -> DataFrame:
    """Files and bytes per date of staging after building, adding to and compacting it.

    Landings from ``added_from`` on are added to the zone built from the
    earlier ones. Compaction aims at twice the file limit, since rewritten
    files may be smaller than those they replace.
    """
    root = new_run_folder(spark, "staging_file_inventory")
    staging, compacted, log = f"{root}/staging", f"{root}/compacted", f"{root}/inventory"
    early = table(spark, data_dir, "landings").where(F.col("landed_at") < F.to_timestamp(F.lit(added_from))).select("landing_id")
    events = staged_events(spark, data_dir)
    write_zone(events.join(early, "landing_id", "left_semi"), staging)
    log_inventory(spark, staging, log, "build")
    (events.join(early, "landing_id", "left_anti").hint("rebalance", "dt")
     .write.mode("append").partitionBy("dt").parquet(staging))
    log_inventory(spark, staging, log, "add")
    maintenance.compact_zone(spark, staging, compacted, 2 * maintenance.TARGET_FILE_BYTES)
    log_inventory(spark, compacted, log, "compact")
    return spark.read.parquet(log)
