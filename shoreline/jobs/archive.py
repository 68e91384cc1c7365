"""Jobs on year-dated archive records and undated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoreline.jobs.common import table
from shoreline.jobs.sql import iso_date_sql, year_date_sql
from shoreline.operators import archive
from shoreline.operators.curation import summarize
from shoreline.operators.staging import stage
from shoreline.session import new_run_folder
from shoreline.sources.zones import read_zone, write_zone

YEAR_DT = year_date_sql("year")
UNDATED_RUN_DATE = "2026-06-30"


def _staged_zone(spark: SparkSession, df: DataFrame, name: str, run_date=None) -> tuple[str, DataFrame]:
    root = new_run_folder(spark, name)
    write_zone(stage(df, run_date), f"{root}/staging")
    return root, read_zone(spark, f"{root}/staging")


def stage_year_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage archive records with dt from their year text."""
    records = table(spark, data_dir, "year_records")
    _, staged = _staged_zone(spark, records, "stage_year_records")
    return staged.select(*records.columns, "dt")


STAGE_YEAR_RECORDS_SQL = f"SELECT *, {YEAR_DT} AS dt FROM year_records"


def curate_year_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise staged archive records per (dt, name, fall)."""
    root, staged = _staged_zone(spark, table(spark, data_dir, "year_records"), "curate_year_records")
    write_zone(summarize(staged), f"{root}/curated")
    return read_zone(spark, f"{root}/curated").select(
        "dt", "name", "fall", "row_count", "distinct_id")


CURATE_YEAR_RECORDS_SQL = f"""
SELECT {YEAR_DT} AS dt, name, fall, count(*) AS row_count, count(DISTINCT id) AS distinct_id
FROM year_records GROUP BY ALL
"""


def stage_undated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product catalog, which has no time column, under the run date."""
    catalog = table(spark, data_dir, "sku_catalog")
    _, staged = _staged_zone(spark, catalog, "stage_undated_records", UNDATED_RUN_DATE)
    return staged.select(*catalog.columns, "dt")


STAGE_UNDATED_RECORDS_SQL = f"SELECT *, DATE '{UNDATED_RUN_DATE}' AS dt FROM sku_catalog"


def curate_undated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise undated staging by dt alone."""
    root, staged = _staged_zone(spark, table(spark, data_dir, "sku_catalog"),
                                "curate_undated_records", UNDATED_RUN_DATE)
    write_zone(summarize(staged), f"{root}/curated")
    return read_zone(spark, f"{root}/curated").select("dt", "row_count")


CURATE_UNDATED_RECORDS_SQL = f"""
SELECT DATE '{UNDATED_RUN_DATE}' AS dt, count(*) AS row_count FROM sku_catalog
"""


def curate_mixed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events and archive records as one dataset and summarise them."""
    events = table(spark, data_dir, "event_records").drop("landing_id")
    years = table(spark, data_dir, "year_records").drop("landing_id")
    mixed = events.unionByName(years, allowMissingColumns=True)
    root, staged = _staged_zone(spark, mixed, "curate_mixed_shapes")
    write_zone(summarize(staged), f"{root}/curated")
    return read_zone(spark, f"{root}/curated").select(
        "dt", "source", "name", "fall", "row_count", "distinct_event_id")


def archive_decade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows per decade of their partition date and fall value."""
    return archive.decade_histogram(table(spark, data_dir, "year_records")).select(
        "decade", "fall", "n_rows")


ARCHIVE_DECADE_HISTOGRAM_SQL = f"""
SELECT CAST(floor(year({YEAR_DT}) / 10) * 10 AS INTEGER) AS decade, fall, count(*) AS n_rows
FROM year_records GROUP BY ALL
"""


def archive_mass_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: rows, rows with a mass, total and median mass."""
    return archive.mass_by_category(table(spark, data_dir, "year_records")).select(
        "category", "n_rows", "n_mass", "total_mass_g", "median_mass_g")


ARCHIVE_MASS_BY_CATEGORY_SQL = """
WITH m AS (SELECT category, CASE WHEN regexp_full_match(mass_g, '[+-]?[0-9]+([.][0-9]+)?')
                                 THEN CAST(mass_g AS DOUBLE) END AS mass FROM year_records),
r AS (SELECT category, mass, row_number() OVER (PARTITION BY category ORDER BY mass) AS rk,
             count(mass) OVER (PARTITION BY category) AS nm FROM m)
SELECT category, count(*) AS n_rows, count(mass) AS n_mass, sum(mass) AS total_mass_g,
       min(mass) FILTER (WHERE mass IS NOT NULL AND rk >= greatest(ceil(0.5 * nm), 1))
         AS median_mass_g
FROM r GROUP BY category
"""


def archive_undated_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undated archive rows by kind of year problem, with an example each."""
    return archive.undated_years(table(spark, data_dir, "year_records")).select(
        "problem", "n_rows", "example")


ARCHIVE_UNDATED_YEARS_SQL = f"""
SELECT CASE WHEN year IS NULL THEN 'missing'
            WHEN regexp_full_match(year, '[0-9]+[.][0-9]+') THEN 'decimal'
            WHEN regexp_full_match(year, '[0-9]{{1,3}}') THEN 'short_year' ELSE 'other' END
         AS problem, count(*) AS n_rows, min(year) AS example
FROM year_records WHERE {YEAR_DT} IS NULL GROUP BY ALL
"""


def archive_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ids on more than one row, with rows, landings and distinct contents."""
    return archive.duplicate_archive_ids(table(spark, data_dir, "year_records")).select(
        "id", "n_rows", "n_landings", "n_versions")


ARCHIVE_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT landing_id) AS n_landings,
       count(DISTINCT (category, fall, id, mass_g, name, site, year)) AS n_versions
FROM year_records WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def jsonl_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archive records as JSONL, replacing the folder, and read them back."""
    from shoreline.sources.jsonl import read_jsonl, write_jsonl
    records = table(spark, data_dir, "year_records")
    folder = f"{new_run_folder(spark, 'jsonl_round_trip')}/records"
    write_jsonl(records, folder)
    return read_jsonl(spark, folder, records.schema, mode="FAILFAST").select(*records.columns)


JSONL_ROUND_TRIP_SQL = "SELECT * FROM year_records"


CURATE_MIXED_SHAPES_SQL = f"""
WITH m AS (SELECT {iso_date_sql('timestamp')} AS dt, source, NULL AS name, NULL AS fall, event_id
           FROM event_records
           UNION ALL SELECT NULL, NULL, name, fall, NULL FROM year_records)
SELECT dt, source, name, fall, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_id
FROM m GROUP BY ALL
"""
