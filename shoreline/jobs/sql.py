"""SQL building blocks for the DuckDB queries that check the jobs.

The checking queries are written for DuckDB over the input tables
registered as views under their names. These fragments state the lake's
time rule in that dialect: ISO-8601 text only, no offset meaning UTC.
"""

ISO_PATTERN_SQL = ("'[0-9]{4}-[0-9]{2}-[0-9]{2}"
                   "([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?'")


def iso_instant_sql(col: str) -> str:
    """Instant of ISO text as a UTC TIMESTAMP, NULL when not ISO."""
    explicit = (f"CASE WHEN length({col}) = 10 THEN {col} || 'T00:00:00Z' "
                f"WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {col} "
                f"ELSE {col} || 'Z' END")
    return (f"(CASE WHEN regexp_full_match({col}, {ISO_PATTERN_SQL}) "
            f"THEN timezone('UTC', TRY_CAST({explicit} AS TIMESTAMPTZ)) END)")


def iso_date_sql(col: str) -> str:
    """UTC date of ISO text, NULL when not ISO."""
    return f"CAST({iso_instant_sql(col)} AS DATE)"


def year_date_sql(col: str) -> str:
    """1 January (or the written date) of a year text, as staging dates it."""
    padded = f"({col} || '-01-01')"
    return (f"(CASE WHEN regexp_matches({padded}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T|$)') "
            f"THEN TRY_CAST(substr({padded}, 1, 10) AS DATE) END)")


EVENT_DT = iso_date_sql("timestamp")
EVENT_TIME = iso_instant_sql("timestamp")

EVENT_KINDS_SQL = "('events', 'events_replay')"

STAGING_SQL = f"""
SELECT event_id, timestamp AS event_ts, message, payload, raw_blob, source, {EVENT_DT} AS dt
FROM event_records
"""

CURATED_SQL = f"""
SELECT {EVENT_DT} AS dt, source, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_id
FROM event_records GROUP BY ALL
"""
