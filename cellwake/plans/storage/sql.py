"""DuckDB reference queries for the storage jobs."""

from cellwake.plans.mobility.sql import ordered_events_sql
from cellwake.plans.sql import (
    ALL_SIGNALS_SQL,
    TIMED_FLOWS_SQL,
    lower_ascii,
    parsed_time,
)

FETCHED_EVENTS_SQL = """
WITH feeds AS (
    SELECT *, 'known' AS population FROM signals UNION ALL SELECT *, 'guess' FROM guess_signals),
wanted AS (
    SELECT min(mdn) FROM subscriber_labels WHERE age_band IS NOT NULL GROUP BY age_band
    UNION
    SELECT first(mdn ORDER BY n DESC, mdn)
    FROM (SELECT population, mdn, count(*) AS n FROM feeds WHERE mdn IS NOT NULL GROUP BY ALL)
    GROUP BY population)
SELECT mdn,
    row_number() OVER (PARTITION BY mdn ORDER BY
        start_time NULLS FIRST, base_station NULLS FIRST, sector NULLS FIRST, population
    ) AS event_no,
    population, start_time, base_station, sector
FROM feeds WHERE mdn IN (FROM wanted)"""

COHORT_DAYS_SQL = f"""
WITH listed AS (SELECT dev_no AS mdn, count(*) AS listings FROM cohort GROUP BY ALL),
movement AS (
    SELECT mdn, day, count(*) AS events, count(*) FILTER (is_move) AS moves
    FROM {ordered_events_sql(ALL_SIGNALS_SQL)} JOIN listed USING (mdn) GROUP BY ALL),
usage AS (
    SELECT mdn, ts::DATE AS day, count(*) AS flows,
        sum(download_bytes * listings)::BIGINT AS download_bytes,
        sum(upload_bytes * listings)::BIGINT AS upload_bytes
    FROM {TIMED_FLOWS_SQL} JOIN listed USING (mdn) GROUP BY ALL)
SELECT mdn, day::VARCHAR AS day_str, coalesce(events, 0) AS event_count,
    coalesce(moves, 0) AS move_count, coalesce(flows, 0) AS flow_count, download_bytes, upload_bytes
FROM movement FULL JOIN usage USING (mdn, day)"""

SIGNAL_DAYS_SQL = f"""
SELECT coalesce({parsed_time("start_time")}::DATE::VARCHAR, 'unknown') AS day_str, * FROM signals"""

FLOW_VERSIONS_SQL = """
WITH earlier AS (
    SELECT * REPLACE (NULL::VARCHAR AS datelabel) FROM flows WHERE flows.datelabel < '20160726'),
whole AS (FROM earlier UNION ALL FROM flows WHERE datelabel >= '20160726'),
versions AS (
    SELECT 1 AS version_no, * FROM earlier
    UNION ALL SELECT 2, * FROM whole
    UNION ALL SELECT 3, * FROM whole WHERE mdn IN (FROM cohort)
    UNION ALL SELECT 4, * FROM whole)
SELECT version_no, datelabel, url_type, count(*) AS flow_count, count(DISTINCT mdn) AS subscribers,
    sum(download_bytes)::BIGINT AS download_bytes, sum(upload_bytes)::BIGINT AS upload_bytes
FROM versions GROUP BY ALL"""


def _normalise_mdn(column: str) -> str:
    return f"""nullif({lower_ascii(f"trim({column}, ' ')")}, '')"""


ERASURE_AUDIT_SQL = f"""
WITH stored AS (
    SELECT 'signals' AS table_name, datelabel, mdn FROM signals
    UNION ALL SELECT 'guess_signals', datelabel, mdn FROM guess_signals
    UNION ALL SELECT 'flows', datelabel, mdn FROM flows
    UNION ALL SELECT 'subscriber_labels', NULL, mdn FROM subscriber_labels),
judged AS (
    SELECT *, {_normalise_mdn("mdn")} AS who,
        ({_normalise_mdn("mdn")} IN (SELECT {_normalise_mdn("dev_no")} FROM cohort)) IS TRUE AS erased
    FROM stored)
SELECT table_name, datelabel,
    count(*) FILTER (erased) AS erased_rows,
    count(DISTINCT who) FILTER (erased) AS erased_subscribers,
    count(*) FILTER (NOT erased) AS kept_rows,
    count(DISTINCT who) FILTER (NOT erased) AS kept_subscribers
FROM judged GROUP BY ALL"""
