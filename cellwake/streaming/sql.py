"""DuckDB reference queries for the expected streaming table contents once all data has arrived."""

from cellwake.plans.mobility.sql import matched_stations_sql, ordered_events_sql
from cellwake.plans.sql import LOCATED_EVENTS_SQL, TIMED_FLOWS_SQL, valid_events_sql

_HOUR_START = "strftime(ts, '%Y-%m-%d %H:00:00') AS hour_start"

DISTINCT_EVENTS_SQL = f"""
SELECT DISTINCT mdn, start_time, base_station, sector, power_flag FROM {valid_events_sql()}"""

COHORT_TRAFFIC_SQL = f"""
SELECT {_HOUR_START}, site, count(*) AS flow_count,
    sum(download_bytes)::BIGINT AS download_bytes, sum(upload_bytes)::BIGINT AS upload_bytes
FROM {TIMED_FLOWS_SQL} JOIN cohort ON dev_no = mdn GROUP BY ALL"""

HOURLY_ACTIVITY_SQL = f"""
SELECT mdn, hour_start, coalesce(events, 0) AS event_count, coalesce(flows, 0) AS flow_count,
    coalesce(bytes, 0) AS total_bytes,
    CASE WHEN flows IS NULL THEN 'signals' WHEN events IS NULL THEN 'flows'
        ELSE 'both' END AS seen_in
FROM (SELECT mdn, {_HOUR_START}, count(*) AS events FROM {valid_events_sql()} GROUP BY ALL)
FULL JOIN (SELECT mdn, {_HOUR_START}, count(*) AS flows, sum(bytes)::BIGINT AS bytes
           FROM {TIMED_FLOWS_SQL} WHERE mdn IS NOT NULL GROUP BY ALL) USING (mdn, hour_start)"""

STATION_LOAD_SQL = f"""
SELECT (time_bucket(INTERVAL 30 MINUTE, ts) - to_minutes(shift))::VARCHAR AS window_start,
    base_station, count(*) AS event_count, count(DISTINCT mdn) AS subscribers
FROM {LOCATED_EVENTS_SQL}, (VALUES (0), (30)) shifts(shift) GROUP BY ALL"""

LAST_KNOWN_STATION_SQL = f"""
SELECT mdn, start_time, base_station, sector, coalesce(listed, 15) AS bs_cat_seq,
    count(*) OVER (PARTITION BY mdn) AS event_count
FROM {matched_stations_sql(LOCATED_EVENTS_SQL)}
QUALIFY row_number() OVER (
    PARTITION BY mdn ORDER BY ts DESC, base_station DESC, sector DESC NULLS LAST) = 1"""

DAILY_MOVES_SQL = f"""
SELECT mdn, day::VARCHAR AS day_str, count(*) AS event_count,
    count(*) FILTER (is_move) AS move_count,
    coalesce(min(sec) FILTER (is_move), 0) AS out_sec,
    coalesce(max(sec) FILTER (is_move), 0) AS in_sec
FROM {ordered_events_sql()} GROUP BY ALL"""

PRESENCE_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY mdn ORDER BY ts), ts) > 7200 AS opens
    FROM {valid_events_sql()}),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mdn ORDER BY ts) AS session_no FROM marked)
SELECT mdn, min(start_time) AS first_time, max(start_time) AS last_time, count(*) AS event_count,
    count(DISTINCT base_station) AS station_count
FROM numbered GROUP BY mdn, session_no"""
