"""DuckDB reference queries for the data quality reports."""

from cellwake.plans.sql import (
    ALL_SIGNALS_SQL,
    MANIFEST_SQL,
    STATION_POSITIONS_SQL,
    normalise_key,
    distance_km,
    parsed_time,
)

MANIFEST_AUDIT_SQL = f"""
SELECT line_no, datelabel, loadstamp,
    CASE WHEN line = '' THEN 'blank' WHEN NOT good THEN 'malformed'
        WHEN row_number() OVER (PARTITION BY datelabel, loadstamp ORDER BY line_no) > 1
            THEN 'repeat'
        WHEN size IS NULL THEN 'no_data' ELSE 'ok' END AS status,
    CASE WHEN good THEN coalesce(size, 0) END AS flow_count
FROM {MANIFEST_SQL}
LEFT JOIN (SELECT datelabel, loadstamp, count(*) AS size FROM flows GROUP BY ALL)
    USING (datelabel, loadstamp)"""

DAILY_COVERAGE_SQL = """
WITH days AS (
    SELECT strftime(day, '%Y%m%d') AS datelabel,
        strftime(day + INTERVAL 1 DAY, '%Y%m%d') AS next_datelabel
    FROM (FROM generate_series(DATE '2016-07-16', DATE '2016-08-03', INTERVAL 1 DAY) UNION
          FROM generate_series(DATE '2017-01-01', DATE '2017-01-10', INTERVAL 1 DAY)) spine(day))
SELECT *,
    (SELECT count(*) FROM flows WHERE datelabel = days.datelabel) AS flow_count,
    (SELECT count(DISTINCT loadstamp) FROM flows WHERE datelabel = days.datelabel) AS flow_loads,
    (SELECT count(*) FROM signals WHERE datelabel = days.datelabel) AS signal_count,
    (SELECT count(DISTINCT loadstamp) FROM signals WHERE datelabel = days.datelabel) AS signal_loads
FROM days"""

SIGNAL_LOAD_QUALITY_SQL = f"""
WITH marked AS (
    SELECT *, {parsed_time("start_time")} AS ts,
        [mdn, start_time, base_station, sector, power_flag] AS event,
        rank() OVER (PARTITION BY mdn, start_time, base_station, sector, power_flag
            ORDER BY datelabel NULLS FIRST, loadstamp NULLS FIRST) > 1 AS seen_before
    FROM signals)
SELECT datelabel, loadstamp, count(*) AS row_count,
    count(*) FILTER (coalesce(mdn, '') = '') AS no_key,
    count(*) FILTER (coalesce(base_station, '') = '') AS no_station,
    count(*) FILTER (ts IS NULL) AS bad_time,
    count(*) FILTER (strftime(ts, '%Y%m%d%H') < datelabel || loadstamp) AS late,
    count(*) - count(DISTINCT event) AS repeated,
    count(DISTINCT event) FILTER (seen_before) AS resent
FROM marked GROUP BY ALL"""

FLOW_LOAD_QUALITY_SQL = f"""
SELECT datelabel, loadstamp, count(*) AS row_count,
    count(*) - count(nullif(mdn, '')) AS no_key,
    count(*) - count(nullif(site, '')) AS no_site,
    count(*) - count(nullif(url_type, '')) AS no_type,
    count(*) - count(ts) AS bad_start,
    count(*) FILTER (end_ts IS NULL OR end_ts < ts) AS bad_end,
    count(*) - count(*) FILTER (download_bytes >= 0 AND upload_bytes >= 0) AS bad_bytes,
    count(*) FILTER (strftime(ts, '%Y%m%d%H') < datelabel || loadstamp) AS late
FROM (SELECT *, {parsed_time("starttime")} AS ts, {parsed_time("endtime")} AS end_ts FROM flows)
GROUP BY ALL"""

POSITION_AUDIT_SQL = f"""
WITH measured AS (
    SELECT bsid AS base_station, {{lon: longitude, lat: latitude}} AS here,
        abs(longitude) <= 180 AND abs(latitude) <= 90 AND here <> (0, 0) AS is_usable,
        abs(longitude) <= 90 AND abs(latitude) <= 180 AND here <> (0, 0) AS fits_swapped
    FROM station_geo)
SELECT base_station, event_count, count(here) AS measurements,
    max(CASE WHEN is_usable THEN {distance_km("spot", "here")} END) AS spread_km,
    CASE WHEN measurements = 0 THEN 'unmeasured' WHEN spread_km <= 0.5 THEN 'ok'
        WHEN spread_km > 0.5 THEN 'conflicting' WHEN bool_or(fits_swapped) THEN 'swapped'
        ELSE 'unusable' END AS status
FROM (SELECT base_station, count(*) AS event_count FROM signals GROUP BY ALL)
LEFT JOIN measured USING (base_station) LEFT JOIN {STATION_POSITIONS_SQL} USING (base_station)
WHERE base_station IS NOT NULL GROUP BY base_station, event_count"""

COHORT_KEYS_SQL = f"""
SELECT dev_no, listings, coalesce(flows, 0) AS flow_count, coalesce(bytes, 0) AS download_bytes,
    coalesce(bytes, 0) * (listings - 1) AS excess_bytes,
    (SELECT count(*) FROM {ALL_SIGNALS_SQL} s WHERE s.mdn = dev_no) AS event_count,
    EXISTS (FROM subscriber_labels l WHERE l.mdn = dev_no) AS has_label
FROM (SELECT dev_no, count(*) AS listings FROM cohort WHERE dev_no IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT mdn, count(*) AS flows, sum(download_bytes)::BIGINT AS bytes
           FROM flows GROUP BY ALL) ON mdn = dev_no"""

KEY_SPELLINGS_SQL = f"""
WITH keys (key_kind, spelling, is_master) AS (
    SELECT 'subscriber', mdn, true FROM subscriber_labels
    UNION ALL SELECT 'subscriber', mdn, false FROM {ALL_SIGNALS_SQL}
    UNION ALL SELECT 'station', bs_id, true FROM stations
    UNION ALL SELECT 'station', base_station, false FROM {ALL_SIGNALS_SQL}),
counted AS (
    SELECT key_kind, spelling, count(*) FILTER (is_master) AS master_rows,
        count(*) FILTER (NOT is_master) AS feed_rows
    FROM keys WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT key_kind, spelling,
    first(spelling) OVER (alike ORDER BY master_rows DESC, feed_rows DESC, spelling)
        AS standard_spelling,
    CASE WHEN master_rows > 0 THEN 'exact' WHEN sum(master_rows) OVER alike > 0 THEN 'alike'
        ELSE 'none' END AS match_kind,
    master_rows, feed_rows,
    if(spelling = standard_spelling, sum(feed_rows) OVER alike, 0)::BIGINT AS feed_rows_after
FROM counted WINDOW alike AS (PARTITION BY key_kind, {normalise_key("spelling")})"""
