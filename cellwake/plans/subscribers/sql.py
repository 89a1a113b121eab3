"""DuckDB reference queries that define the expected output of the subscriber jobs."""

from cellwake.plans.mobility.sql import (
    GUESS_PROFILES_SQL,
    PROFILES_SQL,
    move_bounds_sql,
)
from cellwake.plans.sql import (
    ALL_SIGNALS_SQL,
    DEMOGRAPHICS_SQL,
    FLOW_BYTES_SQL,
    WEEK_DAY_TYPE_SQL,
    parsed_time,
)

_POPULATION_PROFILES_SQL = f"""(
    SELECT 'known' AS population, * FROM ({PROFILES_SQL}) WHERE mdn IS NOT NULL UNION ALL
    SELECT 'guess', * FROM ({GUESS_PROFILES_SQL}) WHERE mdn IS NOT NULL)"""

ROSTER_SQL = f"""
SELECT mdn, row_number() OVER (ORDER BY mdn NULLS FIRST) AS subscriber_no, count(*) AS event_count,
    min(ts)::VARCHAR AS first_time, max(ts)::VARCHAR AS last_time,
    count(DISTINCT ts::DATE) AS active_days
FROM (SELECT mdn, {parsed_time("start_time")} AS ts FROM signals) GROUP BY mdn"""

LABEL_SUMMARY_SQL = f"""
WITH shared AS (
    SELECT device_id FROM subscriber_labels GROUP BY ALL HAVING count(DISTINCT mdn) > 1)
SELECT mdn, d.gender, d.age_band,
    count(DISTINCT l.gender) > 1 OR count(DISTINCT l.age_band) > 1 AS has_conflict,
    count(*) AS label_count, count(DISTINCT l.device_id) AS device_count,
    count(DISTINCT shared.device_id) AS shared_devices
FROM subscriber_labels l JOIN {DEMOGRAPHICS_SQL} d USING (mdn)
LEFT JOIN shared ON shared.device_id = l.device_id GROUP BY ALL"""

SHARING_GROUPS_SQL = """
WITH RECURSIVE held AS (
    SELECT DISTINCT mdn, nullif(device_id, '') AS device FROM subscriber_labels
    WHERE mdn IS NOT NULL),
links AS (SELECT DISTINCT a.mdn AS src, b.mdn AS dst FROM held a JOIN held b USING (device)),
reached(origin, mdn) AS (
    SELECT mdn, mdn FROM held UNION
    SELECT origin, dst FROM reached JOIN links ON src = mdn WHERE origin < dst),
members AS (SELECT mdn, min(origin) AS group_id FROM reached GROUP BY mdn),
sizes AS (
    SELECT group_id, count(DISTINCT mdn) AS group_size, count(DISTINCT device) AS device_count
    FROM members JOIN held USING (mdn) GROUP BY ALL)
FROM members JOIN sizes USING (group_id)"""

POPULATION_COUNTS_SQL = f"""
SELECT CASE WHEN coalesce(mdn, '') = '' THEN 'no_key'
        WHEN mdn IN (SELECT mdn FROM subscriber_labels
                     WHERE gender IS NOT NULL OR age_band IS NOT NULL) THEN 'labelled'
        ELSE 'unlabelled' END AS population,
    datelabel, count(*) AS event_count, count(DISTINCT mdn) AS subscribers
FROM {ALL_SIGNALS_SQL} GROUP BY ALL"""

FEATURE_TABLE_SQL = f"""
SELECT population, mdn, gender, age_band, p.* EXCLUDE (population, mdn),
    coalesce(flows, 0) AS flow_count, coalesce(sites, 0) AS site_count,
    coalesce(bytes, 0) AS total_bytes
FROM {_POPULATION_PROFILES_SQL} p LEFT JOIN {DEMOGRAPHICS_SQL} USING (mdn)
LEFT JOIN (SELECT mdn, count(*) AS flows, count(DISTINCT nullif(site, '')) AS sites,
               sum({FLOW_BYTES_SQL})::BIGINT AS bytes
           FROM flows GROUP BY mdn) USING (mdn)"""

PROFILE_DRIFT_SQL = f"""
WITH profiles AS MATERIALIZED (FROM {_POPULATION_PROFILES_SQL}),
features AS (
    FROM profiles UNPIVOT INCLUDE NULLS (value FOR feature IN (
        wday_out_time, wday_in_time, eday_out_time, eday_in_time, wd_move_loc, we_move_loc))),
cells AS (
    SELECT population, feature, 0 AS digit_place, (value // 3600)::INT AS bucket
    FROM features WHERE feature LIKE '%time' UNION ALL
    SELECT population, feature, place::INT, lpad(abs(value)::VARCHAR, 19, '0')[-place]::INT
    FROM features, range(1, 14) places(place) WHERE feature LIKE '%loc')
SELECT feature, digit_place, bucket,
    count(*) FILTER (population = 'known') AS known_count,
    count(*) FILTER (population = 'guess') AS guess_count,
    known_count / (SELECT nullif(count(*), 0) FROM profiles WHERE population = 'known')
        AS known_share,
    guess_count / (SELECT nullif(count(*), 0) FROM profiles WHERE population = 'guess')
        AS guess_share
FROM cells GROUP BY feature, digit_place, bucket"""

MOVE_TIMES_SQL = f"""
SELECT gender, age_band, day_type, count(DISTINCT mdn) AS subscribers, count(*) AS subscriber_days,
    avg(out_sec) AS mean_out_sec, avg(in_sec) AS mean_in_sec
FROM ({move_bounds_sql(day_type=WEEK_DAY_TYPE_SQL)}) LEFT JOIN {DEMOGRAPHICS_SQL} USING (mdn)
WHERE move_count > 0 GROUP BY ALL"""

SITE_AFFINITY_SQL = f"""
WITH visits AS (
    SELECT DISTINCT mdn, site, gender, age_band FROM flows JOIN {DEMOGRAPHICS_SQL} USING (mdn)
    WHERE site <> '' AND gender IS NOT NULL AND age_band IS NOT NULL),
segments AS (
    SELECT gender, age_band, count(DISTINCT mdn) / (SELECT count(DISTINCT mdn) FROM visits) AS part
    FROM visits GROUP BY gender, age_band)
SELECT site, gender, age_band, visitors,
    visitors / sum(visitors) OVER (PARTITION BY site) AS audience_share,
    audience_share / part AS lift
FROM (SELECT site, gender, age_band, count(*) AS visitors FROM visits GROUP BY ALL)
JOIN segments USING (gender, age_band)"""
