"""DuckDB reference queries that define the expected output of the traffic jobs."""

from cellwake.plans.sql import (
    ALL_SIGNALS_SQL,
    FLOW_BYTES_SQL,
    MANIFEST_SQL,
    STATION_CATEGORIES_SQL,
    TIMED_FLOWS_SQL,
    valid_events_sql,
)


def cohort_totals(flows_sql: str, per: str = "") -> str:
    """Build the query for cohort totals over the ``flows_sql`` relation.

    ``per`` lists optional leading grouping columns and must end with a comma if given.
    """
    return f"""
    SELECT {per} mdn, starttime, endtime, destinationurl, url_type, host, site,
        sum(download_bytes)::BIGINT AS download_bytes, sum(upload_bytes)::BIGINT AS upload_bytes
    FROM {flows_sql} JOIN cohort ON dev_no = mdn GROUP BY ALL"""


LOAD_TOTALS_SQL = cohort_totals(
    "(FROM flows WHERE datelabel = '20160726' AND loadstamp = '12')"
)

MANIFEST_TOTALS_SQL = cohort_totals(
    f"(FROM flows SEMI JOIN {MANIFEST_SQL} USING (datelabel, loadstamp))",
    per="datelabel, loadstamp,",
)

TOP_SITES_SQL = f"""
WITH sites AS (
    SELECT starttime[:10] AS day_str, site, sum(bytes)::BIGINT AS total_bytes,
        count(DISTINCT mdn) AS visitors
    FROM {TIMED_FLOWS_SQL} WHERE site <> '' AND mdn IN (SELECT dev_no FROM cohort) GROUP BY ALL)
SELECT day_str,
    row_number() OVER (PARTITION BY day_str ORDER BY total_bytes DESC, site)::INT AS site_rank,
    site, total_bytes, visitors,
    total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY day_str), 0) AS byte_share
FROM sites QUALIFY site_rank <= 10"""

URL_TYPE_MIX_SQL = f"""
WITH typed AS (
    SELECT mdn, coalesce(nullif(url_type, ''), 'unknown') AS url_type, site, {FLOW_BYTES_SQL} AS bytes
    FROM flows WHERE mdn IS NOT NULL),
totals AS (
    SELECT mdn, url_type, count(*) AS flow_count, sum(bytes)::BIGINT AS total_bytes
    FROM typed GROUP BY ALL),
favourites AS (
    SELECT mdn, url_type, site AS top_site FROM typed WHERE site <> '' GROUP BY mdn, url_type, site
    QUALIFY row_number() OVER (PARTITION BY mdn, url_type ORDER BY count(*) DESC, site) = 1)
SELECT totals.*, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY mdn), 0) AS byte_share,
    top_site
FROM totals LEFT JOIN favourites USING (mdn, url_type)"""

BROWSING_SESSIONS_SQL = f"""
WITH reached AS (
    SELECT *, max(end_ts) OVER (
        PARTITION BY mdn ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM {TIMED_FLOWS_SQL} WHERE mdn IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (ts > reach + INTERVAL 1800 SECOND)
        OVER (PARTITION BY mdn ORDER BY ts) AS session_no
    FROM reached)
SELECT mdn, min(ts)::VARCHAR AS session_start, max(end_ts)::VARCHAR AS session_end,
    count(*) AS flow_count, count(DISTINCT nullif(site, '')) AS site_count,
    sum(bytes)::BIGINT AS total_bytes
FROM numbered GROUP BY mdn, session_no"""

TRAFFIC_BY_PLACE_SQL = f"""
WITH sightings AS (
    SELECT mdn, ts, coalesce(category, 15) AS bs_cat_seq
    FROM (SELECT mdn, ts, max(base_station) AS base_station
          FROM {valid_events_sql(ALL_SIGNALS_SQL)} WHERE base_station IS NOT NULL GROUP BY ALL)
    LEFT JOIN {STATION_CATEGORIES_SQL} USING (base_station))
SELECT bs_cat_seq, url_type, count(*) AS flow_count, count(DISTINCT f.mdn) AS subscribers,
    sum(bytes)::BIGINT AS total_bytes
FROM {TIMED_FLOWS_SQL} f ASOF LEFT JOIN sightings s ON f.mdn = s.mdn AND f.ts >= s.ts
WHERE f.mdn IS NOT NULL GROUP BY ALL"""

HOURLY_LOAD_SQL = f"""
WITH active AS (
    SELECT url_type, ts, bytes / (date_diff('second', ts, end_ts) + 1) AS rate,
        unnest(generate_series(ts, end_ts, INTERVAL 1 SECOND)) AS tick
    FROM {TIMED_FLOWS_SQL}),
ticks AS (
    SELECT url_type, tick, count(*) AS flows, sum(rate) AS bytes,
        count(*) FILTER (tick IN (ts, date_trunc('hour', tick))) AS entering
    FROM active GROUP BY ALL)
SELECT strftime(tick, '%Y-%m-%d %H:00:00') AS hour_start, url_type,
    sum(entering)::BIGINT AS active_flows, max(flows) AS peak_flows, sum(bytes) AS carried_bytes
FROM ticks GROUP BY ALL"""
