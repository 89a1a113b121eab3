"""DuckDB reference queries for the station jobs."""

from cellwake.plans.sql import (
    HANDOVERS_SQL,
    LOCATED_EVENTS_SQL,
    STATION_CATEGORIES_SQL,
    STATION_POSITIONS_SQL,
    distance_km,
)

_SITE_CATEGORIES_SQL = """(
    SELECT bs_seq, bs_cat_seq
    FROM station_category s JOIN categories c ON c.bs_cat_desc = trim(s.bs_cat_desc, ' '))"""

SECTORS_SQL = f"""
SELECT bsid AS bs_id, sector, bs_seq, longitude, latitude,
    (SELECT min(bs_addr) FROM station_addr a
     WHERE a.bs_seq = g.bs_seq AND bs_addr <> '') AS bs_addr,
    (SELECT min(bs_cat_seq) FROM {_SITE_CATEGORIES_SQL} c WHERE c.bs_seq = g.bs_seq) AS bs_cat_seq
FROM station_geo g WHERE bsid IS NOT NULL AND sector IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bsid, sector
    ORDER BY bs_seq NULLS LAST, longitude NULLS LAST, latitude NULLS LAST) = 1"""

MERGED_STATIONS_SQL = f"""
WITH staged AS (
    SELECT bsid AS bs_id, min(bs_cat_seq) AS category
    FROM station_geo JOIN {_SITE_CATEGORIES_SQL} USING (bs_seq) GROUP BY bsid),
added AS (
    SELECT DISTINCT bs_id, bs_id || '_' || sector AS bs_sector, category
    FROM (FROM staged ANTI JOIN stations USING (bs_id)) JOIN station_geo ON bsid = bs_id
    WHERE sector IS NOT NULL)
SELECT dim_seq, bs_id, bs_sector, coalesce(category, s.bs_cat_seq) AS bs_cat_seq,
    s.bs_cat_seq AS old_cat_seq,
    CASE WHEN category IS NULL OR category = s.bs_cat_seq THEN 'unchanged'
        ELSE 'updated' END AS change_kind
FROM stations s LEFT JOIN staged USING (bs_id)
UNION ALL
SELECT (SELECT coalesce(max(dim_seq), 0) FROM stations)
        + row_number() OVER (ORDER BY bs_id, bs_sector),
    bs_id, bs_sector, category, NULL, 'inserted'
FROM added"""

LOOKUP_AUDIT_SQL = """
WITH seen AS (SELECT base_station, sector, count(*) AS event_count FROM signals GROUP BY ALL),
candidates AS (
    SELECT *, CASE WHEN bs_sector[-1] = sector THEN 1 WHEN dim_seq IS NOT NULL THEN 2
        ELSE 3 END AS closeness
    FROM seen LEFT JOIN stations ON bs_id = base_station
    QUALIFY closeness = min(closeness) OVER (PARTITION BY base_station, sector)),
resolved AS (
    SELECT base_station, sector, event_count,
        ['sector', 'station', 'none'][closeness] AS match_kind,
        count(dim_seq) AS candidate_count, count(DISTINCT bs_cat_seq) AS category_count,
        arg_min_null(bs_cat_seq, dim_seq) AS bs_cat_seq
    FROM candidates GROUP BY ALL)
SELECT resolved.*, bs_weight_mul IS NOT NULL AS has_weight
FROM resolved LEFT JOIN categories USING (bs_cat_seq)"""

NEAREST_CATEGORIES_SQL = f"""
WITH placed AS (FROM {STATION_POSITIONS_SQL} LEFT JOIN {STATION_CATEGORIES_SQL} USING (base_station))
SELECT a.base_station AS bs_id, b.base_station AS nearest_id,
    round(1000 * {distance_km("a.spot", "b.spot")})::BIGINT AS distance_m, b.category AS bs_cat_seq
FROM placed a LEFT JOIN placed b ON b.category IS NOT NULL WHERE a.category IS NULL
QUALIFY row_number() OVER (PARTITION BY bs_id ORDER BY distance_m, nearest_id) = 1"""

DIRECTED_EDGES_SQL = f"""
SELECT from_station AS src, to_station AS dst, count(DISTINCT mdn) AS weight
FROM {HANDOVERS_SQL} GROUP BY ALL"""

UNDIRECTED_EDGES_SQL = f"""
SELECT src, dst, count(DISTINCT mdn) AS weight
FROM (SELECT mdn, unnest([from_station, to_station]) AS src,
          unnest([to_station, from_station]) AS dst
      FROM {HANDOVERS_SQL})
GROUP BY ALL"""

PROPAGATED_CATEGORIES_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({UNDIRECTED_EDGES_SQL}),
seen AS (SELECT DISTINCT base_station FROM {LOCATED_EVENTS_SQL}),
settled(base_station, bs_cat_seq, round_no) USING KEY (base_station) AS (
    SELECT base_station, category, 0
    FROM seen JOIN {STATION_CATEGORIES_SQL} USING (base_station) WHERE category IS NOT NULL
    UNION ALL
    SELECT dst, first(bs_cat_seq ORDER BY votes DESC, bs_cat_seq), max(round_no) + 1
    FROM (SELECT dst, s.bs_cat_seq, sum(weight) AS votes, max(s.round_no) AS round_no
          FROM links JOIN recurring.settled s ON s.base_station = src
          WHERE dst NOT IN (SELECT base_station FROM recurring.settled)
            AND EXISTS (FROM settled)
          GROUP BY ALL)
    GROUP BY dst)
FROM seen LEFT JOIN settled USING (base_station)"""
