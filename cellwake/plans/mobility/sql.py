"""DuckDB reference queries for the mobility jobs."""

from cellwake.plans.ingest.sql import LOADED_SIGNALS_SQL
from cellwake.plans.sql import (
    ALL_SIGNALS_SQL,
    HANDOVERS_SQL,
    LOCATED_EVENTS_SQL,
    STATION_CATEGORIES_SQL,
    STATION_POSITIONS_SQL,
    STUDY_DAY_TYPE_SQL,
    WEEK_DAY_TYPE_SQL,
    normalise_key,
    distance_km,
    valid_events_sql,
    lower_ascii,
)
from cellwake.plans.stations.sql import MERGED_STATIONS_SQL


def ordered_events_sql(
    table: str = "signals", keys: str = "mdn", day_type: str = STUDY_DAY_TYPE_SQL
) -> str:
    """Build SQL that numbers events and adds day type, previous event, dwell time and move flag."""
    return f"""(
    SELECT *, CASE WHEN prev_sec = 0 THEN 0 ELSE sec - prev_sec END AS dwell,
        coalesce(prev_sec <> 0 AND base_station <> prev_station, false) AS is_move
    FROM (
        SELECT *, {day_type} AS day_type,
            lag(sec, 1, 0) OVER w AS prev_sec, lag(base_station) OVER w AS prev_station
        FROM (SELECT *, row_number() OVER (
                  PARTITION BY {keys} ORDER BY ts, base_station NULLS FIRST, sector NULLS FIRST
              ) AS event_no FROM {valid_events_sql(table)})
        WINDOW w AS (PARTITION BY {keys}, day ORDER BY event_no)))"""


def matched_stations_sql(table: str) -> str:
    """Build SQL that looks up each row's ``match_kind`` and ``listed`` category by station and sector."""
    return f"""(
    SELECT e.*,
        CASE WHEN s.bs_id IS NOT NULL THEN 'sector'
            WHEN b.base_station IS NOT NULL THEN 'station' ELSE 'none' END AS match_kind,
        CASE WHEN s.bs_id IS NOT NULL THEN s.category ELSE b.category END AS listed
    FROM {table} e
    LEFT JOIN (SELECT bs_id, bs_sector[-1] AS sector, arg_min_null(bs_cat_seq, dim_seq) AS category
               FROM stations GROUP BY ALL) s ON s.bs_id = e.base_station AND s.sector = e.sector
    LEFT JOIN {STATION_CATEGORIES_SQL} b ON b.base_station = e.base_station)"""


def _categorised_events_sql(
    table: str = "signals", keys: str = "mdn", day_type: str = STUDY_DAY_TYPE_SQL
) -> str:
    return f"""(
    SELECT e.*, (last_value(
        CASE WHEN listed IS NULL AND (match_kind <> 'none' OR event_no = 1) THEN [0::BIGINT]
            WHEN c.bs_cat_seq IS NOT NULL THEN [c.bs_weight_mul] END IGNORE NULLS
    ) OVER (PARTITION BY {keys} ORDER BY event_no))[1] AS bs_weight_mul
    FROM (
        SELECT *, coalesce(last_value(
            CASE WHEN match_kind <> 'none' THEN coalesce(listed, 15) END IGNORE NULLS
        ) OVER (PARTITION BY {keys} ORDER BY event_no), 15) AS bs_cat_seq
        FROM {matched_stations_sql(ordered_events_sql(table, keys, day_type))}) e
    LEFT JOIN categories c ON c.bs_cat_seq = e.bs_cat_seq)"""


def move_bounds_sql(
    table: str = "signals", keys: str = "mdn", day_type: str = STUDY_DAY_TYPE_SQL
) -> str:
    """Build SQL for the move count and first and last move times per key and day."""
    return f"""
    SELECT {keys}, day::VARCHAR AS day_str, day_type, count(*) FILTER (is_move) AS move_count,
        coalesce(min(sec) FILTER (is_move), 0) AS out_sec,
        coalesce(max(sec) FILTER (is_move), 0) AS in_sec,
        day = max(day) OVER (PARTITION BY {keys}) AS is_last_day,
        move_count > 0 OR is_last_day AS is_counted
    FROM {ordered_events_sql(table, keys, day_type)} GROUP BY {keys}, day, day_type"""


def _daily_dwell_sql(
    table: str = "signals", keys: str = "mdn", day_type: str = STUDY_DAY_TYPE_SQL
) -> str:
    return f"""
    SELECT {keys}, day::VARCHAR AS day_str, bs_cat_seq, day_type,
        arg_min_null(bs_weight_mul, event_no) AS bs_weight_mul, sum(dwell)::BIGINT AS time_sum
    FROM {_categorised_events_sql(table, keys, day_type)} GROUP BY ALL"""


_DWELL_DIGIT_SQL = (
    "least(9, greatest(1, round(sum(time_sum) / (count(*) * 8640))))::INT"
)


def profiles_sql(
    table: str = "signals", keys: str = "mdn", day_type: str = STUDY_DAY_TYPE_SQL
) -> str:
    """Build SQL that aggregates a signalling table into one profile per key."""
    return f"""
    WITH means AS (
        SELECT struct_pack({keys}) AS owner, day_type,
            round(avg(out_sec))::BIGINT AS out_time, round(avg(in_sec))::BIGINT AS in_time
        FROM ({move_bounds_sql(table, keys, day_type)}) WHERE is_counted GROUP BY ALL),
    parts AS (
        SELECT struct_pack({keys}) AS owner, day_type, bs_cat_seq,
            {_DWELL_DIGIT_SQL} * min(bs_weight_mul) AS part
        FROM ({_daily_dwell_sql(table, keys, day_type)}) GROUP BY ALL),
    signatures AS (
        SELECT owner, day_type, CASE WHEN count(part) = count(*) THEN sum(part)::BIGINT END AS loc
        FROM parts GROUP BY ALL)
    SELECT {keys},
        coalesce(wm.out_time, 0) AS wday_out_time, coalesce(wm.in_time, 0) AS wday_in_time,
        coalesce(em.out_time, 0) AS eday_out_time, coalesce(em.in_time, 0) AS eday_in_time,
        CASE WHEN ws.day_type IS NULL THEN 0 ELSE ws.loc END AS wd_move_loc,
        CASE WHEN es.day_type IS NULL THEN 0 ELSE es.loc END AS we_move_loc
    FROM (SELECT DISTINCT {keys}, struct_pack({keys}) AS owner FROM {table}) k
    LEFT JOIN means wm ON wm.owner = k.owner AND wm.day_type = 0
    LEFT JOIN means em ON em.owner = k.owner AND em.day_type = 1
    LEFT JOIN signatures ws ON ws.owner = k.owner AND ws.day_type = 0
    LEFT JOIN signatures es ON es.owner = k.owner AND es.day_type = 1"""


PROFILES_SQL = profiles_sql("signals")

GUESS_PROFILES_SQL = profiles_sql("guess_signals")

INBOX_PROFILES_SQL = profiles_sql(f"({LOADED_SIGNALS_SQL})")

WEEKLY_PROFILES_SQL = profiles_sql(
    f"""(SELECT mdn, start_time, base_station, sector,
             date_trunc('week', day)::DATE::VARCHAR AS week_start FROM {valid_events_sql()})""",
    keys="mdn, week_start",
    day_type=WEEK_DAY_TYPE_SQL,
)

PROFILE_CHANGES_SQL = f"""
SELECT later.*,
    CASE WHEN earlier.wday_out_time IS NULL THEN 'inserted'
        WHEN later IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM ({PROFILES_SQL}) later
LEFT JOIN ({profiles_sql("(FROM signals WHERE datelabel < '20160728')")}) earlier
    ON earlier.mdn IS NOT DISTINCT FROM later.mdn"""

TRAJECTORIES_SQL = f"""
SELECT mdn, event_no, start_time, base_station, sector, day_type, sec, prev_sec, prev_station,
    dwell, is_move
FROM {ordered_events_sql()}"""

MOVE_BOUNDS_SQL = move_bounds_sql()

MOVE_MEANS_SQL = f"""
SELECT mdn, day_type, count(*) AS active_days, count(*) FILTER (move_count > 0) AS moving_days,
    count(*) FILTER (is_counted) AS counted_days,
    sum(out_sec)::BIGINT AS out_total, sum(in_sec)::BIGINT AS in_total,
    coalesce(round(avg(out_sec) FILTER (is_counted)), 0)::BIGINT AS out_time,
    coalesce(round(avg(in_sec) FILTER (is_counted)), 0)::BIGINT AS in_time
FROM ({MOVE_BOUNDS_SQL}) WHERE day_type < 2 GROUP BY ALL"""

EVENT_PLACES_SQL = f"""
SELECT mdn, event_no, start_time, base_station, sector, match_kind, bs_cat_seq, bs_weight_mul
FROM {_categorised_events_sql()}"""

DAILY_DWELL_SQL = _daily_dwell_sql()

DWELL_DIGITS_SQL = f"""
SELECT mdn, day_type, bs_cat_seq,
    row_number() OVER (PARTITION BY mdn, day_type ORDER BY bs_cat_seq)::INT AS category_no,
    sum(time_sum)::BIGINT AS time_sum, count(*) AS day_num, {_DWELL_DIGIT_SQL} AS digit
FROM ({DAILY_DWELL_SQL}) WHERE day_type < 2 GROUP BY mdn, day_type, bs_cat_seq"""

DWELL_QUANTILES_SQL = f"""
SELECT coalesce(category, 15) AS bs_cat_seq, count(*) AS dwell_count,
    quantile_disc(dwell, 0.5) AS p50, quantile_disc(dwell, 0.9) AS p90,
    quantile_disc(dwell, 0.99) AS p99
FROM {ordered_events_sql()} LEFT JOIN {STATION_CATEGORIES_SQL} USING (base_station)
WHERE prev_sec <> 0 GROUP BY ALL"""

STAYS_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER w AS place,
        base_station IS DISTINCT FROM lag(base_station) OVER w AS opens
    FROM {LOCATED_EVENTS_SQL} WINDOW w AS (PARTITION BY mdn ORDER BY ts, base_station)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mdn ORDER BY place) AS stay_no FROM marked)
SELECT mdn, stay_no, base_station, min(start_time) AS first_time, max(start_time) AS last_time,
    date_diff('second', min(ts), max(ts)) AS duration_sec, count(*) AS event_count,
    lead(base_station) OVER (PARTITION BY mdn ORDER BY stay_no) AS next_station
FROM numbered GROUP BY mdn, stay_no, base_station"""

HANDOVER_MATRIX_SQL = f"""
SELECT {WEEK_DAY_TYPE_SQL} AS day_type, from_station, to_station, count(*) AS handovers,
    count(DISTINCT mdn) AS subscribers, avg(gap) AS mean_gap_sec,
    count(*) FILTER (is_bounce) AS bounces
FROM (SELECT *, lead(to_station) OVER w = from_station
          AND lead(sec) OVER w <= sec + 300 AS is_bounce
      FROM {HANDOVERS_SQL} WINDOW w AS (PARTITION BY mdn, day ORDER BY place))
GROUP BY ALL"""

TRAVEL_RANGES_SQL = f"""
SELECT mdn, day::VARCHAR AS day_str, count(DISTINCT base_station) AS station_count,
    coalesce(sum({distance_km("previous", "spot")}), 0) AS path_km,
    coalesce(max({distance_km("previous", "spot")}), 0) AS longest_hop_km,
    max({distance_km("origin", "spot")}) AS range_km
FROM (SELECT *, lag(spot) OVER w AS previous, first_value(spot) OVER w AS origin
      FROM {LOCATED_EVENTS_SQL} JOIN {STATION_POSITIONS_SQL} USING (base_station)
      WINDOW w AS (PARTITION BY mdn, day ORDER BY ts, base_station))
GROUP BY ALL"""


def _top_station_sql(condition: str) -> str:
    return f"""(
    FROM (SELECT mdn, max(days) AS days,
              first(base_station ORDER BY days DESC, events DESC, base_station) AS base_station
          FROM (SELECT mdn, base_station, count(DISTINCT day) AS days, count(*) AS events
                FROM {LOCATED_EVENTS_SQL} WHERE {condition} GROUP BY ALL)
          GROUP BY mdn)
    LEFT JOIN {STATION_POSITIONS_SQL} USING (base_station))"""


HOMES_AND_WORKPLACES_SQL = f"""
SELECT mdn, h.base_station AS home_station, coalesce(h.days, 0) AS home_days,
    w.base_station AS work_station, coalesce(w.days, 0) AS work_days,
    {distance_km("h.spot", "w.spot")} AS commute_km
FROM (SELECT DISTINCT mdn FROM {LOCATED_EVENTS_SQL})
LEFT JOIN {_top_station_sql("hour(ts) >= 22 OR hour(ts) <= 5")} h USING (mdn)
LEFT JOIN {_top_station_sql("hour(ts) BETWEEN 9 AND 16 AND isodow(day) <= 5")} w USING (mdn)"""


def _with_corrected_stations(query: str) -> str:
    """Wrap ``query`` so that ``stations`` resolves to the merged dimension, in its fallback order."""
    return f"""(
    WITH merged AS ({MERGED_STATIONS_SQL})
    FROM (
        WITH stations AS (
            SELECT row_number() OVER (ORDER BY bs_sector, bs_cat_seq) AS dim_seq,
                bs_id, bs_sector, bs_cat_seq
            FROM merged)
        FROM ({query})))"""


RESTATED_PROFILES_SQL = f"""
SELECT later.*, earlier.wd_move_loc AS old_wd_move_loc, earlier.we_move_loc AS old_we_move_loc,
    coalesce(differing, 0) AS recategorised_events,
    CASE WHEN later IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM {_with_corrected_stations(PROFILES_SQL)} later
JOIN ({PROFILES_SQL}) earlier ON earlier.mdn IS NOT DISTINCT FROM later.mdn
LEFT JOIN (
    SELECT mdn, count(*) AS differing
    FROM {_categorised_events_sql()} a JOIN {_with_corrected_stations(f"FROM {_categorised_events_sql()}")} b USING (mdn, event_no)
    WHERE a.bs_cat_seq <> b.bs_cat_seq GROUP BY mdn) counted ON counted.mdn = later.mdn"""

TRIPS_SQL = f"""
WITH stays AS (
    SELECT *, coalesce(category, 15) AS kind,
        lag(spot IGNORE NULLS) OVER (PARTITION BY mdn ORDER BY stay_no) AS last_spot
    FROM ({STAYS_SQL})
    LEFT JOIN {STATION_POSITIONS_SQL} USING (base_station)
    LEFT JOIN {STATION_CATEGORIES_SQL} USING (base_station)),
stops AS (
    SELECT *, lead(stay_no) OVER (PARTITION BY mdn ORDER BY stay_no) AS next_stop
    FROM stays WHERE duration_sec >= 1800)
SELECT a.mdn, row_number() OVER (PARTITION BY a.mdn ORDER BY a.stay_no) AS trip_no,
    a.base_station AS from_station, b.base_station AS to_station,
    a.kind AS from_cat_seq, b.kind AS to_cat_seq,
    a.last_time AS depart_time, b.first_time AS arrive_time,
    date_diff('second', a.last_time::TIMESTAMP, b.first_time::TIMESTAMP) AS travel_sec,
    b.stay_no - a.stay_no - 1 AS via_count, {distance_km("a.spot", "b.spot")} AS direct_km,
    CASE WHEN direct_km IS NOT NULL THEN (
        SELECT sum({distance_km("s.last_spot", "s.spot")}) FROM stays s
        WHERE s.mdn = a.mdn AND s.stay_no > a.stay_no AND s.stay_no <= b.stay_no) END AS route_km
FROM stops a JOIN stops b ON b.mdn = a.mdn AND b.stay_no = a.next_stop
WHERE a.base_station <> b.base_station"""

ROUTINES_SQL = f"""
WITH RECURSIVE visits AS (
    SELECT mdn, day, ts, base_station, coalesce(category, 15) AS place
    FROM {LOCATED_EVENTS_SQL} LEFT JOIN {STATION_CATEGORIES_SQL} USING (base_station)
    QUALIFY place IS DISTINCT FROM
        lag(place) OVER (PARTITION BY mdn, day ORDER BY ts, base_station)),
grown AS (
    SELECT {WEEK_DAY_TYPE_SQL} AS day_type, count(*) OVER (PARTITION BY day_type) AS diaries,
        []::BIGINT[] AS places, list(place ORDER BY ts, base_station) AS rest
    FROM visits GROUP BY mdn, day
    UNION ALL
    SELECT day_type, diaries, list_append(places, place), rest[list_position(rest, place) + 1:]
    FROM (SELECT *, unnest(list_distinct(rest)) AS place FROM grown)
    QUALIFY count(*) OVER (PARTITION BY day_type, places, place) >= greatest(50, diaries / 100))
SELECT day_type, array_to_string(places, '>') AS routine, len(places)::INT AS place_count,
    count(*) AS diary_count, count(*) / diaries AS support
FROM grown WHERE len(places) > 0 GROUP BY day_type, places, diaries"""

_MATCHED_VISITS_SQL = matched_stations_sql(
    f"""(SELECT base_station, sector, count(DISTINCT mdn) AS visitors, count(*) AS event_count
        FROM {LOCATED_EVENTS_SQL} GROUP BY ALL)"""
)

CORRECTION_IMPACT_SQL = f"""
SELECT a.base_station, a.sector, a.match_kind <> 'none' AS was_listed, a.listed AS old_cat_seq,
    b.match_kind <> 'none' AS is_listed, b.listed AS new_cat_seq, a.visitors, a.event_count
FROM {_MATCHED_VISITS_SQL} a JOIN {_with_corrected_stations(f"FROM {_MATCHED_VISITS_SQL}")} b
    ON a.base_station = b.base_station AND a.sector IS NOT DISTINCT FROM b.sector
WHERE was_listed <> is_listed OR old_cat_seq IS DISTINCT FROM new_cat_seq"""

# Normalise an empty sector to a space so that it matches a bs_sector ending in a space.
CASE_INSENSITIVE_PROFILES_SQL = f"""
WITH collated_signals AS (
    SELECT {normalise_key("mdn")} AS mdn, start_time, {normalise_key("base_station")} AS base_station,
        if(rtrim(sector, ' ') = '', ' ', {normalise_key("sector")}) AS sector
    FROM signals),
collated_stations AS (
    SELECT dim_seq, {normalise_key("bs_id")} AS bs_id,
        if(bs_sector = '', ' ', {lower_ascii("bs_sector")}) AS bs_sector, bs_cat_seq
    FROM stations)
FROM (WITH stations AS (FROM collated_stations) FROM ({profiles_sql("collated_signals")}))"""

POPULATION_MAP_SQL = f"""
WITH covering AS (
    SELECT mdn, ts, base_station, date_trunc('hour', ts) + to_hours(range) AS snapshot,
        [floor(round(degrees * 1e6) / 10000)::INT FOR degrees IN [spot.lon, spot.lat]] AS cell
    FROM {valid_events_sql(ALL_SIGNALS_SQL)} JOIN {STATION_POSITIONS_SQL} USING (base_station), range(7)),
placed AS (
    SELECT mdn, snapshot, last(cell ORDER BY ts, base_station) AS cell FROM covering
    WHERE snapshot >= ts AND snapshot < ts + INTERVAL 6 HOUR GROUP BY ALL)
SELECT strftime(snapshot, '%Y-%m-%d %H:%M:%S') AS snapshot_time,
    cell[1] AS cell_x, cell[2] AS cell_y, count(is_here) AS present,
    count(*) - count(was_here) AS arrived, count(*) - count(is_here) AS departed
FROM (SELECT *, true AS is_here FROM placed)
FULL JOIN (SELECT * REPLACE (snapshot + INTERVAL 1 HOUR AS snapshot), true AS was_here FROM placed)
    USING (mdn, snapshot, cell)
GROUP BY ALL"""
