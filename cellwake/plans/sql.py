"""Shared SQL fragments for the DuckDB reference queries.

The queries favour clarity, using plain joins and windows, and deliberately ignore skew: they
define a job's expected output independently of its implementation.
"""

import string

FLOW_BYTES_SQL = "greatest(download_bytes, 0) + greatest(upload_bytes, 0)"

STUDY_DAY_TYPE_SQL = """CASE WHEN day IN ('2016-07-26', '2016-07-28') THEN 0
    WHEN day IN ('2016-07-30', '2016-07-31') THEN 1 ELSE 2 END"""

WEEK_DAY_TYPE_SQL = "(isodow(day) > 5)::INT"

ALL_SIGNALS_SQL = "(FROM signals UNION ALL FROM guess_signals)"

STATION_CATEGORIES_SQL = """(
    SELECT bs_id AS base_station, arg_min_null(bs_cat_seq, dim_seq) AS category
    FROM stations GROUP BY bs_id)"""

STATION_POSITIONS_SQL = """(
    SELECT bsid AS base_station, min({lon: longitude, lat: latitude}) AS spot FROM station_geo
    WHERE bsid IS NOT NULL AND abs(longitude) <= 180 AND abs(latitude) <= 90
      AND NOT (longitude = 0 AND latitude = 0)
    GROUP BY bsid)"""

DEMOGRAPHICS_SQL = """(
    SELECT mdn,
        CASE WHEN count(DISTINCT gender) = 1 THEN min(gender) END AS gender,
        CASE WHEN count(DISTINCT age_band) = 1 THEN min(age_band) END AS age_band
    FROM subscriber_labels GROUP BY mdn)"""

MANIFEST_SQL = """(
    SELECT line_no, line, good,
        CASE WHEN good THEN substr(part[1], instr(part[1], '=') + 1) END AS datelabel,
        CASE WHEN good THEN substr(part[2], instr(part[2], '=') + 1) END AS loadstamp
    FROM (SELECT line_no, trim(line_text, ' ') AS line, string_split(line, '/') AS part,
              coalesce(contains(part[1], '=') AND contains(part[2], '='), false) AS good
          FROM manifest_lines))"""


def parsed_time(column: str) -> str:
    """Return SQL that parses a column as a timestamp, yielding null for invalid values."""
    timestamp = f"try_cast({column} AS TIMESTAMP)"
    is_valid = f"length({column}) = 19 AND strftime({timestamp}, '%Y-%m-%d %H:%M:%S') = {column}"
    return f"(CASE WHEN {is_valid} THEN {timestamp} END)"


def lower_ascii(text: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def normalise_key(key: str) -> str:
    """Return SQL that trims a key's trailing spaces and lowercases its ASCII letters."""
    return lower_ascii(f"rtrim({key}, ' ')")


def valid_events_sql(table: str = "signals") -> str:
    """Return a subquery of signalling rows with a non-null subscriber and a valid timestamp.

    Adds the parsed timestamp ``ts``, its date ``day`` and the seconds since midnight ``sec``.
    """
    return f"""(
    SELECT *, ts::DATE AS day, date_diff('second', ts::DATE, ts) AS sec
    FROM (SELECT *, {parsed_time("start_time")} AS ts FROM {table})
    WHERE mdn IS NOT NULL AND ts IS NOT NULL)"""


def distance_km(start: str, end: str) -> str:
    """Return SQL for the great-circle distance in kilometres between two positions."""
    return f"""(2 * 6371 * asin(sqrt(pow(sin(radians({end}.lat - {start}.lat) / 2), 2)
        + cos(radians({start}.lat)) * cos(radians({end}.lat))
        * pow(sin(radians({end}.lon - {start}.lon) / 2), 2))))"""


LOCATED_EVENTS_SQL = f"(FROM {valid_events_sql()} WHERE base_station IS NOT NULL)"

TIMED_FLOWS_SQL = f"""(
    FROM (SELECT *, {parsed_time("starttime")} AS ts,
              greatest(ts, {parsed_time("endtime")}) AS end_ts, {FLOW_BYTES_SQL} AS bytes
          FROM flows)
    WHERE ts IS NOT NULL)"""

HANDOVERS_SQL = f"""(
    FROM (SELECT mdn, day, sec, row_number() OVER w AS place,
              lag(base_station) OVER w AS from_station, base_station AS to_station,
              sec - lag(sec) OVER w AS gap
          FROM {LOCATED_EVENTS_SQL}
          WINDOW w AS (PARTITION BY mdn, day ORDER BY ts, base_station))
    WHERE from_station <> to_station)"""
