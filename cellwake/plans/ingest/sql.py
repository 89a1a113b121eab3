"""DuckDB reference queries for the ingestion jobs."""

from cellwake.plans.traffic.sql import cohort_totals
from cellwake.sources.delimited import LAYOUTS

_TAB, _COMMA = "\t", ","


def records(layout: str, separator: str) -> str:
    """Build a subquery that splits a layout's non-empty inbox records into unquoted fields ``f``."""
    field_pattern = f'("(?:[^"]|"")*"|[^{separator}]*){separator}'
    return f"""(
    SELECT layout, file_name, list_transform(
        regexp_extract_all(raw_text || '{separator}', '{field_pattern}', 1),
        lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM inbox_records WHERE layout = '{layout}' AND raw_text <> '')"""


def is_integer(field: str, sql_type: str = "BIGINT") -> str:
    """Build a predicate for a field that is null, empty or an integer that fits ``sql_type``."""
    return f"""(coalesce({field}, '') = ''
        OR regexp_full_match({field}, '[+-]?[0-9]+') AND try_cast({field} AS {sql_type}) IS NOT NULL)"""


def _is_decimal(field: str) -> str:
    return f"(coalesce({field}, '') = '' OR regexp_full_match({field}, '[+-]?[0-9]+([.][0-9]+)?'))"


def _rejects_sql(
    layout: str, separator: str, num_fields: int, integers=(), decimals=()
) -> str:
    checks = {n: is_integer(f"f[{n}]") for n in integers}
    checks |= {n: _is_decimal(f"f[{n}]") for n in decimals}
    invalid_number_cases = " ".join(
        f"WHEN NOT {check} THEN {n}" for n, check in sorted(checks.items())
    )
    return f"""
    SELECT layout, file_name, f[1] AS first_field, f[2] AS second_field,
        CASE WHEN len(f) > {num_fields} THEN 'too_many_fields' ELSE 'bad_number' END AS reason,
        CASE WHEN len(f) > {num_fields} THEN {num_fields + 1} {invalid_number_cases} END AS field_no
    FROM {records(layout, separator)} WHERE field_no IS NOT NULL"""


LOADED_FLOWS_SQL = f"""
SELECT f[1] AS mdn, f[2] AS starttime, f[3] AS endtime, f[4] AS destinationurl, f[5] AS url_type,
    f[6] AS host, f[7] AS site,
    try_cast(f[8] AS BIGINT) AS download_bytes, try_cast(f[9] AS BIGINT) AS upload_bytes
FROM {records("flow_totals", _TAB)}
WHERE len(f) <= 9 AND {is_integer("f[8]")} AND {is_integer("f[9]")}"""

LOADED_SIGNAL_FILES_SQL = f"""
SELECT file_name, f[1] AS mdn, f[2] AS start_time, f[3] AS base_station, f[4] AS sector,
    f[5] AS power_flag, f[6] AS datelabel, f[7] AS loadstamp
FROM {records("signals", _TAB)} WHERE len(f) <= 7"""

LOADED_SIGNALS_SQL = f"SELECT * EXCLUDE (file_name) FROM ({LOADED_SIGNAL_FILES_SQL})"

LOADED_LABELS_SQL = f"""
SELECT nullif(f[1], 'NULL') AS mdn, nullif(f[2], 'NULL') AS gender,
    try_cast(f[3] AS INT) AS age_band, nullif(f[4], 'NULL') AS device_id
FROM {records("subscriber_labels", _TAB)}
WHERE len(f) <= 4 AND {is_integer("nullif(f[3], 'NULL')", "INT")}"""

LOADED_STATION_GEO_SQL = f"""
FROM station_geo UNION ALL
SELECT try_cast(f[1] AS BIGINT), f[2], f[3], try_cast(f[4] AS DOUBLE), try_cast(f[5] AS DOUBLE)
FROM {records("station_geo", _COMMA)}
WHERE len(f) <= 5 AND {is_integer("f[1]")} AND {_is_decimal("f[4]")} AND {_is_decimal("f[5]")}"""

LOADED_STATION_ADDR_SQL = f"""
FROM station_addr UNION ALL
SELECT try_cast(f[1] AS BIGINT), f[2]
FROM {records("station_addr", _COMMA)} WHERE len(f) <= 2 AND {is_integer("f[1]")}"""

LOADED_STATION_CATEGORY_SQL = f"""
FROM station_category UNION ALL
SELECT try_cast(f[1] AS BIGINT), f[2], f[3], f[4], f[5], f[6]
FROM {records("station_category", _COMMA)} WHERE len(f) <= 6 AND {is_integer("f[1]")}"""

REJECTED_RECORDS_SQL = " UNION ALL ".join(
    [
        _rejects_sql("flow_totals", _TAB, 9, integers=[8, 9]),
        _rejects_sql("signals", _TAB, 7),
        _rejects_sql("station_geo", _COMMA, 5, integers=[1], decimals=[4, 5]),
        _rejects_sql("station_addr", _COMMA, 2, integers=[1]),
        _rejects_sql("station_category", _COMMA, 6, integers=[1]),
    ]
)

RELOADED_TOTALS_SQL = f"""
SELECT coalesce(COLUMNS(* EXCLUDE (download_bytes, upload_bytes)), ''), download_bytes, upload_bytes
FROM ({cohort_totals("flows")})"""

DATABASE_SIGNALS_SQL = "SELECT * FROM guess_signals"

EXTRACTED_SIGNALS_SQL = """
SELECT coalesce(COLUMNS(*), '') FROM (FROM signals UNION ALL FROM guess_signals)
WHERE mdn IN (FROM cohort) AND datelabel IN (
    SELECT strftime(range, '%Y%m%d')
    FROM range(DATE '2016-07-19', DATE '2016-08-04', INTERVAL 1 DAY))"""

_REJECTED_LABELS_SQL = f"""
SELECT layout, file_name FROM {records("subscriber_labels", _TAB)}
WHERE len(f) > 4 OR NOT {is_integer("nullif(f[3], 'NULL')", "INT")}"""

CONTROL_TOTALS_SQL = f"""
SELECT layout, records, records - count(file_name) AS accepted, count(file_name) AS rejected,
    count(DISTINCT file_name) AS faulty_files, accepted AS stored_rows
FROM (
    SELECT layout, count(*) AS records FROM inbox_records
    WHERE raw_text <> '' AND layout IN {tuple(LAYOUTS)} GROUP BY layout)
LEFT JOIN (SELECT layout, file_name FROM ({REJECTED_RECORDS_SQL}) UNION ALL {_REJECTED_LABELS_SQL})
    USING (layout)
GROUP BY layout, records"""
