import csv
import io
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cellwake.functions.geo import great_circle_km
from cellwake.functions.numbers import (
    clamp_digit,
    max_by_weights,
    unique_value_or_null,
    round_ratio,
)
from cellwake.functions.text import convert_field, split_fields
from cellwake.functions.times import (
    epoch_seconds_to_date,
    format_epoch_seconds,
    is_valid_time,
    seconds_of_day,
    try_to_epoch_seconds,
    week_start,
)
from cellwake.sources.schemas import BIGINT, DOUBLE, INT
from tests.awkward_warehouse import INVALID_TIMESTAMPS, EDGE_CASE_TIMESTAMPS
from tests.support import to_multiset, table

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def parse_time(text):
    try:
        matches_format = re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "", re.ASCII
        )
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if matches_format else None
    except ValueError:
        return None


def test_timestamp_validation_matches_python_parser(spark):
    valid = "2016-02-29 23:59:59"
    mutations = [
        valid[:i] + char + valid[i + 1 :] for i in range(20) for char in "0369 -:+.TZ٣"
    ]
    df = table(
        spark,
        "time string",
        [(text,) for text in mutations + INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS],
    )
    result = df.select("time", is_valid_time("time"), try_to_epoch_seconds("time"))
    for text, is_valid, epoch_seconds in to_multiset(result):
        parsed = parse_time(text)
        assert is_valid is (parsed is not None), text
        assert epoch_seconds == (
            parsed and (parsed - datetime(1970, 1, 1)).total_seconds()
        ), text


@few_examples
@given(
    st.lists(st.datetimes().map(lambda time: time.replace(microsecond=0)), min_size=20)
)
def test_epoch_seconds_round_trip_preserves_wall_clock_time(spark, times):
    df = table(
        spark, "time string", [(str(time),) for time in times + EDGE_CASE_TIMESTAMPS]
    )
    epoch_col = try_to_epoch_seconds("time")
    result = df.select(
        "time",
        format_epoch_seconds(epoch_col),
        epoch_seconds_to_date(epoch_col),
        seconds_of_day(epoch_col),
    )
    for text, formatted, date, second in to_multiset(result):
        time = datetime.fromisoformat(text)
        assert (formatted, date) == (text, time.date())
        assert second == time.hour * 3600 + time.minute * 60 + time.second


def test_weeks_start_on_monday(spark):
    days = table(
        spark, "day string", [("2016-07-24",), ("2016-07-25",), ("2017-01-01",)]
    )
    week_starts = days.select(week_start(col("day").cast("date")).cast("string"))
    assert to_multiset(week_starts) == to_multiset(
        [("2016-07-18",), ("2016-07-25",), ("2016-12-26",)]
    )


def test_ratios_round_half_up_without_precision_loss(spark):
    cases = [(5, 2, 3), (7, 2, 4), (4, 3, 1), (0, 1, 0), (2**60 + 1, 1, 2**60 + 1)]
    df = table(spark, "a long, b long, expected long", cases)
    assert to_multiset(
        df.select("a", "b", round_ratio(col("a"), col("b")))
    ) == to_multiset(cases)


def test_digits_are_clamped(spark):
    digits = spark.range(-1, 12, numPartitions=1).select(clamp_digit(col("id")))
    assert [digit for (digit,) in digits.collect()] == [
        1,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        9,
    ]


def test_unique_value_or_null_and_max_by_weights(spark):
    rows = [
        (1, "b", 2),
        (1, "a", 2),
        (1, None, 9),
        (2, "c", 1),
        (2, None, 1),
        (3, None, 1),
    ]
    grouped = table(spark, "key int, value string, weight int", rows).groupBy("key")
    result = grouped.agg(
        unique_value_or_null("value"), max_by_weights(col("value"), col("weight"))
    )
    assert to_multiset(result) == to_multiset(
        [(1, None, "a"), (2, "c", "c"), (3, None, None)]
    )


@pytest.mark.parametrize(
    "start, end, km",
    [
        ((126.5, 30.2), (126.5, 30.2), 0),
        ((0, 0), (180, 0), pytest.approx(20015.087)),
        ((179.5, 0), (-179.5, 0), pytest.approx(111.19493)),
        ((0, 0), None, None),
    ],
)
def test_great_circle_distance(spark, start, end, km):
    position_type = "struct<longitude: double, latitude: double>"
    df = table(spark, f"a {position_type}, b {position_type}", [(start, end)])
    assert df.select(great_circle_km(col("a"), col("b"))).first()[0] == km


@pytest.mark.parametrize("separator", [",", "\t", "|"])
@few_examples
@given(
    st.lists(st.lists(st.text('a中 ",\t|\\\n\r'), min_size=1, max_size=5), min_size=20)
)
def test_split_fields_round_trips_csv_quoting(spark, separator, records):
    def to_csv_row(fields):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator).writerow(fields)
        return (buffer.getvalue().removesuffix("\r\n"),)

    lines = table(spark, "line string", map(to_csv_row, records))
    result = lines.select(split_fields(col("line"), separator))
    assert [fields for (fields,) in result.collect()] == records


@pytest.mark.parametrize(
    "line, fields",
    [
        ('a"b,c""d, "e"', ['a"b', 'c""d', ' "e"']),
        ('"a"b,c', ["ab", "c"]),
        (",,", ["", "", ""]),
        ('a,"b,c', ["a", '"b,c', None]),
        ('"' + 'x""' * 50_000 + '"', ['x"' * 50_000]),
    ],
    ids=["plain quotes", "text after quotes", "empty", "cut off", "very long"],
)
def test_split_fields_edge_cases(spark, line, fields):
    assert spark.range(1).select(split_fields(lit(line), ",")).first()[0] == fields


def test_numeric_conversion_accepts_only_plain_decimal_notation(spark):
    cases = [
        ("+007", 7, 7, 7.0),
        ("-1.50", None, None, -1.5),
        (str(2**31), None, 2**31, 2.0**31),
        (str(-(2**63)), None, -(2**63), -(2.0**63)),
        (str(2**63), None, None, 2.0**63),
        *(
            (text, None, None, None)
            for text in ["", " 1", "1\n", "1e3", "NaN", ".5", "1.", "٣"]
        ),
    ]
    df = table(spark, "text string", [case[:1] for case in cases])
    numeric_cols = (
        convert_field(col("text"), data_type) for data_type in (INT, BIGINT, DOUBLE)
    )
    assert to_multiset(df.select("text", *numeric_cols)) == to_multiset(cases)
