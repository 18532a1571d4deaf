"""Test column expressions against plain Python references. Malformed values are synthetic."""

import csv
import io
import math
import random
import sys
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epimart.functions import csv_text, dates, numbers, text
from epimart.functions.dates import WeekCalendar


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(pa.table({"x": list(values)}), f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_whitespace_chars_match_unicode_white_space_property():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITESPACE_CHARS) == spaces - set(separators)


def test_normalize_code_trims_and_uppercases(spark):
    padded = f"{text.WHITESPACE_CHARS}tx-1 a{text.WHITESPACE_CHARS}"
    null_cases = dict.fromkeys(["", " \t", "na", " N/a ", "NaN", "null", None])
    assert_maps(
        spark,
        text.normalize_code,
        {padded: "TX-1 A", "é": "É", "nan1": "NAN1", **null_cases},
    )


def test_parse_number_accepts_only_finite_decimals(spark, any_ansi_mode):
    valid = {
        "12": 12.0,
        "-.5": -0.5,
        "+5.": 5.0,
        "12E-1": 1.2,
        f"{text.WHITESPACE_CHARS}7\n": 7.0,
    }
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        "12d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1,204",
        "1 2",
        None,
    ]
    assert_maps(spark, numbers.parse_number, {**valid, **dict.fromkeys(invalid)})


def test_to_count_rounds_half_away_from_zero_within_int32_range(spark, any_ansi_mode):
    edge_cases = [
        0.49999999999999994,
        2147483647.4,
        2147483647.5,
        -2147483648.4,
        -2147483648.5,
        1e25,
    ]
    values = [n / 4 for n in range(-20, 21)] + edge_cases
    rounded = [int(Decimal(value).to_integral_value(ROUND_HALF_UP)) for value in values]
    expected = [n if -(2**31) <= n < 2**31 else None for n in rounded]
    assert evaluate(spark, numbers.to_count, [*values, math.nan], "double") == [
        *expected,
        None,
    ]


def test_round_half_even_matches_numpy(spark):
    values = np.arange(-2000, 20_000) / 1000
    rounded = evaluate(spark, lambda x: numbers.round_half_even(x, 2), values, "double")
    assert rounded == list(np.round(values, 2))


def test_rounded_percent_is_null_for_zero_or_null_denominator(spark, any_ansi_mode):
    expected = {800.0: 0.12, 0.5: 200.0, 0.0: None, None: None}
    assert_maps(
        spark,
        lambda beds: numbers.rounded_percent(F.lit(1.0), beds),
        expected,
        "double",
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1.005], 1.01),
        ([-1.004, -1.006], -1.01),
        ([0.1, 0.2, None], 0.15),
        ([1e300], 1e300),
    ],
)
def test_rounded_mean_avoids_floating_point_error(spark, values, mean):
    assert evaluate(spark, lambda x: numbers.rounded_mean(x, 2), values, "double") == [
        mean
    ]


def test_parse_day_accepts_only_valid_iso_dates(spark, any_ansi_mode):
    leap_day_inputs = [
        "2024-02-29",
        "\t2024-02-29T23:59:00.000Z",
        "2024-02-29 noon",
        "2024-02-29 ",
    ]
    invalid = [
        "2025-02-29",
        "2025",
        "2025-1-4",
        "04/27/2024",
        "2024-02-291",
        "0000-01-01",
        "",
        None,
    ]
    expected = {
        **dict.fromkeys(leap_day_inputs, date(2024, 2, 29)),
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, dates.parse_day, expected)


@pytest.mark.parametrize("calendar", WeekCalendar)
def test_week_ending_for_all_epiweeks_from_1950_to_2049(spark, calendar):
    expected = dict.fromkeys(
        year * 100 + week for year in range(1950, 2050) for week in range(56)
    )
    for saturday in (date(1949, 12, 24) + timedelta(7 * n) for n in range(5230)):
        wednesday = saturday - timedelta(3)
        mmwr_week = wednesday.year * 100 + (wednesday.timetuple().tm_yday + 6) // 7
        epiweek = int(f"{saturday:%G%V}") if calendar is WeekCalendar.ISO else mmwr_week
        if epiweek in expected:
            expected[epiweek] = saturday
    assert_maps(spark, lambda week: dates.week_ending(week, calendar), expected, "int")


def test_calendar_fields_match_python_datetime(spark):
    days = [date(2020, 12, 20) + timedelta(n) for n in range(2200)]

    def build_calendar_struct(day):
        return F.struct(
            dates.date_key(day),
            dates.iso_epiweek(day),
            dates.saturday_on_or_after(day),
            dates.season_start_year(day),
            dates.format_iso_date(day),
        )

    assert evaluate(spark, build_calendar_struct, days, "date") == [
        (
            int(f"{day:%Y%m%d}"),
            int(f"{day:%G%V}"),
            day + timedelta((5 - day.weekday()) % 7),
            day.year if day.month >= 10 else day.year - 1,
            day.isoformat(),
        )
        for day in days
    ]


def test_csv_lines_drop_bom_line_endings_and_empty_lines(spark):
    expected = {
        "\ufeffa\r\n\r\nb\n \n": ["a", "b", " "],
        "\ufeff\n": [],
        "": [],
        None: None,
    }
    assert_maps(spark, csv_text.lines, expected)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(',"a \\é'), min_size=2, max_size=5), min_size=40, max_size=40
    )
)
def test_csv_fields_round_trip_through_quoting(spark, records):
    def to_csv_line(record):
        buffer = io.StringIO()
        quoting = random.Random(str(record)).choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        return buffer.getvalue()

    assert evaluate(spark, csv_text.fields, map(to_csv_line, records)) == records


def test_csv_fields_preserve_very_long_quoted_field(spark):
    line = 'a,"' + 'x,""' * 200_000 + '",b'
    assert evaluate(spark, csv_text.fields, [line]) == [["a", 'x,"' * 200_000, "b"]]
