"""Tests for the string parsers. The malformed values are synthetic."""

import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.tables import create_df, settings
from waybill.functions import parsing
from waybill.functions.measures import hour_start, hours_between

CASES = {
    parsing.dotted_date: {
        "05.03.2024": date(2024, 3, 5),
        "  5.3.2024 ": date(2024, 3, 5),
        "29.02.2024": date(2024, 2, 29),
        "01.01.0001": date(1, 1, 1),
        "10.10.1582": date(1582, 10, 10),
        "31.12.9999": date(9999, 12, 31),
        **dict.fromkeys(
            ["29.02.2023", "00.00.0000", "01.01.0000", "5.3.24", "005.3.2024", ""]
        ),
        **dict.fromkeys(
            ["\t5.3.2024", "5.3.2024\n", "５.3.2024", "2024-03-05", "5.3.20245", None]
        ),
    },
    parsing.dotted_timestamp: {
        " 5.3.2024 7:8:9 ": datetime(2024, 3, 5, 7, 8, 9),
        "10.03.2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        "31.12.2024 23:59:59": datetime(2024, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            ["5.3.2024", "5.3.2024 07:08", "5.3.2024 24:00:00", "5.3.2024 23:59:60"]
        ),
        **dict.fromkeys(
            ["5.3.2024  7:8:9", "31.4.2024 7:8:9", "5.3.2024 7:8:9.5", None]
        ),
    },
    parsing.whole_number: {
        "007": 7,
        " +12.000 ": 12,
        "2.5": 3,
        "-2.5": -3,
        ".5": 1,
        "5.": 5,
        "1E+3": 1000,
        "15e-1": 2,
        "0." + "4" + "9" * 60: 0,
        "0" * 60 + "1": 1,
        "0E+99": 0,
        "1E-99999999999": 0,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775807.5", "9223372036854775808", "1E99999999999", "."]
        ),
        **dict.fromkeys(
            ["1,200", "5-", "12 PC", "１２", "1d", "NaN", "Infinity", "0x1", "1\n", ""]
        ),
    },
    parsing.yen_amount: {
        "¥12,345": 12345,
        "¥ -5,831.5": -5832,
        "1.2E+04": 12000,
        **dict.fromkeys(["￥8708", "6266円", "(5745)", "¥"]),
    },
    parsing.digits_only: {"SH-0012/A": "0012", "TBD": "", "SH１２": "", None: None},
    parsing.sheet_date: {
        "3/5/2024": date(2024, 3, 5),
        "2024/03/05": date(2024, 3, 5),
        " 45356.49 ": date(2024, 3, 5),
        "45355.5": date(2024, 3, 5),
        "4.5356E4": date(2024, 3, 5),
        "0.5": date(1899, 12, 31),
        "2958465": date(9999, 12, 31),
        **dict.fromkeys(
            ["2958465.5", "0.4", "-1", "1E30", "1E-99999999", "20240305", "13/5/2024"]
        ),
        **dict.fromkeys([" 3/5/2024", "2024-03-05", "3/5/24", "1/1/0000", None]),
    },
    parsing.any_style_date: {
        **dict.fromkeys(
            [" 3/5/2024 ", "2024-3-5", "2024-03-05 00:00:00"], date(2024, 3, 5)
        ),
        **dict.fromkeys(
            ["5-mAR-2024", "2024年3月5日", "20240305", "45356"], date(2024, 3, 5)
        ),
        **dict.fromkeys(
            ["2024-03-05 00:00:01", "5-Foo-2024", "30-Feb-2024", "20241305"]
        ),
    },
}
fast_settings = hypothesis_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def parse_all(spark, parser, texts):
    df = create_df(spark, [(text,) for text in texts], "text string").coalesce(1)
    return [row[0] for row in df.select(parser(col("text"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", CASES, ids=lambda parser: parser.__name__)
def test_parses_known_values(spark, read, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(CASES[read], parse_all(spark, read, CASES[read]))) == CASES[read]
        )


@fast_settings
@given(st.lists(st.dates(min_value=date(1899, 12, 31)), min_size=40, max_size=40))
def test_dates_round_trip_in_every_format(spark, dates):
    formats = (
        "{0:%m/%d/%Y}",
        "{0.year}/{0.month}/{0.day}",
        "{1}",
        "{0}",
        "{0:%d-%b-%Y}",
        "{0:%Y%m%d}",
    )
    texts = [
        fmt.format(day, (day - date(1899, 12, 30)).days)
        for fmt in formats
        for day in dates
    ]
    assert parse_all(spark, parsing.any_style_date, texts) == dates * len(formats)


@fast_settings
@given(st.lists(st.text("0123459.+-e ", max_size=7), min_size=100, max_size=100))
def test_number_parsing_matches_decimal_arithmetic(spark, texts):
    def parse_with_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        number = Decimal(text).to_integral_value(ROUND_HALF_UP)
        return int(number) if -(2**63) <= number < 2**63 else None

    assert parse_all(spark, parsing.whole_number, texts) == list(
        map(parse_with_decimal, texts)
    )


def test_hours_round_half_away_from_zero_across_dst_transition(spark):
    start = datetime(2024, 3, 10, 1, 59)
    expected_hours = {
        179: 0.0,
        180: 0.1,
        -179: 0.0,
        -180: -0.1,
        1260: 0.4,
        4140: 1.2,
        7200: 2.0,
    }
    rows = [(start, start + timedelta(seconds=seconds)) for seconds in expected_hours]
    df = create_df(spark, rows, "start timestamp_ntz, end timestamp_ntz")
    actual = df.select(hours_between("start", "end"), hour_start("end")).collect()
    assert [repr(row[0]) for row in actual] == list(map(repr, expected_hours.values()))
    assert [row[1] for row in actual] == [
        end.replace(minute=0, second=0) for _, end in rows
    ]
