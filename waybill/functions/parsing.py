"""Parse dates, timestamps, numbers and references from exported text.

Malformed input returns null and never raises, with or without ANSI mode. Each parser validates the
format with a regex and then casts the parts in ISO order. This is stricter than Spark's datetime
patterns and independent of the session time zone and parser policy. Parsing dominates build time,
so common fixed-width formats are tried first and sliced by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    date_add,
    lit,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    when,
)

_DAY_OR_MONTH = r"\d{1,2}"
_YEAR = r"(?!0000)\d{4}"
_DOTTED_DATE = rf"({_DAY_OR_MONTH})\.({_DAY_OR_MONTH})\.({_YEAR})"
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_PADDED_DOTTED_DATE = r"\d\d\.\d\d\.20\d\d"
_PADDED_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Epoch for spreadsheet serial dates; the maximum serial corresponds to 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
MAX_SERIAL = 2958465

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _rewrite_match(text: Column, pattern: str, template: str) -> Column:
    """Substitute the capture groups of `pattern` into `template`; null without a full match."""
    return when(
        _full_match(text, pattern), regexp_replace(text, rf"\A{pattern}\z", template)
    )


def _split_three_parts(text: Column, separator: str) -> tuple[Column, Column, Column]:
    return (
        substring_index(text, separator, 1),
        substring_index(substring_index(text, separator, 2), separator, -1),
        substring_index(text, separator, -1),
    )


def _format_iso_date(text: Column, year: int, month: int, day: int) -> Column:
    """Format fixed-width text as `year-month-day`, given each part's 1-based start position."""
    return concat_ws(
        "-", text.substr(year, 4), text.substr(month, 2), text.substr(day, 2)
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def dotted_date(text: Column) -> Column:
    """Parse a `day.month.year` date, ignoring surrounding spaces."""
    return (
        when(
            _full_match(text, _PADDED_DOTTED_DATE),
            _format_iso_date(text, year=7, month=4, day=1),
        )
        .otherwise(_rewrite_match(text, f" *{_DOTTED_DATE} *", "$3-$2-$1"))
        .try_cast("date")
    )


def dotted_timestamp(text: Column) -> Column:
    """Parse `day.month.year hour:minute:second` as timestamp_ntz, ignoring surrounding spaces."""
    iso_timestamp = concat(
        _format_iso_date(text, year=7, month=4, day=1), text.substr(11, 9)
    )
    return (
        when(_full_match(text, f"{_PADDED_DOTTED_DATE} {_PADDED_TIME}"), iso_timestamp)
        .otherwise(_rewrite_match(text, f" *{_DOTTED_DATE} ({_TIME}) *", "$3-$2-$1 $4"))
        .try_cast("timestamp_ntz")
    )


def _is_near_zero(number: Column) -> Column:
    # Rounding '1E-99999999' as a decimal would take minutes, so such values must skip that cast.
    return F.abs(number.try_cast("double")) < 0.1


def _round_to_integer(number: Column, integer_type: str) -> Column:
    return number.try_cast("decimal(38,0)").try_cast(integer_type)


def whole_number(text: Column) -> Column:
    """Parse a number as a bigint, rounding half away from zero and ignoring surrounding spaces."""
    text = trim(text)
    rounded = when(_is_near_zero(text), 0).otherwise(_round_to_integer(text, "bigint"))
    return when(_full_match(text, r"\d{1,18}"), text.try_cast("bigint")).when(
        _full_match(text, _NUMBER), rounded
    )


def yen_amount(text: Column) -> Column:
    """Parse an amount as a bigint, ignoring yen signs and comma thousands separators."""
    return whole_number(replace(replace(text, lit("¥")), lit(",")))


def digits_only(text: Column) -> Column:
    """Normalize a shipment reference to ASCII digits so 'SH-1001', 'SH1001' and '1001' match."""
    return regexp_replace(text, "[^0-9]+", "")


def parse_slash_date(text: Column) -> Column:
    """Parse a `month/day/year` or `year/month/day` date; null if it has surrounding spaces."""
    month, day, year = _split_three_parts(text, "/")
    return (
        when(
            _full_match(text, f"{_DAY_OR_MONTH}/{_DAY_OR_MONTH}/{_YEAR}"),
            concat_ws("-", year, month, day),
        )
        .when(
            _full_match(text, f"{_YEAR}/{_DAY_OR_MONTH}/{_DAY_OR_MONTH}"),
            replace(text, lit("/"), lit("-")),
        )
        .try_cast("date")
    )


def parse_serial_date(text: Column) -> Column:
    """Parse a spreadsheet serial date, rounding any time fraction to the nearest day."""
    # Using `whole_number` for three dates would make the generated method too large to JIT-compile.
    number = trim(text)
    rounded = _round_to_integer(number, "int")
    is_valid = (
        _full_match(number, _NUMBER)
        & ~_is_near_zero(number)
        & rounded.between(1, MAX_SERIAL)
    )
    serial = when(_full_match(text, r"[1-9]\d{4}"), text.try_cast("int")).when(
        is_valid, rounded
    )
    return date_add(lit(SERIAL_EPOCH).cast("date"), serial)


def sheet_date(text: Column) -> Column:
    """Parse the tracking sheet's standard date formats: slash-separated or serial."""
    return coalesce(parse_slash_date(text), parse_serial_date(text))


def parse_fallback_date_formats(text: Column) -> dict[str, Column]:
    """Parse trimmed text with each fallback format, keyed by name. At most one is non-null."""
    text = trim(text)

    def parse_year_first(pattern: str) -> Column:
        return _rewrite_match(text, pattern, "$1-$2-$3").try_cast("date")

    day, month_name, year = _split_three_parts(text, "-")
    month = array_position(lit(list(MONTH_NAMES)), lower_ascii(month_name)).cast(
        "string"
    )
    has_month_name = _full_match(text, f"{_DAY_OR_MONTH}-[A-Za-z]{{3}}-{_YEAR}")
    return {
        "slash": parse_slash_date(text),
        "iso": parse_year_first(
            f"({_YEAR})-({_DAY_OR_MONTH})-({_DAY_OR_MONTH})(?: 00:00:00)?"
        ),
        "month_name": when(has_month_name, concat_ws("-", year, month, day)).try_cast(
            "date"
        ),
        "kanji": parse_year_first(f"({_YEAR})年({_DAY_OR_MONTH})月({_DAY_OR_MONTH})日"),
        "compact": parse_year_first(rf"({_YEAR})(\d\d)(\d\d)"),
    }


def any_style_date(text: Column) -> Column:
    """Parse a date with `sheet_date`, falling back to the less common formats."""
    return coalesce(sheet_date(text), *parse_fallback_date_formats(text).values())
