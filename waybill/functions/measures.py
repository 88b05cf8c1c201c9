"""Shared duration and aggregate expressions, defined once for all models and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, hour, lit, make_dt_interval, trunc

_SECONDS_PER_TENTH_OF_HOUR = 360


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return wall-clock seconds from `start` to `end`, ignoring daylight saving transitions."""
    elapsed = _to_column(end).cast("timestamp_ntz") - _to_column(start).cast(
        "timestamp_ntz"
    )
    return elapsed.cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return wall-clock hours to one decimal place, rounding half away from zero.

    Rounding is done in tenths of an hour, where ties are exactly representable in floating point.
    """
    return F.round(seconds_between(start, end) / _SECONDS_PER_TENTH_OF_HOUR) / 10


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a wall-clock timestamp to the hour without converting to the session time zone."""
    midnight = _to_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of the month."""
    return trunc(date, "month")


def total(col: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(col), lit(0))


def decimal_sum(col: Column | str) -> Column:
    """Sum integers as exact decimals, for means and ratios whose sum could overflow a bigint."""
    return F.sum(_to_column(col).cast("decimal(20,0)"))


def fraction_true(flag: Column | str) -> Column:
    """Return the fraction of non-null flags that are true, or null if all are null."""
    return avg(_to_column(flag).cast("int"))
