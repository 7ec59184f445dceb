"""Date and time parsing, and duration formatting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.numbers import coerce_number, integer_divide

_YEAR = "(?!0000)[0-9]{4}"
_MONTH_NAME = "[A-Z][a-z]{2,8}"

# Supported date formats, each mapped to the regex its input must match. Checking the regex first
# keeps parsing strict and avoids a parser exception for every format that does not apply.
DATE_FORMATS = {
    "yyyy-MM-dd": _YEAR + "-[0-9]{2}-[0-9]{2}",
    "yyyy/MM/dd": _YEAR + "/[0-9]{2}/[0-9]{2}",
    "yyyy MMMM d": f"{_YEAR} {_MONTH_NAME} [0-9]{{1,2}}",
    "MMMM yyyy d": f"{_MONTH_NAME} {_YEAR} [0-9]{{1,2}}",
}

_PADDED_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_LENIENT_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
_EXPIRY_PATTERN = r"\A(?:0[1-9]|1[0-2])/[0-9]{2}\z"


def parse_date(cell: Column, formats: Mapping[str, str] = DATE_FORMATS) -> Column:
    """Parse a date in any of ``formats``; return null for other formats and invalid dates.

    Columns already typed as date or timestamp, e.g. from a database, are cast to date.
    """
    text = cell.cast("string")
    candidates = (
        F.when(text.rlike(rf"\A{pattern}\z"), F.try_to_date(text, date_format))
        for date_format, pattern in formats.items()
    )
    is_temporal = F.typeof(cell).isin("date", "timestamp", "timestamp_ntz")
    return F.when(is_temporal, text.try_cast("date")).otherwise(F.coalesce(*candidates))


def parse_time(cell: Column) -> Column:
    """Normalize a time with one or two digits per field to ``HH:mm:ss``; null if invalid."""
    return F.when(cell.rlike(_PADDED_TIME_PATTERN), cell).when(
        cell.rlike(_LENIENT_TIME_PATTERN), F.regexp_replace(cell, r"\b([0-9])\b", "0$1")
    )


def parse_date_part(cell: Column) -> Column:
    """Parse a year, month or day from a plain decimal string, rounding half to even.

    Zero, malformed input and int overflow yield null. There is no range check; month 13 is kept.
    """
    is_tie = cell.rlike(r"\.50* *\z")
    rounded = (
        F.when(is_tie, F.bround(coerce_number(cell, "decimal(12,1)")))
        .otherwise(coerce_number(cell, "decimal(11,0)"))
        .try_cast("int")
    )
    is_plain_integer = cell.rlike(r"\A0?[1-9][0-9]{0,7}\z")
    return F.when(is_plain_integer, cell.try_cast("int")).when(rounded != 0, rounded)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts; null unless they form a valid date in years 1 to 9999."""
    dash = F.lit("-")
    text = F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        dash,
        month.cast("string"),
        dash,
        day.cast("string"),
    )
    return F.when(year.between(1, 9999), text.try_cast("date"))


def absolute_month_index(year: Column, month: Column) -> Column:
    """Return ``year * 12 + month`` for month arithmetic; null if either is out of range."""
    return F.when(year.between(1, 9999) & month.between(1, 12), year * 12 + month)


def expiry_month_number(expiry_date: Column) -> Column:
    """Convert an ``MM/yy`` card expiry (year 20yy) to ``absolute_month_index``; null if invalid."""
    year = F.substring(expiry_date, 4, 2).try_cast("int") + 2000
    month = F.substring(expiry_date, 1, 2).try_cast("int")
    return F.when(expiry_date.rlike(_EXPIRY_PATTERN), absolute_month_index(year, month))


def second_of_day(time: Column) -> Column:
    """Convert an ``HH:mm:ss`` string to seconds since midnight."""
    hours, minutes, seconds = (
        F.substring(time, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return hours * 3600 + minutes * 60 + seconds


def timestamp_second_of_day(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since midnight."""
    return F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, regardless of the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def time_diff(end_time: Column, start_time: Column) -> Column:
    """Return the seconds from ``start_time`` to ``end_time``, both ``HH:mm:ss`` strings."""
    return second_of_day(end_time) - second_of_day(start_time)


def mean_milliseconds(total_seconds: Column, count: Column) -> Column:
    """Return the mean duration, rounded to microseconds and then truncated to milliseconds."""
    microseconds = integer_divide(total_seconds * 2_000_000 + count, count * 2)
    return F.when(count > 0, integer_divide(microseconds, 1000))


def duration_parts(milliseconds: Column) -> dict[str, Column]:
    """Split a duration into whole hours, minutes, seconds and remaining milliseconds."""
    return {
        "hours": integer_divide(milliseconds, 3_600_000),
        "minutes": integer_divide(milliseconds, 60_000) % 60,
        "seconds": integer_divide(milliseconds, 1000) % 60,
        "milliseconds": milliseconds % 1000,
    }


def format_duration(milliseconds: Column) -> Column:
    """A duration as `` "hours": 1 "minutes": 30 "seconds": 0 "milliseconds": 500``, or null."""
    return F.concat(
        *(
            F.concat(F.lit(f' "{unit}": '), amount.cast("string"))
            for unit, amount in duration_parts(milliseconds).items()
        )
    )
