"""Timezone-naive timestamp and date functions. Results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    dayofmonth,
    expr,
    lit,
    month,
    pmod,
    quarter,
    rpad,
    substring,
    trunc,
    try_to_timestamp,
    unix_micros,
    weekday,
    weekofyear,
    when,
    year,
)

from doorstep.functions.numbers import integer_divide
from doorstep.functions.text import strip_text

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Years outside 1678 to 2261 are typos or sentinel values such as 9999-12-31.
_YEAR = r"\A(?:20\d\d|167[89]|16[89]\d|1[7-9]\d\d|21\d\d|22[0-5]\d|226[01])-"
# Validate the format first because a cast also accepts "2026" and the serial date "46012".
_ISO = _YEAR + r"\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?\z"
# Nearly all values use this format, which is the cheapest to match.
_FAST_PATH_PATTERN = r"\A20\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_CLOCK = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def coerce_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date or timestamp, falling back to ``formats`` in order. Return null if none match."""
    stripped = strip_text(text)
    iso = (
        when(text.rlike(_FAST_PATH_PATTERN), text)
        .when(stripped.rlike(_ISO), stripped)
        .try_cast("timestamp_ntz")
    )
    return coalesce(
        iso, *(_parse_with_format(stripped, pattern) for pattern in formats)
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    utc_ts = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    naive_ts = (
        timestamp_literal(datetime(1970, 1, 1)) + unix_micros(utc_ts) * _microsecond()
    )
    return when(naive_ts.cast("string").rlike(_YEAR), naive_ts)


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp as a string in ``TIMESTAMP_FORMAT``."""
    unpadded = moment.cast("string")
    with_decimal_point = when(unpadded.contains("."), unpadded).otherwise(
        concat(unpadded, lit("."))
    )
    return rpad(with_decimal_point, len(TIMESTAMP_FORMAT), "0")


def timestamp_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from the wall-clock time of ``moment``."""
    return lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the signed wall-clock difference in microseconds."""
    return integer_divide(end - start, _microsecond())


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Return the signed difference in fractional minutes."""
    return elapsed_micros(start, end) / MICROS_PER_MINUTE


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the difference in 24-hour periods, floored: an hour early is -1, and 23:00 to 01:00 is 0."""
    micros = elapsed_micros(start, end)
    return integer_divide(micros - pmod(micros, MICROS_PER_DAY), MICROS_PER_DAY)


def micros_of_day(moment: Column) -> Column:
    """Return a timestamp's time of day as microseconds since midnight."""
    return elapsed_micros(date_key(moment).cast("timestamp_ntz"), moment)


def parse_clock(text: Column) -> Column:
    """Parse ``HH:mm:ss`` into microseconds since midnight. Return null for any other format."""
    hours, minutes, seconds = (
        substring(text, start, 2).try_cast("bigint") for start in (1, 4, 7)
    )
    return when(
        text.rlike(_CLOCK), (hours * 3600 + minutes * 60 + seconds) * MICROS_PER_SECOND
    )


def date_key(moment: Column) -> Column:
    """Return the date part of a timestamp."""
    return moment.cast("date")


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return a date's calendar attributes. Monday is weekday 0; the week is ISO but the year is the calendar year."""
    return {
        "year": year(date),
        "month": month(date),
        "month_name": date_format(date, "MMMM"),
        "day": dayofmonth(date),
        "weekday": weekday(date),
        "day_name": date_format(date, "EEEE"),
        "iso_week": weekofyear(date),
        "quarter": quarter(date),
        "is_weekend": (weekday(date) >= 5).cast("int"),
        "year_month": year_month(date),
    }


def _microsecond() -> Column:
    return expr("INTERVAL 1 MICROSECOND")
