"""Parsing, rounding and exact comparison of numbers."""

import sys
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    format_string,
    lit,
    lower,
    raise_error,
    replace,
    rint,
    try_divide,
    when,
)

from doorstep.functions.text import strip_text

# Stricter than Spark's cast, which also accepts "1d", "inf", "nan" and hexadecimal.
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Nearly all volumes use this format, which is the cheapest to match.
_FAST_PATH_PATTERN = r"\A\d\.\d++\z"


def coerce_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, ignoring surrounding whitespace. Return null if invalid."""
    stripped = strip_text(text)
    number = stripped.try_cast("double")
    is_valid = stripped.rlike(_DECIMAL) & (F.abs(number) <= sys.float_info.max)
    return when(text.rlike(_FAST_PATH_PATTERN), text.try_cast("double")).when(
        is_valid, number
    )


def parse_quoted_number(text: Column, strict: bool = False) -> Column:
    """Parse a number that may be wrapped in double quotes. If ``strict``, raise on unparseable text."""
    number = coerce_number(_unquote(text))
    if not strict:
        return number
    parse_error = raise_error(format_string("Unreadable number: '%s'", text))
    return when(is_unreadable_number(text), parse_error).otherwise(number)


def is_unreadable_number(text: Column) -> Column:
    """Return true if ``text`` is neither numeric nor missing (null or case-insensitive "nan")."""
    is_nan_literal = lower(strip_text(_unquote(text))) == "nan"
    return text.isNotNull() & parse_quoted_number(text).isNull() & ~is_nan_literal


def parse_boolean(text: Column) -> Column:
    """Parse exactly "True" or "False". Return null otherwise, even for spellings a cast would accept."""
    return when(text == "True", True).when(text == "False", False)


def round_half_even(value: Column, places: int = 0) -> Column:
    """Scale, round half to even and unscale, matching NumPy. Adding zero normalises negative zero."""
    scale = float(10**places)
    return rint(value * scale) / scale + 0.0


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator * 100``, or null if the denominator is zero or null."""
    return try_divide(numerator, denominator) * 100


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, without converting to double."""
    return call_function("div", dividend, lit(divisor))


def share_at_least(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check ``numerator / denominator >= threshold`` for counts, without rounding or overflow."""
    return (
        _wide(numerator) * threshold.denominator
        >= _wide(denominator) * threshold.numerator
    )


def rate_at_least(
    rate: tuple[Column, Column], factor: Fraction, baseline: tuple[Column, Column]
) -> Column:
    """Check ``rate >= factor * baseline`` using exact arithmetic. Both rates are (count, total) pairs."""
    (count, total), (baseline_count, baseline_total) = rate, baseline
    return share_at_least(
        _wide(count) * baseline_total, _wide(baseline_count) * total, factor
    )


def _wide(count: Column) -> Column:
    return count.cast("decimal(38, 0)")


def _unquote(text: Column) -> Column:
    return replace(text, lit('"'))
