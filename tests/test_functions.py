"""Test column expressions against their Python and NumPy equivalents."""

import unicodedata
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from doorstep.functions import numbers, text, times
from tests.builders import arrow_to_df

ALPHABET = (
    "abzABZñÑéÉßÿµǆºª°×'-&.,/07 \t\n\r\x1c\x85\xa0 \u3000\u200b\u0301\u0303дД中📦"
)
text_lists = st.lists(
    st.text(ALPHABET, max_size=9) | st.text("abAB ñÑ-", max_size=9),
    min_size=100,
    max_size=100,
)
timestamps = st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31))
batch_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, *columns):
    table = pa.table({f"c{n}": values for n, values in enumerate(columns)})
    return (
        arrow_to_df(spark, table)
        .coalesce(1)
        .select(function(*map(col, table.column_names)))
        .toArrow()[0]
        .to_pylist()
    )


def check_cases(spark, function, cases: dict):
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


@batch_settings
@given(values=text_lists)
@example(
    values=[
        "d'VELA-2b ñu",
        "AB12CD",
        "Zeta Store ",
        "Zeta  Store",
        "Zeta Store\n",
        "S.A.",
        "Región",
        " a  b ",
    ]
)
def test_strip_and_title_match_python(spark, values):
    assert evaluate(spark, text.strip_text, values) == [
        value.strip() for value in values
    ]
    assert evaluate(spark, text.title_text, values) == [
        value.strip().title() for value in values
    ]


@batch_settings
@given(values=text_lists)
@example(
    values=[
        "Región\xa0 del Ñirvo ",
        "Región",
        "\u0301 a",
        "Việt Ångström йё ά が",
        "한국 가",
    ]
)
def test_fold_accents_matches_nfd_reference(spark, values):
    def fold_accents_reference(value):
        decomposed = unicodedata.normalize("NFD", value)
        return " ".join(
            "".join(
                char for char in decomposed if unicodedata.category(char)[0] != "M"
            ).split()
        )

    assert evaluate(spark, text.fold_accents, values) == list(
        map(fold_accents_reference, values)
    )


@pytest.mark.parametrize(
    "function", [text.strip_text, text.title_text, text.fold_accents, text.match_key]
)
def test_null_stays_null_and_blank_becomes_empty(spark, function):
    check_cases(spark, function, {None: None, " \xa0": ""})


def test_parses_quoted_numbers_and_flags_invalid_values(spark):
    valid = {
        '"0.5"': 0.5,
        '"" 0.25""': 0.25,
        ".5": 0.5,
        "5.": 5.0,
        "+1E-3": 0.001,
        "-12": -12.0,
        "0.5\n": 0.5,
    }
    missing = dict.fromkeys([None, "nan", '" NaN"'])
    invalid = dict.fromkeys(
        [
            "",
            '""',
            "0,5",
            "1d",
            "inf",
            "Infinity",
            "1e999",
            "0x1p3",
            "1.2.5",
            "-",
            ".",
            "٣",
            "-nan",
        ]
    )
    check_cases(spark, numbers.parse_quoted_number, valid | missing | invalid)
    flags = dict.fromkeys(valid | missing, False) | dict.fromkeys(invalid, True)
    check_cases(spark, numbers.is_unreadable_number, flags)


def test_strict_parsing_error_includes_invalid_value(spark):
    def parse_strict(column):
        return numbers.parse_quoted_number(column, strict=True)

    check_cases(spark, parse_strict, {"1": 1.0, "nan": None, None: None})
    with pytest.raises(Exception, match="Unreadable number: '0,5'"):
        evaluate(spark, parse_strict, ["0,5"])


def test_parse_boolean_accepts_only_exact_literals(spark):
    invalid = dict.fromkeys(["true", "1", "sí", " True", None])
    check_cases(spark, numbers.parse_boolean, {"True": True, "False": False} | invalid)


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_round_half_even_matches_numpy(spark, places):
    values = [k / n * 100 for n in range(1, 161) for k in range(n + 1)] + [
        1.015,
        0.25,
        -0.001,
        2.5,
        -3.5,
    ]
    rounded = evaluate(
        spark, lambda value: numbers.round_half_even(value, places), values
    )
    assert rounded == list(np.round(values, places))
    assert "-0.0" not in map(repr, rounded)


def test_rate_comparison_is_exact_beyond_long_range(spark):
    def is_at_least_25_percent_higher(count, total, baseline_count, baseline_total):
        return numbers.rate_at_least(
            (count, total), Fraction(5, 4), (baseline_count, baseline_total)
        )

    scale = 10**15
    columns = [5 * scale, 5 * scale - 1], [12 * scale] * 2, [scale] * 2, [3 * scale] * 2
    assert evaluate(spark, is_at_least_25_percent_higher, *columns) == [True, False]


def test_coerce_timestamp_parses_only_valid_iso_timestamps(spark):
    valid = {
        "2025-09-07 00:30:00": datetime(2025, 9, 7, 0, 30),
        "\xa02026-03-02\n": datetime(2026, 3, 2),
        "2026-03-02T08:15": datetime(2026, 3, 2, 8, 15),
        "2026-03-02 08:15:01.5": datetime(2026, 3, 2, 8, 15, 1, 500_000),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid_dates = [
        "46083",
        "2026",
        "NaT",
        "",
        "2026-02-30",
        "24/12/2025",
        "2026-3-2",
        "1677-12-31",
        "2262-01-01",
        None,
    ]
    invalid_times = [
        "24:00:00",
        "08",
        "08:15:60",
        "08:15:00Z",
        "08:15:00.",
        "08:15:00.1234567",
    ]
    invalid = dict.fromkeys(
        invalid_dates + [f"2026-03-02 {time}" for time in invalid_times]
    )
    check_cases(spark, times.coerce_timestamp, valid | invalid)


def test_coerce_timestamp_tries_fallback_formats_after_iso(spark):
    cases = {
        "07/09/2025 00:30": datetime(2025, 9, 7, 0, 30),
        " 24/12/2025": datetime(2025, 12, 24),
        "2026-03-02": datetime(2026, 3, 2),
        "31/12/9999": None,
        "30/02/2025": None,
        "24/12/2025 at noon": None,
    }
    check_cases(
        spark,
        lambda column: times.coerce_timestamp(
            column, ["dd/MM/yyyy", "dd/MM/yyyy HH:mm"]
        ),
        cases,
    )


@batch_settings
@given(pairs=st.lists(st.tuples(timestamps, timestamps), min_size=40, max_size=40))
@example(
    pairs=[
        (datetime(2026, 3, 2), datetime(2026, 3, 2) + timedelta(hours=h))
        for h in (-25, -24, -1, 0, 23, 24)
    ]
)
@example(pairs=[(datetime(2025, 9, 6, 1), datetime(2025, 9, 7, 0, 30))])
@example(pairs=[(datetime(1678, 1, 1, microsecond=1), datetime(2261, 1, 1))])
def test_elapsed_days_are_floored_and_formatting_preserves_microseconds(spark, pairs):
    starts, ends = zip(*pairs)
    assert evaluate(spark, times.elapsed_days, starts, ends) == [
        (end - start).days for start, end in pairs
    ]
    assert evaluate(spark, times.format_timestamp, ends) == [
        end.isoformat(" ", "microseconds") for end in ends
    ]


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    def build_calendar_struct(date_col):
        return struct(
            *(
                value.alias(name)
                for name, value in times.calendar_parts(date_col).items()
            )
        )

    actual = evaluate(
        spark, build_calendar_struct, [date(2025, 12, 29), date(2027, 1, 2)]
    )
    assert [tuple(parts.values()) for parts in actual] == [
        (2025, 12, "December", 29, 0, "Monday", 1, 4, 0, "2025-12"),
        (2027, 1, "January", 2, 5, "Saturday", 53, 1, 1, "2027-01"),
    ]
