"""The cleaning rules as DuckDB expressions.

Each package's ``sql`` module provides reference SQL for its queries over the tables in a data directory.
The statements favour clarity over speed, share no logic with the Spark code, and produce the expected
results for the tests.
"""

_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def title_case_sql(text: str) -> str:
    tokens = rf"regexp_extract_all({strip_sql(text)}, '\p{{L}}+|\P{{L}}+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def normalize_text_sql(text: str) -> str:
    return (
        f"regexp_replace({strip_sql(f'strip_accents({text})')}, '{_SPACE}+', ' ', 'g')"
    )


def iso_timestamp(text: str) -> str:
    stripped = strip_sql(text)
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?"
    return f"""CASE WHEN regexp_full_match({stripped}, '{pattern}') AND left({stripped}, 4) BETWEEN '1678' AND '2261'
        THEN try_cast({stripped} AS TIMESTAMP) END"""


def unquote_sql(text: str) -> str:
    return strip_sql(f"""replace({text}, '"', '')""")


def quoted_number(text: str) -> str:
    unquoted = unquote_sql(text)
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"""CASE WHEN regexp_full_match({unquoted}, '{pattern}') AND isfinite(try_cast({unquoted} AS DOUBLE))
        THEN try_cast({unquoted} AS DOUBLE) END"""


def minutes_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 60000000)"


def days_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::BIGINT"


def round_sql(value: str, places: int) -> str:
    return f"(round_even(({value})::DOUBLE * {10**places}, 0) / {10**places} + 0.0)"


def count_if_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"
