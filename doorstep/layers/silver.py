"""Silver layer: all bronze rows with standardized column names, parsed types, and derived delays and flags.

Cleaning is a projection of built-in expressions. It needs no shuffle, works on streaming DataFrames,
and supports column pruning.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    try_add,
    try_multiply,
    when,
)

from doorstep.functions.numbers import parse_boolean, parse_quoted_number
from doorstep.functions.outcomes import on_time_flag, undelivered_flag
from doorstep.functions.text import strip_text, title_text
from doorstep.functions.times import coerce_timestamp, elapsed_days
from doorstep.operators.columns import drop_columns, require_columns
from doorstep.operators.duplicates import deduplicate, deduplicate_with_counts
from doorstep.operators.joins import lookup_join
from doorstep.operators.ordered import add_running_totals
from doorstep.scratch import materialize
from doorstep.sheets import RETURNS, STATUSES, TRIPS, Sheet
from doorstep.sources.xlsx import MAX_SHEET_ROWS

SILVER_TABLES = {TRIPS: "silver_trips", RETURNS: "silver_returns"}

DATE_COLUMNS = {
    TRIPS: ("route_started_at", "promised_at", "delivered_at", "estimated_at"),
    RETURNS: ("trip_at", "returned_at"),
}
RETURN_TEXT_COLUMNS = (
    "seller",
    "reception_status",
    "reason",
    "vehicle",
    "return_status",
)
_OPTIONAL_COLUMNS = {TRIPS: (), RETURNS: RETURN_TEXT_COLUMNS}
# Maps each row position column to the maximum number of rows per file.
_POSITIONS = {"sheet_row": MAX_SHEET_ROWS, "record_no": 2**31}


def silver_trips(
    bronze: DataFrame, date_formats: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Clean raw trips. Unknown columns pass through; unparseable dates and flags become null.

    Dates must be ISO strings or match one of ``date_formats``. An unparseable volume also becomes null,
    or fails the query if ``strict`` is set.
    """
    check_bronze({TRIPS: bronze})
    cleaned = clean_names(bronze, TRIPS).withColumns(
        _trip_rules(tuple(date_formats), strict)
    )
    return cleaned.withColumns(_trip_outcomes())


def silver_returns(bronze: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Clean raw returns. The title-cased columns in ``RETURN_TEXT_COLUMNS`` are optional in the input."""
    check_bronze({RETURNS: bronze})
    renamed = clean_names(bronze, RETURNS)
    rules = {
        name: rule
        for name, rule in _return_rules(tuple(date_formats)).items()
        if name in renamed.columns
    }
    return renamed.withColumns(rules).withColumn(
        "days_to_return", elapsed_days(col("trip_at"), col("returned_at"))
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Keep the first row per sub-order and route. The same sub-order on another route is a new delivery attempt."""
    return deduplicate(trips, ["suborder_id", "route_id"], col("row_id"))


def deduplicate_returns(returns: DataFrame) -> DataFrame:
    """Deduplicate returns on all cleaned columns, across source files, keeping the first row."""
    return deduplicate_with_counts(
        returns,
        [name for name in RETURNS.clean_names.values() if name in returns.columns],
        "row_id",
    )


def check_bronze(tables: Mapping[Sheet, DataFrame]) -> None:
    """Validate that the tables have their required columns, raising a single error that lists all missing ones."""
    require_columns(
        {
            sheet.name: (
                df,
                [
                    c.raw
                    for c in sheet.columns
                    if c.clean not in _OPTIONAL_COLUMNS[sheet]
                ],
            )
            for sheet, df in tables.items()
        }
    )


def clean_names(bronze: DataFrame, sheet: Sheet) -> DataFrame:
    """Rename raw columns to their silver names, dropping lineage columns and columns that had no header."""
    df = drop_columns(
        with_row_id(bronze), prefix=("_", "unnamed_"), names=["source_file"]
    )
    return df.toDF(*(sheet.clean_names.get(name, name) for name in df.columns))


def with_row_id(bronze: DataFrame) -> DataFrame:
    """Add a ``row_id`` to rows read from files, increasing by file ID and then by sheet row or CSV record."""
    position_col = _position_column(bronze)
    if position_col is None:
        return bronze
    row_id = try_add(
        try_multiply("file_id", lit(_POSITIONS[position_col])), col(position_col) - 1
    )
    overflow_error = raise_error(
        format_string("file_id %d is too large to number its rows", "file_id")
    )
    return bronze.select(coalesce(row_id, overflow_error).alias("row_id"), "*")


def with_small_file_ids(bronze: DataFrame) -> DataFrame:
    """Remap the file IDs of an entire load if they would overflow in ``with_row_id``.

    Large IDs, such as timestamps, leave too few bits for the row position in a 64-bit ``row_id``. In that case,
    each file ID is replaced by its rank within the load, which preserves ordering.
    """
    position_col = _position_column(bronze)
    if position_col is None:
        return bronze
    file_id_limit = 2**63 // _POSITIONS[position_col]
    if bronze.filter(
        ~col("file_id").between(-file_id_limit, file_id_limit - 1)
    ).isEmpty():
        return bronze
    ranks = add_running_totals(
        materialize(bronze.select("file_id").distinct()),
        [],
        ["file_id"],
        {"_rank": lit(1)},
    )
    ranked = lookup_join(
        bronze, materialize(ranks.select("file_id", "_rank")), ["file_id"]
    )
    return ranked.withColumn("file_id", col("_rank")).drop("_rank")


def _position_column(bronze: DataFrame) -> str | None:
    """Return the name of the per-file row position column, or None if it is absent or ``row_id`` already exists."""
    return (
        None
        if "row_id" in bronze.columns
        else next((name for name in _POSITIONS if name in bronze.columns), None)
    )


# Cache the rules: building each one takes many JVM calls, and streaming jobs apply them to every micro-batch.
@cache
def _trip_rules(date_formats: tuple[str, ...], strict: bool) -> dict[str, Column]:
    status = col("status")
    return {
        "status": when(status.isin(*STATUSES), status).otherwise(title_text(status)),
        "region": strip_text(col("region")),
        "volume_m3": parse_quoted_number(col("volume_m3"), strict),
        "merchant": title_text(col("merchant")),
        "is_active": parse_boolean(col("is_active")),
        **{
            name: coerce_timestamp(col(name), date_formats)
            for name in DATE_COLUMNS[TRIPS]
        },
    }


@cache
def _trip_outcomes() -> dict[str, Column]:
    delay = elapsed_days(col("promised_at"), col("delivered_at"))
    return {
        "delay_days": delay,
        "is_on_time": on_time_flag(delay),
        "is_undelivered": undelivered_flag(col("status")),
    }


@cache
def _return_rules(date_formats: tuple[str, ...]) -> dict[str, Column]:
    return {
        **{name: title_text(col(name)) for name in RETURN_TEXT_COLUMNS},
        **{
            name: coerce_timestamp(col(name), date_formats)
            for name in DATE_COLUMNS[RETURNS]
        },
    }
