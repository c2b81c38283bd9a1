"""Service KPI definitions shared by all reporting tables.

Each KPI is derived from *additive metrics*: counts and sums that can be added or subtracted in any order
and at any grain. The same definitions therefore work for simple aggregates, rollups and incremental tables.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    collect_list,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from doorstep.functions.numbers import percent, round_half_even
from doorstep.functions.outcomes import is_failed

ADDITIVE_METRICS = (
    "n_rows",
    "n_suborders",
    "n_on_time",
    "n_undelivered",
    "n_failed",
    "n_delays",
    "delay",
    "volume",
)


def trip_metric_columns() -> dict[str, Column]:
    """Return the per-trip expression for each additive metric."""
    return {
        "n_rows": lit(1),
        "n_suborders": F.col("suborder_id").isNotNull().cast("int"),
        "n_on_time": F.col("is_on_time"),
        "n_undelivered": F.col("is_undelivered"),
        "n_failed": when(is_failed(), 1).otherwise(0),
        "n_delays": F.col("delay_days").isNotNull().cast("int"),
        "delay": F.col("delay_days"),
        "volume": F.col("volume_m3"),
    }


def aggregate_trip_metrics() -> list[Column]:
    """Return expressions that aggregate trips into additive metrics. Spark prunes any that are unused downstream."""
    return [
        sum_or_zero(expr).alias(name) for name, expr in trip_metric_columns().items()
    ]


def sum_metrics(where: Column | None = None) -> list[Column]:
    """Return expressions that sum the additive metrics, optionally only over rows matching ``where``."""
    condition = lit(True) if where is None else where
    return [
        sum_or_zero(when(condition, F.col(name))).alias(name)
        for name in ADDITIVE_METRICS
    ]


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(col), lit(0))


def flag_rate(flag: Column | str) -> Column:
    """Return the percentage of rows where a 0/1 flag is set."""
    return avg(flag) * 100


def concat_in_order(col: Column, sort_key: Column, separator: str = ", ") -> Column:
    """Concatenate a group's non-null values ordered by ``sort_key``. Values must be unique within the group."""
    entries = collect_list(when(col.isNotNull(), struct(sort_key, col.alias("value"))))
    return array_join(sort_array(entries).getField("value"), separator)


def on_time_pct(scale: int | None = 2) -> Column:
    """Return the percentage of trips flagged on time, delivered or not. A ``scale`` of None disables rounding."""
    return _optional_round(percent(F.col("n_on_time"), F.col("n_rows")), scale).alias(
        "on_time_pct"
    )


def undelivered_pct(scale: int | None = 2) -> Column:
    """Return the percentage of trips that are not completed."""
    return _optional_round(
        percent(F.col("n_undelivered"), F.col("n_rows")), scale
    ).alias("undelivered_pct")


def avg_delay_days(scale: int | None = 2) -> Column:
    """Return the average non-null delay in days. Delays are signed, so early trips offset late ones."""
    return _optional_round(try_divide("delay", "n_delays"), scale).alias(
        "avg_delay_days"
    )


def volume_m3() -> Column:
    """Return the total of the non-null volumes, rounded to four decimal places."""
    return round_half_even(F.col("volume"), 4).alias("volume_m3")


def _optional_round(col: Column, scale: int | None) -> Column:
    return col if scale is None else round_half_even(col, scale)
