"""Grouped counts, percentages and top-N rankings.

All of them aggregate on the map side first, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, row_number

from doorstep.functions.numbers import percent, round_half_even


def aggregate_by_key(
    df: DataFrame, key: str, aggregations: Sequence[Column], keep_null: bool = False
) -> DataFrame:
    """Aggregate by ``key``. Empty strings are valid keys; null keys are dropped unless ``keep_null`` is set."""
    filtered = df if keep_null else df.filter(col(key).isNotNull())
    return filtered.groupBy(key).agg(*aggregations)


def value_counts(
    df: DataFrame, column: str, output_col: str = "n", weight: str | None = None
) -> DataFrame:
    """Count the rows for each non-null value, optionally weighted by the ``weight`` column."""
    row_count = count("*") if weight is None else F.sum(weight)
    return aggregate_by_key(df, column, [row_count.alias(output_col)])


def sort_by_metric(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Sort by ``metric`` in descending order, breaking ties by ``key``."""
    return df.orderBy(desc_nulls_last(metric), key)


def get_top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``. Each task keeps only ``n`` rows, avoiding a global sort."""
    return df.orderBy(*order_by).limit(n)


def get_most_frequent_values(
    df: DataFrame, column: str, k: int, output_col: str = "n"
) -> DataFrame:
    """Return the ``k`` most frequent values with their counts and 1-based ``rank``, breaking ties by value."""
    order_by = [desc(output_col), column]
    top_values = get_top_n_rows(value_counts(df, column, output_col), k, order_by)
    return top_values.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def add_percent_of_total(
    df: DataFrame, metric: str, output_col: str, decimals: int
) -> DataFrame:
    """Add each row's ``metric`` as a percentage of the total, without moving all rows to a single partition."""
    return _add_percent_of_aggregate(df, metric, F.sum(metric), output_col, decimals)


def add_percent_of_max(
    df: DataFrame, metric: str, output_col: str, decimals: int
) -> DataFrame:
    """Add each row's ``metric`` as a percentage of the maximum."""
    return _add_percent_of_aggregate(df, metric, F.max(metric), output_col, decimals)


def _add_percent_of_aggregate(
    df: DataFrame, metric: str, denominator: Column, output_col: str, decimals: int
) -> DataFrame:
    return df.withColumn(
        output_col,
        round_half_even(percent(col(metric), df.agg(denominator).scalar()), decimals),
    )
