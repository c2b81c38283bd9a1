"""Split a large archive into batches so that it can be loaded over several runs.

Every row belongs to exactly one batch. Each batch is a range of one column, so Parquet statistics enable data skipping.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, percentile_approx


def split_in_order(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into similarly sized ranges of a non-null numeric or time column. Equal values share a batch."""
    if num_batches == 1:
        return [df]
    quantiles = percentile_approx(
        column, [i / num_batches for i in range(1, num_batches)], 100 * num_batches
    )
    boundaries = df.agg(quantiles.cast("array<string>")).first()[0]
    return (
        _split_at_boundaries(df, column, boundaries)
        if boundaries
        else [df] * num_batches
    )


def split_by_file(
    df: DataFrame, file_col: str, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` on file boundaries. Batches are balanced if ``file_col`` increases with ``order_col``."""
    bounds = (
        b.agg(max_by(file_col, order_col)).first()[0]
        for b in split_in_order(df, order_col, num_batches)[:-1]
    )
    return _split_at_boundaries(df, file_col, sorted(name or "" for name in bounds))


def _split_at_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[str]
) -> list[DataFrame]:
    value, batches, remaining = col(column), [], df
    for boundary in boundaries:
        upper_bound = lit(boundary).cast(df.schema[column].dataType)
        batches.append(remaining.filter(value <= upper_bound))
        remaining = df.filter(value > upper_bound)
    return [*batches, remaining]
