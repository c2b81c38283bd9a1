"""Ranks, running totals and lag/lead values within groups of any size.

A window processes each group in a single task. If a group is too large for that, the rows are
range-partitioned into *blocks* of about one partition each. Windows then run within a block, and the few
groups that span a block boundary are corrected using one summary row per block.

Throughout, ``order`` must have no ties within a group, and without ``keys`` all rows form one group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from doorstep.operators.joins import lookup_join
from doorstep.scratch import materialize

BLOCK = "_block"
MAX_WINDOW_ROWS = 50_000


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each non-null expression in ``totals``.

    A running total of ``lit(1)`` is a rank.
    """
    return add_block_running_totals(
        assign_range_blocks(df, keys, order), keys, order, totals
    ).drop(BLOCK)


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows evenly by ``keys`` and ``order``, and add a ``BLOCK`` ID that follows that order.

    Range boundaries are sampled, so the result is materialized: every reader, and every retry after a lost
    executor, must see the same ones. Returns ``df`` unchanged if a count shows that every group fits a window.
    """
    if (
        keys
        and df.groupBy(*keys).count().filter(col("count") > MAX_WINDOW_ROWS).count()
        == 0
    ):
        return df
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(BLOCK, spark_partition_id())
    )


def add_block_running_totals(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running totals to rows already partitioned by ``assign_range_blocks`` on the same keys and order."""
    block_window = _block_window(blocks, keys, order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    df = blocks.withColumns(
        {name: F.sum(value).over(block_window) for name, value in totals.items()}
    )
    if _is_single_block(blocks):
        return df

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = _aggregate_boundary_groups(
        blocks, keys, [F.sum(value).alias(name) for name, value in totals.items()]
    )
    carryover = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals)
    )
    merged_cols = {
        name: col(name) + coalesce(col("_handed")[name], lit(0)) for name in totals
    }
    return (
        _join_block_summaries(df, summaries, keys, carryover)
        .withColumns(merged_cols)
        .drop("_handed")
    )


def add_block_lag_lead(
    blocks: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add the per-group lag (``previous``) and lead (``next``) of ``value`` to ``assign_range_blocks`` output."""
    block_window = _block_window(blocks, keys, order)
    df = blocks.withColumns(
        {
            "previous": lag(value).over(block_window),
            "next": lead(value).over(block_window),
        }
    )
    if _is_single_block(blocks):
        return df

    group_window = Window.partitionBy(*keys).orderBy(BLOCK)
    boundary_aggs = [
        min_by(value, struct(*order)).alias("first"),
        max_by(value, struct(*order)).alias("last"),
    ]
    carryover = struct(
        lag("last").over(group_window).alias("previous"),
        lead("first").over(group_window).alias("next"),
    )
    merged_cols = {
        name: coalesce(name, col("_handed")[name]) for name in ("previous", "next")
    }
    return (
        _join_block_summaries(
            df, _aggregate_boundary_groups(blocks, keys, boundary_aggs), keys, carryover
        )
        .withColumns(merged_cols)
        .drop("_handed")
    )


def _block_window(
    blocks: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(
        [*keys, BLOCK] if BLOCK in blocks.columns else list(keys)
    ).orderBy(*order)


def _is_single_block(blocks: DataFrame) -> bool:
    return BLOCK not in blocks.columns or len(blocks.inputFiles()) <= 1


def _aggregate_boundary_groups(
    blocks: DataFrame, keys: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate per group and block. Only a group that comes first in some block can span a block boundary."""
    if keys:
        leading_groups = (
            blocks.groupBy(BLOCK)
            .agg(F.min(struct(*keys)).alias("group"))
            .select("group.*")
        )
        blocks = lookup_join(blocks, broadcast(leading_groups), keys, "left_semi")
    return blocks.groupBy(*keys, BLOCK).agg(*aggs)


def _join_block_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str], carryover: Column
) -> DataFrame:
    """Join the carryover values to each row. Broadcasting is safe: there are at most two summaries per block."""
    return lookup_join(
        df,
        broadcast(summaries.select(*keys, BLOCK, carryover.alias("_handed"))),
        [*keys, BLOCK],
    )
