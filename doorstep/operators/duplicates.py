"""Deduplicate rows by key.

These operators use aggregations rather than window functions, so each task reduces a key to one row
before the shuffle, regardless of the number of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    grouping,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
)

from doorstep.operators.columns import literal_name, all_not_null
from doorstep.operators.joins import broadcast_if_small, lookup_join
from doorstep.scratch import materialize


def flag_duplicates(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Add the row count per key as ``copies``, and flag all but each key's first row as ``is_repeat``.

    ``order_by`` must be unique. Rows with a null key are never duplicates. Only the keys are shuffled to
    find duplicates; if few keys are duplicated, the full rows are never shuffled.
    """
    key_stats = (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.min(order_by).alias("_first"), count("*").alias("copies"))
    )
    joined = lookup_join(
        df.drop("copies"), materialize(key_stats.filter(col("copies") > 1)), keys
    )
    return joined.withColumns(
        {
            "copies": coalesce("copies", lit(1)),
            "is_repeat": coalesce(order_by > col("_first"), lit(False)),
        }
    ).drop("_first")


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Keep the first row per key and all rows with a null key, adding the original row count as ``copies``."""
    return (
        flag_duplicates(df, keys, order_by).filter(~col("is_repeat")).drop("is_repeat")
    )


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Keep the last row per key, ordered by the unique integer ``sequence_col``, and all rows with a null key.

    Intended for wide rows with many duplicates. Rows to drop are identified from the keys alone and recorded in one
    bitmask per 64 sequence numbers. As long as the masks can be broadcast, the full rows are never shuffled.
    """
    keys_df = df.filter(all_not_null(*keys)).select(*keys, sequence_col)
    masks = materialize(_build_drop_masks_single_scan(keys_df, keys, sequence_col))
    if not masks.filter(col("_ambiguous")).isEmpty():
        masks = materialize(_build_drop_masks_by_join(keys_df, keys, sequence_col))
    joined = df.join(
        broadcast_if_small(masks.select("_block", "_mask")),
        _block(sequence_col) == col("_block"),
        "left",
    )
    return joined.filter(
        ~bit_get("_mask", _bit_index(sequence_col)).eqNullSafe(1)
    ).drop("_block", "_mask")


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the first row per key, treating nulls as equal, and add the original row count as ``copies``."""
    value_columns = [name for name in df.columns if name not in (*keys, order_col)]
    first_values = (
        min_by(literal_name(name), order_col).alias(name) for name in value_columns
    )
    deduplicated = df.groupBy(*keys).agg(
        F.min(order_col).alias(order_col), count("*").alias("copies"), *first_values
    )
    return deduplicated.select(*map(literal_name, df.columns), "copies")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version: Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Null is treated as a regular key value."""
    row = struct(*(literal_name(name) for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(row, version).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*map(literal_name, df.columns))


def _build_drop_masks_single_scan(
    keys_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Build bitmasks of the sequence numbers that are present but are not the last for any key.

    A block is flagged ``_ambiguous`` if it contains a duplicate sequence number.
    """
    blocks = keys_df.withColumn("_block", _block(sequence_col))
    groups = blocks.groupingSets([keys, ["_block"]], *keys, "_block").agg(
        F.max(sequence_col).alias(sequence_col),
        when(grouping("_block") == 0, bit_or(_bit_mask(sequence_col))).alias("_used"),
        count("*").alias("_rows"),
    )
    keep_mask = bit_or(when(isnull("_block"), _bit_mask(sequence_col)).otherwise(0))
    masks = groups.groupBy(_block(sequence_col).alias("_block")).agg(
        bit_or("_used").bitwiseXOR(keep_mask).alias("_mask"),
        bool_or(col("_rows") > bit_count("_used")).alias("_ambiguous"),
    )
    return masks.filter((col("_mask") != 0) | col("_ambiguous"))


def _build_drop_masks_by_join(
    keys_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Build bitmasks of the sequence numbers that precede the last one for their key.

    Requires a second scan, but tolerates duplicate sequence numbers.
    """
    key_stats = keys_df.groupBy(*keys).agg(
        F.max(sequence_col).alias("_last"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        keys_df,
        materialize(key_stats.filter(col("copies") > 1).drop("copies")),
        keys,
        "inner",
    )
    superseded = duplicates.filter(col(sequence_col) < col("_last"))
    return superseded.groupBy(_block(sequence_col).alias("_block")).agg(
        bit_or(_bit_mask(sequence_col)).alias("_mask")
    )


def _block(sequence_col: str) -> Column:
    return shiftright(sequence_col, 6)


def _bit_index(sequence_col: str) -> Column:
    return pmod(sequence_col, 64).cast("int")


def _bit_mask(sequence_col: str) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), _bit_index(sequence_col))
