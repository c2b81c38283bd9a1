"""Joins that handle key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

BLOCK_ROWS = 2000
MAX_BROADCAST_ROWS = 2_000_000

_JOIN_KEY = "_join_key"


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to the ``lookup`` table on ``keys`` with null-safe equality.

    The lookup is usually aggregated by the same keys. Spark would reuse that partitioning for the join,
    which prevents it from splitting skewed partitions. Joining on a struct of the keys forces a
    separate shuffle. Adaptive query execution (AQE) then broadcasts the lookup if its runtime size is
    small, and otherwise splits each hot key's rows across several tasks.
    """
    key_struct = struct(*keys)
    right = lookup.withColumn(_JOIN_KEY, key_struct).drop(*keys)
    return (
        df.withColumn(_JOIN_KEY, key_struct).join(right, _JOIN_KEY, how).drop(_JOIN_KEY)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Have stored rows of a few short columns broadcast in a join, if they are at most ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides. Each side is read twice.

    AQE detects skew from a task's input size, not its output row count. Each side's rows for a key are therefore
    hashed into blocks of about ``block_rows`` rows, and every pair of blocks gets its own salted join key.
    """
    salt_columns = ["_left_blocks", "_right_blocks"]
    num_blocks = ceil(count("*") / block_rows)
    left_blocks, right_blocks = (
        side.groupBy(*keys).agg(num_blocks.alias(name))
        for side, name in zip((left, right), salt_columns)
    )
    skewed_keys = left_blocks.join(right_blocks, list(keys)).filter(
        greatest(*salt_columns) > 1
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(side: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_block_counts = lookup_join(side, skewed_keys, keys).fillna(1, salt_columns)
        salt = pmod(xxhash64(*side.columns), salt_col)
        other_salts = sequence(lit(0), col(other_salt_col) - 1)
        salted = with_block_counts.select(
            *side.columns,
            salt.alias(salt_col),
            explode(other_salts).alias(other_salt_col),
        )
        return salted.repartition(num_partitions, *keys, *salt_columns)

    return (
        add_salt(left, *salt_columns)
        .join(add_salt(right, *reversed(salt_columns)), [*keys, *salt_columns])
        .drop(*salt_columns)
    )
