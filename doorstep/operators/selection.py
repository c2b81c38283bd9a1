"""Exact percentiles and fixed-size samples per group, without sorting the group.

Both need the k-th smallest row of a group. A histogram over ordered buckets identifies the bucket that
contains that row, and only that bucket is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

from doorstep.functions.numbers import integer_divide
from doorstep.operators.joins import lookup_join
from doorstep.scratch import materialize

_SAMPLE_HASH_RANGE = 2**62


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, pct: Column, bucket_width: int
) -> DataFrame:
    """Return, per group, the smallest ``value_col`` value that at least ``pct`` percent of rows do not exceed.

    Values must be non-null integers, and ``pct`` is an integer that may depend on the keys. Regardless of
    group size, no task sorts more than the group's buckets or ``bucket_width`` distinct values.
    """
    bucketed = df.withColumn("_bucket", integer_divide(col(value_col), bucket_width))
    target_buckets = _find_rank_bucket(
        bucketed, keys, integer_divide(col("_size") * pct + 99, 100)
    )
    value_counts = (
        lookup_join(bucketed, target_buckets, [*keys, "_bucket"], "inner")
        .groupBy(*keys, "_rest", value_col)
        .count()
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(value_col))
    candidates = value_counts.withColumn("_through", cumulative_count).filter(
        col("_through") >= col("_rest")
    )
    return candidates.groupBy(*keys).agg(F.min(value_col).alias(value_col))


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in_n: int, seed: int
) -> DataFrame:
    """Sample 1 / ``one_in_n`` of each stratum, rounded up, and add each row's sampling ``weight``.

    Rows are hashed on the unique ``id_col`` and the seed, and the lowest hashes are selected, so the
    sample does not depend on row order or partitioning. Buckets get narrower towards the expected
    cutoff hash, so the number of rows to sort is about the square root of a stratum's sample size.
    """
    distance = col("_lot") - _SAMPLE_HASH_RANGE // one_in_n
    bucketed = df.withColumn(
        "_lot", shiftrightunsigned(xxhash64(lit(seed), id_col), 2)
    ).withColumn("_bucket", (signum(distance) * log2(F.abs(distance) + 1)).cast("int"))
    target_buckets = _find_rank_bucket(
        bucketed, strata, integer_divide(col("_size") + one_in_n - 1, one_in_n)
    )
    cutoffs = target_buckets.withColumnRenamed("_bucket", "_cut")

    below_cutoff = col("_bucket") < col("_cut")
    rank_window = Window.partitionBy(*strata, when(below_cutoff, col(id_col))).orderBy(
        "_lot", id_col
    )
    return (
        lookup_join(bucketed, cutoffs, strata, "inner")
        .filter(col("_bucket") <= col("_cut"))
        .withColumn("_place", row_number().over(rank_window))
        .filter(col("_place") <= col("_rest"))
        .select(*df.columns, (col("_size") / col("_rank")).alias("weight"))
    )


def _find_rank_bucket(
    bucketed: DataFrame, keys: Sequence[str], rank: Column
) -> DataFrame:
    """Return each group's ``_size``, the ``_bucket`` containing row ``_rank``, and its in-bucket rank ``_rest``."""
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("count").over(group_window.orderBy("_bucket")) - col(
        "count"
    )
    histogram = (
        bucketed.groupBy(*keys, "_bucket")
        .count()
        .withColumn("_size", F.sum("count").over(group_window))
    )
    ranked = histogram.withColumn("_rank", rank).withColumn(
        "_rest", col("_rank") - preceding_count
    )
    return materialize(
        ranked.filter(col("_rest").between(1, col("count"))).drop("count")
    )
