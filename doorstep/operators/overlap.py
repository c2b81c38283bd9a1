"""Find the pairs of items that occur in largely the same groups (an exact Jaccard self-join)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
)

from doorstep.functions.numbers import share_at_least
from doorstep.operators.joins import lookup_join, skew_join
from doorstep.operators.ordered import add_running_totals
from doorstep.scratch import materialize

MAX_SMALL_GROUP_SIZE = 32


def find_overlapping_pairs(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
    max_small_group_size: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` with at least ``min_shared`` shared groups and ``min_jaccard`` similarity.

    ``memberships`` holds distinct, non-null (group, item) rows and is read several times, so it should be
    materialized. Groups of up to ``max_small_group_size`` items are expanded into pairs, at a bounded cost per
    row. Larger groups are only looked up for the candidate pairs that can still reach the threshold.
    """
    memberships = memberships.toDF("group", "item")
    group_sizes = memberships.groupBy("group").agg(count("*").alias("width"))
    large_groups = materialize(group_sizes.filter(col("width") > max_small_group_size))
    flagged = lookup_join(memberships, large_groups, ["group"])
    item_sizes = flagged.groupBy("item").agg(
        count("*").alias("size"), count("width").alias("wide")
    )

    def meets_thresholds(shared: Column) -> Column:
        union_size = col("a_size") + col("b_size") - shared
        return (shared >= min_shared) & share_at_least(shared, union_size, min_jaccard)

    pairs = _count_shared_small_groups(flagged.filter(col("width").isNull()))
    if large_groups.isEmpty():
        return (
            _join_item_sizes(pairs, item_sizes)
            .filter(meets_thresholds(col("shared")))
            .select("a", "b")
        )

    large_group_members = flagged.filter(col("width").isNotNull())
    prefix_pairs = _find_large_group_candidates(
        lookup_join(large_group_members, item_sizes, ["item"]), min_shared, min_jaccard
    )
    pairs = (
        pairs.union(prefix_pairs).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    )
    candidates = materialize(
        _join_item_sizes(pairs, item_sizes).filter(
            meets_thresholds(col("shared") + least("a_wide", "b_wide"))
        )
    )
    shared_large_counts = (
        candidates.filter(~meets_thresholds(col("shared")))
        .join(large_group_members.select("group", col("item").alias("a")), "a")
        .join(
            large_group_members.select("group", col("item").alias("b")), ["group", "b"]
        )
        .groupBy("a", "b")
        .count()
    )
    pair_counts = candidates.join(shared_large_counts, ["a", "b"], "left")
    return pair_counts.filter(
        meets_thresholds(col("shared") + coalesce("count", lit(0)))
    ).select("a", "b")


def _count_shared_small_groups(memberships: DataFrame) -> DataFrame:
    groups = memberships.groupBy("group").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = groups.select("items", posexplode("items").alias("position", "a"))
    pairs = exploded.select(
        "a", explode(F.slice("items", col("position") + 2, size("items"))).alias("b")
    )
    return pairs.groupBy("a", "b").agg(count("*").alias("shared"))


def _find_large_group_candidates(
    memberships: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Find candidate pairs by prefix filtering: an item that needs k shared groups can skip its k - 1 largest."""
    ranked = add_running_totals(
        memberships, ["item"], [desc("width"), "group"], {"rank": lit(1)}
    )
    rank = col("rank")
    prefix = materialize(
        ranked.filter(
            (rank >= min_shared) & share_at_least(rank, col("size"), min_jaccard)
        )
    )
    a, b = (prefix.select("group", col("item").alias(side)) for side in ("a", "b"))
    return (
        skew_join(a, b, ["group"])
        .filter(col("a") < col("b"))
        .select("a", "b", lit(0).alias("shared"))
    )


def _join_item_sizes(pairs: DataFrame, item_sizes: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, item_sizes.toDF(side, f"{side}_size", f"{side}_wide"), [side]
        )
    return pairs
