"""Approximate analytics using sketches and samples whose size does not grow with a group's row count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from doorstep.functions.numbers import integer_divide
from doorstep.functions.outcomes import is_completed
from doorstep.functions.times import (
    MICROS_PER_HOUR,
    date_key,
    elapsed_micros,
    year_month,
)
from doorstep.operators.columns import all_not_null
from doorstep.operators.selection import stratified_sample

COUNTED = {
    "packages": "package_id",
    "order_count": "parent_order_id",
    "routes": "route_id",
    "vehicles": "vehicle",
}
# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8 %.
SKETCH_PRECISION = 14
# Quantiles have a relative rank error of at most 1 / 2000.
QUANTILE_ACCURACY = 2000
SKETCHES_PER_MERGE = 256


def daily_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a HyperLogLog sketch of each ``COUNTED`` column per hub and promised date."""
    # Hash the values first: sketches ignore empty strings, which must count as a distinct value here.
    sketches = (
        hll_sketch_agg(
            when(all_not_null(column), xxhash64(column)), SKETCH_PRECISION
        ).alias(name)
        for name, column in COUNTED.items()
    )
    return (
        trips.filter(all_not_null("hub", "promised_at"))
        .groupBy("hub", date_key(col("promised_at")).alias("date_key"))
        .agg(count("*").alias("trips"), *sketches)
    )


def rollup_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge ``daily_sketches`` into approximate distinct counts by hub and month, with subtotals and a grand total."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in COUNTED
    )
    by_month = sketches.withColumn("year_month", year_month(col("date_key")))
    return by_month.cube("hub", "year_month").agg(
        F.sum("trips").alias("trips"), *estimates
    )


def approx_delay_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate each merchant's p50, p90 and p99 delivery delay in hours, since the mean hides the tail."""
    delay_hours = (
        elapsed_micros(col("promised_at"), col("delivered_at")) / MICROS_PER_HOUR
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "hours", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    merchant_delays = (
        trips.filter(is_completed() & all_not_null("merchant"))
        .select("merchant", delay_hours.alias("hours"))
        .groupBy("merchant")
        .agg(count("hours").alias("trips"), estimates.alias("estimates"))
    )
    return merchant_delays.filter(col("trips") > 0).select(
        "merchant",
        "trips",
        *(
            col("estimates")[i].alias(f"p{pct}_hours")
            for i, pct in enumerate(percentiles)
        ),
    )


def approx_busiest_addresses(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter destinations: all with at least ``min_share`` of trips, and none with less than half of that.

    Each task builds a frequent-items sketch, and the sketches are merged in two levels, so the long tail of
    low-volume addresses is never shuffled. Each share is overestimated by less than ``min_share`` / 4.
    """
    max_items_tracked = math.ceil(12 / min_share)
    k = math.ceil(2 / min_share)
    destination = to_json(array("locality", "address"))
    merge_group = integer_divide(spark_partition_id(), SKETCHES_PER_MERGE)
    sketches = (
        trips.filter(all_not_null("locality", "address"))
        .select(destination.alias("destination"), merge_group.alias("lot"))
        .groupBy("lot")
        .agg(
            count("*").alias("total"),
            call_function(
                "approx_top_k_accumulate", col("destination"), lit(max_items_tracked)
            ).alias("sketch"),
        )
    )
    merged = sketches.groupBy(lit(True).alias("all")).agg(
        F.sum("total").alias("total"),
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
        ).alias("sketch"),
    )
    top_items = merged.select(
        "total", inline(call_function("approx_top_k_estimate", col("sketch"), lit(k)))
    )
    address_parts = from_json("item", "array<string>")
    return top_items.filter(col("count") >= col("total") * min_share * 0.875).select(
        address_parts[0].alias("locality"),
        address_parts[1].alias("address"),
        col("count").alias("trips"),
    )


def representative_trip_sample(
    fact: DataFrame, sampling_interval: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample stratified by status and hub, with weights that sum to the total trip count."""
    projected = fact.select(
        "row_id",
        "status",
        "hub",
        "suborder_id",
        "merchant",
        "vehicle",
        "date_key",
        "is_on_time",
    )
    return stratified_sample(
        projected, ["status", "hub"], "row_id", sampling_interval, seed
    )
