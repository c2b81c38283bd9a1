"""Route and vehicle performance and load balance metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from doorstep.functions import measures
from doorstep.functions.numbers import integer_divide
from doorstep.functions.outcomes import is_attempt, is_failed, route_day, stop_number
from doorstep.functions.times import elapsed_minutes
from doorstep.operators.columns import all_not_null
from doorstep.operators.joins import lookup_join
from doorstep.scratch import materialize

HUB_DAY = ["hub", "route_day"]

STOPS_PER_STRETCH = 32_768
MAX_BROADCAST_LOCALITIES = 100_000
# Limits how many fitting iterations must be recomputed after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 4


def route_scorecard(trips: DataFrame) -> DataFrame:
    """Compute each route's load, failures, duration and number of stops visited before their planned predecessor.

    Stops are compared within segments of consecutive stop numbers and then across segments. Stop numbers
    have at most nine digits, so no window partition in either pass exceeds ``STOPS_PER_STRETCH`` rows.
    """
    stops = (
        trips.filter(all_not_null("route_id"))
        .groupBy("route_id", stop_number().alias("place"))
        .agg(
            *measures.aggregate_trip_metrics(),
            F.min("route_started_at").alias("started_at"),
            F.max("delivered_at").alias("finished_at"),
            F.min("delivered_at").alias("first_visit"),
        )
    )
    visit_ts = when(all_not_null("place"), col("first_visit"))
    stops = stops.withColumns(
        {
            "first_visit": visit_ts,
            "last_visit": visit_ts,
            "stops": all_not_null("place").cast("int"),
            "out_of_turn": lit(0),
        }
    )
    segments = _merge_route_segments(stops)
    return _merge_route_segments(segments).select(
        "route_id",
        col("n_rows").alias("trips"),
        col("n_undelivered").alias("undelivered"),
        measures.volume_m3(),
        "started_at",
        "finished_at",
        elapsed_minutes(col("started_at"), col("finished_at")).alias(
            "duration_minutes"
        ),
        "stops",
        "out_of_turn",
    )


def _merge_route_segments(segments: DataFrame) -> DataFrame:
    """Aggregate every ``STOPS_PER_STRETCH`` consecutive route positions into one segment with the same columns."""
    keys = ["route_id", "stretch"]
    previous_visit = lag("last_visit").over(
        Window.partitionBy(*keys).orderBy(isnull("last_visit"), "place")
    )
    visited_position = when(all_not_null("last_visit"), col("place"))
    return (
        segments.withColumn(
            "stretch", integer_divide(coalesce("place", lit(0)), STOPS_PER_STRETCH)
        )
        .withColumn("too_early", col("first_visit") < previous_visit)
        .groupBy(*keys)
        .agg(
            *measures.sum_metrics(),
            F.min("started_at").alias("started_at"),
            F.max("finished_at").alias("finished_at"),
            min_by("first_visit", visited_position).alias("first_visit"),
            max_by("last_visit", visited_position).alias("last_visit"),
            F.sum("stops").alias("stops"),
            (F.sum("out_of_turn") + count_if("too_early")).alias("out_of_turn"),
        )
        .withColumnRenamed("stretch", "place")
    )


def filter_loaded_trips(trips: DataFrame) -> DataFrame:
    """Add ``route_day`` and keep trips with a positive volume and a non-null hub, route day and vehicle."""
    return trips.withColumn("route_day", route_day()).filter(
        all_not_null(*HUB_DAY, "vehicle") & (col("volume_m3") > 0)
    )


def vehicle_daily_load(trips: DataFrame) -> DataFrame:
    """Compute each vehicle's daily load and its ratio to the mean load for the same hub and day."""
    loads = materialize(
        filter_loaded_trips(trips)
        .groupBy(*HUB_DAY, "vehicle")
        .agg(
            count("*").alias("trips"),
            count_distinct("route_id").alias("routes"),
            F.sum("volume_m3").alias("volume_m3"),
        )
    )
    hub_stats = loads.groupBy(*HUB_DAY).agg(
        count("*").alias("hub_vehicles"), avg("volume_m3").alias("mean_load")
    )
    joined = lookup_join(loads, hub_stats, HUB_DAY)
    return joined.withColumn("load_ratio", col("volume_m3") / col("mean_load")).drop(
        "mean_load"
    )


def adjusted_vehicle_failure(
    trips: DataFrame, iterations: int = 10, prior: float = 5.0
) -> DataFrame:
    """Estimate each vehicle's failure factor, adjusted for the difficulty of the localities it serves.

    Failures are modelled as network rate x vehicle factor x locality factor. The two sets of factors are
    fitted alternately, each as (failures + ``prior``) / (expected failures + ``prior``), on one row per
    vehicle and locality. A factor above 1 means more failures than the vehicle's localities explain.
    """
    counts = materialize(
        trips.filter(is_attempt() & all_not_null("vehicle", "locality"))
        .groupBy("vehicle", "locality")
        .agg(count("*").alias("attempts"), count_if(is_failed()).alias("failed"))
    )
    rate, n_localities = counts.agg(
        try_divide(F.sum("failed"), F.sum("attempts")), count_distinct("locality")
    ).first()

    def fit_factors(key: str, weighted: DataFrame) -> DataFrame:
        failed = F.sum("failed")
        expected = F.sum(col("attempts") * col("failure_factor")) * (rate or 0.0)
        return weighted.groupBy(key).agg(
            F.sum("attempts").alias("attempts"),
            failed.alias("failed"),
            expected.alias("expected_failed"),
            ((failed + prior) / (expected + prior)).alias("failure_factor"),
        )

    def join_factors(key: str, fitted: DataFrame) -> DataFrame:
        factors = fitted.select(key, "failure_factor")
        if n_localities > MAX_BROADCAST_LOCALITIES:
            return lookup_join(counts, materialize(factors), [key], "inner")
        # A vehicle has at most one row per locality, which bounds skew, so one shuffle is reused until the next checkpoint.
        by_vehicle = counts.filter(all_not_null("vehicle", "locality")).repartition(
            "vehicle"
        )
        return by_vehicle.join(
            broadcast(factors) if key == "locality" else factors.hint("shuffle_hash"),
            key,
        )

    vehicles = fit_factors("vehicle", counts.withColumn("failure_factor", lit(1.0)))
    for iteration in range(1, iterations):
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            vehicles = materialize(vehicles)
        vehicles = fit_factors(
            "vehicle",
            join_factors(
                "locality", fit_factors("locality", join_factors("vehicle", vehicles))
            ),
        )
    return vehicles
