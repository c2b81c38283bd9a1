"""Route distance metrics. Streets are aligned with the coordinate grid, so legs use Manhattan distance in metres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    least,
    length,
    lit,
    min_by,
    struct,
    when,
)

from doorstep.functions.measures import sum_or_zero
from doorstep.functions.outcomes import is_attempt, is_completed, stop_number
from doorstep.functions.text import match_key
from doorstep.operators.columns import all_not_null
from doorstep.operators.joins import lookup_join
from doorstep.operators.ordered import add_block_lag_lead, assign_range_blocks
from doorstep.scratch import materialize


def geocode_trips(trips: DataFrame, address_points: DataFrame) -> DataFrame:
    """Add ``x_m`` and ``y_m`` coordinates to trips, dropping those with no matching address.

    Locality and address are matched ignoring case, accents and spacing, and neither may be blank. If an address has
    several lookup rows, the lowest ``point_id`` with both coordinates is used.
    """
    join_keys = {
        f"_{name}_key": match_key(col(name)) for name in ("locality", "address")
    }
    first_coords = (
        min_by(axis, "point_id").cast("bigint").alias(axis) for axis in ("x_m", "y_m")
    )
    valid_points = address_points.filter(
        all_not_null("x_m", "y_m", "locality", "address")
    ).withColumns(join_keys)
    points = (
        valid_points.groupBy(*join_keys)
        .agg(*first_coords)
        .filter(least(*map(length, join_keys)) > 0)
    )
    return lookup_join(
        trips.withColumns(join_keys), points, list(join_keys), "inner"
    ).drop(*join_keys)


def failed_visit_mileage(trips: DataFrame, address_points: DataFrame) -> DataFrame:
    """Compute each route's stop counts and its planned, driven and detour distances in metres.

    A stop is a numbered position with a geocoded address. Its visit time is its earliest attempt, and it failed if
    nothing was delivered there. The detour is the distance the vehicle would have saved by skipping failed stops.
    """
    numbered = trips.withColumn("stop_no", stop_number()).filter(
        all_not_null("route_id", "stop_no")
    )
    stops = materialize(
        geocode_trips(numbered, address_points)
        .groupBy("route_id", "stop_no")
        .agg(
            *(min_by(axis, "row_id").alias(axis) for axis in ("x_m", "y_m")),
            F.min(when(is_attempt(), col("delivered_at"))).alias("visited_at"),
            (count_if(is_completed()) > 0).alias("delivered"),
        )
    )

    # Explode each stop into up to three tours of its route: planned, driven and useful (successful stops only).
    is_visited = all_not_null("visited_at")
    tours = array(
        lit("planned"),
        when(is_visited, "driven"),
        when(is_visited & col("delivered"), "useful"),
    )
    tour_stops = stops.withColumn("tour", explode(array_compact(tours)))
    tour_stops = tour_stops.withColumn(
        "visited_at", when(col("tour") != "planned", col("visited_at"))
    )
    keys = ["route_id", "tour"]
    order = ["visited_at", "stop_no"]
    legs = add_block_lag_lead(
        assign_range_blocks(tour_stops, keys, order), keys, order, struct("x_m", "y_m")
    )

    def count_stops(tour: str) -> Column:
        return count_if(col("tour") == tour)

    def sum_distance(tour: str) -> Column:
        leg_distance = sum(
            F.abs(col(axis) - col("previous")[axis]) for axis in ("x_m", "y_m")
        )
        return sum_or_zero(when(col("tour") == tour, leg_distance))

    return legs.groupBy("route_id").agg(
        count_stops("planned").alias("stops"),
        count_stops("driven").alias("visited_stops"),
        (count_stops("driven") - count_stops("useful")).alias("failed_stops"),
        sum_distance("planned").alias("planned_m"),
        sum_distance("driven").alias("driven_m"),
        (sum_distance("driven") - sum_distance("useful")).alias("detour_m"),
    )
