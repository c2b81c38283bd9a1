"""Forecast daily trips per hub from its weekly level and day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from doorstep.functions.measures import sum_or_zero
from doorstep.functions.outcomes import route_day
from doorstep.functions.text import empty_to_null, plate_key
from doorstep.operators.columns import all_not_null
from doorstep.scratch import materialize

# Half-life of the exponential decay applied to past weeks when estimating the weekly level.
HALF_LIFE_WEEKS = 6
# Prior strength: at this many historical trips, a hub's weekday pattern and the network's are weighted equally.
NETWORK_PRIOR_TRIPS = 20_000


def forecast_hub_demand(
    trips: DataFrame, cutoff: date, history_weeks: int = 10, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily trips from ``cutoff`` onwards for each hub with history, using only the preceding weeks.

    The result also includes the actual trips and, as a baseline, the hub's historical daily mean.
    """
    history_days = 7 * history_weeks
    offset, count = col("offset"), col("count")
    daily_counts = (
        trips.filter(all_not_null("hub"))
        .groupBy("hub", datediff(route_day(), lit(cutoff)).alias("offset"))
        .count()
        .filter(offset.between(-history_days, horizon_days - 1))
    )

    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    weight = F.pow(lit(decay), floor((-1 - offset) / 7)) / sum(
        decay**week for week in range(history_weeks)
    )
    history_count = when(offset < 0, count)
    weekday_counts = array(
        *(sum_or_zero(when(pmod(offset, 7) == day, history_count)) for day in range(7))
    )
    hub_stats = daily_counts.groupBy("hub").agg(
        F.sum(history_count).alias("total"),
        F.sum(history_count * weight).alias("weekly_level"),
        weekday_counts.alias("own"),
        map_from_entries(collect_list(struct(offset, count))).alias("actual"),
    )
    network_stats = daily_counts.agg(
        struct(weekday_counts.alias("days"), F.sum(history_count).alias("total"))
    ).scalar()

    weekday = offset % 7
    network_share = col("network.days")[weekday] / col("network.total")
    smoothed_share = (col("own")[weekday] + NETWORK_PRIOR_TRIPS * network_share) / (
        col("total") + NETWORK_PRIOR_TRIPS
    )
    return (
        hub_stats.filter(col("total") > 0)
        .withColumn("network", network_stats)
        .withColumn("offset", explode(sequence(lit(0), lit(horizon_days - 1))))
        .select(
            "hub",
            date_add(lit(cutoff), offset).alias("route_day"),
            coalesce(try_element_at("actual", offset), lit(0)).alias("actual_trips"),
            (col("total") / history_days).alias("baseline_trips"),
            (col("weekly_level") * smoothed_share).alias("forecast_trips"),
        )
    )


def hub_vehicle_needs(
    trips: DataFrame, cutoff: date, recent_weeks: int = 4
) -> DataFrame:
    """Compare the vehicles required by each hub's daily forecast with the vehicles available.

    Vehicles are identified by plate, ignoring case and padding. Each counts towards the ``fleet`` of the hub where it
    had the most trips in the ``recent_weeks`` before ``cutoff``. ``available`` is the peak daily number of active fleet
    vehicles for the same weekday in that period. Capacity is the mean daily trips per vehicle serving the hub, so
    ``vehicles_needed`` is null for a hub that used no known vehicle. Negative ``spare_vehicles`` indicates a shortfall.
    """
    plate = empty_to_null(plate_key(col("vehicle")))
    offset = datediff(route_day(), lit(cutoff))
    daily_counts = materialize(
        trips.groupBy("hub", plate.alias("plate"), offset.alias("offset"))
        .count()
        .filter(
            all_not_null("hub", "plate") & col("offset").between(-7 * recent_weeks, -1)
        )
    )
    vehicle_hub_trips = daily_counts.groupBy("plate", "hub").agg(
        F.sum("count").alias("trips")
    )
    home_hubs = vehicle_hub_trips.groupBy("plate").agg(
        F.min(struct(-col("trips"), "hub"))["hub"].alias("hub")
    )
    active_vehicles = (
        daily_counts.select("plate", "offset")
        .distinct()
        .join(home_hubs, "plate")
        .groupBy("hub", "offset")
        .count()
    )
    weekday = F.weekday(date_add(lit(cutoff), "offset")).alias("weekday")

    vehicles_needed = ceil(F.round(col("forecast_trips") / col("trips_per_vehicle"), 6))
    return (
        forecast_hub_demand(trips, cutoff)
        .withColumn("weekday", F.weekday("route_day"))
        .join(
            daily_counts.groupBy("hub").agg(avg("count").alias("trips_per_vehicle")),
            "hub",
            "left",
        )
        .join(home_hubs.groupBy("hub").agg(F.count("*").alias("fleet")), "hub", "left")
        .join(
            active_vehicles.groupBy("hub", weekday).agg(
                F.max("count").alias("available")
            ),
            ["hub", "weekday"],
            "left",
        )
        .select(
            "hub",
            "route_day",
            "forecast_trips",
            "trips_per_vehicle",
            "fleet",
            "available",
        )
        .fillna({"fleet": 0, "available": 0})
        .withColumns(
            {
                "vehicles_needed": vehicles_needed,
                "spare_vehicles": col("available") - vehicles_needed,
            }
        )
    )


def evaluate_demand_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute error, in trips, of the forecast and the baseline."""
    actual = col("actual_trips")
    return forecast.agg(
        F.sum(actual).alias("actual_trips"),
        F.sum(F.abs(col("forecast_trips") - actual)).alias("forecast_error"),
        F.sum(F.abs(col("baseline_trips") - actual)).alias("baseline_error"),
    )
