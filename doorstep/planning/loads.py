"""Balance each hub's daily load across its own vehicles.

Assigning parcels sequentially would force each hub-day into one task. Three steps built from running totals and
joins give the same guarantee. With ``level`` the mean load and ``largest`` the largest parcel size of the hub-day:

1. Vehicles above the mean offload parcels until they no longer exceed it. They end less than ``largest`` below it.
2. Running totals map the offloaded parcels to consecutive intervals, and likewise the spare capacity of the
   vehicles more than ``largest`` below the mean. Each vehicle gets the parcels that start within its interval,
   except a last one that would exceed its spare capacity. Now no two loads differ by more than ``largest``.
3. The remaining parcels are assigned round-robin, largest parcel to lightest vehicle. The added volumes differ by
   at most ``largest`` and decrease as the loads increase, so the totals still differ by at most ``largest``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    when,
)

from doorstep.analysis.fleet import HUB_DAY, filter_loaded_trips
from doorstep.operators.columns import union_all
from doorstep.operators.joins import lookup_join
from doorstep.operators.ordered import add_running_totals
from doorstep.scratch import materialize

VEHICLE_KEYS = [*HUB_DAY, "vehicle"]
# Sizes are whole cubic millimetres. Their sums are exact, so the result does not depend on row order.
_UNIT_M3 = 1e-9
# Minimum unit relative to the largest parcel. A finer unit would exceed the precision of a double.
_MIN_UNIT_FRACTION = 1e-15


def rebalance_vehicle_loads(trips: DataFrame) -> DataFrame:
    """Return each loaded trip with its ``assigned_vehicle`` after rebalancing.

    The resulting loads of a hub-day differ by at most its largest parcel. A hub-day already within that
    bound is unchanged, and no parcels are moved off a vehicle below the mean.
    """
    loaded_trips = materialize(
        filter_loaded_trips(trips).select("row_id", *VEHICLE_KEYS, "volume_m3")
    )
    unit = greatest(lit(_UNIT_M3), F.max("volume_m3") * _MIN_UNIT_FRACTION).alias(
        "unit"
    )
    trips_with_unit = lookup_join(
        loaded_trips, loaded_trips.groupBy(HUB_DAY).agg(unit), HUB_DAY
    )
    parcels = trips_with_unit.withColumn("size", rint(col("volume_m3") / col("unit")))

    fleet = _find_unbalanced_fleets(parcels)
    offloaded = _assign_to_underloaded_vehicles(
        _select_parcels_to_offload(parcels, fleet), fleet
    )
    reassignments = (
        offloaded.filter(isnotnull("taker"))
        .select("row_id", "taker")
        .union(_assign_remaining_parcels(offloaded, fleet))
    )
    assigned_vehicle = coalesce("taker", "vehicle").alias("assigned_vehicle")
    return loaded_trips.join(reassignments, "row_id", "left").select(
        *loaded_trips.columns, assigned_vehicle
    )


def _find_unbalanced_fleets(parcels: DataFrame) -> DataFrame:
    """Return the ``load`` of each vehicle in an unbalanced hub-day, with that hub-day's statistics."""
    loads = parcels.groupBy(VEHICLE_KEYS).agg(
        F.sum("size").alias("load"), F.max("size").alias("largest")
    )
    daily_stats = loads.groupBy(HUB_DAY).agg(
        count("*").alias("vehicles"),
        ((F.sum("load") - F.sum("load") % count("*")) / count("*")).alias("level"),
        F.max("largest").alias("largest"),
        (F.max("load") - F.min("load")).alias("spread"),
    )
    unbalanced_days = daily_stats.filter(col("spread") > col("largest")).drop("spread")
    return materialize(
        lookup_join(loads.drop("largest"), unbalanced_days, HUB_DAY, "inner")
    )


def _select_parcels_to_offload(parcels: DataFrame, fleet: DataFrame) -> DataFrame:
    """Select the parcels to remove from overloaded vehicles, largest first so that few have to move."""
    excess_loads = fleet.select(
        *VEHICLE_KEYS, "level", "largest", (col("load") - col("level")).alias("excess")
    )
    candidates = lookup_join(
        parcels, excess_loads.filter(col("excess") > 0), VEHICLE_KEYS, "inner"
    )
    with_totals = add_running_totals(
        candidates, VEHICLE_KEYS, [desc("size"), "row_id"], {"shed": col("size")}
    )
    offloaded = with_totals.filter(col("shed") - col("size") < col("excess"))
    return materialize(
        offloaded.select("row_id", *VEHICLE_KEYS, "size", "level", "largest")
    )


def _assign_to_underloaded_vehicles(
    offloaded: DataFrame, fleet: DataFrame
) -> DataFrame:
    """Return each offloaded parcel with its target vehicle (``taker``), or null if it remains unassigned."""
    size = col("size")
    end = col("end")
    is_capacity = col("is_room")
    capacities = fleet.select(
        *VEHICLE_KEYS, "level", "largest", (col("level") - col("load")).alias("size")
    )
    combined = union_all(
        [offloaded, capacities.filter(size > col("largest"))]
    ).withColumn("is_room", isnull("row_id"))
    intervals = add_running_totals(
        combined, [*HUB_DAY, "is_room"], ["vehicle", "row_id"], {"end": size}
    )

    # Binning turns the range join into an equi-join. A capacity interval is between ``largest`` and ``level`` long,
    # so at this width neither bins per interval nor intervals per bin exceed sqrt(level / largest) by much.
    bin_width = sqrt(col("level") * col("largest"))
    first_bin = floor((end - size) / bin_width)
    last_bin = floor(end / bin_width)
    capacity_intervals = intervals.filter(is_capacity).select(
        *HUB_DAY,
        explode(sequence(first_bin, last_bin)).alias("cell"),
        struct("vehicle", "size", "end").alias("room"),
    )
    bins = capacity_intervals.groupBy(*HUB_DAY, "cell").agg(
        collect_list("room").alias("rooms")
    )
    containing_intervals = F.filter(
        "rooms",
        lambda x: (x["end"] - x["size"] <= end - size) & (end - size < x["end"]),
    )
    matched = lookup_join(
        intervals.filter(~is_capacity).withColumn("cell", first_bin),
        bins,
        [*HUB_DAY, "cell"],
    )
    matched = matched.select(
        "row_id",
        *VEHICLE_KEYS,
        "size",
        "end",
        get(containing_intervals, 0).alias("room"),
    )

    matched_totals = matched.groupBy(*HUB_DAY, "room").agg(F.sum(size).alias("offered"))
    fits = (end <= col("room.end")) | (col("offered") <= col("room.size"))
    target_vehicle = when(fits, col("room.vehicle")).alias("taker")
    return materialize(
        lookup_join(matched, matched_totals, [*HUB_DAY, "room"]).select(
            "row_id", *VEHICLE_KEYS, "size", target_vehicle
        )
    )


def _assign_remaining_parcels(offloaded: DataFrame, fleet: DataFrame) -> DataFrame:
    """Assign the remaining parcels round-robin and return their ``row_id`` and target vehicle (``taker``)."""
    assigned = offloaded.filter(isnotnull("taker")).withColumn("vehicle", col("taker"))
    loads = (
        union_all(
            [
                fleet,
                offloaded.withColumn("load", -col("size")),
                assigned.withColumn("load", col("size")),
            ]
        )
        .groupBy(VEHICLE_KEYS)
        .agg(F.sum("load").alias("priority"))
    )
    unassigned = offloaded.filter(isnull("taker")).select(
        *HUB_DAY, "row_id", (-col("size")).alias("priority")
    )
    combined = union_all([loads, unassigned]).withColumn("is_vehicle", isnull("row_id"))
    ranked = add_running_totals(
        combined,
        [*HUB_DAY, "is_vehicle"],
        ["priority", "vehicle", "row_id"],
        {"rank": lit(1)},
    )

    ranked_vehicles = ranked.filter("is_vehicle").select(
        *HUB_DAY, col("rank").alias("seat"), col("vehicle").alias("taker")
    )
    fleet_sizes = fleet.select(*HUB_DAY, "vehicles").distinct()
    ranked_parcels = lookup_join(
        ranked.filter(~col("is_vehicle")), fleet_sizes, HUB_DAY
    )
    ranked_parcels = ranked_parcels.withColumn(
        "seat", (col("rank") - 1) % col("vehicles") + 1
    )
    return lookup_join(ranked_parcels, ranked_vehicles, [*HUB_DAY, "seat"]).select(
        "row_id", "taker"
    )
