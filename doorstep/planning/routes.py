"""Regroup and reorder each hub's daily stops so that fewer fall outside their delivery slot.

The planner's timetable says when each route is expected at its first, second, ... stop. That timetable is kept,
and two stops swap positions in it only if they are in the same locality and are planned for the same date. So every
route still visits the same localities in the same order and at the same times, and the plan needs no extra
vehicles or hours.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    least,
    lit,
    pmod,
    rint,
    struct,
    when,
    xxhash64,
)

from doorstep.analysis.fleet import HUB_DAY
from doorstep.functions.measures import sum_or_zero
from doorstep.functions.numbers import round_half_even
from doorstep.functions.outcomes import route_day, stop_number
from doorstep.functions.text import empty_to_null, match_key
from doorstep.functions.times import (
    MICROS_PER_DAY,
    date_key,
    micros_of_day,
    parse_clock,
)
from doorstep.operators.columns import all_not_null, union_all
from doorstep.operators.joins import lookup_join
from doorstep.scratch import materialize
from doorstep.sheets import CANCELLED

STOPS_PER_TASK = 5000
# A hub-day of this many stops takes about 250 MB as an Arrow table.
MAX_IN_MEMORY_STOPS = 1_000_000
# Columns exchanged when two stops swap positions.
POSITION_COLUMNS = ("route_id", "vehicle", "stop_no", "planned_at")
# Stops can swap positions only if they match on these keys.
_SWAP_GROUP_KEYS = [*HUB_DAY, "area", "planned_on"]


def optimize_route_stops(
    trips: DataFrame,
    stops_per_task: int = STOPS_PER_TASK,
    max_held_stops: int = MAX_IN_MEMORY_STOPS,
) -> DataFrame:
    """Return one row per stop, with its current position and its proposed position (columns prefixed ``new_``).

    Stops that met their slot still do, and no route's load exceeds the original maximum of its hub-day. A stop
    without a number, a planned time or a locality is never moved.

    Localities are optimized independently, in swap passes, until the hub-day converges. A locality with more than
    ``stops_per_task`` stops is split into buckets, differently in each pass. While such a locality has a missed slot,
    its hub-day iterates until every pair of the locality's stops has shared a bucket since the last swap.

    A hub-day with at most ``max_held_stops`` stops is shuffled once, and one task runs all its passes. A larger one
    is shuffled in each pass, and a task holds only one bucket in memory. The result is the same either way.
    """
    stops = materialize(get_planned_stops(trips))
    area = empty_to_null(match_key(col("locality")))
    plan = stops.withColumns(
        {
            "area": area,
            "planned_on": date_key(col("planned_at")),
            "movable": all_not_null("stop_no", "planned_at") & area.isNotNull(),
            "opens": coalesce(parse_clock(col("slot_start")), lit(0)),
            "closes": coalesce(parse_clock(col("slot_end")), lit(MICROS_PER_DAY)),
            **{f"new_{name}": col(name) for name in POSITION_COLUMNS},
        }
    )
    large_days = materialize(
        stops.groupBy(HUB_DAY)
        .count()
        .filter(col("count") > max_held_stops)
        .drop("count")
    )
    optimized_plans = [
        _optimize_within_tasks(
            lookup_join(plan, large_days, HUB_DAY, "left_anti"), stops_per_task
        )
    ]
    if not large_days.isEmpty():
        optimized_plans.append(
            _optimize_across_tasks(
                lookup_join(plan, large_days, HUB_DAY, "left_semi"), stops_per_task
            )
        )

    return union_all(optimized_plans).select(
        *stops.columns,
        _misses_slot("planned_at").alias("misses_slot"),
        *(f"new_{name}" for name in POSITION_COLUMNS),
        _misses_slot("new_planned_at").alias("new_misses_slot"),
    )


def route_plan_savings(proposal: DataFrame) -> DataFrame:
    """Count missed slots before and after ``optimize_route_stops``, and the stops moved, per hub and day."""
    route_changed = col("new_route_id") != col("route_id")
    return proposal.groupBy(HUB_DAY).agg(
        F.count("*").alias("stops"),
        count_if("misses_slot").alias("missed_before"),
        count_if("new_misses_slot").alias("missed_after"),
        count_if(route_changed).alias("regrouped"),
        count_if(~route_changed & (col("new_stop_no") != col("stop_no"))).alias(
            "reordered"
        ),
    )


def get_planned_stops(trips: DataFrame) -> DataFrame:
    """Build the current plan by aggregating trips into one stop per route position, with the earliest-closing slot.

    Cancelled trips are excluded.
    """
    has_slot = parse_clock(col("start_time")) <= parse_clock(col("end_time"))
    slot = F.min(when(has_slot, struct("end_time", "start_time")))
    volume = sum_or_zero(when(col("volume_m3") > 0, col("volume_m3")))
    return (
        trips.withColumn("route_day", route_day())
        .filter(
            all_not_null(*HUB_DAY, "route_id") & ~col("status").eqNullSafe(CANCELLED)
        )
        .groupBy(*HUB_DAY, "route_id", stop_number().alias("stop_no"))
        .agg(
            F.min("vehicle").alias("vehicle"),
            F.min("locality").alias("locality"),
            F.count("*").alias("trips"),
            round_half_even(volume, 6).alias("volume_m3"),
            slot["start_time"].alias("slot_start"),
            slot["end_time"].alias("slot_end"),
            F.min("estimated_at").alias("planned_at"),
        )
    )


def _misses_slot(timestamp_col: str) -> Column:
    return ~coalesce(
        micros_of_day(col(timestamp_col)).between(col("opens"), col("closes")),
        lit(True),
    )


def _optimize_within_tasks(plan: DataFrame, stops_per_task: int) -> DataFrame:
    """Optimize the plan, running all passes of each hub-day in a single task."""
    prepared = plan.withColumns(
        {"lot": _lot(), "clock": _swappable_time_of_day(), "size": _volume_cm3()}
    )
    prepared = prepared.drop(*(f"new_{name}" for name in POSITION_COLUMNS))
    output_cols = plan.columns

    def optimize_group(stops: pa.Table) -> pa.Table:
        return _optimize_hub_day(stops, stops_per_task).select(output_cols)

    return prepared.groupBy(HUB_DAY).applyInArrow(
        optimize_group, plan.schema.toNullable()
    )


def _optimize_across_tasks(plan: DataFrame, stops_per_task: int) -> DataFrame:
    """Optimize the plan, shuffling the unconverged hub-days in each pass."""
    pending = plan.withColumn("idle", lit(0))
    converged_plans = []
    for pass_index in count():
        swapped = materialize(_run_swap_pass(pending, stops_per_task, pass_index))
        unconverged_days = materialize(_find_unconverged_days(swapped))
        converged_plans.append(
            lookup_join(swapped, unconverged_days, HUB_DAY, "left_anti")
        )
        if unconverged_days.isEmpty():
            break
        pending = lookup_join(
            swapped.drop("traded", "cycle", "idle"), unconverged_days, HUB_DAY, "inner"
        )
    return union_all(converged_plans).select(plan.columns)


def _run_swap_pass(plan: DataFrame, stops_per_task: int, pass_index: int) -> DataFrame:
    """Run one swap pass. A route's spare capacity is split among its stops, so tasks need no coordination."""
    route_keys = [*HUB_DAY, "new_route_id"]
    loads = plan.groupBy(route_keys).agg(
        F.sum(_volume_cm3()).alias("load"), F.count("*").alias("stops")
    )
    limits = loads.groupBy(HUB_DAY).agg(F.max("load").alias("limit"))
    capacity_share = ((col("limit") - col("load")) / col("stops")).alias("room")
    capacity_shares = lookup_join(loads, limits, HUB_DAY).select(
        *route_keys, capacity_share
    )
    cycle_lengths = plan.groupBy(_SWAP_GROUP_KEYS).agg(
        (2 * ceil(F.count("*") / stops_per_task) - 1).alias("cycle")
    )

    bucketed = lookup_join(
        lookup_join(plan, capacity_shares, route_keys), cycle_lengths, _SWAP_GROUP_KEYS
    ).withColumns(
        {
            "hand": _round_robin_bucket(pass_index),
            "clock": _swappable_time_of_day(),
            "size": _volume_cm3(),
            "traded": lit(False),
        }
    )
    swapped = bucketed.groupBy(*_SWAP_GROUP_KEYS, "hand").applyInArrow(
        _replan_stops, bucketed.schema.toNullable()
    )
    return swapped.select(*plan.columns, "traded", "cycle")


def _round_robin_bucket(pass_index: int) -> Column:
    """Return a stop's bucket in its locality. Any two stops share a bucket within ``cycle`` consecutive passes.

    Stops are hashed into sub-buckets, which are paired by round-robin scheduling (the circle method): one is
    fixed, and the others rotate through ``cycle`` positions and pair with the sub-bucket opposite.
    """
    cycle_length = col("cycle")
    sub_bucket = pmod(_lot(), cycle_length + 1)
    rotated_index = pmod(sub_bucket + pass_index, cycle_length)
    return when(sub_bucket == cycle_length, 0).otherwise(
        least(rotated_index, cycle_length - rotated_index)
    )


def _find_unconverged_days(swapped: DataFrame) -> DataFrame:
    """Return the hub-days where a swap may still fix a missed slot, with their passes since the last swap (``idle``)."""
    idle_passes = when(F.max("traded"), 0).otherwise(F.max("idle") + 1)
    required_passes = F.max(
        when(col("movable") & _misses_slot("new_planned_at"), col("cycle")).otherwise(0)
    )
    days = swapped.groupBy(HUB_DAY).agg(
        idle_passes.alias("idle"), required_passes.alias("needed")
    )
    return days.filter(col("idle") < col("needed")).drop("needed")


def _lot() -> Column:
    return xxhash64("route_id", "stop_no")


def _swappable_time_of_day() -> Column:
    """Return the planned time of day of a stop's position, or -1 if the stop is not movable."""
    return when(col("movable"), micros_of_day(col("new_planned_at"))).otherwise(-1)


def _volume_cm3() -> Column:
    """Return the volume in whole cubic centimetres, so that sums are exact and do not depend on row order."""
    return rint(col("volume_m3") * 1e6)


def _optimize_hub_day(stops: pa.Table, stops_per_task: int) -> pa.Table:
    """Add a hub-day's ``new_`` position columns in memory, mirroring ``_run_swap_pass`` and ``_find_unconverged_days``."""
    stops = _sort_by_route_position(stops)
    eta, slot_start, slot_end, volume, stop_hash = (
        stops[name].to_numpy() for name in ("clock", "opens", "closes", "size", "lot")
    )
    route = _factorize(stops["route_id"])
    position = np.arange(len(stops))
    swap_group = np.unique_inverse(
        _factorize(stops["area"]) * len(stops) + _factorize(stops["planned_on"])
    ).inverse_indices
    cycle_length = (2 * -(-np.bincount(swap_group) // stops_per_task) - 1)[swap_group]
    missed = _missed_slot_mask(eta, slot_start, slot_end)
    swapped = np.ones(len(stops), bool)
    capacity_share = np.zeros(len(stops))
    idle_passes = 0

    for pass_index in count():
        loads = np.bincount(route[position], volume)
        prev_capacity_share = capacity_share
        capacity_share = ((loads.max() - loads) / np.bincount(route))[route[position]]
        # A bucket with no swaps can be skipped, unless its stops are rebucketed or one of its routes gained capacity.
        dirty = swapped | (cycle_length > 1) | ~(capacity_share <= prev_capacity_share)
        active = np.flatnonzero(
            (
                (np.bincount(swap_group, missed) > 0)
                & (np.bincount(swap_group, dirty) > 0)
            )[swap_group]
        )
        prev_position = position.copy()
        for bucket in _partition_stops(
            active,
            swap_group[active],
            stop_hash[active],
            cycle_length[active],
            pass_index,
        ):
            bucket_positions = position[bucket]
            bucket_routes = np.unique_inverse(route[bucket_positions]).inverse_indices
            position[bucket] = bucket_positions[
                _swap_positions(
                    bucket_routes,
                    eta[bucket_positions],
                    slot_start[bucket],
                    slot_end[bucket],
                    volume[bucket],
                    capacity_share[bucket],
                )
            ]
        missed = _missed_slot_mask(eta[position], slot_start, slot_end)
        swapped = position != prev_position
        idle_passes = 0 if swapped.any() else idle_passes + 1
        if idle_passes >= cycle_length[missed].max(initial=0):
            break
    new_cols = {f"new_{name}": stops[name].take(position) for name in POSITION_COLUMNS}
    return pa.table(dict(zip(stops.column_names, stops.columns)) | new_cols)


def _partition_stops(
    stops: np.ndarray,
    swap_group: np.ndarray,
    stop_hash: np.ndarray,
    cycle_length: np.ndarray,
    pass_index: int,
) -> list[np.ndarray]:
    """Partition ``stops`` by swap group and bucket (see ``_round_robin_bucket``), preserving input order."""
    if not len(stops):
        return []
    sub_bucket = stop_hash % (cycle_length + 1)
    rotated_index = (sub_bucket + pass_index) % cycle_length
    bucket = swap_group * cycle_length.max() + np.where(
        sub_bucket == cycle_length,
        0,
        np.minimum(rotated_index, cycle_length - rotated_index),
    )
    order = np.argsort(bucket, stable=True)
    return np.split(stops[order], np.flatnonzero(np.diff(bucket[order])) + 1)


def _sort_by_route_position(stops: pa.Table) -> pa.Table:
    return stops.sort_by(
        [("route_id", "ascending"), ("stop_no", "ascending")]
    ).combine_chunks()


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode each distinct value, including null, as a zero-based integer."""
    return (
        values.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _missed_slot_mask(
    eta: np.ndarray, slot_start: np.ndarray, slot_end: np.ndarray
) -> np.ndarray:
    return (eta >= 0) & ((eta < slot_start) | (eta > slot_end))


def _replan_stops(stops: pa.Table) -> pa.Table:
    stops = _sort_by_route_position(stops)
    route = _factorize(stops["new_route_id"])
    positions = _swap_positions(
        route,
        *(
            stops[name].to_numpy()
            for name in ("clock", "opens", "closes", "size", "room")
        ),
    )
    new_cols = {
        f"new_{name}": stops[f"new_{name}"].take(positions) for name in POSITION_COLUMNS
    }
    return pa.table(
        dict(zip(stops.column_names, stops.columns))
        | new_cols
        | {"traded": positions != np.arange(len(positions))}
    )


def _swap_positions(
    route: np.ndarray,
    eta: np.ndarray,
    slot_start: np.ndarray,
    slot_end: np.ndarray,
    volume: np.ndarray,
    capacity_share: np.ndarray,
) -> np.ndarray:
    """Return, for each stop, the index of the stop whose position it takes.

    A stop that misses its slot is swapped only if both stops then meet their slots. Partners that also
    missed their slot are preferred first, then partners on the same route.
    """
    position = np.arange(len(eta))
    route = route.copy()
    eta = eta.copy()
    spare_capacity = np.bincount(route, capacity_share)
    missed = _missed_slot_mask(eta, slot_start, slot_end)
    missed_indices = np.flatnonzero(missed)
    # Cache, per slot, the earliest and latest time accepted by any stop currently scheduled within it.
    # A stop whose ETA is outside these bounds has no swap partner.
    bounds_cache = {}
    for stop in missed_indices[
        np.argsort((slot_end - slot_start)[missed_indices], stable=True)
    ].tolist():
        slot = (slot_start[stop], slot_end[stop])
        stop_eta = eta[stop]
        earliest, latest = bounds_cache.get(slot, (stop_eta, stop_eta))
        if not (missed[stop] and earliest <= stop_eta <= latest):
            continue
        same_route = route == route[stop]
        load_delta = volume - volume[stop]
        in_slot = (slot[0] <= eta) & (eta <= slot[1])
        meets_both_slots = in_slot & (slot_start <= stop_eta) & (stop_eta <= slot_end)
        feasible = meets_both_slots & (
            same_route
            | (
                (load_delta <= spare_capacity[route[stop]])
                & (-load_delta <= spare_capacity[route])
            )
        )
        if feasible.any():
            partner = np.argmax(feasible * (4 + 2 * missed + same_route))
            spare_capacity[route[stop]] -= load_delta[partner]
            spare_capacity[route[partner]] += load_delta[partner]
            for array in (position, route, eta):
                array[stop], array[partner] = array[partner], array[stop]
            missed[[stop, partner]] = False
            bounds_cache.clear()
        elif slot not in bounds_cache:
            bounds_cache[slot] = slot_start[in_slot].min(
                initial=MICROS_PER_DAY
            ), slot_end[in_slot].max(initial=-1)
    return position
