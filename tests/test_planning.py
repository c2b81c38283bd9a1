"""Verify load and route plan invariants row by row in plain Python."""

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import time

import numpy as np
import pytest

from doorstep.layers.queries import silver_trips
from doorstep.planning.loads import rebalance_vehicle_loads
from doorstep.planning.routes import (
    _swap_positions,
    optimize_route_stops,
    route_plan_savings,
)
from doorstep.scratch import materialize
from doorstep.session import configured
from tests.builders import make_trips_df, write_dirty_data_folder
from tests.compare import rows
from tests.conftest import MULTI_PARTITION_SETTINGS
from tests.costs import measured


def assert_balanced(assignment: list[tuple]) -> None:
    groups = defaultdict(list)
    for _, hub, day, vehicle, volume, assigned in assignment:
        groups[hub, day].append((vehicle, volume, assigned))
    for group in groups.values():
        before, after = Counter(), Counter()
        for vehicle, volume, assigned in group:
            before[vehicle] += volume
            after[assigned] += volume
        max_volume = max(volume for _, volume, _ in group)
        source_vehicles = {
            vehicle for vehicle, _, assigned in group if assigned != vehicle
        }
        loads = [after[vehicle] for vehicle in before]

        assert set(after) <= set(before)
        assert max(loads) - min(loads) <= max_volume + 1e-6
        assert all(
            before[vehicle] >= before.total() / len(before)
            for vehicle in source_vehicles
        )
        assert (
            not source_vehicles
            or max(before.values()) - min(before.values()) >= max_volume
        )


def test_skewed_loads_are_balanced_regardless_of_partitioning(spark):
    rng = random.Random(5)
    volume_generators = [
        lambda: 1.0,
        lambda: rng.choice([0.6, 0.9, 1.0]),
        lambda: rng.choice([0.001] * 9 + [1.0]),
        lambda: rng.lognormvariate(-3, 1.5),
    ]
    parcels = [
        {
            "hub": f"CT {hub}",
            "route_started_at": "2026-03-02 08:00",
            "vehicle": f"v{int(rng.random() ** (1 + hub % 5) * (1 + hub % 23))}",
            "volume_m3": repr(volume_generators[hub % 4]()),
        }
        for hub in range(120)
        for _ in range(2500 if hub == 19 else rng.randint(1, 80))
    ]
    trips = materialize(
        make_trips_df(spark, [*parcels, {}, {**parcels[0], "volume_m3": "0"}])
    )
    assignment = rows(rebalance_vehicle_loads(trips))
    assert [row[0] for row in assignment] == list(range(1, len(parcels) + 1))
    assert_balanced(assignment)
    with configured(spark, MULTI_PARTITION_SETTINGS):
        assert rows(rebalance_vehicle_loads(trips.repartition(5))) == assignment


def test_rebalancing_handles_extreme_volumes(spark):
    loads = [
        ("a", "1e300"),
        ("a", "1e300"),
        ("a", "2e299"),
        ("b", "1e120"),
        ("b", "1e120"),
        ("c", "0.5"),
    ]
    parcels = [
        {
            "hub": "CT",
            "route_started_at": "2026-03-02",
            "vehicle": v,
            "volume_m3": volume,
        }
        for v, volume in loads
    ]
    assert_balanced(rows(rebalance_vehicle_loads(make_trips_df(spark, parcels))))


def test_sample_loads_are_balanced_by_moving_few_parcels(spark, sample_dir):
    assignment = rows(rebalance_vehicle_loads(silver_trips(spark, sample_dir)))
    assert_balanced(assignment)
    assert 0 < sum(row[3] != row[5] for row in assignment) < 0.15 * len(assignment)


def assert_valid_plan(stops: list) -> None:
    def misses_slot(stop, planned_at):
        if not (stop.slot_start and planned_at):
            return False
        return (
            not time.fromisoformat(stop.slot_start)
            <= planned_at.time()
            <= time.fromisoformat(stop.slot_end)
        )

    def get_group_key(stop):
        ascii_locality = unicodedata.normalize("NFKD", stop.locality or "").encode(
            "ascii", "ignore"
        )
        return (
            stop.hub,
            stop.route_day,
            tuple(ascii_locality.lower().split()),
            stop.planned_at and stop.planned_at.date(),
        )

    old_positions = Counter(
        (*get_group_key(s), s.route_id, s.vehicle, s.stop_no, s.planned_at)
        for s in stops
    )
    new_positions = Counter(
        (
            *get_group_key(s),
            s.new_route_id,
            s.new_vehicle,
            s.new_stop_no,
            s.new_planned_at,
        )
        for s in stops
    )
    assert old_positions == new_positions and set(old_positions.values()) == {1}

    before = defaultdict(Counter)
    after = defaultdict(Counter)
    for stop in stops:
        assert stop.misses_slot == misses_slot(stop, stop.planned_at)
        assert stop.new_misses_slot == misses_slot(stop, stop.new_planned_at)
        assert stop.misses_slot or not stop.new_misses_slot
        before[stop.hub, stop.route_day][stop.route_id] += stop.volume_m3
        after[stop.hub, stop.route_day][stop.new_route_id] += stop.volume_m3
    assert all(
        max(after[day].values()) <= max(before[day].values()) + 1e-9 for day in before
    )


def stop(route, position, planned, opens, closes, **overrides):
    timing = {"route_started_at": "2026-03-02", "estimated_at": f"2026-03-02 {planned}"}
    slot = {"start_time": f"{opens}:00:00", "end_time": f"{closes}:00:00"}
    return (
        {
            "hub": "CT",
            "locality": "Olarrúa",
            "route_id": route,
            "route_position": position,
        }
        | timing
        | slot
        | overrides
    )


def test_morning_and_evening_stops_swap_routes(spark):
    trips = [
        stop("am", "1", "08:30", "09", "18"),
        stop("am", "2", "09:30", "08", "14"),
        stop("am", "3", "10:30", "17", "23"),
        stop("pm", "1", "18:00", "08", "14", locality=" OLARRUA"),
        stop("pm", "s/n", "19:00", "08", "14"),
    ]
    route_plan = optimize_route_stops(make_trips_df(spark, trips))
    assert rows(route_plan, "route_id", "stop_no", "new_route_id", "new_stop_no") == [
        ("am", 1, "am", 2),
        ("am", 2, "am", 1),
        ("am", 3, "pm", 1),
        ("pm", None, "pm", None),
        ("pm", 1, "am", 3),
    ]
    assert rows(route_plan_savings(route_plan).drop("hub", "route_day")) == [
        (5, 4, 1, 2, 2)
    ]


def test_swaps_exclude_other_localities_other_dates_and_cancelled_trips(spark):
    trips = [
        stop("am", "1", "10:30", "17", "23"),
        stop("pm", "1", "18:00", "08", "14", locality="Villa Sur"),
        stop("pm", "2", "18:30", "08", "14", estimated_at="2026-03-03 18:30"),
        stop("pm", "3", "19:00", "08", "14", status="anulado"),
    ]
    savings = route_plan_savings(optimize_route_stops(make_trips_df(spark, trips)))
    assert rows(savings.drop("hub", "route_day")) == [(3, 3, 3, 0, 0)]


def test_stops_in_large_locality_are_swapped_across_tasks(spark):
    early = [
        stop(f"am{n // 30}", str(n % 30), "09:00", "17", "23") for n in range(3000)
    ]
    late = [stop(f"pm{n // 30}", str(n % 30), "18:00", "08", "14") for n in range(3000)]
    stops = optimize_route_stops(
        make_trips_df(spark, early + late), stops_per_task=1000
    ).collect()
    assert_valid_plan(stops)
    assert len(stops) == 6000 and sum(stop.new_misses_slot for stop in stops) <= 6


def test_single_swap_candidate_is_found_in_any_task(spark):
    trips = []
    for n in range(6):
        early, late = f"{2 * n:02d}", f"{2 * n + 1:02d}"
        trips.append(stop("am", str(n), f"{early}:00", late, late))
        # Every second swap candidate also misses its own delivery slot.
        trips.append(stop("pm", str(n), f"{late}:00", early, late if n % 2 else early))
    stops = optimize_route_stops(
        make_trips_df(spark, trips), stops_per_task=4
    ).collect()
    assert_valid_plan(stops)
    assert (
        sum(stop.misses_slot for stop in stops) == 9
        and sum(stop.new_misses_slot for stop in stops) == 0
    )


@pytest.mark.parametrize("stops_per_task", [3, 1000])
def test_dirty_data_yields_valid_plan_regardless_of_partitioning(
    spark, tmp_path, stops_per_task
):
    trips = silver_trips(spark, write_dirty_data_folder(tmp_path))
    route_plan = optimize_route_stops(trips, stops_per_task)
    assert_valid_plan(route_plan.collect())
    assert rows(optimize_route_stops(trips.repartition(3), stops_per_task)) == rows(
        route_plan
    )


def make_busy_day_trips(spark):
    rng, trips = random.Random(3), []
    for n in range(600):
        opens, closes = rng.choice(
            [("08", "12"), ("11", "15"), ("14", "18"), ("17", "23"), ("08", "23")]
        )
        overrides = {
            "locality": rng.choice("aabbccde"),
            "volume_m3": str(rng.randint(1, 50) / 10),
            "hub": f"CT{n % 2}",
        }
        trips.append(
            stop(
                f"r{n % 40}",
                str(n // 40),
                f"{rng.randint(8, 22):02d}:30",
                opens,
                closes,
                **overrides,
            )
        )
    return materialize(make_trips_df(spark, trips))


def test_extra_passes_over_hub_day_do_not_increase_shuffle(spark):
    trips, shuffled = make_busy_day_trips(spark), []
    for stops_per_task in (1000, 30):
        with measured(spark) as metrics:
            savings = rows(
                route_plan_savings(optimize_route_stops(trips, stops_per_task)), "stops"
            )
        assert savings == [(300,), (300,)]
        shuffled.append(metrics.shuffled)
    assert 0 < shuffled[1] <= 1.01 * shuffled[0]


@pytest.mark.parametrize("stops_per_task", [60, 1000])
def test_single_task_and_distributed_plans_match(spark, stops_per_task):
    trips = make_busy_day_trips(spark)
    distributed_plan = optimize_route_stops(trips, stops_per_task, max_held_stops=0)
    assert_valid_plan(distributed_plan.collect())
    assert rows(optimize_route_stops(trips, stops_per_task)) == rows(distributed_plan)


def test_dirty_data_plan_is_unchanged_when_some_hub_days_exceed_task_limit(
    spark, tmp_path
):
    trips = silver_trips(spark, write_dirty_data_folder(tmp_path))
    assert rows(optimize_route_stops(trips, max_held_stops=3)) == rows(
        optimize_route_stops(trips)
    )


def test_optimization_reduces_missed_slots_on_sample_data(spark, data_root):
    trips = silver_trips(spark, str(data_root / "sf0.1"))
    stops = optimize_route_stops(trips).collect()
    assert_valid_plan(stops)
    planned = trips.dropna(subset=["hub", "route_id", "route_started_at"]).filter(
        "status is distinct from 'Anulado'"
    )
    assert sum(stop.trips for stop in stops) == planned.count()
    assert sum(stop.new_misses_slot for stop in stops) < 0.7 * sum(
        stop.misses_slot for stop in stops
    )


def test_swap_search_is_not_repeated_when_no_candidate_exists():
    searches = []

    class SpyArray(np.ndarray):
        def __sub__(self, other):
            searches.append(other)
            return np.asarray(self) - other

    planned, opens, closes = (np.full(1000, hour) for hour in (9, 17, 23))
    positions = _swap_positions(
        np.arange(1000) // 20,
        planned,
        opens,
        closes,
        np.ones(1000).view(SpyArray),
        np.zeros(1000),
    )
    assert positions.tolist() == list(range(1000)) and len(searches) == 1
