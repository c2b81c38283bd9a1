"""Test the analyses on boundary cases and with settings that the built-in queries do not use."""

from datetime import date

import pytest

from doorstep.analysis import failures, fleet, network, returns, service, sql, timing
from doorstep.layers.queries import silver_trips
from doorstep.layers.star import trip_fact
from tests.builders import make_returns_df, make_trips_df
from tests.compare import assert_same_rows, rows, run_duckdb_query

DONE = {"status": "Terminado"}
FAILED = {"status": "Pendiente"}


def attempts(failed: int, total: int, **column_values) -> list[dict]:
    return [{**(FAILED if n < failed else DONE), **column_values} for n in range(total)]


def test_backlog_counts_suborder_from_due_date_until_day_before_delivery(spark):
    trips = [
        {
            "suborder_id": "late",
            "promised_at": "2026-03-01",
            "delivered_at": "2026-03-01",
            **FAILED,
        },
        {
            "suborder_id": "late",
            "promised_at": "2026-03-02",
            "delivered_at": "2026-03-03",
            **DONE,
        },
        {"suborder_id": "open", "promised_at": "2026-03-02"},
        {"suborder_id": "undated", "promised_at": "2026-03-01", **DONE},
        {"promised_at": "2026-03-04"},
    ]
    backlog = service.daily_overdue_backlog(trip_fact(make_trips_df(spark, trips)))
    assert [(day.day, *metrics) for _, day, *metrics in rows(backlog)] == [
        (1, 1, 1, 0.0),
        (2, 2, 1, 0.5),
        (3, 1, 0, 1.0),
        (4, 1, 0, 2.0),
    ]


def test_delivery_slot_bounds_are_inclusive(spark):
    slot = {"hub": "CT", "start_time": "09:00:00", "end_time": "14:00:00", **DONE}
    delivery_times = ["08:59:59.999999", "09:00", "14:00", "14:00:30"]
    trips = make_trips_df(
        spark,
        [{**slot, "delivered_at": f"2026-03-02 {time}"} for time in delivery_times],
    )
    assert rows(timing.delivery_slot_compliance(trips)) == [
        ("CT", 4, 1, 2, 1, 50.0, 0.5)
    ]


def test_detects_out_of_order_stops_across_unvisited_stops_and_position_ranges(spark):
    visits = {
        "1": "09:00",
        "02": "11:00",
        "2": "10:00",
        "3": None,
        "40000": "09:30",
        "70000": None,
        "99999": "09:10",
    }
    trips = [
        {
            "route_id": "r",
            "route_position": stop,
            "delivered_at": time and f"2026-03-02 {time}",
        }
        for stop, time in (visits | {"s/n": "01:00"}).items()
    ]
    assert rows(
        fleet.route_scorecard(make_trips_df(spark, trips)), "stops", "out_of_turn"
    ) == [(6, 2)]


def test_vehicle_failure_factor_controls_for_locality(spark):
    trips = [
        *attempts(60, 100, vehicle="unlucky", locality="hard"),
        *attempts(60, 100, vehicle="both", locality="hard"),
        *attempts(10, 100, vehicle="both", locality="easy"),
        *attempts(30, 100, vehicle="careless", locality="easy"),
    ]
    factors = dict(
        rows(
            fleet.adjusted_vehicle_failure(make_trips_df(spark, trips)),
            "vehicle",
            "failure_factor",
        )
    )
    assert factors["careless"] > 1.5 * factors["unlucky"]


def test_vehicle_factors_match_reference_sql_above_broadcast_limit(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(fleet, "MAX_BROADCAST_LOCALITIES", 0)
    data_dir = str(data_root / "sf0.001")
    factors = fleet.adjusted_vehicle_failure(silver_trips(spark, data_dir))
    assert_same_rows(
        factors.toArrow(), run_duckdb_query(sql.ADJUSTED_VEHICLE_FAILURE, data_dir)
    )


def test_failure_stages_are_configurable(spark):
    reasons = [" LLUVIA", "Acceso cerrado", None, ""]
    fact = trip_fact(
        make_trips_df(spark, [{"failure_reason": reason} for reason in reasons])
    )
    breakdown = failures.failure_stage_split(fact, {"weather": ["Lluvia"]})
    assert rows(breakdown) == [
        (None, "other", 1, 25.0),
        (None, "unstated", 2, 50.0),
        (None, "weather", 1, 25.0),
    ]


@pytest.mark.parametrize(
    ("failed", "total", "is_spike"), [(14, 21, True), (13, 21, False), (19, 19, False)]
)
def test_spike_requires_at_least_twice_the_trailing_28_day_rate(
    spark, failed, total, is_spike
):
    daily_counts = {
        "2026-01-31": (9, 9),
        "2026-02-01": (1, 3),
        "2026-03-01": (failed, total),
    }
    trips = [
        trip
        for day, counts in daily_counts.items()
        for trip in attempts(*counts, hub="CT", route_started_at=day)
    ]
    spikes = failures.hub_failure_spikes(make_trips_df(spark, trips))
    assert rows(spikes, "route_day", "baseline_attempts", "is_spike")[-1] == (
        date(2026, 3, 1),
        3,
        is_spike,
    )


def test_failure_pattern_thresholds_are_inclusive(spark):
    trips = [
        *attempts(10, 20, hub="CT", merchant="Alfa"),
        *attempts(19, 19, hub="small"),
        *attempts(11, 61),
    ]
    assert rows(failures.failure_patterns(make_trips_df(spark, trips))) == [
        (None, None, None, "Alfa", 20, 10, 1.25),
        (None, "CT", None, None, 20, 10, 1.25),
        (None, "CT", None, "Alfa", 20, 10, 1.25),
    ]


def test_return_matches_latest_trip_on_or_before_return_date(spark):
    departures = [
        "2026-03-01 08:00",
        "2026-03-02 18:00",
        "2026-03-02 18:00",
        "2026-03-03 00:00",
        None,
    ]
    trips = make_trips_df(
        spark,
        [
            {"package_id": "p", "vehicle": "AB12CD", "route_started_at": ts}
            for ts in departures
        ],
    )
    return_dates = ["2026-03-02 09:00", "2026-02-28", None]
    returns_df = make_returns_df(
        spark,
        [
            {"label_id": "p", "vehicle": " ab12cd", "returned_at": day}
            for day in return_dates
        ],
    )
    matched = returns.returns_traced_to_trips(trips, returns_df)
    assert rows(matched, "row_id", "trip_row_id", "same_vehicle") == [
        (1, 3, True),
        (2, None, None),
        (3, None, None),
    ]


def test_merchant_matching_ranks_by_edit_distance_then_volume(spark):
    trips = make_trips_df(
        spark,
        [
            {"merchant": name}
            for name in ["Óptica Sol", "Optica Sur", "Optica Sur", "Ñu"]
        ],
    )
    sellers = make_returns_df(
        spark,
        [
            {"seller": name}
            for name in ["OPTICA  SOL", "optica sor", "optica", " ", "n"]
        ],
    )
    assert rows(
        returns.seller_merchant_matching(trips, sellers).drop("return_count")
    ) == [
        ("N", "Ñu", 1),
        ("Optica", None, None),
        ("Optica  Sol", "Óptica Sol", 0),
        ("Optica Sor", "Optica Sur", 1),
    ]


def test_route_covering_all_localities_links_only_pairs_sharing_another_route(spark):
    visits = [("all", f"L{n:04}") for n in range(3000)] + [
        ("local", "L0007"),
        ("local", "L2000"),
    ]
    zones = network.delivery_zones(
        make_trips_df(
            spark,
            [
                {"route_id": route_id, "locality": locality}
                for route_id, locality in visits
            ],
        )
    )
    assert zones.count() == 3000
    assert rows(zones.filter("zone_size > 1")) == [
        ("L0007", "L0007", 2, 2),
        ("L2000", "L0007", 2, 2),
    ]
