"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from doorstep.cli import QUERIES
from tests.builders import at, make_message, write_data_folder
from tests.compare import rows


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return rows(
            QUERIES[name](spark, write_data_folder(tmp_path, **tables)), *columns
        )

    return run_query


def sheet(column_names: str, *records: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in records]


def test_route_lists_are_distinct_sorted_and_never_null(run):
    trips = sheet(
        "route_id hub region",
        ("r", "b", " Sur "),
        ("r", "B", "Sur"),
        ("r", "", "sur"),
        ("q",),
        (None, "x"),
    )
    assert run("route_dim", trips=trips) == [
        ("q", [], [], []),
        ("r", ["", "B", "b"], ["Sur", "sur"], []),
    ]


def test_calendar_join_adds_date_attributes_and_keeps_undated_facts(run):
    trips = sheet("promised_at", ("2027-01-02 23:00",), ("2027-01-02",), (None,))
    actual = run(
        "fact_with_calendar",
        "row_id",
        "year",
        "iso_week",
        "day_name",
        "is_weekend",
        trips=trips,
    )
    assert actual == [
        (1, 2027, 53, "Saturday", 1),
        (2, 2027, 53, "Saturday", 1),
        (3, None, None, None, None),
    ]


def test_merchant_kpi_join_matches_empty_keys_but_not_null_keys(run):
    trips = sheet(
        "merchant suborder_id status",
        ("a", "s1", "Terminado"),
        (" A", None),
        (" ", "s2"),
        (None, "s3"),
    )
    actual = run(
        "fact_with_merchant_kpis",
        "row_id",
        "merchant_trips",
        "merchant_undelivered_pct",
        trips=trips,
    )
    assert actual == [(1, 1, 50.0), (2, 1, 50.0), (3, 1, 100.0), (4, None, None)]


def test_quality_summary_rounds_rates_to_one_decimal(run):
    on_time_trip = ("r", "0.25", "v", "Terminado", "2026-03-02", "2026-03-02 23:59")
    trips = sheet(
        "route_id volume_m3 vehicle status promised_at delivered_at",
        on_time_trip,
        ("r", '"0.5"'),
        ("q", "0,5"),
    )
    assert run("quality_summary", trips=trips, returns=[{}]) == [
        (3, 33.3, 66.7, 0.75, 2, 1, 1)
    ]


def test_missing_date_counts_as_null_but_not_unparseable(run):
    trips = sheet(
        "promised_at",
        ("2026-03-02",),
        ("2026-03-01T08:00",),
        ("2026-02-30",),
        ("46012",),
        (" ",),
        (None,),
    )
    profile = {row[1]: row[2:] for row in run("date_null_profile", trips=trips)}
    assert profile["promised_at"] == (
        6,
        4,
        3,
        datetime(2026, 3, 1, 8),
        datetime(2026, 3, 2),
    )
    assert profile["trip_at"] == (0, 0, 0, None, None) and len(profile) == 6


def test_region_names_normalize_accents_and_whitespace_but_preserve_case(run):
    trips = sheet(
        "region", ("Ñu  Sur",), ("Ñu\xa0Sur",), (" Ñu  Sur",), ("ÑU SUR",), (None,)
    )
    assert run(
        "fold_region_names",
        "folded_region",
        "trips",
        "folded_trips",
        "spellings",
        trips=trips,
    ) == [
        ("NU SUR", 1, 1, 1),
        ("Nu Sur", 1, 3, 2),
        ("Nu Sur", 2, 3, 2),
    ]


def test_unparseable_cells_are_counted_per_source_file(run):
    dirty = ("a", "NaT", "24/12/2025", "1d", "sí")
    clean = ("b", "2026-03-02", None, "nan", "True")
    trips = sheet(
        "source_file promised_at delivered_at volume_m3 is_active", dirty, ("a",), clean
    )
    assert run("source_file_quality", trips=trips) == [
        ("a", 2, 1, 2, 1, 1),
        ("b", 1, 0, 0, 0, 0),
    ]


def test_feed_lateness_counts_duplicate_messages_once(run):
    arrival_times = [at("09:00"), at("09:01"), datetime(2026, 2, 3, 8, 1)]
    updates = [
        make_message(n, "08:00", hub="CT", received_at=timestamp)
        for n, timestamp in enumerate(arrival_times)
    ]
    assert run("feed_lateness", updates=updates + updates[2:] * 2) == [
        ("CT", 3, 2, 2, 1, 1441.0)
    ]


def test_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_routes(run):
    trips = sheet(
        "merchant region route_id",
        ("a", "Sur", "r"),
        ("a", "Norte", "r"),
        (None, "Sur", "q"),
    )
    cube = run(
        "kpi_cube",
        "grouping_level",
        "merchant",
        "region",
        "trips",
        "routes",
        trips=trips,
    )
    assert [cell for cell in cube if cell[0] in (3, 5, 7)] == [
        (3, None, None, 1, 1),
        (3, "A", None, 2, 1),
        (5, None, "Norte", 1, 1),
        (5, None, "Sur", 2, 2),
        (7, None, None, 3, 2),
    ]


def test_weekly_trend_handles_year_boundary_and_missing_weeks(run):
    trips = sheet(
        "hub promised_at",
        *(
            ("CT", day)
            for day in ("2025-12-29", "2026-01-04", "2026-01-05", "2026-01-19")
        ),
    )
    assert run(
        "weekly_service_trend",
        "week_start",
        "iso_week",
        "trips",
        "previous_trips",
        trips=trips,
    ) == [
        (date(2025, 12, 29), 1, 2, None),
        (date(2026, 1, 5), 2, 1, 2),
        (date(2026, 1, 19), 4, 1, None),
    ]


def test_rolling_window_is_trip_weighted_and_ends_on_last_calendar_date(run):
    first = ("a", "2026-03-01", "v", "Terminado")
    last = ("a", "2026-03-07", "v", "Pendiente")
    trips = sheet(
        "merchant promised_at vehicle status",
        first,
        first,
        first,
        last,
        (None, "2026-03-08"),
    )
    days = run(
        "rolling_merchant_service",
        "date_key",
        "trips",
        "trips_7d",
        "undelivered_pct_7d",
        trips=trips,
    )
    assert [day[1:] for day in days] == [
        (3, 3, 0.0),
        *[(0, 3, 0.0)] * 5,
        (1, 4, 25.0),
        (0, 1, 100.0),
    ]


def test_undated_attempt_sorts_last_and_any_completed_row_counts_as_success(run):
    trips = sheet(
        "merchant suborder_id route_id status route_started_at",
        ("a", "s1", "r1", "Terminado", None),
        ("b", "s1", "r2", "Pendiente", "2026-03-01"),
        ("a", "s2", "r1", "Pendiente", "2026-03-01"),
        ("a", "s2", "r1", "Terminado", "2026-03-01"),
        ("a", "s3", "r1", "Planificado", "2026-03-01"),
    )
    assert run("first_attempt_success", trips=trips) == [("A", 2, 1, 2, 50.0, 1.5, 2)]


def test_order_with_late_retry_is_in_full_but_not_on_time(run):
    trips = sheet(
        "parent_order_id suborder_id route_id status promised_at delivered_at",
        ("o1", "s1", "r1", "Terminado", "2026-03-01", "2026-03-01 10:00"),
        ("o1", "s2", "r1", "Pendiente", "2026-03-01", "2026-03-01 11:00"),
        ("o1", "s2", "r2", "Terminado", "2026-03-01", "2026-03-02 09:00"),
        ("o2", "s3"),
    )
    assert run("order_fulfilment", trips=trips) == [
        ("o1", 2, 2, 1, 2, True, False, datetime(2026, 3, 2, 9)),
        ("o2", 1, 0, 0, 0, False, False, None),
    ]


def test_error_percentiles_are_not_interpolated(run):
    visits = (
        ("Terminado", "2026-03-01 10:00", f"2026-03-01 {t}")
        for t in ("09:10", "09:55", "10:15", "10:30")
    )
    trips = sheet("status estimated_at delivered_at", *visits)
    assert run("arrival_estimate_accuracy", trips=trips) == [
        (None, None, 4, 25.0, -5.0, 50.0, 75.0)
    ]


def test_load_ratio_uses_mean_of_loaded_vehicles(run):
    loads = (
        ("CT", "2026-03-01", *load)
        for load in (("a", "1"), ("a", "2"), ("b", "1"), ("c", "0"), ("b", "-1"))
    )
    trips = sheet("hub route_started_at vehicle volume_m3", *loads)
    actual = run(
        "vehicle_daily_load",
        "vehicle",
        "trips",
        "hub_vehicles",
        "load_ratio",
        trips=trips,
    )
    assert actual == [("a", 2, 2, 1.5), ("b", 1, 2, 0.5)]


def test_tied_failure_reasons_are_ranked_by_name(run):
    reasons = [
        ("n", "lluvia"),
        ("n", " AUSENTE"),
        ("s", "ausente"),
        ("s", "Ausente"),
        ("s", " "),
        (None, "lluvia"),
    ]
    assert run(
        "hub_failure_pareto",
        trips=sheet("hub failure_reason status", *reasons, ("s", "x", "Terminado")),
    ) == [
        ("n", "Ausente", 1, 1, 50.0, 50.0, 75.0),
        ("n", "Lluvia", 1, 2, 50.0, 100.0, 25.0),
        ("s", "Ausente", 2, 1, 100.0, 100.0, 75.0),
    ]


def test_repeat_failures_count_distinct_routes_per_normalized_address(run):
    trips = sheet(
        "locality address route_id status failure_reason route_started_at",
        *[("Ñu", "Calle 1", "r1", "Pendiente", "lluvia", "2026-03-01")] * 3,
        ("NU", " calle  1", "r2", "Pendiente", "ausente", "2026-03-02"),
        ("nu", "CALLE 1", "r3", "Pendiente"),
        ("Ñu", "Calle 1", "r4", "Terminado", None, "2026-03-09"),
        *[("Ñu", "Calle 2", "r1", "Pendiente")] * 3,
    )
    assert run("repeat_failure_addresses", trips=trips) == [
        ("nu", "calle 1", 4, 3, datetime(2026, 3, 2), "Ausente")
    ]


def test_return_rate_joins_on_normalized_plate_and_is_null_without_trips(run):
    returns = sheet(
        "vehicle trip_at returned_at",
        ("ab12 ", "2026-03-01", "2026-03-04"),
        ("AB12",),
        ("zz",),
        (" ",),
    )
    actual = run(
        "vehicle_return_rates", trips=sheet("vehicle", ("Ab12",)), returns=returns
    )
    assert actual == [("AB12", 1, 1, 2, 200.0, 3.0), ("ZZ", 0, 0, 1, None, None)]


def test_cohort_windows_are_inclusive_and_ignore_returns_before_dispatch(run):
    dispatched = [("a", f"p{n}", "2026-03-01 20:00") for n in range(4)]
    trips = sheet(
        "merchant package_id route_started_at", *dispatched, ("b", "p0", "2026-03-05")
    )
    returned = [
        ("p0", "2026-03-08 23:00"),
        ("p0", "2026-03-09"),
        ("p1", "2026-03-31"),
        ("p2", "2026-02-28"),
    ]
    actual = run(
        "merchant_return_cohorts",
        trips=trips,
        returns=sheet("label_id returned_at", *returned),
    )
    assert actual == [("A", date(2026, 2, 23), 4, 1, 1, 2, 50.0)]


def test_containers_are_linked_transitively_by_non_null_orders(run):
    loads = [
        ("c3", "o1"),
        ("c2", "o1", "Pendiente"),
        ("c2", "o2"),
        ("c1", "o2"),
        ("c1", None),
        ("c4", None),
    ]
    actual = run(
        "linked_consignments",
        trips=sheet("container_id parent_order_id status", *loads),
    )
    assert actual == [
        *((f"c{n}", "c1", 3, 2, 1) for n in (1, 2, 3)),
        ("c4", "c4", 1, 0, 0),
    ]


def test_retry_is_attributed_to_previous_failure_reason(run):
    trips = sheet(
        "suborder_id route_id route_started_at status failure_reason",
        ("s1", "r1", "2026-03-01", "Pendiente", "ausente"),
        ("s1", "r2", "2026-03-02", "Pendiente", "AUSENTE"),
        ("s1", "r3", "2026-03-04", "Terminado"),
        ("s2", "r1", "2026-03-01", "Pendiente"),
    )
    assert run("retry_outcomes", trips=trips) == [
        (None, 1, 0, 0, None, None),
        ("Ausente", 2, 2, 1, 50.0, 36.0),
    ]


def test_dominant_merchant_lowers_effective_merchant_count(run):
    trips = sheet(
        "hub promised_at merchant",
        *(("CT", "2026-03-31", name) for name in ("z", "z", "z", "a", None)),
    )
    assert run("hub_merchant_dependence", trips=trips) == [
        ("CT", "2026-03", 4, 2, "Z", 75.0, 1.6)
    ]


def test_detour_equals_distance_saved_by_skipping_failed_stop(run):
    coordinates = {"a": (0, 0), "b": (100, 0), "c": (50, 400), "d": (100, 30)}
    points = [
        ("ÑU", "a", None, 9),
        *(("nu", name, *point) for name, point in coordinates.items()),
        ("nu", "A", 7, 7),
    ]
    trips = sheet(
        "route_id locality address route_position status delivered_at",
        ("r", "Ñu", "A ", "1", "Terminado", "2026-03-01 09:00"),
        ("r", "Ñu", "b", "02", "Pendiente", "2026-03-01 11:00"),
        ("r", "Ñu", "d", "2", "Terminado"),
        ("r", "Ñu", "c", "3", "Pendiente", "2026-03-01 10:00"),
        ("r", "Ñu", "d", "4", "Planificado", "2026-03-01 12:00"),
        ("r", "Ñu", "d", "s/n", "Terminado", "2026-03-01 13:00"),
        ("r", "Ñu", "unknown", "5", "Terminado", "2026-03-01 14:00"),
    )
    assert run("failed_visit_mileage", trips=trips, points=points) == [
        ("r", 4, 3, 1, 970, 900, 800)
    ]


def test_return_ageing_uses_latest_record_and_excludes_closed_returns(run):
    returns = sheet(
        "label_id returned_at return_status",
        (None, "2026-03-31 01:00"),
        ("reopened", "2026-02-01", "Dado De Baja"),
        ("reopened", "2026-02-28 23:00"),
        ("a week old", "2026-03-24"),
        ("a week old", None, "Dado De Baja"),
        ("closed", "2026-03-01"),
        ("closed", "2026-03-01", " devuelto a VENDEDOR"),
        ("undated",),
    )
    assert run("open_return_ageing", returns=returns) == [
        (None, None, 3, 1, 1, 1, 19.0, 31)
    ]
