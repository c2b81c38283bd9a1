"""Test streaming jobs with restarts, duplicates, late messages and mid-batch failures."""

import pytest

from doorstep.sheets import RETURNS, TRIPS
from doorstep.streaming.ingest import WorkbookIngest
from doorstep.streaming.matching import ReturnMatches
from doorstep.streaming.monitoring import (
    FailureAlerts,
    HourlyKpis,
    RouteProgress,
    SilverUpdates,
    VehicleShifts,
)
from tests.builders import (
    at,
    make_file_table,
    write_landing_file,
    make_message,
    make_sheet_table,
    make_update_table,
    workbook,
)
from tests.compare import rows
from tests.faults import stopping_before

COMPLETED_VISIT = {"status": "Terminado", "vehicle": "v", "hub": "CT"}
FAILED_VISIT = {**COMPLETED_VISIT, "status": " pendiente"}


@pytest.fixture
def run(spark, tmp_path):
    """Simulate a restart by running a new job instance in the same directory until all input is processed."""

    def run_job(job_cls, *landing_dirs):
        job = job_cls(spark, str(tmp_path / "job"))
        job.start(*landing_dirs, state_partitions=2).awaitTermination()
        return job

    return run_job


@pytest.fixture
def deliver(run, tmp_path):
    return lambda job_cls, *messages: run(
        job_cls, write_landing_file(make_update_table(messages), tmp_path / "landing")
    ).read()


def test_silver_updates_deduplicates_messages(deliver):
    first = make_message(1, "08:00", **COMPLETED_VISIT)
    second = make_message(2, "08:00", **COMPLETED_VISIT)
    deliver(SilverUpdates, first, first)
    with stopping_before("silver_updates"):
        deliver(SilverUpdates, second, first)
    updates = deliver(SilverUpdates, make_message(3, "07:00", **FAILED_VISIT), second)
    assert rows(updates, "update_id", "status") == [
        (1, "Terminado"),
        (2, "Terminado"),
        (3, "Pendiente"),
    ]


def test_replaying_uncheckpointed_batch_is_idempotent(deliver, monkeypatch):
    original_store = HourlyKpis.store

    def store_then_fail(*args):
        original_store(*args)
        raise OSError("simulated stop")

    first = make_message(1, "08:00", **COMPLETED_VISIT)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(HourlyKpis, "store", store_then_fail)
        deliver(HourlyKpis, first)
    assert rows(
        deliver(HourlyKpis, first, make_message(2, "08:30", **COMPLETED_VISIT)),
        "completed",
    ) == [(2,)]


def test_late_message_updates_hourly_window(deliver):
    kpis = deliver(
        HourlyKpis,
        make_message(1, "08:59:59", **COMPLETED_VISIT, volume_m3="0.5"),
        make_message(2, "23:00", **FAILED_VISIT),
    )
    assert rows(kpis) == [
        ("CT", at("08:00"), 1, 0, 0, 0.0, 0.5),
        ("CT", at("23:00"), 0, 1, 0, 100.0, 0.0),
    ]
    kpis = deliver(
        HourlyKpis,
        make_message(3, "08:00", **FAILED_VISIT, volume_m3="9"),
        make_message(4, "08:00", status="Anulado"),
    )
    assert rows(kpis) == [
        ("CT", at("08:00"), 1, 1, 0, 50.0, 0.5),
        ("CT", at("23:00"), 0, 1, 0, 100.0, 0.0),
    ]


def test_alert_is_retracted_and_raised_again(deliver):
    failures = [
        make_message(n, event_time, **FAILED_VISIT)
        for n, event_time in enumerate(["08:00", "08:10", "08:59"])
    ]
    assert rows(deliver(FailureAlerts, *failures)) == [("v", at("08:00"), 3, 3)]
    assert (
        rows(
            deliver(
                FailureAlerts,
                *(make_message(n, "08:30", **COMPLETED_VISIT) for n in range(10, 14))
            )
        )
        == []
    )
    assert rows(deliver(FailureAlerts, make_message(20, "08:45", **FAILED_VISIT))) == [
        ("v", at("08:00"), 8, 4)
    ]


def test_reassigned_suborder_keeps_latest_status_on_previous_route(deliver):
    deliver(
        RouteProgress,
        make_message(2, "09:00", **FAILED_VISIT, suborder_id="s1", route_id="r1"),
    )
    with stopping_before("route_progress"):
        deliver(
            RouteProgress, make_message(3, "12:00", suborder_id="s1", route_id="r2")
        )
    progress = deliver(
        RouteProgress,
        make_message(9, "08:00", **COMPLETED_VISIT, suborder_id="s1", route_id="r1"),
    )
    assert rows(progress) == [
        ("r1", 1, 0, 1, 0, at("09:00")),
        ("r2", 1, 0, 0, 1, at("12:00")),
    ]


def test_late_arriving_visit_merges_two_shifts(deliver):
    event_times = ["08:10", "09:10", "10:10:01", "15:00"]
    shifts = deliver(
        VehicleShifts,
        *(
            make_message(n, event_time, **COMPLETED_VISIT)
            for n, event_time in enumerate(event_times)
        )
    )
    assert rows(shifts, "shift_start", "outcomes") == [
        (at("08:10"), 2),
        (at("10:10:01"), 1),
        (at("15:00"), 1),
    ]
    with stopping_before("vehicle_shifts"):
        deliver(VehicleShifts, make_message(8, "09:40", **FAILED_VISIT))
    shifts = deliver(VehicleShifts, make_message(9, "07:30", **COMPLETED_VISIT))
    assert rows(shifts) == [
        ("v", at("07:30"), at("10:10:01"), 5, 1),
        ("v", at("15:00"), at("15:00"), 1, 0),
    ]


def test_returns_match_trips_regardless_of_arrival_order(run, tmp_path):
    def process_batch(trips, returns):
        trips = [
            {"row_id": n, "package_id": "p", "route_started_at": day}
            for n, day in trips.items()
        ]
        returns = [
            {"row_id": n, "label_id": "p", "returned_at": day}
            for n, day in returns.items()
        ]
        landing_dirs = write_landing_file(
            make_sheet_table(trips, TRIPS), tmp_path / "t"
        ), write_landing_file(make_sheet_table(returns, RETURNS), tmp_path / "r")
        return rows(
            run(ReturnMatches, *landing_dirs).read(),
            "return_row_id",
            "trip_row_id",
            "days_between",
        )

    assert process_batch({}, {1: "2026-01-31 01:00"}) == []
    with stopping_before("return_matches"):
        process_batch({1: "2026-01-01 09:00", 2: "2025-12-31", 3: None}, {})
    assert process_batch({4: "2026-01-31 23:00"}, {2: "2025-12-31"}) == [
        (1, 1, 30),
        (1, 4, 0),
        (2, 2, 0),
    ]


def test_ingest_skips_already_archived_workbook(run, tmp_path):
    content = workbook([{"status": "terminado"}])
    run(
        WorkbookIngest,
        write_landing_file(make_file_table([content]), tmp_path / "in.parquet"),
    )
    job = run(
        WorkbookIngest,
        write_landing_file(
            make_file_table([content, content]), tmp_path / "in.parquet"
        ),
    )
    assert rows(job.read(), "file_id", "trips") == [(1, 1), (2, 1)]


def test_job_with_trigger_interval_stays_active_and_preserves_session_config(
    spark, tmp_path
):
    original_settings = spark.conf.getAll
    job = HourlyKpis(spark, str(tmp_path / "job"))
    landing_dir = write_landing_file(
        make_update_table([make_message(1, "08:00", **COMPLETED_VISIT)]),
        tmp_path / "landing",
    )
    query = job.start(landing_dir, every="100 milliseconds", state_partitions=1)
    try:
        query.processAllAvailable()
        assert query.isActive and rows(job.read(), "completed") == [(1,)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_settings
