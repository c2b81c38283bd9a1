"""Backfills that replay a data directory through each streaming job in several runs, writing to a scratch path."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.scratch import new_scratch_path
from doorstep.sources.tables import (
    RETURN_SHEET,
    TRIP_SHEET,
    TRIP_UPDATES,
    WORKBOOK_FILES,
    read_table,
)
from doorstep.streaming.ingest import WorkbookIngest, WorkbooksToGold
from doorstep.streaming.job import StreamJob, replay
from doorstep.streaming.matching import ReturnMatches
from doorstep.streaming.monitoring import (
    FailureAlerts,
    HourlyKpis,
    RouteProgress,
    SilverUpdates,
    VehicleShifts,
)


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks in arrival order and report each one's validation result and stored rows."""
    job = WorkbookIngest(spark, new_scratch_path(spark, "stream"))
    return replay(job, [read_table(spark, data_dir, WORKBOOK_FILES)], "arrived_at")


def stream_workbooks_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gold layer as workbooks arrive, then return the overall KPIs and the size of each gold table."""
    job = WorkbooksToGold(spark, new_scratch_path(spark, "stream"))
    return replay(job, [read_table(spark, data_dir, WORKBOOK_FILES)], "arrived_at")


def stream_silver_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated log of trip updates."""
    return _replay_updates(spark, data_dir, SilverUpdates)


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, failed and on-time visits per hub and hour."""
    return _replay_updates(spark, data_dir, HourlyKpis)


def stream_route_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, failed and remaining sub-orders per route."""
    return _replay_updates(spark, data_dir, RouteProgress)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding one-hour windows in which a vehicle reached the failure count and rate thresholds."""
    return _replay_updates(spark, data_dir, FailureAlerts)


def stream_vehicle_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's visits into shifts separated by idle gaps."""
    return _replay_updates(spark, data_dir, VehicleShifts)


def stream_return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join returns to recent trips for the same package."""
    sheets = [
        read_table(spark, data_dir, TRIP_SHEET),
        read_table(spark, data_dir, RETURN_SHEET),
    ]
    return replay(
        ReturnMatches(spark, new_scratch_path(spark, "stream")), sheets, "row_id"
    )


def _replay_updates(
    spark: SparkSession, data_dir: str, job: type[StreamJob]
) -> DataFrame:
    updates = read_table(spark, data_dir, TRIP_UPDATES)
    return replay(
        job(spark, new_scratch_path(spark, "stream")), [updates], "received_at"
    )
