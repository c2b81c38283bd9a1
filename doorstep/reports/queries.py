"""Dashboard datasets computed directly from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.layers.queries import silver_returns, trip_fact
from doorstep.reports import panels


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall KPIs with the pending and undelivered counts."""
    return panels.kpi_cards(trip_fact(spark, data_dir), silver_returns(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per status."""
    return panels.status_breakdown(trip_fact(spark, data_dir))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recorded failure reasons by undelivered trip count."""
    return panels.failure_reasons(trip_fact(spark, data_dir))


def top_failure_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent failure reason among undelivered trips."""
    return panels.top_failure_reason(trip_fact(spark, data_dir))


def top_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent return reasons."""
    return panels.top_return_reasons(silver_returns(spark, data_dir))


def return_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of returns per reason, grouping missing reasons under a placeholder."""
    return panels.return_reason_mix(silver_returns(spark, data_dir))


def vehicle_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate, on-time rate and severity band per vehicle."""
    return panels.vehicle_failure_rates(trip_fact(spark, data_dir))


def merchant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, undelivered count and rate, and volume for each merchant."""
    return panels.merchant_comparison(trip_fact(spark, data_dir))


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's individual and cumulative share of trips."""
    return panels.merchant_concentration(trip_fact(spark, data_dir))


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of trips per region."""
    return panels.region_coverage(trip_fact(spark, data_dir))


def completed_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate of completed trips."""
    return panels.completed_on_time(trip_fact(spark, data_dir))


def trip_detail_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five trips, formatted for display."""
    return panels.trip_detail_sample(trip_fact(spark, data_dir))


def report_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants, regions and as-of date that the dashboard covers."""
    return panels.report_scope(trip_fact(spark, data_dir))
