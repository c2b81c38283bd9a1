"""Queries that compute layer tables and data quality reports directly from a data directory.

Queries that depend only on silver, here and in other packages, also accept a warehouse path.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.layers import gold, kpis, quality, silver, star
from doorstep.operators.columns import drop_columns
from doorstep.scratch import materialize
from doorstep.sheets import RETURNS, TRIPS, Sheet
from doorstep.sinks.warehouse import Warehouse
from doorstep.sources.tables import (
    RETURN_SHEET,
    TRIP_SHEET,
    TRIP_UPDATES,
    WORKBOOK_FILES,
    read_table,
    table_path,
)
from doorstep.sources.workbooks import scan_workbooks, workbook_checks


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook can be loaded and report missing or unexpected headers."""
    return workbook_checks(
        scan_workbooks(spark, table_path(data_dir, WORKBOOK_FILES), ())
    ).drop("cause")


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed trips with their delay and their on-time and undelivered flags."""
    return _silver(
        spark, data_dir, silver.SILVER_TABLES[TRIPS], TRIP_SHEET, silver.silver_trips
    )


def silver_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed return records with the days from trip to return."""
    return _silver(
        spark,
        data_dir,
        silver.SILVER_TABLES[RETURNS],
        RETURN_SHEET,
        silver.silver_returns,
    )


def _silver(
    spark: SparkSession,
    folder: str,
    name: str,
    raw: str,
    clean: Callable[..., DataFrame],
) -> DataFrame:
    """Read the silver table if ``folder`` is a warehouse that contains it; otherwise clean the raw table."""
    warehouse = Warehouse(spark, str(folder))
    return (
        drop_columns(warehouse.scan_table(name))
        if warehouse.has_table(name)
        else clean(read_table(spark, folder, raw))
    )


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips by sub-order and route, keeping the first row and its occurrence count."""
    return silver.deduplicate_trips(silver_trips(spark, data_dir))


def deduplicate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical returns, keeping the first row and its occurrence count."""
    return silver.deduplicate_returns(silver_returns(spark, data_dir))


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide KPIs as a single row."""
    return kpis.delivery_kpis(
        silver_trips(spark, data_dir), silver_returns(spark, data_dir)
    )


def merchant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time, failure, delay, volume and fleet usage KPIs per merchant."""
    return kpis.merchant_kpis(silver_trips(spark, data_dir))


def vehicle_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service KPIs per vehicle, with the merchants and regions it served."""
    return kpis.vehicle_kpis(silver_trips(spark, data_dir))


def return_reason_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, average days to return and share per return reason."""
    return kpis.return_reason_kpis(silver_returns(spark, data_dir))


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily calendar dimension covering the range of promised dates."""
    return star.calendar_dim(silver_trips(spark, data_dir))


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with one row per trip and the promised date as its date key."""
    return star.trip_fact(silver_trips(spark, data_dir))


def route_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route dimension with each route's hubs, regions and localities."""
    return star.route_dim(silver_trips(spark, data_dir))


def fact_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trip fact table to the calendar dimension."""
    fact = trip_fact(spark, data_dir)
    return star.fact_with_calendar(fact, star.calendar_dim(fact))


def fact_with_merchant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trip fact table to the merchant KPIs."""
    fact = trip_fact(spark, data_dir)
    return star.fact_with_merchant_kpis(fact, materialize(kpis.merchant_kpis(fact)))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, rates, volume and fleet size of the cleaned data, to check a load before writing it."""
    return quality.quality_summary(
        silver_trips(spark, data_dir), silver_returns(spark, data_dir)
    )


def volume_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose unparseable volume would fail a strict load."""
    return quality.volume_validation(read_table(spark, data_dir, TRIP_SHEET))


def date_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, parse failures and range of each date column."""
    raw_tables = {
        TRIPS: read_table(spark, data_dir, TRIP_SHEET),
        RETURNS: read_table(spark, data_dir, RETURN_SHEET),
    }
    return quality.date_null_profile(raw_tables)


def distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List normalized merchants with the number of raw spellings of each."""
    return quality.distinct_merchants(read_table(spark, data_dir, TRIP_SHEET))


def fold_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which region spellings match after removing accents and extra spaces."""
    return quality.fold_region_names(silver_trips(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver row counts against the aggregated gold tables, showing why rows were excluded."""
    trips = silver_trips(spark, data_dir)
    returns = silver_returns(spark, data_dir)
    return quality.layer_reconciliation(
        trips, returns, gold.gold_tables(trips, returns)
    )


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty rows and unparseable values per source file."""
    return quality.source_file_quality(read_table(spark, data_dir, TRIP_SHEET))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and duplicates of change events per hub."""
    return quality.feed_lateness(
        silver.silver_trips(read_table(spark, data_dir, TRIP_UPDATES))
    )
