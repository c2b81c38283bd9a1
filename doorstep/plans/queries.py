"""Trial runs of the batch jobs: each reads from a data directory and writes to a scratch warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.layers import gold, star
from doorstep.layers.queries import (
    delivery_kpis,
    silver_returns,
    silver_trips,
    trip_fact,
)
from doorstep.layers.silver import SILVER_TABLES
from doorstep.plans import dashboard, refresh
from doorstep.plans.dispatch import validate_dispatch
from doorstep.scratch import materialize, new_scratch_path
from doorstep.sheets import RETURNS, TRIPS, Sheet
from doorstep.sinks.warehouse import Warehouse
from doorstep.sources.tables import (
    CSV_EXTRACTS,
    RETURN_SHEET,
    TRIP_SHEET,
    WORKBOOK_FILES,
    read_table,
    table_path,
)


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten tables and six exports from the workbooks, and return the warehouse's row counts."""
    source_path = table_path(data_dir, WORKBOOK_FILES)
    export_dir = new_scratch_path(spark, "exports")
    return refresh.refresh_layers(
        spark, source_path, _warehouse(spark).root, export_dir, datetime.now(UTC)
    )


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks into the two bronze tables, and return their row and file counts."""
    source_path = table_path(data_dir, WORKBOOK_FILES)
    return refresh.ingest_bronze(
        spark, source_path, _warehouse(spark).root, datetime.now(UTC)
    )


def refine_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two silver tables from raw trips and returns, and return their data quality summary."""
    bronze_tables = read_table(spark, data_dir, TRIP_SHEET), read_table(
        spark, data_dir, RETURN_SHEET
    )
    return refresh.replace_silver(_warehouse(spark), *bronze_tables, datetime.now(UTC))


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish six gold tables and their exports from stored silver tables, and return the row counts of both."""
    warehouse = _warehouse(spark)
    warehouse.publish_tables(
        {
            SILVER_TABLES[TRIPS]: silver_trips(spark, data_dir),
            SILVER_TABLES[RETURNS]: silver_returns(spark, data_dir),
        }
    )
    return refresh.publish_gold(
        spark, warehouse.root, new_scratch_path(spark, "exports"), datetime.now(UTC)
    )


def export_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold tables to CSV, and return the trip fact table read back from its export."""
    tables = gold.gold_tables(
        materialize(trip_fact(spark, data_dir)), silver_returns(spark, data_dir)
    )
    export_dir = new_scratch_path(spark, "exports")
    refresh.export_gold(spark, tables, export_dir)
    return refresh.exported_rows(tables[gold.TRIP_FACT], export_dir, gold.TRIP_FACT)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overall KPI table, and return the seven headline measures read back from it."""
    stored_kpis = _warehouse(spark).replace_table(
        delivery_kpis(spark, data_dir), gold.DELIVERY_KPIS
    )
    return gold.headline_kpis(stored_kpis)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve dashboard datasets from the stored fact and returns tables, and return their row counts."""
    warehouse = _warehouse(spark)
    warehouse.publish_tables(
        {
            gold.TRIP_FACT: trip_fact(spark, data_dir),
            SILVER_TABLES[RETURNS]: silver_returns(spark, data_dir),
        }
    )
    return dashboard.refresh_dashboard(
        spark, warehouse.root, new_scratch_path(spark, "reports")
    )


def pre_dispatch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition trips into passed and held, and return the held trips with their issues."""
    return validate_dispatch(
        spark, silver_trips(spark, data_dir), new_scratch_path(spark, "dispatch")
    )


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
