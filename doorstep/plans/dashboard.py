"""Dashboard refresh job."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.layers.gold import TRIP_FACT
from doorstep.layers.silver import SILVER_TABLES
from doorstep.reports.panels import build_dashboard_datasets
from doorstep.scratch import scratch_scope
from doorstep.sheets import RETURNS
from doorstep.sinks.warehouse import Warehouse, count_table_rows


def refresh_dashboard(
    spark: SparkSession, warehouse: str, report_dir: str
) -> DataFrame:
    """Overwrite the dataset of every panel in ``report_dir``, and return their row counts.

    The files of the trip fact and returns tables are listed once, so all panels read the same snapshot.
    """
    fact, returns = (
        Warehouse(spark, warehouse)
        .scan_tables([TRIP_FACT, SILVER_TABLES[RETURNS]])
        .values()
    )
    with scratch_scope(spark):
        published_tables = Warehouse(spark, report_dir).publish_tables(
            build_dashboard_datasets(fact, returns)
        )
    return count_table_rows(spark, published_tables).withColumnRenamed(
        "table_name", "dataset"
    )
