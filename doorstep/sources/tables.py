"""Read the carrier's raw records from a data directory with one Parquet table per dataset."""

from pyspark.sql import DataFrame, SparkSession

TRIP_SHEET = "trip_sheet"
RETURN_SHEET = "return_sheet"
TRIP_UPDATES = "trip_updates"
WORKBOOK_FILES = "workbook_files"
CSV_EXTRACTS = "csv_extracts"
ADDRESS_POINTS = "address_points"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
