"""Streaming ingestion of workbooks into the bronze, silver and gold layers."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from doorstep.functions.measures import sum_or_zero
from doorstep.incremental.gold import IncrementalGold
from doorstep.layers import gold
from doorstep.layers.bronze import BRONZE_TABLES, bronze_sheet
from doorstep.layers.silver import SILVER_TABLES, silver_returns, silver_trips
from doorstep.layers.star import trip_fact
from doorstep.operators.columns import drop_columns, add_layer_timestamp, union_all
from doorstep.plans.refresh import export_gold
from doorstep.scratch import materialize
from doorstep.session import run_concurrently
from doorstep.sheets import RETURNS, TRIPS
from doorstep.sinks.batches import BatchLog
from doorstep.sinks.warehouse import Warehouse
from doorstep.sources.files import is_archive, number_files, spread_files
from doorstep.sources.headers import OK
from doorstep.sources.workbooks import (
    WORKBOOK_PATTERN,
    decode_workbooks,
    workbook_checks,
)
from doorstep.streaming.feeds import (
    FILE_ARCHIVE_SCHEMA,
    read_binary_file_stream,
    read_parquet_stream,
)
from doorstep.streaming.job import StreamJob

CHECKS_TABLE = "workbook_checks"


class WorkbookIngest(StreamJob):
    """Appends each valid workbook exactly once to the bronze and silver tables, and records all validation results.

    The landing directory holds XLSX files, which are assigned a ``file_id`` on arrival. If its name ends in
    ``.parquet``, it holds file archives that already have a ``file_id``. The job's folder is a warehouse,
    so batch jobs and queries can read it like any other.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        table_names = [*BRONZE_TABLES.values(), *SILVER_TABLES.values(), CHECKS_TABLE]
        self._logs = {
            name: BatchLog(spark, f"{folder}/_batches/{name}") for name in table_names
        }
        self._warehouse = Warehouse(spark, folder)

    def stream(self, landing_dir: str) -> DataFrame:
        if is_archive(landing_dir):
            return read_parquet_stream(
                self.spark, landing_dir, FILE_ARCHIVE_SCHEMA
            ).dropDuplicates(["file_id"])
        return read_binary_file_stream(self.spark, landing_dir, WORKBOOK_PATTERN)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = (
            spread_files(batch_df)
            if "file_id" in batch_df.columns
            else number_files(batch_df, self._last_file_id(batch_id))
        )
        decoded_df = materialize(decode_workbooks(files_df))
        run_ts = datetime.now(UTC)
        tables = {}
        for sheet, to_silver in ((TRIPS, silver_trips), (RETURNS, silver_returns)):
            bronze_df = tables[BRONZE_TABLES[sheet]] = bronze_sheet(
                decoded_df, sheet, run_ts
            )
            tables[SILVER_TABLES[sheet]] = add_layer_timestamp(
                to_silver(bronze_df), "silver", run_ts
            )
        run_concurrently(
            self.spark,
            (
                partial(self._logs[name].append, df, batch_id)
                for name, df in tables.items()
            ),
        )
        # Written last, so that a file only has a validation result once all four tables are written.
        self._logs[CHECKS_TABLE].append(workbook_checks(decoded_df), batch_id)
        with self._warehouse.load() as txn:
            self._publish(txn, batch_id, run_ts)

    def table(self, name: str) -> DataFrame:
        """Read the completed batches of a bronze or silver table, or of ``workbook_checks``."""
        return self._logs[name].read(self._logs[CHECKS_TABLE].batch_ids())

    def rejected(self) -> DataFrame:
        """Return the workbooks that failed validation, with the rejection reason."""
        return self.table(CHECKS_TABLE).filter(col("verdict") != OK)

    def read(self) -> DataFrame:
        """Return each file's validation status and its trip and return counts in the silver layer."""
        trips_df = self.table(SILVER_TABLES[TRIPS]).select(
            "file_id", "is_on_time", "is_undelivered"
        )
        returns_df = self.table(SILVER_TABLES[RETURNS]).select(
            "file_id", lit(1).alias("back")
        )
        counts_df = (
            union_all([trips_df, returns_df])
            .groupBy("file_id")
            .agg(
                count("is_on_time").alias("trips"),
                sum_or_zero("is_on_time").alias("on_time"),
                sum_or_zero("is_undelivered").alias("undelivered"),
                count("back").alias("return_count"),
            )
        )
        return (
            self.table(CHECKS_TABLE)
            .select("file_id", "verdict")
            .join(counts_df, "file_id", "left")
            .fillna(0)
        )

    def _publish(self, txn: Warehouse, batch_id: int, run_ts: datetime) -> None:
        """Register the stored batches in the warehouse manifest to make them visible to readers."""
        for name, batch_log in self._logs.items():
            paths = [batch_log.folder(stored_id) for stored_id in batch_log.batch_ids()]
            (txn.quality if name == CHECKS_TABLE else txn).link_table(
                name, paths, batch_log.read([batch_id]).schema
            )

    def _last_file_id(self, batch_id: int) -> int:
        prior_batch_ids = self._logs[CHECKS_TABLE].batch_ids(before=batch_id)
        return (
            (
                self._logs[CHECKS_TABLE]
                .read(prior_batch_ids)
                .agg(F.max("file_id"))
                .first()[0]
                or 0
            )
            if prior_batch_ids
            else 0
        )


class WorkbooksToGold(WorkbookIngest):
    """Extends ``WorkbookIngest`` to refresh the six gold tables and their CSV exports after each micro-batch.

    Earlier trips are not reread. Each batch's facts are appended and exported to their own subfolder, and the
    summary tables are derived from running aggregates. Exports are written to ``export_dir``, which defaults to
    ``_exports`` in the job's folder.
    """

    def __init__(self, spark: SparkSession, folder: str, export_dir: str | None = None):
        super().__init__(spark, folder)
        self.export_dir = export_dir or f"{folder}/_exports"
        self._logs[gold.TRIP_FACT] = BatchLog(
            spark, f"{folder}/_batches/{gold.TRIP_FACT}"
        )
        self._running = IncrementalGold(spark, f"{folder}/_batches/running_gold")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        new_facts = {
            f"{gold.TRIP_FACT}/batch-{batch_id:08d}": self._logs[gold.TRIP_FACT].read(
                [batch_id]
            )
        }
        export_gold(
            self.spark,
            self._warehouse.scan_tables(gold.SUMMARIES) | new_facts,
            self.export_dir,
        )

    def read(self) -> DataFrame:
        """Return a single row with the stored overall KPIs and the row counts of the other five gold tables."""
        overall_df, *other_dfs = self._warehouse.scan_tables(
            [*gold.SUMMARIES, gold.TRIP_FACT]
        ).values()
        column_names = (
            "merchant_rows",
            "vehicle_rows",
            "reason_rows",
            "calendar_rows",
            "fact_rows",
        )
        row_counts = {
            name: df.agg(count("*")).scalar()
            for name, df in zip(column_names, other_dfs)
        }
        return drop_columns(overall_df).withColumns(row_counts)

    def _publish(self, txn: Warehouse, batch_id: int, run_ts: datetime) -> None:
        trips_df, returns_df = (
            self._logs[name].read([batch_id]) for name in SILVER_TABLES.values()
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._logs[gold.TRIP_FACT].append(
                    add_layer_timestamp(trip_fact(trips_df), "gold", run_ts), batch_id
                ),
                lambda: self._running.add(trips_df, returns_df, batch_id),
            ],
        )
        txn.publish_tables(gold.with_run_timestamp(self._running.tables(), run_ts))
        super()._publish(txn, batch_id, run_ts)
