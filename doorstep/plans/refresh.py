"""Full refresh pipeline: workbooks to bronze, silver and gold tables and CSV exports.

Each step reads the previous step's output and overwrites its own tables, so steps can run independently and
are idempotent, even after an interruption. A job's tables become visible to readers atomically, once the job
succeeds. Each job returns a short summary computed from the stored tables.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from doorstep.functions.text import fold_accents
from doorstep.layers import gold, quality, silver, star
from doorstep.layers.bronze import BRONZE_TABLES, bronze_selection
from doorstep.layers.silver import DATE_COLUMNS, SILVER_TABLES
from doorstep.operators.columns import add_layer_timestamp, union_all
from doorstep.operators.grouping import value_counts
from doorstep.scratch import materialize, scratch_scope
from doorstep.sheets import RETURNS, TRIPS
from doorstep.sinks.csv_export import export_csv, read_export
from doorstep.sinks.warehouse import QUARANTINE, Warehouse, count_table_rows
from doorstep.sources.headers import OK, check_columns
from doorstep.sources.workbooks import scan_workbooks

REJECTED_WORKBOOKS = "rejected_workbooks"


def refresh_layers(
    spark: SparkSession,
    source: str,
    warehouse: str,
    export_dir: str,
    run_ts: datetime,
    *,
    strict: bool = False,
    deduplicate: bool = False,
    date_formats: Sequence[str] = (),
    fold_regions: bool = False,
    route_dim: bool = False,
) -> DataFrame:
    """Refresh bronze, silver and gold and return the warehouse table summary. Options are passed to the steps."""
    with Warehouse(spark, warehouse).load() as store:
        bronze = replace_bronze(store, source, run_ts)
        replace_silver(
            store, *bronze, run_ts, strict, deduplicate, date_formats, fold_regions
        )
        gold_tables = replace_gold(store, run_ts, route_dim)
    export_gold(spark, gold_tables, export_dir)
    return store.table_census()


def publish_star(
    spark: SparkSession,
    warehouse: str,
    export_dir: str,
    run_ts: datetime,
    *,
    deduplicate: bool = False,
    fold_regions: bool = False,
    route_dim: bool = False,
) -> DataFrame:
    """Rebuild silver and gold from stored bronze in one load and return the warehouse table summary.

    Options are passed to the silver and gold steps.
    """
    with Warehouse(spark, warehouse).load() as store:
        bronze = store.scan_tables(BRONZE_TABLES.values()).values()
        replace_silver(
            store, *bronze, run_ts, deduplicate=deduplicate, fold_regions=fold_regions
        )
        gold_tables = replace_gold(store, run_ts, route_dim)
    export_gold(spark, gold_tables, export_dir)
    return store.table_census()


def ingest_bronze(
    spark: SparkSession, source: str, warehouse: str, run_ts: datetime
) -> DataFrame:
    """Overwrite both bronze tables with the sheets of all valid workbooks in ``source``.

    Invalid workbooks are recorded with their rejection reason in ``_quarantine/rejected_workbooks``.
    Returns the row and file counts of each table.
    """
    bronze_dfs = replace_bronze(Warehouse(spark, warehouse), source, run_ts)
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            lit(sheet.label).alias("source_label"),
            count("*").alias("row_count"),
            count_distinct("file_id").alias("files"),
        )
        for table, (sheet, name) in zip(bronze_dfs, BRONZE_TABLES.items())
    )


def replace_bronze(store: Warehouse, source: str, run_ts: datetime) -> list[DataFrame]:
    """Parse and write the workbooks in one pass, and return the bronze trips and returns."""
    parsed_df = scan_workbooks(store.spark, source)
    selections = {
        name: bronze_selection(parsed_df, sheet, run_ts)
        for sheet, name in BRONZE_TABLES.items()
    }
    rejected = {
        QUARANTINE + REJECTED_WORKBOOKS: (col("verdict") != OK, check_columns())
    }
    stored = store.split_into_tables(parsed_df, selections | rejected)
    return [stored[name] for name in selections]


def refine_silver(
    spark: SparkSession,
    warehouse: str,
    run_ts: datetime,
    *,
    strict: bool = False,
    deduplicate: bool = False,
    date_formats: Sequence[str] = (),
    fold_regions: bool = False,
) -> DataFrame:
    """Rebuild both silver tables from stored bronze and return their data quality summary.

    ``strict`` fails on an unparseable volume before anything is overwritten. ``deduplicate`` removes
    duplicate rows, which changes the KPIs. ``date_formats`` are accepted in addition to ISO. ``fold_regions``
    normalizes region names that differ only in accents and whitespace. Null date profiles and the status and
    merchant distributions are written to ``_quality``.
    """
    store = Warehouse(spark, warehouse)
    raw_trips, raw_returns = store.scan_tables(BRONZE_TABLES.values()).values()
    return replace_silver(
        store,
        raw_trips,
        raw_returns,
        run_ts,
        strict,
        deduplicate,
        date_formats,
        fold_regions,
    )


def replace_silver(
    store: Warehouse,
    raw_trips: DataFrame,
    raw_returns: DataFrame,
    run_ts: datetime,
    strict: bool = False,
    deduplicate: bool = False,
    date_formats: Sequence[str] = (),
    fold_regions: bool = False,
) -> DataFrame:
    """Rebuild the silver tables from the given raw trips and returns. See ``refine_silver`` for the options."""
    silver.check_bronze({TRIPS: raw_trips, RETURNS: raw_returns})
    raw_trips, raw_returns = map(silver.with_small_file_ids, (raw_trips, raw_returns))
    if strict:
        quality.volume_validation(raw_trips, strict=True)

    trips = silver.silver_trips(raw_trips, date_formats)
    returns = silver.silver_returns(raw_returns, date_formats)
    if fold_regions:
        trips = trips.withColumn("region", fold_accents(col("region")))
    if deduplicate:
        trips = silver.deduplicate_trips(trips)
        returns = silver.deduplicate_returns(returns)
    cleaned = {SILVER_TABLES[TRIPS]: trips, SILVER_TABLES[RETURNS]: returns}
    with store.load() as load, scratch_scope(store.spark):
        stored = load.publish_tables(
            {
                name: add_layer_timestamp(df, "silver", run_ts)
                for name, df in cleaned.items()
            }
        )
        load.quality.publish_tables(_build_silver_reports(stored))
    return quality.quality_summary(*stored.values())


def _build_silver_reports(
    silver_tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Build the data quality reports, keyed by name. All three reuse one pre-aggregation of the trips."""
    trips_table = SILVER_TABLES[TRIPS]
    returns_table = SILVER_TABLES[RETURNS]
    counts = materialize(quality.trip_counts(silver_tables[trips_table]))
    null_dates = {
        trips_table: quality.null_profile(
            counts.filter("by_status"), DATE_COLUMNS[TRIPS], weight="rows"
        ),
        returns_table: quality.null_profile(
            silver_tables[returns_table], DATE_COLUMNS[RETURNS]
        ),
    }
    return {
        "null_dates": union_all(
            df.select(lit(name).alias("table_name"), "*")
            for name, df in null_dates.items()
        ),
        "status_distribution": value_counts(counts, "status", "trips", weight="rows"),
        "merchant_distribution": value_counts(
            counts, "merchant", "trips", weight="rows"
        ),
    }


def publish_gold(
    spark: SparkSession,
    warehouse: str,
    export_dir: str,
    run_ts: datetime,
    *,
    route_dim: bool = False,
) -> DataFrame:
    """Overwrite the six gold tables and their CSV exports, and return the row counts of both.

    ``route_dim`` adds the route dimension as a seventh table. Headline KPIs are written to ``_quality/headline_kpis``.
    """
    stored = replace_gold(Warehouse(spark, warehouse), run_ts, route_dim)
    export_gold(spark, stored, export_dir)
    exported = count_table_rows(
        spark,
        {name: exported_rows(df, export_dir, name) for name, df in stored.items()},
    )
    return count_table_rows(spark, stored).join(
        exported.withColumnRenamed("row_count", "exported_rows"), "table_name"
    )


def replace_gold(
    store: Warehouse, run_ts: datetime, route_dim: bool = False
) -> dict[str, DataFrame]:
    """Rebuild the gold tables from stored silver. The fact table is partitioned by day for partition pruning."""
    trips, returns = store.scan_tables(SILVER_TABLES.values()).values()
    with store.load() as load, scratch_scope(store.spark):
        tables = gold.gold_tables(trips, returns, share_scans=True)
        if route_dim:
            tables[gold.ROUTE_DIM] = star.route_dim(trips)
        stored = load.publish_tables(
            gold.with_run_timestamp(tables, run_ts),
            partition_by={gold.TRIP_FACT: "date_key"},
        )
        load.quality.replace_table(
            gold.headline_kpis(stored[gold.DELIVERY_KPIS]), "headline_kpis"
        )
        if not route_dim:
            load.unlist_table(gold.ROUTE_DIM)
    return stored


def export_gold(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str
) -> None:
    """Export gold tables to CSV without the ``row_id`` load-order index."""
    export_csv(
        spark, {name: df.drop("row_id") for name, df in tables.items()}, export_dir
    )


def exported_rows(table: DataFrame, export_dir: str, name: str) -> DataFrame:
    """Read back the CSV files that ``export_gold`` wrote for a table."""
    return read_export(
        table.sparkSession, export_dir, name, table.drop("row_id").schema
    )
