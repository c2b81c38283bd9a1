"""Backfills that run each incremental job over a whole data directory in batches, writing to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.incremental import history
from doorstep.incremental.current import CurrentTrips
from doorstep.incremental.deliveries import split_by_file, split_in_order
from doorstep.incremental.fact import IncrementalFact
from doorstep.incremental.merchants import KPI_INPUTS, MerchantKpis
from doorstep.layers.silver import silver_trips
from doorstep.scratch import new_scratch_path
from doorstep.sources.tables import TRIP_SHEET, TRIP_UPDATES, read_table


def incremental_fact_load(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Load the trip fact table incrementally by source file and return its daily totals."""
    fact = IncrementalFact(spark, new_scratch_path(spark, "fact"))
    for batch in split_by_file(
        read_table(spark, data_dir, TRIP_SHEET), "source_file", "row_id", runs
    ):
        fact.load(batch)
    return fact.daily_totals()


def upsert_trip_updates(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Upsert all updates in arrival order and return the current state of every sub-order."""
    trips = CurrentTrips(spark, new_scratch_path(spark, "current"))
    trips.start(silver_trips(read_table(spark, data_dir, TRIP_SHEET)))
    for batch_id, updates in enumerate(_update_batches(spark, data_dir, runs), start=1):
        trips.merge(updates, batch_id)
    return trips.read()


def incremental_merchant_kpis(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Compute merchant KPIs over the current sub-orders, updating them after each batch of changes."""
    scratch_dir = new_scratch_path(spark, "kpis")
    trips = CurrentTrips(spark, scratch_dir)
    kpis = MerchantKpis(spark, scratch_dir)
    trips.start(
        silver_trips(read_table(spark, data_dir, TRIP_SHEET)).select(
            "row_id", *KPI_INPUTS
        )
    )
    kpis.catch_up(trips)
    for batch_id, updates in enumerate(_update_batches(spark, data_dir, runs), start=1):
        trips.merge(updates.select("update_id", "changed_at", *KPI_INPUTS), batch_id)
        kpis.catch_up(trips)
    return kpis.read()


def trip_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-order's status and route history with validity intervals."""
    return history.trip_status_history(
        silver_trips(read_table(spark, data_dir, TRIP_UPDATES))
    )


def _update_batches(spark: SparkSession, data_dir: str, runs: int) -> list[DataFrame]:
    return split_in_order(
        silver_trips(read_table(spark, data_dir, TRIP_UPDATES)), "received_at", runs
    )
