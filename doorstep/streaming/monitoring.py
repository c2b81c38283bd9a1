"""Streaming views over the trip update feed.

Late and duplicate messages are counted exactly once, so results do not depend on arrival order or
batch boundaries. Each micro-batch writes only the rows that it changes.
"""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    sequence,
    struct,
    when,
    window,
)

from doorstep.functions.measures import sum_or_zero
from doorstep.functions.numbers import percent, round_half_even, share_at_least
from doorstep.functions.outcomes import is_attempt, is_completed, is_failed
from doorstep.functions.times import elapsed_minutes, timestamp_literal
from doorstep.layers.silver import silver_trips
from doorstep.operators.columns import all_not_null
from doorstep.scratch import materialize
from doorstep.sinks.batches import DELETED, BatchLog, KeyedTable
from doorstep.streaming.feeds import (
    UPDATE_SCHEMA,
    deduplicate_messages,
    read_parquet_stream,
)
from doorstep.streaming.job import StreamJob

_MESSAGE_COLUMNS = ("update_id", "changed_at", "estado")


class SilverUpdates(StreamJob):
    """Append-only log of all messages, deduplicated and cleaned with the silver trip rules."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._log = BatchLog(spark, f"{output_dir}/silver_updates")

    def stream(self, landing_dir: str) -> DataFrame:
        return silver_trips(
            deduplicate_messages(
                read_parquet_stream(self.spark, landing_dir, UPDATE_SCHEMA)
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._log.read()


class HourlyKpis(StreamJob):
    """Count completed, failed and on-time visits per hub and hourly window. Late messages update earlier windows."""

    input_columns = (
        *_MESSAGE_COLUMNS,
        "ct",
        "volumen",
        "fechapactada",
        "fechaentregareal",
    )

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._hours = KeyedTable(
            spark, f"{output_dir}/hourly_kpis", ["hub", "hour_start"]
        )

    def stream(self, landing_dir: str) -> DataFrame:
        outcomes = _read_visit_outcomes(
            self.spark, landing_dir, "hub", "is_on_time", "volume_m3"
        )
        hourly_kpis = outcomes.groupBy(
            "hub", window("changed_at", "1 hour").alias("hour_start")
        ).agg(
            count_if(is_completed()).alias("completed"),
            count_if(is_failed()).alias("failed"),
            count_if(is_completed() & (col("is_on_time") == 1)).alias("on_time"),
            percent(count_if(is_failed()), count("*")).alias("failure_pct"),
            round_half_even(
                sum_or_zero(when(is_completed(), col("volume_m3"))), 4
            ).alias("delivered_m3"),
        )
        return hourly_kpis.withColumn("hour_start", col("hour_start.start"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


class FailureAlerts(StreamJob):
    """Alert when a vehicle reaches the failure thresholds in a one-hour window that slides every 15 minutes.

    An alert is deleted if later messages bring the failure rate below ``min_failure_rate``.
    """

    input_columns = (*_MESSAGE_COLUMNS, "patente")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        min_failed: int = 3,
        min_failure_rate: Fraction = Fraction(1, 2),
    ):
        super().__init__(spark, output_dir)
        self._alerts = KeyedTable(
            spark, f"{output_dir}/failure_alerts", ["vehicle", "period_start"]
        )
        self._min_failed = min_failed
        self._min_share = min_failure_rate

    def stream(self, landing_dir: str) -> DataFrame:
        # Failure counts never decrease, so a window below the minimum has no earlier alert to delete.
        return (
            _read_visit_outcomes(self.spark, landing_dir, "vehicle")
            .filter(all_not_null("vehicle"))
            .groupBy(
                "vehicle",
                window("changed_at", "60 minutes", "15 minutes").alias("period_start"),
            )
            .agg(count("*").alias("outcomes"), count_if(is_failed()).alias("failed"))
            .withColumn("period_start", col("period_start.start"))
            .filter(col("failed") >= self._min_failed)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_alert = share_at_least(col("failed"), col("outcomes"), self._min_share)
        self._alerts.upsert(batch_df.withColumn(DELETED, ~is_alert), batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()


class RouteProgress(StreamJob):
    """Track the number of completed, failed and remaining sub-orders per route.

    The stream keeps the latest status per route and sub-order, so duplicate messages have no effect.
    Each batch then re-aggregates only the affected routes.
    """

    input_columns = (*_MESSAGE_COLUMNS, "idruta", "suborden")

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._suborders = KeyedTable(
            spark, f"{output_dir}/route_suborders", ["route_id", "suborder_id"]
        )
        self._board = KeyedTable(spark, f"{output_dir}/route_progress", ["route_id"])

    def stream(self, landing_dir: str) -> DataFrame:
        keys = self._suborders.keys
        updates = silver_trips(
            read_parquet_stream(self.spark, landing_dir, UPDATE_SCHEMA)
        ).filter(all_not_null(*keys))
        latest = updates.groupBy(keys).agg(
            F.max(struct("changed_at", "update_id", "status")).alias("latest")
        )
        return latest.select(*keys, "latest.changed_at", "latest.status")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_routes = (
            self._suborders.upsert(batch_df, batch_id).select("route_id").distinct()
        )
        suborders = self._suborders.look_up(affected_routes, before=batch_id + 1)
        route_progress = suborders.groupBy("route_id").agg(
            count("*").alias("suborders"),
            count_if(is_completed()).alias("completed"),
            count_if(is_failed()).alias("failed"),
            (count("*") - count_if(is_attempt())).alias("remaining"),
            F.max("changed_at").alias("last_changed_at"),
        )
        self._board.upsert(route_progress, batch_id)

    def read(self) -> DataFrame:
        return self._board.read()


class VehicleShifts(StreamJob):
    """Sessionize each vehicle's visits into shifts, splitting on idle gaps longer than ``gap_minutes``.

    The stream aggregates visits per vehicle and period, a tumbling window of ``gap_minutes`` that cannot contain
    such a gap. A shift is stored once for each of its periods. Each batch recomputes only the changed periods and
    those of adjacent shifts, so a late visit can merge two shifts without reading the rest of the history.
    """

    input_columns = (*_MESSAGE_COLUMNS, "patente")

    def __init__(self, spark: SparkSession, output_dir: str, gap_minutes: int = 60):
        super().__init__(spark, output_dir)
        self._periods = KeyedTable(
            spark, f"{output_dir}/vehicle_periods", ["period", "vehicle"]
        )
        self._shifts = KeyedTable(
            spark, f"{output_dir}/vehicle_shifts", ["period", "vehicle"]
        )
        self._gap_minutes = gap_minutes

    def stream(self, landing_dir: str) -> DataFrame:
        epoch_minutes = elapsed_minutes(
            timestamp_literal(datetime(1970, 1, 1)), col("period.start")
        )
        return (
            _read_visit_outcomes(self.spark, landing_dir, "vehicle")
            .filter(all_not_null("vehicle"))
            .groupBy(
                "vehicle",
                window("changed_at", f"{self._gap_minutes} minutes").alias("period"),
            )
            .agg(
                F.min("changed_at").alias("first_visit"),
                F.max("changed_at").alias("last_visit"),
                count("*").alias("outcomes"),
                count_if(is_failed()).alias("failed"),
            )
            .withColumn("period", floor(epoch_minutes / self._gap_minutes))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        periods = self._periods.upsert(batch_df, batch_id)
        if self._shifts.changes.batch_ids(before=batch_id):
            periods = self._periods.look_up(
                self._with_adjoining_shifts(periods, batch_id), before=batch_id + 1
            )

        vehicle_window = Window.partitionBy("vehicle").orderBy("period")
        is_new_shift = (
            elapsed_minutes(lag("last_visit").over(vehicle_window), col("first_visit"))
            > self._gap_minutes
        )
        shift_window = Window.partitionBy("vehicle", "shift_no")
        shifts = periods.withColumn(
            "shift_no", count_if(is_new_shift).over(vehicle_window)
        ).select(
            "vehicle",
            "period",
            F.min("period").over(shift_window).alias("first_period"),
            F.max("period").over(shift_window).alias("last_period"),
            F.min("first_visit").over(shift_window).alias("shift_start"),
            F.max("last_visit").over(shift_window).alias("shift_end"),
            F.sum("outcomes").over(shift_window).alias("outcomes"),
            F.sum("failed").over(shift_window).alias("failed"),
        )
        self._shifts.upsert(shifts, batch_id)

    def read(self) -> DataFrame:
        unique_shifts = self._shifts.read().filter(col("period") == col("first_period"))
        return unique_shifts.drop("period", "first_period", "last_period")

    def _with_adjoining_shifts(
        self, changed_periods: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the keys of the changed periods and of all periods in overlapping or adjacent shifts."""

        def explode_periods(df: DataFrame, first: Column, last: Column) -> DataFrame:
            return df.select(explode(sequence(first, last)).alias("period"), "vehicle")

        lookup_keys = explode_periods(
            changed_periods, col("period") - 1, col("period") + 1
        ).distinct()
        shifts = self._shifts.look_up(lookup_keys, before=batch_id).select(
            "vehicle", "first_period", "last_period"
        )
        shift_periods = explode_periods(
            shifts.distinct(), col("first_period"), col("last_period")
        )
        return materialize(
            changed_periods.select("period", "vehicle").union(shift_periods).distinct()
        )


def _read_visit_outcomes(
    spark: SparkSession, landing_dir: str, *columns: str
) -> DataFrame:
    """Return a deduplicated stream of the messages that report a delivery attempt."""
    updates = silver_trips(
        read_parquet_stream(spark, landing_dir, UPDATE_SCHEMA)
    ).filter(is_attempt())
    return deduplicate_messages(
        updates.select("update_id", "changed_at", "status", *columns)
    )
