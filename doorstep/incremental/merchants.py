"""The merchant KPI table, updated incrementally by adding changed rows and retracting the rows they replace."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, stack, when

from doorstep.functions.measures import sum_or_zero, trip_metric_columns
from doorstep.incremental.current import START, CurrentTrips
from doorstep.layers.kpis import merchant_measures
from doorstep.operators.columns import all_not_null, union_all
from doorstep.scratch import materialize, scratch_scope
from doorstep.sinks.batches import DELETED, KeyedTable

# Trip columns required to compute the KPIs.
KPI_INPUTS = (
    "suborder_id",
    "merchant",
    "status",
    "route_id",
    "vehicle",
    "volume_m3",
    "delay_days",
    "is_on_time",
    "is_undelivered",
)


class MerchantKpis:
    """Per-merchant aggregates over a ``CurrentTrips`` table.

    Distinct counts are not additive, so a usage table holds each merchant's reference count for every route
    and vehicle. A distinct count changes only when a reference count moves to or from zero.

    Volumes are summed as decimals so that retractions leave no rounding error. Volumes that overflow the decimal
    type are reference-counted in the usage table instead, and those still referenced are added at read time.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._tallies = KeyedTable(spark, f"{base_dir}/merchant_kpis", ["merchant"])
        self._usage = KeyedTable(
            spark, f"{base_dir}/merchant_usage", ["merchant", "kind", "value"]
        )

    def catch_up(self, trips: CurrentTrips) -> None:
        """Apply all unprocessed batches of ``trips`` to the KPIs, in order."""
        for batch_id in sorted(
            set(trips.batch_ids()) - set(self._tallies.changes.batch_ids())
        ):
            changes = (
                trips.changes(batch_id)
                .filter(all_not_null("merchant"))
                .select(*KPI_INPUTS, "sign")
            )
            with scratch_scope(changes.sparkSession):
                self._apply(
                    changes if batch_id == START else materialize(changes), batch_id
                )

    def read(self) -> DataFrame:
        """Return the same measures as the gold merchant KPI table."""
        usage = self._usage.read(
            before=self._tallies.changes.batch_ids()[-1] + 1
        ).filter(col("kind") == "outsized")
        overflow = usage.groupBy("merchant").agg(
            F.sum(col("value").cast("double") * col("rows")).alias("outsized")
        )
        volume = col("volume").cast("double") + coalesce("outsized", lit(0.0))
        return merchant_measures(
            self._tallies.read()
            .join(overflow, "merchant", "left")
            .withColumn("volume", volume)
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        metrics = trip_metric_columns() | {"volume": _exact_volume()}
        deltas = (
            when(col("sign") > 0, value).otherwise(-value).alias(name)
            for name, value in metrics.items()
        )

        distinct_delta = signum("rows").cast("int") - signum("rows_before").cast("int")
        counts = (
            when(col("kind") == kind, distinct_delta).alias(kind)
            for kind in ("routes", "vehicles")
        )
        parts = [
            changes.select("merchant", *deltas),
            self._update_usage(changes, batch_id).select("merchant", *counts),
        ]
        if batch_id != START:
            parts.append(
                self._tallies.look_up(
                    changes.select("merchant").distinct(), before=batch_id
                )
            )

        combined = union_all(parts)
        totals = combined.groupBy("merchant").agg(
            *(sum_or_zero(name).alias(name) for name in combined.columns[1:])
        )
        totals = totals.withColumns(
            {
                "volume": col("volume").cast("decimal(38, 12)"),
                DELETED: col("n_rows") == 0,
            }
        )
        self._tallies.upsert(totals, batch_id)

    def _update_usage(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the reference counts that changed, as ``rows`` (new) and ``rows_before`` (old)."""
        keys = self._usage.keys
        overflow = when(_exact_volume().isNull(), col("volume_m3").cast("string"))
        refs = stack(
            lit(3),
            lit("routes"),
            "route_id",
            lit("vehicles"),
            "vehicle",
            lit("outsized"),
            overflow,
        )
        deltas = (
            changes.select("merchant", "sign", refs.alias("kind", "value"))
            .filter(all_not_null("value"))
            .groupBy(keys)
            .agg(F.sum("sign").alias("net"))
            .filter(col("net") != 0)
        )
        if batch_id == START:
            deltas = deltas.withColumn("rows", lit(0).cast("bigint"))
        else:
            deltas = materialize(deltas)
            deltas = deltas.join(
                self._usage.look_up(deltas.select(keys), before=batch_id), keys, "left"
            )
        before = coalesce("rows", lit(0))
        after = before + col("net")
        usage = deltas.select(
            *keys,
            before.alias("rows_before"),
            after.alias("rows"),
            (after == 0).alias(DELETED),
        )
        return self._usage.upsert(usage, batch_id)


def _exact_volume() -> Column:
    return col("volume_m3").try_cast("decimal(18, 12)")
