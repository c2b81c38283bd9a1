"""Gold summary tables, updated incrementally from appended silver rows without rescanning earlier ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from doorstep.functions.measures import (
    ADDITIVE_METRICS,
    concat_in_order,
    sum_or_zero,
    aggregate_trip_metrics,
)
from doorstep.functions.numbers import round_half_even
from doorstep.layers import gold, kpis, star
from doorstep.operators.columns import all_not_null, union_all
from doorstep.scratch import materialize
from doorstep.session import run_concurrently
from doorstep.sinks.batches import KeyedTable

_NETWORK = "network"
# Distinct-count metrics per scope. Each value is counted once across all batches.
_DISTINCT = {
    _NETWORK: {"routes": "route_id", "vehicles": "vehicle"},
    "merchant": {"routes": "route_id", "vehicles": "vehicle"},
    "vehicle": {"routes": "route_id"},
}
_SUM_COLUMNS = (
    *ADDITIVE_METRICS,
    "routes",
    "vehicles",
    "return_count",
    "n_return_days",
    "return_days",
)


class IncrementalGold:
    """Running aggregates for the network and for each merchant, vehicle and return reason, updated per batch.

    One state table tracks the first batch in which each route and vehicle appeared in a scope, so only new ones are
    counted. Another tracks the first row in which a vehicle served each merchant and region, even if it arrives late.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._totals = KeyedTable(spark, f"{base_dir}/totals", ["name", "scope"])
        self._counted = KeyedTable(
            spark, f"{base_dir}/counted", ["value", "kind", "scope", "name"]
        )
        self._served = KeyedTable(
            spark, f"{base_dir}/served", ["vehicle", "kind", "value"]
        )

    def add(self, trips: DataFrame, returns: DataFrame, batch_id: int) -> None:
        """Add a batch of silver rows to the aggregates. Idempotent per batch."""
        date_bounds = [
            F.min("promised_at").alias("earliest"),
            F.max("promised_at").alias("latest"),
        ]
        grouped = trips.groupBy("merchant", "vehicle", "route_id", "region")
        metrics = materialize(
            grouped.agg(
                *aggregate_trip_metrics(),
                F.min("row_id").alias("first_seen"),
                *date_bounds,
            )
        )
        served = metrics.unpivot(
            ["vehicle", "first_seen"], ["merchant", "region"], "kind", "value"
        )
        served = served.filter(all_not_null("vehicle"))
        run_concurrently(
            self._spark,
            [
                lambda: self._add_totals(
                    metrics.withColumn(_NETWORK, lit("")), returns, batch_id
                ),
                lambda: self._served.accumulate(
                    served, [F.min("first_seen").alias("first_seen")], batch_id
                ),
            ],
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return every gold table except the fact table, matching a full refresh over all rows added so far."""
        totals = materialize(self._totals.read())

        def get_totals(scope: str) -> DataFrame:
            return totals.filter(col("scope") == scope).withColumnRenamed("name", scope)

        def concat_values(kind: str) -> Column:
            return concat_in_order(
                when(col("kind") == kind, col("value")), col("first_seen")
            ).alias(f"{kind}s")

        vehicle_lists = (
            self._served.read()
            .groupBy("vehicle")
            .agg(concat_values("merchant"), concat_values("region"))
        )
        avg_days = round_half_even(try_divide("return_days", "n_return_days"), 1).alias(
            "avg_days_to_return"
        )
        date_bounds = explode(array("earliest", "latest")).alias("promised_at")
        return {
            gold.DELIVERY_KPIS: get_totals(_NETWORK)
            .agg(*_merge_aggregates())
            .select(kpis.delivery_measures()),
            gold.MERCHANT_KPIS: kpis.merchant_measures(get_totals("merchant")),
            gold.VEHICLE_KPIS: kpis.vehicle_measures(
                get_totals("vehicle").join(vehicle_lists, "vehicle")
            ),
            gold.RETURN_REASON_KPIS: kpis.with_reason_shares(
                get_totals("reason").select("reason", "return_count", avg_days)
            ),
            gold.CALENDAR_DIM: star.calendar_dim(
                get_totals(_NETWORK).select(date_bounds)
            ),
        }

    def _add_totals(
        self, metrics: DataFrame, returns: DataFrame, batch_id: int
    ) -> None:
        scopes = array(
            *(
                struct(lit(scope).alias("scope"), col(scope).alias("name"))
                for scope in _DISTINCT
            )
        )
        network_keys = [lit(_NETWORK).alias("scope"), lit("").alias("name")]
        network_returns = returns.agg(*network_keys, count("*").alias("return_count"))
        returns_by_reason = returns.groupBy(
            lit("reason").alias("scope"), col("reason").alias("name")
        ).agg(
            count("label_id").alias("return_count"),
            count("days_to_return").alias("n_return_days"),
            F.sum("days_to_return").alias("return_days"),
        )
        scoped_metrics = metrics.select(
            inline(scopes), *ADDITIVE_METRICS, "earliest", "latest"
        )
        partials = union_all(
            [
                scoped_metrics,
                self._newly_counted(metrics, batch_id),
                network_returns,
                returns_by_reason,
            ]
        )
        deltas = materialize(
            partials.filter(all_not_null("name"))
            .groupBy(self._totals.keys)
            .agg(*_merge_aggregates())
        )
        self._totals.accumulate(deltas, _merge_aggregates(), batch_id)

    def _newly_counted(self, metrics: DataFrame, batch_id: int) -> DataFrame:
        """Record distinct values and return a row with 1 in ``routes`` or ``vehicles`` for each one new to a scope."""
        stack_args = [
            expr
            for scope, kinds in _DISTINCT.items()
            for kind, column in kinds.items()
            for expr in (col(column), lit(kind), lit(scope), col(scope))
        ]
        seen = metrics.select(
            stack(lit(len(stack_args) // 4), *stack_args).alias(*self._counted.keys)
        )
        seen = seen.filter(all_not_null("value", "name")).withColumn(
            "since", lit(batch_id).cast("bigint")
        )
        stored = self._counted.accumulate(
            seen, [F.min("since").alias("since")], batch_id
        )
        counts = (
            (col("kind") == kind).cast("bigint").alias(kind)
            for kind in ("routes", "vehicles")
        )
        return stored.filter(col("since") == batch_id).select("scope", "name", *counts)


def _merge_aggregates() -> list[Column]:
    date_bounds = [F.min("earliest").alias("earliest"), F.max("latest").alias("latest")]
    return [*(sum_or_zero(name).alias(name) for name in _SUM_COLUMNS), *date_bounds]
