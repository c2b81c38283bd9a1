"""The six tables that make up the gold layer."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from doorstep.layers import kpis, star
from doorstep.operators.columns import unpivot_metrics, add_layer_timestamp
from doorstep.scratch import materialize
from doorstep.session import run_concurrently

DELIVERY_KPIS = "gold_delivery_kpis"
MERCHANT_KPIS = "gold_merchant_kpis"
VEHICLE_KPIS = "gold_vehicle_kpis"
RETURN_REASON_KPIS = "gold_return_reason_kpis"
CALENDAR_DIM = "gold_calendar_dim"
TRIP_FACT = "gold_trip_fact"
# Published only on request.
ROUTE_DIM = "gold_route_dim"

SUMMARIES = (
    DELIVERY_KPIS,
    MERCHANT_KPIS,
    VEHICLE_KPIS,
    RETURN_REASON_KPIS,
    CALENDAR_DIM,
)

HEADLINES = (
    "on_time_pct",
    "undelivered_pct",
    "avg_delay_days",
    "return_rate_pct",
    "routes",
    "vehicles",
    "volume_m3",
)


def gold_tables(
    trips: DataFrame, returns: DataFrame, share_scans: bool = False
) -> dict[str, DataFrame]:
    """Build the gold tables, keyed by warehouse table name.

    Set ``share_scans`` when computing all of them. It first materializes the aggregates by route and vehicle
    (reused by the overall KPIs, vehicle KPIs and calendar dimension) and the aggregates by return reason.
    """
    route_metrics = None
    returns_input = returns
    calendar_input = trips
    if share_scans:
        aggs = kpis.aggregate_by_route_vehicle(trips), kpis.aggregate_by_return_reason(
            returns
        )
        route_metrics, returns_input = run_concurrently(
            trips.sparkSession, (partial(materialize, df) for df in aggs)
        )
        calendar_input = route_metrics.select(
            explode(array(kpis.EARLIEST, kpis.LATEST)).alias("promised_at")
        )
    return {
        DELIVERY_KPIS: kpis.delivery_kpis(
            route_metrics if share_scans else trips, returns_input
        ),
        MERCHANT_KPIS: kpis.merchant_kpis(trips),
        VEHICLE_KPIS: kpis.vehicle_kpis(trips, route_metrics),
        RETURN_REASON_KPIS: kpis.return_reason_kpis(returns_input),
        CALENDAR_DIM: star.calendar_dim(calendar_input),
        TRIP_FACT: star.trip_fact(trips),
    }


def with_run_timestamp(
    tables: Mapping[str, DataFrame], run_ts: datetime
) -> dict[str, DataFrame]:
    """Add the run timestamp to every table except the calendar dimension."""
    return {
        name: df if name == CALENDAR_DIM else add_layer_timestamp(df, "gold", run_ts)
        for name, df in tables.items()
    }


def headline_kpis(delivery_kpis: DataFrame) -> DataFrame:
    """Unpivot the seven headline measures of the overall KPI table into one row each."""
    return unpivot_metrics(delivery_kpis, HEADLINES)
