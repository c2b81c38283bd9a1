"""Gold layer: KPI tables computed from silver trips or the trip fact table.

A job that builds several KPI tables can materialize their shared aggregates. The overall KPIs accept the output of
``aggregate_by_route_vehicle`` in place of trips, and the output of ``aggregate_by_return_reason`` can replace returns.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, grouping, lit

from doorstep.functions import measures
from doorstep.functions.numbers import percent, round_half_even
from doorstep.operators.columns import all_not_null, union_all
from doorstep.operators.grouping import (
    aggregate_by_key,
    add_percent_of_total,
    sort_by_metric,
)

# These columns identify pre-aggregated input. Silver drops all source columns that start with "_".
EARLIEST = "_earliest"
LATEST = "_latest"
_ALL_RETURNS = "_all_returns"


def aggregate_by_route_vehicle(trips: DataFrame) -> DataFrame:
    """Aggregate trip metrics and ``EARLIEST``/``LATEST`` promised times by route and vehicle, keeping null keys."""
    time_bounds = [
        F.min("promised_at").alias(EARLIEST),
        F.max("promised_at").alias(LATEST),
    ]
    return trips.groupBy("route_id", "vehicle").agg(
        *measures.aggregate_trip_metrics(), *time_bounds
    )


def aggregate_by_return_reason(returns: DataFrame) -> DataFrame:
    """Compute the labelled return count, average days to return and total count per reason, including null."""
    agg_exprs = [
        count("label_id").alias("return_count"),
        avg_days_to_return(),
        count("*").alias(_ALL_RETURNS),
    ]
    return aggregate_by_key(returns, "reason", agg_exprs, keep_null=True)


def aggregate_network_totals(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Return one row with overall trip metrics, distinct route and vehicle counts, and ``return_count``.

    Trips are pre-aggregated by route and vehicle, which is sufficient for the distinct counts.
    """
    route_metrics = (
        trips if EARLIEST in trips.columns else aggregate_by_route_vehicle(trips)
    )
    totals = route_metrics.agg(*measures.sum_metrics(), *_fleet_counts())
    return_count = (
        measures.sum_or_zero(_ALL_RETURNS)
        if _ALL_RETURNS in returns.columns
        else count("*")
    )
    return totals.withColumn("return_count", returns.agg(return_count).scalar())


def delivery_measures() -> list[Column | str]:
    """Return the overall KPI expressions to select from the output of ``aggregate_network_totals``."""
    return [
        col("n_rows").alias("trips"),
        (col("n_rows") - col("n_undelivered")).alias("completed"),
        col("n_on_time").alias("on_time"),
        measures.on_time_pct(),
        measures.undelivered_pct(),
        measures.avg_delay_days(),
        "return_count",
        return_rate(col("return_count"), col("n_rows")),
        "routes",
        "vehicles",
        measures.volume_m3(),
    ]


def return_rate(return_count: Column, trip_count: Column) -> Column:
    """Compute returns per 100 trips. The counts are independent, so the rate may exceed 100."""
    return round_half_even(percent(return_count, trip_count), 2).alias(
        "return_rate_pct"
    )


def delivery_kpis(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute network-wide delivery, delay, return, fleet and volume KPIs as a single row."""
    return aggregate_network_totals(trips, returns).select(*delivery_measures())


def merchant_kpis(trips: DataFrame) -> DataFrame:
    """Compute service KPIs per merchant. ``trips`` counts rows with a sub-order; other metrics use all rows."""
    return merchant_measures(
        aggregate_by_key(
            trips, "merchant", [*measures.aggregate_trip_metrics(), *_fleet_counts()]
        )
    )


def merchant_measures(merchant_metrics: DataFrame) -> DataFrame:
    """Build the merchant KPI table from per-merchant trip metrics, ``routes`` and ``vehicles``."""
    return merchant_metrics.select(
        "merchant",
        *_service_measures(),
        measures.undelivered_pct(),
        measures.volume_m3(),
        "routes",
        "vehicles",
    )


def vehicle_kpis(trips: DataFrame, route_metrics: DataFrame | None = None) -> DataFrame:
    """Compute service KPIs per vehicle, sorted by on-time percentage descending.

    Merchants and regions are listed in first-seen order. A single scan pre-aggregates trips by vehicle and
    each of merchant, region and route, so the lists are built from distinct values rather than from trips.
    If ``route_metrics`` holds the materialized output of ``aggregate_by_route_vehicle``, the scan only
    needs to collect merchants and regions.
    """

    def group_by_vehicle_dimensions(*dimensions: str) -> GroupedData:
        grouping_sets = [["vehicle", dimension] for dimension in dimensions]
        return trips.filter(all_not_null("vehicle")).groupingSets(
            grouping_sets, "vehicle", *dimensions
        )

    first_seen = F.min("row_id").alias("first_seen")
    if route_metrics is None:
        by_route = (grouping("route_id") == 0).alias("by_route")
        partial_aggs = group_by_vehicle_dimensions(
            "merchant", "region", "route_id"
        ).agg(*measures.aggregate_trip_metrics(), first_seen, by_route)
    else:
        routes = route_metrics.filter(all_not_null("vehicle")).withColumn(
            "by_route", lit(True)
        )
        partial_aggs = union_all(
            [group_by_vehicle_dimensions("merchant", "region").agg(first_seen), routes]
        )
    vehicle_metrics = partial_aggs.groupBy("vehicle").agg(
        *measures.sum_metrics(where=col("by_route")),
        measures.concat_in_order(col("merchant"), col("first_seen")).alias("merchants"),
        measures.concat_in_order(col("region"), col("first_seen")).alias("regions"),
        count("route_id").alias("routes"),
    )
    return vehicle_measures(vehicle_metrics)


def vehicle_measures(vehicle_metrics: DataFrame) -> DataFrame:
    """Build the vehicle KPI table from per-vehicle trip metrics, ``merchants``, ``regions`` and ``routes``."""
    kpis = vehicle_metrics.select(
        "vehicle", *_service_measures(), "merchants", "regions", "routes"
    )
    return sort_by_metric(kpis, "on_time_pct", "vehicle")


def return_reason_kpis(returns: DataFrame) -> DataFrame:
    """Compute the labelled return count, average days to return and share per reason, sorted by count descending."""
    reason_metrics = (
        returns
        if _ALL_RETURNS in returns.columns
        else aggregate_by_return_reason(returns)
    )
    return with_reason_shares(
        reason_metrics.filter(all_not_null("reason")).drop(_ALL_RETURNS)
    )


def with_reason_shares(reason_metrics: DataFrame) -> DataFrame:
    """Add each reason's percentage of the total ``return_count`` and sort by count descending."""
    return sort_by_metric(
        add_percent_of_total(reason_metrics, "return_count", "share_pct", 2),
        "return_count",
        "reason",
    )


def avg_days_to_return() -> Column:
    """Average the non-null days from trip to return, rounded to one decimal place."""
    return round_half_even(avg("days_to_return"), 1).alias("avg_days_to_return")


def _service_measures() -> list[Column]:
    return [
        col("n_suborders").alias("trips"),
        col("n_on_time").alias("on_time"),
        measures.on_time_pct(),
        measures.avg_delay_days(),
        col("n_undelivered").alias("undelivered"),
    ]


def _fleet_counts() -> list[Column]:
    return [
        count_distinct("route_id").alias("routes"),
        count_distinct("vehicle").alias("vehicles"),
    ]
