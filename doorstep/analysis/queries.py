"""Query entry points that run each analysis directly from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.analysis import (
    estimates,
    failures,
    fleet,
    mileage,
    network,
    returns,
    service,
    timing,
)
from doorstep.layers.queries import silver_returns, silver_trips, trip_fact
from doorstep.scratch import new_scratch_path
from doorstep.sinks.warehouse import Warehouse
from doorstep.sources.tables import ADDRESS_POINTS, read_table


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery metrics by merchant, region and month, with all subtotals."""
    return service.kpi_cube(trip_fact(spark, data_dir))


def weekly_service_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hub's service rates week over week."""
    return service.weekly_service_trend(trip_fact(spark, data_dir))


def rolling_merchant_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's service level and fleet usage over a trailing seven-day window."""
    return service.rolling_merchant_service(trip_fact(spark, data_dir))


def daily_overdue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overdue sub-orders per hub at the end of each day."""
    return service.daily_overdue_backlog(trip_fact(spark, data_dir))


def first_attempt_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's sub-orders delivered on the first attempt."""
    return service.first_attempt_success(silver_trips(spark, data_dir))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each customer order was delivered on time and in full."""
    return service.order_fulfilment(silver_trips(spark, data_dir))


def delivery_slot_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hub's deliveries before, within and after the agreed slot."""
    return timing.delivery_slot_compliance(silver_trips(spark, data_dir))


def arrival_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the planner's ETA error per hub and haulier."""
    return timing.arrival_estimate_accuracy(silver_trips(spark, data_dir))


def route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load, failures, duration and out-of-sequence stops per route."""
    return fleet.route_scorecard(silver_trips(spark, data_dir))


def vehicle_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's daily load with its hub's average."""
    return fleet.vehicle_daily_load(silver_trips(spark, data_dir))


def adjusted_vehicle_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's failure factor, adjusted for the localities it serves."""
    return fleet.adjusted_vehicle_failure(silver_trips(spark, data_dir))


def failure_stage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered trips by month and failure stage (warehouse, transport or destination)."""
    return failures.failure_stage_split(trip_fact(spark, data_dir))


def hub_failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the causes of non-delivery at each hub."""
    return failures.hub_failure_pareto(trip_fact(spark, data_dir))


def hub_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a hub's failure rate spikes above its trailing four-week baseline."""
    return failures.hub_failure_spikes(silver_trips(spark, data_dir))


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of haulier, hub, locality and merchant with failure rates above the network average."""
    return failures.failure_patterns(silver_trips(spark, data_dir))


def repeat_failure_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with repeated delivery failures."""
    return failures.repeat_failure_addresses(silver_trips(spark, data_dir))


def returns_traced_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the last trip that carried its package."""
    return returns.returns_traced_to_trips(
        silver_trips(spark, data_dir), silver_returns(spark, data_dir)
    )


def vehicle_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's returns relative to its trip count."""
    return returns.vehicle_return_rates(
        silver_trips(spark, data_dir), silver_returns(spark, data_dir)
    )


def merchant_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packages returned within 7, 14 and 30 days for each merchant's weekly cohort."""
    return returns.merchant_return_cohorts(
        silver_trips(spark, data_dir), silver_returns(spark, data_dir)
    )


def seller_merchant_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match manually entered seller names to merchants."""
    return returns.seller_merchant_matching(
        silver_trips(spark, data_dir), silver_returns(spark, data_dir)
    )


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group localities that frequently share routes into zones."""
    return network.delivery_zones(silver_trips(spark, data_dir))


def linked_consignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group containers connected by split or retried orders."""
    return network.linked_consignments(silver_trips(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's p50, p90 and p99 delivery delay."""
    return estimates.approx_delay_quantiles(silver_trips(spark, data_dir))


def approx_busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses that account for a large share of all trips."""
    return estimates.approx_busiest_addresses(silver_trips(spark, data_dir))


def representative_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted one-percent sample stratified by status and hub."""
    return estimates.representative_trip_sample(trip_fact(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily sketches into approximate distinct counts by hub and month."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "summaries"))
    sketches = warehouse.replace_table(
        estimates.daily_sketches(silver_trips(spark, data_dir)), "daily_sketches"
    )
    return estimates.rollup_distinct_counts(sketches)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recovery rate and average time to retry for each failure cause."""
    return failures.retry_outcomes(silver_trips(spark, data_dir))


def hub_merchant_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each hub's monthly workload comes from its largest merchant."""
    return service.hub_merchant_dependence(trip_fact(spark, data_dir))


def failed_visit_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's planned and driven distance, and the detour caused by failed stops."""
    return mileage.failed_visit_mileage(
        silver_trips(spark, data_dir), read_table(spark, data_dir, ADDRESS_POINTS)
    )


def open_return_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and age of returned packages that the carrier still holds."""
    return returns.open_return_ageing(silver_returns(spark, data_dir))
