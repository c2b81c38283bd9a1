"""Dispatch proposals computed directly from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.layers.queries import silver_trips
from doorstep.planning import loads, routes


def rebalance_vehicle_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded trip with the vehicle assignment that balances its hub's loads."""
    return loads.rebalance_vehicle_loads(silver_trips(spark, data_dir))


def optimize_route_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop with the route and position proposed to reduce missed delivery slots."""
    return routes.optimize_route_stops(silver_trips(spark, data_dir))


def route_plan_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed slots before and after route optimization, and the stops moved, per hub and day."""
    return routes.route_plan_savings(optimize_route_stops(spark, data_dir))
