"""Gold layer star schema: the trip fact table, the calendar and route dimensions, and their joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    sequence,
    sort_array,
)

from doorstep.functions.times import calendar_parts, date_key
from doorstep.operators.columns import drop_columns
from doorstep.operators.grouping import aggregate_by_key
from doorstep.operators.joins import lookup_join

FACT_COLUMNS = (
    "row_id",
    "suborder_id",
    "document_id",
    "status",
    "vehicle",
    "merchant",
    "route_id",
    "route_position",
    "hub",
    "locality",
    "region",
    "volume_m3",
    "promised_at",
    "delivered_at",
    "estimated_at",
    "delay_days",
    "is_on_time",
    "is_undelivered",
    "failure_reason",
    "is_active",
)


def trip_fact(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the fact table with one row per trip, the promised date as ``date_key``, and any ``extra_cols``."""
    return trips.select(
        *FACT_COLUMNS, date_key(col("promised_at")).alias("date_key"), *extra_cols
    )


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` of a date or timestamp column."""
    return df.agg(
        date_key(F.min(column)).alias("first_day"),
        date_key(F.max(column)).alias("last_day"),
    )


def date_spine(df: DataFrame, column: str) -> DataFrame:
    """Generate one row per day from the min to the max of ``column``, or no rows if it has no non-null values."""
    return date_bounds(df, column).select(
        explode(sequence("first_day", "last_day")).alias("date_key")
    )


def calendar_dim(trips: DataFrame) -> DataFrame:
    """Build a contiguous daily calendar dimension covering the range of promised dates."""
    return date_spine(trips, "promised_at").withColumns(calendar_parts(col("date_key")))


def route_dim(trips: DataFrame) -> DataFrame:
    """Build the route dimension with each route's sorted, distinct hubs, regions and localities."""
    source_cols = {"hubs": "hub", "regions": "region", "localities": "locality"}
    agg_exprs = [
        sort_array(collect_set(column)).alias(name)
        for name, column in source_cols.items()
    ]
    return aggregate_by_key(trips, "route_id", agg_exprs)


def fact_with_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join calendar attributes onto the fact table, keeping rows with no date.

    Silver dates span at most 584 years, so the calendar has at most 213,301 rows and can be broadcast.
    """
    attributes = [name for name in calendar.columns if name != "date_key"]
    return fact.join(broadcast(calendar), "date_key", "left").select(
        *fact.columns, *attributes
    )


def fact_with_merchant_kpis(fact: DataFrame, kpis: DataFrame) -> DataFrame:
    """Left join merchant KPIs, prefixed with ``merchant_``, onto the fact table, keeping rows with no merchant."""
    kpis = drop_columns(kpis)
    prefixed = kpis.toDF(
        *(name if name == "merchant" else f"merchant_{name}" for name in kpis.columns)
    )
    return lookup_join(fact, prefixed, ["merchant"])


def routes_with_totals(routes: DataFrame, fact: DataFrame) -> DataFrame:
    """Join the route dimension to each route's total, on-time and undelivered trip counts."""
    outcome_counts = [
        F.sum("is_on_time").alias("on_time"),
        F.sum("is_undelivered").alias("undelivered"),
    ]
    totals = aggregate_by_key(
        fact, "route_id", [count("*").alias("trips"), *outcome_counts]
    )
    return drop_columns(routes).join(totals, "route_id")
