"""Analyses that link returns to their originating trips, vehicles and merchants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    isnull,
    last,
    lit,
    struct,
    when,
)

from doorstep.functions.measures import sum_or_zero
from doorstep.functions.numbers import percent
from doorstep.functions.outcomes import route_day
from doorstep.functions.text import match_key, plate_key
from doorstep.functions.times import date_key, week_start
from doorstep.layers.kpis import avg_days_to_return, return_rate
from doorstep.operators.columns import all_not_null, union_all
from doorstep.operators.duplicates import get_latest_records
from doorstep.operators.grouping import value_counts
from doorstep.operators.joins import lookup_join
from doorstep.operators.spelling import find_fuzzy_matches
from doorstep.scratch import materialize
from doorstep.sheets import CLOSED_RETURNS

COHORT_DAYS = (7, 14, 30)


def returns_traced_to_trips(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Match each return to the last trip that carried its package on or before the return date.

    This is an as-of join. Both sides are aggregated to one timeline row per package and day, the latest
    trip is forward-filled, and each return is joined on its package and date. This avoids a many-to-many
    join between the trips and returns of a heavily reused label.
    """
    join_keys = ["package_id", "day"]
    trip = struct(
        "route_started_at",
        "row_id",
        "route_id",
        "hub",
        "status",
        "failure_reason",
        "vehicle",
    )
    departures = trips.select(
        "package_id", route_day().alias("day"), trip.alias("trip")
    )
    keyed_returns = returns.withColumns(
        {"package_id": col("label_id"), "day": date_key(col("returned_at"))}
    )

    timeline = (
        union_all([departures, keyed_returns.select(*join_keys)])
        .filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(F.max("trip").alias("trip"), bool_or(isnull("trip")).alias("has_return"))
        .withColumn(
            "trip",
            last("trip", ignorenulls=True).over(
                Window.partitionBy("package_id").orderBy("day")
            ),
        )
        .filter("has_return")
    )
    return lookup_join(keyed_returns, timeline, join_keys).select(
        "row_id",
        "label_id",
        "reason",
        col("trip.row_id").alias("trip_row_id"),
        "trip.route_id",
        "trip.hub",
        "trip.status",
        "trip.failure_reason",
        (plate_key(col("vehicle")) == plate_key(col("trip.vehicle"))).alias(
            "same_vehicle"
        ),
    )


def vehicle_return_rates(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the return rate for each licence plate in either table, ignoring case and padding."""
    combined = union_all(
        [
            trips.select("vehicle", "is_undelivered"),
            returns.select("vehicle", "days_to_return", lit(1).alias("back")),
        ]
    )
    trip_count = F.count("is_undelivered")
    return_count = F.count("back")
    return (
        combined.withColumn("plate", plate_key(col("vehicle")))
        .filter(col("plate") != "")
        .groupBy("plate")
        .agg(
            trip_count.alias("trips"),
            sum_or_zero("is_undelivered").alias("undelivered"),
            return_count.alias("return_count"),
            return_rate(return_count, trip_count),
            avg_days_to_return(),
        )
    )


def merchant_return_cohorts(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Count packages returned within 7, 14 and 30 days, by merchant and week of first dispatch."""
    first_trip = F.min(struct("route_started_at", "row_id", "merchant"))
    packages = (
        trips.filter(all_not_null("package_id", "route_started_at"))
        .groupBy("package_id")
        .agg(first_trip.alias("first"))
        .select(
            "package_id",
            "first.merchant",
            date_key(col("first.route_started_at")).alias("dispatched"),
        )
    )
    # Deduplicating by package and day limits the join fan-out to the number of distinct dates.
    return_dates = returns.select(
        col("label_id").alias("package_id"), date_key(col("returned_at")).alias("back")
    )
    days_to_return = datediff("back", "dispatched")
    outcomes = (
        packages.join(return_dates.distinct(), "package_id", "left")
        .groupBy(*packages.columns)
        .agg(F.min(when(days_to_return >= 0, days_to_return)).alias("days"))
    )
    return_counts = {
        max_days: count_if(col("days") <= max_days) for max_days in COHORT_DAYS
    }
    return outcomes.groupBy(
        "merchant", week_start(col("dispatched")).alias("week_start")
    ).agg(
        F.count("*").alias("packages"),
        *(
            count.alias(f"returned_{max_days}d")
            for max_days, count in return_counts.items()
        ),
        percent(return_counts[30], F.count("*")).alias("return_pct_30d"),
    )


def seller_merchant_matching(trips: DataFrame, returns: DataFrame) -> DataFrame:
    """Match each manually entered seller name to the closest merchant name within an edit distance of two.

    Case, accents and spacing are ignored. Ties go to the merchant with the most trips.
    """
    sellers = _count_distinct_names(returns, "seller", "return_count")
    merchants = _count_distinct_names(trips, "merchant", "trips")
    top_merchants = merchants.groupBy("key").agg(
        F.min(struct(-col("trips"), "merchant")).alias("choice")
    )

    unmatched = sellers.select("key").distinct().join(merchants, "key", "left_anti")
    candidates = find_fuzzy_matches(
        unmatched, merchants.select("key").distinct()
    ).withColumnRenamed("candidate", "key")
    best_fuzzy_matches = (
        lookup_join(candidates, top_merchants, ["key"])
        .groupBy(col("name").alias("key"))
        .agg(F.min(struct("distance", "choice")).alias("match"))
        .select("key", "match.choice", "match.distance")
    )
    matches = best_fuzzy_matches.union(top_merchants.withColumn("distance", lit(0)))
    return lookup_join(sellers, matches, ["key"]).select(
        "seller", "return_count", "choice.merchant", "distance"
    )


def _count_distinct_names(df: DataFrame, name_col: str, count_col: str) -> DataFrame:
    """Return the distinct non-empty names in a column, with their row counts and a normalised match ``key``."""
    names = materialize(
        value_counts(df, name_col, count_col).withColumn(
            "key", match_key(col(name_col))
        )
    )
    return names.filter(col(name_col) != "")


def open_return_ageing(
    returns: DataFrame, closed_statuses: Sequence[str] = CLOSED_RETURNS
) -> DataFrame:
    """Report the count and age in days of open returns by seller and reception status.

    Each package is represented by its label's latest record, and is open unless that has one of ``closed_statuses``.
    Ages are measured as of the latest return date in the data, so the result does not depend on the run date.
    """
    as_of = returns.agg(date_key(F.max("returned_at"))).scalar()
    columns = [
        "label_id",
        "row_id",
        "returned_at",
        "seller",
        "reception_status",
        "return_status",
    ]
    labelled = returns.filter(all_not_null("label_id")).select(columns)
    latest = get_latest_records(labelled, ["label_id"], struct("returned_at", "row_id"))
    open_returns = latest.filter(
        isnull("return_status") | ~col("return_status").isin(list(closed_statuses))
    )
    age = col("age")
    return (
        open_returns.withColumn("age", datediff(as_of, date_key(col("returned_at"))))
        .groupBy("seller", "reception_status")
        .agg(
            F.count("*").alias("packages"),
            count_if(age.isNull()).alias("undated"),
            *(count_if(age > days).alias(f"over_{days}d") for days in (7, 30)),
            avg(age).alias("avg_age_days"),
            F.max(age).alias("max_age_days"),
        )
    )
