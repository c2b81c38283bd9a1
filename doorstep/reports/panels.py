"""One dataset per dashboard panel, built from the trip fact table and the silver returns."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    left,
    length,
    lit,
    right,
    sort_array,
    when,
)

from doorstep.functions import measures
from doorstep.functions.numbers import percent, round_half_even, share_at_least
from doorstep.functions.text import empty_to_null, is_blank
from doorstep.layers import kpis
from doorstep.operators.grouping import (
    get_top_n_rows,
    aggregate_by_key,
    add_percent_of_max,
    add_percent_of_total,
    get_most_frequent_values,
    value_counts,
)
from doorstep.operators.ordered import add_running_totals

# Display labels for a missing return reason, a missing failure reason, a truncated document ID and boolean flags.
NO_RETURN_REASON = "Sin observación"
NO_FAILURE_REASON = "—"
ELLIPSIS = "…"
YES, NO = "Sí", "No"


def build_dashboard_datasets(
    fact: DataFrame, returns: DataFrame
) -> dict[str, DataFrame]:
    """Build all twelve dashboard datasets, keyed by name."""
    return {
        "kpi_cards": kpi_cards(fact, returns),
        "status_breakdown": status_breakdown(fact),
        "failure_reasons": failure_reasons(fact),
        "top_failure_reason": top_failure_reason(fact),
        "return_reason_mix": return_reason_mix(returns),
        "vehicle_failure_rates": vehicle_failure_rates(fact),
        "merchant_comparison": merchant_comparison(fact),
        "merchant_concentration": merchant_concentration(fact),
        "region_coverage": region_coverage(fact),
        "completed_on_time": completed_on_time(fact),
        "trip_detail_sample": trip_detail_sample(fact),
        "report_scope": report_scope(fact),
    }


def kpi_cards(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Return the overall KPIs plus the counts of failed delivery attempts and of all undelivered trips."""
    return kpis.aggregate_network_totals(fact, returns).select(
        *kpis.delivery_measures(),
        col("n_failed").alias("pending"),
        col("n_undelivered").alias("undelivered")
    )


def status_breakdown(fact: DataFrame) -> DataFrame:
    """Count trips per status, including null so that the chart sums to the total trip count."""
    return fact.groupBy("status").agg(count("*").alias("trips"))


def failure_reasons(fact: DataFrame) -> DataFrame:
    """Count undelivered trips per reason as recorded, with a rank and a percentage of the highest count."""
    reason_counts = value_counts(_filter_undelivered(fact), "failure_reason", "trips")
    ranked = add_running_totals(
        reason_counts, [], [desc("trips"), "failure_reason"], {"reason_rank": lit(1)}
    )
    ranked = ranked.withColumn("reason_rank", col("reason_rank").cast("int"))
    return add_percent_of_max(ranked, "trips", "pct_of_max", 0)


def top_failure_reason(fact: DataFrame) -> DataFrame:
    """Return the most frequent failure reason among undelivered trips, or no rows if none was recorded."""
    return get_most_frequent_values(
        _filter_undelivered(fact), "failure_reason", 1, "trips"
    ).drop("rank")


def top_return_reasons(returns: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent return reasons."""
    top_reasons = get_most_frequent_values(returns, "reason", k, "return_count")
    return top_reasons.select(
        col("rank").alias("reason_rank"), "reason", "return_count"
    )


def return_reason_mix(
    returns: DataFrame, placeholder: str = NO_RETURN_REASON
) -> DataFrame:
    """Compute the count and share of returns per reason. Null or empty reasons are labelled ``placeholder``."""
    labelled = returns.select(
        coalesce(empty_to_null(col("reason")), lit(placeholder)).alias("reason")
    )
    return add_percent_of_total(
        value_counts(labelled, "reason", "return_count"), "return_count", "share_pct", 1
    )


def vehicle_failure_rates(
    fact: DataFrame, warn: float = 25, critical: float = 75
) -> DataFrame:
    """Compute failure and on-time rates per vehicle, banded by the ``warn`` and ``critical`` failure percentages."""
    trips = col("n_rows")
    undelivered = col("n_undelivered")

    def meets_threshold(threshold_pct: float) -> Column:
        return share_at_least(undelivered, trips, Fraction(str(threshold_pct)) / 100)

    return aggregate_by_key(fact, "vehicle", measures.aggregate_trip_metrics()).select(
        "vehicle",
        trips.alias("trips"),
        undelivered.alias("undelivered"),
        measures.undelivered_pct(0).alias("failure_pct"),
        measures.on_time_pct(),
        when(meets_threshold(critical), "critical")
        .when(meets_threshold(warn), "warn")
        .otherwise("ok")
        .alias("band"),
    )


def merchant_comparison(fact: DataFrame) -> DataFrame:
    """Return the trip count, undelivered count and rate, and volume for each merchant."""
    return kpis.merchant_kpis(fact).select(
        "merchant", "trips", "undelivered", "undelivered_pct", "volume_m3"
    )


def merchant_concentration(fact: DataFrame) -> DataFrame:
    """Rank merchants by trip count, with individual and cumulative shares to show reliance on the largest."""
    trips = col("trips")
    ranked = add_running_totals(
        value_counts(fact, "merchant", "trips"),
        keys=[],
        order=[trips.desc(), "merchant"],
        totals={"merchant_rank": lit(1), "cumulative": trips},
    )
    total_trips = ranked.agg(F.sum("trips")).scalar()
    return ranked.select(
        "merchant",
        "trips",
        col("merchant_rank").cast("int"),
        round_half_even(percent(trips, total_trips), 2).alias("share_pct"),
        round_half_even(percent(col("cumulative"), total_trips), 2).alias(
            "cumulative_pct"
        ),
    )


def region_coverage(fact: DataFrame) -> DataFrame:
    """Compute the count and share of trips per region, excluding null regions."""
    return add_percent_of_total(
        value_counts(fact, "region", "trips"), "trips", "share_pct", 2
    )


def completed_on_time(fact: DataFrame) -> DataFrame:
    """Compute the on-time rate of completed trips only. The overall rate also includes undelivered trips."""
    metrics = fact.filter(col("is_undelivered") == 0).agg(
        *measures.aggregate_trip_metrics()
    )
    return metrics.select(
        col("n_rows").alias("completed"),
        col("n_on_time").alias("on_time"),
        measures.on_time_pct(),
    )


def trip_detail_sample(fact: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` trips for display, with truncated document IDs and flags as yes/no labels."""
    document = col("document_id")
    reason = col("failure_reason")
    truncated = concat(left(document, lit(4)), lit(ELLIPSIS), right(document, lit(3)))
    # Compute the cutoff from row_id alone so that the scan of the other columns can skip nearly every row.
    max_row_id = (
        get_top_n_rows(fact.select("row_id"), n, ["row_id"])
        .agg(F.max("row_id"))
        .scalar()
    )
    return get_top_n_rows(
        fact.filter(col("row_id") <= max_row_id), n, ["row_id"]
    ).select(
        "row_id",
        when(length(document) > 7, truncated).otherwise(document).alias("document"),
        "status",
        "vehicle",
        "merchant",
        "locality",
        "region",
        when(col("is_on_time") == 1, YES).otherwise(NO).alias("on_time"),
        when(col("is_undelivered") == 1, YES).otherwise(NO).alias("undelivered"),
        when(is_blank(reason), NO_FAILURE_REASON).otherwise(reason).alias("reason"),
    )


def report_scope(fact: DataFrame) -> DataFrame:
    """Build the dashboard header: the merchants and regions covered, and the latest promised date.

    The single output row lists every name, so its size depends on their cardinality, not on the trip count.
    """
    grouped = fact.groupingSets([["merchant"], ["region"]], "merchant", "region").agg(
        F.max("date_key").alias("date_key")
    )
    return grouped.agg(
        array_join(sort_array(collect_list("merchant")), " + ").alias("merchants"),
        array_join(sort_array(collect_list("region")), " / ").alias("regions"),
        count("merchant").alias("merchant_count"),
        F.max("date_key").alias("as_of"),
    )


def _filter_undelivered(fact: DataFrame) -> DataFrame:
    return fact.filter(col("is_undelivered") == 1)
