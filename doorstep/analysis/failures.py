"""Analyses of delivery failures by location, time and cause."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    isnotnull,
    lit,
    lower,
    min_by,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from doorstep.functions.numbers import percent, rate_at_least, share_at_least
from doorstep.functions.outcomes import is_attempt, is_failed, route_day, stated_cause
from doorstep.functions.text import is_blank, match_key, strip_text
from doorstep.functions.times import elapsed_minutes, year_month
from doorstep.operators.columns import all_not_null
from doorstep.operators.joins import lookup_join
from doorstep.operators.ordered import (
    add_block_lag_lead,
    assign_range_blocks,
    add_running_totals,
)
from doorstep.scratch import materialize

# Failure reasons, grouped by the delivery stage in which they originate.
FAILURE_STAGES = {
    "warehouse": ("bulto quedó en andén", "embalaje abierto"),
    "transport": ("jornada agotada", "avería del móvil"),
    "destination": (
        "nadie atiende el timbre",
        "numeración inexistente",
        "receptor no acepta",
        "acceso cerrado",
    ),
}
PATTERN_COLUMNS = ("company", "hub", "locality", "merchant")


def failure_stage_split(
    fact: DataFrame, stages: Mapping[str, Sequence[str]] = FAILURE_STAGES
) -> DataFrame:
    """Count undelivered trips by month and failure stage. Blank reasons are "unstated" and unmapped ones "other"."""
    reason = col("failure_reason")
    stage = when(is_blank(reason), "unstated")
    for name, reasons in stages.items():
        stage = stage.when(
            lower(strip_text(reason)).isin([text.lower() for text in reasons]), name
        )

    counts = (
        fact.filter(col("is_undelivered") == 1)
        .groupBy(trunc("date_key", "month").alias("month"), reason)
        .count()
        .groupBy(
            year_month(col("month")).alias("year_month"),
            stage.otherwise("other").alias("stage"),
        )
        .agg(F.sum("count").alias("trips"))
    )
    month_total = F.sum("trips").over(Window.partitionBy("year_month"))
    return counts.withColumn("share_pct", percent(col("trips"), month_total))


def hub_failure_pareto(fact: DataFrame) -> DataFrame:
    """Rank each hub's failure causes, with their hub share, cumulative share and network-wide share."""
    trips = col("trips")
    counts = materialize(
        fact.filter(
            (col("is_undelivered") == 1)
            & all_not_null("hub")
            & ~is_blank(col("failure_reason"))
        )
        .groupBy("hub", "failure_reason")
        .count()
        .groupBy("hub", stated_cause().alias("cause"))
        .agg(F.sum("count").alias("trips"))
    )
    ranked = add_running_totals(
        counts,
        ["hub"],
        [trips.desc(), "cause"],
        {"cause_rank": lit(1), "cumulative": trips},
    )
    totals = ranked
    for key in ("hub", "cause"):
        totals = lookup_join(
            totals, ranked.groupBy(key).agg(F.sum(trips).alias(f"{key}_trips")), [key]
        )
    return totals.select(
        "hub",
        "cause",
        "trips",
        col("cause_rank").cast("int"),
        percent(trips, col("hub_trips")).alias("share_pct"),
        percent(col("cumulative"), col("hub_trips")).alias("cumulative_pct"),
        percent(col("cause_trips"), ranked.agg(F.sum(trips)).scalar()).alias(
            "network_share_pct"
        ),
    )


def hub_failure_spikes(
    trips: DataFrame,
    baseline_days: int = 28,
    min_attempts: int = 20,
    spike_factor: Fraction = Fraction(2),
) -> DataFrame:
    """Compare each hub's daily failure rate with its trailing baseline, flagging ratios of at least ``spike_factor``."""
    daily_counts = (
        trips.filter(is_attempt() & all_not_null("hub", "route_started_at"))
        .groupBy("hub", route_day().alias("route_day"))
        .agg(*_attempt_counts())
    )
    baseline_window = (
        Window.partitionBy("hub")
        .orderBy(unix_date("route_day"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_counts = daily_counts.withColumns(
        {
            f"baseline_{name}": coalesce(F.sum(name).over(baseline_window), lit(0))
            for name in ("attempts", "failed")
        }
    )
    current = (col("failed"), col("attempts"))
    baseline = (col("baseline_failed"), col("baseline_attempts"))
    is_comparable = (col("attempts") >= min_attempts) & (col("baseline_failed") > 0)
    return daily_counts.withColumns(
        {
            "rate_ratio": try_divide(try_divide(*current), try_divide(*baseline)),
            "is_spike": is_comparable & rate_at_least(current, spike_factor, baseline),
        }
    )


def failure_patterns(
    trips: DataFrame,
    min_attempts: int = 20,
    min_support: Fraction = Fraction(2, 1000),
    min_lift: Fraction = Fraction(5, 4),
) -> DataFrame:
    """Find frequent combinations of up to three of haulier, hub, locality and merchant with elevated failure rates.

    Null is a wildcard. An infrequent value cannot be part of a frequent pattern (Apriori pruning), so the first pass
    finds the frequent values, at most 1 / ``min_support`` per column, and the second counts only their combinations.
    """
    attempts = trips.filter(is_attempt())
    counts = (
        attempts.unpivot([], list(PATTERN_COLUMNS), "column", "value")
        .groupBy("column", "value")
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    frequent_items = counts.filter(
        share_at_least(col("count") * len(PATTERN_COLUMNS), total, min_support)
    ).collect()

    def nullify_infrequent(name: str) -> Column:
        values = [
            row.value
            for row in frequent_items
            if row.column == name and row.value is not None
        ]
        return when(col(name).isin(values), col(name)).alias(name)

    grouped = attempts.groupBy(*map(nullify_infrequent, PATTERN_COLUMNS)).agg(
        *_attempt_counts()
    )
    network_totals = grouped.agg(
        struct(F.sum("failed").alias("failed"), F.sum("attempts").alias("attempts"))
    ).scalar()
    grouping_sets = [
        list(subset)
        for size in (1, 2, 3)
        for subset in combinations(PATTERN_COLUMNS, size)
    ]
    keys_not_null = reduce(
        and_, ((grouping(name) == 1) | isnotnull(name) for name in PATTERN_COLUMNS)
    )
    patterns = (
        grouped.groupingSets(grouping_sets, *PATTERN_COLUMNS)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failed").alias("failed"),
            keys_not_null.alias("named"),
        )
        .withColumn("network", network_totals)
    )

    observed = (col("failed"), col("attempts"))
    overall = (col("network.failed"), col("network.attempts"))
    is_frequent = (col("attempts") >= min_attempts) & share_at_least(
        observed[1], overall[1], min_support
    )
    meets_min_lift = (col("failed") > 0) & rate_at_least(observed, min_lift, overall)
    lift = try_divide(try_divide(*observed), try_divide(*overall))
    return patterns.filter(col("named") & is_frequent & meets_min_lift).select(
        *PATTERN_COLUMNS, "attempts", "failed", lift.alias("lift")
    )


def repeat_failure_addresses(trips: DataFrame, min_failed_visits: int = 3) -> DataFrame:
    """Find normalised addresses where at least ``min_failed_visits`` routes failed, with the most frequent cause."""
    keys = ["locality_key", "address_key"]
    cause = col("cause")
    # Count each attempt under a null cause, which acts as the all-causes total, and again under its own cause.
    causes = when(cause.isNull(), array(cause)).otherwise(array(lit(None), cause))
    visits = (
        trips.filter(is_attempt() & all_not_null("route_id", "locality", "address"))
        .withColumns(
            {
                "locality_key": match_key(col("locality")),
                "address_key": match_key(col("address")),
                "cause": when(is_failed(), stated_cause()),
            }
        )
        .withColumn(
            "cause", explode(when((col(keys[0]) != "") & (col(keys[1]) != ""), causes))
        )
        .groupBy(*keys, "cause", "route_id")
        .agg(
            bool_or(is_failed()).alias("failed"),
            F.max(when(is_failed(), col("route_started_at"))).alias("failed_at"),
        )
    )
    by_cause = (
        visits.groupBy(*keys, "cause")
        .agg(
            count("*").alias("visits"),
            count_if("failed").alias("failed"),
            F.max("failed_at").alias("failed_at"),
        )
        .filter(cause.isNotNull() | (col("failed") >= min_failed_visits))
    )
    addresses = by_cause.groupBy(*keys).agg(
        F.max("visits").alias("visits"),
        F.max("failed").alias("failed_visits"),
        F.max("failed_at").alias("last_failed_at"),
        F.min(when(cause.isNotNull(), struct(-col("visits"), cause)))["cause"].alias(
            "top_cause"
        ),
    )
    return addresses.filter(col("failed_visits") >= min_failed_visits)


def retry_outcomes(trips: DataFrame) -> DataFrame:
    """Compute the retry count, recovery rate and average time to retry for each failure cause, including null.

    This shows which causes justify the cost of a retry. An attempt is a sub-order on a route with a start time.
    It succeeds if any of its rows does, and its cause is the first non-null cause in ``row_id`` order.
    """
    attempts = materialize(
        trips.filter(
            is_attempt() & all_not_null("suborder_id", "route_id", "route_started_at")
        )
        .withColumn("cause", stated_cause())
        .groupBy("suborder_id", "route_id")
        .agg(
            F.min("route_started_at").alias("started_at"),
            bool_and(is_failed()).alias("failed"),
            min_by("cause", when(all_not_null("cause"), col("row_id"))).alias("cause"),
        )
    )
    keys = ["suborder_id"]
    order = ["started_at", "route_id"]
    with_next = add_block_lag_lead(
        assign_range_blocks(attempts, keys, order),
        keys,
        order,
        struct("started_at", "failed"),
    )
    recovered_count = count_if(~col("next.failed"))
    return (
        with_next.filter("failed")
        .groupBy("cause")
        .agg(
            count("*").alias("failed_attempts"),
            count("next").alias("retried"),
            recovered_count.alias("recovered"),
            percent(recovered_count, count("next")).alias("recovery_pct"),
            avg(elapsed_minutes(col("started_at"), col("next.started_at")) / 60).alias(
                "avg_hours_to_retry"
            ),
        )
    )


def _attempt_counts() -> list[Column]:
    return [count("*").alias("attempts"), count_if(is_failed()).alias("failed")]
