"""Intraday punctuality metrics: delivery slot compliance and ETA accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    stack,
    when,
)

from doorstep.functions.numbers import percent
from doorstep.functions.outcomes import is_completed
from doorstep.functions.times import (
    MICROS_PER_MINUTE,
    elapsed_micros,
    micros_of_day,
    parse_clock,
)
from doorstep.operators.columns import all_not_null
from doorstep.operators.joins import lookup_join
from doorstep.operators.selection import exact_percentile
from doorstep.scratch import materialize


def delivery_slot_compliance(trips_df: DataFrame) -> DataFrame:
    """Count completed trips per hub that arrived before, within or after their slot, comparing time of day only."""
    visits_df = trips_df.filter(is_completed() & all_not_null("hub")).select(
        "hub",
        micros_of_day(col("delivered_at")).alias("arrived"),
        parse_clock(col("start_time")).alias("opens"),
        parse_clock(col("end_time")).alias("closes"),
    )
    slot_start = col("opens")
    slot_end = col("closes")
    arrival_time = when(slot_start <= slot_end, col("arrived"))
    n_valid = count(arrival_time)
    n_in_slot = count_if(arrival_time.between(slot_start, slot_end))
    compliance_df = visits_df.groupBy("hub").agg(
        n_valid.alias("trips"),
        count_if(arrival_time < slot_start).alias("early"),
        n_in_slot.alias("in_slot"),
        count_if(arrival_time > slot_end).alias("late"),
        percent(n_in_slot, n_valid).alias("in_slot_pct"),
        avg(
            when(arrival_time > slot_end, (arrival_time - slot_end) / MICROS_PER_MINUTE)
        ).alias("avg_minutes_late"),
    )
    return compliance_df.filter(col("trips") > 0)


def arrival_estimate_accuracy(trips_df: DataFrame) -> DataFrame:
    """Compute ETA error statistics in minutes per hub and carrier. Percentiles are exact."""
    keys = ["hub", "company"]
    error = col("error")
    errors_df = materialize(
        trips_df.filter(is_completed()).select(
            *keys,
            elapsed_micros(col("estimated_at"), col("delivered_at")).alias("error")
        )
    ).filter(error.isNotNull())

    stacked_df = errors_df.select(
        *keys,
        stack(lit(2), lit(50), error, lit(90), F.abs(error)).alias("pct", "error")
    )
    percentiles_df = (
        exact_percentile(
            stacked_df,
            [*keys, "pct"],
            "error",
            col("pct"),
            bucket_width=MICROS_PER_MINUTE,
        )
        .groupBy(*keys)
        .agg(
            min_by(error / MICROS_PER_MINUTE, "pct").alias("median_error"),
            max_by(error / MICROS_PER_MINUTE, "pct").alias("p90_abs_error"),
        )
    )
    summary_df = errors_df.groupBy(*keys).agg(
        count("*").alias("trips"),
        avg(F.abs(error) / MICROS_PER_MINUTE).alias("mean_abs_error"),
        percent(count_if(F.abs(error) <= 30 * MICROS_PER_MINUTE), count("*")).alias(
            "within_30_pct"
        ),
    )
    return lookup_join(summary_df, percentiles_df, keys).select(
        *keys,
        "trips",
        "mean_abs_error",
        "median_error",
        "p90_abs_error",
        "within_30_pct"
    )
