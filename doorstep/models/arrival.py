"""Predict the time from route departure to arrival at a stop.

Delays accumulate along a route, so the target is a *pace*: the ratio of actual to planned minutes for a vehicle
at a hub. It is fitted on the asinh scale, which behaves like a logarithm but is also defined for zero and negative
durations, so every delivery can be used for training and scoring. Huber weights keep a mistyped timestamp from
having more influence than a long delay.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count, greatest, lit, sinh

from doorstep.functions.outcomes import is_completed, route_day, stop_number
from doorstep.functions.text import plate_key
from doorstep.functions.times import elapsed_minutes
from doorstep.models import store
from doorstep.models.effects import (
    HASH_SLOTS,
    apply_effects_model,
    fit_effects_model,
    log2_bucket,
    traits,
)
from doorstep.operators.columns import literal_name, all_not_null

REGULARIZATION_STRENGTH = 20.0
# Deliveries within about a factor of 2 of the planned time get full weight.
FULL_WEIGHT_THRESHOLD = 0.7


def predict_arrival_time(
    trips: DataFrame, cutoff: date, model_dir: str, hash_slots: int = HASH_SLOTS
) -> DataFrame:
    """Train on deliveries that departed before ``cutoff``, save the model, and score those on or after it."""
    deliveries = trips.filter(is_completed()).withColumns(
        {
            "planned_minutes": _planned_minutes(),
            "actual_minutes": elapsed_minutes(
                col("route_started_at"), col("delivered_at")
            ),
        }
    )
    log_pace = asinh("actual_minutes") - asinh("planned_minutes")
    weight = FULL_WEIGHT_THRESHOLD / greatest(
        F.abs(log_pace), lit(FULL_WEIGHT_THRESHOLD)
    )
    train_df = deliveries.filter(route_day() < cutoff)
    estimator = LinearRegression(solver="l-bfgs")
    fit_effects_model(
        train_df,
        _arrival_features(),
        log_pace,
        estimator,
        REGULARIZATION_STRENGTH,
        (0.0,),
        model_dir,
        weight,
        hash_slots,
    )

    test_df = deliveries.filter(
        (route_day() >= cutoff) & all_not_null("planned_minutes", "actual_minutes")
    )
    output_columns = [
        "row_id",
        "planned_minutes",
        "actual_minutes",
        "predicted_minutes",
    ]
    scores = store.save_scores(
        score_arrival_time(test_df, model_dir).select(output_columns), model_dir
    )
    store.save_report(evaluate_arrival_predictions(scores), model_dir)
    return scores


def score_arrival_time(trips: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_minutes`` to silver trips. It is null only if the departure or estimated time is missing."""
    predicted = sinh(asinh(_planned_minutes()) + col("prediction")).alias(
        "predicted_minutes"
    )
    return apply_effects_model(trips, _arrival_features(), model_dir).select(
        *map(literal_name, trips.columns), predicted
    )


def evaluate_arrival_predictions(scores: DataFrame) -> DataFrame:
    """Return one row with the row count and the model's and planner's mean absolute error in minutes."""
    return scores.agg(
        count("*").alias("scored"),
        avg(F.abs(col("predicted_minutes") - col("actual_minutes"))).alias(
            "model_error"
        ),
        avg(F.abs(col("planned_minutes") - col("actual_minutes"))).alias(
            "planner_error"
        ),
    )


def _planned_minutes() -> Column:
    return elapsed_minutes(col("route_started_at"), col("estimated_at"))


def _arrival_features() -> Column:
    return traits(
        vehicle=plate_key(col("vehicle")),
        company=col("company"),
        hub=col("hub"),
        locality=col("locality"),
        place_in_route=log2_bucket(stop_number()),
        planned=log2_bucket(_planned_minutes()),
    )
