"""Backtests that train each model on a data directory up to a cutoff date and evaluate it on later data.

Models and their reports are saved to a scratch directory unless ``model_dir`` is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doorstep.layers.queries import silver_returns, silver_trips
from doorstep.models import arrival, comments, demand, risk, segments, store
from doorstep.models.effects import HASH_SLOTS
from doorstep.scratch import new_scratch_path

# First day of the holdout period.
CUTOFF = date(2026, 1, 19)


def predict_failed_delivery(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
    hash_slots: int = HASH_SLOTS,
) -> DataFrame:
    """Predict the failure probability of each held-out delivery attempt from features known at dispatch."""
    return risk.predict_failed_delivery(
        silver_trips(spark, data_dir),
        cutoff,
        _resolve_model_dir(spark, model_dir),
        hash_slots,
    )


def predict_package_return(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
    hash_slots: int = HASH_SLOTS,
) -> DataFrame:
    """Predict the return probability of each held-out package from its first delivery attempt."""
    trips = silver_trips(spark, data_dir)
    returns = silver_returns(spark, data_dir)
    return risk.predict_package_return(
        trips, returns, cutoff, _resolve_model_dir(spark, model_dir), hash_slots
    )


def predict_arrival_time(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
    hash_slots: int = HASH_SLOTS,
) -> DataFrame:
    """Return the planned, actual and predicted minutes from departure to each held-out delivery."""
    return arrival.predict_arrival_time(
        silver_trips(spark, data_dir),
        cutoff,
        _resolve_model_dir(spark, model_dir),
        hash_slots,
    )


def classify_failure_comments(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the cause for each held-out or unlabelled failure comment."""
    return comments.classify_failure_comments(
        silver_trips(spark, data_dir), cutoff, _resolve_model_dir(spark, model_dir)
    )


def forecast_hub_demand(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the actual, baseline and forecast daily trips per hub for two weeks from the cutoff."""
    output_dir = _resolve_model_dir(spark, model_dir)
    forecast = store.save_scores(
        demand.forecast_hub_demand(silver_trips(spark, data_dir), cutoff), output_dir
    )
    store.save_report(demand.evaluate_demand_forecast(forecast), output_dir)
    return forecast


def hub_vehicle_needs(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate the required and spare vehicles per hub and day from the demand forecast."""
    return demand.hub_vehicle_needs(silver_trips(spark, data_dir), cutoff)


def segment_vehicles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each regularly used vehicle to one of three performance segments."""
    segmented = segments.segment_vehicles(silver_trips(spark, data_dir))
    store.save_report(
        segments.summarize_segments(segmented), _resolve_model_dir(spark, model_dir)
    )
    return segmented


def _resolve_model_dir(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or new_scratch_path(spark, "model")
