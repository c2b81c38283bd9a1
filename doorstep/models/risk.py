"""Predict the probability of failed delivery attempts and package returns."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from doorstep.functions.outcomes import (
    is_attempt,
    is_failed,
    route_day,
    stated_cause,
    stop_number,
)
from doorstep.functions.text import plate_key
from doorstep.functions.times import date_key
from doorstep.models import store
from doorstep.models.effects import (
    HASH_SLOTS,
    apply_effects_model,
    fit_effects_model,
    log2_bucket,
    traits,
)
from doorstep.operators.columns import literal_name, all_not_null
from doorstep.scratch import materialize

REGULARIZATION_STRENGTH = 8.0
NUM_RISK_BINS = 10_000


def predict_failed_delivery(
    trips: DataFrame, cutoff: date, model_dir: str, hash_slots: int = HASH_SLOTS
) -> DataFrame:
    """Train on the attempts dispatched before ``cutoff``, save the model, and score the later attempts."""
    attempts = trips.filter(is_attempt()).withColumn("failed", is_failed().cast("int"))
    _fit_risk_model(
        attempts.filter(route_day() < cutoff),
        _dispatch_features(),
        "failed",
        model_dir,
        hash_slots,
    )
    scored = score_failure_risk(attempts.filter(route_day() >= cutoff), model_dir)
    return _save_scores_and_report(
        scored.select("row_id", "failed", "risk"), "failed", model_dir
    )


def score_failure_risk(trips: DataFrame, model_dir: str) -> DataFrame:
    """Add the failure probability as ``risk`` to silver trips, using only features known at dispatch."""
    return _score_risk(trips, _dispatch_features(), model_dir)


def predict_package_return(
    trips: DataFrame,
    returns: DataFrame,
    cutoff: date,
    model_dir: str,
    hash_slots: int = HASH_SLOTS,
) -> DataFrame:
    """Train on the packages first attempted before ``cutoff``, save the model, and score the later packages."""
    labels = returns.select(
        col("label_id").alias("package_id"), lit(1).alias("returned")
    ).distinct()
    packages = materialize(
        get_first_attempts(trips)
        .join(labels, "package_id", "left")
        .fillna({"returned": 0})
    )
    _fit_risk_model(
        packages.filter(route_day() < cutoff),
        _package_features(),
        "returned",
        model_dir,
        hash_slots,
    )
    scored = score_return_risk(packages.filter(route_day() >= cutoff), model_dir)
    return _save_scores_and_report(
        scored.select("package_id", "returned", "risk"), "returned", model_dir
    )


def score_return_risk(packages: DataFrame, model_dir: str) -> DataFrame:
    """Add the return probability as ``risk`` to the output of ``get_first_attempts``."""
    return _score_risk(packages, _package_features(), model_dir)


def get_first_attempts(trips: DataFrame) -> DataFrame:
    """Return the first delivery attempt for each package."""
    attempt_columns = ["status", "failure_reason", "merchant", "hub", "volume_m3"]
    return (
        trips.filter(is_attempt() & all_not_null("package_id", "route_started_at"))
        .groupBy("package_id")
        .agg(
            F.min(struct("route_started_at", "row_id", *attempt_columns)).alias("first")
        )
        .select("package_id", "first.*")
    )


def evaluate_risk_predictions(scores: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the ROC AUC, the Brier score, and the observed and predicted rates.

    AUC is computed from a histogram with ``NUM_RISK_BINS`` bins to avoid sorting the scores.
    """
    histogram = scores.groupBy(floor(col("risk") * NUM_RISK_BINS).alias("level")).agg(
        F.sum(label_col).cast("double").alias("hits"),
        F.sum(1 - col(label_col)).alias("others"),
        F.sum("risk").alias("risk"),
        F.sum(F.pow(col("risk") - col(label_col), 2)).alias("squared_error"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("level")) - col("others") / 2
    row_count = F.sum("hits") + F.sum("others")
    return histogram.withColumn("outranked", negatives_below).agg(
        coalesce(row_count.cast("bigint"), lit(0)).alias("scored"),
        try_divide(
            F.sum(col("hits") * col("outranked")), F.sum("hits") * F.sum("others")
        ).alias("roc_area"),
        (F.sum("squared_error") / row_count).alias("brier_score"),
        (F.sum("hits") / row_count).alias("observed_rate"),
        (F.sum("risk") / row_count).alias("mean_risk"),
    )


def _dispatch_features() -> Column:
    return traits(
        vehicle=plate_key(col("vehicle")),
        company=col("company"),
        hub=col("hub"),
        locality=col("locality"),
        merchant=col("merchant"),
        weekday=weekday(route_day()),
        size=log2_bucket(col("volume_m3")),
        place_in_route=log2_bucket(stop_number()),
        days_overdue=log2_bucket(datediff(route_day(), date_key(col("promised_at")))),
    )


def _package_features() -> Column:
    return traits(
        status=col("status"),
        cause=when(is_failed(), stated_cause()),
        merchant=col("merchant"),
        hub=col("hub"),
        size=log2_bucket(col("volume_m3")),
    )


def _fit_risk_model(
    train_df: DataFrame,
    feature_hashes: Column,
    label_col: str,
    model_dir: str,
    hash_slots: int,
) -> None:
    label = col(label_col)
    fit_effects_model(
        train_df,
        feature_hashes,
        label,
        LogisticRegression(),
        REGULARIZATION_STRENGTH,
        (0.0, 1.0),
        model_dir,
        hash_slots=hash_slots,
    )


def _score_risk(df: DataFrame, feature_hashes: Column, model_dir: str) -> DataFrame:
    scored = apply_effects_model(df, feature_hashes, model_dir)
    return scored.select(
        *map(literal_name, df.columns),
        vector_to_array(col("probability"))[1].alias("risk"),
    )


def _save_scores_and_report(
    scores: DataFrame, label_col: str, model_dir: str
) -> DataFrame:
    scores = store.save_scores(scores, model_dir)
    store.save_report(evaluate_risk_predictions(scores, label_col), model_dir)
    return scores
