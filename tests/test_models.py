"""Tests that the models beat their baselines on held-out data without data leakage."""

from datetime import timedelta
from time import perf_counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit, when

from doorstep.layers.queries import silver_returns, silver_trips
from doorstep.models import arrival, comments, demand, effects, queries, risk, segments
from doorstep.models.queries import CUTOFF
from doorstep.models.store import load_model, read_report
from doorstep.scratch import materialize
from doorstep.sinks.warehouse import Warehouse
from tests.builders import make_trips_df
from tests.compare import rows

BEFORE = "2026-01-18 23:59:59"
AFTER = "2026-01-19 00:00:00"


@pytest.fixture(scope="module")
def trips(spark, sample_dir):
    return materialize(silver_trips(spark, sample_dir))


def overwrite_after_cutoff(trips, **overrides):
    is_holdout = col("route_started_at").cast("date") >= CUTOFF
    return trips.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def roc_area(scores: list[tuple]) -> float:
    positives, negatives = (
        np.array([score for label, score in scores if label == target])
        for target in (1, 0)
    )
    return (positives[:, None] > negatives).mean() + (
        positives[:, None] == negatives
    ).mean() / 2


def test_failure_risk(spark, trips, tmp_path):
    scores = risk.predict_failed_delivery(trips, CUTOFF, str(tmp_path / "a"))
    labeled_scores = rows(scores, "failed", "risk")
    observed, predicted = np.mean(labeled_scores, axis=0)
    assert roc_area(labeled_scores) >= 0.7 and abs(observed - predicted) <= 0.04
    assert read_report(spark, str(tmp_path / "a")).first().roc_area == pytest.approx(
        roc_area(labeled_scores), abs=1e-3
    )

    status = when(col("status") == "Terminado", "Pendiente").otherwise(col("status"))
    modified_trips = overwrite_after_cutoff(
        trips, status=status, delivered_at=None, failure_reason="x", is_active=False
    )
    refit_scores = risk.predict_failed_delivery(
        modified_trips, CUTOFF, str(tmp_path / "b")
    )
    assert dict(rows(refit_scores, "row_id", "risk")) == pytest.approx(
        dict(rows(scores, "row_id", "risk"))
    )

    unseen_trips = make_trips_df(
        spark,
        [{}, {"vehicle": "never seen", "volume_m3": "1e300", "route_position": "0"}],
    )
    assert all(
        0.05 < score < 0.5
        for (score,) in rows(
            risk.score_failure_risk(unseen_trips, str(tmp_path / "a")), "risk"
        )
    )


def test_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    holdout_trips = make_trips_df(
        spark,
        [{"status": "Pendiente", "route_started_at": AFTER}, {"status": "Pendiente"}],
    )
    assert rows(risk.predict_failed_delivery(holdout_trips, CUTOFF, str(tmp_path))) == [
        (1, 1, 0.5)
    ]


def test_return_risk(spark, trips, sample_dir, tmp_path):
    returns = silver_returns(spark, sample_dir)
    scores = risk.predict_package_return(trips, returns, CUTOFF, str(tmp_path / "a"))
    labeled_scores = rows(scores, "returned", "risk")
    observed, predicted = np.mean(labeled_scores, axis=0)
    assert roc_area(labeled_scores) >= 0.74 and abs(observed - predicted) <= 0.03

    train_returns = returns.join(
        scores.select(col("package_id").alias("label_id")), "label_id", "left_anti"
    )
    refit_scores = risk.predict_package_return(
        trips, train_returns, CUTOFF, str(tmp_path / "b")
    )
    assert dict(rows(refit_scores, "package_id", "risk")) == pytest.approx(
        dict(rows(scores, "package_id", "risk"))
    )


def test_arrival_time(spark, trips, tmp_path):
    scores = arrival.predict_arrival_time(trips, CUTOFF, str(tmp_path / "a"))
    _, planned, actual, predicted = np.array(rows(scores)).T
    errors = np.abs(predicted - actual).mean(), np.abs(planned - actual).mean()
    assert errors[0] <= 0.8 * errors[1]
    assert tuple(read_report(spark, str(tmp_path / "a")).first()) == pytest.approx(
        (len(actual), *errors)
    )
    train_trips = trips.filter(
        f"status = 'Terminado' and route_started_at <= '{BEFORE}'"
    )
    summary = Warehouse(spark, str(tmp_path / "a")).scan_table("fit").first()
    assert (
        summary.converged
        and summary.examples
        == train_trips.dropna(subset=["estimated_at", "delivered_at"]).count()
    )

    delayed_trips = overwrite_after_cutoff(
        trips, delivered_at=col("delivered_at") + timedelta(hours=3)
    )
    refit_scores = arrival.predict_arrival_time(
        delayed_trips, CUTOFF, str(tmp_path / "b")
    )
    assert [row[3] for row in rows(refit_scores)] == pytest.approx(list(predicted))


def test_feature_hash_collisions_are_rare_for_large_fleet(spark, tmp_path):
    fleet = spark.range(40_000, numPartitions=1)
    feature_expr = effects.traits(vehicle=col("id"))
    effects.fit_effects_model(
        fleet,
        feature_expr,
        lit(0.0),
        LinearRegression(solver="l-bfgs"),
        1.0,
        (0.0,),
        str(tmp_path),
    )
    feature_rows = (
        effects.apply_effects_model(fleet, feature_expr, str(tmp_path))
        .select("features")
        .collect()
    )
    assert len({features.indices[0] for (features,) in feature_rows}) >= 0.97 * 40_000


def test_fit_drops_unused_hash_buckets_without_changing_predictions(
    spark, tmp_path, monkeypatch
):
    feature_expr = effects.traits(vehicle=col("id") % 30)
    label = col("id") % 3
    train_df = spark.range(300, numPartitions=1).filter("id % 30 < 20")

    def fit_and_predict(model_dir):
        effects.fit_effects_model(
            train_df,
            feature_expr,
            label,
            LinearRegression(solver="l-bfgs"),
            1.0,
            (0.0,),
            model_dir,
        )
        return dict(
            rows(
                effects.apply_effects_model(spark.range(30), feature_expr, model_dir),
                "id",
                "prediction",
            )
        )

    predictions = fit_and_predict(str(tmp_path / "filled"))
    assert load_model(str(tmp_path / "filled")).stages[-1].numFeatures == 20
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=effects.HASH_SLOTS
    )
    monkeypatch.setattr(effects, "_fit_encoders", lambda *_: [hasher])
    assert predictions == pytest.approx(fit_and_predict(str(tmp_path / "all")))


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_failed_delivery,
        queries.predict_package_return,
        queries.predict_arrival_time,
    ],
)
def test_hash_slots_controls_number_of_features(spark, data_root, tmp_path, query):
    query(spark, str(data_root / "sf0.001"), model_dir=str(tmp_path), hash_slots=64)
    assert load_model(str(tmp_path)).stages[-1].numFeatures == 64


def test_comment_classifier_accuracy(spark, trips, tmp_path):
    predictions = rows(
        comments.classify_failure_comments(trips, CUTOFF, str(tmp_path)),
        "stated_cause",
        "predicted_cause",
    )
    accuracy = np.mean(
        [label == predicted for label, predicted in predictions if label]
    )
    assert accuracy >= 0.8 and all(predicted for _, predicted in predictions)
    assert read_report(spark, str(tmp_path)).first().accuracy == pytest.approx(accuracy)


def test_comment_classifier_uses_full_text_and_ignores_case(spark, tmp_path):
    # The failure comments are synthetic.
    examples = [("nadie abre", "ausente"), ("quedó en andén", " BODEGA")]
    train_rows = [
        {"failure_comment": text, "failure_reason": reason, "route_started_at": BEFORE}
        for text, reason in examples
    ]
    texts = ["  NADIE ABRE\n", "sin novedad " * 2000 + "quedo en ANDEN", "📦", " "]
    test_rows = [{"failure_comment": text} for text in texts]
    predictions = rows(
        comments.classify_failure_comments(
            make_trips_df(spark, train_rows + test_rows), CUTOFF, str(tmp_path / "a")
        )
    )
    assert predictions[:2] == [(3, None, "Ausente"), (4, None, "Bodega")]
    assert len(predictions) == 3 and predictions[2][2] in ("Ausente", "Bodega")

    untrained_predictions = comments.classify_failure_comments(
        make_trips_df(spark, test_rows[:1]), CUTOFF, str(tmp_path / "b")
    )
    assert rows(untrained_predictions) == [(1, None, None)]


def test_training_time_is_similar_for_long_and_short_comments(spark, tmp_path):
    durations = []
    for word_count in (5, 8000):
        # The failure comment is synthetic.
        example = ("Ausente", " ".join(f"portón{n}" for n in range(word_count)))
        train_df = materialize(
            spark.createDataFrame(
                [example] * 2, "stated_cause string, failure_comment string"
            )
        )
        start_time = perf_counter()
        comments.fit_comment_model(train_df, str(tmp_path))
        durations.append(perf_counter() - start_time)
        assert (
            Warehouse(spark, str(tmp_path)).scan_table("terms").count()
            == 2 * word_count - 1
        )
        assert Warehouse(spark, str(tmp_path)).scan_table(
            "causes"
        ).first().prior == pytest.approx(np.log(2))
    assert durations[1] < 3 * durations[0] + 5


def test_comment_classifier_handles_high_cardinality_labels(spark, tmp_path):
    # The failure comments are synthetic.
    cases = [
        {"failure_comment": f"falla número {n}", "failure_reason": f"Causa {n}"}
        for n in range(150)
    ]
    train_rows = [
        case | {"route_started_at": BEFORE} for case in cases + cases[:1] * 20
    ]
    predictions = rows(
        comments.classify_failure_comments(
            make_trips_df(spark, train_rows + cases), CUTOFF, str(tmp_path)
        )
    )
    assert [predicted for _, _, predicted in predictions] == [
        case["failure_reason"] for case in cases
    ]


def test_demand_forecast_beats_daily_mean_baseline(spark, data_root, tmp_path):
    forecast = queries.forecast_hub_demand(
        spark, str(data_root / "sf0.1"), model_dir=str(tmp_path)
    )
    actual, baseline, predicted = np.array(
        rows(forecast, "actual_trips", "baseline_trips", "forecast_trips")
    ).T
    errors = np.abs(predicted - actual).sum(), np.abs(baseline - actual).sum()
    assert errors[0] <= 0.8 * errors[1]
    assert tuple(read_report(spark, str(tmp_path)).first()) == pytest.approx(
        (actual.sum(), *errors)
    )


def test_demand_forecast_follows_weekly_seasonality_without_leakage(spark):
    offsets = [-7 * week for week in range(1, 11)] * 7 + [-71, 14] + [1] * 30
    trips = [
        {"hub": "CT", "route_started_at": str(CUTOFF + timedelta(offset))}
        for offset in offsets
    ]
    edge_cases = [
        {"hub": "new", "route_started_at": AFTER},
        {"hub": "CT"},
        {"route_started_at": BEFORE},
    ]
    forecast = rows(
        demand.forecast_hub_demand(make_trips_df(spark, trips + edge_cases), CUTOFF)
    )
    assert [row[:4] for row in forecast] == [
        ("CT", CUTOFF + timedelta(n), 30 * (n == 1), 1.0) for n in range(14)
    ]
    assert [row[4] for row in forecast] == pytest.approx([7, 0, 0, 0, 0, 0, 0] * 2)


def test_vehicle_needs_are_derived_from_forecast_and_typical_load(spark):
    mondays = [str(CUTOFF - timedelta(weeks=week)) for week in range(1, 11)]
    trips = [
        {"hub": "CT", "route_started_at": day, "vehicle": f"v{(week + n % 2) % 3}"}
        for week, day in enumerate(mondays)
        for n in range(10)
    ]
    null_vehicle_trip = {"hub": "other", "route_started_at": mondays[0]}
    vehicle_needs = demand.hub_vehicle_needs(
        make_trips_df(spark, [*trips, null_vehicle_trip, {}]), CUTOFF
    )
    actual = rows(vehicle_needs.drop("forecast_trips"))
    assert actual[:2] == [
        ("CT", CUTOFF, 5.0, 3, 2, 2, 0),
        ("CT", CUTOFF + timedelta(1), 5.0, 3, 0, 0, 0),
    ]
    assert actual[14] == ("other", CUTOFF, None, 0, 0, None, None) and len(actual) == 28


def test_license_plates_are_normalized_and_deduplicated_across_hubs(spark):
    hub_plates = [
        ("north", "AB12"),
        ("north", " ab12"),
        ("south", "Ab12"),
        ("south", "CD34"),
        ("south", " "),
    ]
    trips = [
        {"hub": hub, "vehicle": plate, "route_started_at": str(CUTOFF - timedelta(7))}
        for hub, plate in hub_plates
    ]
    vehicle_needs = demand.hub_vehicle_needs(
        make_trips_df(spark, trips), CUTOFF
    ).filter(col("route_day") == CUTOFF)
    assert rows(vehicle_needs, "hub", "fleet", "available") == [
        ("north", 1, 1),
        ("south", 1, 1),
    ]


def test_segments_are_compact_ordered_and_deterministic(trips):
    segmented_df = segments.segment_vehicles(trips)
    matrix = np.array(rows(segmented_df, *segments.FEATURES, "segment"))
    points = (matrix[:, :3] - matrix[:, :3].mean(0)) / matrix[:, :3].std(0)
    labels = matrix[:, 3]
    within_cluster_sse = sum(
        ((points[labels == n] - points[labels == n].mean(0)) ** 2).sum()
        for n in (1, 2, 3)
    )
    assert within_cluster_sse <= 0.5 * (points**2).sum()

    profiles = rows(
        segments.summarize_segments(segmented_df), "avg_undelivered_pct", "segment"
    )
    assert [segment_id for _, segment_id in profiles] == [1, 2, 3]
    assert rows(segments.segment_vehicles(trips.repartition(5))) == rows(segmented_df)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([20, 20, 19], [1, 1]),
        ([30, 20, 30], [1, 2, 1]),
        ([20, 21, 500, 20], [1, 2, 3, 1]),
    ],
)
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, counts, expected):
    trips = [
        {"vehicle": f"v{n}"} for n, count in enumerate(counts) for _ in range(count)
    ]
    assert [
        row[-1] for row in rows(segments.segment_vehicles(make_trips_df(spark, trips)))
    ] == expected
