"""Segment vehicles by trip count, on-time rate and failure rate, using k-means rather than fixed thresholds."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    posexplode,
    rint,
    stddev_pop,
    struct,
    transform,
    xxhash64,
)

from doorstep.functions.measures import flag_rate
from doorstep.operators.grouping import aggregate_by_key
from doorstep.scratch import materialize

FEATURES = ("trips", "on_time_pct", "undelivered_pct")
RESTARTS = 8
# K-means stops when no restart reduces its cost by more than this fraction.
CONVERGENCE_TOLERANCE = 1e-3
# Quantize coordinates to whole thousandths of a standard deviation so that sums do not depend on summation order.
_STEPS = 1000

Centroids = Sequence[Sequence[float]]


def segment_vehicles(
    trips: DataFrame, num_segments: int = 3, min_trips: int = 20
) -> DataFrame:
    """Assign a k-means ``segment`` to each vehicle with enough trips, numbered from 1 by ascending failure rate.

    Initial centroids are sampled by vehicle hash, and each iteration updates all restarts in one aggregation.
    The result is therefore deterministic, regardless of the number of vehicles or their partitioning.
    """
    features = [count("*"), flag_rate("is_on_time"), flag_rate("is_undelivered")]
    vehicles = aggregate_by_key(
        trips, "vehicle", [value.alias(name) for name, value in zip(FEATURES, features)]
    )
    vehicles = materialize(vehicles.filter(col("trips") >= min_trips))

    # Round for determinism: floating-point sums depend on summation order.
    moments = (
        array(F.round(avg(name), 9), F.round(stddev_pop(name), 9)) for name in FEATURES
    )
    feature_stats = vehicles.agg(*moments).first()
    if not any(stddev for _, stddev in feature_stats):
        return vehicles.withColumn("segment", lit(1))

    standardized = (
        (col(name) - mean) / (stddev or math.inf)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    points = vehicles.withColumn(
        "point", array(*(rint(value * _STEPS) for value in standardized))
    )
    clustered = points.withColumn(
        "prediction",
        _nearest_centroid(lit(_fit_best_centroids(points, num_segments)))["cluster"],
    )
    clusters = (
        clustered.groupBy("prediction")
        .agg(F.round(avg("undelivered_pct"), 9), F.min("vehicle"))
        .collect()
    )
    ranking = [cluster for cluster, *_ in sorted(clusters, key=lambda row: row[1:])]
    segment = array_position(lit(ranking), col("prediction")).cast("int")
    return clustered.select(*vehicles.columns, segment.alias("segment"))


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the vehicle count and feature means for each segment."""
    means = (avg(name).alias(f"avg_{name}") for name in FEATURES)
    return segmented.groupBy("segment").agg(count("*").alias("vehicles"), *means)


def _fit_best_centroids(points: DataFrame, k: int) -> Centroids:
    """Return the centroids of the restart with the most non-empty clusters, breaking ties by lowest cost."""
    hashed_points = points.groupBy("point").agg(F.min(xxhash64("vehicle")).alias("lot"))
    seed_points = [
        row.point for row in hashed_points.orderBy("lot").limit(k * RESTARTS).collect()
    ]
    centroid_sets = [
        seed_points[start : start + k] for start in range(0, len(seed_points), k)
    ]
    costs = [math.inf] * len(centroid_sets)
    means = array(*(rint(avg(col("point")[axis])) for axis in range(len(FEATURES))))
    while True:
        restart_points = points.select(
            "point", posexplode(lit(centroid_sets)).alias("restart", "centres")
        )
        assignments = restart_points.withColumn(
            "nearest", _nearest_centroid(col("centres"))
        ).groupBy("restart", "nearest.cluster")
        clusters = sorted(
            assignments.agg(
                means.alias("mean"), F.sum("nearest.distance").alias("cost")
            ).collect()
        )
        clusters_by_restart = [
            [cluster for cluster in clusters if cluster.restart == restart]
            for restart in range(len(centroid_sets))
        ]
        previous_costs, costs = costs, [
            sum(cluster.cost for cluster in restart_clusters)
            for restart_clusters in clusters_by_restart
        ]
        if all(
            cost >= (1 - CONVERGENCE_TOLERANCE) * previous_cost
            for cost, previous_cost in zip(costs, previous_costs)
        ):
            return centroid_sets[
                min(
                    range(len(centroid_sets)),
                    key=lambda restart: (
                        -len(clusters_by_restart[restart]),
                        costs[restart],
                    ),
                )
            ]
        centroid_sets = [
            [cluster.mean for cluster in restart_clusters]
            for restart_clusters in clusters_by_restart
        ]


def _nearest_centroid(centroids: Column) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its index as ``cluster``."""

    def distance_to_centroid(centroid: Column, cluster: Column) -> Column:
        distance = sum(
            (col("point")[axis] - centroid[axis]) ** 2 for axis in range(len(FEATURES))
        )
        return struct(distance.alias("distance"), cluster.alias("cluster"))

    return array_min(transform(centroids, distance_to_centroid))
