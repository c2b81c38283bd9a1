"""Test that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, count, count_distinct, date_format

from doorstep.analysis import estimates
from doorstep.layers.queries import silver_trips
from doorstep.layers.star import trip_fact
from doorstep.scratch import materialize
from tests.builders import make_trips_df, write_dirty_data_folder
from tests.compare import rows


@pytest.fixture(scope="module", params=["sample", "hostile"])
def trips(request, spark, data_root, tmp_path_factory):
    use_dirty_data = request.param == "hostile"
    data_dir = (
        write_dirty_data_folder(tmp_path_factory.mktemp("hostile"))
        if use_dirty_data
        else str(data_root / "sf0.1")
    )
    return materialize(silver_trips(spark, data_dir).repartition(6))


def test_distinct_counts_are_within_tolerance_at_every_rollup_level(trips):
    valid_trips = trips.dropna(subset=["hub", "promised_at"]).withColumn(
        "month", date_format("promised_at", "yyyy-MM")
    )
    exact = rows(
        valid_trips.cube("hub", "month").agg(
            count("*"), *map(count_distinct, estimates.COUNTED.values())
        )
    )
    approx = rows(
        estimates.rollup_distinct_counts(materialize(estimates.daily_sketches(trips)))
    )
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    for approx_row, exact_row in zip(approx, exact):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_distinct_counts_exclude_nulls_but_include_empty_strings(spark):
    single_trip = make_trips_df(
        spark, [{"hub": "CT", "promised_at": "2026-03-02", "package_id": ""}]
    )
    assert set(
        rows(
            estimates.rollup_distinct_counts(estimates.daily_sketches(single_trip)),
            "packages",
            "routes",
        )
    ) == {(1, 0)}


def test_delay_quantile_rank_error_is_within_half_a_percent(trips):
    delays = defaultdict(list)
    completed = (
        trips.filter("status = 'Terminado'")
        .select("merchant", "promised_at", "delivered_at")
        .dropna()
    )
    for merchant, promised_at, delivered_at in completed.collect():
        delays[merchant].append((delivered_at - promised_at).total_seconds() / 3600)

    approx = rows(estimates.approx_delay_quantiles(trips))
    assert {row[0]: row[1] for row in approx} == {
        merchant: len(hours) for merchant, hours in delays.items()
    }
    for merchant, n, *quantiles in approx:
        hours = sorted(delays[merchant])
        assert quantiles == sorted(quantiles)
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((prob - 0.005) * n), 1)
            max_rank = min(math.ceil((prob + 0.005) * n), n)
            assert hours[min_rank - 1] - 1e-9 <= estimate <= hours[max_rank - 1] + 1e-9


@pytest.mark.parametrize("sketches_per_merge", [2, 256])
def test_busiest_addresses_include_all_heavy_hitters_and_no_rare_addresses(
    trips, monkeypatch, sketches_per_merge
):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", sketches_per_merge)
    exact = Counter(map(tuple, trips.select("locality", "address").dropna().collect()))
    total = exact.total()
    approx = {
        (locality, address): n
        for locality, address, n in rows(estimates.approx_busiest_addresses(trips))
    }
    assert approx and {key for key, n in exact.items() if n >= 0.002 * total} <= set(
        approx
    )
    for key, estimate in approx.items():
        assert (
            exact[key] >= 0.001 * total and abs(estimate - exact[key]) <= 0.001 * total
        )


def test_stratified_sample_covers_all_strata_and_represents_population(trips):
    stratum_sizes = Counter(rows(trips, "status", "hub"))
    sample = estimates.representative_trip_sample(trip_fact(trips)).collect()
    assert Counter((row.status, row.hub) for row in sample) == {
        key: math.ceil(n / 100) for key, n in stratum_sizes.items()
    }
    assert len({row.row_id for row in sample}) == len(sample)

    total = stratum_sizes.total()
    assert sum(row.weight for row in sample) == pytest.approx(total)
    on_time_rate = sum(row.weight * row.is_on_time for row in sample) / total
    assert on_time_rate == pytest.approx(
        trips.agg(avg("is_on_time")).first()[0], abs=20 / math.sqrt(total)
    )
