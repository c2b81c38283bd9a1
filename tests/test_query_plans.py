"""Test physical plan properties that determine query scalability."""

import re

import pytest

from doorstep.cli import QUERIES

DECLARATIVE_QUERIES = """silver_trips silver_returns deduplicate_returns delivery_kpis merchant_kpis vehicle_kpis
    return_reason_kpis calendar_dim trip_fact route_dim fact_with_calendar fold_region_names region_coverage
    return_reason_mix kpi_cube rolling_merchant_service daily_overdue_backlog first_attempt_success order_fulfilment
    route_scorecard repeat_failure_addresses returns_traced_to_trips merchant_return_cohorts""".split()


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(plan, name):
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan(name)
    )


@pytest.mark.parametrize(
    "name", ["silver_trips", "silver_returns", "trip_fact", "volume_validation"]
)
def test_cleaning_needs_no_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "merchant_kpis",
        "vehicle_kpis",
        "order_fulfilment",
        "route_scorecard",
        "kpi_cube",
    ],
)
def test_trips_are_scanned_once(plan, name):
    assert plan(name).count("ReadSchema") == 1


def test_cube_does_not_shuffle_routes_per_grouping_level(plan):
    shuffles = [
        line for line in plan("kpi_cube").splitlines() if "hashpartitioning" in line
    ]
    assert len(shuffles) == 3 and not any(
        "grouping_level" in line and "route_id" in line for line in shuffles
    )


def test_cube_does_not_aggregate_by_route_and_grouping_level(plan):
    groupings = re.findall(r"Keys \[\d+\]: (.*)", plan("kpi_cube"))
    assert groupings and not any(
        "grouping_level" in keys and "route_id" in keys for keys in groupings
    )


def test_unused_columns_are_pruned(plan):
    assert re.findall(r"ReadSchema: (.*)", plan("status_breakdown")) == [
        "struct<estado:string>"
    ]
    assert "Expand" not in plan("merchant_comparison") and "idruta" not in plan(
        "merchant_comparison"
    )


def test_null_filter_on_cleaned_column_is_pushed_down(plan):
    assert "PushedFilters: [IsNotNull(commerce)]" in plan("merchant_kpis")


def test_top_n_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("top_return_reasons")
