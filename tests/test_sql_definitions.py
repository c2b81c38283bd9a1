"""Compare each query with its reference SQL on sample, dirty ("hostile") and empty data.

Queries without reference SQL are smoke-tested on dirty and empty data; dedicated tests verify their results.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from doorstep.cli import QUERIES
from tests.builders import write_data_folder, write_dirty_data_folder
from tests.compare import assert_same_rows, run_duckdb_query
from tests.conftest import MULTI_PARTITION_SETTINGS


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "hostile": write_dirty_data_folder(tmp_path_factory.mktemp("hostile")),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single case is too small to use all cores."""

    def run_query(name, data):
        session = spark.newSession()
        for key, value in MULTI_PARTITION_SETTINGS.items() if data == "hostile" else ():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    assert_same_rows(
        results[name, data].result(),
        run_duckdb_query(get_reference_sql(name), folders[data]),
    )


@pytest.mark.parametrize("data", ["hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_handles_dirty_and_empty_data(results, name, data):
    result = results[name, data].result()
    if data == "empty" and "row_count" in result.column_names:
        for row in result.to_pylist():
            assert row["row_count"] == (
                1 if row["table_name"] == "gold_delivery_kpis" else 0
            )
    elif data == "empty" and "fact_rows" in result.column_names:
        assert [set(row.values()) for row in result.to_pylist()] == [{0, None}]
    elif data == "empty":
        assert len(result) == 0
