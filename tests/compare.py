"""Helpers for comparing Spark results with DuckDB results and expected values."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

ROW_TABLES = ("trip_sheet", "return_sheet", "trip_updates", "address_points")


def run_duckdb_query(query: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ROW_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    for got, wanted in zip(actual.schema, expected.schema):
        both_lists = pa.types.is_list(got.type) and pa.types.is_list(wanted.type)
        assert (
            got.type == wanted.type or both_lists
        ), f"{got.name} is {got.type}, expected {wanted.type}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.select(*columns or ["*"]).collect()), key=_nulls_first_key
    )


def _nulls_first_key(row) -> list:
    return [(value is not None, value) for value in row]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        values, key=lambda row: _nulls_first_key(row[i] for i in sort_indices)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
