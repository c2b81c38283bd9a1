import duckdb
import pytest

from doorstep.llm import queries, sql
from doorstep.sources.tables import table_path
from tests.compare import assert_same_rows

STATEMENTS = {
    queries.near_dedup: sql.NEAR_DEDUP,
    queries.substring_dedup: sql.SUBSTRING_DEDUP,
    queries.decontamination: sql.DECONTAMINATION,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in (queries.DOCUMENTS, queries.BENCHMARK):
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        assert_same_rows(
            query(spark, sample_dir).toArrow(),
            connection.sql(STATEMENTS[query]).to_arrow_table(),
        )
