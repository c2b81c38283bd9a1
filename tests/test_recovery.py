"""Test that multi-stage queries return the same rows when Spark recomputes stages."""

import pytest

from doorstep.analysis import queries as analysis
from doorstep.analysis.sql import LINKED_CONSIGNMENTS
from doorstep.incremental import queries as incremental
from doorstep.incremental.sql import TRIP_STATUS_HISTORY
from doorstep.reports import queries as reports
from doorstep.reports.sql import MERCHANT_CONCENTRATION
from tests.builders import write_dirty_data_folder
from tests.compare import assert_same_rows, run_duckdb_query
from tests.faults import losing_shuffle_output

STATEMENTS = {
    analysis.linked_consignments: LINKED_CONSIGNMENTS,
    incremental.trip_status_history: TRIP_STATUS_HISTORY,
    reports.merchant_concentration: MERCHANT_CONCENTRATION,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_recovers_from_lost_shuffle_output(spark, spread_out, tmp_path, query):
    data_dir = write_dirty_data_folder(tmp_path)
    with losing_shuffle_output(spark):
        result = query(spark, data_dir).toArrow()
    assert_same_rows(result, run_duckdb_query(STATEMENTS[query], data_dir))
