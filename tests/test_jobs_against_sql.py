"""Every job with a DuckDB reference query returns exactly the same result as that query."""

import pytest

from rosterwire.plans.catalog import JOBS, sql_statements
from tests.compare import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize("name", sql_statements())
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_duckdb_query(sql_statements()[name], data_dir)
    result_df = JOBS[name](spark, data_dir)
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())
