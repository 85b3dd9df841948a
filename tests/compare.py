"""Helpers for converting rows between Python and Spark and comparing results regardless of row order."""

import os
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterwire.sources.inputs import SCHEMAS


def make_frame(spark, row_schema: str, rows):
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(row_schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def rows_of(frame) -> list[dict]:
    return frame.toArrow().to_pylist()


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def _to_comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(frame, expected: list[dict], ignore=()) -> None:
    """Assert that the DataFrame has exactly the expected rows, ignoring row order and extra columns in ``expected``."""
    columns = [name for name in frame.columns if name not in ignore]

    def to_multiset(rows):
        return Counter(
            tuple(_to_comparable(row[name]) for name in columns) for row in rows
        )

    actual_counts = to_multiset(rows_of(frame))
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus and {len(missing)} lacking rows of {columns}\n"
        f"surplus: {str(unexpected[:2])[:1500]}\nlacking: {str(missing[:2])[:1500]}"
    )
