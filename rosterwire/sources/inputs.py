"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

import re
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rosterwire import files, schema
from rosterwire.sinks.crew_table import CrewTable

SCHEMAS = {
    "queue_text": schema.QUEUE_TEXT,
    "queue_bytes": schema.QUEUE_BYTES,
    "crew_records": schema.CREW_RECORDS,
    "crew_updates": schema.CREW_UPDATES,
    "crew_table": schema.CREW_TABLE,
    "failed_messages": schema.FAILED_MESSAGES,
}
_BYTES_PER_CORE = 128 * 1024 * 1024


@dataclass(frozen=True)
class BatchLimit:
    """Maximum micro-batch size for a file source, as a number of files or bytes on disk."""

    n_files: int | None = None
    n_bytes: int | None = None

    @classmethod
    def for_cores(cls, spark: SparkSession) -> Self:
        """Return a byte limit sized for one task per core."""
        return cls(n_bytes=spark.sparkContext.defaultParallelism * _BYTES_PER_CORE)


NO_LIMIT = BatchLimit()


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_crew_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``crew_table.parquet``, falling back to the crew table that a job wrote to ``data_dir``."""
    sink_path = f"{data_dir}/crew_table"
    if not files.exists(spark, input_path(data_dir, "crew_table")) and files.exists(
        spark, sink_path
    ):
        return CrewTable(spark, sink_path).read()
    return read_input(spark, data_dir, "crew_table")


def stream_input(
    spark: SparkSession, data_dir: str, table: str, limit: BatchLimit = NO_LIMIT
) -> DataFrame:
    return stream_files(spark, input_path(data_dir, table), SCHEMAS[table], limit)


def stream_files(
    spark: SparkSession,
    path: str,
    row_schema: str,
    limit: BatchLimit = NO_LIMIT,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and newly arriving files from a directory."""
    trigger_limits = {
        "maxFilesPerTrigger": limit.n_files,
        "maxBytesPerTrigger": limit.n_bytes,
    }
    options = {name: value for name, value in trigger_limits.items() if value}
    # The default maxFileAge would silently skip files moved in with a modification time over a week old.
    reader = (
        spark.readStream.format(file_format)
        .schema(row_schema)
        .options(maxFileAge="36500d", **options)
    )
    if files.is_file(spark, path):
        # The file source rejects a single-file path but accepts a glob that matches only that file.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    return reader.load(path)
