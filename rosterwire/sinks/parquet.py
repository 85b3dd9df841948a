"""Versioned Parquet tables that are replaced atomically, so readers never see partial writes.

Data is staged next to its destination and renamed into place. Nothing is overwritten or deleted:
replacing a table adds a version, and expiring old versions is left to the storage retention policy.
"""

import json
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterwire import files

log = logging.getLogger(__name__)

# Subdirectory that holds a streaming table's change log.
CHANGES_DIR = "changes"


def write_atomically(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    side_files: Mapping[str, str] | None = None,
) -> files.ManagedDirectory:
    """Atomically write a DataFrame and any small sidecar files (``side_files``) to a new directory."""
    spark = df.sparkSession
    directory = files.ManagedDirectory.hidden_beside(spark, path)
    df.write.save(
        directory.path, format=file_format, partitionBy=list(partition_by) or None
    )
    for name, text in (side_files or {}).items():
        files.overwrite_text(spark, f"{directory.path}/{name}", text)
    directory.move_into_place(path)
    return directory


def latest_version_number(spark: SparkSession, table_path: str) -> int:
    """Return the table's latest version number (starting at 1), or 0 if it has no versions."""
    return max(
        (
            int(name[1:])
            for name in files.names(spark, table_path)
            if re.fullmatch("v[0-9]{9}", name)
        ),
        default=0,
    )


def _version_path(table_path: str, version: int) -> str:
    return f"{table_path}/v{version:09d}"


def latest_version_path(spark: SparkSession, table_path: str) -> str | None:
    """Return the path of the table's latest version, or ``None`` if it has no versions."""
    version = latest_version_number(spark, table_path)
    return _version_path(table_path, version) if version else None


def next_version_path(spark: SparkSession, table_path: str) -> str:
    return _version_path(table_path, latest_version_number(spark, table_path) + 1)


def version_paths_up_to(version_path: str) -> list[str]:
    """Return the paths of all versions up to and including the given one."""
    table_path, _, last_version = version_path.rpartition("/v")
    return [
        _version_path(table_path, version)
        for version in range(1, int(last_version) + 1)
    ]


def publish(
    df: DataFrame, table_path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace a table's contents by writing a new version, and return a DataFrame that reads it."""
    spark = df.sparkSession
    if files.exists(spark, f"{table_path}/{CHANGES_DIR}"):
        raise ValueError(
            f"{table_path} is kept by a stream, whose batches would be applied twice; publish elsewhere"
        )
    version_path = next_version_path(spark, table_path)
    write_atomically(df, version_path, partition_by)
    published_df = spark.read.schema(df.schema).parquet(version_path)
    return published_df.selectExpr(*df.columns) if partition_by else published_df


def read_folders(spark: SparkSession, row_schema: str, *paths: str | None) -> DataFrame:
    """Read the given Parquet paths, skipping ``None``. Return an empty DataFrame if no paths remain."""
    return spark.read.schema(row_schema).parquet(*filter(None, paths))


def read_published(spark: SparkSession, table_path: str, row_schema: str) -> DataFrame:
    """Read the table's latest version, or return an empty DataFrame if it has no versions."""
    return read_folders(spark, row_schema, latest_version_path(spark, table_path))


def write_report(
    spark: SparkSession, output_path: str, **metrics: float | None
) -> None:
    """Log a run's summary metrics and save them as a new versioned JSON file in ``output_path/report``."""
    log.info("%s: %s", output_path, metrics)
    files.write_text(
        spark, next_version_path(spark, f"{output_path}/report"), json.dumps(metrics)
    )


def read_report(spark: SparkSession, output_path: str) -> dict[str, float | None]:
    """Return the metrics of the latest run that wrote to ``output_path``."""
    report_path = latest_version_path(spark, f"{output_path}/report")
    return json.loads(files.read_text(spark, report_path)) if report_path else {}
