"""Retention for the crew table: archive old history while preserving each leg's current crew."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterwire import files, schema
from rosterwire.operators.legs import split_expired
from rosterwire.sinks.parquet import (
    latest_version_number,
    publish,
    read_folders,
    read_published,
    write_atomically,
)
from rosterwire.sources.inputs import read_crew_table
from rosterwire.workspace import output_folder, temporary_steps

_CUTOFF_FILE = "_cutoff"


def crew_history_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Archive superseded versions last written before ``cutoff`` and return all rows, labeled by ``tier``.

    The first run reads the crew table in the data directory; later runs read the live table in the output directory.
    Each run writes its archive partition before replacing the live table. If it is interrupted between these steps,
    the next run resumes it with the original cutoff.
    """
    output_path = output_folder(spark, out_dir)
    live_path = f"{output_path}/crew_table"
    archive_path = f"{output_path}/archive"

    def next_partition_path() -> str:
        return f"{archive_path}/run={latest_version_number(spark, live_path) + 1}"

    def archive_expired(run_cutoff: datetime) -> None:
        is_first_run = not latest_version_number(spark, live_path)
        crew_df = (
            read_crew_table(spark, data_dir)
            if is_first_run
            else read_published(spark, live_path, schema.CREW_TABLE)
        )
        with temporary_steps():
            expired_df, retained_df = split_expired(crew_df, run_cutoff)
            if not files.exists(spark, next_partition_path()):
                write_atomically(
                    expired_df,
                    next_partition_path(),
                    side_files={_CUTOFF_FILE: run_cutoff.isoformat()},
                )
            publish(retained_df, live_path)

    if files.exists(spark, next_partition_path()):
        archive_expired(
            datetime.fromisoformat(
                files.read_text(spark, f"{next_partition_path()}/{_CUTOFF_FILE}")
            )
        )
    archive_expired(cutoff)
    archived_df = read_folders(spark, schema.CREW_TABLE, archive_path).selectExpr(
        *schema.TABLE_COLUMNS, "'archive' AS tier"
    )
    return (
        read_published(spark, live_path, schema.CREW_TABLE)
        .withColumn("tier", lit("live"))
        .union(archived_df)
    )
