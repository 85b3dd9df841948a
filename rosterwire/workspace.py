"""Storage and caching of intermediate job results."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rosterwire import files

_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16
# Shuffle files are not read again once an intermediate is written, but by default they remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_intermediates_to_remove: ContextVar[list[files.ManagedDirectory]] = ContextVar(
    "steps_to_remove"
)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterwire-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{shared_folder(spark)}/run-{uuid4().hex}"


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _write_intermediate(
    frame: DataFrame,
    cleanup_dirs: list[files.ManagedDirectory],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    spark = frame.sparkSession
    directory = files.ManagedDirectory(spark, shared_folder(spark), "step")
    cleanup_dirs.append(directory)
    with sql_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(
            directory.path, partitionBy=list(partition_by) or None, compression="zstd"
        )
    return spark.read.schema(frame.schema).parquet(directory.path)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, truncating its lineage.

    The files survive executor loss and are only cleaned up if written within :func:`temporary_steps`.
    """
    return _write_intermediate(frame, _intermediates_to_remove.get([]), partition_by)


def materialize_in_files(frame: DataFrame, rows_per_file: int) -> DataFrame:
    """Like :func:`materialize`, but caps rows per file and changes no session settings visible to other threads."""
    spark = frame.sparkSession
    directory = files.ManagedDirectory(spark, shared_folder(spark), "step")
    _intermediates_to_remove.get([]).append(directory)
    frame.write.option("maxRecordsPerFile", rows_per_file).parquet(
        directory.path, compression="zstd"
    )
    return spark.read.schema(frame.schema).parquet(directory.path)


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the files that :func:`materialize` wrote in this context, invalidating their DataFrames.

    Yields a function for materializing results that must outlive the context.
    """
    outer_cleanup_dirs = _intermediates_to_remove.get([])
    cleanup_dirs: list[files.ManagedDirectory] = []
    token = _intermediates_to_remove.set(cleanup_dirs)
    try:
        yield lambda result: _write_intermediate(result, outer_cleanup_dirs)
    finally:
        _intermediates_to_remove.reset(token)
        for directory in cleanup_dirs:
            directory.remove()


def materialize_for_join(frame: DataFrame) -> tuple[DataFrame, str]:
    """Materialize a DataFrame of strings and small values, and choose a join hint from its estimated in-memory size.

    Spark would use the on-disk size, and crew data compresses so well that millions of rows can appear broadcastable.
    """
    materialized = materialize(frame)
    if frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return materialized, "merge"
    string_size_exprs = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in frame.dtypes
        if dtype == "string"
    )
    row_size_expr = " + ".join(
        [f"{_BYTES_PER_FIELD * len(frame.columns)}L", *string_size_exprs]
    )
    n_bytes = materialized.selectExpr(f"sum({row_size_expr})").first()[0] or 0
    return materialized, "broadcast" if n_bytes <= _MAX_BROADCAST_BYTES else "merge"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
