"""Helpers for running checkpointed streaming queries."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterwire.sinks.batches import Batch
from rosterwire.workspace import is_local_mode

BatchHandler = Callable[[DataFrame, Batch], None]

_STATE_STORE = "spark.sql.streaming.stateStore"
# These queries never evict keys, so store their state on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
# A checkpoint permanently fixes the state partition count, and a cluster may still be scaling up when a query starts.
_MIN_CLUSTER_PARTITIONS = 200


def _query_settings(spark: SparkSession) -> dict[str, str]:
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = (
        n_cores if is_local_mode(spark) else max(n_cores, _MIN_CLUSTER_PARTITIONS)
    )
    return {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(n_partitions),
    }


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def build_writer(
    stream: DataFrame, checkpoint_dir: str, interval_seconds: float | None = None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval_seconds``, or processes available input and stops if unset."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    if interval_seconds:
        return writer.trigger(
            processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )
    return writer.trigger(availableNow=True)


def start(
    stream: DataFrame,
    batch_handler: BatchHandler,
    checkpoint_dir: str,
    interval_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. After a restart, ``batch_handler`` may receive the last batch again."""
    query_id: Future[str] = Future()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, Batch(query_id.result(), batch_id))

    with _temporary_defaults(stream.sparkSession, _query_settings(stream.sparkSession)):
        query = (
            build_writer(stream, checkpoint_dir, interval_seconds)
            .foreachBatch(on_batch)
            .outputMode(output_mode)
            .start()
        )
    query_id.set_result(query.id)
    return query


def run_query(
    stream: DataFrame,
    batch_handler: BatchHandler,
    out_dir: str,
    interval_seconds: float | None = None,
    output_mode: str = "append",
) -> None:
    """Run a query until it terminates, storing its checkpoint under ``out_dir``."""
    start(
        stream, batch_handler, f"{out_dir}/checkpoint", interval_seconds, output_mode
    ).awaitTermination()
