"""Parquet sink for the crew table, supporting full batch rewrites and incremental streaming upserts."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from rosterwire import files, schema
from rosterwire.operators.members import to_crew_rows
from rosterwire.operators.messages import with_rejected_text
from rosterwire.operators.upsert import (
    arrival_order,
    to_writes,
    deduplicate_writes,
    upsert_in_any_order,
    written_rows,
)
from rosterwire.sinks.batches import (
    COMPACT_EVERY,
    GRACE_SECONDS,
    Batch,
    MergeOnReadTable,
)
from rosterwire.sinks.parquet import publish, read_folders
from rosterwire.workspace import cached, temporary_steps

_WRITES_SCHEMA = f"{schema.CREW_TABLE}, write_order ARRAY<BIGINT>"
_SNAPSHOT_SCHEMA = f"{_WRITES_SCHEMA}, first_order ARRAY<BIGINT>"
# Up to this size on disk, shuffling all pending writes is faster than identifying those that need a shuffle.
_FEW_WRITES_BYTES = 16 * 1024 * 1024


def publish_merged(merged_df: DataFrame, output_path: str) -> DataFrame:
    """Publish an upsert result as ``crew_table`` and its upserted rows as ``written_rows``, returning the latter."""
    written_df = publish(written_rows(merged_df), f"{output_path}/written_rows")
    publish(
        merged_df.filter("NOT written").drop("written").union(written_df),
        f"{output_path}/crew_table",
    )
    return written_df


class CrewTable(MergeOnReadTable):
    """A merge-on-read crew table. Committing a batch neither reads nor shuffles the existing table.

    Snapshots track each row's first and last write, so writes are applied by ``write_order`` regardless of batch
    boundaries or compaction timing. Automatic compaction runs in the background.
    A new table is initialized from the rows at ``seed``, which are read in place until the first compaction.
    ``clock`` sets a fixed audit timestamp for messages stored through :meth:`storing`; it defaults to the batch's
    processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: str | None = None,
        clock: datetime | None = None,
        compact_every: int = COMPACT_EVERY,
        grace_seconds: float = GRACE_SECONDS,
    ) -> None:
        super().__init__(spark, path, _WRITES_SCHEMA, compact_every, grace_seconds)
        self._clock = clock
        self._seed_file = f"{path}/_seed"
        if seed and not self._seed():
            files.write_text(spark, self._seed_file, files.qualify_path(spark, seed))

    def _seed(self) -> str | None:
        return (
            files.read_text(self.spark, self._seed_file)
            if files.exists(self.spark, self._seed_file)
            else None
        )

    def _merge(
        self,
        snapshot_path: str | None,
        changes_df: DataFrame | None,
        eager: bool = False,
    ) -> DataFrame:
        base_path = snapshot_path or self._seed()
        if base_path is None and changes_df is not None:
            return deduplicate_writes(changes_df, first_order=F.min("write_order"))
        base_df = read_folders(self.spark, _SNAPSHOT_SCHEMA, base_path)
        return (
            base_df
            if changes_df is None
            else upsert_in_any_order(
                base_df, changes_df, self._are_many(changes_df), eager
            )
        )

    def _next_snapshot(
        self, snapshot_path: str | None, changes_df: DataFrame | None
    ) -> DataFrame:
        return self._merge(snapshot_path, changes_df, eager=True)

    def _are_many(self, changes_df: DataFrame) -> bool:
        batch_paths = {
            unquote(uri.rpartition("/")[0]) for uri in changes_df.inputFiles()
        }
        return (
            sum(files.size(self.spark, batch_path) for batch_path in batch_paths)
            > _FEW_WRITES_BYTES
        )

    def compact(self) -> None:
        with temporary_steps():
            super().compact()

    def read(self, eager: bool = False) -> DataFrame:
        """Return the current rows. By default the read is lazy: it triggers no Spark job and writes no data.

        An ``eager`` read reduces table scans by first materializing the keys that pending writes may affect.
        """
        current_df = (
            self._merge(*self._parts(), eager=True) if eager else super().read()
        )
        return current_df.drop("write_order", "first_order")

    def read_written(self) -> DataFrame:
        """Return only the rows inserted or updated by a stream."""
        return (
            super()
            .read()
            .filter(col("write_order").isNotNull())
            .drop("write_order", "first_order")
        )

    def commit(self, changes_df: DataFrame, batch: Batch) -> None:
        """Append writes to the change log. ``write_order`` must be an array of integers."""
        # Keep write_order unique even if an endpoint delivers the same file twice.
        tie_breaker = xxhash64(
            lit(batch.stream_id), lit(batch.batch_id), monotonically_increasing_id()
        )
        super().commit(
            changes_df.withColumn(
                "write_order", array_append("write_order", tie_breaker)
            ),
            batch,
        )

    @contextmanager
    def storing(self, parsed_df: DataFrame, batch: Batch) -> Iterator[DataFrame]:
        """Store crew rows from successfully parsed messages and yield the results. This sink never rejects rows."""
        with cached(with_rejected_text(parsed_df)) as result_df:
            crew_df = to_crew_rows(result_df, *schema.ARRIVAL_ORDER)
            self.commit(
                to_writes(
                    crew_df, arrival_order(), lit(self._clock or datetime.now(UTC))
                ),
                batch,
            )
            yield result_df.withColumn("error", lit(None).cast("string"))
