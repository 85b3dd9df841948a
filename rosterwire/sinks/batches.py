"""Streaming table sinks with idempotent micro-batch commits."""

import json
import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterwire import files
from rosterwire.sinks.parquet import (
    CHANGES_DIR,
    latest_version_path,
    next_version_path,
    read_folders,
    version_paths_up_to,
    write_atomically,
)

log = logging.getLogger(__name__)

COMPACT_EVERY = 500
GRACE_SECONDS = 24 * 3600

# Snapshot sidecar file that records the last included batch ID for each stream.
_INCLUDED_BATCHES_FILE = "_included_batches.json"
_BATCHES_PER_PARTITION = 1000


@dataclass(frozen=True, order=True)
class Batch:
    """Identifies a micro-batch. Batch IDs reset with every new checkpoint; stream IDs are unique."""

    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class _ChangeLog:
    """A change log with one directory per batch, in partitions of 1,000 so that listings can skip old batches."""

    spark: SparkSession
    path: str
    row_schema: str
    file_format: str

    def folder(self, batch: Batch) -> str:
        span = batch.batch_id // _BATCHES_PER_PARTITION
        return f"{self.path}/stream_id={batch.stream_id}/span={span}/batch_id={batch.batch_id}"

    def _values(self, path: str, column: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in files.names(self.spark, path)
            if name.startswith(f"{column}=")
        ]

    def holds(self, batch: Batch) -> bool:
        return files.exists(self.spark, self.folder(batch))

    def append(self, df: DataFrame, batch: Batch) -> files.ManagedDirectory | None:
        """Write a batch and return its new directory, or ``None`` if the batch already exists."""
        if not self.holds(batch):
            return write_atomically(
                df, self.folder(batch), file_format=self.file_format
            )
        # A streaming aggregation commits its state when evaluated, so even a replayed batch must be consumed.
        df.write.format("noop").mode("append").save()
        return None

    def read_batches(self, batches: Iterable[Batch]) -> DataFrame:
        """Read the given batches, including the ``stream_id`` and ``batch_id`` columns."""
        read_schema = (
            f"{self.row_schema}, stream_id STRING, span BIGINT, batch_id BIGINT"
        )
        batch_paths = [self.folder(batch) for batch in batches]
        return self.spark.read.load(
            batch_paths, self.file_format, read_schema, basePath=self.path
        ).drop("span")

    def batches_after(self, last_batch_ids: Mapping[str, int]) -> list[Batch]:
        batches = []
        for stream_id in self._values(self.path, "stream_id"):
            stream_path, first_id = (
                f"{self.path}/stream_id={stream_id}",
                last_batch_ids.get(stream_id, -1) + 1,
            )
            spans = (
                span
                for span in map(int, self._values(stream_path, "span"))
                if span >= first_id // _BATCHES_PER_PARTITION
            )
            batch_ids = (
                int(value)
                for span in spans
                for value in self._values(f"{stream_path}/span={span}", "batch_id")
            )
            batches += [
                Batch(stream_id, batch_id)
                for batch_id in batch_ids
                if batch_id >= first_id
            ]
        return sorted(batches)


class MergeOnReadTable(ABC):
    """A merge-on-read table that stays up to date while each batch writes only its own rows.

    Subclasses define how the latest snapshot is merged with the changes logged since. Compaction runs in the
    background once ``compact_every`` batches are pending. Directories superseded by a compaction are deleted after
    ``grace_seconds``, giving active readers time to finish. Only directories written by this instance are deleted;
    those from earlier runs are retained.
    """

    _change_format = "parquet"
    _replaces_snapshots = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        change_schema: str,
        compact_every: int = COMPACT_EVERY,
        grace_seconds: float = GRACE_SECONDS,
    ) -> None:
        self.spark = spark
        self.path = path
        self._changes = _ChangeLog(
            spark, f"{path}/{CHANGES_DIR}", change_schema, self._change_format
        )
        self._compact_every = compact_every
        self._grace_seconds = grace_seconds
        self._compacting = threading.Lock()
        self._bookkeeping = threading.Lock()
        self._background = ThreadPoolExecutor(1, "compaction")
        self._waiting: set[Batch] | None = None
        self._own_changes: dict[Batch, files.ManagedDirectory] = {}
        self._own_snapshots: list[files.ManagedDirectory] = []
        self._replaced: list[tuple[float, list[files.ManagedDirectory]]] = []

    @abstractmethod
    def _merge(
        self, snapshot_path: str | None, changes_df: DataFrame | None
    ) -> DataFrame:
        """Apply the changes to the snapshot and return the merged rows. Either argument may be ``None``."""

    def _next_snapshot(
        self, snapshot_path: str | None, changes_df: DataFrame | None
    ) -> DataFrame:
        return self._merge(snapshot_path, changes_df)

    def _read_changes(self, batches: list[Batch]) -> DataFrame | None:
        return (
            self._changes.read_batches(batches).drop("stream_id", "batch_id")
            if batches
            else None
        )

    def _listed(self) -> tuple[str | None, dict[str, int], list[Batch]]:
        """Return the latest snapshot path, the last committed batch ID per stream, and the uncompacted batches."""
        snapshot_path = latest_version_path(self.spark, self.path)
        last_compacted_ids = {}
        if snapshot_path and files.exists(
            self.spark, f"{snapshot_path}/{_INCLUDED_BATCHES_FILE}"
        ):
            last_compacted_ids = json.loads(
                files.read_text(self.spark, f"{snapshot_path}/{_INCLUDED_BATCHES_FILE}")
            )
        pending = self._changes.batches_after(last_compacted_ids)
        return (
            snapshot_path,
            last_compacted_ids | {batch.stream_id: batch.batch_id for batch in pending},
            pending,
        )

    def _parts(self) -> tuple[str | None, DataFrame | None]:
        snapshot_path, _, pending = self._listed()
        return snapshot_path, self._read_changes(pending)

    def batches(self) -> list[Batch]:
        """Return the batches pending compaction."""
        return self._listed()[2]

    def last_batch_ids(self) -> dict[str, int]:
        """Return each stream's last batch ID, whether pending or compacted."""
        return self._listed()[1]

    def commit(self, changes_df: DataFrame, batch: Batch) -> None:
        """Commit a batch of changes atomically. Commits are idempotent, even after the batch is compacted."""
        self._after_commit(self._changes.append(changes_df, batch), batch)

    def _after_commit(
        self, batch_dir: files.ManagedDirectory | None, batch: Batch
    ) -> None:
        with self._bookkeeping:
            self._waiting = (
                set(self.batches()) if self._waiting is None else self._waiting
            )
            if batch_dir:
                self._own_changes[batch] = batch_dir
                self._waiting.add(batch)
            should_compact = len(self._waiting) >= self._compact_every
            if should_compact:
                self._waiting = set()
        self._remove_expired()
        if should_compact:
            self._compact_unattended()

    def read(self) -> DataFrame:
        """Return the current rows as a lazy DataFrame, without triggering a Spark job or writing data."""
        return self._merge(*self._parts())

    def _compact_unattended(self) -> None:
        def log_failure(future: Future) -> None:
            if error := future.exception():
                log.error(
                    "%s stays as it is until its next compaction, since this one failed: %s",
                    self.path,
                    error,
                )

        self._background.submit(self.compact).add_done_callback(log_failure)

    def compact(self) -> None:
        """Compact pending changes into a new snapshot. Safe to run concurrently with streams and readers."""
        with self._compacting:
            version_path = next_version_path(self.spark, self.path)
            snapshot_path, last_batch_ids, pending = self._listed()
            if pending or not snapshot_path:
                df = self._next_snapshot(snapshot_path, self._read_changes(pending))
                self._retire(
                    write_atomically(
                        df,
                        version_path,
                        side_files={_INCLUDED_BATCHES_FILE: json.dumps(last_batch_ids)},
                    ),
                    last_batch_ids,
                )
        self._remove_expired()

    def _retire(
        self, snapshot_dir: files.ManagedDirectory, last_batch_ids: Mapping[str, int]
    ) -> None:
        with self._bookkeeping:
            compacted = [
                batch
                for batch in self._own_changes
                if batch.batch_id <= last_batch_ids.get(batch.stream_id, -1)
            ]
            obsolete_dirs = [
                *self._own_snapshots,
                *map(self._own_changes.pop, compacted),
            ]
            self._own_snapshots = [snapshot_dir] if self._replaces_snapshots else []
            self._replaced.append(
                (time.monotonic() + self._grace_seconds, obsolete_dirs)
            )

    def _remove_expired(self) -> None:
        with self._bookkeeping:
            while self._replaced and self._replaced[0][0] <= time.monotonic():
                for expired_dir in self._replaced.pop(0)[1]:
                    expired_dir.remove()


class BatchLog(MergeOnReadTable):
    """An append-only table with exactly-once batch writes. Reads include ``stream_id`` and ``batch_id``.

    Snapshots are incremental: each contains only the batches since the previous one. This compacts months of
    one-second batches into a small number of files without rewriting any row more than once.
    """

    _replaces_snapshots = False

    def _read_changes(self, batches: list[Batch]) -> DataFrame | None:
        return self._changes.read_batches(batches) if batches else None

    def _merge(
        self, snapshot_path: str | None, changes_df: DataFrame | None
    ) -> DataFrame:
        read_schema = f"{self._changes.row_schema}, stream_id STRING, batch_id BIGINT"
        snapshot_df = read_folders(
            self.spark,
            read_schema,
            *(version_paths_up_to(snapshot_path) if snapshot_path else ()),
        )
        return (
            snapshot_df if changes_df is None else snapshot_df.unionByName(changes_df)
        )

    def _next_snapshot(
        self, snapshot_path: str | None, changes_df: DataFrame | None
    ) -> DataFrame:
        return self._merge(None, changes_df).hint("rebalance")

    def holds(self, batch: Batch) -> bool:
        """Check whether a batch was committed. Only reliable for batches recent enough to be replayed."""
        return self._changes.holds(batch)

    def append(self, df: DataFrame, batch: Batch) -> None:
        self.commit(df, batch)


class MetricsLog(BatchLog):
    """A log of per-batch metrics, written directly as JSON to avoid a Spark job."""

    _change_format = "json"

    def note(self, records: Iterable[dict], batch: Batch) -> None:
        batch_dir = files.ManagedDirectory.hidden_beside(
            self.spark, self._changes.folder(batch)
        )
        files.overwrite_text(
            self.spark,
            f"{batch_dir.path}/figures.json",
            "\n".join(map(json.dumps, records)),
        )
        batch_dir.move_into_place(self._changes.folder(batch))
        self._after_commit(batch_dir, batch)


class ReducedTable(MergeOnReadTable):
    """A merge-on-read table that applies ``reduce`` to select the current rows from any mix of old and new rows.

    The stream may read the table in every batch, so compaction runs synchronously between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        row_schema: str,
        reduce: Callable[[DataFrame], DataFrame],
        compact_every: int = COMPACT_EVERY,
        grace_seconds: float = GRACE_SECONDS,
    ) -> None:
        super().__init__(spark, path, row_schema, compact_every, grace_seconds)
        self._row_schema = row_schema
        self._reduce = reduce

    def _all_rows(
        self, snapshot_path: str | None, changes_df: DataFrame | None
    ) -> DataFrame:
        snapshot_df = read_folders(self.spark, self._row_schema, snapshot_path)
        return (
            snapshot_df if changes_df is None else snapshot_df.unionByName(changes_df)
        )

    def _merge(
        self, snapshot_path: str | None, changes_df: DataFrame | None
    ) -> DataFrame:
        return self._reduce(self._all_rows(snapshot_path, changes_df))

    def _compact_unattended(self) -> None:
        self.compact()

    def unreduced(self) -> DataFrame:
        """Return both current and superseded rows so that callers can filter before reducing."""
        return self._all_rows(*self._parts())
