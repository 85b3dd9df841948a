"""Tests for compacting append-only tables written by streaming micro-batches."""

import time
from datetime import UTC
from pathlib import Path

import pytest

from rosterwire import files
from rosterwire.sinks.batches import Batch, BatchLog, MetricsLog
from tests import model
from tests.compare import assert_same_rows


def _batch_folders(path: str) -> list[Path]:
    return list(Path(path).glob("**/batch_id=*"))


def _append_batches(log: BatchLog, stream_id: str, *batch_ids: int) -> list[dict]:
    for batch_id in batch_ids:
        log.append(
            log.spark.range(batch_id, batch_id + 1, numPartitions=1),
            Batch(stream_id, batch_id),
        )
    return [
        {"id": batch_id, "stream_id": stream_id, "batch_id": batch_id}
        for batch_id in batch_ids
    ]


def test_compaction_preserves_rows_and_rewrites_each_once(spark, out_dir):
    log = BatchLog(spark, out_dir, "id BIGINT", grace_seconds=0)
    expected = _append_batches(log, "a", 998, 999) + _append_batches(log, "007", 0)
    log.compact()
    expected += _append_batches(log, "a", 1000, 1003)
    log.compact()
    assert not _batch_folders(out_dir) and log.last_batch_ids() == {"a": 1003, "007": 0}
    assert [
        spark.read.parquet(path).count() for path in sorted(log.read().inputFiles())
    ] == [3, 2]

    reopened_log = BatchLog(spark, out_dir, "id BIGINT")
    _append_batches(reopened_log, "a", 1003)
    expected += _append_batches(reopened_log, "a", 1004)
    assert_same_rows(reopened_log.read(), expected)
    assert reopened_log.batches() == [Batch("a", 1004)]


def test_compaction_recovers_from_failure_and_keeps_directories_from_earlier_runs(
    spark, out_dir, monkeypatch
):
    expected = _append_batches(BatchLog(spark, out_dir, "id BIGINT"), "a", 0)
    log = BatchLog(spark, out_dir, "id BIGINT", grace_seconds=0)
    expected += _append_batches(log, "a", 1)

    def fail_move(*_args):
        raise OSError("planned stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned stop"):
        patch.setattr(files, "move_into_place", fail_move)
        log.compact()
    assert_same_rows(log.read(), expected)
    log.compact()
    assert_same_rows(log.read(), expected)
    assert [path.name for path in _batch_folders(out_dir)] == ["batch_id=0"]


def test_metrics_log_auto_compacts_without_breaking_existing_readers(spark, out_dir):
    log = MetricsLog(spark, out_dir, "n BIGINT", compact_every=3)
    for batch_id in range(2):
        log.note([{"n": batch_id}], Batch("a", batch_id))
    pre_compaction_df = log.read()
    log.note([], Batch("a", 2))
    deadline = time.monotonic() + 60
    while log.batches() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert len(log.read().inputFiles()) == 1
    for df in (pre_compaction_df, log.read()):
        assert_same_rows(
            df, [{"n": n, "stream_id": "a", "batch_id": n} for n in range(2)]
        )


def _daily_totals(messages: list[dict]) -> list[dict]:
    groups = model.group_by(
        messages,
        lambda msg: (msg["endpoint"], msg["enqueued_at"].astimezone(UTC).date()),
    )
    totals = []
    for (endpoint, day), group in groups.items():
        stored = [msg for msg in group if msg["record"]]
        totals.append(
            {
                "endpoint": endpoint,
                "day": day,
                "n_stored": len(stored),
                "n_failed": len(group) - len(stored),
                "n_irregular": sum(
                    model.get_frame_status(msg["message"]) != "ok" for msg in group
                ),
                "n_empty": sum(not msg["rows"] for msg in stored),
                "n_rows": sum(len(msg["rows"]) for msg in stored),
                "n_dummies": sum(
                    model.is_dummy(member)
                    for msg in stored
                    for member in msg["record"]["members"]
                ),
            }
        )
    return totals
