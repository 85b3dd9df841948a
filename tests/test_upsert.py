"""Tests for the keyed upsert and the tables built on it."""

import random
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col

from rosterwire import files, schema
from rosterwire.operators.upsert import to_writes, upsert
from rosterwire.sinks.batches import Batch, BatchLog, ReducedTable
from rosterwire.sinks.crew_table import CrewTable
from rosterwire.sinks.parquet import latest_version_path, publish, read_published
from rosterwire.sources.inputs import input_path
from tests import model, samples
from tests.compare import assert_same_rows, make_frame, rows_of

KEY = {"messagesequenceid": "1", "flight_id": "F", "mm_leg_id": "L", "id_no": "A"}
LATER = samples.START + timedelta(days=1)


def _make_update(write_no: int, **values) -> dict:
    row = {name: (KEY | values).get(name) for name in schema.CREW_COLUMNS}
    return {
        **row,
        "write_no": write_no,
        "received_at": LATER - timedelta(seconds=write_no),
    }


def _make_writes(spark, updates: list[dict]):
    return to_writes(
        make_frame(spark, schema.CREW_UPDATES, updates),
        array("write_no"),
        col("received_at"),
    )


def _merge_sequentially(table: list[dict], updates: list[dict]) -> list[dict]:
    sorted_updates = sorted(updates, key=lambda update: update["write_no"])
    return model.merge(
        table, [(update, update["received_at"]) for update in sorted_updates]
    )


def test_upsert_handles_new_duplicate_padded_and_missing_keys(spark):
    table = [
        samples.make_table_row(**KEY, post="doubled", prank="L1"),
        samples.make_table_row(**KEY, post="doubled", create_time=LATER),
        samples.make_table_row(**KEY | {"id_no": "A "}, post="padded key"),
        samples.make_table_row(**KEY | {"id_no": None}, post="no key"),
        samples.make_table_row(**KEY | {"id_no": ""}, post="empty key"),
    ]
    updates = [
        _make_update(1, post="superseded", prank="L2"),
        _make_update(2, post="last"),
        _make_update(3, id_no=None, post="piles up"),
        _make_update(4, id_no=None, post="piles up"),
        _make_update(5, id_no="B", post="inserted"),
        _make_update(6, id_no="B", post="then overwritten"),
    ]
    merged_df = upsert(
        make_frame(spark, schema.CREW_TABLE, table), _make_writes(spark, updates)
    )
    assert_same_rows(merged_df, _merge_sequentially(table, updates))
    assert sorted(
        (row["post"], row["prank"]) for row in rows_of(merged_df.filter("written"))
    ) == [
        ("last", None),
        ("last", None),
        ("piles up", None),
        ("piles up", None),
        ("then overwritten", None),
    ]


@pytest.mark.parametrize("seeded", [True, False])
def test_table_is_unaffected_by_batching_replays_and_compaction(
    spark, tmp_path, out_dir, seeded
):
    rng = random.Random(3)

    def make_random_values() -> dict:
        return {
            "id_no": rng.choice([None, *"ABCDEFGH"]),
            "post": rng.choice([None, "PILOT", "CABIN"]),
        }

    existing = (
        [samples.make_table_row(**KEY | make_random_values()) for _ in range(6)]
        if seeded
        else []
    )
    seed_path = (
        input_path(samples.write_tables(tmp_path, crew_table=existing), "crew_table")
        if seeded
        else None
    )
    table = CrewTable(spark, out_dir, seed_path)
    updates = [
        _make_update(write_no, **make_random_values())
        for write_no in rng.sample(range(30), 30)
    ]
    for batch_id in range(3):
        writes_df = _make_writes(spark, updates[10 * batch_id : 10 * (batch_id + 1)])
        table.commit(writes_df, Batch("stream", batch_id))
        if batch_id == 0:
            table.compact()
        table.commit(writes_df, Batch("stream", batch_id))
        assert_same_rows(
            CrewTable(spark, out_dir).read(),
            _merge_sequentially(existing, updates[: 10 * (batch_id + 1)]),
        )
    table.compact()
    assert_same_rows(
        read_published(spark, out_dir, schema.CREW_TABLE),
        _merge_sequentially(existing, updates),
    )


def test_table_auto_compacts_and_deletes_superseded_files(spark, out_dir):
    table = CrewTable(spark, out_dir, compact_every=2, grace_seconds=0)
    updates = [_make_update(write_no, id_no=None) for write_no in range(4)]
    for batch_id, update in enumerate(updates):
        table.commit(_make_writes(spark, [update]), Batch("stream", batch_id))
    deadline = time.monotonic() + 120
    while list(Path(out_dir).glob("changes/*/*/batch_id=*")):
        assert time.monotonic() < deadline, "waited in vain"
        time.sleep(0.1)
    assert len(list(Path(out_dir).glob("v*"))) == 1
    table.commit(_make_writes(spark, updates[-1:]), Batch("stream", 3))
    assert_same_rows(table.read(), _merge_sequentially([], updates))


def test_read_is_lazy_and_skips_listing_fully_compacted_spans(
    spark, out_dir, monkeypatch
):
    table = CrewTable(spark, out_dir)
    for batch_id in (0, 1500, 2500):
        table.commit(
            _make_writes(spark, [_make_update(batch_id, id_no=None)]),
            Batch("stream", batch_id),
        )
    pre_compaction_df = table.read()
    table.compact()
    table.commit(_make_writes(spark, [_make_update(2501)]), Batch("stream", 2501))

    list_names = files.names
    listed_dirs = []
    tracker = spark.sparkContext.statusTracker()
    monkeypatch.setattr(
        files,
        "names",
        lambda session, path: listed_dirs.append(path) or list_names(session, path),
    )
    last_job_id = max(tracker.getJobIdsForGroup())
    current_df = table.read()
    assert max(tracker.getJobIdsForGroup()) == last_job_id
    assert [path.rpartition("/")[2] for path in listed_dirs if "span=" in path] == [
        "span=2"
    ]
    assert (pre_compaction_df.count(), current_df.count()) == (3, 4)


def test_redelivered_file_does_not_create_duplicate_keys(spark, tmp_path, out_dir):
    table = CrewTable(
        spark, out_dir, input_path(samples.write_tables(tmp_path), "crew_table")
    )
    table.commit(
        _make_writes(spark, [_make_update(1), _make_update(1)]), Batch("stream", 0)
    )
    table.commit(_make_writes(spark, [_make_update(1)]), Batch("stream", 1))
    assert table.read().count() == 1


def test_failed_write_leaves_published_table_unchanged(spark, out_dir):
    publish(spark.range(3), out_dir)
    with pytest.raises(PySparkException):
        publish(
            spark.range(8, numPartitions=4).selectExpr(
                "IF(id < 7, id, raise_error('planned')) AS id"
            ),
            out_dir,
        )
    assert read_published(spark, out_dir, "id BIGINT").count() == 3


def test_batch_job_cannot_overwrite_stream_managed_table(spark, out_dir):
    table = CrewTable(spark, out_dir)
    table.commit(_make_writes(spark, [_make_update(1)]), Batch("stream", 0))
    with pytest.raises(ValueError, match="kept by a stream"):
        publish(table.read(), out_dir)


def test_log_append_is_idempotent_per_stream_and_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "a folder, oddly named"), "id BIGINT")
    assert log.read().isEmpty()
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 10),
        Batch("a", 9),
    ):
        log.append(spark.range(1), batch)
    assert log.batches() == [
        Batch("a", 0),
        Batch("a", 9),
        Batch("a", 10),
        Batch("b", 0),
    ]
    assert log.read().count() == 4


def test_reduced_table_counts_compacted_batches_once(spark, out_dir):
    table = ReducedTable(
        spark,
        out_dir,
        "id BIGINT",
        lambda df: df.selectExpr("sum(id) AS id"),
        compact_every=2,
    )
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.commit(spark.range(1, 2), Batch("stream", batch_id))
    assert latest_version_path(spark, out_dir).endswith("2")
    assert table.unreduced().count() == 2
    assert table.read().first().id == 5
