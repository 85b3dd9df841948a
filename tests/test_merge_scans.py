"""Tests for the number of crew table scans needed to merge pending writes."""

from datetime import timedelta
from pathlib import Path

import pytest

from rosterwire import schema
from rosterwire.sinks import crew_table
from rosterwire.sinks.batches import Batch
from rosterwire.sinks.crew_table import CrewTable
from rosterwire.sources.inputs import input_path
from rosterwire.workspace import shared_folder
from tests import model, samples, traffic
from tests.compare import assert_same_rows, make_frame

WRITES_SCHEMA = f"{schema.CREW_TABLE}, write_order ARRAY<BIGINT>"


def make_row(message_id: int, **values) -> dict:
    key = {
        "messagesequenceid": str(message_id),
        "flight_id": "F",
        "mm_leg_id": "L",
        "id_no": "A",
    }
    return samples.make_table_row(**key | values)


def write(order: int, message_id: int, **values) -> dict:
    timestamps = dict.fromkeys(
        ["create_time", "update_time"], samples.START + timedelta(days=1, seconds=order)
    )
    return make_row(message_id, **values, **timestamps, write_order=[order])


def reference_merge(existing: list[dict], writes: list[dict]) -> list[dict]:
    sorted_writes = sorted(writes, key=lambda row: row["write_order"])
    timestamped_writes = [
        ({name: row[name] for name in schema.CREW_COLUMNS}, row["update_time"])
        for row in sorted_writes
    ]
    return model.merge(existing, timestamped_writes)


@pytest.fixture(params=["few writes", "many writes"])
def table_of(request, spark, tmp_path, out_dir, monkeypatch):
    """Return a factory that creates a crew table seeded with the given rows."""
    if request.param == "many writes":
        monkeypatch.setattr(crew_table, "_FEW_WRITES_BYTES", 0)

    def make_seeded_table(rows: list[dict]) -> CrewTable:
        return CrewTable(
            spark,
            out_dir,
            input_path(samples.write_tables(tmp_path, crew_table=rows), "crew_table"),
        )

    return make_seeded_table


def test_compaction_scans_table_once_for_keys_and_twice_for_values(spark, table_of):
    existing = [make_row(i) for i in range(3000)]
    writes = [write(i, i) for i in range(2990, 3010)]
    table = table_of(existing)
    initial_step_dirs = set(Path(shared_folder(spark)).glob("step-*"))
    table.commit(make_frame(spark, WRITES_SCHEMA, writes), Batch("feed", 0))
    with traffic.measured(spark) as metrics:
        table.compact()
    assert metrics["rows_read"] // len(existing) == 3
    assert set(Path(shared_folder(spark)).glob("step-*")) == initial_step_dirs
    assert_same_rows(table.read(), reference_merge(existing, writes))


def test_edge_cases_match_sequential_merge(spark, table_of):
    earlier = samples.START - timedelta(days=1)
    existing = [
        make_row(1),
        make_row(1),
        make_row(1, create_time=earlier),
        make_row(1, id_no="B", post=""),
        make_row(1, id_no=None),
        make_row(1, id_no=""),
        make_row(2),
        make_row(2),
        samples.make_table_row(),
    ]
    batches = [
        [
            write(10, 1, post="first"),
            write(11, 3, post="stays"),
            write(12, 1, id_no=None),
            write(13, 1, id_no=""),
        ],
        [],
        [
            write(1, 3, post="late"),
            write(2, 1, id_no=None),
            write(20, 1),
            write(21, 4),
            write(22, 4, post="again"),
        ],
    ]
    table, writes = table_of(existing), []
    for batch_id, batch in enumerate(batches):
        table.commit(make_frame(spark, WRITES_SCHEMA, batch), Batch("feed", batch_id))
        writes += batch
        assert_same_rows(table.read(), reference_merge(existing, writes))
        assert_same_rows(table.read(eager=True), reference_merge(existing, writes))
        table.compact()
        assert_same_rows(table.read(), reference_merge(existing, writes))
