"""Tests for archiving old versions and mirroring a database."""

from datetime import UTC, datetime

import pytest

from rosterwire import files
from rosterwire.plans.table.retention import crew_history_retention
from tests import model
from tests.compare import assert_same_rows, read_table_rows


def _assign_tiers(table: list[dict], cutoff: datetime) -> list[dict]:
    def parse_message_number(row: dict) -> int | None:
        text = row["messagesequenceid"] or ""
        return (
            int(text) if text.isascii() and text.isdigit() and len(text) <= 18 else None
        )

    rows = [{**row, "tier": "live"} for row in table]
    versioned_rows = [
        row
        for row in rows
        if row["flight_id"]
        and row["mm_leg_id"]
        and parse_message_number(row) is not None
    ]
    for leg_rows in model.group_by(
        versioned_rows, lambda row: (row["flight_id"], row["mm_leg_id"])
    ).values():
        versions = model.group_by(leg_rows, parse_message_number)
        for version in (versions[superseded] for superseded in sorted(versions)[:-1]):
            if all(row["update_time"] < cutoff for row in version):
                for row in version:
                    row["tier"] = "archive"
    return rows


def test_retention_archives_expired_versions_exactly_once_across_failures_and_reruns(
    spark, data_dir, out_dir, monkeypatch
):
    table = read_table_rows(data_dir, "crew_table")
    timestamps = sorted(row["update_time"].astimezone(UTC) for row in table)
    early_cutoff = timestamps[len(timestamps) // 2]
    late_cutoff = timestamps[len(timestamps) * 9 // 10]
    move_into_place = files.move_into_place

    def move_then_fail(*args):
        move_into_place(*args)
        raise OSError("planned stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned stop"):
        patch.setattr(files, "move_into_place", move_then_fail)
        crew_history_retention(spark, data_dir, out_dir, early_cutoff)
    expected = _assign_tiers(table, late_cutoff)
    assert {row["tier"] for row in expected} == {"live", "archive"}
    for _run in range(2):
        assert_same_rows(
            crew_history_retention(spark, data_dir, out_dir, late_cutoff), expected
        )
