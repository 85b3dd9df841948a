"""Tests for the jobs that load the crew table, against the row-by-row reference model."""

import math
from pathlib import Path

from rosterwire import schema
from rosterwire.plans import DEFAULT_CLOCK
from rosterwire.plans.feed import drills
from rosterwire.plans.table import exports, merges
from rosterwire.sinks.crew_table import CrewTable
from rosterwire.sinks.parquet import latest_version_path, read_report
from tests import model
from tests.compare import assert_same_rows, rows_of, read_table_rows


def test_live_reconfigure_routes_each_endpoint_to_its_own_table(spark, dirty_dir):
    expected = [
        {**row, "target": target}
        for target, endpoint in (("primary", 1), ("standby", 2))
        for row in model.merge(
            [], model.feed_writes(model.read_feed(dirty_dir, [endpoint]), DEFAULT_CLOCK)
        )
    ]
    assert_same_rows(drills.crew_feed_live_reconfigure(spark, dirty_dir), expected)


def test_compaction_during_ingestion_preserves_rows(spark, data_dir, out_dir):
    expected = model.merge(
        read_table_rows(data_dir, "crew_table"),
        model.feed_writes(model.read_feed(data_dir), DEFAULT_CLOCK),
    )
    assert_same_rows(drills.crew_table_compaction(spark, data_dir, out_dir), expected)
    assert not list(Path(out_dir).glob("crew_table/changes/*/*/batch_id=*"))


def test_deliveries_with_oversized_values_are_quarantined_and_valid_rows_published(
    spark, data_dir, out_dir
):
    updates = sorted(
        read_table_rows(data_dir, "crew_updates"), key=lambda row: row["write_no"]
    )
    rejected = {
        row["delivery_no"]
        for row in updates
        if any(len(row[name] or "") > 4000 for name in schema.CREW_COLUMNS)
    }
    valid_updates = (row for row in updates if row["delivery_no"] not in rejected)
    valid_rows = [
        {name: row[name] or None for name in schema.CREW_COLUMNS}
        for row in valid_updates
    ]
    merges.merge_valid_deliveries(spark, data_dir, out_dir)

    version_paths = (
        latest_version_path(spark, f"{out_dir}/{name}")
        for name in ("crew_table", "quarantine")
    )
    table_df, quarantine_df = map(spark.read.parquet, version_paths)
    assert table_df.columns == list(schema.TABLE_COLUMNS)
    assert_same_rows(
        table_df,
        model.merge(
            read_table_rows(data_dir, "crew_table"),
            [(row, DEFAULT_CLOCK) for row in valid_rows],
        ),
    )
    assert_same_rows(
        quarantine_df,
        [row for row in updates if row["delivery_no"] in rejected],
        ignore=["reason"],
    )
    n_deliveries = len({row["delivery_no"] for row in updates})
    assert read_report(spark, out_dir) == {
        "committed": n_deliveries - len(rejected),
        "rolled_back": len(rejected),
    }


def test_typed_export_is_partitioned_by_flight_date(spark, dirty_dir, out_dir):
    dates = {
        row["flight_date"]
        for row in rows_of(exports.typed_crew_export(spark, dirty_dir, out_dir))
    }
    partitions = {
        path.name for path in Path(out_dir).glob("typed_crew/v*/flight_date=*")
    }
    assert len(dates) > 1 and partitions == {
        f"flight_date={day or '__HIVE_DEFAULT_PARTITION__'}" for day in dates
    }
