"""Tests for selecting and archiving rows by their position in a file."""

from datetime import UTC, datetime

import pytest

from rosterwire.operators.places import split_by_position, with_row_positions
from rosterwire.plans.table.retention import crew_history_retention
from rosterwire.workspace import materialize
from tests import samples, traffic
from tests.compare import assert_same_rows, rows_of


@pytest.mark.parametrize("is_stored", [True, False])
def test_split_by_position_is_exact_across_bitmap_words_blocks_and_files(
    spark, is_stored
):
    df = spark.range(20_000, numPartitions=2)
    positioned_df = with_row_positions(materialize(df) if is_stored else df)
    selected_df, remaining_df = split_by_position(
        positioned_df, positioned_df.filter("id % 7 = 0 AND id > 5000")
    )
    expected_ids = {i for i in range(5001, 20_000) if i % 7 == 0}
    assert_same_rows(selected_df, [{"id": i} for i in expected_ids])
    assert_same_rows(
        remaining_df, [{"id": i} for i in range(20_000) if i not in expected_ids]
    )


def test_retention_does_not_shuffle_values_when_version_set_is_too_large_to_broadcast(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    timestamps = dict.fromkeys(
        ["create_time", "update_time"], datetime(2024, 1, 1, tzinfo=UTC)
    )
    table = [
        traffic.make_wide_row(i, mm_leg_id=str(i // 2), **timestamps)
        for i in range(1000)
    ]
    with traffic.measured(spark) as metrics:
        actual = rows_of(
            crew_history_retention(
                spark, samples.write_tables(tmp_path, crew_table=table)
            )
        )
    tiers = sorted((int(row["messagesequenceid"]), row["tier"]) for row in actual)
    assert tiers == list(enumerate(["archive", "live"] * 500))
    assert 0 < metrics["shuffled"] < len(table) * traffic.VALUE_BYTES / 10
