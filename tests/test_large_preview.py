"""Tests for previewing a merge whose key set is too large to broadcast."""

from collections import Counter

from rosterwire.operators.upsert import (
    build_message_bloom_filter,
    split_by_bloom_filter,
)
from rosterwire.plans import DEFAULT_CLOCK
from rosterwire.plans.table.merges import merge_change_preview
from tests import samples, traffic
from tests.compare import rows_of


def test_preview_shuffles_values_only_for_matching_messages(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = [
        traffic.make_wide_row(i, create_time=DEFAULT_CLOCK, update_time=DEFAULT_CLOCK)
        for i in range(1000)
    ]
    updates = [
        traffic.make_wide_row(
            i,
            write_no=i,
            delivery_no=0,
            received_at=DEFAULT_CLOCK,
            post="PILOT" * (i % 2),
        )
        for i in range(990, 1990)
    ]
    data_dir = samples.write_tables(tmp_path, crew_table=table, crew_updates=updates)
    with traffic.measured(spark) as metrics:
        actual = rows_of(merge_change_preview(spark, data_dir))
    outcomes = Counter(
        (row["action"], row["n_matched"], row["changed_columns"]) for row in actual
    )
    assert outcomes == {
        ("insert", 0, ""): 990,
        ("touch", 1, ""): 5,
        ("update", 1, "post"): 5,
    }
    assert 0 < metrics["shuffled"] < len(table + updates) * traffic.VALUE_BYTES / 10


def test_bloom_filter_has_low_false_positive_rate_with_one_million_messages(spark):
    def make_messages(start: int, end: int):
        other_key_exprs = "'F' AS flight_id", "'L' AS mm_leg_id", "'A' AS id_no"
        return spark.range(start, end).selectExpr(
            "id", "CAST(id AS STRING) AS messagesequenceid", *other_key_exprs
        )

    candidates_df, _ = split_by_bloom_filter(
        make_messages(-100_000, 100_000),
        build_message_bloom_filter(make_messages(0, 1_000_000)),
    )
    n_true_positives, n_false_positives = candidates_df.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert n_true_positives == 100_000 and n_false_positives < 1000
