"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds

from rosterwire import schema
from rosterwire.operators.members import to_crew_rows
from rosterwire.operators.messages import parse_readable_records
from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.operators.upsert import to_writes, upsert
from rosterwire.plans.feed.audits import out_of_order_messages
from rosterwire.plans.roster.legs import leg_crew_composition
from rosterwire.sources.feed import build_feed
from rosterwire.sources.inputs import read_crew_table, read_input
from rosterwire.workspace import materialize

# Disable automatic broadcasts and lower AQE thresholds so a hot key in a few thousand rows counts as skew.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("charset", ["UTF-8", "GBK", "UTF-8, GBK"])
def test_parsing_runs_in_jvm_without_shuffle_or_recomputation(
    spark, dirty_dir, plan_of, charset
):
    plan = plan_of(
        to_crew_rows(
            parse_readable_records(
                build_feed(spark, dirty_dir, charset=charset).read()
            ),
            "seq",
        )
    )
    assert "Python" not in plan and "Exchange" not in plan
    # One call parses the plain layout; other layouts need one call to validate and one to parse.
    assert plan.count("from_xml(") == 3


def test_reports_prune_unused_columns(spark, dirty_dir, plan_of):
    plan = plan_of(leg_crew_composition(spark, dirty_dir))
    assert "staff_name" not in plan and "IsNotNull(flight_id)" in plan
    for read_schema in re.findall(
        "ReadSchema: (.*)", plan_of(out_of_order_messages(spark, dirty_dir))
    ):
        assert "crew_info" not in read_schema and "carrier" not in read_schema


def test_merge_with_few_matches_does_not_shuffle_table(spark, dirty_dir, plan_of):
    writes_df = to_writes(
        read_input(spark, dirty_dir, "crew_updates"),
        col("write_no"),
        col("received_at"),
    )
    plan = plan_of(
        upsert(read_crew_table(spark, dirty_dir), writes_df).filter("NOT written")
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_join_with_aggregate_uses_skew_join_for_hot_key(spark, configure, plan_of):
    configure(LARGE_INPUT_SETTINGS)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    assert "skew=true" in plan_of(
        df.join(aggregate_for_skew_join(df, ["key"], F.min("id").alias("first")), "key")
    )


def test_large_merge_uses_skew_join_for_hot_key(spark, configure, plan_of):
    configure(LARGE_INPUT_SETTINGS)
    key_exprs = (
        f"CAST(IF(id % 3 = 0, 0, id) AS STRING) AS {name}"
        for name in schema.KEY_COLUMNS
    )
    value_exprs = (f"'value' AS {name}" for name in schema.VALUE_COLUMNS)
    df = spark.range(30_000, numPartitions=8).selectExpr("id", *key_exprs, *value_exprs)
    writes_df = materialize(to_writes(df, col("id"), timestamp_seconds("id")))
    plan = plan_of(upsert(writes_df.drop("write_order"), writes_df))
    joins = re.findall(r"SortMergeJoin(\(skew=true\))? \[(\w+).*, (\w+)", plan)
    skew_joins = {
        (first_key, join_type) for is_skewed, first_key, join_type in joins if is_skewed
    }
    assert skew_joins == {("messagesequenceid", "LeftAnti"), ("write_order", "Inner")}
