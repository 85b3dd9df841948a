"""Jobs that merge flattened crew rows into the crew table or preview the resulting changes."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count, expr, lit, when

from rosterwire import schema
from rosterwire.functions.values import (
    max_length_sql,
    null_if_empty_exprs,
    too_long_error,
)
from rosterwire.operators.upsert import (
    to_writes,
    key_is_complete,
    deduplicate_writes,
    plan_merge,
    build_message_bloom_filter,
    split_by_bloom_filter,
    upsert,
)
from rosterwire.plans import DEFAULT_CLOCK
from rosterwire.sinks.batches import Batch
from rosterwire.sinks.crew_table import CrewTable, publish_merged
from rosterwire.sinks.parquet import publish, write_report
from rosterwire.sources.inputs import (
    BatchLimit,
    input_path,
    read_crew_table,
    read_input,
    stream_input,
)
from rosterwire.streaming import runner
from rosterwire.streaming.backlog import InBoundedBatches
from rosterwire.workspace import materialize, output_folder


def _updates_to_writes(updates_df: DataFrame, clock: Column) -> DataFrame:
    normalized_df = updates_df.selectExpr(
        "write_no", "received_at", *null_if_empty_exprs(schema.CREW_COLUMNS)
    )
    return to_writes(normalized_df, col("write_no"), clock)


def merge_crew_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Upsert all pending crew updates in one batch and publish the full resulting table."""
    writes_df = _updates_to_writes(
        read_input(spark, data_dir, "crew_updates"), lit(clock)
    )
    merged_df = upsert(read_crew_table(spark, data_dir), writes_df).drop("written")
    return publish(merged_df, f"{output_folder(spark, out_dir)}/crew_table")


def crew_table_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Restore the crew table to a point in time from its snapshot and the updates received up to ``as_of``."""
    updates_df = read_input(spark, data_dir, "crew_updates").filter(
        col("received_at") <= as_of
    )
    restored_df = upsert(
        read_crew_table(spark, data_dir),
        _updates_to_writes(updates_df, col("received_at")),
    ).drop("written")
    return publish(restored_df, f"{output_folder(spark, out_dir)}/crew_table")


def merge_valid_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_value_chars: int = schema.MAX_VALUE_CHARS,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Merge the deliveries with no value longer than ``max_value_chars`` and return the upserted rows.

    All rows of the rejected deliveries are written to ``quarantine``.
    """
    output_path = output_folder(spark, out_dir)
    updates_df = read_input(spark, data_dir, "crew_updates")
    lengths_df = updates_df.select(
        "delivery_no", expr(max_length_sql(schema.CREW_COLUMNS)).alias("longest")
    )
    oversized_groups = lengths_df.filter(col("longest") > max_value_chars).groupBy(
        "delivery_no"
    )
    failed_df = materialize(
        oversized_groups.agg(
            too_long_error(F.max("longest"), max_value_chars).alias("reason")
        )
    )
    publish(updates_df.join(failed_df, "delivery_no"), f"{output_path}/quarantine")

    writes_df = _updates_to_writes(
        updates_df.join(failed_df, "delivery_no", "left_anti"), lit(clock)
    )
    written_df = publish_merged(
        upsert(read_crew_table(spark, data_dir), writes_df), output_path
    )
    n_deliveries = updates_df.select("delivery_no").distinct().count()
    n_failed = failed_df.count()
    write_report(
        spark, output_path, committed=n_deliveries - n_failed, rolled_back=n_failed
    )
    return written_df


def stream_upsert_crew_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Upsert crew updates in micro-batches of at most ``limit`` rows, timestamped with their arrival time.

    The limit defaults to a third of the input rows. The stored table is up to date after every batch. Writes are
    sequenced by ``write_order``, so files can arrive out of order.
    """
    output_path = output_folder(spark, out_dir)
    table = CrewTable(
        spark, f"{output_path}/crew_table", seed=input_path(data_dir, "crew_table")
    )
    if limit is None:
        limit = max(
            1, math.ceil(read_input(spark, data_dir, "crew_updates").count() / 3)
        )

    def commit_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.commit(batch_df.withColumn("write_order", array("write_order")), batch)

    writes_df = _updates_to_writes(
        stream_input(spark, data_dir, "crew_updates", BatchLimit.for_cores(spark)),
        col("received_at"),
    )
    runner.run_query(
        writes_df,
        InBoundedBatches(commit_batch, col("write_order"), limit, output_path),
        output_path,
    )
    return table.read()


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pending updates, returning the latest write and the write count for each key."""
    writes_df = _updates_to_writes(
        read_input(spark, data_dir, "crew_updates"), col("received_at")
    )
    latest_df = deduplicate_writes(
        writes_df, first_write_no=F.min("write_order"), n_writes=count("*")
    )
    return latest_df.selectExpr(
        "write_order AS write_no", *schema.CREW_COLUMNS, "first_write_no", "n_writes"
    )


def merge_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge, reporting inserts, updates, matches with unchanged values (``touch``) and changed columns."""
    key_columns = list(schema.KEY_COLUMNS)
    value_columns = sorted(schema.VALUE_COLUMNS)
    writes_df = _updates_to_writes(
        read_input(spark, data_dir, "crew_updates"), col("received_at")
    )
    crew_df = read_crew_table(spark, data_dir)
    latest_writes_df, overwritten_df, matched_keys_df, _ = plan_merge(
        crew_df, writes_df
    )

    # Prefilter both sides with a Bloom filter on message ID so that only candidate matches are joined to their values.
    bloom_filter = build_message_bloom_filter(overwritten_df)
    (target_df, _), (source_df, _) = split_by_bloom_filter(
        crew_df, bloom_filter
    ), split_by_bloom_filter(writes_df, bloom_filter)
    old_df = target_df.selectExpr(
        *key_columns, f"struct({', '.join(null_if_empty_exprs(value_columns))}) AS old"
    ).join(matched_keys_df, key_columns)
    joined_df = old_df.join(source_df.drop(*key_columns).hint("merge"), "write_order")
    # Use a bitmask with one bit per column so that bit_or can aggregate changes across any number of matched rows.
    change_mask_sql = " + ".join(
        f"IF(old.{name} <=> {name}, 0L, {1 << bit}L)"
        for bit, name in enumerate(value_columns)
    )
    changes_df = joined_df.selectExpr(
        "write_order",
        "true AS has_key",
        "1 AS matched",
        f"{change_mask_sql} AS changed",
    ).union(latest_writes_df.select("write_order", key_is_complete(), lit(0), lit(0)))
    write_summary_df = changes_df.groupBy(
        col("write_order").alias("write_no"), "has_key"
    ).agg(F.sum("matched").alias("n_matched"), bit_or("changed").alias("changed"))
    action = (
        when(~col("has_key"), "insert_keyless")
        .when(col("n_matched") == 0, "insert")
        .when(col("changed") != 0, "update")
        .otherwise("touch")
    )
    changed_names_sql = ", ".join(
        f"IF(getbit(changed, {bit}) = 1, '{name}', NULL)"
        for bit, name in enumerate(value_columns)
    )
    return write_summary_df.select(
        "write_no",
        action.alias("action"),
        "n_matched",
        expr(f"concat_ws(',', {changed_names_sql}) AS changed_columns"),
    )
