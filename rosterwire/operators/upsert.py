"""Set-based upsert of crew rows by key.

The result is equivalent to applying the rows sequentially. A row with a complete key overwrites every
existing row with that key, even with nulls, but preserves their ``create_time``. All other rows are
inserted. Rows with an incomplete key never match, so their duplicates accumulate.

A *write* is a crew row with its two audit timestamps and ``write_order``, its unique position in the write sequence.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    count,
    expr,
    min_by,
    struct,
    when,
)

from rosterwire import schema
from rosterwire.functions.values import all_non_empty
from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.workspace import materialize, materialize_for_join, materialize_in_files

# Each message id sets four bits in one word of the Bloom filter. At this size the filter can be broadcast regardless
# of the row count, and its false positive rate stays low for millions of ids.
_BLOOM_FILTER_WORDS = 2**20
_MESSAGE_HASH = "xxhash64(messagesequenceid)"
# Keys compress so well that Spark, which sizes partitions by bytes on disk, would assign millions to one task. This
# many keys take about 4 MB in memory, matching the open cost that Spark assumes for even the smallest file.
_KEYS_PER_FILE = 25_000


def key_is_complete() -> Column:
    return all_non_empty(*schema.KEY_COLUMNS)


def arrival_order() -> Column:
    """Return the write order of crew rows: message arrival order, then position within the message."""
    return array(*schema.ARRIVAL_ORDER, "pos")


def to_writes(rows: DataFrame, order: Column, clock: Column) -> DataFrame:
    """Convert crew rows to writes, using ``clock`` for both audit timestamps."""
    return rows.withColumns({"write_order": order, "_clock": clock}).selectExpr(
        *schema.CREW_COLUMNS,
        "_clock AS create_time",
        "_clock AS update_time",
        "write_order",
    )


def deduplicate_writes(writes: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep the last write per complete key, with the ``create_time`` of the first.

    Partial aggregation reduces hot keys before the shuffle. Rows with an incomplete key pass through
    unchanged as single-row groups, which distributes them evenly and avoids a second scan of the input.
    """
    value_columns = [
        name
        for name in writes.columns
        if name not in (*schema.KEY_COLUMNS, "create_time", "write_order")
    ]
    last_values = (
        [expr(f"max_by(struct({', '.join(value_columns)}), write_order) AS _last")]
        if value_columns
        else []
    )
    deduplicated = writes.groupBy(
        *schema.KEY_COLUMNS, when(~key_is_complete(), col("write_order"))
    ).agg(
        min_by("create_time", "write_order").alias("create_time"),
        F.max("write_order").alias("write_order"),
        *last_values,
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated.selectExpr(
        *(
            f"_last.{name}" if name in value_columns else name
            for name in writes.columns
        ),
        *aggregates,
    )


class MergePlan(NamedTuple):
    """The changes a merge will make, described by only the key, ``write_order`` and ``create_time``.

    ``winners`` holds the deduplicated writes. ``overwritten`` has one row per table row that they match.
    ``matched`` has one row per deduplicated write with a match, and ``hint`` is its hint for joins to wide tables.
    """

    winners: DataFrame
    overwritten: DataFrame
    matched: DataFrame
    hint: str


def plan_merge(table: DataFrame, writes: DataFrame) -> MergePlan:
    """Eagerly deduplicate the writes and find the table rows they match, reading a narrow projection of both."""
    key_columns = list(schema.KEY_COLUMNS)
    latest_writes, hint = materialize_for_join(
        deduplicate_writes(writes.select(*key_columns, "create_time", "write_order"))
    )
    candidates = (
        table
        if hint == "broadcast"
        else split_by_bloom_filter(table, build_message_bloom_filter(latest_writes))[0]
    )
    matched_rows = candidates.select(*key_columns, "create_time").join(
        latest_writes.drop("create_time").hint(hint), key_columns
    )
    # If all the latest writes can be broadcast, so can the matched subset; otherwise measure its size separately.
    overwritten, hint = (
        (materialize(matched_rows), hint)
        if hint == "broadcast"
        else materialize_for_join(matched_rows)
    )
    return MergePlan(
        latest_writes,
        overwritten,
        aggregate_for_skew_join(overwritten, [*key_columns, "write_order"]).hint(hint),
        hint,
    )


def _bloom_word_and_mask(hash_sql: str) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a message id, given the SQL for its hash."""
    bit_exprs = (
        f"shiftleft(1L, CAST(shiftright({hash_sql}, {shift}) & 63 AS INT))"
        for shift in (40, 46, 52, 58)
    )
    return expr(f"{hash_sql} & {_BLOOM_FILTER_WORDS - 1}"), expr(" | ".join(bit_exprs))


def _build_bloom_filter(rows: DataFrame, hash_sql: str) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(hash_sql)
    return broadcast(
        rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_marked"))
    )


def build_message_bloom_filter(rows: DataFrame) -> DataFrame:
    """Build a Bloom filter for :func:`split_by_bloom_filter` from the message ids of rows with a complete key."""
    return _build_bloom_filter(rows.filter(key_is_complete()), _MESSAGE_HASH)


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches, without shuffling them."""
    word_index, mask = _bloom_word_and_mask(_MESSAGE_HASH)
    might_match = (
        key_is_complete()
        & (word_index == col("_word"))
        & (mask.bitwiseAND(bitwise_not("_marked")) == 0)
    )
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def _build_conflict_bloom_filter(
    existing_keys: DataFrame, writes: DataFrame
) -> DataFrame:
    """Build a Bloom filter of message ids with a write whose key is repeated or already in the table.

    Keys are counted by hash. A collision only sends a message through the slower conflict resolution path.
    """
    hash_exprs = (
        f"{_MESSAGE_HASH} AS message",
        f"hash({', '.join(schema.KEY_COLUMNS)}) AS key",
    )
    write_hashes = writes.filter(key_is_complete()).selectExpr(
        *hash_exprs, "true AS is_write"
    )
    per_key = write_hashes.union(
        existing_keys.selectExpr(*hash_exprs, "false")
    ).groupBy("message", "key")
    return _build_bloom_filter(
        per_key.agg(expr("count(*) > 1 AND any(is_write) AS contested")).filter(
            "contested"
        ),
        "message",
    )


def upsert_in_any_order(
    table: DataFrame, writes: DataFrame, many_writes: bool = False, eager: bool = False
) -> DataFrame:
    """Upsert writes into a table that may already contain later writes, by default as a single lazy plan.

    Each table row has the ``write_order`` of its last write and the ``first_order`` of its first; both are
    null if the row predates all writes. Only rows whose message id may occur in the writes are shuffled.

    Set ``many_writes`` for large batches to detect key conflicts first. Only the rows and writes of conflicting
    messages are then shuffled, and all other writes are inserted directly. The result is the same.

    Several steps need the keys of the candidate rows, and in a lazy plan each step scans the table for them.
    With ``eager``, the keys are read once up front and materialized without the value columns. This mode always
    detects key conflicts, since doing so needs no additional table scan.
    """
    key_columns = list(schema.KEY_COLUMNS)
    first_order = col("first_order")
    write_order = col("write_order")
    output_columns = (*schema.TABLE_COLUMNS, "write_order", "first_order")
    narrow_columns = (*key_columns, "create_time", "write_order")
    bloom_filter = build_message_bloom_filter(writes)
    conflicting_writes = writes
    direct_inserts = writes.limit(0)
    existing_keys, _ = split_by_bloom_filter(
        table.select(*narrow_columns, "first_order"), bloom_filter
    )
    if eager:
        existing_keys = materialize_in_files(existing_keys, _KEYS_PER_FILE)
    if eager or many_writes:
        bloom_filter = _build_conflict_bloom_filter(existing_keys, writes)
        existing_keys, _ = split_by_bloom_filter(existing_keys, bloom_filter)
        conflicting_writes, direct_inserts = split_by_bloom_filter(writes, bloom_filter)
    candidates, non_candidates = split_by_bloom_filter(table, bloom_filter)
    # Spark computes latest_writes once only if every use needs the same aggregates and filters. So a single aggregate
    # returns the first write's order and time, and the null check implied by the final join is applied up front.
    deduplicated = deduplicate_writes(
        conflicting_writes.select(*narrow_columns),
        earliest=F.min(struct("write_order", "create_time")),
    )
    first_last_exprs = (
        "write_order AS last",
        "earliest.write_order AS first",
        "earliest.create_time AS created",
    )
    latest_writes = (
        deduplicated.selectExpr(*key_columns, *first_last_exprs)
        .filter("last IS NOT NULL")
        .hint("merge")
    )

    # A late-arriving write that precedes the row's first write supplies its create_time and first_order.
    is_first = col("first") < first_order
    is_last = write_order.isNull() | (col("last") > write_order)
    creation_columns = {
        name: when(is_first, col(incoming_name)).otherwise(col(name))
        for name, incoming_name in (
            ("create_time", "created"),
            ("first_order", "first"),
        )
    }
    retained = (
        candidates.join(latest_writes, key_columns, "left")
        .filter(col("last").isNull() | ~is_last)
        .withColumns(creation_columns)
    )
    overwritten = (
        existing_keys.join(latest_writes, key_columns)
        .filter(is_last)
        .withColumns(creation_columns)
    )
    # Avoid an anti join: with few existing keys, Spark would push it below the aggregation that reduces hot keys.
    match_counts = latest_writes.join(
        aggregate_for_skew_join(
            existing_keys, key_columns, count("*").alias("n_stored")
        ),
        key_columns,
        "left",
    )
    inserted = match_counts.filter("n_stored IS NULL").select(
        "last", "created", "first"
    )
    upsert_metadata = overwritten.selectExpr(
        "last AS write_order", *creation_columns
    ).union(inserted)
    upserted = upsert_metadata.join(
        conflicting_writes.drop("create_time").hint("merge"), "write_order"
    )
    parts = (
        non_candidates,
        direct_inserts.withColumn("first_order", write_order),
        retained,
        upserted,
    )
    return reduce(DataFrame.union, (part.selectExpr(*output_columns) for part in parts))


def upsert(table: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert writes into a crew table, flagging inserted and overwritten rows as ``written``.

    The full-width writes are shuffled once. The full-width table is shuffled only if the matched keys are
    too large to broadcast, and then only the rows that may share their message ids. Both inputs are scanned
    several times, so they should be read directly from columnar files.
    """
    latest_writes, overwritten, matched, hint = plan_merge(table, writes)
    matched_keys = matched.select(*schema.KEY_COLUMNS)
    if hint == "broadcast":
        unchanged = table.join(matched_keys, list(schema.KEY_COLUMNS), "left_anti")
    else:
        candidates, non_candidates = split_by_bloom_filter(
            table, build_message_bloom_filter(overwritten)
        )
        unchanged = non_candidates.unionByName(
            candidates.join(matched_keys, list(schema.KEY_COLUMNS), "left_anti")
        )
    inserted = latest_writes.join(matched_keys, list(schema.KEY_COLUMNS), "left_anti")
    upsert_metadata = overwritten.unionByName(inserted).select(
        "write_order", "create_time"
    )
    upserted = upsert_metadata.join(
        writes.drop("create_time").hint("merge"), "write_order"
    )
    return unchanged.selectExpr(*schema.TABLE_COLUMNS, "false AS written").union(
        upserted.selectExpr(*schema.TABLE_COLUMNS, "true AS written")
    )


def written_rows(merged: DataFrame) -> DataFrame:
    """Return the rows that :func:`upsert` inserted or overwrote."""
    return merged.filter("written").drop("written")
