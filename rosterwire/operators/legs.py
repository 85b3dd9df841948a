"""Derive flight leg versions from the message history in the crew table.

A leg is identified by ``flight_id`` and ``mm_leg_id``. Each message number under which it was sent is a
version, and the rows of the highest version are its current rows.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    struct,
)

from rosterwire.functions.values import all_non_empty, parse_message_number, valid_date
from rosterwire.operators.members import count_non_dummy_members, staff_codes
from rosterwire.operators.ordered import Blocks, after, before, with_running
from rosterwire.operators.places import (
    BITS,
    WORD_KEY,
    split_by_position,
    with_row_positions,
)
from rosterwire.schema import LEG_COLUMNS
from rosterwire.workspace import materialize, materialize_for_join

VERSION_KEY = (*LEG_COLUMNS, "message_no")


def filter_numbered_messages(df: DataFrame) -> DataFrame:
    """Keep rows with a numeric message id and add its value as ``message_no``."""
    return df.withColumn(
        "message_no", parse_message_number("messagesequenceid")
    ).filter(col("message_no").isNotNull())


def filter_versioned_legs(df: DataFrame) -> DataFrame:
    """Keep rows that have both a complete leg key and a ``message_no``."""
    return filter_numbered_messages(df.filter(all_non_empty(*LEG_COLUMNS)))


def _get_version_rows(table: DataFrame, agg_func: Callable[[str], Column]) -> DataFrame:
    """Return the rows of the version that ``agg_func`` selects for each leg.

    Joining on the version key rather than the leg key spreads a frequently sent leg over many tasks.
    """
    versioned = filter_versioned_legs(table)
    selected_versions = versioned.groupBy(*LEG_COLUMNS).agg(
        agg_func("message_no").alias("message_no")
    )
    return versioned.join(selected_versions, list(VERSION_KEY), "left_semi")


def get_latest_version_rows(table: DataFrame) -> DataFrame:
    return _get_version_rows(table, F.max)


def get_first_version_rows(table: DataFrame) -> DataFrame:
    """Return the rows of the message in which each leg was first published."""
    return _get_version_rows(table, F.min)


def split_expired(table: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split the table into expired and retained rows.

    A version expires if it is superseded and was last written before ``cutoff``. Only version metadata
    and row positions are shuffled.
    """
    indexed = with_row_positions(table)
    last_updated = F.max("update_time").alias("update_time")
    positions = materialize(
        filter_versioned_legs(indexed)
        .groupBy(*VERSION_KEY, *WORD_KEY)
        .agg(last_updated, bit_or(BITS).alias(BITS))
    )
    latest_versions = (
        positions.groupBy(*LEG_COLUMNS)
        .agg(F.max("message_no").alias("message_no"))
        .hint("merge")
    )
    stale_versions = (
        positions.groupBy(*VERSION_KEY)
        .agg(last_updated)
        .filter(col("update_time") < cutoff)
        .select(*VERSION_KEY)
    )
    expired = materialize(
        stale_versions.join(latest_versions, list(VERSION_KEY), "left_anti")
    )
    return split_by_position(
        indexed, positions.join(expired.hint("merge"), list(VERSION_KEY), "left_semi")
    )


def get_current_duties(table: DataFrame) -> DataFrame:
    """Return the distinct combinations of leg, ``duty_date`` and ``staff_code`` in the latest versions."""
    duties = get_latest_version_rows(table).select(
        *LEG_COLUMNS, valid_date("flight_date").alias("duty_date"), "staff_code"
    )
    return duties.filter(
        all_non_empty("staff_code") & col("duty_date").isNotNull()
    ).distinct()


def extract_crew_snapshots(records: DataFrame) -> DataFrame:
    """Return ``seq``, ``n_members`` and ``staff_codes`` for each parsed record with a leg and a ``message_no``."""
    headers = records.select(
        "seq", "sys_info.messagesequenceid", "flight_info.*", "crew_info"
    )
    return filter_versioned_legs(headers).select(
        *VERSION_KEY,
        "seq",
        count_non_dummy_members().alias("n_members"),
        staff_codes().alias("staff_codes"),
    )


def newest_crews(crews: DataFrame) -> DataFrame:
    """Return the latest snapshot per leg from the output of :func:`extract_crew_snapshots`.

    Snapshots are ordered by ``message_no`` and then by ``seq``, so a correction supersedes the original.
    """
    latest = F.max(struct("message_no", "seq", "n_members", "staff_codes"))
    return (
        crews.groupBy(*LEG_COLUMNS)
        .agg(latest.alias("newest"))
        .select(*LEG_COLUMNS, "newest.*")
    )


def crew_events(table: DataFrame) -> DataFrame:
    """Return one row each time a ``staff_code`` is added to a leg (``joins`` is true) or removed from it.

    ``message_no`` is the version with the change and ``previous_no`` is the preceding version, or null for
    the leg's initial crew. ``n_later`` is the number of subsequent versions.
    """
    versioned = filter_versioned_legs(table)
    versions = with_running(
        versioned.select(*VERSION_KEY).distinct(),
        LEG_COLUMNS,
        "message_no",
        Blocks.measure(versioned, LEG_COLUMNS, "message_no"),
        previous_no=before(F.max, "message_no"),
        next_no=after(F.min, "message_no"),
        n_later=after(F.sum, lit(1)),
    )
    assignments = (
        versioned.filter(all_non_empty("staff_code"))
        .select(*VERSION_KEY, "staff_code")
        .distinct()
    )
    # Each assignment contributes +1 to its version and -1 to the next, so unchanged assignments sum to zero.
    deltas = assignments.join(versions, list(VERSION_KEY)).selectExpr(
        *LEG_COLUMNS,
        "staff_code",
        "stack(2, message_no, previous_no, n_later, 1, next_no, message_no, n_later - 1, -1)"
        " AS (message_no, previous_no, n_later, step)",
    )
    event_key = [*VERSION_KEY, "staff_code", "previous_no", "n_later"]
    net_changes = (
        deltas.filter(col("message_no").isNotNull())
        .groupBy(*event_key)
        .agg(F.sum("step").alias("balance"))
    )
    return net_changes.filter(col("balance") != 0).select(
        *event_key, (col("balance") > 0).alias("joins")
    )


def assignment_spans(table: DataFrame) -> DataFrame:
    """Return one row per continuous assignment to a leg, pairing each addition with the next removal."""
    next_event = after(F.min, struct("message_no", "n_later"))
    events = with_running(
        materialize(crew_events(table)),
        [*LEG_COLUMNS, "staff_code"],
        "message_no",
        leaves=next_event,
    )
    return events.filter("joins").select(
        *LEG_COLUMNS,
        "staff_code",
        col("message_no").alias("from_no"),
        col("leaves.message_no").alias("until_no"),
        (col("n_later") - coalesce("leaves.n_later", lit(-1))).alias("n_versions"),
    )


def flag_crew_changes(table: DataFrame) -> DataFrame:
    """Flag each leg as ``changed`` if any crew member appears in only some of its versions."""
    # Every row also emits an empty sentinel code, whose count gives the leg's total number of versions.
    codes = filter_versioned_legs(table).select(
        *VERSION_KEY, explode(array("staff_code", lit(""))).alias("code")
    )
    version_counts = (
        codes.dropna(subset="code")
        .groupBy(*LEG_COLUMNS, "code")
        .agg(count_distinct("message_no").alias("n"))
    )
    return version_counts.groupBy(*LEG_COLUMNS).agg(
        (F.min("n") < F.max("n")).alias("changed")
    )
