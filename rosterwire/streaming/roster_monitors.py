"""Streaming monitors for parsed records: current crews, crew changes, hourly volume and unknown staff.

Each function runs a query, stores its checkpoint and output table under ``out_dir``, and returns the table.
Without ``interval_seconds`` it returns after processing all available input; a later call resumes from the checkpoint.
No watermarks are set, because records can arrive weeks late and must still be processed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from rosterwire import schema
from rosterwire.functions.times import HOUR, interval_start
from rosterwire.functions.values import (
    all_non_empty,
    empty_if_null,
    null_if_empty,
    valid_time,
)
from rosterwire.operators.legs import newest_crews, extract_crew_snapshots
from rosterwire.operators.members import (
    count_dummy_members,
    count_non_dummy_members,
    explode_members,
    is_dummy,
)
from rosterwire.operators.ordered import Blocks, before, with_running
from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.sinks.batches import Batch, BatchLog, ReducedTable
from rosterwire.streaming import runner
from rosterwire.streaming.backlog import InBoundedBatches
from rosterwire.workspace import cached, materialize_for_join

_LEG_VERSION_SCHEMA = (
    "flight_id STRING, mm_leg_id STRING, message_no BIGINT, seq BIGINT"
)
_CREWS_SCHEMA = f"{_LEG_VERSION_SCHEMA}, n_members INT, staff_codes ARRAY<STRING>"
_CHANGES_SCHEMA = f"{_LEG_VERSION_SCHEMA}, added ARRAY<STRING>, removed ARRAY<STRING>"
_HOURLY_COUNTS_SCHEMA = "hour_start TIMESTAMP, carrier STRING, n_messages BIGINT, n_rows BIGINT, n_dummies BIGINT, n_late BIGINT"
_STAFF_ALERTS_SCHEMA = (
    "seq BIGINT, pos INT, staff_code STRING, id_no STRING, alert STRING"
)

_MIN_SEQ = -(2**63)
_N_LEG_BUCKETS = 1024
_RECORDS_PER_CORE = 1_000_000


def track_current_crew(
    records: DataFrame, out_dir: str, interval_seconds: float | None = None
) -> DataFrame:
    """Maintain each leg's latest record by message number in ``current_crew``, preferring corrections on ties."""
    table = ReducedTable(
        records.sparkSession, f"{out_dir}/current_crew", _CREWS_SCHEMA, newest_crews
    )
    runner.run_query(
        newest_crews(extract_crew_snapshots(records)),
        table.commit,
        out_dir,
        interval_seconds,
        "update",
    )
    return table.read()


def detect_crew_changes(crews: DataFrame, known_crews: DataFrame) -> DataFrame:
    """Return the records in ``crews`` that change a leg's crew, using ``known_crews`` as the prior state.

    Each record is compared with the latest version that arrived before it, and skipped if that version supersedes it.
    """
    prior_crews = newest_crews(
        known_crews.join(
            aggregate_for_skew_join(crews, schema.LEG_COLUMNS),
            list(schema.LEG_COLUMNS),
            "left_semi",
        )
    )
    history = crews.withColumn("arrival", col("seq")).unionByName(
        prior_crews.withColumn("arrival", lit(_MIN_SEQ))
    )
    previous_version = before(F.max, struct("message_no", "arrival", "staff_codes"))
    with_previous = with_running(
        history,
        schema.LEG_COLUMNS,
        "arrival",
        Blocks.measure(crews, schema.LEG_COLUMNS, "seq"),
        previous=previous_version,
    )
    is_accepted = col("message_no") >= col("previous.message_no")
    return with_previous.filter(
        is_accepted & (col("staff_codes") != col("previous.staff_codes"))
    ).select(
        *schema.LEG_COLUMNS,
        "message_no",
        "seq",
        array_except("staff_codes", "previous.staff_codes").alias("added"),
        array_except("previous.staff_codes", "staff_codes").alias("removed"),
    )


def _leg_bucket() -> Column:
    return pmod(F.hash(*schema.LEG_COLUMNS), lit(_N_LEG_BUCKETS)).alias("bucket")


def _latest_crews_by_bucket(crews: DataFrame) -> DataFrame:
    """Return the latest crew per leg, sorted by bucket to enable data skipping with Parquet statistics."""
    return (
        newest_crews(crews)
        .select("*", _leg_bucket())
        .repartitionByRange("bucket")
        .sortWithinPartitions("bucket")
    )


def alert_crew_changes(
    records: DataFrame, out_dir: str, interval_seconds: float | None = None
) -> DataFrame:
    """Append every record that changes a leg's crew to ``alerts``. Records must arrive in ``seq`` order.

    A per-key stateful function would process all standby list records in one task, so state is kept in a table of
    the latest crew per leg. Each batch reads only the buckets for its own legs. Backlogs run in bounded batches.
    """
    spark = records.sparkSession
    alerts_log = BatchLog(spark, f"{out_dir}/alerts", _CHANGES_SCHEMA)
    state = ReducedTable(
        spark,
        f"{out_dir}/known_crews",
        f"{_CREWS_SCHEMA}, bucket INT",
        _latest_crews_by_bucket,
    )

    def process_batch(crews: DataFrame, batch: Batch) -> None:
        with cached(crews):
            # Write alerts before committing state so that a retried batch is not compared with its own crews.
            if not alerts_log.holds(batch):
                buckets = crews.agg(collect_set(_leg_bucket())).first()[0]
                known_crews = (
                    state.unreduced()
                    .filter(f"bucket IN ({', '.join(map(str, buckets or [0]))})")
                    .drop("bucket")
                )
                alerts_log.append(detect_crew_changes(crews, known_crews), batch)
            state.commit(newest_crews(crews).select("*", _leg_bucket()), batch)

    max_records = spark.sparkContext.defaultParallelism * _RECORDS_PER_CORE
    runner.run_query(
        extract_crew_snapshots(records),
        InBoundedBatches(process_batch, col("seq"), max_records, out_dir),
        out_dir,
        interval_seconds,
    )
    return alerts_log.read()


def _max_hourly_counts(hours: DataFrame) -> DataFrame:
    max_counts = F.max(struct("n_messages", "n_rows", "n_dummies", "n_late"))
    key_cols = ["hour_start", "carrier"]
    return (
        hours.groupBy(*key_cols)
        .agg(max_counts.alias("counts"))
        .select(*key_cols, "counts.*")
    )


def count_per_hour(
    records: DataFrame,
    out_dir: str,
    late_after_seconds: int,
    interval_seconds: float | None = None,
) -> DataFrame:
    """Maintain message and member counts by send hour and carrier in ``hourly_counts``."""
    timestamped = records.withColumn(
        "sent_at", valid_time("sys_info.senddatetime")
    ).filter(col("sent_at").isNotNull())
    is_late = (
        unix_micros("enqueued_at") - unix_micros("sent_at")
        > late_after_seconds * 1_000_000
    )
    hourly_counts = timestamped.groupBy(
        interval_start("sent_at", HOUR).alias("hour_start"),
        empty_if_null("flight_info.carrier").alias("carrier"),
    ).agg(
        count("*").alias("n_messages"),
        F.sum(count_non_dummy_members()).alias("n_rows"),
        F.sum(count_dummy_members()).alias("n_dummies"),
        count_if(is_late).alias("n_late"),
    )
    table = ReducedTable(
        records.sparkSession,
        f"{out_dir}/hourly_counts",
        _HOURLY_COUNTS_SCHEMA,
        _max_hourly_counts,
    )
    runner.run_query(hourly_counts, table.commit, out_dir, interval_seconds, "update")
    return table.read()


def alert_unknown_staff(
    records: DataFrame,
    crew_table: DataFrame,
    out_dir: str,
    interval_seconds: float | None = None,
) -> DataFrame:
    """Append non-dummy members to ``alerts`` if their staff code or (code, ID number) pair is not in ``crew_table``.

    The table's distinct identities are materialized once to avoid scanning it in every batch.
    """
    alerts_log = BatchLog(
        records.sparkSession, f"{out_dir}/alerts", _STAFF_ALERTS_SCHEMA
    )
    identities, identities_hint = materialize_for_join(
        crew_table.filter(all_non_empty("staff_code"))
        .select("staff_code", "id_no")
        .distinct()
    )
    codes, codes_hint = materialize_for_join(identities.select("staff_code").distinct())
    identities, known_codes = identities.hint(identities_hint), codes.withColumn(
        "code_is_known", lit(True)
    ).hint(codes_hint)
    members = (
        explode_members(records, "seq")
        .filter(~is_dummy(col("member")) & all_non_empty("member.staff_code"))
        .select(
            "seq",
            "pos",
            "member.staff_code",
            null_if_empty("member.id_no").alias("id_no"),
        )
    )
    alert_type = when(col("code_is_known").isNull(), "new_staff").when(
        col("id_no").isNotNull(), "new_id"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        unmatched = batch_df.join(
            identities, ["staff_code", "id_no"], "left_anti"
        ).join(known_codes, "staff_code", "left")
        flagged = unmatched.select(
            "seq", "pos", "staff_code", "id_no", alert_type.alias("alert")
        )
        alerts_log.append(flagged.filter(col("alert").isNotNull()), batch)

    runner.run_query(members, process_batch, out_dir, interval_seconds)
    return alerts_log.read()
