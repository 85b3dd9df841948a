"""Streaming monitors for the raw feed: archiving, quarantine, counts, deduplication and sessionization.

Each function runs a query, stores its checkpoint and output table under ``out_dir``, and returns the table.
Without ``interval_seconds`` it returns after processing all available input; a later call resumes from the checkpoint.
No watermarks are set, because messages can arrive weeks late and must still be processed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    floor,
    greatest,
    least,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from rosterwire import schema
from rosterwire.functions.times import DAY, interval_start, format_utc_timestamp
from rosterwire.functions.values import digest, null_if_empty
from rosterwire.operators.messages import parse_messages, parse_payloads, status, unwrap
from rosterwire.operators.places import split_by_position, with_row_positions
from rosterwire.sinks.batches import Batch, BatchLog, ReducedTable
from rosterwire.streaming import runner
from rosterwire.workspace import materialize, temporary_steps

_REJECTS_SCHEMA = f"{schema.ARRIVAL}, reason STRING, raw STRING"
_PASSED_SCHEMA = f"{schema.ARRIVAL}, messagesequenceid STRING, payload STRING"
_CORRECTIONS_SCHEMA = "endpoint INT, seq BIGINT, earliest STRUCT<seq: BIGINT, endpoint: INT, enqueued_at: TIMESTAMP>"
_SESSIONS_SCHEMA = (
    "endpoint INT, first_at TIMESTAMP, last_at TIMESTAMP, n_messages BIGINT"
)


def archive_messages(
    messages: DataFrame, out_dir: str, interval_seconds: float | None = None
) -> DataFrame:
    """Append every message to ``archive`` unchanged."""
    archive_path = f"{out_dir}/archive"
    runner.build_writer(messages, f"{out_dir}/checkpoint", interval_seconds).start(
        archive_path, "parquet"
    ).awaitTermination()
    return messages.sparkSession.read.schema(schema.MESSAGES).parquet(archive_path)


def quarantine_unreadable(
    messages: DataFrame, out_dir: str, interval_seconds: float | None = None
) -> DataFrame:
    """Append every unparseable message to ``rejects``, with its raw text and failure reason."""
    rejects_log = BatchLog(messages.sparkSession, f"{out_dir}/rejects", _REJECTS_SCHEMA)
    malformed = parse_messages(messages, header=(), members=()).filter(~col("readable"))
    rejects = malformed.selectExpr(
        "endpoint", "seq", "enqueued_at", "reason", "message AS raw"
    )
    runner.run_query(rejects, rejects_log.append, out_dir, interval_seconds)
    return rejects_log.read()


def count_by_interval(
    messages: DataFrame,
    out_dir: str,
    window_seconds: int,
    interval_seconds: float | None = None,
) -> DataFrame:
    """Write stored and failed message counts to ``metrics``, per ``window_seconds`` of enqueue time.

    Counts are additive, so each batch appends partial counts and the query is stateless.
    """
    metrics_log = BatchLog(
        messages.sparkSession,
        f"{out_dir}/metrics",
        "batch_time TIMESTAMP, status INT, n BIGINT",
    )
    parsed = parse_messages(messages, header=(), members=())
    statuses = parsed.select(
        interval_start("enqueued_at", window_seconds).alias("batch_time"),
        status().alias("status"),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        metrics_log.append(
            batch_df.groupBy("batch_time", "status").agg(count("*").alias("n")), batch
        )

    runner.run_query(statuses, process_batch, out_dir, interval_seconds)
    totals = (
        metrics_log.read().groupBy("batch_time", "status").agg(F.sum("n").alias("n"))
    )
    return totals.withColumn("stamp", format_utc_timestamp("batch_time"))


def deduplicate_messages(
    messages: DataFrame, out_dir: str, interval_seconds: float | None = None
) -> DataFrame:
    """Deduplicate messages by payload, appending the first parseable occurrence to ``passed``.

    ``dropDuplicates`` would keep an arbitrary row and shuffle all its duplicates to one task. Instead, an aggregation
    tracks the first arrival per payload digest. Payloads bypass the aggregation to keep them out of the state store.
    Each batch is materialized as compressed files, from which the retained messages are selected and parsed,
    so payloads are never cached or shuffled.

    If an earlier occurrence of a payload arrives after one was emitted, as when an endpoint lags, a small row is
    appended to ``corrections``. The returned table reports each payload's earliest arrival.
    """
    passed_log = BatchLog(messages.sparkSession, f"{out_dir}/passed", _PASSED_SCHEMA)
    corrections_log = BatchLog(
        messages.sparkSession, f"{out_dir}/corrections", _CORRECTIONS_SCHEMA
    )
    order_cols = list(schema.ARRIVAL_ORDER)
    arrival = struct(*schema.ARRIVAL_ORDER, "enqueued_at")
    arrivals = (
        unwrap(messages)
        .filter(col("payload").isNotNull())
        .select("endpoint", "seq", "enqueued_at", "payload")
    )
    # Order by batch timestamp first so that a later batch never replaces an already emitted message.
    first_arrivals = (
        arrivals.withColumn("read_at", current_timestamp())
        .groupBy(digest("payload"))
        .agg(
            F.min(struct("read_at", *order_cols)).alias("first"),
            F.min(arrival).alias("earliest"),
        )
        .select("first.seq", "first.endpoint", "earliest")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_arrival = col("earliest").isNull()
        is_corrected = (col("earliest.seq") != col("seq")) | (
            col("earliest.endpoint") != col("endpoint")
        )
        message_id = null_if_empty("sys_info.messagesequenceid").alias(
            "messagesequenceid"
        )
        with temporary_steps():
            # Evaluating the aggregation commits its state, so materialize the batch once before reusing it.
            materialized = materialize(batch_df)
            if materialized.filter(is_corrected).count():
                corrections_log.append(
                    materialized.filter(is_corrected).select(
                        "endpoint", "seq", "earliest"
                    ),
                    batch,
                )
            indexed = with_row_positions(materialized).filter(is_arrival)
            first_keys = materialized.filter(~is_arrival).select(*order_cols)
            deduplicated, _ = split_by_position(
                indexed, indexed.join(first_keys.hint("merge"), order_cols, "left_semi")
            )
            valid = parse_payloads(
                deduplicated, header=["messagesequenceid"], members=()
            ).filter("readable")
            passed_log.append(
                valid.select("endpoint", "seq", "enqueued_at", message_id, "payload"),
                batch,
            )

    runner.run_query(
        arrivals.unionByName(first_arrivals, allowMissingColumns=True),
        process_batch,
        out_dir,
        interval_seconds,
        "update",
    )
    earliest = (
        corrections_log.read()
        .groupBy(*order_cols)
        .agg(F.min("earliest").alias("earliest"))
    )
    corrected_cols = {
        name: coalesce(f"earliest.{name}", name)
        for name in (*order_cols, "enqueued_at")
    }
    return (
        passed_log.read()
        .join(earliest, order_cols, "left")
        .withColumns(corrected_cols)
        .drop("earliest")
    )


def _merge_intervals(
    intervals: DataFrame, gap_seconds: int, *partition_cols: str
) -> DataFrame:
    """Merge intervals that overlap or are at most ``gap_seconds`` apart, assigning a zero-based ``session`` index."""
    window = Window.partitionBy(*partition_cols).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_micros("first_at") - unix_micros(max_previous_end)
        > gap_seconds * 1_000_000
    )
    flagged = intervals.withColumn("after_gap", exceeds_gap)
    numbered = flagged.withColumn("session", count_if("after_gap").over(window))
    return numbered.groupBy(*partition_cols, "session").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_messages").alias("n_messages"),
    )


def _sessionize(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge intervals per day, then re-merge only each day's first and last sessions, which may cross midnight."""
    first_day, last_day = (
        floor(unix_seconds(name) / DAY) for name in ("first_at", "last_at")
    )
    midnight, next_midnight = (
        timestamp_seconds((col("day") + offset) * DAY) for offset in (0, 1)
    )
    by_day = intervals.withColumn(
        "day", explode(sequence(first_day, last_day))
    ).withColumns(
        {
            "first_at": greatest("first_at", midnight),
            "last_at": least("last_at", next_midnight),
            "n_messages": when(col("day") == first_day, col("n_messages")).otherwise(0),
        }
    )
    is_interior = col("session").between(
        1, F.max("session").over(Window.partitionBy("endpoint", "day")) - 1
    )
    daily_sessions = _merge_intervals(
        by_day, gap_seconds, "endpoint", "day"
    ).withColumn("day", when(is_interior, col("day")))
    return _merge_intervals(daily_sessions, gap_seconds, "endpoint", "day").drop(
        "day", "session"
    )


def track_sessions(
    messages: DataFrame,
    out_dir: str,
    gap_seconds: int,
    interval_seconds: float | None = None,
) -> DataFrame:
    """Maintain per-endpoint ``sessions``, in which consecutive messages are at most ``gap_seconds`` apart.

    ``session_window`` would merge all of an endpoint's messages in one task. Messages in the same ``gap_seconds``
    time bucket always share a session, so each batch writes one interval per non-empty bucket. Intervals can be merged
    in any order, so the table is the only state needed.
    """
    table = ReducedTable(
        messages.sparkSession,
        f"{out_dir}/sessions",
        _SESSIONS_SCHEMA,
        lambda intervals: _sessionize(intervals, gap_seconds),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        time_buckets = batch_df.groupBy(
            "endpoint", interval_start("enqueued_at", max(gap_seconds, 1)).alias("slot")
        )
        intervals = time_buckets.agg(
            F.min("enqueued_at"), F.max("enqueued_at"), count("*")
        ).drop("slot")
        table.commit(
            intervals.toDF("endpoint", "first_at", "last_at", "n_messages"), batch
        )

    runner.run_query(
        messages.select("endpoint", "enqueued_at"),
        process_batch,
        out_dir,
        interval_seconds,
    )
    return table.read()
