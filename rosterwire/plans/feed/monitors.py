"""Streaming jobs that read the raw feed alongside the ingest job, each maintaining its own table.

If ``interval_seconds`` is set, a job runs until stopped. Otherwise it processes all available input and exits.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterwire.sources.feed import build_feed
from rosterwire.streaming import feed_monitors
from rosterwire.workspace import output_folder


def _stream_messages(spark: SparkSession, data_dir: str, charset: str) -> DataFrame:
    return build_feed(spark, data_dir, charset=charset).spread_if_small().stream()


def union_endpoints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_seconds: float | None = None,
    charset: str = "UTF-8",
) -> DataFrame:
    """Union the messages from all endpoints into one archive, decoded but otherwise unchanged."""
    out = output_folder(spark, out_dir)
    messages = build_feed(spark, data_dir, charset=charset).stream()
    return feed_monitors.archive_messages(messages, out, interval_seconds)


def crew_feed_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_seconds: float | None = None,
    charset: str = "UTF-8",
) -> DataFrame:
    """Quarantine every unreadable message with its raw text and a reason, without stopping the feed."""
    out = output_folder(spark, out_dir)
    rejects = feed_monitors.quarantine_unreadable(
        _stream_messages(spark, data_dir, charset), out, interval_seconds
    )
    return rejects.select("endpoint", "seq", "reason", "raw")


def crew_feed_batch_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_seconds: float | None = None,
    charset: str = "UTF-8",
) -> DataFrame:
    """Count stored (status 1) and failed (status -1) messages in one-second windows of enqueue time."""
    out = output_folder(spark, out_dir)
    return feed_monitors.count_by_interval(
        _stream_messages(spark, data_dir, charset), out, 1, interval_seconds
    )


def stream_first_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_seconds: float | None = None,
    charset: str = "UTF-8",
) -> DataFrame:
    """Deduplicate payloads across all endpoints, dropping exact redeliveries but keeping corrections."""
    out = output_folder(spark, out_dir)
    messages = build_feed(spark, data_dir, charset=charset).stream()
    deduplicated = feed_monitors.deduplicate_messages(messages, out, interval_seconds)
    return deduplicated.select("endpoint", "seq", "enqueued_at", "messagesequenceid")


def stream_endpoint_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_seconds: int = 30 * 60,
    interval_seconds: float | None = None,
) -> DataFrame:
    """Sessionize each endpoint's traffic so that outages appear as gaps between sessions."""
    out = output_folder(spark, out_dir)
    return feed_monitors.track_sessions(
        build_feed(spark, data_dir).stream(), out, gap_seconds, interval_seconds
    )
