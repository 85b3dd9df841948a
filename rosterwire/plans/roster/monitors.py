"""Streaming jobs that monitor the roster as parsed records arrive, each maintaining its own table.

If ``interval_seconds`` is set, a job runs until stopped. Otherwise it processes all available input and exits.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterwire.functions.times import HOUR
from rosterwire.sources.inputs import read_crew_table, stream_input
from rosterwire.streaming import roster_monitors
from rosterwire.workspace import output_folder


def _stream_crew_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "crew_records")


def stream_current_crew(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_seconds: float | None = None,
) -> DataFrame:
    """Maintain a table of each leg's latest crew. Late or duplicate messages never overwrite newer state."""
    out = output_folder(spark, out_dir)
    return roster_monitors.track_current_crew(
        _stream_crew_records(spark, data_dir), out, interval_seconds
    )


def stream_crew_change_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_seconds: float | None = None,
) -> DataFrame:
    """Emit an alert listing added and removed staff whenever an incoming message changes a leg's crew."""
    out = output_folder(spark, out_dir)
    alerts = roster_monitors.alert_crew_changes(
        _stream_crew_records(spark, data_dir), out, interval_seconds
    )
    return alerts.select(
        "seq", "flight_id", "mm_leg_id", "message_no", "added", "removed"
    )


def stream_messages_per_hour(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_after_seconds: int = HOUR,
    interval_seconds: float | None = None,
) -> DataFrame:
    """Count messages, crew rows, dummy members and late messages by carrier and hour sent."""
    out = output_folder(spark, out_dir)
    return roster_monitors.count_per_hour(
        _stream_crew_records(spark, data_dir), out, late_after_seconds, interval_seconds
    )


def stream_unknown_staff_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval_seconds: float | None = None,
) -> DataFrame:
    """Flag incoming members whose staff code (``new_staff``) or identity number (``new_id``) is not in the table."""
    out = output_folder(spark, out_dir)
    table = read_crew_table(spark, data_dir)
    alerts = roster_monitors.alert_unknown_staff(
        _stream_crew_records(spark, data_dir), table, out, interval_seconds
    )
    return alerts.select("seq", "pos", "staff_code", "id_no", "alert")
