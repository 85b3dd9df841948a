"""UTC dates, intervals and durations, computed from epoch seconds to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
)

HOUR = 3600
DAY = 24 * HOUR


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def interval_start(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its interval of the given length."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, with each truncated to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)
