"""A seasonal forecast of hourly message counts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lit,
    median,
    percentile,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from rosterwire.functions.times import HOUR
from rosterwire.workspace import materialize

_RECENT_DAYS = 28
# Days below this fraction of the typical daily volume in recent weeks are treated as inactive.
_MIN_ACTIVE_FRACTION = 0.1


def _recent_active_days(series: DataFrame) -> DataFrame:
    """Return the most recent active days before the forecast origin, with their ``total`` message counts."""
    daily_totals = (
        series.filter("hour < 0")
        .groupBy("day")
        .agg(F.sum("n_messages").alias("total"))
        .filter("total > 0")
    )
    # Weight the median by message count so that many near-empty days don't drag the threshold down.
    weighted_median = daily_totals.agg(percentile("total", 0.5, col("total"))).scalar()
    return (
        daily_totals.filter(col("total") >= _MIN_ACTIVE_FRACTION * weighted_median)
        .orderBy(desc("day"))
        .limit(_RECENT_DAYS)
    )


def forecast_hours(arrivals: DataFrame, origin: datetime, n_hours: int) -> DataFrame:
    """Return the actual ``n_messages``, the ``predicted`` count and a ``baseline`` for each hour from ``origin``.

    The prediction is the median total of recent active days times the hour's median share of the daily total,
    adjusted for day-of-week seasonality. Medians make it robust to outages and catch-up bursts. The baseline is
    the overall hourly mean. Both use only the hours between the first ``enqueued_at`` and the origin.
    """
    origin_seconds = int(origin.timestamp())
    hour = floor((unix_seconds("enqueued_at") - origin_seconds) / HOUR).alias("hour")
    counts = materialize(arrivals.groupBy(hour).count().filter(col("hour") < n_hours))
    first_hour, n_training_messages = (
        counts.filter("hour < 0").agg(F.min("hour"), F.sum("count")).first()
    )
    hourly_mean = n_training_messages / -first_hour if n_training_messages else 0.0

    # From here on there is one row per calendar hour, regardless of message volume.
    hours = arrivals.sparkSession.range(first_hour or 0, n_hours).toDF("hour")
    series = hours.join(counts, "hour", "left").select(
        "hour",
        floor(col("hour") / 24).alias("day"),
        coalesce("count", lit(0)).alias("n_messages"),
    )
    active_days = materialize(_recent_active_days(series))
    level = active_days.agg(median("total")).first()[0] or 0.0
    hour_window, weekday_window = (
        Window.partitionBy(pmod(unit, lit(n))) for unit, n in (("hour", 24), ("day", 7))
    )
    share = coalesce(
        median(col("n_messages") / col("total")).over(hour_window), lit(1 / 24)
    )
    # Each weekday has few observations, so shrink its median halfway towards the overall level.
    day_total = (coalesce(median("total").over(weekday_window), lit(level)) + level) / 2
    return (
        series.join(active_days, "day", "left")
        .withColumn("predicted", share * day_total)
        .filter("hour >= 0")
        .select(
            timestamp_seconds(col("hour") * HOUR + origin_seconds).alias("hour_start"),
            "n_messages",
            "predicted",
            lit(hourly_mean).alias("baseline"),
        )
    )
