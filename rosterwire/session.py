"""SparkSession setup for the CLI. Jobs can also run in any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let restarted streaming queries reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column slows down building each batch's wide query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from the recommended settings and any overrides. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("rosterwire").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
