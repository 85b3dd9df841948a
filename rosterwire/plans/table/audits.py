"""Audit and maintenance jobs for the crew table: completeness, duplicates and write latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    octet_length,
    percentile_approx,
    when,
)

from rosterwire import schema
from rosterwire.functions.times import seconds_between, utc_date
from rosterwire.functions.values import (
    all_non_empty,
    empty_if_null,
    join_matching_names,
    null_if_empty_exprs,
    valid_time,
)
from rosterwire.operators.upsert import key_is_complete
from rosterwire.sinks.parquet import publish
from rosterwire.sources.inputs import read_crew_table
from rosterwire.workspace import output_folder

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _replace_empty_with_null(table: DataFrame) -> DataFrame:
    return table.selectExpr(
        *null_if_empty_exprs(schema.CREW_COLUMNS), "create_time", "update_time"
    )


def _value_counts(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Count the occurrences of each ``value`` per ``column_name`` in a single table scan."""
    return (
        table.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )


def incomplete_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of rows with incomplete keys, which a merge cannot match, and the resulting duplicates."""
    incomplete_df = _replace_empty_with_null(
        read_crew_table(spark, data_dir).filter(~key_is_complete())
    )
    counts_df = incomplete_df.groupBy(
        utc_date("create_time").alias("created_on"), *schema.CREW_COLUMNS
    ).count()
    missing_columns = join_matching_names(
        {name: col(name).isNull() for name in schema.KEY_COLUMNS}
    )
    return counts_df.groupBy(
        "created_on", missing_columns.alias("missing_columns")
    ).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.sum(col("count") - 1).alias("n_surplus"),
    )


def deduplicate_crew_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated table, keeping each row's earliest ``create_time`` and latest ``update_time``."""
    deduplicated_df = (
        _replace_empty_with_null(read_crew_table(spark, data_dir))
        .groupBy(*schema.CREW_COLUMNS)
        .agg(
            F.min("create_time").alias("create_time"),
            F.max("update_time").alias("update_time"),
            F.count("*").alias("n_copies"),
        )
    )
    return publish(deduplicated_df, f"{output_folder(spark, out_dir)}/crew_table")


def crew_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column to help size database columns and detect poorly populated fields."""
    counts_df = _value_counts(read_crew_table(spark, data_dir), schema.CREW_COLUMNS)
    # Add a zero-count row per column so that an empty table still produces a profile.
    names_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(schema.CREW_COLUMNS))).alias("column_name")
    )
    zero_counts_df = names_df.withColumns({"value": lit(""), "count": lit(0)})
    value = col("value")
    count = col("count")
    is_non_empty = all_non_empty("value")
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum(when(is_non_empty, 0).otherwise(count)).alias("n_missing"),
            F.sum(when(is_non_empty, count).otherwise(0)).alias("n_filled"),
            count_if(is_non_empty).alias("n_distinct"),
            F.sum(
                when(value.startswith(" ") | value.endswith(" "), count).otherwise(0)
            ).alias("n_padded"),
            F.max(length(value)).alias("max_chars"),
            F.max(octet_length(value)).alias("max_bytes"),
        )
    )


def frequent_key_values(
    spark: SparkSession, data_dir: str, min_per_mille: int = 5
) -> DataFrame:
    """Find key values that occur in at least ``min_per_mille`` per 1,000 rows, such as a placeholder ID number.

    The counts are exact: partial aggregation reduces the frequent values the most before the shuffle.
    """
    crew_df = read_crew_table(spark, data_dir)
    is_frequent = (
        col("count") * 1000 >= crew_df.agg(F.count("*")).scalar() * min_per_mille
    )
    frequent_df = _value_counts(crew_df, schema.KEY_COLUMNS).filter(
        all_non_empty("value") & is_frequent
    )
    return frequent_df.select(
        "column_name",
        col("value").alias("key_value"),
        col("count").alias("approx_rows"),
    )


def approx_write_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's p50, p90 and p99 latency, in seconds, from sending a message to storing its rows."""
    lag = seconds_between(valid_time("senddatetime"), "create_time")
    lags_df = read_crew_table(spark, data_dir).select(
        empty_if_null("carrier").alias("carrier"), lag.alias("lag")
    )
    stats_df = lags_df.groupBy("carrier").agg(
        F.count("lag").alias("n_rows"),
        percentile_approx("lag", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("at"),
    )
    return stats_df.filter("n_rows > 0").selectExpr(
        "carrier", "n_rows", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )
