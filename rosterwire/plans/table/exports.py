"""Export jobs for downstream consumers: typed and masked tables, redacted payloads and rebuilt messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, size, sort_array

from rosterwire import schema
from rosterwire.functions import envelope, privacy, xml
from rosterwire.functions.values import (
    all_non_empty,
    empty_if_null_exprs,
    join_matching_names,
    valid_date,
    valid_time,
    whole_number,
)
from rosterwire.sinks.parquet import publish
from rosterwire.sources.inputs import read_crew_table, read_input
from rosterwire.workspace import output_folder

_CONVERSIONS = {
    "birthday": valid_date,
    "createdatetime": valid_time,
    "fjs_order": whole_number,
    "flight_date": valid_date,
    "op_time": valid_time,
    "senddatetime": valid_time,
}


def typed_crew_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the table with date, timestamp and numeric types, partitioned by flight date.

    A value that fails to convert becomes null, and its column is listed in ``bad_columns``.
    """
    crew_df = read_crew_table(spark, data_dir)
    converted_df = crew_df.withColumns(
        {f"_{name}": convert(name) for name, convert in _CONVERSIONS.items()}
    )
    is_invalid = {
        name: all_non_empty(name) & col(f"_{name}").isNull()
        for name in sorted(_CONVERSIONS)
    }
    typed_df = converted_df.withColumn(
        "bad_columns", join_matching_names(is_invalid)
    ).selectExpr(
        *(
            f"_{name} AS {name}" if name in _CONVERSIONS else name
            for name in crew_df.columns
        ),
        "bad_columns",
    )
    # Rebalance to write a few large files per date and to split skewed partitions.
    rebalanced_df = typed_df.hint("rebalance", "flight_date")
    return publish(
        rebalanced_df,
        f"{output_folder(spark, out_dir)}/typed_crew",
        partition_by=["flight_date"],
    )


def masked_crew_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    salt: str = "demo-salt:",
) -> DataFrame:
    """Publish the table with PII columns dropped and the staff code and ID number pseudonymized.

    Anyone who knows the ``salt`` can brute-force identifiers, so replace the default with a secret for real data.
    """
    tokens = {
        "staff_token": privacy.pseudonymize("staff_code", salt),
        "id_token": privacy.pseudonymize("id_no", salt),
    }
    sensitive_columns = schema.column_names(
        privacy.PII_FIELDS + privacy.STAFF_NUMBER_FIELDS
    )
    masked_df = (
        read_crew_table(spark, data_dir).withColumns(tokens).drop(*sensitive_columns)
    )
    return publish(masked_df, f"{output_folder(spark, out_dir)}/masked_crew")


def redact_failed_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the failure log's payloads, including malformed ones, with PII redacted."""
    redacted_df = read_input(spark, data_dir, "failed_messages").select(
        "failure_no",
        privacy.redact("payload").alias("redacted"),
        privacy.count_redactions("payload").alias("n_masked"),
    )
    return publish(redacted_df, f"{output_folder(spark, out_dir)}/redacted_payloads")


def rebuild_crew_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serialize the stored rows as enveloped XML messages, one per distinct header, for downstream delivery."""
    members_df = read_crew_table(spark, data_dir).select(
        *map(expr, empty_if_null_exprs(schema.HEADER_COLUMNS)),
        xml.build_field_group("PolitInfo", schema.STORED_MEMBER_FIELDS).alias("member"),
    )
    # collect_set deduplicates before the shuffle, so each group holds only one message's members.
    messages_df = members_df.groupBy(*schema.HEADER_COLUMNS).agg(
        sort_array(collect_set("member")).alias("members")
    )
    payload = xml.build_element(
        "CrewRoot",
        xml.build_field_group("SysInfo", schema.SYSTEM_FIELDS),
        xml.build_field_group("FlightInfo", schema.FLIGHT_FIELDS),
        xml.build_element("CrewInfo", col("members")),
    )
    body = xml.build_element(
        "Msg", lit(envelope.OPEN_MARKER), payload, lit(envelope.CLOSE_MARKER)
    )
    n_members = size("members").alias("n_members")
    outbound_df = messages_df.select(
        "messagesequenceid", *schema.LEG_COLUMNS, n_members, body.alias("body")
    )
    return publish(outbound_df, f"{output_folder(spark, out_dir)}/outbound")
