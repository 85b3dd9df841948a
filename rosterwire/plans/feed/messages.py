"""Standalone jobs for inspecting the feed at each stage, from raw queue bytes to crew rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    octet_length,
    trim,
    upper,
    when,
)

from rosterwire import schema
from rosterwire.functions.charset import with_decoded_message
from rosterwire.functions.envelope import count_line_breaks, remove_line_breaks
from rosterwire.functions.values import (
    all_non_empty,
    empty_if_null_exprs,
    join_matching_names,
    null_if_empty_exprs,
)
from rosterwire.operators.members import (
    count_dummy_members,
    count_non_dummy_members,
    to_crew_rows,
    explode_members,
    is_dummy,
)
from rosterwire.operators.messages import (
    parse_payloads,
    parse_readable_records,
    unwrap,
    unwrap_all,
)
from rosterwire.sinks.parquet import next_version_path, write_atomically
from rosterwire.sources.feed import build_feed, read_messages
from rosterwire.sources.inputs import read_input
from rosterwire.workspace import output_folder

_TEXT_ENDPOINT = (1,)


def _read_text_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feed(spark, data_dir, _TEXT_ENDPOINT).read()


def decode_queue_bytes(
    spark: SparkSession, data_dir: str, charset: str = "UTF-8"
) -> DataFrame:
    """Decode non-empty byte messages, replacing invalid bytes and flagging the affected messages as ``damaged``."""
    with_size = read_input(spark, data_dir, "queue_bytes").withColumn(
        "n_bytes", octet_length("body")
    )
    decoded = with_decoded_message(
        with_size.filter(col("n_bytes") > 0), "body", charset
    )
    return decoded.select(
        "seq", "message", "n_bytes", col("charset").isNull().alias("damaged")
    )


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload and envelope status from each text message."""
    return unwrap(_read_text_messages(spark, data_dir)).select(
        "seq", "frame_status", "payload"
    )


def split_message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all payloads in each text message, including those the ingest job would skip."""
    payloads = parse_payloads(
        unwrap_all(read_messages(spark, data_dir, _TEXT_ENDPOINT)),
        header=(),
        members=(),
    )
    return payloads.select(
        "seq", "payload_no", "payload", "closed", col("readable").alias("well_formed")
    )


def archive_single_line_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove line breaks from each text message and archive the results as text files."""
    single_line_messages = _read_text_messages(spark, data_dir).select(
        "seq",
        remove_line_breaks("message").alias("line"),
        count_line_breaks("message").alias("n_breaks"),
    )
    archive_path = next_version_path(spark, f"{output_folder(spark, out_dir)}/lines")
    write_atomically(
        single_line_messages.select("line"), archive_path, file_format="text"
    )
    return single_line_messages


def message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of all readable text messages, including those that produce no crew rows."""
    records = parse_readable_records(
        read_messages(spark, data_dir, _TEXT_ENDPOINT), members=["id_no"]
    )
    return records.selectExpr(
        "seq",
        "enqueued_at",
        *empty_if_null_exprs(schema.SYSTEM_COLUMNS, "sys_info"),
        *empty_if_null_exprs(schema.FLIGHT_COLUMNS, "flight_info"),
        "coalesce(array_size(crew_info), 0) AS n_members",
    )


def raw_crew_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every crew member in the readable text messages, including dummies and fields that are never stored.

    ``other_flight`` flags members whose flight ID differs from the one in the message header.
    """
    messages = read_messages(spark, data_dir, _TEXT_ENDPOINT)
    records = parse_readable_records(
        messages, header=["flight_id"], members=schema.MEMBER_COLUMNS
    )
    members = explode_members(records, "seq", "flight_info.flight_id")
    flight_mismatch = all_non_empty("flight_id", "member.flight_id") & (
        col("flight_id") != col("member.flight_id")
    )
    flagged = members.withColumns(
        {"is_dummy": is_dummy(col("member")), "other_flight": flight_mismatch}
    )
    member_exprs = empty_if_null_exprs(schema.MEMBER_COLUMNS, "member")
    flattened = flagged.selectExpr(
        "seq", "pos", *member_exprs, "is_dummy", "other_flight"
    )
    return flattened.withColumnsRenamed(
        {"flight_id": "member_flight_id", "op_time": "member_op_time"}
    )


def flatten_crew_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten parsed records to the crew table schema, with one row per non-dummy member."""
    return to_crew_rows(read_input(spark, data_dir, "crew_records"), "seq")


def zero_crew_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that count as stored but write no rows, which makes a stale crew appear current."""
    zero_crew_records = read_input(spark, data_dir, "crew_records").filter(
        count_non_dummy_members() == 0
    )
    return zero_crew_records.withColumn("n_dummies", count_dummy_members()).selectExpr(
        "seq",
        *null_if_empty_exprs(["messagesequenceid", "messagetype"], "sys_info"),
        *null_if_empty_exprs(schema.LEG_COLUMNS, "flight_info"),
        "IF(n_dummies = 0, 'no_members', 'only_dummies') AS reason",
        "n_dummies",
    )


def near_dummy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored members that differ from a dummy in exactly one field, to show what the dummy filter misses.

    ``only_formatting`` flags values that differ from the dummy value only in padding or case.
    """
    members = explode_members(read_input(spark, data_dir, "crew_records"), "seq")
    member_fields = members.selectExpr(
        "seq", *empty_if_null_exprs(schema.DUMMY_MEMBER, "member")
    )
    differs = {name: col(name) != value for name, value in schema.DUMMY_MEMBER.items()}
    near_matches = member_fields.select(
        "seq",
        join_matching_names(differs).alias("field"),
        coalesce(*(when(differs[name], col(name)) for name in differs)).alias(
            "sent_value"
        ),
        coalesce(
            *(when(differs[name], value) for name, value in schema.DUMMY_MEMBER.items())
        ).alias("expected"),
    ).filter(col("field").isin(*differs))
    only_formatting = (upper(trim("sent_value")) == col("expected")).alias(
        "only_formatting"
    )
    return near_matches.groupBy("field", "sent_value", only_formatting).agg(
        count("*").alias("n_members"), count_distinct("seq").alias("n_messages")
    )
