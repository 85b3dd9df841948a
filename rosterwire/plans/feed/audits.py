"""Feed audits: redeliveries, lag, out-of-order messages, gaps, failures, schema drift and table reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    regexp_substr,
    size,
    when,
)

from rosterwire import schema
from rosterwire.functions.times import seconds_between, utc_date
from rosterwire.functions.values import all_non_empty, digest, null_if_empty, valid_time
from rosterwire.functions.xml import (
    extract_element_paths,
    is_plain_layout,
    extract_plain_element_names,
)
from rosterwire.operators.legs import filter_numbered_messages, filter_versioned_legs
from rosterwire.operators.members import to_crew_rows
from rosterwire.operators.messages import (
    parse_messages,
    parse_payloads,
    parse_readable_records,
    unwrap,
)
from rosterwire.operators.ordered import after, before, with_running
from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.operators.upsert import arrival_order, key_is_complete
from rosterwire.sources.feed import read_messages
from rosterwire.sources.inputs import read_crew_table, read_input
from rosterwire.workspace import materialize

_ERROR_CODE = "DB-[0-9]{4}"
_KNOWN_PATHS = (
    *("SysInfo", "FlightInfo", "CrewInfo", "CrewInfo/PolitInfo"),
    *(f"SysInfo/{field}" for field in schema.SYSTEM_FIELDS),
    *(f"FlightInfo/{field}" for field in schema.FLIGHT_FIELDS),
    *(f"CrewInfo/PolitInfo/{field}" for field in schema.MEMBER_FIELDS),
)


def _read_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the failure log and add each payload's ``messagesequenceid`` (null if empty or unreadable)."""
    parsed = parse_payloads(
        read_input(spark, data_dir, "failed_messages"),
        header=["messagesequenceid"],
        members=(),
    )
    return parsed.withColumn(
        "messagesequenceid", null_if_empty("sys_info.messagesequenceid")
    )


def envelope_faults_by_day(
    spark: SparkSession, data_dir: str, charset: str = "UTF-8"
) -> DataFrame:
    """Count total and unreadable messages by endpoint, day and envelope status."""
    messages = read_messages(spark, data_dir, charset=charset)
    parsed = parse_messages(messages, header=(), members=())
    return parsed.groupBy(
        "endpoint", utc_date("enqueued_at").alias("enqueued_on"), "frame_status"
    ).agg(
        count("*").alias("n_messages"),
        count_if(~col("readable")).alias("n_unreadable"),
        F.min("seq").alias("first_seq"),
    )


def redelivered_messages(
    spark: SparkSession, data_dir: str, charset: str = "UTF-8"
) -> DataFrame:
    """Find message IDs delivered more than once. Multiple versions indicate a correction, not an exact duplicate."""
    messages = read_messages(spark, data_dir, charset=charset)
    records = parse_readable_records(messages, header=["messagesequenceid"], members=())
    deliveries = records.select(
        "sys_info.*", "endpoint", "enqueued_at", digest("payload").alias("version")
    )
    delivery_stats = (
        deliveries.filter(all_non_empty("messagesequenceid"))
        .groupBy("messagesequenceid")
        .agg(
            count("*").alias("n_deliveries"),
            count_distinct("endpoint").cast("int").alias("n_endpoints"),
            count_distinct("version").alias("n_versions"),
            F.min("enqueued_at").alias("first_at"),
            F.max("enqueued_at").alias("last_at"),
        )
    )
    return delivery_stats.filter(col("n_deliveries") > 1)


def delivery_lag_by_day(
    spark: SparkSession, data_dir: str, charset: str = "UTF-8"
) -> DataFrame:
    """Compute the exact median, p95 and maximum send-to-enqueue lag in seconds, per endpoint and day."""
    group_keys = ["endpoint", "enqueued_on"]
    messages = read_messages(spark, data_dir, charset=charset)
    records = parse_readable_records(messages, header=["senddatetime"], members=())
    lag = seconds_between(valid_time("sys_info.senddatetime"), "enqueued_at")
    histogram = materialize(
        records.groupBy(
            "endpoint", utc_date("enqueued_at").alias("enqueued_on"), lag.alias("lag")
        ).count()
    )
    has_lag = col("lag").isNotNull()
    cumulative = with_running(
        histogram.filter(has_lag),
        group_keys,
        "lag",
        n_below=before(F.sum, "count"),
        n_above=after(F.sum, "count"),
    )

    def percentile(percent: int) -> Column:
        cumulative_count = col("n_below") + col("count")
        return F.min(
            when(
                cumulative_count * 100 >= (cumulative_count + col("n_above")) * percent,
                col("lag"),
            )
        )

    return (
        cumulative.unionByName(histogram.filter(~has_lag), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_messages"),
            F.sum(when(has_lag, 0).otherwise(col("count"))).alias("n_untimed"),
            percentile(50).alias("median_lag"),
            percentile(95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that arrived after a newer message for the same leg."""
    headers = read_input(spark, data_dir, "crew_records").select(
        "seq", "sys_info.*", "flight_info.*"
    )
    arrivals = filter_versioned_legs(headers).select(
        "seq", *schema.LEG_COLUMNS, "message_no"
    )
    with_prior_max = with_running(
        arrivals, schema.LEG_COLUMNS, "seq", newest_no=before(F.max, "message_no")
    )
    return with_prior_max.filter(col("newest_no") > col("message_no"))


def message_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ranges of message numbers missing from the table, and count how many appear in the failure log."""
    in_table = filter_numbered_messages(read_crew_table(spark, data_dir)).select(
        "message_no", lit(True).alias("stored")
    )
    in_log = filter_numbered_messages(_read_failures(spark, data_dir)).select(
        "message_no", lit(False).alias("stored")
    )
    numbers = materialize(
        in_table.union(in_log)
        .groupBy("message_no")
        .agg(bool_or("stored").alias("stored"))
    )
    stored_no = when(col("stored"), col("message_no"))
    # Grouping by the previous stored number collects any failures in the gap plus the stored number that ends it.
    gaps = (
        with_running(numbers, [], "message_no", previous_no=before(F.max, stored_no))
        .groupBy("previous_no")
        .agg(
            F.max(stored_no).alias("next_no"),
            count_if(~col("stored")).alias("n_failed"),
        )
    )
    return gaps.filter("next_no - previous_no > 1").selectExpr(
        "previous_no + 1 AS gap_start",
        "next_no - 1 AS gap_end",
        "next_no - previous_no - 1 AS n_missing",
        "n_failed",
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed writes by day and error code, and count how many of those messages are now in the table."""
    error_code = coalesce(regexp_substr("error_text", lit(_ERROR_CODE)), lit("unknown"))
    per_message = (
        _read_failures(spark, data_dir)
        .groupBy(
            utc_date("failed_at").alias("failed_on"),
            error_code.alias("error_code"),
            "messagesequenceid",
        )
        .agg(count("*").alias("n"), count_if(~col("readable")).alias("n_unreadable"))
    )
    stored_ids = read_crew_table(spark, data_dir).select("messagesequenceid").distinct()
    with_recovery_flag = per_message.join(
        stored_ids.withColumn("recovered", lit(True)), "messagesequenceid", "left"
    )
    return with_recovery_flag.groupBy("failed_on", "error_code").agg(
        F.sum("n").alias("n_failures"),
        F.sum("n_unreadable").alias("n_unreadable"),
        count("messagesequenceid").alias("n_messages"),
        count("recovered").alias("n_recovered"),
    )


def count_payload_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each XML element path in the text messages. Paths not marked ``known`` are ignored by the parser."""
    payloads = unwrap(read_messages(spark, data_dir, endpoints=(1,)))
    payload = col("payload")
    is_plain = col("is_plain")
    # Fall back to the Python parser only for payloads that don't use the plain layout.
    fallback = create_map(lit(""), extract_element_paths(when(~is_plain, payload)))
    children = explode(
        when(is_plain, extract_plain_element_names(payload)).otherwise(fallback)
    ).alias("parent", "names")
    by_parent = payloads.withColumn("is_plain", is_plain_layout(payload)).select(
        "enqueued_at", children
    )
    # There are few distinct message shapes, so pre-aggregate by shape before exploding the element names.
    shapes = by_parent.groupBy("parent", "names").agg(
        count("*").alias("n"), F.min("enqueued_at").alias("first_seen")
    )
    distinct_then_all_names = posexplode(
        concat(array_distinct("names"), "names")
    ).alias("place", "name")
    exploded = shapes.withColumn("n_distinct", size(array_distinct("names"))).select(
        "*", distinct_then_all_names
    )
    is_distinct_entry = col("place") < col("n_distinct")
    path_counts = exploded.groupBy(concat("parent", "name").alias("path")).agg(
        F.sum(when(~is_distinct_entry, col("n"))).alias("n_elements"),
        F.sum(when(is_distinct_entry, col("n"))).alias("n_messages"),
        F.min("first_seen").alias("first_seen"),
    )
    return path_counts.withColumn("known", col("path").isin(*_KNOWN_PATHS))


def reconcile_feed_with_table(
    spark: SparkSession, data_dir: str, charset: str = "UTF-8"
) -> DataFrame:
    """Reconcile the table with the raw messages by key: ``equal``, ``different``, ``absent`` or ``left_over``.

    A stored key is ``left_over`` if its message is in the feed but doesn't contain that key. Rows are compared
    by hash, so only keys and hashes are shuffled.
    """
    key_cols = list(schema.KEY_COLUMNS)
    # The NUL separator is not valid in XML, so column boundaries are unambiguous.
    values_sql = ", ".join(f"coalesce({name}, '')" for name in schema.VALUE_COLUMNS)
    row_hash = digest(expr(f"concat_ws(chr(0), {values_sql})"))

    # Append a null member so a message with no crew still yields a row, with its ID but an incomplete key.
    messages = read_messages(spark, data_dir, charset=charset)
    records = parse_readable_records(messages)
    padded = records.withColumn(
        "crew_info", expr("array_append(coalesce(crew_info, array()), NULL)")
    )
    rows = to_crew_rows(padded, *schema.ARRIVAL_ORDER)
    sent = materialize(
        rows.select(*key_cols, arrival_order().alias("arrival"), row_hash.alias("sent"))
    )

    table = read_crew_table(spark, data_dir).select(*key_cols, row_hash.alias("stored"))
    stored = table.join(
        aggregate_for_skew_join(sent, ["messagesequenceid"]),
        "messagesequenceid",
        "left_semi",
    )
    per_key = (
        sent.unionByName(stored, allowMissingColumns=True)
        .filter(key_is_complete())
        .groupBy(*key_cols)
    )
    latest_sent_hash = max_by("sent", "arrival")
    match_status = (
        when(latest_sent_hash.isNull(), "left_over")
        .when(count("stored") == 0, "absent")
        .when(
            (F.min("stored") == latest_sent_hash)
            & (F.max("stored") == latest_sent_hash),
            "equal",
        )
        .otherwise("different")
    )
    return per_key.agg(
        match_status.alias("verdict"), count("stored").alias("n_table_rows")
    )
