"""Employee reports: details, workload, identity resolution and shared flights."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    nullif,
    struct,
    unix_date,
    when,
)

from rosterwire import schema
from rosterwire.functions.values import (
    all_non_empty,
    is_valid_identifier,
    null_if_empty,
    valid_date,
)
from rosterwire.operators.companions import top_companions
from rosterwire.operators.components import component_roots
from rosterwire.operators.exposure import earliest_exposure
from rosterwire.operators.legs import (
    get_latest_version_rows,
    get_current_duties,
    filter_numbered_messages,
)
from rosterwire.operators.linkage import MATCH_FIELDS, is_identified, link_to_employees
from rosterwire.operators.ordered import Blocks, after, before, with_running
from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.sinks.parquet import publish
from rosterwire.sources.inputs import read_crew_table
from rosterwire.workspace import materialize, output_folder

_DIRECTORY_COLUMNS = (
    "staff_name",
    "org_code",
    "post",
    "prank",
    "id_no",
    "passport_code",
    "mobile_tel",
)
_TRACKED_COLUMNS = ("org_code", "prank", "passport_code")
_IDENTITY_COLUMNS = ("id_no", "passport_code")


def _read_staff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_crew_table(spark, data_dir).filter(all_non_empty("staff_code"))


def staff_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one record per employee with the latest non-empty value of each attribute and their leg count."""
    rows = filter_numbered_messages(_read_staff_rows(spark, data_dir))
    latest_values = (
        F.max(when(all_non_empty(name), struct("message_no", name)))[name].alias(name)
        for name in _DIRECTORY_COLUMNS
    )
    details = rows.groupBy("staff_code").agg(
        *latest_values, F.max("message_no").alias("last_message_no")
    )
    leg_key = when(all_non_empty(*schema.LEG_COLUMNS), struct(*schema.LEG_COLUMNS))
    leg_counts = rows.groupBy("staff_code").agg(count_distinct(leg_key).alias("n_legs"))
    return publish(
        details.join(leg_counts, "staff_code"),
        f"{output_folder(spark, out_dir)}/staff_directory",
    )


def staff_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's unit, grade and passport history as message ranges. Current values are open-ended."""
    rows = filter_numbered_messages(_read_staff_rows(spark, data_dir))
    blocks = Blocks.measure(rows, ["staff_code"], "message_no")
    max_values = (F.max(null_if_empty(name)).alias(name) for name in _TRACKED_COLUMNS)
    per_message = rows.groupBy("staff_code", col("message_no").alias("from_no")).agg(
        *max_values
    )

    previous_values = {
        f"last_{name}": before(
            F.max, when(col(name).isNotNull(), struct("from_no", name))
        )
        for name in _TRACKED_COLUMNS
    }
    new_values = with_running(
        per_message, ["staff_code"], "from_no", blocks, **previous_values
    ).withColumns(
        {name: nullif(name, f"last_{name}.{name}") for name in _TRACKED_COLUMNS}
    )
    changes = new_values.unpivot(
        ["staff_code", "from_no"], list(_TRACKED_COLUMNS), "detail", "detail_value"
    ).dropna()
    key_cols = ["staff_code", "detail"]
    ranges = with_running(
        materialize(changes),
        key_cols,
        "from_no",
        blocks,
        until_no=after(F.min, "from_no"),
    )
    return ranges.select(*key_cols, "from_no", "until_no", "detail_value")


def staff_rolling_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's legs per duty day, rolling seven-day leg count and streak of consecutive duty days."""
    daily_legs = (
        get_current_duties(read_crew_table(spark, data_dir))
        .groupBy("staff_code", "duty_date")
        .agg(count("*").alias("n_legs"))
    )
    # Each employee has at most one row per calendar day, so window partitions don't grow with data volume.
    day = unix_date("duty_date")
    window = Window.partitionBy("staff_code").orderBy("day")
    flagged = daily_legs.withColumn("day", day).withColumn(
        "continues", lag("day").over(window) == col("day") - 1
    )
    streak_start = F.max(when(col("continues"), None).otherwise(col("day"))).over(
        window
    )
    return flagged.select(
        "staff_code",
        "duty_date",
        "n_legs",
        F.sum("n_legs").over(window.rangeBetween(-6, 0)).alias("legs_7d"),
        (col("day") - streak_start + 1).alias("streak_days"),
    )


def staff_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an employee is currently rostered for multiple trips, and report two of those trips."""
    rows = get_latest_version_rows(read_crew_table(spark, data_dir)).filter(
        all_non_empty("staff_code", "crew_link_line")
    )
    trips = rows.select(
        "staff_code", valid_date("flight_date").alias("duty_date"), "crew_link_line"
    ).dropna()
    daily_trips = (
        trips.distinct()
        .groupBy("staff_code", "duty_date")
        .agg(
            count("*").alias("n_trips"),
            F.min("crew_link_line").alias("first_trip"),
            F.max("crew_link_line").alias("last_trip"),
        )
    )
    return daily_trips.filter(col("n_trips") > 1)


def crew_flown_together(
    spark: SparkSession, data_dir: str, n_colleagues: int = 3
) -> DataFrame:
    """Return each employee's top colleagues, ranked by the number of current legs they share."""
    members = get_latest_version_rows(read_crew_table(spark, data_dir)).filter(
        all_non_empty("staff_code")
    )
    return top_companions(members, n_colleagues)


def crew_contact_tracing(
    spark: SparkSession, data_dir: str, start: date = date(2024, 1, 10)
) -> DataFrame:
    """Find each person's earliest possible exposure date via shared legs, if all crews on ``start`` were exposed."""
    return earliest_exposure(
        get_current_duties(read_crew_table(spark, data_dir)), start
    )


def staff_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staff codes linked by a shared identity or passport number, directly or transitively."""
    staff_ids = materialize(
        _read_staff_rows(spark, data_dir)
        .select("staff_code", *_IDENTITY_COLUMNS)
        .distinct()
    )
    documents = staff_ids.unpivot(
        "staff_code", list(_IDENTITY_COLUMNS), "kind", "number"
    ).filter(is_valid_identifier("number"))
    # Linking each holder to the document's first holder connects them all without generating every pair.
    first_holders = aggregate_for_skew_join(
        documents, ["kind", "number"], F.min("staff_code").alias("first_holder")
    )
    roots = component_roots(
        documents.join(first_holders, ["kind", "number"]), "staff_code", "first_holder"
    )
    staff_roots = (
        staff_ids.select("staff_code")
        .distinct()
        .join(roots.toDF("staff_code", "root"), "staff_code", "left")
    )
    clustered = staff_roots.select(
        "staff_code", coalesce("root", "staff_code").alias("cluster_code")
    )
    sizes = aggregate_for_skew_join(roots, ["root"], (count("*") + 1).alias("n")).toDF(
        "cluster_code", "cluster_size"
    )
    return clustered.join(sizes, "cluster_code", "left").select(
        "staff_code",
        "cluster_code",
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def staff_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows missing a staff code or a valid identity number to known employees, with a confidence score."""
    table = read_crew_table(spark, data_dir)
    unidentified = table.filter(~is_identified()).select(
        *schema.KEY_COLUMNS, "staff_code", *MATCH_FIELDS
    )
    return link_to_employees(unidentified, table.filter(is_identified()))
