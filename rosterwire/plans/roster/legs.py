"""Flight leg reports: current crews, crew change history and trip routes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    max_by,
    sort_array,
    struct,
    weekday,
    when,
)

from rosterwire import schema
from rosterwire.functions.values import (
    all_non_empty,
    parse_message_number,
    null_if_empty,
    null_if_empty_exprs,
    valid_date,
)
from rosterwire.operators.legs import (
    VERSION_KEY,
    assignment_spans,
    crew_events,
    get_latest_version_rows,
    newest_crews,
    filter_versioned_legs,
    extract_crew_snapshots,
)
from rosterwire.schema import LEG_COLUMNS
from rosterwire.sinks.parquet import publish
from rosterwire.sources.inputs import read_crew_table, read_input
from rosterwire.workspace import output_folder

_HEADCOUNT_POSTS = {"n_pilots": "PILOT", "n_cabin": "CABIN", "n_security": "SECURITY"}
_CAPTAIN_RANK = "P001"
_INTERNATIONAL_FLAG = "I"
# 2^14 HyperLogLog buckets keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14


def current_crew_per_leg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated rows from each leg's latest message."""
    rows = get_latest_version_rows(read_crew_table(spark, data_dir)).selectExpr(
        *null_if_empty_exprs(schema.CREW_COLUMNS)
    )
    current_crew = rows.distinct().withColumn(
        "message_no", parse_message_number("messagesequenceid")
    )
    return publish(current_crew, f"{output_folder(spark, out_dir)}/current_crew")


def stale_leg_crews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs whose stored crew is stale because a later message with no crew wrote no rows.

    ``stored_no`` is the latest stored message, with ``n_staff`` people; ``emptied_no`` is the one that removed them.
    """
    latest = newest_crews(
        extract_crew_snapshots(read_input(spark, data_dir, "crew_records"))
    )
    empty_crews = latest.filter(col("n_members") == 0).select(
        *LEG_COLUMNS, col("message_no").alias("emptied_no")
    )
    versions = (
        filter_versioned_legs(read_crew_table(spark, data_dir))
        .groupBy(*VERSION_KEY)
        .agg(count_distinct(null_if_empty("staff_code")).alias("n_staff"))
    )
    latest_stored = versions.groupBy(*LEG_COLUMNS).agg(
        F.max("message_no").alias("stored_no"),
        max_by("n_staff", "message_no").alias("n_staff"),
    )
    return latest_stored.join(empty_crews, list(LEG_COLUMNS)).filter(
        col("emptied_no") >= col("stored_no")
    )


def crew_changes_per_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staff ``added`` to or ``removed`` from each leg between consecutive messages."""
    changes = crew_events(read_crew_table(spark, data_dir)).filter(
        col("previous_no").isNotNull()
    )
    change_type = when(col("joins"), "added").otherwise("removed")
    return changes.select(
        *VERSION_KEY, "staff_code", "previous_no", change_type.alias("change_type")
    )


def crew_assignment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message ranges during which each person was assigned to a leg. Active assignments are open-ended."""
    return assignment_spans(read_crew_table(spark, data_dir))


def leg_crew_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each leg's current crew: headcount per post, a captain on board, and passports on international legs."""

    def any_equals(column: str, value: str) -> Column:
        return bool_or(col(column).eqNullSafe(value))

    # Aggregate every version and then keep the latest, which needs only one scan and no join.
    rows = filter_versioned_legs(read_crew_table(spark, data_dir))
    staff_flags = rows.groupBy(
        *VERSION_KEY, null_if_empty("staff_code").alias("staff_code")
    ).agg(
        *(any_equals("post", post).alias(post) for post in _HEADCOUNT_POSTS.values()),
        any_equals("rank_no", _CAPTAIN_RANK).alias("is_captain"),
        any_equals("flight_flag", _INTERNATIONAL_FLAG).alias("is_international"),
        bool_or(all_non_empty("passport_code")).alias("has_passport"),
    )
    has_staff_code = col("staff_code").isNotNull()
    is_international = bool_or("is_international")
    crews = staff_flags.groupBy(*VERSION_KEY).agg(
        count("staff_code").alias("n_staff"),
        *(
            count_if(has_staff_code & col(post)).alias(name)
            for name, post in _HEADCOUNT_POSTS.items()
        ),
        bool_or("is_captain").alias("has_captain"),
        is_international.alias("international"),
        when(is_international, count_if(has_staff_code & ~col("has_passport")))
        .otherwise(0)
        .alias("n_no_passport"),
    )
    metrics = struct(*(name for name in crews.columns if name not in LEG_COLUMNS))
    return (
        crews.groupBy(*LEG_COLUMNS)
        .agg(max_by(metrics, "message_no").alias("newest"))
        .select(*LEG_COLUMNS, "newest.*")
    )


def _concat_route_segments(
    segments: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Concatenate route segments into one route per key, sorted by the ``order`` columns."""
    sorted_segments = sort_array(
        collect_list(struct(*order, "origin", "destination", "route"))
    )
    aggregated = segments.groupBy(*keys).agg(
        sorted_segments.alias("parts"),
        F.sum("n_segments").alias("n_segments"),
        F.sum("n_breaks").alias("n_breaks"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return aggregated.selectExpr(
        *keys,
        "n_segments",
        "first_date",
        "last_date",
        "array_join(parts.route, ',') AS route",
        "n_breaks + size(filter(parts, (part, i) -> part.origin != get(parts, i - 1).destination)) AS n_breaks",
        "element_at(parts, 1).origin AS origin",
        "element_at(parts, -1).destination AS destination",
    )


def crew_trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trip's route from its current legs, flagging trips that don't connect or return to their origin.

    Segments are concatenated per day first, which distributes the sort for a long trip across tasks.
    """
    rows = get_latest_version_rows(read_crew_table(spark, data_dir)).select(
        "crew_link_line",
        valid_date("flight_date").alias("first_date"),
        *LEG_COLUMNS,
        col("departure_airport").alias("origin"),
        col("arrival_airport").alias("destination"),
    )
    valid_legs = rows.filter(
        all_non_empty("crew_link_line", "origin", "destination")
        & col("first_date").isNotNull()
    )
    segments = valid_legs.distinct().selectExpr(
        "*",
        "first_date AS day",
        "first_date AS last_date",
        "origin || '>' || destination AS route",
        "1 AS n_segments",
        "0 AS n_breaks",
    )
    daily_routes = _concat_route_segments(
        segments, ["crew_link_line", "day"], ["mm_leg_id", "flight_id"]
    )
    return _concat_route_segments(daily_routes, ["crew_link_line"], ["day"]).selectExpr(
        "crew_link_line",
        "CAST(n_segments AS INT) AS n_segments",
        "first_date",
        "last_date",
        "route",
        "CAST(n_breaks AS INT) AS n_breaks",
        "origin = destination AS returns_home",
    )


def departure_crew_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current legs, staff and assignments by carrier, airport and date. ``depth`` 0 is the grand total."""
    rollup_cols = ["carrier", "departure_airport", "flight_date"]
    rows = get_latest_version_rows(read_crew_table(spark, data_dir)).withColumn(
        "flight_date", valid_date("flight_date")
    )
    assignments = rows.selectExpr(
        *null_if_empty_exprs(["carrier", "departure_airport", "staff_code"]),
        "flight_date",
        *LEG_COLUMNS,
    )
    totals = (
        assignments.distinct()
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            count_distinct(*LEG_COLUMNS).alias("n_legs"),
            count_distinct("staff_code").alias("n_staff"),
            count_distinct(*LEG_COLUMNS, "staff_code").alias("n_assignments"),
        )
    )
    return totals.select("depth", *rollup_cols, "n_legs", "n_staff", "n_assignments")


def approx_staff_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct staff ever rostered per departure airport and week (starting Monday)."""
    rows = read_crew_table(spark, data_dir).filter(
        all_non_empty("departure_airport", "staff_code")
    )
    valid_rows = rows.withColumn("day", valid_date("flight_date")).filter(
        col("day").isNotNull()
    )
    return valid_rows.groupBy(
        "departure_airport", date_sub("day", weekday("day")).alias("week_start")
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_estimate(hll_sketch_agg("staff_code", _SKETCH_BITS)).alias(
            "approx_staff"
        ),
    )
