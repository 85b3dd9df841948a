"""Flatten records into crew rows: one row per non-dummy member, each with the message header."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    array_sort,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    transform,
    when,
)

from rosterwire import schema
from rosterwire.functions.values import max_length_sql, null_if_empty_exprs


def is_dummy(member: Column) -> Column:
    """Return true only if all three ``DUMMY_MEMBER`` fields match exactly. A null member is not a dummy."""
    return reduce(
        operator.and_,
        (
            member[field].eqNullSafe(value)
            for field, value in schema.DUMMY_MEMBER.items()
        ),
    )


def non_dummy_members() -> Column:
    """Return a record's non-dummy members, or null if it has no member list."""
    return F.filter("crew_info", lambda member: ~is_dummy(member))


def count_non_dummy_members() -> Column:
    return coalesce(array_size(non_dummy_members()), lit(0))


def count_dummy_members() -> Column:
    return coalesce(array_size(F.filter("crew_info", is_dummy)), lit(0))


def staff_codes() -> Column:
    """Return the distinct staff codes of a record's non-dummy members, in ascending order."""
    codes = F.filter(non_dummy_members()["staff_code"], lambda code: code != "")
    return coalesce(array_sort(array_distinct(codes)), array().cast("array<string>"))


def max_stored_value_length() -> Column:
    """Return the length of the longest value in a record's crew rows, or 0 if it produces no rows."""
    max_header_length = greatest(
        expr(max_length_sql(schema.SYSTEM_COLUMNS, "sys_info")),
        expr(max_length_sql(schema.FLIGHT_COLUMNS, "flight_info")),
    )
    max_member_lengths = transform(
        non_dummy_members(),
        lambda member: greatest(
            *(length(member[name]) for name in schema.STORED_MEMBER_COLUMNS)
        ),
    )
    return when(
        count_non_dummy_members() > 0,
        greatest(max_header_length, array_max(max_member_lengths)),
    ).otherwise(0)


def explode_members(records: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per ``member``, including dummies, with its zero-based position ``pos``."""
    return records.selectExpr(*keep_columns, "posexplode(crew_info) AS (pos, member)")


def to_crew_rows(records: DataFrame, *keep_columns: str) -> DataFrame:
    """Flatten records to ``keep_columns``, ``pos`` and the crew table's string columns, with missing values as null."""
    # Prepare the header once per message. This also keeps the generated per-member code small enough to JIT-compile.
    headers = records.selectExpr(
        *keep_columns,
        *null_if_empty_exprs(schema.SYSTEM_COLUMNS, "sys_info"),
        *null_if_empty_exprs(schema.FLIGHT_COLUMNS, "flight_info"),
        "crew_info",
    )
    members = explode_members(headers, *keep_columns, *schema.HEADER_COLUMNS).filter(
        ~is_dummy(col("member"))
    )
    return members.selectExpr(
        *keep_columns,
        "pos",
        *schema.HEADER_COLUMNS,
        *null_if_empty_exprs(schema.STORED_MEMBER_COLUMNS, "member"),
    )
