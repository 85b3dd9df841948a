"""Handle missing values and parse numbers, dates and timestamps from the feed's string fields.

A value is missing if it is null or empty; whitespace counts as a value. Conversions are strict and return
null for invalid input, regardless of the session's ANSI mode and time zone.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    nullif,
    sha2,
    unhex,
    when,
)

_DATE_PATTERN = r"(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_non_empty(*values: Column | str) -> Column:
    """Return true if no value is missing, otherwise false. Supports predicate pushdown to the Parquet scan."""
    return reduce(
        operator.and_,
        (value.isNotNull() & (value != "") for value in map(as_column, values)),
    )


def null_if_empty(value: Column | str) -> Column:
    return nullif(as_column(value), lit(""))


def empty_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(""))


def null_if_empty_exprs(names: Iterable[str], struct: str | None = None) -> list[str]:
    """Build ``selectExpr`` expressions that replace empty strings with null in columns or struct fields."""
    prefix = f"{struct}." if struct else ""
    return [
        f"IF({prefix}{name} = '', NULL, {prefix}{name}) AS {name}" for name in names
    ]


def empty_if_null_exprs(names: Iterable[str], struct: str | None = None) -> list[str]:
    """Build expressions that replace null with an empty string; the reverse of :func:`null_if_empty_exprs`."""
    prefix = f"{struct}." if struct else ""
    return [f"coalesce({prefix}{name}, '') AS {name}" for name in names]


def max_length_sql(names: Iterable[str], struct: str | None = None) -> str:
    """Build SQL for the maximum character length across columns or struct fields."""
    prefix = f"{struct}." if struct else ""
    return f"greatest(0, {', '.join(f'length({prefix}{name})' for name in names)})"


def too_long_error(length: Column, max_chars: int) -> Column:
    """Return an error message if ``length`` exceeds the column width ``max_chars``, otherwise null."""
    error_message = format_string(
        f"a value of %d characters exceeds the column width of {max_chars}", length
    )
    return when(length > max_chars, error_message)


def _null_unless_matches(value: Column | str, pattern: str) -> Column:
    value = as_column(value)
    return when(value.rlike(rf"\A{pattern}\z"), value)


def parse_message_number(message_id: Column | str) -> Column:
    """Parse an id of 1 to 18 ASCII digits as an integer. A higher number means a newer message."""
    return _null_unless_matches(message_id, "[0-9]{1,18}").try_cast("bigint")


def whole_number(value: Column | str) -> Column:
    """Parse 1 to 9 ASCII digits as an integer."""
    return _null_unless_matches(value, "[0-9]{1,9}").try_cast("int")


def valid_date(value: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a valid calendar date in the years 1900 to 2099."""
    return _null_unless_matches(value, _DATE_PATTERN).try_cast("date")


def valid_time(value: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string with a valid date as a UTC timestamp."""
    return concat(
        _null_unless_matches(value, f"{_DATE_PATTERN} {_TIME_PATTERN}"), lit("Z")
    ).try_cast("timestamp")


def is_valid_identifier(value: Column | str) -> Column:
    """Check that an identity document number is neither missing nor all zeros."""
    return empty_if_null(value).rlike("[^0]")


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in mapping order."""
    return concat_ws(
        ",", *(when(condition, lit(name)) for name, condition in conditions.items())
    )


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to use in place of long text in shuffles and streaming state."""
    return unhex(sha2(text, 256))
