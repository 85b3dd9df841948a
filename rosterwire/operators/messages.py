"""Parse raw messages into records: unwrap the envelope, parse the XML and classify errors.

A record has the columns ``sys_info``, ``flight_info`` and ``crew_info``. Every step works row by row,
so it supports both batch and streaming DataFrames. No step raises on malformed input.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    posexplode,
    size,
    substring_index,
    when,
)

from rosterwire import schema
from rosterwire.functions import xml
from rosterwire.functions.envelope import (
    CLOSE_MARKER,
    OPEN_MARKER,
    split_on_marker,
    remove_empty_strings,
    strip_byte_order_marks,
)
from rosterwire.functions.values import empty_if_null
from rosterwire.functions.xml import TAG_PREFIX
from rosterwire.functions.xml_limits import fit_to_parser_limits


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so that later filters can't inline and re-evaluate it."""
    return df.select("*", explode(array(value)).alias(name))


def unwrap(messages: DataFrame) -> DataFrame:
    """Add the ``payload`` of each ``message`` and a ``frame_status`` that identifies any framing error.

    The payload is the second non-empty segment after splitting on opening markers, up to the closing marker.
    It is null for ``no_open``, ``no_prefix`` and ``empty_body``. ``extra_open``, ``no_close`` and
    ``extra_close`` indicate irregular framing, but still yield a payload, as ``ok`` does.
    """
    split_on_open = _with_column_evaluated_once(
        messages,
        "_opened",
        remove_empty_strings(split_on_marker("message", OPEN_MARKER)),
    )
    split_on_close = _with_column_evaluated_once(
        split_on_open,
        "_closed",
        split_on_marker(strip_byte_order_marks(get("_opened", 1)), CLOSE_MARKER),
    )
    message = col("message")
    n_open_segments = size("_opened")
    n_close_segments = size("_closed")
    no_payload_status = (
        when(~message.contains(OPEN_MARKER), "no_open")
        .when(message.startswith(OPEN_MARKER), "no_prefix")
        .otherwise("empty_body")
    )
    frame_status = (
        when(n_open_segments < 2, no_payload_status)
        .when(n_open_segments > 2, "extra_open")
        .when(n_close_segments < 2, "no_close")
        .when(n_close_segments > 2, "extra_close")
        .otherwise("ok")
    )
    payload = when(
        n_open_segments >= 2,
        strip_byte_order_marks(empty_if_null(get(remove_empty_strings("_closed"), 0))),
    )
    return split_on_close.withColumns(
        {"frame_status": frame_status, "payload": payload}
    ).drop("_opened", "_closed")


def unwrap_all(messages: DataFrame) -> DataFrame:
    """Return one row per opening marker in each ``message``, with ``payload_no``, ``payload`` and a ``closed`` flag."""
    segments = messages.select(
        "*",
        posexplode(split_on_marker("message", OPEN_MARKER)).alias(
            "payload_no", "_piece"
        ),
    )
    return (
        segments.filter(col("payload_no") > 0)
        .withColumn(
            "payload",
            strip_byte_order_marks(substring_index("_piece", CLOSE_MARKER, 1)),
        )
        .withColumn("closed", col("_piece").contains(CLOSE_MARKER))
        .drop("_piece")
    )


@dataclass(frozen=True)
class _ColumnSpec:
    """The XML schema and SQL expression for one record column, in both the plain and general layouts.

    In the plain layout every element occurs once. In the general layout groups and fields may repeat, so they
    are read as arrays and concatenated. Plain members are extracted directly from the text and need no XML schema.
    """

    column: str
    plain_type: str | None
    plain_value: str
    general_type: str
    general_value: str


def _struct_type(fields: Iterable[str]) -> str:
    return f"STRUCT<{schema.string_columns_ddl(fields)}>"


def _repeated_struct_type(fields: Iterable[str]) -> str:
    return f"ARRAY<STRUCT<{', '.join(f'{TAG_PREFIX}{field} ARRAY<STRING>' for field in fields)}>>"


def _concat_fields_sql(
    fields: Iterable[str], get_values_sql: Callable[[str], str]
) -> str:
    field_exprs = (
        f"{xml.concat_text_sql(get_values_sql(TAG_PREFIX + field))} AS {field.lower()}"
        for field in fields
    )
    return f"struct({', '.join(field_exprs)})"


def _header_spec(column: str, group: str, fields: list[str]) -> _ColumnSpec:
    struct_sql = _concat_fields_sql(
        fields, lambda field: f"flatten(array_compact(groups.{field}))"
    )
    return _ColumnSpec(
        column,
        plain_type=f"{group} {_struct_type(fields)}",
        plain_value=f"CAST(_plain.{group} AS {_struct_type(schema.column_names(fields))})",
        general_type=f"{TAG_PREFIX}{group} {_repeated_struct_type(fields)}",
        general_value=f"transform(array(_general.{TAG_PREFIX}{group}), groups -> {struct_sql})[0]",
    )


def _crew_spec(fields: list[str]) -> _ColumnSpec:
    members_sql = (
        f"flatten(array_compact(_general.{TAG_PREFIX}CrewInfo.{TAG_PREFIX}PolitInfo))"
    )
    struct_sql = _concat_fields_sql(fields, lambda field: f"member.{field}")
    return _ColumnSpec(
        "crew_info",
        plain_type=None,
        plain_value="_members",
        general_type=f"{TAG_PREFIX}CrewInfo ARRAY<STRUCT<{TAG_PREFIX}PolitInfo {_repeated_struct_type(fields)}>>",
        general_value=f"transform({members_sql}, member -> {struct_sql})",
    )


def _parts(header: Collection[str], members: Collection[str]) -> Iterator[_ColumnSpec]:
    if fields := [field for field in schema.SYSTEM_FIELDS if field.lower() in header]:
        yield _header_spec("sys_info", "SysInfo", fields)
    if fields := [field for field in schema.FLIGHT_FIELDS if field.lower() in header]:
        yield _header_spec("flight_info", "FlightInfo", fields)
    if fields := [field for field in schema.MEMBER_FIELDS if field.lower() in members]:
        yield _crew_spec(fields)


def parse_payloads(
    payloads: DataFrame,
    header: Collection[str] = schema.HEADER_COLUMNS,
    members: Collection[str] = schema.STORED_MEMBER_COLUMNS,
) -> DataFrame:
    """Parse each ``payload`` into record columns and add a ``readable`` flag. Unreadable payloads yield nulls.

    A field's value is the text of all elements at its path, concatenated in document order. A missing field
    or member list may be null or empty. The whole payload is always validated, but only the requested
    ``header`` and ``members`` columns are parsed; record columns with no requested fields are omitted.
    """
    payload = col("payload")
    is_plain = col("_is_plain")
    general_payload = col("_other")
    validated = payloads.withColumn("_is_plain", xml.is_plain_layout(payload))
    validated = _with_column_evaluated_once(
        validated, "_other", when(~is_plain, fit_to_parser_limits("payload"))
    )
    is_readable = when(is_plain, True).otherwise(
        xml.is_well_formed(payload, general_payload)
    )
    validated = _with_column_evaluated_once(validated, "readable", is_readable)
    specs = list(_parts(header, members))
    if not specs:
        return validated.drop("_is_plain", "_other")

    if any(spec.plain_type is None for spec in specs):
        validated = validated.withColumn(
            "_members", xml.parse_plain_members(when(is_plain, payload), members)
        )
    plain_xml = when(is_plain, xml.strip_crew_list(payload))
    general_xml = when(col("readable"), xml.normalize_tags(general_payload))
    parsed = validated.withColumns(
        {
            "_plain": xml.parse_document(
                plain_xml, (spec.plain_type for spec in specs if spec.plain_type)
            ),
            "_general": xml.parse_document(
                general_xml, (spec.general_type for spec in specs)
            ),
        }
    )
    columns_sql = ", ".join(
        f"CASE WHEN _is_plain THEN {spec.plain_value} WHEN readable THEN {spec.general_value} END AS {spec.column}"
        for spec in specs
    )
    records = parsed.selectExpr("*", f"inline(array(struct({columns_sql})))")
    return records.drop("_is_plain", "_other", "_members", "_plain", "_general")


def parse_messages(
    messages: DataFrame,
    header: Collection[str] = schema.HEADER_COLUMNS,
    members: Collection[str] = schema.STORED_MEMBER_COLUMNS,
) -> DataFrame:
    """Unwrap and parse each ``message``, adding a failure ``reason`` for unreadable messages."""
    reason = when(col("payload").isNull(), col("frame_status")).when(
        ~col("readable"), "bad_xml"
    )
    return parse_payloads(unwrap(messages), header, members).withColumn(
        "reason", reason
    )


def parse_readable_records(
    messages: DataFrame,
    header: Collection[str] = schema.HEADER_COLUMNS,
    members: Collection[str] = schema.STORED_MEMBER_COLUMNS,
) -> DataFrame:
    """Return the readable messages with their payloads and parsed records."""
    return parse_payloads(unwrap(messages), header, members).filter("readable")


def with_rejected_text(parsed: DataFrame, text_column: str = "message") -> DataFrame:
    """Drop ``text_column`` and ``payload``, keeping the text as ``raw`` only for rows with a rejection ``reason``."""
    return parsed.withColumn(
        "raw", when(col("reason").isNotNull(), col(text_column))
    ).drop(text_column, "payload")


def status() -> Column:
    """Return a parsed message's status, stored or failed. A message with no crew still counts as stored."""
    return when(col("reason").isNull(), schema.STATUS_STORED).otherwise(
        schema.STATUS_FAILED
    )
