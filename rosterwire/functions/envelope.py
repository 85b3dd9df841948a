"""Helpers for the queue message envelope: prefix, opening marker, XML payload, closing marker and suffix."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, ltrim, octet_length, replace, split

# The markers that enclose a payload.
OPEN_MARKER = "<TopicData><![CDATA["
CLOSE_MARKER = "]]></TopicData>"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_on_marker(text: Column | str, marker: str) -> Column:
    """Split text on a literal marker, keeping empty parts."""
    return split(text, rf"\Q{marker}\E")


def remove_empty_strings(parts: Column | str) -> Column:
    return array_remove(parts, "")


def strip_byte_order_marks(text: Column | str) -> Column:
    """Remove leading byte-order marks, preserving any that occur later in the text."""
    return ltrim(text, lit(BYTE_ORDER_MARK))


def remove_line_breaks(text: Column | str) -> Column:
    """Remove carriage returns and line feeds without inserting a separator."""
    return replace(replace(text, lit("\r")), lit("\n"))


def count_line_breaks(text: Column | str) -> Column:
    """Count line breaks, treating CRLF as one."""
    return octet_length(replace(text, lit("\r\n"), lit("\n"))) - octet_length(
        remove_line_breaks(text)
    )
