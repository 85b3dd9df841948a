"""Parse and serialize roster message XML.

Parsing uses ``from_xml``, which is more lenient than the message format in three ways: it doesn't validate
skipped content, matches names case-insensitively, and returns markup inside a field as part of the value.
None of this affects payloads in the *plain layout* that senders nearly always use. For all others,
:func:`is_well_formed` handles the first issue and :func:`normalize_tags` the other two.
"""

from collections.abc import Collection, Iterable
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    concat_ws,
    create_map,
    exists,
    expr,
    from_xml,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
)

from rosterwire import schema
from rosterwire.functions.xml_syntax import (
    CDATA,
    COMMENT_OR_INSTRUCTION,
    DOCTYPE,
    OUTSIDE_ROOT,
    REST_OF_TAG,
    SPACE,
)

# In a parsed value, every real tag name starts with TAG_PREFIX. A literal "<" is doubled or followed by _ESCAPE_MARKER.
TAG_PREFIX = "_"
_ESCAPE_MARKER = f"{TAG_PREFIX}~"
_LESS_THAN_ENTITY_PATTERN = "&lt;|&#0*+60;|&#x0*+3[cC];"
_WRAPPER_TAG = "whole_payload"

# The space prevents a collision with any XML element name.
_CORRUPT_RECORD_COL = "corrupt payload"
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# The only entities allowed in the plain layout. The ampersand comes last to avoid double unescaping.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}
# These delimiters never occur in a plain-layout payload.
_END_OF_FIELD, _END_OF_MEMBER = "\x01", "\x02"
# Not allowed in XML, but accepted by the parser.
_NON_CHARACTERS = (chr(0xFFFE), chr(0xFFFF))

_KNOWN_NAMES = dict.fromkeys(
    schema.MEMBER_FIELDS
    + schema.FLIGHT_FIELDS
    + schema.SYSTEM_FIELDS
    + schema.GROUP_ELEMENTS
)


def _build_plain_layout_pattern() -> str:
    """Build a regex for the three groups in order, each with its fields in order at most once, then unknown fields."""
    # Listing control characters individually compiles to a lookup table; a range is ten times slower to match.
    control_chars = "".join(rf"\x{code:02x}" for code in range(32))
    text = rf"(?:[^<&\]{control_chars}]++|&(?:amp|lt|gt|quot|apos);)*+"

    def unknown_name_pattern(capture_name: str, reserved: Iterable[str]) -> str:
        return rf"(?!(?i:{'|'.join([*schema.GROUP_ELEMENTS, *reserved])})\b)(?<{capture_name}>[A-Za-z]\w*+)"

    def group_pattern(name: str, fields: Iterable[str]) -> str:
        known = "".join(
            rf"(?:<{field}(?:>{text}</{field}>|/>){SPACE})?+" for field in fields
        )
        unknown = rf"(?:<(?!/){unknown_name_pattern(f'in{name}', fields)}(?:>{text}</\k<in{name}>>|/>){SPACE})*+"
        return rf"<{name}>{SPACE}{known}{unknown}</{name}>{SPACE}"

    return (
        rf"""\A(?:<\?xml version="1\.0"(?: encoding="(?i:UTF-8)")?\?>)?{SPACE}<{unknown_name_pattern("root", ())}>{SPACE}"""
        + group_pattern("SysInfo", schema.SYSTEM_FIELDS)
        + group_pattern("FlightInfo", schema.FLIGHT_FIELDS)
        + rf"<CrewInfo>{SPACE}(?:{group_pattern('PolitInfo', schema.MEMBER_FIELDS)})*+</CrewInfo>{SPACE}"
        + rf"</\k<root>>{SPACE}\z"
    )


def _has_valid_characters(payload: Column) -> Column:
    first, second = _NON_CHARACTERS
    return ~payload.contains(first) & ~payload.contains(second)


def _has_stray_cdata_end(payload: Column) -> Column:
    """Check for ``]]>`` in text content. The parser misses it when it spans a buffer boundary."""
    text = regexp_replace(
        payload, rf"(?s){CDATA}|{COMMENT_OR_INSTRUCTION}|<{REST_OF_TAG}", " "
    )
    return payload.contains("]]>") & text.contains("]]>")


def is_plain_layout(payload: Column) -> Column:
    """Check whether a payload uses the plain layout. If so, it is well-formed and ``from_xml`` parses it exactly."""
    return payload.rlike(_build_plain_layout_pattern()) & _has_valid_characters(payload)


def strip_crew_list(plain_payload: Column) -> Column:
    """Remove the crew list from a plain-layout payload, for callers that only need the header."""
    return concat(
        substring_index(plain_payload, "<CrewInfo>", 1),
        substring_index(plain_payload, "</CrewInfo>", -1),
    )


def parse_plain_members(plain_payload: Column, columns: Collection[str]) -> Column:
    """Extract the given columns for each member of a plain-layout payload. Missing values become empty strings.

    Members account for most of a payload's elements, and ``from_xml`` is slow per element. Since the plain layout has
    a fixed field order, a single regex extracts all of a member's values.
    """
    fields = [field for field in schema.MEMBER_FIELDS if field.lower() in columns]
    patterns = {
        field: "([^<]*+)" if field in fields else "[^<]*+"
        for field in schema.MEMBER_FIELDS
    }
    known = "".join(
        rf"(?:<{field}(?:>{pattern}</{field}>|/>){SPACE})?+"
        for field, pattern in patterns.items()
    )
    group_refs = "".join(
        f"${group}{_END_OF_FIELD}" for group in range(1, len(fields) + 1)
    )
    delimited = regexp_replace(
        plain_payload,
        rf"(?s)\G.*?<PolitInfo>{SPACE}{known}",
        group_refs + _END_OF_MEMBER,
    )
    for entity, character in _ENTITIES.items():
        delimited = replace(delimited, lit(entity), lit(character))
    parts = transform(
        split(delimited, _END_OF_MEMBER), lambda part: split(part, _END_OF_FIELD)
    )
    # Drop the last part, which is the XML that follows the members.
    members = F.filter(parts, lambda part: size(part) > 1)
    names = schema.column_names(fields)
    return transform(
        members,
        lambda member: struct(*(member[i].alias(name) for i, name in enumerate(names))),
    )


def parse_document(payload: Column, children: Iterable[str]) -> Column:
    """Parse the root's child elements listed in ``children`` as ``name TYPE`` DDL fields."""
    return from_xml(
        payload,
        ", ".join([*children, f"`{_CORRUPT_RECORD_COL}` STRING"]),
        _PARSER_OPTIONS,
    )


def is_well_formed(original: Column, payload: Column) -> Column:
    """Check that text in any layout is one well-formed document. ``payload`` is that text fitted to the parser limits.

    The parser only validates the content it returns. So the root's content, and any comments after the last
    end tag, are placed in a wrapper element, and that element is parsed. Any name in the payload that could
    collide with the wrapper gets a suffix first.
    """
    prolog = rf"{OUTSIDE_ROOT}(?:{DOCTYPE}{OUTSIDE_ROOT})?+"
    root_start = rf"(?s)\A(?<start>{prolog}<(?<root>[^ \t\r\n<>/]++){REST_OF_TAG})"
    renamed = replace(payload, lit(_WRAPPER_TAG), lit(f"{_WRAPPER_TAG}_"))
    with_end_tag = regexp_replace(renamed, f"{root_start}/>", "${start}></${root}>")
    wrapped = regexp_replace(
        with_end_tag,
        rf"{root_start}>(?<content>.*)(?<end></[^<>]++>)(?<after>{OUTSIDE_ROOT})\z",
        "${start}>"
        + f"<{_WRAPPER_TAG}>"
        + "${content}${after}"
        + f"</{_WRAPPER_TAG}>"
        + "${end}",
    )
    is_fully_parsed = exists(
        array(parse_document(wrapped, [f"{_WRAPPER_TAG} STRING"])),
        lambda document: document[_CORRUPT_RECORD_COL].isNull()
        & document[_WRAPPER_TAG].isNotNull(),
    )
    return (
        is_fully_parsed
        & _has_valid_characters(original)
        & ~_has_stray_cdata_end(payload)
    )


def normalize_tags(payload: Column) -> Column:
    """Rewrite every tag of a well-formed payload as :data:`TAG_PREFIX` plus its name, if the name is known.

    Attributes and namespace prefixes are dropped. Unknown names, including wrongly cased ones, become ``TAG_PREFIX``.
    """
    passthrough = "|".join(
        pattern.replace("<", "") for pattern in (CDATA, COMMENT_OR_INSTRUCTION)
    )
    known_name = rf"(?:[^ \t\r\n<>/:]++:)?({'|'.join(_KNOWN_NAMES)})(?=[ \t\r\n/>])"
    tag = rf"(<)({TAG_PREFIX})~(/?)(?:{known_name})?{REST_OF_TAG}"
    markup = rf"(?s){DOCTYPE.replace('<', f'<{_ESCAPE_MARKER}')}|(<){_ESCAPE_MARKER}({passthrough})|{tag}|({_LESS_THAN_ENTITY_PATTERN})"
    return regexp_replace(
        replace(payload, lit("<"), lit(f"<{_ESCAPE_MARKER}")),
        markup,
        "$1$2$3$5$4$6$7$7",
    )


def concat_text_sql(values: str) -> str:
    """Build SQL that concatenates an array of values parsed from normalized tags and strips any nested tags."""
    return f"regexp_replace(concat_ws('', {values}), '(<)(?:<|{_ESCAPE_MARKER})|</?{TAG_PREFIX}[A-Za-z_]*/?>', '$1')"


def extract_plain_element_names(payload: Column) -> Column:
    """Map each root-relative parent path in a plain-layout payload to the names of its child elements."""

    def extract_names(group: str, name_pattern: str) -> Column:
        content = substring_index(
            substring_index(payload, f"</{group}>", 1), f"<{group}>", -1
        )
        return regexp_extract_all(content, lit(f"<({name_pattern})"))

    children = {
        "": lit(["SysInfo", "FlightInfo", "CrewInfo"]),
        "SysInfo/": extract_names("SysInfo", r"\w+"),
        "FlightInfo/": extract_names("FlightInfo", r"\w+"),
        "CrewInfo/": extract_names("CrewInfo", "PolitInfo(?=>)"),
        "CrewInfo/PolitInfo/": extract_names("CrewInfo", r"(?!PolitInfo>)\w+"),
    }
    return create_map(
        *(item for parent, names in children.items() for item in (lit(parent), names))
    )


def extract_element_paths(payload: Column) -> Column:
    """Return the path of every element below the root, for any layout; null if the payload is null or malformed.

    A schema can't declare unexpected elements, so this traverses the document with expat.
    """

    @arrow_udf("ARRAY<STRING>")
    def extract_paths_udf(payloads: pa.Array) -> pa.Array:
        def extract_paths(text: str) -> list[str] | None:
            ancestors, paths = [""], []

            def on_start_element(name: str, _attributes: dict) -> None:
                path = f"{ancestors[-1]}/{name}"
                ancestors.append(path)
                paths.append(path)

            parser = expat.ParserCreate()
            parser.StartElementHandler = on_start_element
            parser.EndElementHandler = lambda _name: ancestors.pop()
            try:
                parser.Parse(text, True)
            except expat.ExpatError:
                return None
            root, *descendants = paths
            return [path[len(root) + 1 :] for path in descendants]

        return pa.array(
            [extract_paths(text) if text else None for text in payloads.to_pylist()],
            pa.list_(pa.string()),
        )

    return extract_paths_udf(payload)


def build_element(name: str, *content: Column) -> Column:
    """Build ``<name>content</name>`` from content that is already XML. Null is treated as empty."""
    return concat_ws("", lit(f"<{name}>"), *content, lit(f"</{name}>"))


def build_field_group(name: str, fields: Iterable[str]) -> Column:
    """Build an element with one child per field, holding the escaped value of the matching column."""
    children = []
    for field in fields:
        value = field.lower()
        for character, escaped in _ESCAPES.items():
            value = f"replace({value}, chr({ord(character)}), '{escaped}')"
        children.append(f"'<{field}>', {value}, '</{field}>'")
    return expr(f"concat_ws('', '<{name}>', {', '.join(children)}, '</{name}>')")
