"""Rewrite XML to stay within the parser's limits on nesting depth, attribute count and attribute size.

Only text is read below a member's fields, and attributes are never read. So deeper elements are flattened into
empty elements around the same text, and each attribute of an oversized tag moves into its own empty element.
The parser can then no longer check that tags are balanced and attribute names are unique, so both are checked here.
The result is well-formed if and only if the original is.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, octet_length, replace, when

from rosterwire.functions.xml_syntax import (
    CDATA,
    COMMENT_OR_INSTRUCTION,
    DOCTYPE,
    QUOTED,
    SPACE,
)

# These thresholds are well within the parser's limits of 1,000 levels, 1,000 attributes and 512 K characters per value.
_SAFE_TAGS = 1900
_SAFE_ATTRIBUTES = 900
_SAFE_BYTES = 500_000
_SAFE_TAG_BYTES = 4000
# The root is at depth 0, and a member's fields at depth 3.
_MAX_READ_DEPTH = 3
_MALFORMED_XML_SQL = "'<'"

_NAME = r"""[^ \t\r\n<>/="']++"""
_TOKEN = rf"""(?s){CDATA}|{COMMENT_OR_INSTRUCTION}|{DOCTYPE}|<(?:[^<>"']++|{QUOTED})*+>|[^<]++|<"""
_ATTRIBUTE = rf"[ \t\r\n]++({_NAME}){SPACE}={SPACE}(?:{QUOTED})"
_START_TAG = r"(?s)\A<[^/!?].*(?<!/)>\z"
_END_TAG = rf"\A</({_NAME}){SPACE}>\z"
_BARE_TAG = rf"\A<{_NAME}{SPACE}/?>\z"
_SAFE_CHAR = r"""[^<&;"'\x00-\x08\x0b\x0c\x0e-\x1f]"""


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(body: str, **bindings: str) -> str:
    """Build a SQL let expression that evaluates each binding once, in order, and then the body."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _tag_name_sql(tag: str) -> str:
    return f"regexp_extract({tag}, {_sql_literal(f'<({_NAME})')}, 1)"


def _attributes_to_children_sql(tag: str) -> str:
    """Build SQL that moves the attributes of an oversized start tag or empty element into child elements."""
    # Runs without references or forbidden characters don't affect a value's well-formedness, so they can be collapsed.
    safe_run = rf"""(\A[^"']*+)|(&[^;"']*+)|({_SAFE_CHAR}){_SAFE_CHAR}++"""
    children = f"transform(attributes, one -> concat('<x', regexp_replace(one, {_sql_literal(safe_run)}, '$1$2$3'), '/>'))"
    is_valid = f"bare RLIKE {_sql_literal(_BARE_TAG)} AND size(array_distinct(names)) = size(names)"
    expanded = f"concat('<', name, '>', array_join({children}, ''), IF(endswith(bare, '/>'), concat('</', name, '>'), ''))"
    rewritten = _let(
        f"IF({is_valid}, {expanded}, {_MALFORMED_XML_SQL})",
        attributes=f"regexp_extract_all(whole, {_sql_literal(_ATTRIBUTE)}, 0)",
        names=f"regexp_extract_all(whole, {_sql_literal(_ATTRIBUTE)}, 1)",
        bare=f"regexp_replace(whole, {_sql_literal(_ATTRIBUTE)}, ' ')",
        name=_tag_name_sql("whole"),
    )
    is_long_tag = f"octet_length(whole) > {_SAFE_TAG_BYTES} AND whole RLIKE '^<[^/!?]'"
    return _let(f"IF({is_long_tag}, {rewritten}, whole)", whole=tag)


def _flatten_sql(payload_col: str) -> str:
    """Build SQL that flattens deeply nested elements.

    A tag's depth is derived from its index among all tags and among tags of its type, so no stack is needed.
    """
    step = f"CASE WHEN text RLIKE {_sql_literal(_START_TAG)} THEN 1 WHEN startswith(text, '</') THEN -1 END"
    end_name = f"regexp_extract(tag.text, {_sql_literal(_END_TAG)}, 1)"
    self_closing_tag = "concat(left(tag.text, length(tag.text) - 1), '/>')"

    def sorted_tags_sql(
        depth_delta: int, depth: str, name: str, replacement: str
    ) -> str:
        text = f"IF({depth} > {_MAX_READ_DEPTH}, {replacement}, tag.text)"
        tag_struct = f"named_struct('depth', {depth}, 'place', tag.place, 'name', {name}, 'text', {text})"
        return f"sort_array(transform(filter(tags, tag -> tag.step = {depth_delta}), (tag, n) -> {tag_struct}))"

    token_arrays = ", ".join(
        f"transform({items}, item -> named_struct('place', item.place, 'text', item.text))"
        for items in ("filter(tokens, token -> token.step IS NULL)", "starts", "ends")
    )
    joined = f"array_join(transform(sort_array(concat({token_arrays})), item -> {_attributes_to_children_sql('item.text')}), '')"
    indexed_tag = "named_struct('n_before', n, 'place', token.place, 'text', token.text, 'step', token.step)"
    return _let(
        f"IF(starts.depth = ends.depth AND starts.name = ends.name, {joined}, {_MALFORMED_XML_SQL})",
        texts=f"regexp_extract_all({payload_col}, {_sql_literal(_TOKEN)}, 0)",
        tokens=f"transform(texts, (text, place) -> named_struct('place', place, 'text', text, 'step', {step}))",
        tags=f"transform(filter(tokens, token -> token.step IS NOT NULL), (token, n) -> {indexed_tag})",
        starts=sorted_tags_sql(
            1, "2 * n - tag.n_before", _tag_name_sql("tag.text"), self_closing_tag
        ),
        ends=sorted_tags_sql(-1, "tag.n_before - 2 * n - 1", end_name, "'<x/>'"),
    )


def fit_to_parser_limits(payload_col: str) -> Column:
    """Rewrite payloads that are large enough to hit a parser limit, leaving the rest unchanged."""
    n_bytes = octet_length(payload_col)

    def count_char(character: str) -> Column:
        return n_bytes - octet_length(replace(payload_col, lit(character)))

    is_large = (
        (count_char("<") > _SAFE_TAGS)
        | (count_char("=") > _SAFE_ATTRIBUTES)
        | (n_bytes > _SAFE_BYTES)
    )
    return when(is_large, expr(_flatten_sql(payload_col))).otherwise(col(payload_col))
