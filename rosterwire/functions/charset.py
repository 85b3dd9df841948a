"""Decode queue message bytes in the JVM. Invalid bytes become U+FFFD and never fail a job."""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    encode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    when,
)

from rosterwire.workspace import sql_settings

# Without these, ``decode`` supports few charsets and raises on invalid bytes. Spark reads them when building the plan.
_LEGACY_CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def parse_charsets(setting: str) -> list[str]:
    """Parse a charset list such as ``UTF-8, GBK``. Raise ``LookupError`` for an unknown charset."""
    names = [name.strip() for name in setting.split(",")]
    for name in names:
        codecs.lookup(name)
    return names


def _try_decode(body: Column, charset: str) -> tuple[Column, Column]:
    """Return the decoded text and whether all bytes were valid."""
    if codecs.lookup(charset).name == "utf-8":
        raw_text = body.cast("string")
        return make_valid_utf8(raw_text), is_valid_utf8(raw_text)
    text = decode(body, charset)
    # Some charsets can encode U+FFFD itself, in which case the text round-trips to the original bytes.
    return text, ~text.contains(_REPLACEMENT_CHAR) | (encode(text, charset) == body)


def with_decoded_message(
    df: DataFrame, body_col: str, charsets: str = "UTF-8"
) -> DataFrame:
    """Decode a binary column into ``message`` using the first valid one of ``charsets``, recorded in ``charset``.

    If none decodes all bytes, ``charset`` is null and decoding falls back to the first charset.
    """
    candidates = {
        name: _try_decode(col(body_col), name) for name in parse_charsets(charsets)
    }
    (fallback_text, _), *others = candidates.values()
    valid_texts = (
        (when(is_valid, text) for text, is_valid in candidates.values())
        if others
        else ()
    )
    charset = coalesce(
        *(when(is_valid, lit(name)) for name, (_, is_valid) in candidates.items())
    )
    with sql_settings(df.sparkSession, _LEGACY_CHARSET_CONF):
        return df.withColumns(
            {"message": coalesce(*valid_texts, fallback_text), "charset": charset}
        )
