"""Redact and pseudonymize PII in data exported from the crew table and the failure log."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
)

from rosterwire.functions.values import null_if_empty

# Crew member fields that contain personal data.
PII_FIELDS = (
    "Staff_Name",
    "Eng_Surname",
    "Eng_Name",
    "License_No",
    "Board_Card_No",
    "Passport_Code",
    "Visa_Code",
    "Birthday",
    "Mobile_Tel",
    "Id_No",
)
# Company-issued identifiers that can be linked to a person.
STAFF_NUMBER_FIELDS = ("Staff_Code", "Fxw_Id", "P_Code")

MASK = "***"


def _start_tag_pattern(capture_name: str) -> str:
    return rf"<(?<{capture_name}>{'|'.join(PII_FIELDS)})(?:\s[^>]*+)?(?<!/)>"


# From the end of the previous match: capture the text to keep, through the next PII start tag, then match its content.
_NON_PII_PATTERN = rf"(?:[^<]++|{_start_tag_pattern('empty')}(?=</\k<empty>>)|(?!{_start_tag_pattern('other')})<)*+"
_PII_CONTENT_PATTERN = (
    rf"\G({_NON_PII_PATTERN}{_start_tag_pattern('name')})(?:[^<]++|<(?!/\k<name>>))++"
)


def redact(payload: Column | str) -> Column:
    """Mask the content of each PII element up to its end tag, or to the end of the text if it is unclosed.

    The payload is treated as plain text because payloads that need debugging are often malformed.
    """
    return regexp_replace(payload, _PII_CONTENT_PATTERN, f"$1{MASK}")


def count_redactions(payload: Column | str) -> Column:
    return coalesce(regexp_count(payload, lit(_PII_CONTENT_PATTERN)), lit(0))


def pseudonymize(identifier: Column | str, salt: str) -> Column:
    """Return a deterministic pseudonym: the identifier's salted SHA-256 hex digest, or null if it is missing."""
    return sha2(concat(lit(salt), null_if_empty(identifier)), 256)
