"""Record linkage between known employees and rows with missing identifiers.

A row is linked to an employee by a *match key* (the ``clue`` column): at least two of name, birthday and
phone that agree after normalisation. Employees are aggregated per match key before any join, so a value
shared by many people produces one low-confidence row instead of a join fan-out.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from rosterwire.functions.values import (
    all_non_empty,
    is_valid_identifier,
    null_if_empty,
)
from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.workspace import materialize

MATCH_FIELDS = ("staff_name", "birthday", "mobile_tel")
_MATCH_RULES = (MATCH_FIELDS, *combinations(MATCH_FIELDS, 2))
_MATCH_KEY = ["matched_on", "clue"]


def is_identified() -> Column:
    return all_non_empty("staff_code") & is_valid_identifier("id_no")


def _normalise_field(field: str) -> Column:
    if field == "staff_name":
        return null_if_empty(lower(regexp_replace(field, r"(?U)\s", "")))
    digits = regexp_replace(field, "[^0-9]", "")
    return when(is_valid_identifier(digits), digits)


def _explode_match_keys(people: DataFrame) -> DataFrame:
    """Return one row per person and match rule whose fields are all present, with their values as ``clue``."""
    normalised = people.withColumns(
        {f"_{field}": _normalise_field(field) for field in MATCH_FIELDS}
    )
    match_keys = (
        struct(
            lit("+".join(rule)).alias("matched_on"),
            concat(*(concat(f"_{field}", lit(" ")) for field in rule)).alias("clue"),
        )
        for rule in _MATCH_RULES
    )
    return normalised.select(*people.columns, inline(array(*match_keys))).filter(
        col("clue").isNotNull()
    )


def _best_employee_per_key(identified: DataFrame) -> DataFrame:
    """Return the most frequent employee for each match key, with a confidence score.

    The confidence is the employee's share of the key's rows, multiplied by the probability that a key
    under the same rule identifies exactly one employee, as estimated from ``identified``.
    """
    people = identified.groupBy("staff_code", "id_no", *MATCH_FIELDS).agg(
        count("*").alias("n")
    )
    employee_counts = (
        _explode_match_keys(people)
        .groupBy(*_MATCH_KEY, "staff_code")
        .agg(F.sum("n").alias("n"), F.max(struct("n", "id_no"))["id_no"].alias("id_no"))
    )
    key_stats = materialize(
        employee_counts.groupBy(*_MATCH_KEY).agg(
            F.max(struct("n", "staff_code", "id_no")).alias("best"),
            F.sum("n").alias("n_rows"),
            count("*").alias("n_employees"),
        )
    )
    uniqueness = (count_if(col("n_employees") == 1) + 1) / (count("*") + 2)
    rule_stats = key_stats.groupBy("matched_on").agg(uniqueness.alias("uniqueness"))
    # Safe to broadcast: there is one row per match rule, four in total.
    return key_stats.join(broadcast(rule_stats), "matched_on").select(
        *_MATCH_KEY,
        col("best.staff_code").alias("matched_staff_code"),
        col("best.id_no").alias("matched_id_no"),
        F.round(col("uniqueness") * col("best.n") / col("n_rows"), 4).alias(
            "confidence"
        ),
    )


def link_to_employees(df: DataFrame, identified: DataFrame) -> DataFrame:
    """Add ``matched_staff_code``, ``matched_id_no``, ``matched_on`` and ``confidence`` to every row.

    A match on all three fields takes precedence; otherwise the match with the highest confidence is used.
    Rows with no match in ``identified`` get nulls and a confidence of 0.
    """
    candidates = _explode_match_keys(df.select(*MATCH_FIELDS).distinct()).join(
        _best_employee_per_key(identified), _MATCH_KEY
    )
    is_full_match = (col("matched_on") == "+".join(MATCH_FIELDS)).alias("in_full")
    best_match = F.max(
        struct(
            is_full_match,
            "confidence",
            "matched_on",
            "matched_staff_code",
            "matched_id_no",
        )
    )
    # Wrapping the fields in a struct makes the join null-safe.
    matches = aggregate_for_skew_join(
        candidates.withColumn("_details", struct(*MATCH_FIELDS)),
        ["_details"],
        best_match.alias("_match"),
    )
    return (
        df.withColumn("_details", struct(*MATCH_FIELDS))
        .join(matches, "_details", "left")
        .select(
            *df.columns,
            "_match.matched_staff_code",
            "_match.matched_id_no",
            "_match.matched_on",
            coalesce("_match.confidence", lit(0.0)).alias("confidence"),
        )
    )
