"""Tests for source mixing, checked against a word budget allocated with exact fractions."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from rosterwire.llm.mixing import mix, plan_mix, assign_cyclic_weights
from tests import model
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

WEIGHTS = {"Z": 5, "books": 2, "empty": 1, "web": 5, "é": 2, None: 1}


def _size(text: str | None) -> int:
    return len((text or "").encode().split())


def _sum_by_key(rows: list[dict], key_fn, value_fn) -> Counter:
    return Counter(
        {
            key: sum(map(value_fn, group))
            for key, group in model.group_by(rows, key_fn).items()
        }
    )


def _allocate_targets(sizes: dict, weights: dict, budget: Fraction) -> dict:
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 3 * sizes[source]
        for source in weights
        if targets[source] > 3 * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | _allocate_targets(sizes, uncapped_weights, budget - sum(capped.values()))
        if capped
        else targets
    )


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(3)
    sources = ["Z"] * 3 + ["books"] * 120 + ["é"] * 400 + [None] * 60
    rows = [
        corpus.make_document(n, corpus.prose(rng, rng.randint(1, 150)), source=s)
        for n, s in enumerate(sources)
    ]
    duplicate_id_rows = [
        corpus.make_document(5000, corpus.prose(rng, 40), source="é")
        for _ in range(100)
    ] * 3
    return [
        *rows,
        *duplicate_id_rows,
        corpus.make_document(5001, " ", source="empty"),
        *corpus.edge_case_documents(),
    ]


def test_plan_meets_source_targets_and_mix_matches_plan(spark, rows, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = corpus.make_corpus_frame(spark, rows)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    assert dict(weights_df.collect()) == WEIGHTS
    plan = rows_of(plan_mix(docs_df, weights_df))

    sizes = _sum_by_key(rows, lambda row: row["source"], lambda row: _size(row["text"]))
    targets = _allocate_targets(sizes, WEIGHTS, Fraction(sizes.total()))
    assert (
        targets["Z"] == 3 * sizes["Z"]
        and targets["books"] > sizes["books"]
        and targets["é"] < sizes["é"]
    )
    assert len(plan) == len(rows)
    for source, source_plan in model.group_by(plan, lambda row: row["source"]).items():
        assert all(row["source_size"] == sizes[source] for row in source_plan)
        assert all(
            row["target"] == pytest.approx(float(targets[source]))
            for row in source_plan
        )
        assert abs(sum(row["taken"] for row in source_plan) - targets[source]) <= 0.5
        epochs = [row["taken"] / row["size"] for row in source_plan if row["size"]] or [
            0
        ]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(not float(n).is_integer() for n in epochs) <= 1
        )

    mixed = rows_of(mix(docs_df.repartition(3), WEIGHTS))
    corpus.assert_extra_columns_preserved(mixed, replaced=("epoch",))
    planned_word_counts = _sum_by_key(
        plan, lambda row: row["doc_id"], lambda row: row["taken"]
    )
    assert (
        _sum_by_key(mixed, lambda row: row["doc_id"], lambda row: _size(row["text"]))
        == planned_word_counts
    )
    originals = model.group_by(rows, lambda row: row["doc_id"])
    for row in mixed:
        texts = [original["text"] or "" for original in originals[row["doc_id"]]]
        assert (
            any(text.startswith(row["text"] + " ") for text in texts)
            if row["is_cut"]
            else row["text"] in texts
        )


def test_mix_truncates_duplicate_rows_at_budget_and_excludes_unweighted_sources(spark):
    docs_df = corpus.make_corpus_frame(
        spark,
        [corpus.make_document(1, " a\tb  c d")] * 5
        + [corpus.make_document(2, "e " * 20, source="other")],
    )
    expected = [{"text": " a\tb  c d", "is_cut": False}] * 2 + [
        {"text": " a\tb", "is_cut": True}
    ]
    assert_same_rows(
        mix(docs_df, {"web": 1}, share=0.25).select("text", "is_cut"), expected
    )
