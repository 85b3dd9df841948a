"""Tests for language identification: held-out accuracy and edge cases."""

import random

import pytest

from rosterwire.llm.language import LanguageModel
from rosterwire.llm.queries import document_languages
from tests.compare import rows_of, read_table_rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def language_model(spark):
    """Fit a model on two languages, one of them written in two scripts, with some label noise."""
    rng = random.Random(4)
    style_label_pairs = [("aa", "aa"), ("bb", "bb"), ("cc", "bb")] * 60 + [
        ("aa", "bb")
    ] * 4
    examples = [
        (corpus.prose(rng, rng.choice([5, 30, 300]), style), lang)
        for style, lang in style_label_pairs
    ]
    rows = [
        corpus.make_document(doc_id, *example)
        for doc_id, example in enumerate(examples)
    ]
    return LanguageModel.fit(
        corpus.make_corpus_frame(spark, rows + corpus.edge_case_documents())
    )


def test_held_out_accuracy_on_sample_documents(spark, given_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(given_dir("sf0.01"), "documents")
    }
    predictions = rows_of(document_languages(spark, given_dir("sf0.01")))
    held_out_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert len(held_out_correct) > 150 and sum(held_out_correct) >= 0.95 * len(
        held_out_correct
    )


def test_accepts_known_languages_and_rejects_unknown_languages(spark, language_model):
    rng = random.Random(5)
    known = [
        corpus.prose(rng, n_words, style)
        for style in ("aa", "bb", "cc")
        for n_words in (6, 2000)
    ]
    mostly_bb = f"{corpus.prose(rng, 300)} {corpus.prose(rng, 9000, 'bb')}"
    unknown = [
        "".join(rng.choices(alphabet, k=600))
        for alphabet in ("αβγδεζηθ ", "xqjyfd ", "航班任务搭机")
    ]
    predictions = rows_of(
        language_model.identify(
            corpus.make_corpus_frame(
                spark, corpus.make_documents([*known, mostly_bb, *unknown])
            )
        )
    )
    assert [row["lang_pred"] for row in predictions[:7]] == ["aa"] * 2 + ["bb"] * 5
    assert [row["rejected"] for row in predictions] == [False] * 7 + [True] * 3
    assert {row["lang_pred"] for row in predictions[7:]} <= {"aa", "bb"}


def test_edge_case_rows_are_preserved_and_only_texts_without_letters_are_undetermined(
    spark, language_model
):
    rows = corpus.edge_case_documents()
    predictions = rows_of(
        language_model.identify(corpus.make_corpus_frame(spark, rows))
    )
    assert [row["doc_id"] for row in predictions] == [row["doc_id"] for row in rows]
    corpus.assert_extra_columns_preserved(predictions, replaced=("score", "rejected"))
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
        ) != has_letter
    reversed_predictions = rows_of(
        language_model.identify(corpus.make_corpus_frame(spark, rows[::-1]))
    )
    assert [row["score"] for row in reversed_predictions[::-1]] == pytest.approx(
        [row["score"] for row in predictions], abs=1e-5
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs_df = corpus.make_corpus_frame(
        spark, [corpus.make_document(1, "some words", lang=None)]
    )
    assert LanguageModel.fit(docs_df).identify(docs_df).select(
        "lang_pred", "rejected"
    ).collect() == [("und", True)]
