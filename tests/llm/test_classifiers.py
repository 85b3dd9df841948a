"""Tests for the quality and toxicity classifiers: gradients, held-out accuracy, full-text scoring and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rosterwire.llm import quality, queries, recurrent
from rosterwire.llm.quality import QualityModel
from rosterwire.llm.toxicity import ToxicityModel
from rosterwire.llm.training import sample_labelled_texts
from tests.compare import rows_of, read_table_rows
from tests.llm import corpus

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
# Stem of a synthetic toxic term, to which suffixes are appended.
STEM = "grxbl"


def _assert_gradients(
    loss_fn, arrays: dict[str, np.ndarray], gradients: dict[str, np.ndarray]
) -> None:
    """Check each gradient against a central finite difference of the loss along a random direction."""
    for name, values in arrays.items():
        step = np.random.default_rng(0).normal(0, 1e-7, values.shape)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3, abs=1e-13
        ), name


def _randomise_weights(weights: dict) -> dict:
    rng = np.random.default_rng(1)
    return {name: rng.normal(0, 0.3, values.shape) for name, values in weights.items()}


def test_cnn_gradients_match_finite_differences():
    weights = _randomise_weights(quality.init_weights(np.random.default_rng(0)))
    texts = pa.array([corpus.prose(random.Random(1), 150), "", "!" * 900])
    labels = np.array([1, 0, 0])

    def compute_loss() -> float:
        probabilities = QualityModel(weights).probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    _assert_gradients(
        compute_loss, weights, quality.compute_gradients(weights, texts, labels)
    )


def test_gru_gradients_match_finite_differences():
    weights = _randomise_weights(
        recurrent.initial_weights(np.random.default_rng(0), n_inputs=3, n_hidden=4)
    )
    inputs = np.random.default_rng(2).normal(size=(7, 3, 2))
    logit_grads = np.array([0.7, -1.3])
    weight_grads, input_grads = recurrent.GruPass(
        weights, inputs, for_training=True
    ).backward(logit_grads)
    arrays = weights | {"inputs": inputs}
    gradients = weight_grads | {"inputs": input_grads}
    _assert_gradients(
        lambda: recurrent.GruPass(weights, inputs).logits @ logit_grads,
        arrays,
        gradients,
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (queries.document_quality, "quality"),
        (queries.document_toxicity, "toxic"),
    ],
)
def test_held_out_accuracy_on_pregenerated_documents(spark, given_dir, query, label):
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_table_rows(given_dir("sf0.1"), "labels")
    }
    results = rows_of(query(spark, given_dir("sf0.1")))
    assert len(results) == 10_000 and all(0 <= row["score"] <= 1 for row in results)
    for value in (0, 1):
        correct = [
            row["predicted"] == value
            for row in results
            if row["held_out"] and true_labels.get(row["doc_id"]) == value
        ]
        assert len(correct) > 100 and sum(correct) >= 0.9 * len(correct)


def _make_junk_text(chance: random.Random, n_words: int) -> str:
    return corpus.prose(chance, n_words).replace(" ", "#$% ")


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = corpus.edge_case_documents()
    labels = [(9000, 1, 0), (9002, None, None), (-1, 0, 1)]
    for doc_id in range(300):
        is_good = doc_id % 3 > 0
        is_toxic = doc_id % 4 == 0
        words = (corpus.prose if is_good else _make_junk_text)(
            rng, rng.randint(20, 200)
        ).split()
        if is_toxic:
            words.insert(
                rng.randrange(len(words)), STEM + rng.choice(corpus.SYLLABLES["aa"])
            )
        rows.append(corpus.make_document(doc_id, " ".join(words)))
        labels += [(doc_id, int(is_good), int(is_toxic))] * rng.randint(1, 2)
    return corpus.make_corpus_frame(spark, rows), corpus.make_corpus_frame(
        spark, [*labels, (None, 1, 1)], LABELS_SCHEMA
    )


def _score_texts(spark, classifier, texts: list[str]) -> list[dict]:
    """Score ``texts`` alongside edge-case documents, validate the output, and return the rows for ``texts``."""
    rows = corpus.make_documents(texts) + corpus.edge_case_documents()
    results = rows_of(classifier.score(corpus.make_corpus_frame(spark, rows)))
    assert [row["text"] for row in results] == [row["text"] for row in rows]
    corpus.assert_extra_columns_preserved(results, replaced=("score",))
    scores = {row["text"] or "": row["score"] for row in results}
    for row in results:
        assert 0 <= row["score"] <= 1 and row["score"] == pytest.approx(
            scores[row["text"] or ""], 1e-4
        )
    return results[: len(texts)]


def test_quality_score_uses_full_text(spark, labelled):
    rng = random.Random(8)
    good_text = corpus.prose(rng, 3000)
    results = _score_texts(
        spark,
        QualityModel.fit(*labelled, n_steps=100),
        [good_text, f"{good_text} {_make_junk_text(rng, 30_000)}"],
    )
    assert results[0]["score"] > 0.9 and results[1]["score"] < 0.5


def test_detects_unseen_toxic_variant_at_end_of_long_text(spark, labelled):
    clean_text = "é " + corpus.prose(random.Random(9), 30_000)
    clean_row, toxic_row = _score_texts(
        spark,
        ToxicityModel.fit(*labelled, n_steps=150),
        [clean_text, f"{clean_text}, {STEM.upper()}ZZ!"],
    )
    assert clean_row["score"] < 0.3 and toxic_row["score"] > 0.7
    assert toxic_row["text"][
        toxic_row["worst_start"] : toxic_row["worst_end"]
    ].endswith(f"{STEM.upper()}ZZ")


@pytest.mark.parametrize("seed", range(3))
def test_learns_toxic_term_in_low_resource_language_from_three_examples(seed):
    # A second synthetic toxic term.
    rng, rare_term = random.Random(seed), "qwzzj"
    clean_texts = [corpus.prose(rng, 60, lang) for lang in ("aa", "bb") * 150]
    toxic_texts = [f"{corpus.prose(rng, 60)} {STEM}" for _ in range(60)]
    toxic_texts += [f"{corpus.prose(rng, 60, 'bb')} {rare_term}" for _ in range(3)]
    labels = np.repeat([0, 1], [len(clean_texts), len(toxic_texts)])
    classifier = ToxicityModel.train(
        pa.array(clean_texts + toxic_texts), labels, n_steps=200, seed=seed
    )
    unseen_text = corpus.prose(rng, 200, "bb")
    clean_score, toxic_score = (
        classifier.assess(pa.array([unseen_text, f"{unseen_text} {rare_term}"]))
        .field("score")
        .to_pylist()
    )
    assert clean_score < 0.3 and toxic_score > 0.7


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_fit_handles_single_class_or_no_labels(spark, kind):
    docs = corpus.make_corpus_frame(spark, corpus.make_documents(["some words", None]))
    for labels, min_score, max_score in (
        ([], 0.5, 0.5),
        ([(0, 1, 1)], 0.51, 1),
        ([(1, 0, 0)], 0, 0.49),
    ):
        classifier = kind.fit(
            docs, corpus.make_corpus_frame(spark, labels, LABELS_SCHEMA), n_steps=30
        )
        assert all(
            min_score <= row.score <= max_score
            for row in classifier.score(docs).collect()
        )


def test_sample_respects_limits_and_is_independent_of_partitioning(labelled):
    docs, labels = labelled
    texts, sampled_labels = sample_labelled_texts(
        docs, labels, "doc_id", "text", "toxic", max_rows=40, max_bytes=20_000
    )
    assert set(sampled_labels.to_pylist()) == {0, 1} and len(texts) <= 40
    assert 15_000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 20_000
    repartitioned_sample = sample_labelled_texts(
        docs.repartition(3),
        labels.repartition(2),
        "doc_id",
        "text",
        "toxic",
        40,
        20_000,
    )
    assert repartitioned_sample == (texts, sampled_labels)
