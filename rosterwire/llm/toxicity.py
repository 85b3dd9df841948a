"""A toxicity classifier: a bidirectional GRU with attention pooling.

Each word is represented by a word embedding and the sum of its character n-gram embeddings, so that unseen forms of
a known stem are recognised. The network scores overlapping windows of a text and takes the maximum, so a single
insult counts however long the text is. Only document-level labels are required.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterwire.llm import recurrent
from rosterwire.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    sliding_windows,
    flatten_bytes,
    sliding_uint64,
    parent_row_indices,
    concat_ranges,
    find_runs,
    mix64,
    slice_by_budget,
    struct_array,
)
from rosterwire.llm.frames import sanitize_utf8, with_arrow_columns
from rosterwire.llm.minhash import ngram_sets
from rosterwire.llm.training import (
    Weights,
    sample_balanced_batch,
    binarize_labels,
    optimize_adamw,
    sample_labelled_texts,
    random_weights,
    sigmoid,
    segment_sum,
)
from rosterwire.llm.words import ALPHANUMERIC, Words

_WINDOW_WORDS, _WINDOW_STRIDE = 24, 20
_NGRAM_BYTES = (4, 5, 6, 7, 8)
_EMBEDDING, _HIDDEN = 4, 8
_BATCH_WINDOWS = 1024
_BATCH_TEXTS = 24
_SLICE_BYTES = 2 * 1024 * 1024
_FEATURE_KINDS = ("word", "ngram")
# Only the most discriminative and the most frequent features get an embedding; all others map to zero.
_N_DISCRIMINATIVE = 4096
_N_COMMON = {"word": 16, "ngram": 0}
# Minimum G statistic for a feature's association with toxic texts to count as significant.
_MIN_EVIDENCE = 16.0


@dataclass(frozen=True)
class _WordWindows:
    """Texts as sliding windows of dictionary-encoded word IDs. The ID ``len(distinct)`` is padding."""

    words: Words
    distinct: pa.Array
    numbers: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array) -> Self:
        words = Words.find(texts, ALPHANUMERIC)
        encoded = words.as_arrow().dictionary_encode()
        counts, offsets = sliding_windows(words.counts, _WINDOW_WORDS, _WINDOW_STRIDE)
        positions = (words.bounds[:-1].repeat(counts) + offsets)[:, None] + np.arange(
            _WINDOW_WORDS
        )
        positions[positions >= words.bounds[1:].repeat(counts)[:, None]] = -1
        word_ids = np.append(
            encoded.indices.to_numpy(), np.int32(len(encoded.dictionary))
        )[positions]
        return cls(
            words,
            pc.utf8_lower(encoded.dictionary.cast(pa.string())),
            word_ids,
            counts,
            offsets,
        )


def _extract_features(
    distinct_words: pa.Array, kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit feature keys of the given kind and the word index of each, in word order."""
    if kind == "word":
        return Words.find(distinct_words, ALPHANUMERIC).hashes(), np.arange(
            len(distinct_words)
        )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("<", distinct_words, ">", "")
    )
    word_indices = parent_row_indices(np.diff(offsets))
    in_bounds = (offsets[1:][word_indices] - np.arange(len(data)))[
        :, None
    ] >= _NGRAM_BYTES
    keys = sliding_uint64(data)[:, None] & np.array(
        [256**n - 1 for n in _NGRAM_BYTES], np.uint64
    )
    return keys[in_bounds], parent_row_indices(
        np.maximum(np.diff(offsets)[:, None] + 1 - np.array(_NGRAM_BYTES), 0).sum(1)
    )


def _distinct_features(texts: pa.Array, kind: str) -> Iterator[np.ndarray]:
    """Yield the distinct feature keys of each text."""
    for row in range(len(texts)):
        distinct_words = (
            Words.find(pc.utf8_lower(texts[row : row + 1]), ALPHANUMERIC)
            .as_arrow()
            .unique()
        )
        keys = np.sort(_extract_features(distinct_words.cast(pa.string()), kind)[0])
        yield keys[find_runs(keys)[0]]


def _document_frequencies(
    feature_sets: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature keys and their document frequencies, given each text's distinct features."""
    keys = np.sort(np.concatenate([np.empty(0, np.uint64), *feature_sets]))
    run_starts, counts = find_runs(keys)
    return keys[run_starts], counts


def _toxicity_associations(
    toxic_freqs: np.ndarray, n_toxic: int, clean_freqs: np.ndarray, n_clean: int
) -> np.ndarray:
    """Score each feature's association with toxicity, from 0 to about 1, using per-class document frequencies."""
    n_toxic, n_clean = n_toxic + 1, n_clean + 1

    def log_likelihood(hits: np.ndarray, n: int) -> np.ndarray:
        return hits * np.log(np.maximum(hits, 1) / n) + (n - hits) * np.log1p(-hits / n)

    per_class_ll = log_likelihood(toxic_freqs, n_toxic) + log_likelihood(
        clean_freqs, n_clean
    )
    g_statistic = 2 * (
        per_class_ll - log_likelihood(toxic_freqs + clean_freqs, n_toxic + n_clean)
    )
    log_ratio = np.log(toxic_freqs / n_toxic) - np.log((clean_freqs + 0.5) / n_clean)
    is_discriminative = (g_statistic >= _MIN_EVIDENCE) & (log_ratio >= 2)
    is_discriminative[
        np.argsort(-g_statistic * is_discriminative, kind="stable")[_N_DISCRIMINATIVE:]
    ] = False
    return (
        is_discriminative
        * log_ratio
        / 4
        * (1 - _MIN_EVIDENCE / 2 / np.maximum(g_statistic, 1))
    )


def _build_vocabulary(
    texts: pa.Array, labels: np.ndarray, kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the features to embed and their toxicity association scores.

    Insults in a low-resource language are too rare to be significant across all toxic texts, so a second pass
    rescores features using only the toxic texts that contain no discriminative feature.
    """
    toxic_docs = list(_distinct_features(texts.filter(labels == 1), kind))
    keys, toxic_freqs = _document_frequencies(toxic_docs)
    clean_keys, counts = _document_frequencies(
        _distinct_features(texts.filter(labels == 0), kind)
    )
    clean_freqs = np.append(counts, 0)[
        pc.index_in(keys, pa.array(clean_keys)).fill_null(-1).to_numpy()
    ]
    n_clean = len(labels) - len(toxic_docs)
    associations = _toxicity_associations(
        toxic_freqs, len(toxic_docs), clean_freqs, n_clean
    )

    discriminative_keys = keys[associations > 0]
    uncovered_docs = [
        doc
        for doc in toxic_docs
        if not np.isin(doc, discriminative_keys, assume_unique=True).any()
    ]
    uncovered_keys, uncovered_freqs = _document_frequencies(uncovered_docs)
    indices = keys.searchsorted(uncovered_keys)
    associations[indices] = _toxicity_associations(
        uncovered_freqs, len(uncovered_docs), clean_freqs[indices], n_clean
    )

    selected = np.union1d(
        np.flatnonzero(associations),
        np.argsort(-(toxic_freqs + clean_freqs), kind="stable")[: _N_COMMON[kind]],
    )
    return keys[selected], associations[selected]


def _near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Flag texts that share neither of two MinHashes with an earlier one. Duplicates would inflate feature scores."""
    seen, is_first = set(), []
    for ngrams in ngram_sets(texts, 5):
        minhashes = {ngrams.min(), mix64(ngrams).min()} if len(ngrams) else set()
        is_first.append(seen.isdisjoint(minhashes))
        seen |= minhashes
    return np.array(is_first, bool)


class _Embedder:
    """Maps word IDs to the network's input embeddings."""

    def __init__(
        self, vocabularies: dict[str, np.ndarray], distinct_words: pa.Array
    ) -> None:
        self._rows, self._bounds = {}, {}
        for kind, vocabulary in vocabularies.items():
            rows, counts = [np.empty(0, np.int32)], []
            for chunk in slice_by_budget(byte_lengths(distinct_words), 64 * 1024):
                keys, word_indices = _extract_features(distinct_words[chunk], kind)
                vocab_indices = pc.index_in(keys, pa.array(vocabulary))
                rows.append(vocab_indices.drop_null().to_numpy())
                in_vocab = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
                counts.append(
                    np.bincount(
                        word_indices[in_vocab], minlength=chunk.stop - chunk.start
                    )
                )
            self._rows[kind], self._bounds[kind] = np.concatenate(
                rows
            ), lengths_to_offsets(np.concatenate([*counts, [0]]))

    def _known(self, kind: str, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._bounds[kind][word_ids]
        counts = self._bounds[kind][word_ids + 1] - starts
        return self._rows[kind][concat_ranges(starts, counts)], parent_row_indices(
            counts
        )

    def vectors(self, weights: Weights, word_ids: np.ndarray) -> np.ndarray:
        lookups = {kind: self._known(kind, word_ids) for kind in _FEATURE_KINDS}
        return np.hstack(
            [
                segment_sum(weights[kind][rows], positions, len(word_ids))
                for kind, (rows, positions) in lookups.items()
            ]
        )

    def backward(
        self, weights: Weights, word_ids: np.ndarray, d_embeddings: np.ndarray
    ) -> Weights:
        gradients = {}
        for kind, d_part in zip(
            _FEATURE_KINDS, np.hsplit(d_embeddings, len(_FEATURE_KINDS))
        ):
            rows, positions = self._known(kind, word_ids)
            gradients[kind] = segment_sum(d_part[positions], rows, len(weights[kind]))
        return gradients


def _gather_sequences(embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(embeddings.take(windows.T, axis=0).swapaxes(1, 2))


def _top_scoring_windows(
    weights: Weights,
    embeddings: np.ndarray,
    windows: np.ndarray,
    window_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and logit of each text's first top-scoring window. ``windows`` indexes into ``embeddings``."""
    batches = (
        windows[start : start + _BATCH_WINDOWS]
        for start in range(0, len(windows), _BATCH_WINDOWS)
    )
    logits = np.concatenate(
        [
            recurrent.GruPass(weights, _gather_sequences(embeddings, batch)).logits
            for batch in batches
        ]
    )
    top_indices = np.lexsort([-logits, parent_row_indices(window_counts)])[
        lengths_to_offsets(window_counts)[:-1]
    ]
    return top_indices, logits[top_indices]


@dataclass(frozen=True)
class ToxicityModel:
    vocabularies: dict[str, np.ndarray]
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_sample_rows: int = 6000,
        max_sample_bytes: int = 16 * 1024 * 1024,
        n_steps: int = 400,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> Self:
        """Fit on a sample of whole texts, capped at ``max_sample_rows`` and ``max_sample_bytes`` (half per class).

        Null labels and labels without a matching document are ignored. With no labels, every text scores 0.5.
        """
        labels = binarize_labels(labels, id_col, label_col)
        texts, targets = sample_labelled_texts(
            docs, labels, id_col, text_col, label_col, max_sample_rows, max_sample_bytes
        )
        return cls.train(texts, targets.to_numpy(), n_steps)

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, n_steps: int, seed: int = 0
    ) -> Self:
        """Train on in-memory texts with class-balanced batches. The loss uses each text's top-scoring window.

        Labels don't locate the insult within a text, so embeddings are initialised from each word's and n-gram's
        association with toxic texts. This steers the first training steps towards the right windows.
        """
        dedup_mask = _near_dedup_mask(texts)
        rng = np.random.default_rng(seed)
        weights = recurrent.initial_weights(
            rng, len(_FEATURE_KINDS) * _EMBEDDING, _HIDDEN
        )
        vocabularies = {}
        for kind in _FEATURE_KINDS:
            vocabularies[kind], associations = _build_vocabulary(
                texts.filter(dedup_mask), labels[dedup_mask], kind
            )
            weights[kind] = random_weights(
                rng, len(associations), _EMBEDDING, scale=0.01
            )
            weights[kind][:, 0] += associations * (
                1 if kind == "word" else 1 / len(_NGRAM_BYTES)
            )

        windowed = _WordWindows.cut(texts)
        embedder = _Embedder(vocabularies, windowed.distinct)
        first_windows = lengths_to_offsets(windowed.counts)

        def compute_batch_gradients() -> Weights:
            batch = sample_balanced_batch(rng, labels, _BATCH_TEXTS)
            word_ids = windowed.numbers[
                concat_ranges(first_windows[batch], windowed.counts[batch])
            ]
            embeddings = embedder.vectors(weights, word_ids.ravel())
            windows = np.arange(word_ids.size).reshape(word_ids.shape)
            top_indices, _ = _top_scoring_windows(
                weights, embeddings, windows, windowed.counts[batch]
            )
            gru_pass = recurrent.GruPass(
                weights,
                _gather_sequences(embeddings, windows[top_indices]),
                for_training=True,
            )
            gradients, d_inputs = gru_pass.backward(
                (sigmoid(gru_pass.logits) - labels[batch].astype(np.float32))
                / len(batch)
            )
            d_embeddings = d_inputs.transpose(2, 0, 1).reshape(-1, embeddings.shape[1])
            return gradients | embedder.backward(
                weights, word_ids[top_indices].ravel(), d_embeddings
            )

        optimize_adamw(
            weights,
            compute_batch_gradients,
            n_steps if len(labels) else 0,
            rate=0.01,
            decay=0.05,
        )
        return cls(vocabularies, weights)

    def assess(self, texts: pa.Array) -> pa.StructArray:
        windowed = _WordWindows.cut(texts)
        embeddings = _Embedder(self.vocabularies, windowed.distinct).vectors(
            self.weights, np.arange(len(windowed.distinct) + 1)
        )
        top_indices, logits = _top_scoring_windows(
            self.weights, embeddings, windowed.numbers, windowed.counts
        )
        non_empty = np.flatnonzero(windowed.words.counts)
        start = windowed.offsets[top_indices[non_empty]]
        span = np.zeros((2, len(texts)), np.int32)
        end = np.minimum(start + _WINDOW_WORDS, windowed.words.counts[non_empty])
        span[:, non_empty] = windowed.words.character_spans(non_empty, start, end)
        return struct_array(
            score=sigmoid(logits.astype(np.float64)),
            worst_start=span[0],
            worst_end=span[1],
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score`` (the probability of label 1) and the span columns of the most toxic window.

        ``worst_start`` and ``worst_end`` are zero-based, end-exclusive character offsets; ties go to the first window.
        A null text or one without words is scored as a single padding window with span (0, 0). All rows are
        preserved, including duplicates, and no shuffle is required.
        """
        schema = "score DOUBLE, worst_start INT, worst_end INT"
        return with_arrow_columns(
            docs, self.assess, schema, sanitize_utf8(text_col), slice_bytes=_SLICE_BYTES
        )
