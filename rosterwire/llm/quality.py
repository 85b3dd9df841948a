"""A text quality classifier based on a byte-level convolutional network.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution, max pooling and a
hidden layer; mean and max pooling over all chunks then feed an output layer that gives one probability per text.
The network is fitted on a bounded sample and applied in Spark tasks, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from rosterwire.llm.arrays import (
    lengths_to_offsets,
    sliding_windows,
    flatten_bytes,
    parent_row_indices,
    struct_array,
)
from rosterwire.llm.frames import sanitize_utf8, with_arrow_columns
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

_CHUNK_BYTES, _CHUNK_STRIDE = 256, 240
_PADDING_ID = 256
_EMBEDDING = 4
_FILTER_BYTES = 6
_FILTERS = 32
_HIDDEN = 16
_BATCH_CHUNKS = 512
_CACHE_BLOCK_CHUNKS = 12
_BATCH_TEXTS = 16


def _chunk_texts(texts: pa.Array) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return an iterator over bounded batches of padded chunks, and the number of chunks per text."""
    data, bounds = flatten_bytes(texts)
    counts, offsets = sliding_windows(np.diff(bounds), _CHUNK_BYTES, _CHUNK_STRIDE)
    starts = bounds[:-1].repeat(counts) + offsets
    sizes = bounds[1:].repeat(counts) - starts
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(_CHUNK_BYTES, np.uint8)]), _CHUNK_BYTES
    )
    batches = (
        slice(start, start + _BATCH_CHUNKS)
        for start in range(0, len(starts), _BATCH_CHUNKS)
    )
    positions = np.arange(_CHUNK_BYTES)
    return (
        np.where(positions < sizes[b, None], windows[starts[b]], np.int16(_PADDING_ID))
        for b in batches
    ), counts


def _convolve(weights: Weights, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's max-pooled activation and its argmax position for each chunk."""
    embedded = weights["bytes"].take(chunks, axis=0).reshape(len(chunks), -1)
    patches = sliding_window_view(embedded, _FILTER_BYTES * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ]
    pooled, positions = [], []
    for start in range(0, len(chunks), _CACHE_BLOCK_CHUNKS):
        block = np.ascontiguousarray(patches[start : start + _CACHE_BLOCK_CHUNKS])
        activations = (
            weights["filters"] @ block.reshape(-1, block.shape[2]).T
        ).reshape(-1, block.shape[1])
        max_idx = activations.argmax(1)
        positions.append(max_idx.reshape(_FILTERS, -1))
        pooled.append(
            activations[np.arange(len(max_idx)), max_idx].reshape(_FILTERS, -1)
        )
    return np.hstack(pooled).T, np.hstack(positions).T


def _forward_head(
    weights: Weights, pooled: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden activations per chunk, their mean and maximum per text, and each text's logit."""
    hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
    starts = lengths_to_offsets(counts)[:-1]
    features = np.hstack(
        [
            np.add.reduceat(hidden, starts) / counts[:, None],
            np.maximum.reduceat(hidden, starts),
        ]
    )
    return hidden, features, features @ weights["output"] + weights["output_bias"]


def init_weights(rng: np.random.Generator) -> Weights:
    return {
        "bytes": random_weights(rng, _PADDING_ID + 1, _EMBEDDING, scale=0.3),
        "filters": random_weights(rng, _FILTERS, _FILTER_BYTES * _EMBEDDING, scale=0.2),
        "hidden": random_weights(rng, _FILTERS, _HIDDEN, scale=0.1),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "output": np.zeros(2 * _HIDDEN, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def compute_gradients(weights: Weights, texts: pa.Array, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy. Only the bytes in each filter's argmax patch contribute."""
    batches, counts = _chunk_texts(texts)
    chunks = np.concatenate(list(batches))
    text_idx = parent_row_indices(counts)
    pooled, positions = _convolve(weights, chunks)
    hidden, features, logits = _forward_head(weights, pooled, counts)

    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_mean, d_max = np.split(np.outer(d_logits, weights["output"])[text_idx], 2, axis=1)
    is_max = (hidden == features[text_idx, _HIDDEN:]).astype(hidden.dtype)
    d_hidden = (
        d_mean / counts[text_idx, None]
        + d_max * is_max / segment_sum(is_max, text_idx, len(counts))[text_idx]
    )
    d_preactivation = (d_hidden * (1 - hidden**2)).astype(hidden.dtype)
    d_pooled = d_preactivation @ weights["hidden"].T

    max_patches = sliding_window_view(chunks, _FILTER_BYTES, axis=1)[
        np.arange(len(chunks))[:, None], positions
    ]
    # Accumulate the upstream gradient per filter, position within the filter, and byte value.
    bins = max_patches + (_PADDING_ID + 1) * np.arange(
        _FILTERS * _FILTER_BYTES
    ).reshape(_FILTERS, _FILTER_BYTES)
    grad_sums = np.bincount(
        bins.ravel(),
        d_pooled.repeat(_FILTER_BYTES),
        _FILTERS * _FILTER_BYTES * (_PADDING_ID + 1),
    )
    grad_sums = grad_sums.reshape(-1, _PADDING_ID + 1)
    return {
        "bytes": grad_sums.T @ weights["filters"].reshape(-1, _EMBEDDING),
        "filters": (grad_sums @ weights["bytes"]).reshape(_FILTERS, -1),
        "hidden": pooled.T @ d_preactivation,
        "hidden_bias": d_preactivation.sum(0),
        "output": d_logits @ features,
        "output_bias": d_logits.sum(keepdims=True),
    }


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_sample_rows: int = 4000,
        max_sample_bytes: int = 16 * 1024 * 1024,
        n_steps: int = 500,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> Self:
        """Fit on a sample of full texts, capped at ``max_sample_rows`` and ``max_sample_bytes``, half for each class.

        Null labels, and labels without a matching document, are ignored. With no labels, every text scores 0.5.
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
        """Train on in-memory texts using class-balanced batches."""
        rng = np.random.default_rng(seed)
        weights = init_weights(rng)

        def compute_batch_gradients() -> Weights:
            batch = sample_balanced_batch(rng, labels, _BATCH_TEXTS)
            return compute_gradients(weights, texts.take(batch), labels[batch])

        optimize_adamw(
            weights,
            compute_batch_gradients,
            n_steps if len(labels) else 0,
            rate=0.01,
            decay=0.1,
        )
        return cls(weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        batches, counts = _chunk_texts(texts)
        pooled = np.concatenate(
            [_convolve(self.weights, chunks)[0] for chunks in batches]
        )
        return sigmoid(_forward_head(self.weights, pooled, counts)[2])

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score``, the probability of label 1, computed from each text without truncation.

        A null text is scored like an empty one, as a single chunk of padding. All rows are kept, including duplicates.
        """

        def score_batch(texts: pa.Array) -> pa.StructArray:
            return struct_array(score=self.probabilities(texts))

        return with_arrow_columns(
            docs, score_batch, "score DOUBLE", sanitize_utf8(text_col)
        )
