"""Language identification with a nearest-centroid classifier.

Each text is encoded as a normalised TF-IDF vector of hashed byte n-grams. Each language has several centroids, fitted
with spherical k-means, to cover different scripts or styles. The centroid with the highest cosine similarity
determines the language, and texts far from all centroids are rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log2, octet_length, struct, when

from rosterwire.llm.arrays import byte_lengths, slice_by_budget, struct_array
from rosterwire.llm.frames import map_batches, sanitize_utf8, with_arrow_columns
from rosterwire.llm.training import sample_labelled_texts

UNDETERMINED = "und"
MIN_RELATIVE_SIMILARITY = 0.4

_NGRAM_ORDERS = (2, 3, 4)
# Maps non-letter ASCII bytes to zero, which marks word boundaries.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 0 for byte in range(256)
)
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = 2654435761
_SLICE_BYTES = 64 * 1024
_KMEANS_ITERATIONS = 10
_MIN_SUPPORT = 4
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array(
        [any(map(str.isalpha, text or "")) for text in texts.to_pylist()], bool
    )


def _ngram_counts(texts: pa.Array, hash_bits: int) -> np.ndarray:
    """Return a matrix of hashed n-gram counts with one row per text."""
    # Pad each text so that n-grams cannot span two texts.
    padded = [
        b"\0" + (text or b"") + b"\0\0\0"
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]
    buffer = b"".join([*padded, b"\0\0\0"]).translate(_LETTERS_ONLY)
    lengths = np.array([len(padded_text) for padded_text in padded])
    windows = np.ndarray(lengths.sum(), "<u4", buffer, strides=(1,)).copy()
    windows[lengths.cumsum()[:, None] - [1, 2]] = 0

    row_offsets = (
        np.arange(len(texts), dtype=np.uint32) << np.uint32(hash_bits)
    ).repeat(lengths)
    flat_indices = np.empty((len(_NGRAM_ORDERS), len(windows)), np.intp)
    for i, order in enumerate(_NGRAM_ORDERS):
        hashes = (windows & np.uint32(256**order - 1)) * np.uint32(
            pow(_HASH_MULTIPLIER, order, 2**32)
        )
        flat_indices[i] = row_offsets + (hashes >> np.uint32(32 - hash_bits))
    counts = np.bincount(
        flat_indices.ravel(), minlength=len(texts) << hash_bits
    ).reshape(len(texts), -1)
    # N-grams with no letters hash to bucket 0.
    counts[:, 0] = 0
    return counts


def _row_bytes(hash_bits: int) -> int:
    """Return the number of text bytes that need as much working memory as one feature vector."""
    return 2**hash_bits // 6


def _iter_slices(texts: pa.Array, hash_bits: int) -> Iterator[pa.Array]:
    return (
        texts[row_slice]
        for row_slice in slice_by_budget(
            byte_lengths(texts) + _row_bytes(hash_bits), _SLICE_BYTES
        )
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors * (1 / np.maximum(np.sqrt(np.vecdot(vectors, vectors)), 1e-12))[:, None]
    )


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _normalize_rows(
        np.log1p(_ngram_counts(texts, len(idf).bit_length() - 1).astype(np.float32))
        * idf
    )


def _compute_idf(texts: DataFrame, hash_bits: int) -> np.ndarray:
    """Compute the smoothed IDF of each hash bucket over all texts. Each task emits one partial count per bucket."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2**hash_bits, np.int64)
        for batch in batches:
            # Bucket 0 holds no n-grams, so reuse it for the total document count.
            doc_freqs[0] += len(batch)
            for chunk in _iter_slices(batch["text"], hash_bits):
                doc_freqs += (_ngram_counts(chunk, hash_bits) > 0).sum(
                    0, dtype=np.int32
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = map_batches(texts, count_documents, "cell BIGINT, n BIGINT")
    counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.bincount(
        counts["cell"].to_numpy(), counts["n"].to_numpy(), 2**hash_bits
    )
    return (1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs))).astype(np.float32)


def _spherical_kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return spherical k-means centroids, largest cluster first. Expects ``vectors`` in random order."""
    centroids = vectors[:n_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        membership = (vectors @ centroids.T).argmax(1) == np.arange(len(centroids))[
            :, None
        ]
        by_size = np.argsort(-membership.sum(1), kind="stable")[
            : membership.any(1).sum()
        ]
        centroids = _normalize_rows(membership[by_size].astype(np.float32) @ vectors)
    return centroids


def _fit_centroids(
    vectors: np.ndarray, labels: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit up to ``n_clusters`` centroids per language and return them with their language labels.

    A centroid that is assigned very few texts, or many from other languages, is treated as label noise. It is dropped
    unless it represents its language's largest cluster.
    """
    clusters = {
        language: _spherical_kmeans(vectors[labels == language], n_clusters)
        for language in sorted(set(labels))
    }
    centroids = np.concatenate(list(clusters.values()))
    languages = np.array(
        [
            language
            for language, lang_centroids in clusters.items()
            for _ in lang_centroids
        ],
        object,
    )
    nearest = (vectors @ centroids.T).argmax(1)
    has_support = (
        np.bincount(
            nearest, np.where(languages[nearest] == labels, 1, -2), len(centroids)
        )
        >= _MIN_SUPPORT
    )
    has_support[np.unique(languages, return_index=True)[1]] = True
    return centroids[has_support], languages[has_support]


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier, calibrated on the mean training score for each text size."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    typical_sizes: tuple[float, ...] = (0.0,)
    typical_scores: tuple[float, ...] = (0.0,)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids_per_language: int = 4,
        hash_bits: int = 14,
        max_sample_rows: int = 1200,
        max_sample_bytes: int = 16 * 1024 * 1024,
        id_col: str = "doc_id",
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> Self:
        """Fit on labelled rows whose text contains a letter. If there are none, the model always predicts ``und``.

        Centroids are fitted on a language-balanced sample capped at ``max_sample_rows`` and ``max_sample_bytes``.
        Document frequencies and the baseline scores for rejection are computed from all labelled rows.
        """
        columns = (
            col(id_col).alias("id"),
            col(text_col).alias("text"),
            col(lang_col).cast("string").alias("lang"),
        )
        labelled = docs.select(*columns).filter(col("lang").isNotNull())
        idf = _compute_idf(
            labelled.select(sanitize_utf8("text").alias("text")), hash_bits
        )

        texts, labels = sample_labelled_texts(
            labelled, labelled, "id", "text", "lang", max_sample_rows, max_sample_bytes
        )
        usable = _has_letter(texts)
        if not usable.any():
            return cls(
                idf,
                np.zeros((1, len(idf)), np.float32),
                np.array([UNDETERMINED], object),
            )
        rows = (
            row
            for chunk in _iter_slices(texts.filter(usable), hash_bits)
            for row in _tfidf_vectors(chunk, idf)
        )
        vectors = np.fromiter(rows, (np.float32, len(idf)), usable.sum())
        model = cls(
            idf,
            *_fit_centroids(
                vectors,
                np.array(labels.to_pylist(), object)[usable],
                centroids_per_language,
            )
        )

        # Short texts have few n-grams and score lower against every centroid, so calibrate by text size.
        scored = model.identify(labelled.select("text")).select(
            octet_length("text").alias("size"), "score"
        )
        by_size = scored.groupBy(floor(log2("size")).alias("magnitude"))
        scaled_score = when(col("score") > 0, (col("score") * 1e6).cast("long"))
        baselines = (
            by_size.agg(avg("size"), avg(scaled_score) / 1e6)
            .drop("magnitude")
            .collect()
        )
        sizes, scores = zip(
            (0.0, 0.0),
            *sorted(tuple(row) for row in baselines if None not in tuple(row))
        )
        return replace(model, typical_sizes=sizes, typical_scores=scores)

    def _predict(
        self, texts: pa.Array, min_relative_similarity: float
    ) -> pa.StructArray:
        has_letter = _has_letter(texts)
        similarities = _tfidf_vectors(texts, self.idf) @ self.centroids.T
        scores = np.where(has_letter, similarities.max(1).clip(0, 1), 0).astype(
            np.float64
        )
        baselines = np.interp(
            np.sqrt(byte_lengths(texts)),
            np.sqrt(self.typical_sizes),
            self.typical_scores,
        )
        languages = np.where(
            has_letter, self.languages[similarities.argmax(1)], UNDETERMINED
        )
        return struct_array(
            lang_pred=languages,
            score=scores,
            rejected=scores <= min_relative_similarity * baselines,
        )

    def identify(
        self,
        docs: DataFrame,
        min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
        text_col: str = "text",
    ) -> DataFrame:
        """Classify each full text and add ``lang_pred``, ``score`` and ``rejected``, replacing them if present.

        The score is the cosine similarity to the nearest centroid; ties go to the language that sorts first. A text
        is rejected unless its score exceeds ``min_relative_similarity`` times the typical training score for its
        size, but its nearest language is still reported. A text that is null or has no letters is labelled ``und``,
        scores 0 and is rejected. All rows are preserved, including duplicates, and no shuffle is needed.
        """
        return with_arrow_columns(
            docs,
            lambda texts: self._predict(texts, min_relative_similarity),
            _PREDICTION_SCHEMA,
            sanitize_utf8(text_col),
            slice_bytes=_SLICE_BYTES,
            row_bytes=_row_bytes(len(self.idf).bit_length() - 1),
        )

    def drop_rejected(
        self,
        docs: DataFrame,
        min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
        text_col: str = "text",
    ) -> DataFrame:
        """Drop the rows rejected by :meth:`identify`, leaving all columns unchanged."""
        packed = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
        return (
            self.identify(packed, min_relative_similarity)
            .filter(~col("rejected"))
            .select("row.*")
        )
