"""MinHash LSH banding and exact intersection sizes for word n-gram sets."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterwire.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    parent_row_indices,
    find_runs,
    mix64,
    slice_by_budget,
)
from rosterwire.llm.words import NOT_SPACE, Words

_BATCH_BYTES = 128 * 1024
_BATCH_NGRAMS = 2048


def _ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    return Words.find(pc.utf8_lower(texts), NOT_SPACE).ngram_hashes(n)


@dataclass(frozen=True)
class MinHashBanding:
    """LSH banding scheme: two texts are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``similarity``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "the similarity must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(similarity) >= recall:
                miss_prob = 1 - similarity**rows
                return cls(
                    (
                        math.ceil(math.log(1 - recall) / math.log(miss_prob))
                        if miss_prob
                        else 1
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of band hashes for each text that has words, and a boolean mask of those texts."""
        ngrams, counts = _ngram_hashes(texts, n)
        has_words = counts > 0
        values = (ngrams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        starts = lengths_to_offsets(counts)[:-1][has_words]
        # Multiplying by an odd number permutes the odd 32-bit values.
        multipliers = mix64(np.arange(1, self.bands * self.rows + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        minhashes = np.array(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        band_hashes = np.arange(self.bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in minhashes.reshape(self.rows, self.bands, len(starts)):
            band_hashes = mix64(band_hashes + row)
        return band_hashes.T.astype(np.int64), has_words


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the distinct n-grams of each text as sorted 64-bit hashes."""
    sets = []
    for row_slice in slice_by_budget(byte_lengths(texts), _BATCH_BYTES):
        ngrams, counts = _ngram_hashes(texts[row_slice], n)
        sets += [
            hashes[find_runs(hashes)[0]]
            for hashes in map(np.sort, np.split(ngrams, counts.cumsum()[:-1]))
        ]
    return sets


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each pair of sets by multiplying incidence matrices of bounded width."""
    ngrams = np.concatenate(sets)
    order = ngrams.argsort()
    _, doc_freqs = find_runs(ngrams[order])
    set_indices = parent_row_indices(np.array([len(hashes) for hashes in sets]))[order][
        (doc_freqs > 1).repeat(doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)

    left_mask, right_mask = (
        np.bincount(side, minlength=len(sets)) > 0 for side in (left, right)
    )
    n_shared = np.zeros((left_mask.sum(), right_mask.sum()))
    for start in range(0, len(doc_freqs), _BATCH_NGRAMS):
        counts = doc_freqs[start : start + _BATCH_NGRAMS]
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(counts)]],
            parent_row_indices(counts),
        ] = 1
        n_shared += incidence[left_mask] @ incidence[right_mask].T
    return n_shared[
        left_mask.cumsum()[left] - 1, right_mask.cumsum()[right] - 1
    ].astype(np.int64)
