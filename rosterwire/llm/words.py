"""Vectorised word tokenisation for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from rosterwire.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    mix64,
)

# Lookup tables for ``bytes.translate`` that flag word bytes. All non-ASCII bytes count as word bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order."""

    data: np.ndarray  # concatenated text bytes
    text_bounds: np.ndarray  # byte offsets of the texts in ``data``
    letters: np.ndarray  # concatenated word bytes, without separators
    starts: np.ndarray  # start offset of each word in ``data``
    lengths: np.ndarray  # byte length of each word
    bounds: np.ndarray  # text boundaries as word indices

    @classmethod
    def find(cls, texts: pa.Array, word_bytes: bytes) -> Self:
        """Tokenise each text into maximal runs of ``word_bytes``. Null texts produce no words."""
        data, text_bounds = flatten_bytes(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
        return cls(
            data,
            text_bounds,
            data.compress(in_word),
            starts,
            lengths,
            starts.searchsorted(text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def as_arrow(self) -> pa.Array:
        return binary_array(self.letters, lengths_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word by summing the hashes of its (position, byte) pairs."""
        position_byte_pairs = concat_ranges(1, self.lengths) << 8 | self.letters
        return np.add.reduceat(
            mix64(position_byte_pairs), lengths_to_offsets(self.lengths)[:-1]
        )

    def ngram_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit word n-gram hashes and their count per text. A non-empty text under ``n`` words has one."""
        counts = self.counts
        # Zero-pad each text so that n-grams don't cross text boundaries.
        text_starts = self.bounds[:-1] + n * np.arange(len(counts))
        padded = np.zeros(self.bounds[-1] + n * (len(counts) + 1), np.uint64)
        padded[concat_ranges(text_starts, counts)] = self.hashes()
        ngrams = padded[:-n]
        for shift in range(1, n):
            ngrams = mix64(ngrams) + padded[shift : shift - n]
        n_ngrams = np.maximum(counts - n + 1, counts > 0)
        return ngrams[concat_ranges(text_starts, n_ngrams)], n_ngrams

    def character_spans(
        self, text_indices: np.ndarray, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``[first, end)`` to zero-based character spans in their original texts."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - continuation_bytes.searchsorted(byte_offsets)

        origin = to_char_offsets(self.text_bounds[text_indices])
        first = self.bounds[text_indices] + first
        last = self.bounds[text_indices] + end - 1
        return (
            to_char_offsets(self.starts[first]) - origin,
            to_char_offsets(self.starts[last] + self.lengths[last]) - origin,
        )
