"""Encode texts as token ids using the ``tokenizers`` library.

Most words in a corpus repeat. If the tokenizer config shows that words are encoded independently, each distinct word
in a batch is encoded only once, which produces the same ids about ten times faster. Other tokenizers fall back to
encoding whole texts.
"""

import json
import re
import string
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rosterwire.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
    concat_ranges,
    slice_by_budget,
)
from rosterwire.llm.words import NOT_SPACE, Words

# Config of a BPE tokenizer with end-of-word markers: lowercase, drop whitespace, and split letters from non-letters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# With that config, a run of these letters is a single pre-token and each letter is normalized independently.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_BATCH_BYTES = 256 * 1024
_BATCH_ROWS = 32 * 1024

TokenIds = tuple[np.ndarray, np.ndarray]


def _to_token_ids(rows: Iterable[list[int]]) -> TokenIds:
    ids, lengths = array("I"), array("q")
    for row in rows:
        ids.fromlist(row)
        lengths.append(len(row))
    return np.asarray(ids), np.asarray(lengths)


def _concat_token_ids(batches: Iterable[TokenIds]) -> TokenIds:
    ids, lengths = zip(_to_token_ids([]), *batches)
    return np.concatenate(ids), np.concatenate(lengths)


def _gather_token_ids(
    sequences: TokenIds, indices: np.ndarray, offsets: np.ndarray
) -> TokenIds:
    """Concatenate the token sequences at ``indices`` into rows. ``offsets`` delimits the indices of each row."""
    ids, lengths = sequences
    sequence_offsets = lengths_to_offsets(lengths)

    def gather_batch(rows: slice) -> TokenIds:
        batch_offsets = offsets[rows.start : rows.stop + 1]
        batch_indices = indices[batch_offsets[0] : batch_offsets[-1]].astype(np.intp)
        starts = sequence_offsets.take(batch_indices)
        sizes = sequence_offsets.take(batch_indices + 1) - starts
        return ids.take(concat_ranges(starts, sizes)), np.diff(
            lengths_to_offsets(sizes)[batch_offsets - batch_offsets[0]]
        )

    return _concat_token_ids(
        map(gather_batch, slice_by_budget(np.diff(offsets), _BATCH_ROWS))
    )


def _encodes_words_independently(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


class Encoder:
    """A batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(definition))

    @property
    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the concatenated token ids and the token count of each text. Null texts produce no tokens."""
        batches = (
            texts[rows] for rows in slice_by_budget(byte_lengths(texts), _BATCH_BYTES)
        )
        if not self._by_word:
            return _concat_token_ids(map(self._encode_whole, batches))
        words, counts = zip(
            *(
                (matches.as_arrow(), matches.counts)
                for matches in (Words.find(batch, NOT_SPACE) for batch in batches)
            )
        )
        words = pa.concat_arrays(words)
        words = words.dictionary_encode()
        encoded_words = self._encode_words(words.dictionary.cast(pa.string()))
        return _gather_token_ids(
            encoded_words,
            words.indices.to_numpy(),
            lengths_to_offsets(np.concatenate(counts)),
        )

    def _encode_whole(self, texts: pa.Array) -> TokenIds:
        encode = self._tokenizer.encode
        return _to_token_ids(
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        )

    def _encode_words(self, words: pa.Array) -> TokenIds:
        """Encode each word as token ids.

        Words of plain letters are split from trailing punctuation and lowercased, leaving fewer distinct strings.
        """
        data, offsets = flatten_bytes(words)
        stems = pc.ascii_rtrim(words, string.punctuation)
        stems = pc.if_else(
            pc.match_substring_regex(stems, rf"\A{_PLAIN_LETTER}+\z"), stems, ""
        )
        split_offsets = np.append(
            np.stack([offsets[:-1], offsets[:-1] + byte_lengths(stems)], 1), offsets[-1]
        )
        remainders = (
            binary_array(data, split_offsets)
            .take(np.arange(1, 2 * len(words), 2))
            .cast(pa.string())
            .dictionary_encode()
        )
        stems = pc.utf8_lower(stems).dictionary_encode()

        sequences = _concat_token_ids(
            [
                self._encode_stems(stems.dictionary),
                self._encode_whole(remainders.dictionary),
            ]
        )
        indices = np.stack(
            [
                stems.indices.to_numpy(),
                len(stems.dictionary) + remainders.indices.to_numpy(),
            ],
            1,
        )
        return _gather_token_ids(
            sequences, indices.ravel(), 2 * np.arange(len(words) + 1)
        )

    def _encode_stems(self, stems: pa.Array) -> TokenIds:
        """Encode plain lowercase words, which need only the byte-level mapping, not normalization or splitting."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        letters = re.findall(_PLAIN_LETTER, "".join(map(chr, range(256))))
        byte_level_map = {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}
        batches = (
            stems[start : start + _BATCH_ROWS]
            for start in range(0, len(stems), _BATCH_ROWS)
        )
        stem_strings = chain.from_iterable(
            batch.to_numpy(zero_copy_only=False) for batch in batches
        )
        byte_level_stems = (
            stem if stem.isascii() else stem.translate(byte_level_map)
            for stem in stem_strings
        )
        return _to_token_ids(
            [token.id for token in tokenize(stem)] for stem in byte_level_stems
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached so each worker reuses it across tasks."""
    return Encoder(definition)
