"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Questions, answers and documents are normalised the same way: ASCII letters are lower-cased and word separators are
collapsed to one space. A word is a run of ASCII letters, digits and non-ASCII characters. The automaton contains
every word window in the benchmark. Each document is scanned once, without a shuffle, and its matches are mapped back
to offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from rosterwire.llm.arrays import (
    list_array,
    merge_spans,
    parent_row_indices,
    concat_ranges,
    struct_array,
)
from rosterwire.llm.frames import digest, with_arrow_columns
from rosterwire.llm.words import ALPHANUMERIC, Words
from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.workspace import materialize

_HITS_TYPE = "ARRAY<STRUCT<start: INT, end: INT, first_word: INT, n_words: INT>>"
_SCAN_RESULT_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, hits {_HITS_TYPE}, item_ids ARRAY<STRING>"
)


def _normalise_texts(words: Words) -> tuple[str, np.ndarray]:
    """Return the normalised bytes of all texts as one string, and the offset of the space after each word.

    Each text is padded with a space on both sides. Windows never contain two consecutive spaces, so a match cannot
    span texts.
    """
    spaces_after = (words.lengths + 1).cumsum() + parent_row_indices(words.counts)
    buffer = np.full(
        len(words.letters) + len(words.lengths) + len(words.counts), ord(" "), np.uint8
    )
    buffer[concat_ranges(spaces_after - words.lengths, words.lengths)] = words.letters
    return buffer.tobytes().lower().decode("latin-1"), spaces_after


@dataclass(frozen=True)
class _BenchmarkScanner:
    """Matches benchmark windows in texts.

    The automaton maps each window to a kind: an index into ``kind_words`` (its word count) and ``kind_items`` (the
    ids of the items that contain it).
    """

    automaton: ahocorasick.Automaton | None
    kind_words: np.ndarray
    kind_items: list[frozenset[str]]

    @classmethod
    def build(cls, items: pa.Table, window_words: int) -> Self:
        words = Words.find(items["text"].combine_chunks(), ALPHANUMERIC)
        text, spaces_after = _normalise_texts(words)
        spaces_before = spaces_after - words.lengths - 1
        items_by_window: defaultdict[str, set[str]] = defaultdict(set)
        for item_id, first, n_words in zip(
            items["item_id"].to_pylist(), words.bounds, words.counts
        ):
            if width := min(window_words, n_words):
                for word in range(first, first + n_words - width + 1):
                    items_by_window[
                        text[spaces_before[word] : spaces_after[word + width - 1] + 1]
                    ].add(item_id)

        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        kinds: dict[tuple[int, frozenset[str]], int] = {}
        for window, item_ids in items_by_window.items():
            kind = window.count(" ") - 1, frozenset(item_ids - {None})
            automaton.add_word(window, kinds.setdefault(kind, len(kinds)))
        automaton.make_automaton()
        return cls(
            automaton if kinds else None,
            np.array([n for n, _ in kinds], int),
            [ids for _, ids in kinds],
        )

    def scan(
        self, texts: pa.Array, prev_hits: pa.ListArray, prev_item_ids: pa.ListArray
    ) -> pa.StructArray:
        """Return the matches in each text, merged with those from previous scans."""
        words = Words.find(texts, ALPHANUMERIC)
        text, spaces_after = _normalise_texts(words)
        end_offsets, kinds = np.fromiter(
            self.automaton.iter(text) if self.automaton else (), (np.int64, 2)
        ).T
        last_words = spaces_after.searchsorted(end_offsets)
        rows = words.bounds.searchsorted(last_words, "right") - 1
        ends = last_words + 1 - words.bounds[rows]

        item_ids = [set(ids) for ids in prev_item_ids.to_pylist()]
        for row, kind in set(zip(rows.tolist(), kinds.tolist())):
            item_ids[row] |= self.kind_items[kind]

        prev_starts, prev_lengths = (
            prev_hits.flatten().field(name).to_numpy()
            for name in ("first_word", "n_words")
        )
        rows, starts, ends = merge_spans(
            np.concatenate(
                [rows, parent_row_indices(prev_hits.value_lengths().to_numpy())]
            ),
            np.concatenate([ends - self.kind_words[kinds], prev_starts]),
            np.concatenate([ends, prev_starts + prev_lengths]),
        )
        char_starts, char_ends = words.character_spans(rows, starts, ends)
        hits = struct_array(
            start=char_starts, end=char_ends, first_word=starts, n_words=ends - starts
        )
        return struct_array(
            n_words=words.counts,
            n_hit=np.bincount(rows, ends - starts, len(texts)),
            hits=list_array(hits, np.bincount(rows, minlength=len(texts))),
            item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        )


def _scan_documents(
    docs: DataFrame, text_col: str, items: DataFrame, window_words: int
) -> DataFrame:
    scanner = docs.sparkSession.sparkContext.broadcast(
        _BenchmarkScanner.build(items.toArrow(), window_words)
    )
    columns = col(text_col).cast("string"), col("hits"), col("item_ids")
    return with_arrow_columns(
        docs, lambda *arrays: scanner.value.scan(*arrays), _SCAN_RESULT_SCHEMA, *columns
    )


def _empty_match_columns() -> dict[str, Column]:
    return {"hits": array().cast(_HITS_TYPE), "item_ids": array().cast("ARRAY<STRING>")}


def _with_previous_matches(
    docs: DataFrame, text_col: str, shards: Sequence[DataFrame], window_words: int
) -> DataFrame:
    """Add ``hits`` and ``item_ids`` for these benchmark shards. Each scan materializes its matches without the text."""
    defaults = _empty_match_columns()
    if not shards:
        return docs.withColumns(defaults)
    text = coalesce(col(text_col).cast("string"), lit(""))
    texts = docs.select(text.alias("text")).withColumns(defaults)

    def scan_shard(items: DataFrame) -> DataFrame:
        matched = _scan_documents(texts, "text", items, window_words).filter(
            col("n_hit") > 0
        )
        return materialize(
            matched.select(digest("text").alias("digest"), *defaults).distinct()
        )

    aggs = (flatten(collect_list(name)).alias(name) for name in defaults)
    matches = aggregate_for_skew_join(
        reduce(DataFrame.union, map(scan_shard, shards)), ["digest"], *aggs
    ).hint("merge")
    joined = docs.select(struct("*").alias("row"), digest(text).alias("digest")).join(
        matches, "digest", "left"
    )
    updated_row = col("row")
    for name, default in defaults.items():
        updated_row = updated_row.withField(name, coalesce(name, default))
    return joined.select(updated_row.alias("row")).select("row.*")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_ratio: float = 0.05,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    max_automaton_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark, replacing any with the same names.

    A window is ``window_words`` consecutive words from one of an item's texts, such as its question or answer; a
    shorter text forms a single window. A word is matched if it falls within any occurrence of a window. Adds:

    * ``n_words`` and ``n_hit``: the total and matched word counts;
    * ``hits``: the maximal spans of matched words, each with ``start`` and ``end`` character offsets into the
      original text (zero-based, end-exclusive), ``first_word`` and ``n_words``;
    * ``item_ids``: the ids of the items with a matching window, as sorted strings;
    * ``contaminated``: whether there is a match and the fraction of matched words is at least ``min_hit_ratio``.

    Null or empty texts have no words, in both documents and items, and an empty benchmark matches nothing. Duplicate
    items count once. Items with a null id still match, but are omitted from ``item_ids``. All rows of ``docs`` are
    preserved, including duplicates.

    The benchmark size is computed first. If its windows total more than ``max_automaton_bytes`` (each byte costs
    about 40 bytes of memory per worker), it is split into shards that are matched sequentially, with the same
    result. The documents are then read once per shard and shuffled once.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    item_texts = explode(
        array(*(col(name).cast("string") for name in item_text_cols))
    ).alias("text")
    items = benchmark.select(
        col(item_id_col).cast("string").alias("item_id"), item_texts
    ).distinct()
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(1, math.ceil(n_bytes * window_words / max_automaton_bytes))

    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    *previous, last = (
        items.filter((shard_id == i) & (col("text") != "")) for i in range(n_shards)
    )
    scanned = _scan_documents(
        _with_previous_matches(docs, text_col, previous, window_words),
        text_col,
        last,
        window_words,
    )

    threshold = Fraction(min_hit_ratio).limit_denominator(1_000_000)
    meets_threshold = (
        col("n_hit") * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return scanned.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by :func:`with_contamination`, leaving all columns unchanged."""
    packed = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    return (
        with_contamination(packed, benchmark, **options)
        .filter(~col("contaminated"))
        .select("row.*")
    )
