"""Tests for suffix arrays and substring deduplication, checked against brute-force sorting and window counts."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from rosterwire.llm.arrays import flatten_bytes
from rosterwire.llm.pieces import MinimizerSegments
from rosterwire.llm.substring_dedup import remove_duplicate_substrings
from rosterwire.llm.suffix_array import build_suffix_arrays
from tests.compare import rows_of
from tests.llm import corpus


def test_suffix_arrays_match_sorted_suffixes():
    rng = random.Random(13)
    texts = [
        bytes(rng.choices(alphabet, k=rng.randrange(80)))
        for alphabet in (b"a", b"ab", b"\0\1\xff") * 200
    ]
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts += [
        *fibonacci,
        b"",
        b"graindraining",
        b"abc" * 99,
        bytes(range(256)),
        corpus.prose(rng, 300).encode(),
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    suffix_arrays = build_suffix_arrays(data, offsets)
    for text, start in zip(texts, offsets):
        assert (suffix_arrays[start : start + len(text)] - start).tolist() == sorted(
            range(len(text)), key=lambda pos: text[pos:]
        )


def test_each_window_is_in_one_segment_and_equal_windows_share_a_minimizer():
    rng = random.Random(14)
    passage = corpus.prose(rng, 4000)
    data, offsets = flatten_bytes(
        pa.array([passage, "", "short", f"x{passage}", "ab" * 500, passage[:50]])
    )
    segments = MinimizerSegments.cut(data, offsets, window=50, anchor_bytes=16)
    minimizer_by_window = {}
    window_starts = []
    for segment_start, end, minimizer in zip(
        segments.starts, segments.ends, segments.anchors
    ):
        for start in range(segment_start, end - 49):
            assert (
                minimizer_by_window.setdefault(
                    data[start : start + 50].tobytes(), minimizer
                )
                == minimizer
            )
            window_starts.append(start)
    assert window_starts == [
        start
        for text_start, end in zip(offsets, offsets[1:])
        for start in range(text_start, end - 49)
    ]


def remove_repeated_substrings(texts: list[str | None], window: int) -> list[dict]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + window])
        for data in encoded
        for pos in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for pos in (
            pos
            for pos in range(len(data) - window + 1)
            if counts[hash(data[pos : pos + window])] > 1
        ):
            duplicate_mask[pos : pos + window] = b"\1" * window
        removed_spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        results.append(
            {
                "kept": bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
                "removed": removed_spans,
            }
        )
    return results


@pytest.mark.parametrize(("window", "bucket_pieces"), [(400, 12), (30, 2), (3, 5)])
def test_substring_deduplication_matches_brute_force(spark, window, bucket_pieces):
    rng = random.Random(15)

    def random_letters(n_bytes: int) -> str:
        return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=n_bytes))

    original = corpus.prose(rng, 500, "cc")
    boilerplate = corpus.prose(rng, 90)
    exact_length = random_letters(window)
    too_short = random_letters(window - 1)
    split_across_docs = random_letters(window)
    texts = [
        *(
            corpus.apply_random_edits(rng, original, n_edits)
            for n_edits in (0, 0, 1, 2, 3, 5, 8) * 4
        ),
        *(
            f"{corpus.prose(rng, 40)} {boilerplate} {corpus.prose(rng, 40)}"
            for _ in range(150)
        ),
        *(
            f"1{exact_length}2",
            f"3{exact_length}4",
            f"5{too_short}6",
            f"7{too_short}8",
            split_across_docs,
            split_across_docs[:-1],
            split_across_docs[-1:],
        ),
        *(
            "=" * window,
            "-" * (window + 1),
            "+*" * 2000,
            random_letters(window + 50) * 2,
        ),
        *(f"é{boilerplate[::-1]}", f"©{boilerplate[::-1]}"),
    ]
    rows = corpus.make_documents(texts) + corpus.edge_case_documents()
    results = rows_of(
        remove_duplicate_substrings(
            corpus.make_corpus_frame(spark, rows), window, bucket_pieces=bucket_pieces
        )
    )
    input_counts, output_counts = (
        Counter((row["doc_id"], row["text"]) for row in dataset)
        for dataset in (rows, results)
    )
    assert input_counts == output_counts
    corpus.assert_extra_columns_preserved(results, replaced=("kept",))
    for row, expected in zip(
        results, remove_repeated_substrings([row["text"] for row in results], window)
    ):
        assert (row["removed"], row["kept"]) == (
            expected["removed"],
            expected["kept"],
        ), row["doc_id"]
