"""Tests for benchmark decontamination against a brute-force n-gram matching reference."""

import random
import re

import duckdb
import pytest

from rosterwire.llm import decontamination, queries
from rosterwire.llm.decontamination import with_contamination
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BENCHMARK_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


def _tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(word.encode().lower() for word in WORD_PATTERN.findall(text or ""))


def _brute_force_contamination(text: str | None, items: list[tuple]) -> dict:
    words = _tokenize(text)
    hit_indices = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, _tokenize(field)) for item_id, *fields in items for field in fields
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_indices.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text or "")]
    hit_starts, hit_ends = (
        [index for index in sorted(hit_indices) if index + offset not in hit_indices]
        for offset in (-1, 1)
    )
    return {
        "n_words": len(words),
        "n_hit": len(hit_indices),
        "item_ids": sorted(map(str, item_ids - {None})),
        "contaminated": bool(hit_indices) and 20 * len(hit_indices) >= len(words),
        "hits": [
            {
                "start": word_spans[first][0],
                "end": word_spans[last][1],
                "first_word": first,
                "n_words": last + 1 - first,
            }
            for first, last in zip(hit_starts, hit_ends)
        ],
    }


@pytest.mark.parametrize("max_automaton_bytes", [2**23, 5000, 1500])
def test_hits_and_offsets_match_brute_force(spark, max_automaton_bytes):
    rng = random.Random(6)
    question = corpus.prose(rng, 30, "bb")
    other_question = corpus.prose(rng, 20, "cc")
    question_words = question.split()
    items = [
        (9, question, "Forty-two!"),
        (10, question, None),
        (10, question, None),
        (None, other_question, ""),
        (3, "?", "É"),
    ]
    texts = [
        f"Ünïcödé 𠮷 first: {question}. {other_question}",
        ",\n ".join(question_words[3:16]).encode().upper().decode(),
        *(" ".join(question_words[:12]), " ".join(question_words[12:24])),
        f"x{question}x",
        "forty two forty_two fortytwo é É",
        *(f"{corpus.prose(rng, n_words)} forty two" for n_words in (38, 39)),
    ]
    rows = corpus.make_documents(texts) + corpus.edge_case_documents()
    options = {
        "item_text_cols": ("question", "answer"),
        "max_automaton_bytes": max_automaton_bytes,
    }
    results = rows_of(
        with_contamination(
            corpus.make_corpus_frame(spark, rows),
            corpus.make_corpus_frame(spark, items, BENCHMARK_SCHEMA),
            **options,
        )
    )
    assert (
        len(results) == len(rows) and sum(row["contaminated"] for row in results) == 5
    )
    corpus.assert_extra_columns_preserved(results, replaced=("hits", "contaminated"))
    for row in results:
        assert row == row | _brute_force_contamination(row["text"], items)


def test_large_benchmark_scans_materialize_only_distinct_matches(spark, monkeypatch):
    rng = random.Random(3)
    intermediates = []
    original_materialize = decontamination.materialize
    items = [(item_id, corpus.prose(rng, 20)) for item_id in range(12)]
    rows = corpus.make_documents(
        [text for _, text in items] * 30 + [corpus.prose(rng, 50) for _ in range(100)]
    )

    def materialize_spy(frame):
        intermediates.append(original_materialize(frame))
        return intermediates[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    benchmark = corpus.make_corpus_frame(spark, items, "item_id BIGINT, text STRING")
    result_df = with_contamination(
        corpus.make_corpus_frame(spark, rows), benchmark, max_automaton_bytes=6000
    )
    assert result_df.filter("contaminated").count() == 30 * len(items)
    assert len(intermediates) > 1 and all(
        "text" not in df.columns for df in intermediates
    )
    assert sum(df.count() for df in intermediates) <= len(items)


def test_empty_benchmark_produces_no_hits(spark):
    benchmark = corpus.make_corpus_frame(spark, [], "item_id BIGINT, text STRING")
    result_df = with_contamination(
        corpus.make_corpus_frame(spark, corpus.make_documents(["two words"])), benchmark
    )
    assert result_df.select("n_words", "n_hit", "contaminated").collect() == [
        (2, 0, False)
    ]


def test_query_matches_reference_sql(spark, given_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                f"{given_dir('sf0.01')}/{table}.parquet"
            ).create_view(table)
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    result_df = queries.benchmark_contamination(spark, given_dir("sf0.01"))
    assert result_df.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(result_df, expected.to_pylist())
