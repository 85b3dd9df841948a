"""Tests for each corpus pipeline stage and for the queries that report digests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rosterwire.llm import queries
from rosterwire.workspace import materialize
from tests.compare import assert_same_rows, rows_of, read_table_rows
from tests.llm import corpus
from tests.llm.test_substring_dedup import remove_repeated_substrings

TABLE_SCHEMAS = {
    "documents": corpus.DOCUMENTS_SCHEMA,
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}


def _write_data_folder(spark, data_dir, **tables: list) -> str:
    for table, row_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            corpus.make_corpus_frame(
                spark, tables.get(table, []), row_schema
            ).toArrow(),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def _token_digests(rows: list[dict]) -> list[dict]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    digests = []
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        start = digests[-1]["start"] + digests[-1]["n_tokens"] if digests else 0
        checksum = zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        digests.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
            }
        )
    return digests


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(16)
    question = corpus.prose(rng, 30)
    clean_rows = [
        corpus.make_document(
            n, corpus.prose(rng, 200), source="web" if n % 4 else "books"
        )
        for n in range(60)
    ]
    texts_to_drop = [
        "".join(rng.choices("αβγδε ", k=900)),
        clean_rows[0]["text"],
        corpus.apply_random_edits(rng, clean_rows[1]["text"], 1),
    ]
    rows = (
        clean_rows
        + corpus.make_documents(
            [*texts_to_drop, f"{corpus.prose(rng, 99)} {question}"], 100
        )
        + corpus.edge_case_documents()
    )
    data_dir = _write_data_folder(
        spark, tmp_path, documents=rows, benchmark=[(1, question)]
    )

    results = [queries.read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    *stage_dfs, tokens_df = results
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    *_, before_mixing, mixed = rows_by_stage = list(map(rows_of, stage_dfs))
    corpus.assert_extra_columns_preserved(mixed)

    id_counts = [
        Counter(row["doc_id"] for row in stage_rows) for stage_rows in rows_by_stage
    ]
    assert set(id_counts[0] - id_counts[1]) - {9006, 9007} == {
        100,
        None,
        *range(9000, 9006),
    }
    assert (id_counts[1] - id_counts[2], id_counts[2] - id_counts[3]) == (
        Counter([101, 102, 9020]),
        Counter([103]),
    )
    assert id_counts[4].keys() <= id_counts[3].keys() and id_counts[4][0] == 3
    n_words = [
        sum(len(row["text"].encode().split()) for row in stage_rows)
        for stage_rows in (before_mixing, mixed)
    ]
    assert n_words[0] == n_words[1]
    assert all(
        row["n_chars"] == len(row["text"]) for row in mixed if row["doc_id"] != 9020
    )
    assert_same_rows(tokens_df, _token_digests(mixed), ignore=["start"])


@pytest.mark.parametrize(
    ("name", "n_rows"), [("decontamination", 15), ("token_files", 15)]
)
def test_downstream_stages_handle_edge_case_rows(spark, tmp_path, name, n_rows):
    data_dir = _write_data_folder(spark, tmp_path, benchmark=[(None, None), (1, "")])
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(
            stage(
                spark,
                corpus.make_corpus_frame(spark, corpus.edge_case_documents()),
                data_dir,
            ).collect()
        )
        == n_rows
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return _write_data_folder(spark, tmp_path_factory.mktemp("no_documents"))


@pytest.mark.parametrize(
    "query",
    [
        queries.similar_documents,
        queries.document_shards,
        queries.source_mix,
        queries.nearest_embeddings,
        queries.document_languages,
        queries.benchmark_contamination,
        queries.document_quality,
        queries.document_toxicity,
        queries.document_tokens,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_digests_match_reference_on_sample_documents(spark, given_dir):
    data_dir = given_dir("sf0.001")
    rows = sorted(read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    assert_same_rows(queries.document_tokens(spark, data_dir), _token_digests(rows))

    for row, dedup_result in zip(
        rows, remove_repeated_substrings([row["text"] for row in rows], 400)
    ):
        data = row["text"].encode()
        row.update(size=len(data) + 8, text_crc32=zlib.crc32(data), law="key")
        row.update(
            n_bytes=len(data),
            n_removed=len(data) - len(dedup_result["kept"]),
            n_spans=len(dedup_result["removed"]),
        )
        row.update(kept_sha256=hashlib.sha256(dedup_result["kept"]).hexdigest())
    assert_same_rows(queries.repeated_passages(spark, data_dir), rows)
    assert_same_rows(
        queries.document_shards(spark, data_dir),
        rows,
        ignore=["shard", "slot", "grown_shard"],
    )
