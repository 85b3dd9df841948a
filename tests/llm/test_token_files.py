"""Exact round-trip tests for tokenization, entropy coding and token files. The corrupt blocks are synthetic."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from rosterwire.llm import rans
from rosterwire.llm.token_files import read_token_files, write_token_files
from rosterwire.llm.tokenizing import Encoder
from tests.compare import rows_of
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x00  .,!'-<|>_019aAzZéÉßÿ×İΣ航𠮷́",
    *("'s", "'LL", "word", "Wörter", "<|endoftext|>", "<|ENDOFTEXT|>", "é", " ", " "),
]


def _tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_full_texts(name):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(_tokenizer_file(name))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    texts += [
        None,
        " ".join(f"a{chr(codepoint)}b{chr(codepoint)}" for codepoint in range(0x250)),
    ]
    ids, lengths = Encoder(Path(_tokenizer_file(name)).read_text("utf-8")).encode(
        pa.array(texts)
    )
    for text, actual_ids in zip(texts, np.split(ids, lengths.cumsum())):
        assert (
            actual_ids.tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        ), text


@pytest.mark.parametrize("n_ids", [0, 1, 255, 256, 1024, 1025, 70_001])
@pytest.mark.parametrize("n_kinds", [1, 2, 100_000])
def test_block_ranges_decode_to_original_ids(n_ids, n_kinds):
    ids = np.random.default_rng(n_ids).zipf(1.2, n_ids) % n_kinds
    codec = rans.RansCodec(rans.quantise(np.bincount(ids, minlength=1)))
    block = codec.encode(ids)
    for start, end in (
        (0, None),
        (0, 1),
        (n_ids // 3, n_ids // 2),
        (n_ids - n_ids // 5, n_ids + 9),
        (n_ids, n_ids),
    ):
        assert codec.decode(block, start, end).tolist() == ids[start:end].tolist()


def test_codec_approaches_entropy_bound_and_detects_corruption():
    ids = np.random.default_rng(3).zipf(1.1, 200_000) % 5000
    counts = np.bincount(ids, minlength=5001)
    codec = rans.RansCodec(rans.quantise(counts))
    block = codec.encode(ids)
    assert 8 * len(block) < 1.04 * -np.log2(counts[ids] / len(ids)).sum()
    for corrupt_block in (
        block[:-1],
        block[:9],
        block[:9000] + bytes([block[9000] ^ 1]) + block[9001:],
    ):
        with pytest.raises(rans.CorruptBlockError):
            codec.decode(corrupt_block)
    with pytest.raises(rans.CorruptBlockError):
        rans.RansCodec(rans.quantise(counts + 1)).decode(block)
    with pytest.raises(ValueError, match="no frequency"):
        codec.encode(np.array([5000]))


def test_token_files_round_trip_all_rows_in_doc_id_order(spark, out_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(12)
    tokenizer = Tokenizer.from_file(_tokenizer_file())
    rows = corpus.make_documents(
        [corpus.prose(rng, rng.randrange(200), "bb") for _ in range(150)], first_id=-50
    )
    rows += (
        corpus.edge_case_documents() + [corpus.make_document(20, "the same row")] * 80
    )
    rng.shuffle(rows)
    write_token_files(
        corpus.make_corpus_frame(spark, rows),
        out_dir,
        _tokenizer_file(),
        end_id=1,
        block_tokens=3000,
    )

    stored = sorted(
        rows_of(read_token_files(spark, out_dir)), key=lambda row: row["start"]
    )
    encoded = (
        tokenizer.encode(row["text"] or "", add_special_tokens=False) for row in rows
    )
    expected = [
        (row["doc_id"], [*encoding.ids, 1]) for row, encoding in zip(rows, encoded)
    ]
    assert sorted(((row["doc_id"], row["ids"]) for row in stored), key=str) == sorted(
        expected, key=str
    )
    assert [row["doc_id"] for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row["start"] + row["n_tokens"] for row in stored] == np.cumsum(
        [len(row["ids"]) for row in stored]
    ).tolist()

    actual_in_range = rows_of(
        read_token_files(spark, out_dir, id_range=(13, 41), packed=True).orderBy(
            "start"
        )
    )
    expected_in_range = [row for row in stored if 13 <= (row["doc_id"] or 0) <= 41]
    assert actual_in_range == [
        row | {"ids": np.array(row["ids"], "<u4").tobytes()}
        for row in expected_in_range
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            corpus.make_corpus_frame(spark, rows[:1]),
            out_dir,
            _tokenizer_file(),
            end_id=1,
        )
