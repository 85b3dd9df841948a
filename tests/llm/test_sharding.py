"""Tests for jump consistent hashing and slot assignment within shards."""

import numpy as np
import pytest

from rosterwire.llm.sharding import (
    jump_hash,
    find_reassigned_rows,
    with_shard,
    with_slots,
    write_shards,
)
from tests import model
from tests.compare import rows_of
from tests.llm import corpus

KEYS = np.random.default_rng(1).integers(2**64, size=48_000, dtype=np.uint64)


def _reference_shard(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 24, 2**31 - 1])
def test_jump_hash_matches_scalar_reference(n_shards):
    assert jump_hash(KEYS[:500], n_shards).tolist() == [
        _reference_shard(key, n_shards) for key in KEYS[:500].tolist()
    ]


def test_shards_are_balanced_and_adding_a_shard_minimises_reassignment():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 25)
    assert np.bincount(before) == pytest.approx(2000, rel=0.1)
    assert set(after[before != after]) == {24}
    assert (before != after).mean() == pytest.approx(1 / 25, rel=0.1)


def test_slots_are_contiguous_with_skewed_keys(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        corpus.make_documents(["x"] * 200)
        + [corpus.make_document(7, "hot")] * 100
        + corpus.edge_case_documents()
    )
    sharded_rows = rows_of(
        with_slots(with_shard(corpus.make_corpus_frame(spark, rows), 3))
    )
    assert len(sharded_rows) == len(rows)
    corpus.assert_extra_columns_preserved(sharded_rows, replaced=("slot",))
    assert len({(row["doc_id"], row["shard"]) for row in sharded_rows}) == len(
        {row["doc_id"] for row in rows}
    )
    for shard in model.group_by(sharded_rows, lambda row: row["shard"]).values():
        shard.sort(
            key=lambda row: (row["doc_id"] is not None, row["doc_id"], row["slot"])
        )
        assert [row["slot"] for row in shard] == list(range(len(shard)))


def test_written_shards_and_reassigned_rows_match_shard_assignment(spark, out_dir):
    docs_df = spark.range(300).toDF("doc_id")
    write_shards(docs_df, out_dir, 4)
    stored = dict(spark.read.parquet(out_dir).collect())
    assert stored == dict(
        with_shard(docs_df.selectExpr("CAST(doc_id AS INT) AS doc_id"), 4).collect()
    )
    reassigned = dict(
        find_reassigned_rows(docs_df, 4, 6).select("doc_id", "shard").collect()
    )
    assert set(reassigned.values()) == {4, 5} and stored | reassigned == dict(
        with_shard(docs_df, 6).collect()
    )
    with pytest.raises(ValueError):
        with_shard(docs_df, 0)
