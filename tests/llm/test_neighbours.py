"""Tests for approximate nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pytest

from rosterwire.llm.neighbours import NeighbourIndex
from rosterwire.llm.queries import nearest_embeddings
from rosterwire.llm.router import Router, partition_graph, build_knn_graph
from tests.compare import rows_of, read_table_rows
from tests.llm import corpus

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def _cosine(left, right) -> float:
    return math.fsum(a * b for a, b in zip(left, right)) / (
        math.hypot(*left) * math.hypot(*right)
    )


def _brute_force_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[int]:
    candidate_ids = vectors.keys() - {query_id}
    return sorted(
        candidate_ids,
        key=lambda vec_id: (-_cosine(vectors[query_id], vectors[vec_id]), vec_id),
    )[:k]


def _ranked_neighbour_ids(results: list[dict], query_id: int) -> list[int]:
    ranked = sorted(
        (row["rank"], row["vec_id"]) for row in results if row["query_id"] == query_id
    )
    assert [rank for rank, _ in ranked] == list(range(1, len(ranked) + 1))
    return [vec_id for _, vec_id in ranked]


def test_recall_and_exact_scores_on_sample_embeddings(spark, given_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(given_dir("sf0.1"), "embeddings")
    }
    results = rows_of(nearest_embeddings(spark, given_dir("sf0.1")))
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert len(results) == 5 * len(query_ids)
    n_correct = sum(
        len(
            {*_ranked_neighbour_ids(results, query_id)}
            & {*_brute_force_neighbours(vectors, query_id, 5)}
        )
        for query_id in query_ids
    )
    assert n_correct >= 0.9 * len(results)
    for row in results:
        assert row["score"] == pytest.approx(
            _cosine(vectors[row["query_id"]], vectors[row["vec_id"]]), abs=1e-14
        )


def test_partitions_are_balanced_and_colocate_neighbours():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(32, 16)).repeat(32, axis=0) + rng.normal(
        0, 0.2, (1024, 16)
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_knn_graph(unit_vectors)
    partition_ids = partition_graph(graph, 4, rng)
    assert (
        set(np.bincount(partition_ids)) == {64}
        and (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8
    )
    probed = Router.train(unit_vectors, 4).likeliest(unit_vectors, 2)
    assert (probed[graph, 0][:, :, None] == probed[:, None]).any(2).mean() > 0.95


def test_ties_break_by_lowest_id_when_duplicate_vectors_span_blocks(spark):
    points = np.random.default_rng(2).normal(size=(300, 7))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = corpus.make_corpus_frame(
        spark, list(vectors.items()), EMBEDDINGS_SCHEMA
    )
    index = NeighbourIndex.build(embeddings_df, block_values=7 * 20)
    assert max(index.blocks_per_part) >= 5
    results = rows_of(
        index.search(embeddings_df.filter("vec_id < 45"), k=4, recall=1.0)
    )
    assert all(
        _ranked_neighbour_ids(results, query_id)
        == _brute_force_neighbours(vectors, query_id, 4)
        for query_id in range(45)
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (2, [-1e-200, 0.0]),
        (3, [0.0, 2.0]),
        (3, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    embeddings_df = corpus.make_corpus_frame(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
        EMBEDDINGS_SCHEMA,
    )
    results = rows_of(NeighbourIndex.build(embeddings_df).search(embeddings_df, k=5))
    assert {row["query_id"] for row in results} == {0, 1, 2, 3} and len(results) == 12
    scores = {row["vec_id"]: row["score"] for row in results if row["query_id"] == 0}
    assert scores == pytest.approx(
        {1: 0.5**0.5, 3: 0.0, 2: -1.0}
    ) and _ranked_neighbour_ids(results, 0) == [1, 3, 2]
