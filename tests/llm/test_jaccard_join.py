"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from rosterwire.llm.jaccard_join import JaccardJoin
from rosterwire.llm.minhash import MinHashBanding
from tests.compare import assert_same_rows
from tests.llm import corpus


def _ngrams(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def _brute_force_jaccard_join(rows: list[dict]) -> list[dict]:
    ngram_sets = [_ngrams(row["text"]) for row in rows]
    clusters = [{index} for index in range(len(rows))]
    n_links = [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(ngram_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            4, 5
        ):
            n_links[i] += 1
            n_links[j] += 1
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    class_ids = [
        min({rows[member]["doc_id"] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        {**row, "class_id": class_id, "n_links": n}
        for row, class_id, n in zip(rows, class_ids, n_links)
    ]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Build near-duplicates above, below and exactly at the threshold, a transitive chain, and edge cases."""
    rng = random.Random(1)
    texts = [corpus.prose(rng, 200)]
    for _ in range(90):
        texts.append(
            corpus.apply_random_edits(
                rng, rng.choice(texts[:20]), rng.choice([0, 1, 1, 2, 4])
            )
        )
    texts.append(corpus.prose(rng, 150))
    for _ in range(12):
        texts.append(corpus.apply_random_edits(rng, texts[-1], 3))
    passage = corpus.prose(rng, 80)
    numbered_words = [f"w{i}" for i in range(15)]
    texts += [f"{passage} {corpus.prose(rng, 25)}" for _ in range(20)]
    texts += [
        " ".join(numbered_words[:12]),
        " ".join(numbered_words[:14]),
        "Few  Words",
        "few words\n",
        "few",
    ]
    rng.shuffle(texts)
    return corpus.make_documents(texts) + corpus.edge_case_documents()


@pytest.mark.parametrize("block_rows", [3, 1024])
def test_clusters_and_link_counts_match_brute_force_for_any_block_size(
    spark, rows, block_rows
):
    assert_same_rows(
        JaccardJoin(block_rows=block_rows).classes(
            corpus.make_corpus_frame(spark, rows)
        ),
        _brute_force_jaccard_join(rows),
    )


def test_drop_duplicates_keeps_lowest_id_per_cluster(spark, rows):
    deduplicated_df = JaccardJoin().drop_duplicates(
        corpus.make_corpus_frame(spark, rows)
    )
    representatives = [
        row
        for row in _brute_force_jaccard_join(rows)
        if row["doc_id"] == row["class_id"]
    ]
    expected = {
        (row["doc_id"], row["text"]): row
        | dict.fromkeys(corpus.CONFLICTING_COLUMNS, "extra")
        for row in representatives
    }
    assert_same_rows(deduplicated_df, list(expected.values()))
    assert deduplicated_df.columns == corpus.make_corpus_frame(spark, []).columns


@pytest.fixture
def n_compared(monkeypatch) -> list[int]:
    """Record how many rows each join passes to ``applyInArrow`` for pairwise comparison."""
    original_apply = GroupedData.applyInArrow
    counts = []

    def count_and_apply(grouped, *args):
        counts.append(sum(row["count"] for row in grouped.count().collect()))
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", count_and_apply)
    return counts


def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparison(
    spark, n_compared
):
    template = corpus.prose(random.Random(2), 300)
    docs_df = corpus.make_corpus_frame(
        spark, corpus.make_documents([f"{template} {i}" for i in range(1500)])
    )
    clusters_df = JaccardJoin(block_rows=100).classes(docs_df)
    assert clusters_df.groupBy("class_id", "n_links").count().collect() == [
        (0, 1499, 1500)
    ]
    assert n_compared == [0]


def test_skewed_buckets_from_shared_boilerplate_are_split(spark, n_compared):
    rng = random.Random(3)
    passage = corpus.prose(rng, 80)
    texts = [f"{passage} {corpus.prose(rng, 20)}" for _ in range(1200)]
    docs_df = corpus.make_corpus_frame(
        spark, corpus.make_documents([*texts, f"{texts[7]} more"])
    )
    linked_df = JaccardJoin(block_rows=2).classes(docs_df).filter("n_links > 0")
    assert sorted(linked_df.collect()) == [(7, 7, 1), (1200, 7, 1)]
    # Without splitting, each text would be replicated to about 600 blocks. The remaining rows come from small buckets.
    assert n_compared[0] < 20 * len(texts)


def test_banding_recall_matches_theoretical_recall():
    pairs = [
        [" ".join(f"{pair}-{word}" for word in range(n)) for n in (84, 104)]
        for pair in range(2000)
    ]
    for banding in (MinHashBanding(3, 5), JaccardJoin().banding):
        hashes, _ = banding.hashes(
            pa.array([text for pair in pairs for text in pair]), 5
        )
        assert (hashes[::2] == hashes[1::2]).any(1).mean() == pytest.approx(
            banding.recall(0.8), abs=0.03
        )
    assert JaccardJoin().banding.recall(0.8) >= 0.99999
    with pytest.raises(ValueError):
        MinHashBanding.for_recall(0.1, 0.999, max_hashes=4)


def test_verification_of_one_candidate_group_is_distributed_across_tasks(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    candidates_df = spark.range(60).selectExpr(
        *(
            "id AS node",
            "1L AS copies",
            "0.1D AS load",
            "'the same words' AS text",
            "array(0L) AS leaders",
        ),
        *("-1L AS clique", "CAST(array() AS ARRAY<BIGINT>) AS split", "id AS family"),
    )
    verified_df = (
        JaccardJoin()
        ._verified(candidates_df)
        .selectExpr("spark_partition_id() AS task", "n_links")
    )
    links_per_task = [
        n_links for _, n_links in verified_df.groupBy("task").sum("n_links").collect()
    ]
    assert (
        sum(links_per_task) == 60 * 59
        and max(links_per_task) < sum(links_per_task) * 0.6
    )
