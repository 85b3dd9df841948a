"""Approximate nearest neighbour search by cosine similarity, over learned partitions (:mod:`rosterwire.llm.router`).

Each row is stored in the partition that the router scores highest for it. A query probes several of its top
partitions and is scored exactly against all their rows. The number of probes needed for a given recall is
calibrated against brute force, so the search adapts to how well the vectors cluster.
"""

import logging
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from rosterwire.llm.arrays import binary_array, list_array, concat_ranges, find_runs
from rosterwire.llm.frames import ship_package_to_workers
from rosterwire.llm.router import Router
from rosterwire.workspace import materialize

log = logging.getLogger(__name__)

_NEIGHBOUR_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, probe INT"
_MIN_SAMPLE_ROWS_PER_PART = 16
_MIN_BLOCK_ROWS = 512
_BATCH_COSINES = 2**21
# Well above the rounding error of a matrix product, which could otherwise push a true neighbour out of the top k.
_SCORE_TOLERANCE = 1e-9


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(vector_col).cast("array<double>")
    rows = df.select(col(id_col).cast("long").alias("id"), vector.alias("vector"))
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(vectors: DataFrame, n_dimensions: int) -> DataFrame:
    return (
        vectors.filter(size("vector") == n_dimensions)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_scaled_matrix(
    vectors: pa.ListArray, n_dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, each scaled by a power of two to avoid overflow while preserving cosines."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), n_dimensions)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(1))


def _to_unit_vectors(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(vectors, n_dimensions)
    return matrix / norms[:, None]


def _route_to_partitions(df: DataFrame, router: Router, n_probes: int) -> DataFrame:
    """Explode each row over its ``n_probes`` most probable partitions, with ``probe`` as the zero-based rank."""
    ship_package_to_workers(df.sparkSession)

    def route(vectors: pa.Array) -> pa.Array:
        partitions = router.likeliest(
            _to_unit_vectors(vectors, router.n_dimensions), n_probes
        )
        return list_array(
            partitions.ravel().astype(np.int32),
            np.full(len(partitions), partitions.shape[1]),
        )

    return df.select(
        "*", posexplode(arrow_udf(route, "ARRAY<INT>")("vector")).alias("probe", "part")
    )


def _first_n_per_group(groups: np.ndarray, order: np.ndarray, n: int) -> np.ndarray:
    """Return the first ``n`` indices of each group from ``order``, which must keep groups contiguous."""
    return order[concat_ranges(0, find_runs(groups[order])[1]) < n]


def _rerank(queries: pa.Table, rows: pa.Table, n_dimensions: int, k: int) -> pa.Table:
    """Return the ``k`` nearest rows in a block for each query."""
    query_ids = queries["id"].to_numpy()
    ids = rows["id"].to_numpy()
    query_vectors, query_norms = _to_scaled_matrix(
        queries["vector"].combine_chunks(), n_dimensions
    )
    vectors, norms = _to_scaled_matrix(rows["vector"].combine_chunks(), n_dimensions)

    # Among duplicate vectors only the lowest ids can make the top k. Keep one extra, as one may be the query's own.
    groups = (
        binary_array(vectors.ravel(), n_dimensions * np.arange(len(ids) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    candidates = _first_n_per_group(groups, np.lexsort([ids, groups]), k + 1)
    ids, vectors, norms = ids[candidates], vectors[candidates], norms[candidates]

    pairs = [np.empty((2, 0), np.int64)]
    batch_size = _BATCH_COSINES // (len(ids) + 1) + 1
    for start in range(0, len(query_ids) if len(ids) else 0, batch_size):
        batch = slice(start, start + batch_size)
        cosines = (query_vectors[batch] / query_norms[batch, None]) @ (
            vectors.T / norms
        )
        cosines[query_ids[batch, None] == ids] = -np.inf
        kth_best = np.partition(cosines, -min(k, len(ids)))[:, -min(k, len(ids)), None]
        pairs.append(
            np.stack((cosines > kth_best - _SCORE_TOLERANCE).nonzero()) + [[start], [0]]
        )

    # Rescore the shortlist with a formula whose rounding doesn't depend on row position, so that ties are exact.
    query_idx, row_idx = np.hstack(pairs)
    batches = np.array_split(
        np.arange(len(query_idx)), len(query_idx) * n_dimensions // _BATCH_COSINES + 1
    )
    products = np.concatenate(
        [
            (query_vectors[query_idx[batch]] * vectors[row_idx[batch]]).sum(1)
            for batch in batches
        ]
    )
    scores = products / (query_norms[query_idx] * norms[row_idx])
    top_k = _first_n_per_group(
        query_idx, np.lexsort([ids[row_idx], -scores, query_idx]), k
    )
    neighbours = {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": ids[row_idx[top_k]],
        "score": scores[top_k],
    }
    return pa.table(neighbours | {"probe": queries["probe"].take(query_idx[top_k])})


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of all valid vectors, partitioned by ``part``. Large partitions are searched in parallel blocks.

    Rows are excluded, both as neighbours and as queries, if their integer id is null, or if their vector is null, is
    zero, contains a null or non-finite value, or doesn't have the most common length. Rows are deduplicated by id,
    keeping the lexicographically smallest vector.
    """

    router: Router
    rows: DataFrame
    blocks_per_part: tuple[int, ...]
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_sample_rows: int = 8192,
        block_values: int = 2**22,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> Self:
        """Fit the router on at most ``max_sample_rows`` rows, and index every row. Other columns are ignored.

        The number of partitions is about half the square root of the row count, limited by the number of distinct
        vectors in the sample. A block of rows or queries holds at most about ``block_values`` values.
        """
        valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
        length_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
        n_dimensions, n_rows = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        rows = materialize(_deduplicate_by_id(valid_vectors, n_dimensions))

        sample_key = pmod(xxhash64("id"), lit(n_rows + 1))
        sample = (
            rows.filter(sample_key < max_sample_rows)
            .orderBy(sample_key, "id")
            .limit(max_sample_rows)
            .toArrow()
        )
        unit_vectors = np.unique(
            _to_unit_vectors(sample["vector"].combine_chunks(), n_dimensions), axis=0
        )
        n_parts = max(
            1,
            min(
                math.isqrt(n_rows // 2), len(unit_vectors) // _MIN_SAMPLE_ROWS_PER_PART
            ),
        )
        router = Router.train(unit_vectors, n_halvings=n_parts.bit_length() - 1)

        indexed = materialize(_route_to_partitions(rows, router, 1).drop("probe"))
        sizes = dict(indexed.groupBy("part").count().collect())
        block_rows = max(1, block_values // n_dimensions)
        target_block_rows = min(
            block_rows, max(_MIN_BLOCK_ROWS, n_rows // router.n_parts)
        )
        n_blocks = tuple(
            max(1, round(sizes.get(part, 0) / target_block_rows))
            for part in range(router.n_parts)
        )
        return cls(router, indexed, n_blocks, block_rows)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        n_probes: int | None = None,
        max_trial_queries: int = 256,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, one-based ``rank``, ``vec_id`` and exact ``score``.

        The row with the query's own id is excluded, and ties are broken by lowest id. Unless ``n_probes`` is given, up
        to ``max_trial_queries`` queries are first run by brute force to estimate the number of probes needed to reach
        ``recall``. A query with fewer than ``k`` results is retried against all partitions, so it returns fewer only
        if the index has too few candidates.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                "ask for at least one neighbour, and for a recall in (0, 1]"
            )
        valid_queries = materialize(
            _deduplicate_by_id(
                _filter_valid_vectors(queries, id_col, vector_col),
                self.router.n_dimensions,
            )
        )
        n_probes = n_probes or self._probes_needed(
            valid_queries, k, recall, max_trial_queries
        )
        n_queries = valid_queries.count()
        neighbours = materialize(self._nearest(valid_queries, n_queries, k, n_probes))

        complete_ids = neighbours.filter(col("rank") == k).select("query_id")
        if n_incomplete := n_queries - complete_ids.count():
            incomplete_queries = valid_queries.join(
                complete_ids.toDF("id").hint("merge"), "id", "left_anti"
            )
            retried = self._nearest(
                incomplete_queries, n_incomplete, k, self.router.n_parts
            )
            neighbours = neighbours.join(
                complete_ids.hint("merge"), "query_id", "left_semi"
            ).unionByName(retried)
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _probes_needed(
        self, queries: DataFrame, k: int, recall: float, n_trials: int
    ) -> int:
        # Deduplicate first: identical vectors match on the first probe and would inflate the recall estimate.
        distinct = queries.groupBy("vector").agg(F.min("id").alias("id"))
        trials = distinct.orderBy(xxhash64(lit("trial"), "id")).limit(n_trials)
        by_probe = dict(
            self._nearest(trials, n_trials, k, self.router.n_parts)
            .groupBy("probe")
            .count()
            .collect()
        )
        cum_hits = np.cumsum(
            [by_probe.get(probe, 0) for probe in range(self.router.n_parts)]
        )
        n_probes = int(cum_hits.searchsorted(recall * cum_hits[-1])) + 1
        log.info(
            "%d of %d parts hold %d of %d true neighbours",
            n_probes,
            len(cum_hits),
            *cum_hits[[n_probes - 1, -1]],
        )
        return n_probes

    def _nearest(
        self, queries: DataFrame, n_queries: int, k: int, n_probes: int
    ) -> DataFrame:
        """Return each query's top ``k`` by cogrouping each query block with each block of the partitions it probes."""
        n_row_blocks = get(lit(np.array(self.blocks_per_part)), col("part"))
        n_query_blocks = lit(max(1, math.ceil(n_queries / self.block_rows))).cast(
            "long"
        )

        def salt_and_replicate(
            df: DataFrame,
            salt_col: str,
            n_salts: Column,
            copy_col: str,
            n_copies: Column,
        ) -> DataFrame:
            salted = df.withColumn(
                salt_col, pmod(xxhash64(lit(salt_col), "id"), n_salts)
            )
            return salted.withColumn(
                copy_col, explode(sequence(lit(0).cast("long"), n_copies - 1))
            )

        probes = salt_and_replicate(
            _route_to_partitions(queries, self.router, n_probes),
            "query_block",
            n_query_blocks,
            "row_block",
            n_row_blocks,
        )
        indexed = salt_and_replicate(
            self.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
        n_dimensions = self.router.n_dimensions
        keys = ("part", "row_block", "query_block")

        def rerank(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _rerank(query_block, row_block, n_dimensions, k)

        candidates = (
            probes.groupBy(*keys)
            .cogroup(indexed.groupBy(*keys))
            .applyInArrow(rerank, _NEIGHBOUR_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)
