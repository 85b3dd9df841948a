"""Learned partitions of a vector space (Dong et al., "Learning Space Partitions for Nearest Neighbor Search", 2020).

The k-NN graph of a sample is split into balanced partitions with few edges between them. A small network is then
trained to predict the partitions of a vector's neighbours, which extends the partitioning to the whole space.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from rosterwire.llm.arrays import concat_ranges
from rosterwire.llm.training import Weights, optimize_adamw, random_weights, softmax

_N_NEIGHBOURS = 10
_SMOOTHING_PASSES, _REFINING_PASSES = 30, 8
_HIDDEN, _BATCH_ROWS, _STEPS = 128, 256, 400
_ROWS_AT_ONCE = 256


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours by cosine similarity, including itself."""
    n_nearest = min(_N_NEIGHBOURS + 1, len(vectors))
    blocks = (
        vectors[start : start + _ROWS_AT_ONCE] @ vectors.T
        for start in range(0, len(vectors), _ROWS_AT_ONCE)
    )
    return np.concatenate(
        [block.argpartition(-n_nearest)[:, -n_nearest:].copy() for block in blocks]
    )


def _upper_half_mask(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partition_ids)
    is_upper = np.empty(len(partition_ids), bool)
    is_upper[np.lexsort([values, partition_ids])] = 2 * concat_ranges(
        0, sizes
    ) >= sizes.repeat(sizes)
    return is_upper


def partition_graph(
    graph: np.ndarray, n_halvings: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition id by recursive bisection. Partition sizes differ by at most one.

    Each bisection smooths random values along the edges to approximate the Fiedler vector and splits at the median.
    It then refines the cut by moving nodes with more neighbours on the other side, keeping the halves balanced.
    """
    nodes = np.arange(len(graph)).repeat(graph.shape[1])
    src = np.append(nodes, graph)
    dst = np.append(graph, nodes)
    partition_ids = np.zeros(len(graph), np.int64)
    for _ in range(n_halvings):
        is_internal = partition_ids[src] == partition_ids[dst]
        src, dst = src[is_internal], dst[is_internal]
        degrees = np.bincount(src, minlength=len(graph)) + 1
        sizes = np.bincount(partition_ids)[partition_ids]
        values = rng.normal(size=len(graph))
        for iteration in range(_SMOOTHING_PASSES + _REFINING_PASSES):
            if iteration >= _SMOOTHING_PASSES:
                values = _upper_half_mask(values, partition_ids) - 0.5
            values = (values + np.bincount(src, values[dst], len(graph))) / degrees
            values -= np.bincount(partition_ids, values)[partition_ids] / sizes
        partition_ids = 2 * partition_ids + _upper_half_mask(values, partition_ids)
    return partition_ids


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer that predicts how likely each partition is to contain a unit vector's neighbours."""

    weights: Weights

    @classmethod
    def train(cls, vectors: np.ndarray, n_halvings: int, seed: int = 0) -> Self:
        """Train a router with ``2 ** n_halvings`` partitions on a sample of unit vectors."""
        rng, vectors, n_partitions = (
            np.random.default_rng(seed),
            vectors.astype(np.float32),
            2**n_halvings,
        )
        router = cls(
            {
                "hidden": random_weights(rng, vectors.shape[1], _HIDDEN, scale=1),
                "hidden_bias": np.zeros(_HIDDEN, np.float32),
                "output": random_weights(rng, _HIDDEN, n_partitions, scale=0.01),
                "output_bias": np.zeros(n_partitions, np.float32),
            }
        )
        if not n_halvings or not len(vectors):
            return router
        graph = build_knn_graph(vectors)
        neighbour_partitions = partition_graph(graph, n_halvings, rng)[graph]

        def compute_batch_gradients() -> Weights:
            batch = rng.integers(len(vectors), size=_BATCH_ROWS)
            hidden = router._hidden(vectors[batch])
            d_logits = softmax(router._logits(hidden), axis=1)
            np.subtract.at(
                d_logits,
                (np.arange(_BATCH_ROWS)[:, None], neighbour_partitions[batch]),
                1 / graph.shape[1],
            )
            d_hidden = d_logits @ router.weights["output"].T * (hidden > 0)
            return {
                "hidden": vectors[batch].T @ d_hidden,
                "hidden_bias": d_hidden.sum(0),
                "output": hidden.T @ d_logits,
                "output_bias": d_logits.sum(0),
            }

        optimize_adamw(router.weights, compute_batch_gradients, _STEPS, rate=0.02)
        return router

    @property
    def n_parts(self) -> int:
        return len(self.weights["output_bias"])

    @property
    def n_dimensions(self) -> int:
        return len(self.weights["hidden"])

    def _hidden(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(
            vectors @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )

    def _logits(self, hidden: np.ndarray) -> np.ndarray:
        return hidden @ self.weights["output"] + self.weights["output_bias"]

    def likeliest(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return the ``top_k`` partitions for each unit vector, in descending order of probability."""
        return np.argsort(-self._logits(self._hidden(vectors)), axis=1, kind="stable")[
            :, :top_k
        ]
