"""Training utilities for small models: size-bounded stratified sampling and gradient descent in NumPy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from rosterwire.llm.frames import sanitize_utf8

Weights = dict[str, np.ndarray]

_N_HASH_BUCKETS = 1 << 40
# Adam's default decay rates (beta1, beta2) for the first and second moments of the gradients.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> tuple[pa.Array, pa.Array]:
    """Sample whole texts and their labels by ID hash, so the sample and its order are deterministic.

    ``max_rows`` and ``max_bytes`` are split equally across labels; a text over the per-label byte budget is skipped.
    Null labels and IDs are dropped, null texts become empty strings, and texts are deduplicated within each label.
    IDs are sampled first to avoid shuffling the text of unsampled documents.
    """
    valid_labels = labels.select(
        col(id_col).alias("id"), col(label_col).alias("label")
    ).dropna()
    label_counts = (
        valid_labels.groupBy("label").count().orderBy("label").take(max_rows + 1)
    )
    if len(label_counts) > max_rows:
        raise ValueError(
            f"{label_col} has more values than a sample of {max_rows} rows can hold"
        )
    if not label_counts:
        return pa.array([], pa.string()), pa.array([], pa.int32())
    row_budget = max_rows // len(label_counts)
    byte_budget = max_bytes // len(label_counts)

    count_by_label = create_map(*(lit(value) for row in label_counts for value in row))
    hashed = valid_labels.withColumn(
        "draw", pmod(xxhash64("id"), lit(_N_HASH_BUCKETS)) / _N_HASH_BUCKETS
    )
    candidates = hashed.filter(
        col("draw") * count_by_label[col("label")] < 2 * row_budget + 20
    ).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "id"))
    sampled_ids = candidates.withColumn("rank", rank).filter(col("rank") <= row_budget)

    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        broadcast(sampled_ids), "id"
    )
    texts = texts.withColumn("text", coalesce(sanitize_utf8("text"), lit("")))
    deduplicated = texts.groupBy("label", "text").agg(F.min("rank").alias("rank"))
    n_bytes = octet_length("text")
    window = Window.partitionBy("label").orderBy("rank", "text")
    within_budget = (row_number().over(window) <= row_budget) & (
        F.sum(n_bytes).over(window) <= byte_budget
    )
    sample = (
        deduplicated.filter(n_bytes <= byte_budget)
        .withColumn("fits", within_budget)
        .filter("fits")
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in ("rank", "label", "text")])
    return sample["text"].combine_chunks(), sample["label"].combine_chunks()


def binarize_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return IDs with 0/1 labels. Non-zero numbers and true map to 1."""
    return labels.select(
        id_col, (col(label_col).cast("double") != 0).cast("int").alias(label_col)
    )


def sample_balanced_batch(
    rng: np.random.Generator, labels: np.ndarray, batch_size: int
) -> np.ndarray:
    """Sample an equal number of row indices for each class in ``labels``."""
    classes = np.unique(labels)
    return np.concatenate(
        [
            rng.choice(np.flatnonzero(labels == label), batch_size // len(classes))
            for label in classes
        ]
    )


def random_weights(rng: np.random.Generator, *shape: int, scale: float) -> np.ndarray:
    return rng.normal(0, scale, shape).astype(np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def segment_sum(
    values: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> np.ndarray:
    """Sum the rows of ``values`` by segment ID."""
    return np.stack(
        [np.bincount(segment_ids, column, n_segments) for column in values.T], axis=1
    ).astype(values.dtype)


def optimize_adamw(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    n_steps: int,
    rate: float,
    decay: float = 0,
) -> None:
    """Update weights in place using Adam with decoupled weight decay. The learning rate decays linearly to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, n_steps + 1):
        step_rate = rate * (1 - (step - 1) / n_steps)
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        for name, gradient in gradient_fn().items():
            first_moments[name] += (1 - _MEAN_DECAY) * (gradient - first_moments[name])
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                gradient * gradient - second_moments[name]
            )
            direction = (
                bias_correction
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-6)
            )
            weights[name] -= step_rate * (direction + decay * weights[name])
