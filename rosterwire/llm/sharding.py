"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no assignment table is needed. When shards are added,
rows move only to the new shards, and only as many as are needed to rebalance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from rosterwire.llm.frames import ship_package_to_workers, with_prefix_sum

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each 64-bit key's shard: the last value below ``n_shards`` in an increasing sequence seeded by the key."""
    shards = np.zeros(len(keys), np.int32)
    active_rows = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_rows):
        states = states * _LCG_MULTIPLIER + np.uint64(1)
        targets = (shards[active_rows] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = targets < n_shards
        active_rows = active_rows[in_range]
        states = states[in_range]
        shards[active_rows] = targets[in_range]
    return shards


def _shard_expr(df: DataFrame, key_col: str, n_shards: int) -> Column:
    if not 1 <= n_shards < 2**31:
        raise ValueError("the number of shards must be positive and fit an int")
    ship_package_to_workers(df.sparkSession)

    def assign_shards(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    return arrow_udf(assign_shards, "int")(xxhash64(col(key_col).cast("string")))


def with_shard(
    df: DataFrame, n_shards: int, key_col: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add or replace the column ``name`` with each row's zero-based shard id, without a shuffle.

    Keys are hashed as strings, so widening the key type does not reassign rows. Equal keys map to the same shard, as
    do all null keys.
    """
    return df.withColumn(name, _shard_expr(df, key_col, n_shards))


def with_slots(sharded_df: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Add or replace ``slot``, a contiguous zero-based row number within each ``shard``, ordered by key.

    Null keys sort first, and rows with equal keys get adjacent slots. Avoids sorting a whole shard in a single task.
    """
    return with_prefix_sum(sharded_df, "slot", lit(1), ["shard"], [key_col])


def find_reassigned_rows(
    df: DataFrame, old_n_shards: int, new_n_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``old_shard`` and new ``shard``."""
    shard_cols = {
        "old_shard": _shard_expr(df, key_col, old_n_shards),
        "shard": _shard_expr(df, key_col, new_n_shards),
    }
    return df.withColumns(shard_cols).filter(col("old_shard") != col("shard"))


def write_shards(
    df: DataFrame, path: str, n_shards: int, key_col: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by ``shard``. Large shards are split across multiple write tasks."""
    with_shard(df, n_shards, key_col).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
