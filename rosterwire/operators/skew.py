"""Support for joining rows to per-key aggregates when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` in a form that is eligible for a skew join.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a
    shuffle. A plain ``groupBy`` is already partitioned by its keys and is not shuffled again, so all rows
    of a hot key go to one task. Grouping by a struct of the keys forces Spark to reshuffle the small result.
    """
    keyed = df.withColumn("_key", struct(*keys))
    aggregated = (
        keyed.groupBy("_key").agg(*aggregates)
        if aggregates
        else keyed.select("_key").distinct()
    )
    return aggregated.select("_key.*", *aggregated.columns[1:])
