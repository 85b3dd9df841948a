"""Compute each person's exact top-N companions without enumerating all pairs on large legs.

A typical leg has a handful of members, so its pairs are counted directly. A standby list may contain
much of the staff. People with the same set of large legs (a *leg set*) are interchangeable on those legs,
so only the smallest staff codes of each leg set can rank, and leg sets are compared instead of people.
Leg sets that may share several legs are compared in bounded blocks, each returning only its top matches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.schema import LEG_COLUMNS
from rosterwire.workspace import materialize, materialize_for_join

MAX_PAIRWISE_CREW_SIZE = 64
LEG_SETS_PER_BLOCK = 2000


def _top_n_per_key(
    df: DataFrame, n: int, key: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Spark applies the per-key limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def _pairs_on_small_legs(members: DataFrame) -> DataFrame:
    crews = aggregate_for_skew_join(
        members, LEG_COLUMNS, collect_list("staff_code").alias("crew")
    )
    pairs = crews.select(explode("crew").alias("staff_code"), "crew").select(
        "staff_code", explode("crew").alias("colleague_code")
    )
    return pairs.withColumn("n_shared", lit(1))


def _intersection_size(left: str, right: str) -> Column:
    return coalesce(array_size(array_intersect(left, right)), lit(0))


def _explode_legs(
    df: DataFrame, legs_col: str, n_skipped: Column | int = 0
) -> DataFrame:
    """Explode each leg set into one row per ``leg``, skipping its ``n_skipped`` largest legs."""
    return df.withColumn(
        "leg", explode(F.slice(legs_col, 1, size(legs_col) - n_skipped))
    )


def _top_colleagues_per_block(
    leg_sets: DataFrame, colleagues: DataFrame, n: int, block_circles: int
) -> DataFrame:
    """For each leg set, return the top ``n`` by ``overlap`` from each block of colleagues on its ``leg``."""
    n_blocks = aggregate_for_skew_join(
        colleagues, ["leg"], ceil(count("*") / block_circles).alias("n_blocks")
    )

    def assign_blocks(
        df: DataFrame, key: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucketed = df.join(n_blocks.hint("merge"), "leg").withColumn(
            hash_axis, pmod(xxhash64(key), "n_blocks")
        )
        replicated = bucketed.withColumn(
            replica_axis, explode(sequence(lit(0).cast("long"), col("n_blocks") - 1))
        )
        return replicated.select(
            *df.columns, array("leg", "row", "column").alias("block")
        )

    def find_top_matches(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("colleague_code")
        sides = [
            queries["legs"].combine_chunks(),
            candidates["colleague_legs"].combine_chunks(),
        ]
        common_legs = np.intersect1d(*(side.flatten() for side in sides))
        overlaps = np.zeros((len(queries), len(candidates)), np.float32)
        for leg_chunk in np.array_split(common_legs, len(common_legs) // 1000 + 1):
            incidence_matrices = [
                np.zeros((len(side), len(leg_chunk)), np.float32) for side in sides
            ]
            for side, matrix in zip(sides, incidence_matrices):
                row_indices = side.value_parent_indices().to_numpy()
                leg_ids = side.flatten().to_numpy()
                in_chunk = np.isin(leg_ids, leg_chunk)
                matrix[
                    row_indices[in_chunk], leg_chunk.searchsorted(leg_ids[in_chunk])
                ] = 1
            overlaps += incidence_matrices[0] @ incidence_matrices[1].T
        top_indices = np.argsort(-overlaps, axis=1, kind="stable")[:, :n]
        query_rows = np.arange(len(queries)).repeat(top_indices.shape[1])
        candidate_rows = top_indices.ravel()
        matches = {
            "legs": sides[0].take(query_rows),
            "colleague_code": candidates["colleague_code"].take(candidate_rows),
        }
        return pa.table(
            matches | {"overlap": overlaps[query_rows, candidate_rows].astype(np.int32)}
        )

    queries = assign_blocks(leg_sets, "legs", "row", "column")
    candidates = assign_blocks(colleagues, "colleague_code", "column", "row")
    schema = "legs ARRAY<BIGINT>, colleague_code STRING, overlap INT"
    return (
        queries.groupBy("block")
        .cogroup(candidates.groupBy("block"))
        .applyInArrow(find_top_matches, schema)
    )


def _top_colleagues_per_leg_set(
    leg_sets: DataFrame, n: int, block_circles: int
) -> DataFrame:
    """For each leg set, return the ``n`` people who share the most large legs with it.

    Among people sharing a single leg, only that leg's smallest staff codes can rank, so these seed the result.
    Anyone else must share several legs, and at least as many as the lowest-ranked seed. They must therefore share
    one of the set's smaller legs, so only those are searched (prefix filtering).
    """
    candidates = _top_n_per_key(leg_sets, n, "legs", "staff_code")
    candidates = materialize(
        candidates.selectExpr("staff_code AS colleague_code", "legs AS colleague_legs")
    )
    smallest_codes = _top_n_per_key(
        _explode_legs(candidates, "colleague_legs"), n, "leg", "colleague_code"
    ).drop("place")
    seed_matches = _explode_legs(leg_sets.select("legs").distinct(), "legs").join(
        smallest_codes.hint("merge"), "leg"
    )

    def keep_top_n(scored: DataFrame) -> DataFrame:
        return _top_n_per_key(
            scored.distinct(), n, "legs", desc("overlap"), "colleague_code"
        ).drop("place")

    overlap = _intersection_size("legs", "colleague_legs").alias("overlap")
    top_matches = materialize(
        keep_top_n(seed_matches.select("legs", "colleague_code", overlap))
    )
    # Fewer than n matches means that everyone who shares a leg with the set has already been found.
    thresholds = top_matches.groupBy("legs").agg(
        F.min("overlap").alias("needed"), count("*").alias("n_found")
    )
    unresolved = thresholds.filter((col("n_found") == n) & (size("legs") > 1))
    if not unresolved.isEmpty():
        prefix_legs = _explode_legs(
            unresolved, "legs", greatest(lit(1), col("needed") - 1)
        ).select("legs", "leg")
        block_matches = _top_colleagues_per_block(
            prefix_legs,
            _explode_legs(candidates, "colleague_legs", 1),
            n,
            block_circles,
        )
        top_matches = materialize(keep_top_n(top_matches.unionByName(block_matches)))
    return top_matches.drop("overlap")


def _count_shared_legs(pairs: DataFrame) -> DataFrame:
    non_self_pairs = pairs.filter(col("staff_code") != col("colleague_code"))
    return non_self_pairs.groupBy("staff_code", "colleague_code").agg(
        F.sum("n_shared").alias("n_shared")
    )


def _with_large_legs(
    pairs: DataFrame, large_leg_members: DataFrame, n: int, block_circles: int
) -> DataFrame:
    """Add companions found only on large legs, and include shared large legs in every pair's count."""
    legs_by_size = sort_array(collect_list(struct("crew_size", "leg")))["leg"]
    leg_sets = materialize(
        large_leg_members.groupBy("staff_code").agg(legs_by_size.alias("legs"))
    )
    # Fetch n + 1, because a person may be among the top matches of their own leg set.
    top_matches = _top_colleagues_per_leg_set(leg_sets, n + 1, block_circles).hint(
        "merge"
    )
    large_leg_pairs = leg_sets.join(top_matches, "legs").select(
        "staff_code", "colleague_code", lit(0).alias("n_shared")
    )
    pair_counts = _count_shared_legs(pairs.unionByName(large_leg_pairs))
    with_leg_sets = pair_counts.join(leg_sets.hint("merge"), "staff_code", "left").join(
        leg_sets.toDF("colleague_code", "colleague_legs").hint("merge"),
        "colleague_code",
        "left",
    )
    return with_leg_sets.select(
        "staff_code",
        "colleague_code",
        (col("n_shared") + _intersection_size("legs", "colleague_legs")).alias(
            "n_shared"
        ),
    )


def top_companions(
    members: DataFrame,
    n: int,
    max_pairwise_crew_size: int = MAX_PAIRWISE_CREW_SIZE,
    block_circles: int = LEG_SETS_PER_BLOCK,
) -> DataFrame:
    """Return the ``n`` colleagues who share the most legs with each ``staff_code``; ties go to the smaller code.

    ``max_pairwise_crew_size`` is the threshold between pairwise counting and leg set comparison, and
    ``block_circles`` is the block size that bounds the work per task. Neither affects the result.
    """
    members = materialize(members.select(*LEG_COLUMNS, "staff_code").distinct())
    sizes = (
        members.groupBy(*LEG_COLUMNS)
        .agg(count("*").alias("crew_size"))
        .filter(col("crew_size") > max_pairwise_crew_size)
    )
    large_legs, hint = materialize_for_join(
        sizes.withColumn("leg", monotonically_increasing_id())
    )
    if large_legs.isEmpty():
        pair_counts = _count_shared_legs(_pairs_on_small_legs(members))
    else:
        pairs = _pairs_on_small_legs(
            members.join(large_legs.hint(hint), list(LEG_COLUMNS), "left_anti")
        )
        pair_counts = _with_large_legs(
            pairs,
            members.join(large_legs.hint(hint), list(LEG_COLUMNS)),
            n,
            block_circles,
        )
    top_pairs = _top_n_per_key(
        pair_counts, n, "staff_code", desc("n_shared"), "colleague_code"
    )
    return top_pairs.select("staff_code", "place", "colleague_code", "n_shared")
