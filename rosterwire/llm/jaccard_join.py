"""Similarity self-join on word n-grams using MinHash LSH, and near-duplicate removal built on it.

1. Identical texts are deduplicated into one node with a copy count.
2. Nodes are shuffled by band hash, without their texts. The lowest node in a bucket is its leader, and all buckets
   with the same leader form a neighbourhood, so a text that collides with the same nodes in many bands is shuffled once.
3. Each neighbourhood is split into blocks of bounded size, and each block pair is verified in its own task using the
   full n-gram sets. A node pair is verified only for the first band it shares. Tasks return link counts and a
   spanning forest, never the pairs.
4. In a multi-block neighbourhood, nodes very close to the same pivot are similar to each other by the triangle
   inequality. They form a clique whose links are counted without pairwise comparisons.
5. A neighbourhood that still has many blocks, e.g. because unrelated documents share a passage, is split into
   families by prefix filtering. Similar texts must share one of their rarest n-grams (Bayardo et al., 2007), so no
   link is lost.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    explode_outer,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from rosterwire.llm.arrays import list_array, struct_array
from rosterwire.llm.frames import digest, sanitize_utf8, with_arrow_columns
from rosterwire.llm.minhash import MinHashBanding, ngram_sets, intersection_sizes
from rosterwire.operators.components import component_roots
from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.workspace import materialize, temporary_steps

# Sentinel for a missing leader, clique or family; node ids are never negative.
_NONE = -1
# Computing families shuffles about as much data as replicating each text to this many blocks.
_MIN_BLOCKS_TO_SPLIT = 8
# A pivot is replicated to this many tasks per block of its neighbourhood, capped at the shuffle partition count.
_SALTS_PER_BLOCK = 32


def _connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _candidate_pairs(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the candidate pairs assigned to this block pair."""
    block = members["block"].to_numpy()
    clique = members["clique"].to_numpy()
    leader, low, high = (members[name][0].as_py() for name in ("leader", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    pending = (clique[left, None] != clique[right]) | (clique[right] == _NONE)
    if low == high:
        pending &= left[:, None] < right

    bands = (
        members["leaders"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(members), -1)
        .T
    )
    assigned = np.zeros_like(pending)
    for leaders in bands[(bands != _NONE).sum(1) > 1]:
        collisions = (
            pending
            & (leaders[left, None] == leaders[right])
            & (leaders[right] != _NONE)
        )
        assigned |= collisions & (leaders[right] == leader)
        pending ^= collisions
        if not pending.any():
            break
    left_idx, right_idx = assigned.nonzero()
    return left[left_idx], right[right_idx]


@dataclass(frozen=True)
class JaccardJoin:
    """Links two documents if the Jaccard similarity of their word n-gram sets is at least ``similarity``.

    Words are split on ASCII whitespace and lower-cased. A text with fewer than ``n`` words has one n-gram;
    a null or blank text has none and is never linked. N-grams are compared by their 64-bit hashes.

    Every link is verified. A pair exactly at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability. ``block_rows`` and ``block_bytes`` limit how much data a task compares at once.
    """

    n: int = 5
    similarity: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 160
    block_rows: int = 1024
    block_bytes: int = 4 * 1024 * 1024
    id_col: str = "doc_id"
    text_col: str = "text"

    @property
    def banding(self) -> MinHashBanding:
        return MinHashBanding.for_recall(self.similarity, self.recall, self.max_hashes)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``class_id`` and ``n_links`` for each row of ``docs``.

        A class is a connected component of the similarity graph, identified by its lowest non-null id.
        ``n_links`` counts the other rows similar to this one, including exact copies and duplicate rows.
        Other input columns are ignored, and empty input gives an empty result.
        """
        with temporary_steps() as persist:
            signatures = self._signed(docs)
            nodes = self._linked_nodes(docs, signatures)
            class_ids = aggregate_for_skew_join(
                nodes, ["root"], F.min("id").alias("class_id")
            )
            labelled = nodes.join(class_ids.hint("merge"), "root").select(
                "digest", "class_id", "n_links"
            )
            joined = signatures.select("id", "digest").join(
                labelled.hint("merge"), "digest", "left"
            )
            class_id = coalesce("class_id", "id")
            n_links = coalesce("n_links", lit(0))
            return persist(
                joined.select("id", class_id, n_links).toDF(
                    self.id_col, "class_id", "n_links"
                )
            )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the lowest id in each class, with all its columns. Rows without words are always kept.

        Null ids sort last. Ties between different texts with the same id are broken deterministically.
        """
        sort_key = struct(isnull("id"), "id", "digest")
        with temporary_steps() as persist:
            nodes = self._linked_nodes(docs, self._signed(docs))
            canonical = persist(
                nodes.groupBy("root")
                .agg(min_by("digest", sort_key).alias("digest"))
                .select("digest")
            )

        has_words = coalesce(F.col(self.text_col).rlike(r"\S"), lit(False))
        keys = F.col(self.id_col).alias("id"), self._digest()
        keyed = docs.filter(has_words).select(struct("*").alias("row"), *keys)
        distinct = keyed.groupBy("digest").agg(min_by("row", sort_key).alias("row"))
        deduplicated = distinct.join(
            canonical.hint("merge"), "digest", "left_semi"
        ).select("row.*")
        return deduplicated.union(docs.filter(~has_words))

    def _digest(self) -> Column:
        return digest(coalesce(F.col(self.text_col).cast("string"), lit(""))).alias(
            "digest"
        )

    def _signed(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``id``, ``digest``, ``bands`` and ``load`` (fraction of a block), without its text."""
        banding = self.banding

        def compute_band_hashes(texts: pa.Array) -> pa.StructArray:
            hashes, has_words = banding.hashes(texts, self.n)
            return struct_array(
                bands=list_array(hashes.ravel(), has_words * banding.bands)
            )

        load = greatest(
            lit(1 / self.block_rows), octet_length(self.text_col) / self.block_bytes
        )
        columns = (
            F.col(self.id_col).alias("id"),
            self._digest(),
            least(load, lit(1.0)).alias("load"),
        )
        texts = docs.select(*columns, sanitize_utf8(self.text_col).alias("text"))
        return materialize(
            with_arrow_columns(
                texts, compute_band_hashes, "bands ARRAY<BIGINT>", F.col("text")
            ).drop("text")
        )

    def _linked_nodes(self, docs: DataFrame, signatures: DataFrame) -> DataFrame:
        """Return the ``digest``, lowest ``id``, component ``root`` and ``n_links`` of each distinct text with words."""
        first_values = (first(name).alias(name) for name in ("load", "bands"))
        by_text = signatures.filter(F.size("bands") > 0).groupBy("digest")
        distinct = by_text.agg(
            F.min("id").alias("id"), count("*").alias("copies"), *first_values
        )
        nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))

        candidates = self._with_families(
            self._with_cliques(self._candidates(docs, nodes))
        )
        clique_members = candidates.filter(F.col("clique") != _NONE).select(
            "node", "clique", "copies"
        )
        totals = aggregate_for_skew_join(
            clique_members, ["clique"], F.sum("copies").alias("total")
        ).hint("merge")
        clique_links = clique_members.join(totals, "clique").select(
            "node", "clique", F.col("total") - F.col("copies")
        )
        links = materialize(self._verified(candidates).union(clique_links))

        counts = (
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")).hint("merge")
        )
        roots = component_roots(links, "node", "peer").hint("merge")
        n_links = F.col("copies") - 1 + coalesce("n_links", lit(0))
        columns = (
            "digest",
            "id",
            coalesce("root", "node").alias("root"),
            n_links.alias("n_links"),
        )
        return materialize(
            nodes.join(counts, "node", "left")
            .join(roots, "node", "left")
            .select(*columns)
        )

    def _candidates(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share a bucket with another node, with their ``text`` and per-band ``leaders``."""
        banded = nodes.select("node", posexplode("bands").alias("band", "bucket"))
        buckets = aggregate_for_skew_join(
            banded, ["bucket"], F.min("node").alias("leader"), count("*").alias("n")
        )
        collisions = banded.join(buckets.filter(F.col("n") > 1).hint("merge"), "bucket")
        band_leaders = (
            F.max(when(F.col("band") == band, F.col("leader")))
            for band in range(self.banding.bands)
        )
        leaders = collisions.groupBy("node").agg(
            array(*(coalesce(col, lit(_NONE)) for col in band_leaders)).alias("leaders")
        )
        candidates = nodes.select("node", "digest", "copies", "load").join(
            leaders.hint("merge"), "node"
        )
        texts = docs.select(
            self._digest(), F.col(self.text_col).alias("text")
        ).dropDuplicates(["digest"])
        with_text = texts.join(candidates.hint("merge"), "digest").drop("digest")
        return materialize(with_text.withColumn("text", sanitize_utf8("text")))

    def _with_cliques(self, candidates: DataFrame) -> DataFrame:
        """Add ``clique``: the node's pivot if the node is close enough to it, otherwise ``_NONE``.

        The pivot is the lowest leader among the node's multi-block neighbourhoods. Two sets have similarity at least
        t if their symmetric difference is at most (1 - t) / (1 + t) of their summed sizes. This holds for any two
        sets that each differ from the same pivot by at most that fraction of their own size.
        """
        members = candidates.select("node", "load", self._neighbourhoods())
        loads = members.groupBy("leader").agg(F.sum("load").alias("total"))
        n_partitions = int(
            candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_salts = least(
            ceil(F.col("total") * _SALTS_PER_BLOCK), lit(n_partitions)
        ).alias("n_salts")
        hot_leaders = materialize(
            loads.filter(F.col("total") > 1).select("leader", n_salts)
        )
        if hot_leaders.isEmpty():
            return candidates.withColumn("clique", lit(_NONE).cast("long"))

        threshold = self._threshold
        tolerance = (1 - threshold) / (1 + threshold)

        def compare_to_pivots(texts: pa.Array, pivots: pa.Array) -> pa.StructArray:
            pivots = pivots.dictionary_encode()
            pivot_sets = ngram_sets(pivots.dictionary, self.n)
            pairs = zip(
                ngram_sets(texts, self.n),
                (pivot_sets[pivot] for pivot in pivots.indices.to_numpy()),
            )
            is_close = [
                len(np.setxor1d(ngrams, pivot, assume_unique=True))
                <= tolerance * len(ngrams)
                for ngrams, pivot in pairs
            ]
            return struct_array(is_close=np.array(is_close))

        salt = pmod(xxhash64("node"), F.col("n_salts"))
        hot_members = members.join(hot_leaders.hint("merge"), "leader")
        pivot_keys = hot_members.groupBy("node").agg(
            F.min("leader").alias("clique"), min_by(salt, "leader").alias("salt")
        )
        all_texts = candidates.select("node", "text")
        pivots = all_texts.join(
            hot_leaders.toDF("node", "n_salts").hint("merge"), "node"
        ).selectExpr(
            "node AS clique",
            "text AS pivot",
            "explode(sequence(0L, n_salts - 1)) AS salt",
        )
        paired = all_texts.join(pivot_keys.hint("merge"), "node").join(
            pivots.hint("merge"), ["clique", "salt"]
        )
        compared = with_arrow_columns(
            paired, compare_to_pivots, "is_close BOOLEAN", F.col("text"), F.col("pivot")
        )
        cliques = compared.select(
            "node", when(F.col("is_close"), F.col("clique")).alias("clique")
        )
        return materialize(
            candidates.join(cliques.hint("merge"), "node", "left").fillna(
                {"clique": _NONE}
            )
        )

    def _with_families(self, candidates: DataFrame) -> DataFrame:
        """Add ``split`` (the leaders of a node's oversized neighbourhoods, if any) and its ``family`` within them."""
        members = candidates.select("node", "load", "clique", self._neighbourhoods())
        loads = (
            members.filter(F.col("clique") == _NONE)
            .groupBy("leader")
            .agg(F.sum("load").alias("total"))
        )
        oversized = materialize(
            loads.filter(F.col("total") > _MIN_BLOCKS_TO_SPLIT).select("leader")
        )
        if oversized.isEmpty():
            return candidates.withColumns(
                {"split": array().cast("array<long>"), "family": F.col("node")}
            )

        members_to_split = members.join(oversized.hint("merge"), "leader")
        split_leaders = members_to_split.groupBy("node").agg(
            collect_list("leader").alias("split")
        )
        with_split = materialize(
            candidates.join(split_leaders.hint("merge"), "node", "left")
        )
        prefixes = materialize(
            self._rarest_ngrams(with_split.filter(F.col("split").isNotNull()))
        )
        peers = aggregate_for_skew_join(
            prefixes, ["ngram"], F.min("node").alias("peer")
        ).hint("merge")
        roots = component_roots(prefixes.join(peers, "ngram"), "node", "peer").hint(
            "merge"
        )
        return materialize(
            with_split.join(roots, "node", "left").withColumn(
                "family", coalesce("root", "node")
            )
        )

    def _rarest_ngrams(self, nodes: DataFrame) -> DataFrame:
        """Return each node's rarest n-grams for prefix filtering.

        The prefix holds one more n-gram than a similar node can be missing. N-grams unique to one node are omitted.
        """

        def extract_ngrams(texts: pa.Array) -> pa.StructArray:
            sets = ngram_sets(texts, self.n)
            return struct_array(
                ngrams=list_array(
                    np.concatenate(sets).view(np.int64), np.array(list(map(len, sets)))
                )
            )

        with_ngrams = with_arrow_columns(
            nodes, extract_ngrams, "ngrams ARRAY<BIGINT>", F.col("text")
        )
        size = F.size("ngrams").cast("long").alias("size")
        ngrams = materialize(
            with_ngrams.select("node", size, explode_outer("ngrams").alias("ngram"))
        )
        with_counts = ngrams.join(
            aggregate_for_skew_join(ngrams, ["ngram"], count("*").alias("n")).hint(
                "merge"
            ),
            "ngram",
        )
        max_distance = 1 - self._threshold
        rank = row_number().over(Window.partitionBy("node").orderBy("n", "ngram")) - 1
        is_rare = (
            rank.cast("long") * max_distance.denominator
            <= F.col("size") * max_distance.numerator
        )
        return (
            with_counts.withColumn("is_rare", is_rare)
            .filter("is_rare AND n > 1")
            .select("node", "ngram")
        )

    @staticmethod
    def _neighbourhoods() -> Column:
        return explode(array_remove(array_distinct("leaders"), _NONE)).alias("leader")

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs and return rows of ``node``, a ``peer`` in its class, and a partial ``n_links``.

        A neighbourhood's largest clique (its core) gets dedicated blocks, numbered after the non-core blocks. Core
        blocks are never compared with each other. Texts are joined in only after blocks are assigned. That join also
        forces a shuffle by block pair: grouping directly after the neighbourhood join would leave all block pairs
        of a neighbourhood in one task.
        """
        family = when(
            array_contains("split", F.col("leader")), F.col("family")
        ).otherwise(_NONE)
        members = candidates.select("*", self._neighbourhoods()).withColumn(
            "family", family
        )
        keys = ["leader", "family"]
        load = F.col("load").cast("decimal(24, 12)")
        clique_stats = members.groupBy(*keys, "clique").agg(
            F.sum(load).alias("load"), count("*").alias("n")
        )
        largest = F.max(when(F.col("clique") != _NONE, struct("load", "clique"))).alias(
            "core"
        )
        core_load = coalesce("core.load", lit(0))
        totals = aggregate_for_skew_join(
            clique_stats,
            keys,
            F.sum("load").alias("total"),
            F.sum("n").alias("n"),
            largest,
        )
        layouts = totals.filter(F.col("n") > 1).select(
            *keys,
            F.col("core.clique").alias("core"),
            ceil(F.col("total") - core_load).cast("int").alias("n_loose"),
            ceil(core_load).cast("int").alias("n_core"),
        )
        n_noncore = F.col("n_loose")
        n_core = F.col("n_core")
        in_core = F.col("clique") == F.col("core")
        node_hash = xxhash64("node")
        block = (
            when(in_core, n_noncore + pmod(node_hash, n_core))
            .otherwise(pmod(node_hash, n_noncore))
            .alias("block")
        )
        n_partners = (
            when(in_core, n_noncore).otherwise(n_noncore + n_core).alias("n_partners")
        )
        with_layout = members.join(layouts.filter(n_noncore > 0).hint("merge"), keys)
        payload = candidates.select("node", "copies", "clique", "leaders", "text")
        with_payload = with_layout.select(*keys, "node", block, n_partners).join(
            payload.hint("merge"), "node"
        )
        partner = explode(sequence(lit(0), F.col("n_partners") - 1)).alias("partner")
        replicated = with_payload.select(*keys, *payload.columns, "block", partner)
        block_pairs = replicated.withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )

        def verify(block_pair: pa.Table) -> pa.Table:
            return self._verify(block_pair.sort_by("node"))

        return block_pairs.groupBy(*keys, "low", "high").applyInArrow(
            verify, "node BIGINT, peer BIGINT, n_links BIGINT"
        )

    def _verify(self, members: pa.Table) -> pa.Table:
        left, right = _candidate_pairs(members)
        if len(left):
            sets = ngram_sets(members["text"].combine_chunks(), self.n)
            sizes = np.array([len(ngrams) for ngrams in sets])
            n_shared = intersection_sizes(sets, left, right)
            n_union = sizes[left] + sizes[right] - n_shared
            threshold = self._threshold
            is_similar = (
                n_shared * threshold.denominator >= n_union * threshold.numerator
            )
            left, right = left[is_similar], right[is_similar]

        nodes = members["node"].to_numpy()
        copies = members["copies"].to_numpy()
        n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        peers = nodes[_connected_components(len(nodes), left, right)]
        linked = n_links > 0
        return pa.table(
            {
                "node": nodes[linked],
                "peer": peers[linked],
                "n_links": n_links[linked].astype(np.int64),
            }
        )
