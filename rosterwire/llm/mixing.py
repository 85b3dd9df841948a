"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget and is repeated for as many full epochs as fit in it. To fill the remainder, its
documents are sorted by a hash of their id, a distributed prefix sum of their sizes finds the cutoff, and the
document at the cutoff is truncated. Only ids and sizes are sorted, which avoids shuffling the texts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from rosterwire.llm.frames import with_prefix_sum
from rosterwire.workspace import materialize, materialize_for_join

SourceWeights = Mapping[str | None, float] | DataFrame

# In Java regexes, whitespace is the space and the characters from tab to carriage return.
_WORD = r"\S+"
_END_OF_WORD = r"(?<=\S)(?=\s)"


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(_WORD)), lit(0)).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.select(col(source_col).cast("string").alias("source")).distinct()
    ranked = with_prefix_sum(sources, "rank", lit(1), [], [isnull("source"), "source"])
    weight = get(
        lit([float(weight) for weight in pattern]),
        (col("rank") % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_col).cast("string").alias("name")).alias("source")


def _random_key(id_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), col(id_col).cast("string")).alias("key")


def _join_by_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    materialized, hint = materialize_for_join(
        per_source.withColumn("source", col("source.name"))
    )
    return df.join(
        materialized.withColumn("source", _source_key("source")).hint(hint), "source"
    )


def _allocate_word_budgets(
    sizes: DataFrame, weights: SourceWeights, share: float, max_epochs: int
) -> DataFrame:
    """Allocate words in proportion to weight, redistributing any excess over a source's cap to the other sources."""
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = sizes.sparkSession.createDataFrame(
            weight_rows, "source STRING, weight DOUBLE"
        )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    lookup = (
        weights.filter(weight > 0)
        .groupBy(_source_key("source"))
        .agg(F.max(weight).cast("double").alias("weight"))
    )
    sources = materialize(sizes.join(lookup, "source", "left").fillna({"weight": 0.0}))

    # Water-filling: raise the level (words per unit of weight) until no more sources hit their caps.
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        next_level = (
            (share * n_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source", "source_size", least(cap, weight * level).alias("target")
            )
        level = next_level


def _with_offsets_and_budgets(
    docs: DataFrame,
    weights: SourceWeights,
    share: float,
    max_epochs: int,
    seed: int,
    columns: tuple[str, str, str],
) -> DataFrame:
    """Return each document's word offset (``before``) and its source's budget: full ``epochs`` plus ``rest`` words."""
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "the share can't be negative, and at least one epoch must be allowed"
        )
    id_col, text_col, source_col = columns
    size = word_count(col(text_col)).alias("size")
    doc_sizes = docs.select(
        col(id_col).alias("id"),
        _source_key(source_col),
        _random_key(id_col, seed),
        size,
    )
    offsets = with_prefix_sum(
        doc_sizes, "before", col("size"), ["source"], ["key", "id", "size"]
    )
    targets = _allocate_word_budgets(
        offsets.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        share,
        max_epochs,
    )
    budget = F.round("target").cast("long")
    per_epoch = greatest("source_size", lit(1))
    budgets = targets.withColumns(
        {"epochs": call_function("div", budget, per_epoch), "rest": budget % per_epoch}
    )
    return _join_by_source(offsets, budgets)


def _partial_epoch_words() -> Column:
    return greatest(lit(0), least("size", col("rest") - col("before")))


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each document's id, source, ``size``, ``source_size``, source ``target`` and number of words ``taken``.

    Targets sum to ``share`` times the total word count, unless every source first hits ``max_epochs`` times its size.
    The words taken from a source sum exactly to its rounded target. ``weights`` is a mapping or a DataFrame of
    ``source`` and ``weight``; a source without a positive weight contributes nothing. Null is treated as a regular
    source. Null or blank texts have size 0. Rows with duplicate or null ids are all counted and sort consecutively.
    Other columns are ignored, and empty input gives empty output.
    """
    budgeted = _with_offsets_and_budgets(
        docs, weights, share, max_epochs, seed, (id_col, text_col, source_col)
    )
    words_taken = col("epochs") * col("size") + _partial_epoch_words()
    key_cols = col("id").alias(id_col), col("source.name").alias(source_col)
    return budgeted.select(
        *key_cols, "size", "source_size", "target", words_taken.alias("taken")
    )


def mix(
    docs: DataFrame,
    weights: SourceWeights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`: one row per document and zero-based ``epoch`` that includes it.

    In a source's last epoch, at most one text is truncated at a word boundary and flagged ``is_cut``. Documents
    without words are dropped. All other columns are kept; existing ``epoch`` or ``is_cut`` columns are replaced.
    """
    budgeted = _with_offsets_and_budgets(
        docs, weights, share, max_epochs, seed, (id_col, text_col, source_col)
    )
    # Find the last key in the partial epoch, and the remaining word budget for the rows with that key.
    remaining = col("rest") - col("before")
    cutoff = F.max(
        when(
            remaining > 0, struct(col("key").alias("last_key"), remaining.alias("rest"))
        )
    )
    cutoffs = (
        budgeted.groupBy("source", "epochs")
        .agg(cutoff.alias("end"))
        .select("source", "epochs", "end.*")
    )

    non_blank = docs.filter(col(text_col).rlike(_WORD))
    keyed = non_blank.select(
        struct("*").alias("row"), _source_key(source_col), _random_key(id_col, seed)
    )
    joined = _join_by_source(keyed, cutoffs)

    def unpack_rows(
        df: DataFrame, row: Column, epoch: Column, is_cut: Column
    ) -> DataFrame:
        annotated = row.withField("epoch", epoch.cast("int")).withField(
            "is_cut", is_cut
        )
        return df.select(annotated.alias("row")).select("row.*")

    n_full_copies = col("epochs") + when(col("key") < col("last_key"), 1).otherwise(0)
    full_docs = unpack_rows(
        joined.filter(n_full_copies > 0), col("row"), n_full_copies - 1, lit(False)
    )
    repeated = full_docs.withColumn("epoch", explode(sequence(lit(0), "epoch")))

    text = col("text")
    doc_cols = {"id": col("row")[id_col], "text": col("row")[text_col]}
    boundary = (
        joined.filter(col("key") == col("last_key"))
        .withColumns(doc_cols)
        .withColumn("size", word_count(text))
    )
    boundary = with_prefix_sum(
        boundary, "before", col("size"), ["source"], ["id", "size", "text"]
    )
    is_cut = _partial_epoch_words() < col("size")
    prefix = array_join(
        F.slice(split(text, _END_OF_WORD), 1, _partial_epoch_words().cast("int")), ""
    )
    truncated = col("row").withField(text_col, when(is_cut, prefix).otherwise(text))
    return repeated.union(
        unpack_rows(
            boundary.filter(_partial_epoch_words() > 0),
            truncated,
            col("epochs"),
            is_cut,
        )
    )
